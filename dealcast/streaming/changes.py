"""Streaming job for the stage change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dealcast.functions.stages import is_closed
from dealcast.operators.history import filter_valid_changes
from dealcast.schema import DEAL_KEY, STAGE_CHANGES, select_fields
from dealcast.sources.outputs import OutputFolder
from dealcast.streaming.base import StreamJob, read_inbox_stream

_SUMMARY_SCHEMA = (
    "opportunity_name string, changes bigint, first_closed_on date,"
    " latest array<struct<changed_on: date, change_id: bigint, stage: string>>"
)


class DealState(StreamJob):
    """Maintains each deal's current stage in ``deal_state``, handling late and duplicate changes.

    A change is logged when it is first seen, and each batch is deduplicated against only the log
    entries within its ID range. Each deal is stored as a fixed-size summary (change count, first
    close date and latest two changes), which is merged with the summary of its new changes.
    """

    def __init__(self, inbox: str, folder: OutputFolder) -> None:
        super().__init__(folder)
        self.inbox = inbox
        log_schema = select_fields(
            STAGE_CHANGES, "change_id", DEAL_KEY, "stage", "changed_on"
        )
        self.seen = self._log("changes", log_schema)
        self.summaries = self._table(
            "deal_state", StructType.fromDDL(_SUMMARY_SCHEMA), [DEAL_KEY]
        )

    def stream(self) -> DataFrame:
        return filter_valid_changes(
            read_inbox_stream(self.spark, self.inbox, STAGE_CHANGES)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("change_id"), F.max("change_id")).first()
        in_id_range = col("change_id").between(min_id, max_id)
        seen_changes = self.seen.read(before=batch_id).filter(in_id_range)
        new_changes = self.seen.append(
            batch_id, batch_df.distinct().join(seen_changes, "change_id", "left_anti")
        )
        updates = self._hold("summaries", _summarize_changes(new_changes))
        existing = self.summaries.read(before=batch_id, keys=updates)
        self.summaries.replace(
            batch_id, updates, _merge_summaries(existing.unionByName(updates))
        )

    def result(self) -> DataFrame:
        return self.summaries.read().select(
            DEAL_KEY,
            get("latest.stage", 0).alias("stage"),
            get("latest.stage", 1).alias("previous_stage"),
            get("latest.changed_on", 0).alias("changed_on"),
            "first_closed_on",
            "changes",
        )


def _summarize_changes(changes: DataFrame) -> DataFrame:
    """Summarize deduplicated changes by deal; each task shuffles at most two changes per deal."""
    deal_window = Window.partitionBy(DEAL_KEY).orderBy(
        desc("changed_on"), desc("change_id")
    )
    latest_two = changes.withColumn("place", row_number().over(deal_window)).filter(
        "place <= 2"
    )
    latest_col = collect_list(struct("changed_on", "change_id", "stage")).alias(
        "latest"
    )
    deal_stats = changes.groupBy(DEAL_KEY).agg(
        count("*").alias("changes"),
        F.min(when(is_closed(), col("changed_on"))).alias("first_closed_on"),
    )
    return deal_stats.join(
        latest_two.groupBy(DEAL_KEY).agg(latest_col), DEAL_KEY, "left"
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each deal's existing and new summaries."""
    sorted_changes = sort_array(flatten(collect_list("latest")), asc=False)
    return summaries.groupBy(DEAL_KEY).agg(
        F.sum("changes").alias("changes"),
        F.min("first_closed_on").alias("first_closed_on"),
        F.slice(sorted_changes, 1, 2).alias("latest"),
    )
