"""Streaming jobs for the raw CRM movement and stage exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructType

from dealcast.concurrency import run_concurrently
from dealcast.operators import cleaning
from dealcast.operators.cleaning import CONFIDENTIAL, EXPORT_KEY
from dealcast.operators.joins import attach
from dealcast.operators.pseudonyms import DICTIONARY, pseudonym_dictionary
from dealcast.schema import (
    DEAL_KEY,
    MOVEMENT_EXPORT,
    SNAPSHOT_LINES,
    STAGE_EXPORT,
    select_fields,
)
from dealcast.sources.outputs import OutputFolder
from dealcast.streaming.base import StreamJob, read_inbox_stream, collect_upload_dates


class AttachStages(StreamJob):
    """Joins movement rows to stages, appending each match to ``matched`` once both sides arrive.

    Either side can be arbitrarily late, so a stream-stream join would hold both exports in state.
    Instead, rows are logged, sorted by upload date, and each batch is joined with the logged rows
    for its dates. Only ``columns`` are selected from the movement export.
    """

    def __init__(
        self,
        movement_inbox: str,
        stage_inbox: str,
        aliases: DataFrame,
        folder: OutputFolder,
        columns: Sequence[str] = tuple(MOVEMENT_EXPORT.names),
    ) -> None:
        super().__init__(folder)
        self.movement_inbox = movement_inbox
        self.stage_inbox = stage_inbox
        self.aliases = aliases
        self.movement_schema = select_fields(MOVEMENT_EXPORT, *columns)
        extra_fields = [STAGE_EXPORT["sg_stage"], SNAPSHOT_LINES["upload_date"]]
        arrivals_schema = StructType(
            [*self.movement_schema, *extra_fields]
        ).toNullable()
        matched_schema = StructType([*self.movement_schema, SNAPSHOT_LINES["stage"]])
        self.arrivals, self.matched = self._log("arrivals", arrivals_schema), self._log(
            "matched", matched_schema
        )

    def stream(self) -> DataFrame:
        movements = read_inbox_stream(
            self.spark, self.movement_inbox, self.movement_schema
        )
        stages = read_inbox_stream(self.spark, self.stage_inbox, STAGE_EXPORT)
        combined_df = movements.unionByName(stages, allowMissingColumns=True)
        return combined_df.dropna(subset=EXPORT_KEY).withColumn(
            "upload_date", cleaning.upload_date()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.arrivals.append(
            batch_id, batch_df.sortWithinPartitions("upload_date")
        )
        date_filter = col("upload_date").isin(collect_upload_dates(new_df)) | isnull(
            "upload_date"
        )
        existing_df = self.arrivals.read(before=batch_id).filter(date_filter)
        existing_stages = self._stages(existing_df)
        new_stages = attach(
            self._stages(new_df), existing_stages, existing_stages.columns, "left_anti"
        )
        matched_df = cleaning.attach_stages(
            self._movements(new_df), self._stages(new_df.union(existing_df))
        ).union(cleaning.attach_stages(self._movements(existing_df), new_stages))
        self.matched.append(batch_id, matched_df)

    def result(self) -> DataFrame:
        return self.matched.read()

    def _movements(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(isnotnull("row_no")).select(*self.movement_schema.names)

    def _stages(self, arrivals: DataFrame) -> DataFrame:
        return cleaning.normalize_stages(
            arrivals.filter(isnull("row_no")), self.aliases
        )


class CleanExport(StreamJob):
    """Incrementally maintains ``cleaned_lines`` to match a full recompute over all movement rows.

    Rows must arrive in ``row_no`` order, which determines their pseudonyms. A late line can affect
    any line of its own deal but no other deal, so only the deals in a batch are reprocessed.
    """

    def __init__(self, inbox: str, stages: DataFrame, folder: OutputFolder) -> None:
        super().__init__(folder)
        self.inbox, self.stages = inbox, stages
        staged_schema = select_fields(SNAPSHOT_LINES, *cleaning.STAGED_COLUMNS)
        self.staged = self._log("staged_lines", staged_schema, [DEAL_KEY])
        self.quarantine = self._log("quarantine", MOVEMENT_EXPORT)
        self.pseudonyms = self._log("pseudonyms", DICTIONARY)
        self.cleaned = self._table("cleaned_lines", SNAPSHOT_LINES, [DEAL_KEY])

    def stream(self) -> DataFrame:
        return read_inbox_stream(self.spark, self.inbox, MOVEMENT_EXPORT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines, _ = run_concurrently(
            self.spark,
            lambda: self.staged.append(batch_id, self._with_stages(batch_df)),
            lambda: self.quarantine.append(batch_id, cleaning.undated_rows(batch_df)),
        )
        existing_pseudonyms = self.pseudonyms.read(before=batch_id)

        def append_new_pseudonyms() -> DataFrame:
            return self.pseudonyms.append(
                batch_id,
                pseudonym_dictionary(new_lines, CONFIDENTIAL, existing_pseudonyms),
            )

        new_pseudonyms, deal_keys = run_concurrently(
            self.spark,
            append_new_pseudonyms,
            lambda: self._hold("deals", new_lines.select(DEAL_KEY).distinct()),
        )
        staged_lines = self.staged.read(before=batch_id + 1, keys=deal_keys)
        histories = self._hold("histories", cleaning.drop_duplicate_rows(staged_lines))
        self.cleaned.replace(
            batch_id,
            deal_keys,
            cleaning.finish_lines(histories, existing_pseudonyms.union(new_pseudonyms)),
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()

    def _with_stages(self, batch_df: DataFrame) -> DataFrame:
        """Join a batch to only the stages for its dates, which are few enough to collect."""
        dates_df = (
            batch_df.select("dt_date")
            .distinct()
            .filter(cleaning.upload_date().isNotNull())
        )
        batch_dates = [row.dt_date for row in dates_df.collect()]
        return cleaning.dated_lines(
            batch_df, self.stages.filter(col("dt_date").isin(batch_dates))
        )
