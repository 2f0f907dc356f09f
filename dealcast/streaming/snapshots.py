"""Streaming jobs for incoming snapshot lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last_day, lit, zeroifnull
from pyspark.sql.types import StructType

from dealcast.functions.dates import fiscal_quarter_start, month_start
from dealcast.models.classifiers import score_win
from dealcast.models.logistic import LogisticModels
from dealcast.operators.backtest import guessed_revenue
from dealcast.operators.joins import attach
from dealcast.operators.lines import (
    LINE_KEY,
    SERIES_KEY,
    filter_status,
    first_closed_row,
    keep_closing_transitions,
    deduplicate_lines,
)
from dealcast.operators.snapshots import (
    DEAL_UPLOAD_KEY,
    attach_product_mix,
    estimate_common_products,
)
from dealcast.operators.training import filter_scorable_rows
from dealcast.schema import SNAPSHOT_LINES, select_fields
from dealcast.sources.outputs import OutputFolder
from dealcast.streaming.base import StreamJob, read_inbox_stream, collect_upload_dates

_SCORES_SCHEMA = (
    "snapshot_id bigint, opportunity_name string, upload_date date,"
    " volume double, win_probability double"
)
_TOTALS_SCHEMA = "month_start date, stage string, line_count bigint, volume double"
_FORECAST_SCHEMA = (
    "upload_date date, quarter_start date, line_count bigint, guessed_revenue double"
)


def _aggregate_totals(
    lines: DataFrame, *group_columns: Column | str, amount: str = "volume"
) -> DataFrame:
    return lines.groupBy(*group_columns).agg(
        count("*").alias("line_count"), zeroifnull(F.sum(amount)).alias(amount)
    )


class LineStream(StreamJob):
    """Base class for jobs that stream snapshot lines from ``inbox`` using ``line_schema``."""

    line_schema = select_fields(
        SNAPSHOT_LINES, "row_no", *LINE_KEY, "stage", "expected_closing", "volume"
    )

    def __init__(self, inbox: str, folder: OutputFolder) -> None:
        super().__init__(folder)
        self.inbox = inbox

    def lines(self) -> DataFrame:
        """Return the incoming lines as a streaming DataFrame."""
        return read_inbox_stream(self.spark, self.inbox, self.line_schema)


class StageFunnel(LineStream):
    """Maintains line counts and volume by upload and stage in ``totals``.

    The aggregation state is the result itself: one row per upload date and stage.
    """

    line_schema = select_fields(
        SNAPSHOT_LINES, "upload_date", "stage", "last_stage", "volume"
    )
    output_mode = "complete"

    def stream(self) -> DataFrame:
        funnel_lines = keep_closing_transitions(self.lines()).filter(isnotnull("stage"))
        return _aggregate_totals(funnel_lines, "upload_date", "stage")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.folder.write("totals", batch_df)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.folder.path("totals"))


class ClosedRevenue(LineStream):
    """Maintains each product's first close in ``first_closes`` and monthly sums in ``totals``.

    A batch upserts only the closes that are new or earlier than the existing ones. Totals are
    recomputed for the months that gain or lose a close.
    """

    def __init__(self, inbox: str, folder: OutputFolder) -> None:
        super().__init__(inbox, folder)
        self.closes = self._table("first_closes", self.line_schema, SERIES_KEY)
        self.totals = self._table(
            "totals", StructType.fromDDL(_TOTALS_SCHEMA), ["month_start"]
        )

    def stream(self) -> DataFrame:
        return filter_status(self.lines(), "closed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self._hold(
            "arrived", first_closed_row(batch_df).withColumn("is_new", lit(True))
        )
        existing = self.closes.read(before=batch_id, keys=incoming)
        candidates = self._hold(
            "rivals", incoming.unionByName(existing, allowMissingColumns=True)
        )
        updates = self._hold("closes", first_closed_row(candidates).filter("is_new"))
        self.closes.replace(batch_id, updates, updates)
        self._sum_again(attach(candidates, updates, SERIES_KEY, "left_semi"), batch_id)

    def _sum_again(self, changed_closes: DataFrame, batch_id: int) -> None:
        month_col = month_start("upload_date").alias("month_start")
        affected_months = self._hold(
            "months", changed_closes.select(month_col).distinct()
        )
        start_date, end_date = affected_months.agg(
            F.min("month_start"), last_day(F.max("month_start"))
        ).first()
        closes_in_range = self.closes.read().filter(
            col("upload_date").between(start_date, end_date)
        )
        totals = _aggregate_totals(closes_in_range, month_col, "stage").join(
            affected_months, "month_start"
        )
        self.totals.replace(batch_id, affected_months, totals)

    def result(self) -> DataFrame:
        return self.totals.read()


class GuessedForecast(LineStream):
    """Maintains each upload's stage-weighted revenue by fiscal closing quarter in ``forecast``.

    Lines are logged by upload date. For each upload in a batch, the forecast is recomputed from
    the latest version of each line.
    """

    def __init__(self, inbox: str, catalog: DataFrame, folder: OutputFolder) -> None:
        super().__init__(inbox, folder)
        self.catalog = catalog
        self.logged = self._log("lines", self.line_schema, ["upload_date"])
        self.forecast = self._table(
            "forecast", StructType.fromDDL(_FORECAST_SCHEMA), ["upload_date"]
        )

    def stream(self) -> DataFrame:
        return self.lines()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = self.logged.append(batch_id, batch_df)
        upload_dates = self._hold("uploads", new_lines.select("upload_date").distinct())
        latest_lines = deduplicate_lines(
            self.logged.read(before=batch_id + 1, keys=upload_dates)
        )
        open_lines = filter_status(latest_lines, "open").filter(
            isnotnull("expected_closing")
        )
        weighted_lines = guessed_revenue(open_lines.join(self.catalog, "stage"))
        quarter_col = fiscal_quarter_start("guessed_close").alias("quarter_start")
        updates = _aggregate_totals(
            weighted_lines, "upload_date", quarter_col, amount="guessed_revenue"
        )
        self.forecast.replace(batch_id, upload_dates, updates)

    def result(self) -> DataFrame:
        return self.forecast.read()


class WinScores(LineStream):
    """Maintains the win probability of every open snapshot in ``scores``, using a saved model.

    A snapshot depends on all lines for its deal and upload date. Lines are logged by that key, and
    the snapshots affected by a batch are re-aggregated and rescored.
    """

    def __init__(
        self,
        inbox: str,
        model: LogisticModels,
        catalog: DataFrame,
        folder: OutputFolder,
        line_schema: StructType = SNAPSHOT_LINES,
    ) -> None:
        super().__init__(inbox, folder)
        self.model = model
        self.catalog = catalog
        self.line_schema = line_schema
        self.logged = self._log("lines", line_schema, DEAL_UPLOAD_KEY)
        self.scores = self._table(
            "scores", StructType.fromDDL(_SCORES_SCHEMA), DEAL_UPLOAD_KEY
        )

    def stream(self) -> DataFrame:
        return self.lines()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = self.logged.append(batch_id, batch_df)
        changed_keys = self._hold(
            "changed", new_lines.select(*DEAL_UPLOAD_KEY).distinct()
        )
        date_filter = col("upload_date").isin(collect_upload_dates(changed_keys))
        existing_lines = self.logged.read(before=batch_id, keys=changed_keys).filter(
            date_filter
        )
        snapshots = attach_product_mix(
            new_lines.union(existing_lines), estimate_common_products(new_lines)
        )
        scorable_df = filter_scorable_rows(snapshots, self.catalog)
        features = self.model.encoding.features(
            scorable_df, ["snapshot_id", *DEAL_UPLOAD_KEY, "volume"]
        )
        self.scores.replace(batch_id, changed_keys, score_win(self.model, features))

    def result(self) -> DataFrame:
        return self.scores.read()
