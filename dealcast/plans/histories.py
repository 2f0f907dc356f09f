"""Jobs that build, deduplicate and forward-fill the weekly history of product lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, equal_null

from dealcast.concurrency import run_concurrently
from dealcast.operators.funnel import stage_funnel
from dealcast.operators.history import (
    initial_product_lines,
    stage_spans,
    weekly_snapshots,
)
from dealcast.operators.lines import (
    LINE_KEY,
    forward_fill,
    drop_deals,
    first_closed_row,
    keep_closing_transitions,
    never_opened,
    previous_stage,
)
from dealcast.schema import DEAL_KEY
from dealcast.sources.csv_files import write_csv
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.workspace import materialize

__all__ = [
    "priced_deal_lines",
    "build_snapshot_history",
    "drop_repeated_closes",
    "never_opened_deals",
    "first_closed_lines",
    "fill_missing_uploads",
    "misreported_last_stages",
]

HISTORY_END = datetime.date(2020, 1, 1)


def _build_initial_lines(
    spark: SparkSession, data_dir: str, register: DataFrame
) -> DataFrame:
    return initial_product_lines(
        register,
        read_table(spark, data_dir, "deal_products"),
        read_table(spark, data_dir, "price_list"),
        read_table(spark, data_dir, "stage_catalog"),
    )


def priced_deal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered deals' priced product lines, with first upload and default close dates."""
    lines = _build_initial_lines(
        spark, data_dir, read_table(spark, data_dir, "deal_register")
    )
    return lines.select(
        DEAL_KEY,
        "product",
        "amount",
        "price",
        "volume",
        "stage",
        "upload_date",
        "expected_closing",
        date_add("upload_date", "expected_closing").alias("expected_close_date"),
    )


def build_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    until: datetime.date = HISTORY_END,
) -> DataFrame:
    """Expand registered deals, their products and their stage changes into weekly snapshot lines.

    Writes ``complete_history`` (closed deals repeat up to ``until``), ``history`` (those repeats
    removed) and ``stage_counts`` for the latter, and returns ``history``. Both histories are
    gzipped CSV, since consecutive lines usually differ only by date.
    """
    register = read_table(spark, data_dir, "deal_register")
    spans = stage_spans(register, read_table(spark, data_dir, "stage_changes"), until)
    complete_history = weekly_snapshots(
        _build_initial_lines(spark, data_dir, register), spans
    )
    deduplicated = keep_closing_transitions(complete_history)
    folder = OutputFolder(spark, output)
    run_concurrently(
        spark,
        lambda: folder.write("stage_counts", stage_funnel(deduplicated)),
        lambda: write_csv(
            complete_history, folder.path("complete_history"), compressed=True
        ),
        lambda: write_csv(deduplicated, folder.path("history"), compressed=True),
    )
    return deduplicated


def drop_repeated_closes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop closed lines repeated from the previous week, and write ``thinned_history``."""
    deduplicated = keep_closing_transitions(
        read_table(spark, data_dir, "snapshot_lines")
    )
    return OutputFolder(spark, output).write("thinned_history", deduplicated)


def never_opened_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deals that only appear as closed, and write the other lines to ``remaining_lines``."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    deals = materialize(never_opened(lines), "never-opened")
    OutputFolder(spark, output).write("remaining_lines", drop_deals(lines, deals))
    return deals


def first_closed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first closed line for each deal and product."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return first_closed_row(
        lines.select(
            "row_no", DEAL_KEY, "product", "customer", "upload_date", "stage", "volume"
        )
    )


def fill_missing_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each product line across the weekly uploads it is missing from."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    filled = forward_fill(lines.select(*LINE_KEY, "row_no", "stage", "volume"))
    return filled.withColumnRenamed("row_no", "source_row_no")


def misreported_last_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose reported ``last_stage`` differs from the one derived from their history.

    Training uses the reported value unvalidated, both as a feature and to detect repeated closes.
    """
    lines = read_table(spark, data_dir, "snapshot_lines")
    reported = col("last_stage").alias("reported_last_stage")
    derived = previous_stage(lines.select("row_no", *LINE_KEY, "stage", reported))
    return derived.filter(~equal_null("last_stage", "reported_last_stage"))
