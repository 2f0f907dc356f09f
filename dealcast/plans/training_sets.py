"""Jobs that aggregate snapshot lines to deal level and derive the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from dealcast.functions.names import quoted_col
from dealcast.operators import training
from dealcast.operators.joins import attach
from dealcast.operators.snapshots import (
    attach_product_mix,
    estimate_common_products,
    build_full_snapshots,
    product_list,
    pivot_product_counts,
    build_timed_snapshots,
)
from dealcast.plans.exports import read_exports, write_cleaned_lines
from dealcast.schema import DEAL_KEY, SNAPSHOT_LINES
from dealcast.sources.logs import KeyedLog
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.workspace import materialize

__all__ = [
    "opportunity_snapshots",
    "product_mix",
    "deal_timing",
    "build_training_set",
    "export_to_training_set",
    "refresh_training_set",
    "balanced_class_weights",
]

LISTED_PRODUCTS = {f"Product_{number}": f"product_{number}" for number in range(1, 13)}
REFRESH_DAYS = 28


def _select_output_columns(
    df: DataFrame, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the training set's output columns, then any undeclared columns of ``lines``."""
    return df.select(
        "snapshot_id",
        DEAL_KEY,
        "upload_date",
        "customer",
        "industry",
        "region",
        "campaign",
        "customer_type",
        "owner",
        "stage",
        "last_stage",
        "expected_closing",
        "volume",
        product_list().alias("products"),
        "age_days",
        "stage_probability",
        "label",
        "time_diff_to_close",
        *extra_columns,
        *[
            quoted_col(name)
            for name in lines.columns
            if name not in SNAPSHOT_LINES.names
        ],
    )


def opportunity_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product lines to one row per deal and upload, with total volume and products."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return attach_product_mix(lines, estimate_common_products(lines)).select(
        "snapshot_id",
        "upload_date",
        DEAL_KEY,
        "industry",
        "region",
        "customer",
        "campaign",
        "customer_type",
        "owner",
        "stage",
        "last_stage",
        "expected_closing",
        "created",
        "stage_simple",
        "line_count",
        "volume",
        product_list().alias("products"),
    )


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each deal's product mix at each upload into one count column per listed product."""
    return pivot_product_counts(
        read_table(spark, data_dir, "snapshot_lines"), LISTED_PRODUCTS
    )


def deal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal age, time to close and eventual outcome for each snapshot."""
    return build_timed_snapshots(read_table(spark, data_dir, "snapshot_lines")).select(
        "snapshot_id",
        DEAL_KEY,
        "upload_date",
        "stage_simple",
        "age_days",
        "offset_days",
        "days_to_close",
        "time_diff_to_close",
        "future_stage",
    )


def write_training_set(
    lines: DataFrame, catalog: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Write and return ``training_rows``.

    Also writes ``won_snapshots``, and ``quarantine`` for open snapshots with an unknown stage.
    """
    snapshots = training.materialize_snapshots(lines)
    training_rows = training.split_training_rows(snapshots, catalog)
    stored = folder.write_all(
        training_rows=_select_output_columns(training_rows, lines, "is_test"),
        won_snapshots=training.get_won_snapshots(snapshots),
        quarantine=training.filter_unknown_stage_rows(snapshots, catalog),
    )
    return stored["training_rows"]


def build_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive features and both targets from snapshot lines, and hold out 30% of resolved deals."""
    return write_training_set(
        read_table(spark, data_dir, "snapshot_lines"),
        read_table(spark, data_dir, "stage_catalog"),
        OutputFolder(spark, output),
    )


def export_to_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw CRM exports, write them as CSV, and build the train/test rows from them."""
    folder = OutputFolder(spark, output)
    cleaned = write_cleaned_lines(
        *read_exports(spark, data_dir), folder, compressed=True
    )
    catalog = read_table(spark, data_dir, "stage_catalog")
    return write_training_set(materialize(cleaned, "cleaned-lines"), catalog, folder)


def _build_unsplit_training_rows(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    snapshots = build_full_snapshots(lines, estimate_common_products(lines))
    return _select_output_columns(
        training.build_training_rows(snapshots, catalog), lines
    )


def update_training_table(
    table: KeyedLog, lines: DataFrame, new_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rebuild the stored training rows of the deals in ``new_lines``, and return label changes.

    ``lines`` is the full history, including the new lines. Only rows for the affected deals are
    written, and the update is idempotent.
    """
    changed_deals = materialize(new_lines.select(DEAL_KEY).distinct(), "changed-deals")
    history = materialize(
        attach(lines, changed_deals, [DEAL_KEY], "left_semi"), "changed-histories"
    )
    rebuilt = materialize(
        _build_unsplit_training_rows(history, catalog), "rebuilt-rows"
    )
    outdated = table.read(keys=changed_deals)
    table.replace(table.next_batch(), changed_deals, rebuilt)
    return training.find_label_changes(outdated, rebuilt)


def refresh_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """Write an initial training set, update it incrementally, and return label changes.

    The initial set is built as of ``days`` days before the latest upload.
    """
    lines = read_table(spark, data_dir, "snapshot_lines")
    catalog = read_table(spark, data_dir, "stage_catalog")
    cutoff = lines.agg(date_sub(F.max("upload_date"), days)).first()[0]
    is_historical = col("upload_date") <= lit(cutoff)
    initial_rows = _build_unsplit_training_rows(lines.filter(is_historical), catalog)
    path = OutputFolder(spark, output).path("training_table")
    table = KeyedLog(spark, path, initial_rows.schema, [DEAL_KEY])
    table.reset(initial_rows)
    return update_training_table(table, lines, lines.filter(~is_historical), catalog)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that the won and lost classes contribute equally to a fit."""
    snapshots = build_timed_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    training_rows = training.build_training_rows(
        snapshots, read_table(spark, data_dir, "stage_catalog")
    )
    labels = materialize(training_rows.select("snapshot_id", "label"), "labels")
    return training.with_class_weights(labels, training.count_labels(labels))
