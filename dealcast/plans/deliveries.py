"""Jobs that ingest delivered files and uploads, and validate and export snapshot lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull

from dealcast.functions.names import quoted_col
from dealcast.operators.lines import deduplicate_lines
from dealcast.operators.pseudonyms import pseudonym_dictionary, pseudonymize
from dealcast.operators.validation import validate_lines
from dealcast.schema import DEAL_KEY
from dealcast.sources import layouts
from dealcast.sources.batches import split_into_range_batches
from dealcast.sources.csv_files import LINE_INDEX, read_csv, write_snapshots
from dealcast.sources.inbox import OK, parse_lines
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.stored_table import StoredTable
from dealcast.sources.tables import read_table
from dealcast.workspace import checkpoint, materialize

__all__ = [
    "read_export_files",
    "read_snapshot_files",
    "write_snapshot_files",
    "validate_snapshot_lines",
    "merge_weekly_uploads",
    "pseudonymize_customers",
]


def ingest_lines(
    lines: DataFrame, layout: layouts.Layout, folder: OutputFolder
) -> DataFrame:
    """Parse raw lines, write ``typed_rows`` and ``quarantine``, and return the rows of both."""
    parsed = checkpoint(parse_lines(lines, layout))
    is_ok = col("status") == OK
    reason = col("status").alias("reason")
    folder.write_all(
        typed_rows=parsed.filter(is_ok).drop("line_text", "status"),
        quarantine=parsed.filter(~is_ok).select(
            "file_name", "line_no", "line_text", reason
        ),
    )
    return parsed.drop("line_no", "line_text")


def _read_delivered_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = read_table(spark, data_dir, "inbox_lines")
    return lines.filter(col("file_name").startswith(kind))


def read_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse semicolon-separated CRM exports into typed rows and quarantine malformed lines."""
    lines = _read_delivered_lines(spark, data_dir, "movement_")
    return ingest_lines(lines, layouts.MOVEMENTS, OutputFolder(spark, output))


def read_snapshot_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse snapshot CSVs with any column order into typed rows and quarantine malformed lines."""
    lines = _read_delivered_lines(spark, data_dir, "snapshots_")
    return ingest_lines(lines, layouts.SNAPSHOTS, OutputFolder(spark, output))


def write_snapshot_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the snapshot table as sorted CSV files with a row index, and read them back."""
    path = OutputFolder(spark, output).path("snapshot_files")
    write_snapshots(read_table(spark, data_dir, "snapshot_lines"), path, numbered=True)
    stored = read_csv(spark, path, layouts.SNAPSHOTS)
    return stored.select(LINE_INDEX, *map(quoted_col, stored.drop(LINE_INDEX).columns))


def validate_snapshot_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find snapshot lines that training would drop or misread, returning one row per violation.

    Invalid lines are written to ``quarantine`` and valid lines to ``sound_lines``.
    """
    validated = validate_lines(
        read_table(spark, data_dir, "snapshot_lines"),
        read_table(spark, data_dir, "stage_catalog"),
    )
    is_valid = isnull("broken_rules")
    stored = OutputFolder(spark, output).write_all(
        sound_lines=validated.filter(is_valid).drop("broken_rules"),
        quarantine=validated.filter(~is_valid),
    )
    rule_name = explode("broken_rules").alias("rule_name")
    return stored["quarantine"].select("row_no", rule_name, DEAL_KEY, "upload_date")


def merge_weekly_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert snapshot lines into ``snapshot_table`` in batches, in arrival order.

    Keeps the latest line for each deal, product and upload. A batch rewrites only the upload
    dates it contains.
    """
    lines = read_table(spark, data_dir, "snapshot_lines")
    path = OutputFolder(spark, output).path("snapshot_table")
    table = StoredTable(spark, path, lines.schema)
    for batch in split_into_range_batches(lines, "row_no"):
        table.merge(batch, deduplicate_lines)
    return table.read()


def pseudonymize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize customer and deal names before snapshot lines are shared."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    sensitive_columns = ["customer", DEAL_KEY]
    dictionary = materialize(
        pseudonym_dictionary(lines, sensitive_columns), "pseudonyms"
    )
    return pseudonymize(lines, dictionary, sensitive_columns, many_values=True)
