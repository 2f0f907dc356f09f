"""Jobs that encode snapshots as model features."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.models import encoding
from dealcast.models.encoding import Encoding, store_encoding
from dealcast.operators.lines import filter_latest_upload
from dealcast.operators.training import (
    filter_scorable_rows,
    materialize_snapshots,
    build_training_rows,
)
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table

__all__ = [
    "ordinal_codes",
    "classifier_matrix",
    "regressor_matrix",
    "encode_open_deals",
]


def ordinal_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign ordinal codes to the sorted values of deal string columns, and write ``codes``."""
    lines = read_table(spark, data_dir, "snapshot_lines").drop("product")
    string_columns = [name for name, dtype in lines.dtypes if dtype == "string"]
    return OutputFolder(spark, output).write(
        "codes", encoding.ordinal_codes(lines, string_columns)
    )


def _fit_encoding(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Encoding, DataFrame]:
    snapshots = materialize_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    training_rows = build_training_rows(
        snapshots, read_table(spark, data_dir, "stage_catalog")
    )
    return (
        Encoding.fit(training_rows, OutputFolder(spark, output).path("encoding")),
        training_rows,
    )


def classifier_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the win classifier's one-hot and scaled numeric features, and save ``encoding``."""
    encoder, training_rows = _fit_encoding(spark, data_dir, output)
    return encoder.classifier_entries(training_rows, ["snapshot_id"])


def regressor_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the close-time model's scaled ordinal and numeric features, and save ``encoding``."""
    encoder, training_rows = _fit_encoding(spark, data_dir, output)
    return encoder.regressor_entries(training_rows, ["snapshot_id"])


def encode_open_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the latest upload's open deals with the ``encoding`` saved from the training rows."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    catalog = read_table(spark, data_dir, "stage_catalog")
    snapshots = materialize_snapshots(lines)
    path = OutputFolder(spark, output).path("encoding")
    store_encoding(build_training_rows(snapshots, catalog), path)
    open_deals = filter_scorable_rows(filter_latest_upload(snapshots, lines), catalog)
    return Encoding.load(spark, path).classifier_entries(open_deals, ["snapshot_id"])
