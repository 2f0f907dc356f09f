"""Read delivered CSV files line by line, so that each file can have its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField

from dealcast.functions.parsing import parse_value, split_fields, unquote
from dealcast.operators.ordering import running_totals
from dealcast.sources.layouts import Layout
from dealcast.workspace import materialize, repartition_small_input

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    lines = spark.read.text(path).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        lit(1).alias("lines"),
        col("value").alias("line_text"),
    )
    numbered = running_totals(
        lines, ["file_block_start", "place"], ["lines"], by=["file_name"]
    )
    return numbered.select(
        "file_name", col("running_lines").alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each non-empty line after a file's header into typed columns and a ``status``.

    The status is ``bad_shape`` if the field count differs from the header's, ``bad_value`` if a
    date or number cannot be parsed, and ``ok`` otherwise. Only ``ok`` lines have values. Columns
    missing from a file are null, and a file without a header produces no rows.
    """
    columns = [column for column in layout.schema if column.name != "row_no"]
    source_columns = ["file_name", "line_no", "line_text"]
    fields = split_fields(col("line_text"), layout.separator)

    def normalize_header(field: Column) -> Column:
        return lower(unquote(field)) if layout.ignore_case else unquote(field)

    expected_headers = lit([layout.header(column.name) for column in columns])
    indices = transform(
        expected_headers, lambda name: array_position("titles", name).cast("int") - 1
    )
    headers = (
        lines.filter("line_no = 1")
        .select("file_name", transform(fields, normalize_header).alias("titles"))
        .select("file_name", size("titles").alias("width"), indices.alias("places"))
    )

    def normalize_nulls(field: Column) -> Column:
        return when(~field.isin("", *layout.null_words), field)

    selected_fields = transform("places", lambda index: unquote(get("fields", index)))
    tokenized = (
        repartition_small_input(lines.filter("line_no > 1 and line_text != ''"))
        .join(materialize(headers, "headers"), "file_name")
        .withColumn("fields", fields)
        .withColumn("texts", transform(selected_fields, normalize_nulls))
    )
    parsed = tokenized.select(
        *source_columns,
        (size("fields") == col("width")).alias("well_shaped"),
        size(array_compact("texts")).alias("given"),
        *[
            _parse_column(get("texts", n), column, layout)
            for n, column in enumerate(columns)
        ],
    )
    parsed_count = sum(isnotnull(column.name).cast("int") for column in columns)
    status = (
        when(~col("well_shaped"), BAD_SHAPE)
        .when(parsed_count < col("given"), BAD_VALUE)
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    values = [when(is_ok, col(column.name)).alias(column.name) for column in columns]
    return parsed.withColumn("status", status).select(
        *source_columns, "status", *values
    )


def _parse_column(text: Column, column: StructField, layout: Layout) -> Column:
    if column.name in layout.dates:
        return layout.parse_date(text).alias(column.name)
    return parse_value(text, column.dataType).alias(column.name)
