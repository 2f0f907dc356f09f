"""Read documents, build their keys and join results back while preserving extra columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    transform,
    xxhash64,
)

from dealcast.sources import files
from dealcast.workspace import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOCUMENT_KEY = ["doc_id", "text_key"]

MAX_VOCABULARY_BYTES = 64 * 2**20

# Typical Parquet row group size, and the minimum partition size that justifies a task.
_ROW_GROUP_BYTES = 128 * 2**20
_LEAST_PART_BYTES = 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` or ``pages``, repartitioning small tables for parallelism.

    A small file is one row group, which only one task can read. A table with so few such files that
    most cores would idle is repartitioned and materialized first. Other tables are read in place.
    """
    df = read_corpus_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    input_files = df.inputFiles()
    if 2 * len(input_files) > parallelism:
        return df
    file_sizes = [files.size(spark, path) for path in input_files]
    n_partitions = min(parallelism, sum(file_sizes) // _LEAST_PART_BYTES)
    if n_partitions <= len(input_files) or max(file_sizes) > _ROW_GROUP_BYTES:
        return df
    return materialize(df.repartition(n_partitions), name)


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to be sent to every task."""
    if files.size(spark, path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return files.read_bytes(spark, path)


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty(column)`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def text_key() -> Column:
    """Return the text hash used in ``DOCUMENT_KEY``."""
    return xxhash64(text_or_empty()).alias("text_key")


def document_sort_order() -> list[Column]:
    """Return sort columns that order by ascending id, nulls last, and break ties by text hash."""
    return [isnull("doc_id").alias("has_no_id"), *map(col, DOCUMENT_KEY)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it in array functions."""
    return transform(array(value), func)[0]


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"


def _packed_key(*key_cols: Column | str) -> Column:
    """Pack ``DOCUMENT_KEY`` into a struct of fixed type, so a join can reuse a shuffle on it."""
    return struct(*key_cols).cast("struct<doc_id:bigint,text_key:bigint>")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same names."""
    temp_col = _temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``DOCUMENT_KEY``, onto ``docs``.

    Both sides reach the join through plain shuffles, so adaptive execution can split a skewed key.
    """
    key_col = _temp_column_name()
    result_col = _temp_column_name()
    fields = [name for name in results.columns if name not in DOCUMENT_KEY]
    packed = results.select(
        _packed_key(*DOCUMENT_KEY).alias(key_col), struct(*fields).alias(result_col)
    )
    joined = docs.withColumn(key_col, _packed_key("doc_id", text_key())).join(
        packed, key_col, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(key_col, result_col)


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, for each ``DOCUMENT_KEY`` in ``selected``.

    A hash of the other columns breaks ties between rows with the same id and text. Each task
    partially deduplicates these rows before the shuffle.
    """
    key_col = _temp_column_name()
    order_col = _temp_column_name()
    metadata_json = to_json(struct("*").dropFields("text"))
    keyed = docs.withColumns(
        {key_col: _packed_key("doc_id", text_key()), order_col: xxhash64(metadata_json)}
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    deduplicated = keyed.withColumn(order_col, row_number).filter(col(order_col) == 1)
    selected_keys = selected.select(_packed_key(*DOCUMENT_KEY).alias(key_col))
    return deduplicated.join(selected_keys, key_col, "left_semi").drop(
        key_col, order_col
    )


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared scratch directory, free its shuffle files and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    cleanup_was_off = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    if cleanup_was_off:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if cleanup_was_off:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
    return spark.read.schema(df.schema).parquet(path)
