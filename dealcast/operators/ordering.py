"""Order-dependent computations over groups of any size.

A plain window sorts each group in one task. These operators split the sort order into ranges of
bounded size, process each range independently, and propagate only one value per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from dealcast.functions.names import quoted_col
from dealcast.operators.joins import attach
from dealcast.workspace import checkpoint, materialize

RANGE_ID = "_slice"

# A series of up to this many rows is sorted in a single window partition.
MAX_SERIES_ROWS = 2**16

Order = Sequence[Column | str]


def partition_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``rows`` evenly by ``order``, adding the partition index as ``RANGE_ID``.

    Range boundaries are sampled, so checkpoint the result before using it more than once.
    """
    return rows.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())


def sum_preceding_ranges(value_col: Column | str, by: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding ranges; expects one row per group and range."""
    window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def number_rows(
    rows: DataFrame, order: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sort ``rows`` by ``order`` and add consecutive row numbers starting at 0.

    Numbering restarts in each ``by`` group. One offset per partition and group is broadcast, so
    ``by`` must have a small, fixed cardinality (column names, for example).
    """
    id_cols = {
        RANGE_ID: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*by, *order).withColumns(id_cols))
    offsets_df = (
        sorted_df.groupBy(*by, RANGE_ID)
        .agg(count("*").alias("size"), F.min(output_col).alias("first"))
        .select(
            *by,
            RANGE_ID,
            (sum_preceding_ranges("size", by) - col("first")).alias("_offset"),
        )
    )
    joined_df = attach(sorted_df, broadcast(offsets_df), [*by, RANGE_ID])
    return joined_df.select(
        *map(quoted_col, rows.columns),
        (col(output_col) + col("_offset")).alias(output_col),
    )


def running_totals(
    rows: DataFrame, order: Order, values: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<value>`` and the group total ``total_<value>``.

    Rows must be unique on ``by`` and ``order``, as they are after grouping by those columns.
    """
    partitioned_df = checkpoint(partition_by_range(rows, [*by, *order]))
    range_sums_df = partitioned_df.groupBy(*by, RANGE_ID).agg(
        *[F.sum(value).alias(value) for value in values]
    )
    offsets_df = range_sums_df.select(
        *by,
        RANGE_ID,
        *[
            sum_preceding_ranges(value, by).alias(f"running_{value}")
            for value in values
        ],
        *[
            F.sum(value).over(Window.partitionBy(*by)).alias(f"total_{value}")
            for value in values
        ],
    )
    running_window = (
        Window.partitionBy(*by, RANGE_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{value}": col(f"running_{value}") + F.sum(value).over(running_window)
        for value in values
    }
    return (
        attach(partitioned_df, offsets_df, [*by, RANGE_ID])
        .withColumns(running_cols)
        .drop(RANGE_ID)
    )


def with_lag(
    rows: DataFrame,
    value_col: str,
    output_col: str,
    series_keys: Sequence[str],
    block_cols: Order,
    order: Order,
) -> DataFrame:
    """Add the previous ``value_col`` in each series as ``output_col``; null on the first row.

    A series is sorted by ``block_cols`` and then ``order``, and blocks must be of bounded size.
    Short series are sorted in one shuffle. The few long ones are sorted per block, which takes two.
    """
    sizes_df = rows.groupBy(*series_keys).agg(
        (count("*") > MAX_SERIES_ROWS).alias("_is_long")
    )
    long_keys_df = broadcast(
        materialize(sizes_df.filter("_is_long").select(*series_keys), "long-series")
    )
    window = Window.partitionBy(*series_keys).orderBy(*block_cols, *order)
    short_series_df = attach(rows, long_keys_df, series_keys, "left_anti").withColumn(
        output_col, lag(value_col).over(window)
    )
    if long_keys_df.isEmpty():
        return short_series_df
    long_series_df = attach(rows, long_keys_df, series_keys, "left_semi")
    return short_series_df.union(
        _lag_by_block(
            long_series_df, value_col, output_col, series_keys, block_cols, order
        )
    )


def _lag_by_block(
    rows: DataFrame,
    value_col: str,
    output_col: str,
    series_keys: Sequence[str],
    block_cols: Order,
    order: Order,
) -> DataFrame:
    """Compute the lag within each block, then across blocks using only their first and last rows."""
    block_window = Window.partitionBy(*series_keys, "_block").orderBy(*order)
    flagged_df = rows.withColumn("_block", struct(*block_cols)).withColumns(
        {
            output_col: lag(value_col).over(block_window),
            "_is_first": lag(lit(False), default=True).over(block_window),
            "_is_last": lead(lit(False), default=True).over(block_window),
        }
    )
    interior_block = when(~col("_is_first") & ~col("_is_last"), col("_block"))
    boundary_window = Window.partitionBy(*series_keys, interior_block).orderBy(
        "_block", *order
    )
    lag_value = when(col("_is_first"), lag(value_col).over(boundary_window)).otherwise(
        col(output_col)
    )
    return flagged_df.withColumn(output_col, lag_value).drop(
        "_block", "_is_first", "_is_last"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``, deduplicating map-side before the shuffle."""
    return _reduce_by_key(
        rows, keys, min_by(_non_key_struct(rows, keys), struct(*order))
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order``, deduplicating map-side before the shuffle."""
    return _reduce_by_key(
        rows, keys, max_by(_non_key_struct(rows, keys), struct(*order))
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[quoted_col(name) for name in rows.columns if name not in keys])


def _reduce_by_key(rows: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    aggregated_df = rows.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated_df.select(*keys, "_row.*").select(*map(quoted_col, rows.columns))
