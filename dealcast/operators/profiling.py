"""Column profiling: value frequencies and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from dealcast.operators.ordering import running_totals
from dealcast.workspace import checkpoint

QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
MAX_LEVEL_ROWS = 20

# A KLL sketch of this size has a rank error of at most 0.02%, with 99% confidence.
_SKETCH_SIZE = 2**14
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 1024

_NUMERIC_PROFILE_COLUMNS = (
    "column_name",
    "value_count",
    "null_count",
    "minimum",
    "lower_quartile",
    "median",
    "mean",
    "upper_quartile",
    "maximum",
)


def profile_categories(
    df: DataFrame, columns: Sequence[str], max_rows: int = MAX_LEVEL_ROWS
) -> DataFrame:
    """Return up to ``max_rows`` value counts per string column, combining the least frequent.

    ``kind`` is ``level`` for a single value, ``null`` for nulls and ``other`` for the combined row.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "level")
    counts_df = checkpoint(unpivoted_df.groupBy("column_name", "level").count())
    totals_df = counts_df.groupBy("column_name").agg(
        count("*").alias("distinct_values"), F.sum("count").alias("total")
    )
    # Rank nulls first so that they always get a row. Each task shuffles only its local top rows.
    rank_window = Window.partitionBy("column_name").orderBy(
        isnotnull("level"), desc("count"), "level"
    )
    rank = col("place")
    top_df = counts_df.withColumn("place", row_number().over(rank_window)).filter(
        rank <= max_rows
    )
    is_other = (rank == max_rows) & (col("distinct_values") > max_rows)
    remaining_count = col("total") - F.sum("count").over(
        Window.partitionBy("column_name")
    )
    return top_df.join(totals_df, "column_name").select(
        "column_name",
        when(is_other, "other")
        .when(isnull("level"), "null")
        .otherwise("level")
        .alias("kind"),
        when(~is_other, col("level")).alias("level"),
        (col("count") + when(is_other, remaining_count).otherwise(0)).alias(
            "row_count"
        ),
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` as doubles, converting dates to days since 1970-01-01."""

    def to_double(name: str) -> Column:
        is_date = isinstance(df.schema[name].dataType, DateType)
        return (unix_date(name) if is_date else col(name)).cast("double").alias(name)

    return df.select(*map(to_double, columns))


def _exact_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Interpolate quantiles from the running counts of a column's distinct values."""

    def value_at(rank: Column) -> Column:
        return F.min(when(col("running_present") > rank, col("value")))

    quantiles = []
    for name, probability in probabilities.items():
        rank = probability * (col("total_present") - 1)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        quantiles.append((lower + F.max(rank % 1) * (upper - lower)).alias(name))
    return quantiles


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles for each numeric or date column.

    Distinct values are counted and then ranked in parallel; no task holds a whole column.
    """
    unpivoted_df = _cast_to_double(df, columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("value").alias("present"), count("*").alias("size")
    )
    cumulative_df = running_totals(
        counts_df, ["value"], ["present"], by=["column_name"]
    )
    profile_df = cumulative_df.groupBy("column_name").agg(
        F.sum("present").alias("value_count"),
        F.sum(expr("size - present")).alias("null_count"),
        F.min("value").alias("minimum"),
        try_divide(F.sum(expr("value * present")), F.sum("present")).alias("mean"),
        F.max("value").alias("maximum"),
        *_exact_quantiles(QUARTILES),
    )
    names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    result_df = names_df.join(profile_df, "column_name", "left").fillna(
        0, ["value_count", "null_count"]
    )
    return result_df.select(*_NUMERIC_PROFILE_COLUMNS)


def approx_profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``profile_numbers`` in a single pass, with a quartile rank error of about 0.02%.

    The sketches are randomized, so quartiles may differ by that much from run to run.
    """

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("present"),
            count_if(isnull(name)).alias("missing"),
            F.min(name).alias("least"),
            F.sum(name).alias("total"),
            F.max(name).alias("greatest"),
            kll_sketch_agg_double(name, _SKETCH_SIZE).alias("sketch"),
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        stats = col(name)
        value_count = F.sum(stats.present)
        sketch = kll_merge_agg_double(stats.sketch, _SKETCH_SIZE)
        probabilities = lit(list(QUARTILES.values()))
        quartiles = when(
            value_count > 0, kll_sketch_get_quantile_double(sketch, probabilities)
        )
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(value_count).alias("value_count"),
            zeroifnull(F.sum(stats.missing)).alias("null_count"),
            F.min(stats.least).alias("minimum"),
            try_divide(F.sum(stats.total), value_count).alias("mean"),
            F.max(stats.greatest).alias("maximum"),
            *[quartiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)],
        )

    numeric_df = _cast_to_double(df, columns).withColumn(
        "_part", spark_partition_id() % _MERGE_GROUPS
    )
    partial_stats_df = numeric_df.groupBy("_part").agg(
        *map(build_partial_stats, columns)
    )
    profiles_df = partial_stats_df.agg(
        array(*map(merge_partial_stats, columns)).alias("profiles")
    )
    return profiles_df.select(inline("profiles")).select(*_NUMERIC_PROFILE_COLUMNS)
