"""Aggregate product lines into deal snapshots with lifecycle timing."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode_outer,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from dealcast.functions.constants import typed_literal
from dealcast.functions.dates import DAYS_BETWEEN_UPLOADS
from dealcast.functions.names import quoted_col, quote_identifier
from dealcast.functions.stages import (
    LOST,
    OPEN,
    WON,
    is_closed,
    is_open,
    is_won,
    simplify_stage,
)
from dealcast.operators.joins import attach, split_by_duplicate_keys
from dealcast.operators.lines import keep_closing_transitions
from dealcast.schema import DEAL_KEY
from dealcast.workspace import materialize, repartition_small_input

DEAL_UPLOAD_KEY = (DEAL_KEY, "upload_date")

# Line-level columns. All other columns are deal attributes and form the snapshot grouping key.
_LINE_COLUMNS = ("row_no", "product", "price", "amount", "volume")

# Maximum number of products with bit-packed counts, and the number of lines sampled to pick them.
MAX_COMMON_PRODUCTS, _GLANCE_LINES = 32, 10_000

_PRODUCT_ENTRIES_TYPE = "array<struct<product:string,line_count:bigint>>"
_PRODUCT_COUNT_COLUMNS = ("_packed", "_large", "_other", "_mix")


def get_deal_attribute_columns(lines: DataFrame) -> list[str]:
    """Return the deal-level columns of ``lines``, including any custom columns."""
    return [name for name in lines.columns if name not in _LINE_COLUMNS]


def filter_usable_lines(lines: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Drop repeated closes and, unless ``keep_nulls``, lines with a null deal attribute."""
    filtered_df = keep_closing_transitions(lines)
    return (
        filtered_df
        if keep_nulls
        else _drop_null_attributes(filtered_df, get_deal_attribute_columns(lines))
    )


def _drop_null_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(map(quote_identifier, attributes)))


def _derived_columns() -> dict[str, Column]:
    """Return columns that can be derived from snapshot attributes and so need not be shuffled."""
    return {
        "stage_simple": simplify_stage(),
        "age_days": datediff("upload_date", "created"),
    }


def _line_aggregations() -> list[Column]:
    return [
        F.min("row_no").alias("snapshot_id"),
        *[expr.alias(name) for name, expr in _derived_columns().items()],
        F.count("*").alias("line_count"),
        zeroifnull(F.sum("volume")).alias("volume"),
    ]


def rollup_opportunities(lines: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Aggregate usable lines into snapshots, grouping by all deal attributes."""
    attributes = map(quoted_col, get_deal_attribute_columns(lines))
    return (
        filter_usable_lines(lines, keep_nulls)
        .groupBy(*attributes)
        .agg(*_line_aggregations())
    )


def estimate_common_products(lines: DataFrame) -> list[str]:
    """Estimate the most frequent products from the first lines. This only affects performance."""
    frequencies = Counter(
        row.product for row in lines.select("product").dropna().take(_GLANCE_LINES)
    )
    return sorted(
        product for product, _ in frequencies.most_common(MAX_COMMON_PRODUCTS)
    )


def _aggregate_line_groups(
    lines: DataFrame, common_products: Sequence[str]
) -> DataFrame:
    """Aggregate lines by all deal attributes in one scan, excluding repeated closes.

    Each group's line counts for ``common_products`` are encoded by ``_pack_counts``. Any
    ``_other`` product gets a separate row per deal and upload. This way lines are counted by
    product before the shuffle, and never collected.
    """
    attributes = get_deal_attribute_columns(lines)
    product_position = array_position(
        typed_literal(list(common_products), "array<string>"), col("product")
    )
    other_keys = when(col("_place") == 0, array(lit(None), "product"))
    masked_attributes = {
        name: when(isnull("_other"), quoted_col(name))
        for name in attributes
        if name not in DEAL_UPLOAD_KEY
    }
    count_exprs = [
        F.expr(f"count_if(_place = {i + 1}) as _count_{i}")
        for i in range(len(common_products))
    ]
    count_cols = [f"_count_{i}" for i in range(len(common_products))]
    aggregated_df = (
        repartition_small_input(keep_closing_transitions(lines))
        .withColumn("_place", product_position)
        .withColumn("_other", explode_outer(other_keys))
        .withColumns(masked_attributes)
        .groupBy(*map(quoted_col, attributes), "_other")
        .agg(*_line_aggregations(), *count_exprs)
        .withColumns(_pack_counts(count_cols))
    )
    return materialize(aggregated_df.drop(*count_cols), "line-sums")


def _bits_per_count(num_products: int) -> int:
    return 64 // max(num_products, 2)


def _pack_counts(count_cols: Sequence[str]) -> dict[str, Column]:
    """Bit-pack ``count_cols`` into ``_packed``, falling back to the ``_large`` array on overflow."""
    bits = _bits_per_count(len(count_cols))
    shifted = [f"shiftleft({name}, {i * bits})" for i, name in enumerate(count_cols)]
    has_overflow = f"({' | '.join(['0L', *count_cols])}) >= {2**bits}"
    return {
        "_packed": F.expr(" | ".join(["0L", *shifted])),
        "_large": when(F.expr(has_overflow), array(*count_cols).cast("array<bigint>")),
    }


def _product_entries(common_products: Sequence[str]) -> Column:
    """Decode a row of ``_aggregate_line_groups`` into ``(product, line_count)`` entries."""
    bits = _bits_per_count(len(common_products))
    placeholder = F.expr("struct('', 0L)")

    def unpack(index: int, product: str) -> Column:
        count = F.expr(f"shiftright(_packed, {index * bits}) & {2**bits - 1}")
        return when(count > 0, struct(lit(product), count)).otherwise(placeholder)

    unpacked_entries = array_remove(
        array(placeholder, *starmap(unpack, enumerate(common_products))), placeholder
    )
    overflow_entries = arrays_zip(
        typed_literal(list(common_products), "array<string>"), "_large"
    ).cast(_PRODUCT_ENTRIES_TYPE)
    return (
        when(
            isnotnull("_other"),
            array(struct("_other", "line_count")).cast(_PRODUCT_ENTRIES_TYPE),
        )
        .when(
            isnotnull("_large"),
            F.filter(overflow_entries, lambda entry: entry["line_count"] > 0),
        )
        .otherwise(unpacked_entries.cast(_PRODUCT_ENTRIES_TYPE))
    )


def _groups_to_snapshots(
    groups_df: DataFrame, attributes: Sequence[str], common_products: Sequence[str]
) -> DataFrame:
    """Keep the groups that are snapshots, adding ``_mix`` where a deal's upload has several groups.

    The product mix includes lines that the rollup drops for a null attribute. Most uploads of a
    deal are a single group that already holds its counts, so only the others are shuffled. They use
    a sort-merge join, since they can be as numerous as the snapshots even if their files are small.
    """
    unique_df, duplicates_df = split_by_duplicate_keys(groups_df, DEAL_UPLOAD_KEY)
    duplicates_df = materialize(duplicates_df, "shared-uploads")
    product_entry = when(isnotnull("product"), struct("product", "line_count"))
    mix_df = (
        duplicates_df.select(
            *DEAL_UPLOAD_KEY, inline_outer(_product_entries(common_products))
        )
        .groupBy(*DEAL_UPLOAD_KEY, "product")
        .agg(F.sum("line_count").alias("line_count"))
        .groupBy(*DEAL_UPLOAD_KEY)
        .agg(map_from_entries(collect_list(product_entry)).alias("_mix"))
    )
    joined_df = attach(
        _drop_null_attributes(duplicates_df, attributes),
        mix_df.hint("merge"),
        DEAL_UPLOAD_KEY,
    )
    return _drop_null_attributes(unique_df, attributes).unionByName(
        joined_df, allowMissingColumns=True
    )


def _with_product_counts(
    snapshots: DataFrame, common_products: Sequence[str]
) -> DataFrame:
    """Add the ``product_counts`` map. This widens rows, so it is best applied after any shuffle."""
    counts = coalesce("_mix", map_from_entries(_product_entries(common_products)))
    return snapshots.withColumn("product_counts", counts).drop(*_PRODUCT_COUNT_COLUMNS)


def attach_product_mix(
    lines: DataFrame, common_products: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``lines`` into snapshots with the ``product_counts`` for their deal and upload.

    Passing ``common_products`` improves performance.
    """
    snapshots = _groups_to_snapshots(
        _aggregate_line_groups(lines, common_products),
        get_deal_attribute_columns(lines),
        common_products,
    )
    return _with_product_counts(snapshots, common_products)


def product_list() -> Column:
    """Expand ``product_counts`` into a sorted array with one element per line."""
    repeated_products = transform(
        sort_array(map_entries("product_counts")),
        lambda entry: array_repeat(entry["key"], entry["value"].cast("int")),
    )
    return flatten(repeated_products)


def pivot_product_counts(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot line counts per deal and upload into one column per product.

    ``columns`` maps products to column names; unmapped products count as ``other_products``.
    """
    product = col("product")
    counts = [count_if(product == value).alias(name) for value, name in columns.items()]
    other_count = count_if(~product.isin(list(columns))).alias("other_products")
    return (
        lines.filter(product.isNotNull())
        .groupBy(*DEAL_UPLOAD_KEY)
        .agg(*counts, other_count)
    )


def summarize_deal_lifecycles(history_df: DataFrame) -> DataFrame:
    """Return the date range and outcome of each deal in ``history_df`` (snapshots or usable lines).

    A deal that was ever won counts as won, even if it was also lost.
    """
    last_close = F.max(when(is_closed(), col("upload_date")))
    outcome = (
        when(bool_or(is_won()), WON).when(last_close.isNotNull(), LOST).otherwise(OPEN)
    )
    return history_df.groupBy(DEAL_KEY).agg(
        F.min("upload_date").alias("first_seen"),
        F.max("upload_date").alias("last_seen"),
        last_close.eqNullSafe(F.max("upload_date")).alias("ends_closed"),
        outcome.alias("deal_outcome"),
    )


def with_timing(snapshots: DataFrame, lifecycles_df: DataFrame) -> DataFrame:
    """Add each snapshot's offset in days from the start or end of its deal, and the deal's outcome.

    Open snapshots get two targets. ``days_to_close`` counts the days to the deal's last
    snapshot. ``time_diff_to_close``, the default training target, adds one week and, if
    the deal ends closed, its whole lifetime.
    """
    return _add_timing_columns(attach(snapshots, lifecycles_df, [DEAL_KEY]))


def _add_timing_columns(snapshots_with_lifecycles: DataFrame) -> DataFrame:
    still_open = is_open()
    days_remaining = datediff("last_seen", "upload_date")
    days_elapsed = datediff("upload_date", "first_seen")
    lifetime = when(col("ends_closed"), days_elapsed + days_remaining).otherwise(0)
    timing_cols = {
        "offset_days": when(still_open, -days_remaining).otherwise(days_elapsed),
        "days_to_close": when(still_open, days_remaining),
        "time_diff_to_close": when(
            still_open, days_remaining + DAYS_BETWEEN_UPLOADS + lifetime
        ),
        "future_stage": when(still_open, col("deal_outcome")).otherwise("none"),
    }
    timed_df = snapshots_with_lifecycles.withColumns(timing_cols)
    return timed_df.drop("first_seen", "last_seen", "ends_closed", "deal_outcome")


def build_timed_snapshots(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` into snapshots and add lifecycle timing columns."""
    return with_timing(
        rollup_opportunities(lines),
        summarize_deal_lifecycles(filter_usable_lines(lines)),
    )


def build_full_snapshots(
    lines: DataFrame, common_products: Sequence[str] = ()
) -> DataFrame:
    """Return snapshots with timing and product mix; ``common_products`` improves performance.

    ``lines`` is scanned once. The final join is on the deal key and colocates each deal's
    snapshots, so that they compress well in subsequent writes and shuffles.
    """
    groups_df = _aggregate_line_groups(lines, common_products)
    attributes = get_deal_attribute_columns(lines)
    lifecycles_df = summarize_deal_lifecycles(
        _drop_null_attributes(groups_df, attributes)
    )
    timed_df = with_timing(
        _groups_to_snapshots(groups_df, attributes, common_products),
        lifecycles_df.hint("merge"),
    )
    return _with_product_counts(
        timed_df.withColumns(_derived_columns()), common_products
    )
