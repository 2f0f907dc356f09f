"""Operators on snapshot lines: one row per deal, product and upload."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    equal_null,
    explode,
    lead,
    lit,
    shiftright,
)

from dealcast.functions.dates import weekly_offsets
from dealcast.functions.stages import FIRST_STAGE, is_closed, is_lost, is_open, is_won
from dealcast.operators.joins import attach, split_by_duplicate_keys
from dealcast.operators.ordering import (
    first_per_key,
    last_per_key,
    number_rows,
    with_lag,
)
from dealcast.schema import DEAL_KEY

SERIES_KEY = (DEAL_KEY, "product")
LINE_KEY = (*SERIES_KEY, "upload_date")

_STATUS_PREDICATES = {
    "open": is_open,
    "closed": is_closed,
    "won": is_won,
    "lost": is_lost,
}

# Lines with the same series key and date are sorted in blocks of 2 ** 20 row numbers.
_BLOCK_BITS = 20


def filter_status(df: DataFrame, status: str) -> DataFrame:
    """Filter rows by status: ``open``, ``closed``, ``won`` or ``lost``."""
    if status not in _STATUS_PREDICATES:
        raise ValueError(
            f"status must be one of {', '.join(_STATUS_PREDICATES)}, not {status!r}"
        )
    return df.filter(_STATUS_PREDICATES[status]())


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sort_snapshots(lines: DataFrame, index: str | None = None) -> DataFrame:
    """Sort by upload, deal, product and input order; prepend row numbers as ``index`` if given."""
    sort_cols = ["upload_date", DEAL_KEY, asc_nulls_last("product"), "row_no", "stage"]
    if index is None:
        return lines.orderBy(*sort_cols)
    return number_rows(lines, sort_cols, index).select(index, *lines.columns)


def filter_latest_upload(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter ``df`` to the latest upload date in ``lines``."""
    latest_date = lines.agg(F.max("upload_date")).first()[0]
    return df.filter(col("upload_date") == lit(latest_date))


def keep_closing_transitions(lines: DataFrame) -> DataFrame:
    """Drop closed lines whose stage is unchanged from the previous week."""
    return lines.filter(is_open() | ~equal_null("stage", "last_stage"))


def first_closed_row(lines: DataFrame) -> DataFrame:
    """Return the earliest closed line per deal and product, with ``expected_closing`` set to 0."""
    closed_df = filter_status(lines, "closed")
    return first_per_key(
        closed_df, SERIES_KEY, ["upload_date", "row_no", "stage"]
    ).withColumn("expected_closing", lit(0))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by deal, product and upload, keeping the line with the highest ``row_no``.

    Only possible duplicates are shuffled.
    """
    unique_df, candidates_df = split_by_duplicate_keys(lines, LINE_KEY)
    return union_snapshots(unique_df, last_per_key(candidates_df, LINE_KEY, ["row_no"]))


def never_opened(lines: DataFrame) -> DataFrame:
    """Return deals that have only closed lines, with their line count, date range and win flag."""
    deals_df = lines.groupBy(DEAL_KEY).agg(
        count("*").alias("line_count"),
        F.min("upload_date").alias("first_upload"),
        F.max("upload_date").alias("last_upload"),
        bool_or(is_won()).alias("ever_won"),
        bool_and(is_closed()).alias("always_closed"),
    )
    return deals_df.filter("always_closed").drop("always_closed")


def drop_deals(lines: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Remove all lines of the given deals."""
    return attach(lines, deals_df.select(DEAL_KEY), [DEAL_KEY], "left_anti")


def drop_never_opened(lines: DataFrame) -> DataFrame:
    """Remove deals that have only closed lines, as they have no history to train on."""
    return drop_deals(lines, never_opened(lines))


def previous_stage(lines: DataFrame) -> DataFrame:
    """Set ``last_stage`` to the previous stage per deal and product, or ``FIRST_STAGE`` if null."""
    block_cols = ["upload_date", shiftright("row_no", _BLOCK_BITS)]
    lagged_df = with_lag(
        lines, "stage", "last_stage", SERIES_KEY, block_cols, ["row_no", "stage"]
    )
    return lagged_df.fillna({"last_stage": FIRST_STAGE})


def forward_fill(lines: DataFrame) -> DataFrame:
    """Forward-fill each product line weekly until its next upload; ``is_filled`` marks added rows.

    Lines are first deduplicated to one per date, so the date range bounds each window partition.
    """
    next_upload = lead("upload_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("upload_date")
    )
    spans_df = deduplicate_lines(lines).withColumn(
        "_until", coalesce(next_upload, date_add("upload_date", 1))
    )
    weekly_df = spans_df.withColumn(
        "_days", explode(weekly_offsets("upload_date", "_until"))
    )
    return weekly_df.withColumns(
        {"upload_date": date_add("upload_date", "_days"), "is_filled": col("_days") > 0}
    ).drop("_until", "_days")
