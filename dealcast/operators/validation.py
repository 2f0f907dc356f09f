"""Data quality rules that flag snapshot lines that training would drop or misinterpret."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, split, when

from dealcast.operators.joins import attach, split_by_duplicate_keys
from dealcast.operators.lines import LINE_KEY
from dealcast.workspace import materialize

VOLUME_TOLERANCE = 0.005

_ATTRIBUTE_COLUMNS = (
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
)
_LINE_ITEM_COLUMNS = ("product", "price", "amount", "volume")


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def validate_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that a line violates, or null if it is valid.

    Only lines with a potentially duplicate key are shuffled.
    """
    unique_df, duplicates_df = split_by_duplicate_keys(lines, LINE_KEY)
    duplicates_df = materialize(duplicates_df, "rival-lines")
    first_rows_df = duplicates_df.groupBy(*LINE_KEY).agg(
        F.min("row_no").alias("_first")
    )
    with_first_row_df = materialize(
        attach(duplicates_df, first_rows_df, LINE_KEY), "compared-lines"
    )
    known_stages_df = catalog.select("stage", lit(True).alias("_listed"))
    joined_df = unique_df.unionByName(with_first_row_df, allowMissingColumns=True).join(
        known_stages_df, "stage", "left"
    )
    volume_diff = F.abs(col("volume") - col("price") * col("amount"))
    rules = {
        "missing_attribute": _any_null(_ATTRIBUTE_COLUMNS),
        "missing_figure": _any_null(_LINE_ITEM_COLUMNS),
        "unknown_stage": isnotnull("stage") & isnull("_listed"),
        "volume_mismatch": volume_diff > VOLUME_TOLERANCE,
        "created_after_upload": col("created") > col("upload_date"),
        "repeated_key": col("row_no") > col("_first"),
    }
    rule_names = split(
        concat_ws(",", *[when(rule, name) for name, rule in rules.items()]), ","
    )
    violations = when(reduce(or_, rules.values()), rule_names)
    return joined_df.select(*lines.columns, violations.alias("broken_rules"))
