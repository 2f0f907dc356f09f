"""Build weekly snapshot lines from a deal register and a stage change feed."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from dealcast.functions.dates import align_to_weekday, weekly_offsets
from dealcast.operators.joins import attach
from dealcast.operators.ordering import last_per_key
from dealcast.schema import DEAL_KEY, SNAPSHOT_LINES
from dealcast.workspace import checkpoint

HISTORY_COLUMNS = [name for name in SNAPSHOT_LINES.names if name != "row_no"]


def attach_prices(products_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add the list ``price`` (null if missing) and ``volume`` (price times amount)."""
    priced_df = products_df.join(
        prices_df.select("product", "price"), "product", "left"
    )
    return priced_df.withColumn("volume", col("price") * col("amount"))


def with_default_closing_days(deals_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add the stage's default days to close as ``expected_closing``, null if there is none."""
    defaults_df = catalog_df.select(
        "stage", col("default_days").alias("expected_closing")
    )
    return deals_df.join(defaults_df, "stage", "left")


def initial_product_lines(
    register_df: DataFrame,
    products_df: DataFrame,
    prices_df: DataFrame,
    catalog_df: DataFrame,
) -> DataFrame:
    """Return the priced product lines of registered deals, dated at their first upload."""
    deals_df = with_default_closing_days(register_df, catalog_df)
    lines_df = attach_prices(products_df, prices_df).join(deals_df, DEAL_KEY)
    return lines_df.withColumn("upload_date", align_to_weekday("created"))


def filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Drop stage changes with a null stage or date."""
    return changes_df.dropna(subset=["stage", "changed_on"]).select(
        DEAL_KEY, "change_id", "changed_on", "stage"
    )


def stage_spans(
    register_df: DataFrame, changes_df: DataFrame, end_date: datetime.date
) -> DataFrame:
    """Split each deal's uploads before ``end_date`` into stage intervals ``[since, before)``.

    ``entered_from`` is the stage at the upload preceding the interval. Changes are deduplicated to
    the latest per week before sorting, so window partitions are bounded by the number of weeks.
    """
    dated_df = filter_valid_changes(changes_df).withColumn(
        "week", align_to_weekday("changed_on")
    )
    weekly_df = last_per_key(dated_df, [DEAL_KEY, "week"], ["changed_on", "change_id"])
    events_df = register_df.select(DEAL_KEY, "stage").unionByName(
        weekly_df.select(DEAL_KEY, "stage", "week"), allowMissingColumns=True
    )
    starts_df = register_df.filter(isnotnull("created")).select(
        DEAL_KEY,
        align_to_weekday("created").alias("start"),
        col("stage").alias("registered_stage"),
    )
    deal_window = Window.partitionBy(DEAL_KEY).orderBy(asc_nulls_first("week"))
    valid_from = greatest("week", "start")
    entered_from = when(valid_from == col("start"), col("registered_stage")).otherwise(
        lag("stage").over(deal_window)
    )
    spans_df = events_df.join(starts_df, DEAL_KEY).select(
        DEAL_KEY,
        "stage",
        entered_from.alias("entered_from"),
        valid_from.alias("since"),
        least(lead(valid_from).over(deal_window), lit(end_date)).alias("before"),
    )
    return spans_df.filter("since < before")


def weekly_snapshots(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Expand each product line to one row per upload, with the deal's stage as of that upload.

    Lines are joined to whole spans, which are exploded into weeks only after the last shuffle.
    That shuffle has a fixed partition count, since its small input understates the downstream work.
    """
    spark = lines_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    joined_df = attach(
        lines_df.drop("stage", "upload_date"), spans_df, [DEAL_KEY], "inner"
    )
    line_spans_df = checkpoint(joined_df.repartition(num_partitions))
    weekly_df = line_spans_df.withColumn(
        "days", explode(weekly_offsets("since", "before"))
    )
    return weekly_df.withColumns(
        {
            "upload_date": date_add("since", "days"),
            "last_stage": expr("if(days = 0, entered_from, stage)"),
        }
    ).select(*HISTORY_COLUMNS)
