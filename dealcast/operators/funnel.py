"""Sales funnel metrics: stage distributions and transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from dealcast.functions.stages import LOST, WON, is_open
from dealcast.schema import DEAL_KEY
from dealcast.workspace import checkpoint

WEEKS_PER_YEAR = 52


def stage_funnel(lines_df: DataFrame) -> DataFrame:
    """Count lines per stage and upload date, filling missing combinations with 0.

    The per-stage and global collections are bounded at one entry per calendar date.
    """
    counts_df = checkpoint(lines_df.groupBy("upload_date", "stage").count())
    by_date = map_from_entries(collect_list(struct("upload_date", "count")))
    stages_df = (
        counts_df.filter(isnotnull("stage"))
        .groupBy("stage")
        .agg(by_date.alias("by_date"))
    )
    upload_dates = counts_df.agg(collect_set("upload_date")).scalar()
    grid_df = stages_df.withColumn("calendar", upload_dates).withColumn(
        "upload_date", explode("calendar")
    )
    line_count = zeroifnull(try_element_at("by_date", "upload_date"))
    return grid_df.select("upload_date", "stage", line_count.alias("line_count"))


def stage_transition_matrix(
    lines_df: DataFrame, catalog_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute weekly transition counts (``moves``) and probabilities (``share``) from open stages.

    Each transition is counted once per deal and upload, regardless of the number of lines.
    """
    transitions_df = (
        lines_df.filter(is_open("last_stage"))
        .join(catalog_df, "stage", "left_semi")
        .join(
            catalog_df.select(col("stage").alias("last_stage")),
            "last_stage",
            "left_semi",
        )
        .withColumnsRenamed({"last_stage": "from_stage", "stage": "to_stage"})
        .groupBy(*by, "from_stage", "to_stage")
        .agg(count_distinct(DEAL_KEY, "upload_date").alias("moves"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy(*by, "from_stage"))
    return transitions_df.withColumn("share", col("moves") / total_outgoing)


def stage_absorption(
    matrix_df: DataFrame, by: Sequence[str], weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Iterate the Markov chain for ``weeks`` steps from each stage with outgoing transitions.

    Returns the win and loss probabilities and the expected weeks spent open. Stages without
    outgoing transitions are absorbing. A matrix has at most the catalog size squared in entries,
    so each one is evaluated within a single row.
    """
    outgoing_df = matrix_df.groupBy(*by, "from_stage").agg(
        collect_list(struct("to_stage", "share")).alias("exits")
    )
    chains_df = outgoing_df.groupBy(*by).agg(
        map_from_entries(collect_list(struct("from_stage", "exits"))).alias("chain")
    )
    zeros = lit([0.0, 0.0, 0.0])

    def advance_week(stage_metrics: Column, elapsed_weeks: Column) -> Column:
        def get_metrics(stage: Column) -> Column:
            absorbing_metrics = (
                when(stage == WON, lit([1.0, 0.0, 0.0]))
                .when(stage == LOST, lit([0.0, 1.0, 0.0]))
                .otherwise(array(lit(0.0), lit(0.0), elapsed_weeks))
            )
            return coalesce(try_element_at(stage_metrics, stage), absorbing_metrics)

        def add_transition(acc: Column, transition: Column) -> Column:
            return zip_with(
                acc,
                get_metrics(transition["to_stage"]),
                lambda a, b: a + transition["share"] * b,
            )

        initial = lit([0.0, 0.0, 1.0])
        return transform_values(
            "chain",
            lambda _, transitions: aggregate(transitions, initial, add_transition),
        )

    stage_metrics = aggregate(
        sequence(lit(0), lit(weeks - 1)),
        transform_values("chain", lambda _stage, _transitions: zeros),
        advance_week,
    )
    metric_names = ("win_chance", "loss_chance", "open_weeks")
    stages_df = chains_df.select(*by, explode(stage_metrics).alias("stage", "outlook"))
    return stages_df.select(
        *by,
        "stage",
        *[col("outlook")[i].alias(name) for i, name in enumerate(metric_names)]
    )


def stage_calibration(train_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare each stage's assumed win probability and days to close with the observed values.

    The median is computed from counts per whole day, whose number is bounded by the date range.
    """
    snapshot_stats_df = train_df.groupBy("stage").agg(
        count("*").alias("snapshots"),
        avg("label").alias("win_rate"),
        avg("expected_closing").alias("mean_expected_closing"),
        median("days_to_close").alias("median_days_to_close"),
    )
    deals_df = train_df.select("stage", DEAL_KEY, "label").distinct()
    deal_stats_df = deals_df.groupBy("stage").agg(
        count("*").alias("deals"), avg("label").alias("deal_win_rate")
    )
    return (
        snapshot_stats_df.join(deal_stats_df, "stage")
        .join(catalog_df, "stage")
        .select(
            "stage",
            "snapshots",
            "deals",
            "stage_probability",
            "win_rate",
            "deal_win_rate",
            "default_days",
            "mean_expected_closing",
            "median_days_to_close",
        )
    )
