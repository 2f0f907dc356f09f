"""Test that physical query plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rand, when

from dealcast.jobs import JOBS
from dealcast.operators.joins import attach
from dealcast.operators.snapshots import build_full_snapshots
from dealcast.schema import DEAL_KEY, SNAPSHOT_LINES
from tests.building import make_line, override_settings

# Lower the thresholds so Spark treats a few megabytes as a skewed join of two large tables.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame in which one deal accounts for a third of the rows."""
    deal = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("string")
    columns = {
        "op_opportunity": deal,
        "dt_date": concat(deal, lit(".")),
        "noise": rand(1),
    }
    with override_settings(spark, LARGE_INPUT_SETTINGS):
        yield spark.range(90_000, numPartitions=8).withColumns(columns)


def test_joining_aggregate_on_hot_key_uses_skew_join(lopsided, plan_of):
    joined_df = attach(
        lopsided, lopsided.groupBy("op_opportunity").count(), ["op_opportunity"]
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "opportunity_snapshots",
        "deal_timing",
        "roc_curve",
        "best_models",
        "weighted_owner_assignment",
        "fill_missing_uploads",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_data, plan_of, name):
    plan = plan_of(JOBS[name](spark, small_data))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(JOBS["first_closed_lines"](spark, small_data), "formatted")
    assert re.search(r"PushedFilters: .*In\(stage, \[Lost,Won\]\)", plan)
    assert "industry" not in plan


def test_snapshots_scan_lines_once_and_use_skew_join(spark, lopsided, plan_of):
    derived_exprs = {
        "row_no": "id",
        DEAL_KEY: "op_opportunity",
        "volume": "noise",
        "owner": "string(noise)",
    }
    literal_cols = {name: lit(value) for name, value in make_line("any", 0).items()}
    history_df = lopsided.withColumns(
        literal_cols | {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )
    history_df = history_df.select(*SNAPSHOT_LINES.names)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    snapshots_df = build_full_snapshots(
        history_df.mapInArrow(count_rows, history_df.schema)
    )
    assert snapshots_df.toArrow().num_rows == rows_scanned.value == 90_000
    assert "skew=true" in plan_of(snapshots_df)


def test_top_n_per_group_uses_partial_window_group_limit(spark, small_data, plan_of):
    plan = plan_of(JOBS["weighted_product_sample"](spark, small_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_pseudonym_join_avoids_sort(spark, small_data, plan_of):
    with override_settings(spark, LARGE_INPUT_SETTINGS):
        assert "Sort" not in plan_of(JOBS["pseudonymize_customers"](spark, small_data))
