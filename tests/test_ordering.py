"""Tests that the distributed ordering operators match window functions across many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lit, nullif, row_number

from dealcast.operators import metrics, ordering
from dealcast.operators.profiling import profile_numbers
from tests import brute_force
from tests.building import table, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [
        (rng.choice(groups), position, rng.randrange(40), rng.randrange(2))
        for position in rng.sample(range(5000), 600)
    ]
    return table(
        spark, "grp string, place int, value int, label int", values
    ).repartition(5)


def test_row_numbers_are_contiguous_and_output_is_sorted(rows):
    numbered_rows = ordering.number_rows(rows, ["place"], "number").collect()
    assert [row.number for row in numbered_rows] == list(range(600))
    assert [row.place for row in numbered_rows] == sorted(
        row.place for row in numbered_rows
    )


def test_row_numbers_restart_in_each_group(rows):
    expected_col = row_number().over(Window.partitionBy("grp").orderBy("place")) - 1
    actual_df = ordering.number_rows(rows, ["place"], "number", by=["grp"])
    assert collect_tuples(actual_df) == collect_tuples(
        rows.withColumn("number", expected_col)
    )


def test_running_totals_match_window_sums(rows):
    by_group = Window.partitionBy("grp")
    expected_cols = [
        F.sum("value").over(w) for w in (by_group.orderBy(desc("place")), by_group)
    ]
    actual_df = ordering.running_totals(rows, [desc("place")], ["value"], by=["grp"])
    assert collect_tuples(actual_df) == collect_tuples(rows.select("*", *expected_cols))


@pytest.mark.parametrize("block_size", [1, 40, 10_000])
def test_preceding_value_whatever_the_block_size(rows, block_size):
    input_df = rows.withColumn("value", nullif(col("value") % 3, lit(0)))
    block_cols = [floor(col("place") / block_size)]
    actual_df = ordering.with_lag(
        input_df, "value", "before", ["grp"], block_cols, ["place"]
    )
    expected_col = lag("value").over(Window.partitionBy("grp").orderBy("place"))
    assert collect_tuples(actual_df) == collect_tuples(
        input_df.withColumn("before", expected_col)
    )


@pytest.mark.parametrize("block_size", [1, 40, 10_000])
def test_lag_handles_mixed_long_and_short_series(rows, block_size, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SERIES_ROWS", 150)
    test_preceding_value_whatever_the_block_size(rows, block_size)


def test_short_series_are_shuffled_once(rows, capsys):
    ordering.with_lag(rows, "value", "before", ["grp"], ["label"], ["place"]).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1


def test_auc_matches_brute_force_across_partitions(rows):
    groups = rows.fillna("none").toPandas().groupby("grp")
    expected = {
        name: brute_force.auc(group.label, group.value) for name, group in groups
    }
    actual_df = metrics.roc_auc(rows.fillna("none"), ["grp"], "value")
    assert dict(collect_tuples(actual_df, "grp", "auc")) == pytest.approx(expected)


def test_quartiles_are_exact_across_partitions(rows):
    profile = profile_numbers(rows, ["place"]).first()
    expected = rows.toPandas().place.quantile([0.25, 0.5, 0.75]).tolist()
    assert [profile.lower_quartile, profile.median, profile.upper_quartile] == expected
