"""Test sample sizes, selection probabilities and independence from row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import concat, create_map, explode, lit

from dealcast.operators import sampling
from dealcast.plans import samples
from dealcast.schema import DEAL_KEY
from dealcast.sources.tables import read_table
from tests.building import table, collect_tuples


def assert_within_binomial_tolerance(count, trials, probability):
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def names(spark, num_deals):
    return spark.range(num_deals).select(concat(lit("deal "), "id").alias("name"), "id")


def get_holdout_names(split_df):
    return {row.name for row in split_df.filter("is_test").collect()}


@pytest.mark.parametrize(
    ("deals", "expected"), [(0, 0), (3, 0), (4, 1), (10, 3), (1230, 369)]
)
def test_exact_split_rounds_holdout_size_down(spark, deals, expected):
    assert (
        len(get_holdout_names(sampling.group_split(names(spark, deals), "name")))
        == expected
    )


def test_split_is_independent_of_row_order_duplicates_and_max_sorted_keys(
    spark, monkeypatch
):
    deals_df = names(spark, 20_000)
    baseline = get_holdout_names(sampling.group_split(deals_df, "name"))
    monkeypatch.setattr(sampling, "MAX_SORTED_KEYS", 1)
    shuffled_df = deals_df.union(deals_df.filter("id < 500")).repartition(7)
    assert get_holdout_names(sampling.group_split(shuffled_df, "name")) == baseline
    assert get_holdout_names(sampling.group_split(deals_df, "name", seed=1)) != baseline


def test_approximate_split_is_stable_when_deals_are_added(spark):
    small_holdout = get_holdout_names(
        sampling.group_split(names(spark, 500), "name", exact=False)
    )
    large_holdout = get_holdout_names(
        sampling.group_split(names(spark, 5000), "name", exact=False)
    )
    assert small_holdout == large_holdout & {f"deal {n}" for n in range(500)}
    assert_within_binomial_tolerance(len(large_holdout), 5000, 0.3)


def test_split_jobs(spark, medium_data, folder):
    lines_df = read_table(spark, medium_data, "snapshot_lines")
    exact_split = collect_tuples(samples.split_deals(spark, medium_data, folder.root))
    assert [row[:2] for row in exact_split] == collect_tuples(
        lines_df.groupBy(DEAL_KEY).count()
    )
    assert sum(row[2] for row in exact_split) == len(exact_split) * 3 // 10
    assert_within_binomial_tolerance(sum(row[2] for row in exact_split[:400]), 400, 0.3)
    approx_split = collect_tuples(
        samples.approx_split_deals(spark, medium_data)
        .groupBy(DEAL_KEY, "is_test")
        .count()
    )
    assert [(deal, count) for deal, _, count in approx_split] == [
        row[:2] for row in exact_split
    ]
    assert_within_binomial_tolerance(
        sum(is_test for _, is_test, _ in approx_split), len(approx_split), 0.3
    )


def test_deal_sample(spark, medium_data, rough_data):
    register_df = read_table(spark, medium_data, "deal_register")
    sampled_rows = collect_tuples(samples.sample_deals(spark, medium_data))
    assert [row[0] for row in sampled_rows] == list(range(1, 501))
    assert (
        len({row[1:] for row in sampled_rows} & set(collect_tuples(register_df))) == 500
    )
    assert (
        collect_tuples(sampling.sample_rows(register_df.repartition(5), DEAL_KEY, 500))
        == sampled_rows
    )
    all_deals = collect_tuples(read_table(spark, rough_data, "deal_register"))
    assert (
        collect_tuples(samples.sample_deals(spark, rough_data).drop("draw_no"))
        == all_deals
    )


def test_weighted_sample_matches_probabilities_without_replacement(spark):
    weights = {"a": 1, "b": 3, "c": 6, "none": 0}
    items = explode(create_map(*[lit(x) for pair in weights.items() for x in pair]))
    candidates_df = names(spark, 4000).select("name", items.alias("item", "weight"))
    sampled_df = sampling.weighted_sample_per_group(
        candidates_df, ["name"], "item", "weight", 2
    )
    sampled_items = [
        item for _, _, item in collect_tuples(sampled_df, "name", "draw_no", "item")
    ]
    pair_counts = Counter(zip(sampled_items[::2], sampled_items[1::2]))
    assert len(pair_counts) == 6
    for (first, second), count in pair_counts.items():
        assert_within_binomial_tolerance(
            count, 4000, weights[first] / 10 * weights[second] / (10 - weights[first])
        )


def test_product_sample(spark, rough_data):
    weights = Counter()
    for deal, product, amount in read_table(
        spark, rough_data, "deal_products"
    ).collect():
        weights[deal, product] += (amount or 0) if product is not None else 0
    candidate_counts = Counter(deal for deal, _ in +weights)
    sampled_rows = collect_tuples(samples.weighted_product_sample(spark, rough_data))
    expected_keys = [
        (deal, n + 1)
        for deal in sorted(candidate_counts)
        for n in range(min(3, candidate_counts[deal]))
    ]
    assert [row[:2] for row in sampled_rows] == expected_keys
    assert len({(deal, product) for deal, _, product, _ in sampled_rows}) == len(
        sampled_rows
    )
    assert all(
        weights[deal, product] == weight > 0
        for deal, _, product, weight in sampled_rows
    )


@pytest.mark.usefixtures("many_partitions")
def test_assignment_follows_highly_skewed_weights(spark):
    weights = {
        "large": 1000.5,
        "zero": 0.0,
        **{f"small {n}": 0.25 for n in range(3000)},
    }
    choices_df = table(spark, "choice string, weight double", weights.items())
    assigned_df = sampling.weighted_assign(
        names(spark, 9000), "name", choices_df, "choice", "weight"
    )
    rows = collect_tuples(assigned_df, "id", "choice")
    counts = Counter(choice for _, choice in rows)
    assert [row_id for row_id, _ in rows] == list(range(9000))
    assert "zero" not in counts and len(counts) > 2000
    assert_within_binomial_tolerance(
        counts["large"], 9000, 1000.5 / sum(weights.values())
    )


def test_assignment_is_null_when_choices_are_empty(spark):
    choices_df = table(spark, "choice string, weight double", [])
    assigned_df = sampling.weighted_assign(
        names(spark, 2), "name", choices_df, "choice", "weight"
    )
    assert collect_tuples(assigned_df, "id", "choice") == [(0, None), (1, None)]


def test_owner_assignment(spark, medium_data):
    assignments = collect_tuples(samples.weighted_owner_assignment(spark, medium_data))
    register_df = read_table(spark, medium_data, "deal_register")
    assert [row[:2] for row in assignments] == collect_tuples(
        register_df, DEAL_KEY, "owner"
    )
    current_counts = Counter(owner for _, owner, _ in assignments if owner is not None)
    assigned_counts = Counter(owner for _, _, owner in assignments)
    assert set(assigned_counts) <= set(current_counts)
    for owner, count in current_counts.items():
        assert_within_binomial_tolerance(
            assigned_counts[owner], len(assignments), count / current_counts.total()
        )
