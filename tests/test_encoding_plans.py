"""Tests that encoding uses codegen and prunes columns before shuffles. All rows are synthetic."""

import re

import pytest

from dealcast.models.encoding import Encoding
from dealcast.workspace import materialize
from tests.building import override_settings, table, collect_tuples

SNAPSHOT_SCHEMA = (
    "snapshot_id int, owner string, customer string, volume double,"
    " product_counts map<string, long>"
)


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (n, f"O{n % 2}", f"C{n:03}", float(n), {"ab"[n % 2]: 2}) for n in range(101)
    ]
    return materialize(table(spark, SNAPSHOT_SCHEMA, values), "rows")


@pytest.fixture(scope="module")
def fitted(rows):
    return Encoding.fit(rows)


def test_scales_amounts_without_higher_order_functions(rows, fitted, capsys):
    features_df = fitted.features(rows, ["snapshot_id"]).select(
        "snapshot_id", "amounts"
    )
    amounts = dict(features_df.collect())
    assert amounts[0] == [(1, 1.0)]
    assert amounts[25] == [(0, 0.25), (2, 1.0)]
    features_df.explain()
    assert not re.search("lambdafunction", capsys.readouterr().out)


def test_inline_encoded_string_columns_are_not_shuffled(spark, rows, fitted, capsys):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        entries_df = fitted.classifier_entries(rows, ["snapshot_id"])
        entries_df.explain("formatted")
        actual = collect_tuples(
            entries_df.filter("snapshot_id = 75"), "feature", "feature_value"
        )
    assert actual == [
        ("customer=C075", 1),
        ("owner=O1", 1),
        ("product=b", 1),
        ("volume", 0.75),
    ]
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "customer#" in shuffle_inputs
    assert "owner#" not in shuffle_inputs
