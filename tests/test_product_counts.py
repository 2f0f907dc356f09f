"""Test that pivoting common product counts reduces intermediate rows without changing snapshots."""

import re

import pytest

from dealcast.operators import snapshots
from dealcast.operators.training import materialize_snapshots
from dealcast.workspace import materialize
from tests.building import make_line, lines, collect_tuples


@pytest.mark.parametrize("common", [[], ["a", "unsold"], ["a", "b", "c"]])
def test_counts_do_not_depend_on_which_products_are_common(spark, common):
    history = [
        *[make_line("A", 0, product=product) for product in ("a", "a", "b", None)],
        make_line("A", 0, product="c", owner="Owner_2"),
        make_line("A", 0, product="a", owner=None),
        make_line("A", 1, product="a"),
        make_line("B", 0, product=None),
        make_line("B", 1, product=None),
        make_line("B", 1, product=None, owner=None),
    ]
    snapshots_df = snapshots.build_full_snapshots(lines(spark, history), common)
    product_counts = {"a": 3, "b": 1, "c": 1}
    expected = [
        (0, product_counts),
        (4, product_counts),
        (6, {"a": 1}),
        (7, {}),
        (8, {}),
    ]
    assert collect_tuples(snapshots_df, "snapshot_id", "product_counts") == expected


def test_common_products_aggregate_to_one_row_per_upload(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        return materialized.setdefault(label, materialize(df, label))

    monkeypatch.setattr(snapshots, "materialize", materialize_spy)
    materialize_snapshots(
        lines(
            spark,
            [
                make_line("A", n, product=product)
                for n in range(3)
                for product in "abcd"
            ],
        )
    )
    assert materialized["line-sums"].count() == 3


@pytest.mark.parametrize("products, most", [(16, 15), (32, 3)])
def test_counts_are_bit_packed_for_shuffle_unless_they_overflow(
    spark, capsys, products, most
):
    common = [f"p{n}" for n in range(products)]
    expected_counts = [
        dict.fromkeys(common, most),
        {"p0": most + 1, "p1": 1},
        {common[-1]: most + 1},
    ]
    history = [
        make_line("A", week_number, product=product)
        for week_number, counts in enumerate(expected_counts)
        for product, count in counts.items()
        for _ in range(count)
    ]
    snapshots_df = snapshots.build_full_snapshots(lines(spark, history), common)
    assert [
        counts
        for _, counts in collect_tuples(snapshots_df, "snapshot_id", "product_counts")
    ] == expected_counts
    snapshots_df.explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "stage_simple#" not in exchange_inputs
    assert "_packed#" in exchange_inputs
