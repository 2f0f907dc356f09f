"""Tests for cleaning CRM exports."""

import pytest
from dealcast.operators.lines import (
    filter_status,
    first_closed_row,
    keep_closing_transitions,
)
from dealcast.plans import deliveries, histories
from dealcast.schema import STAGE_EXPORT
from dealcast.sources.tables import read_table, standard_aliases, standard_catalog
from tests.building import (
    make_line,
    lines,
    make_movement,
    movements,
    table,
    collect_tuples,
)

STAGES = [
    ("A", "3.1.2019", "2. Prospect & Account Building"),
    ("A", "3.1.2019", "2. Prospect & Account Building"),
    ("A", "10.1.2019", "On Hold"),
    ("A", "17.1.2019", "Closed Won"),
    ("A", "tbd", "7. Closing"),
    ("B", "3.1.2019", "Closed Won"),
    ("C", "3.1.2019", "7. Closing"),
    ("C", "3.1.2019", "6. Final bid and negotiation"),
    ("C", "3.1.2019", None),
    (None, "3.1.2019", "7. Closing"),
]
ROWS_AND_EXPECTED_RESULTS = [
    (make_movement("A", "3.1.2019"), "kept", 1, 1),
    (make_movement("A", "3.1.2019", created_on="1.1.2019"), "duplicate", 1, 0),
    (make_movement("A", "17.1.2019"), "repeated_close", 1, 0),
    (make_movement("A", "10.1.2019"), "kept", 1, 1),
    (make_movement("A", "17.1.2019", product_code=None), "kept", 1, 1),
    (make_movement("A", "tbd"), "bad_date", 1, 0),
    (make_movement("A", "03.01.2019"), "no_stage", 0, 0),
    (make_movement("B", "3.1.2019"), "never_opened", 1, 0),
    (make_movement("C", "3.1.2019", estimated_close="soon"), "kept", 2, 2),
    (make_movement(None, "3.1.2019"), "no_stage", 0, 0),
]


def test_lost_then_won_deal_has_two_transitions_and_one_first_close(spark):
    history = [
        make_line("A", 2, "Won", last_stage="Lost"),
        make_line("A", 3, "Won", last_stage="Won"),
        make_line("A", 1, "Lost", last_stage=None),
    ]
    history_df = lines(spark, history)
    assert collect_tuples(keep_closing_transitions(history_df), "row_no") == [
        (0,),
        (2,),
    ]
    assert collect_tuples(
        first_closed_row(history_df), "row_no", "expected_closing"
    ) == [(2, 0)]


def test_rejects_unknown_status(spark):
    with pytest.raises(ValueError, match="open, closed, won, lost"):
        filter_status(lines(spark, []), "pending")


def test_standard_stage_tables_match_sample_data(spark, catalog, aliases):
    assert collect_tuples(standard_catalog(spark)) == collect_tuples(catalog)
    assert collect_tuples(standard_aliases(spark)) == collect_tuples(aliases)


def test_validation_splits_all_lines_into_valid_and_quarantined(
    spark, rough_data, folder
):
    violations_df = deliveries.validate_snapshot_lines(spark, rough_data, folder.root)
    valid_df, quarantined_df = (
        spark.read.parquet(folder.path(name)) for name in ("sound_lines", "quarantine")
    )
    combined_df = valid_df.unionByName(quarantined_df.drop("broken_rules"))
    assert collect_tuples(combined_df) == collect_tuples(
        read_table(spark, rough_data, "snapshot_lines")
    )
    assert collect_tuples(quarantined_df, "row_no") == collect_tuples(
        violations_df.select("row_no").distinct()
    )


def test_never_opened_and_remaining_line_counts_sum_to_total(spark, rough_data, folder):
    never_opened = histories.never_opened_deals(
        spark, rough_data, folder.root
    ).collect()
    remaining_count = spark.read.parquet(folder.path("remaining_lines")).count()
    total_count = read_table(spark, rough_data, "snapshot_lines").count()
    assert (
        remaining_count + sum(deal.line_count for deal in never_opened) == total_count
    )
