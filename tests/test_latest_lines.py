"""Tests that corrections replace earlier lines and that unique lines bypass deduplication."""

from unittest.mock import Mock

from dealcast.operators import lines as operators
from tests.building import make_line, lines, collect_tuples


def test_compares_only_lines_with_duplicate_keys(spark, monkeypatch):
    last_per_key_spy = Mock(wraps=operators.last_per_key)
    monkeypatch.setattr(operators, "last_per_key", last_per_key_spy)
    history_df = lines(
        spark, [make_line(str(n % 100), 0, product=None, amount=n) for n in range(103)]
    )
    assert (
        collect_tuples(operators.deduplicate_lines(history_df))
        == collect_tuples(history_df)[3:]
    )
    assert last_per_key_spy.call_args.args[0].count() == 6
