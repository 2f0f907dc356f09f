"""Test that duplicate key detection is exact and does not shuffle lines with unique keys."""

import pytest

from dealcast.operators import joins
from dealcast.operators.validation import validate_lines
from tests.building import make_line, lines, override_settings, collect_tuples


@pytest.mark.parametrize("words", [1, 2**19])
def test_validation_does_not_shuffle_valid_lines(
    spark, catalog, capsys, monkeypatch, words
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    history_df = lines(spark, [make_line(str(n % 300), 0) for n in range(400)])
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validated_df = validate_lines(history_df, catalog.hint("broadcast"))
        validated_df.explain()
        actual = collect_tuples(validated_df, "row_no", "broken_rules")
    assert actual == [(n, ["repeated_key"] if n >= 300 else None) for n in range(400)]
    assert "hashpartitioning" not in capsys.readouterr().out
