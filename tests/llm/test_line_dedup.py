"""Tests for line deduplication on hand-computed cases; ``test_jobs`` checks it against SQL."""

from dealcast.llm.line_dedup import dedup_lines
from tests.building import collect_tuples
from tests.llm.samples import NOTICE, make_documents, with_clashing_columns


def test_keeps_frequent_line_only_in_document_with_largest_id(spark):
    rows = [
        (None, f"a\n{NOTICE}"),
        (1, f"\t{NOTICE.upper()}\r\nshort\n\n{NOTICE}"),
        (2, NOTICE),
        (3, f"{NOTICE}\nshort\n{NOTICE}"),
        (4, None),
        (5, "short"),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, rows), "n_lines", "Dropped_Lines", "position"
    )
    result_df = dedup_lines(docs_df)
    assert collect_tuples(
        result_df, "doc_id", "n_lines", "dropped_lines", "kept_text", "position"
    ) == [
        (None, 2, [1], "a", "extra"),
        (1, 4, [0, 3], "short\n", "extra"),
        (2, 1, [0], "", "extra"),
        (3, 3, [], rows[3][1], "extra"),
        (4, 1, [], "", "extra"),
        (5, 1, [], "short", "extra"),
    ]


def test_duplicate_rows_count_once_and_case_folding_is_ascii_only(spark):
    rows = [(1, "é" * 20)] * 3 + [
        (2, "é" * 20),
        (3, "É" * 20),
        *((n, "é" * 19) for n in range(3)),
    ]
    result_df = dedup_lines(make_documents(spark, rows))
    assert collect_tuples(result_df, "doc_id", "kept_text") == sorted(rows)
