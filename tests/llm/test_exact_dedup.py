"""Tests for the digest index across batches; ``test_jobs`` checks a single batch against SQL."""

import pyarrow.parquet as pq

from dealcast.llm.exact_dedup import DigestIndex
from tests.building import collect_tuples
from tests.llm.samples import make_documents, with_clashing_columns

FIRST_BATCH = [(2, "a b"), (1, "ab"), (3, None), (4, "c"), (4, "c")]
SECOND_BATCH = [(0, " a  b "), (4, "c"), (7, "d"), (6, "d"), (None, "d")]
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_across_batches_idempotently(spark, tmp_path):
    first_df = DigestIndex(spark, str(tmp_path), buckets=3).admit(
        make_documents(spark, FIRST_BATCH), "first"
    )
    kept_rows = [(2, 2, 2, True), (3, 3, 1, True), (4, 4, 2, True)]
    assert collect_tuples(first_df, *RESULT_COLUMNS) == sorted(
        [*kept_rows, (1, 2, 2, False), (4, 4, 2, False)]
    )

    reopened_index = DigestIndex(spark, str(tmp_path), buckets=5)
    assert reopened_index.buckets == 3
    for _ in range(2):
        second_df = reopened_index.admit(make_documents(spark, SECOND_BATCH), "second")
        duplicates = [
            (None, 6, 3, False),
            (0, 2, 1, False),
            (4, 4, 1, False),
            (7, 6, 3, False),
        ]
        assert collect_tuples(second_df, *RESULT_COLUMNS) == [
            *duplicates[:3],
            (6, 6, 3, True),
            duplicates[3],
        ]
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert sum(map(len, digests_by_file)) == 4 and all(
        digests == sorted(digests) for digests in digests_by_file
    )


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.admit(make_documents(spark, [(n, str(n)) for n in range(90)]), "first")
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_by_file) == 3 and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    with index.table() as table_name:
        index.unseen(
            spark.range(9).selectExpr("binary(string(id)) as digest"), table_name
        ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [*FIRST_BATCH, (None, "e"), (None, "e")]), "keep_id"
    )
    deduplicated_df = DigestIndex(spark).drop_copies(docs_df, "first")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "e"),
        (2, "a b"),
        (3, None),
        (4, "c"),
    ]
