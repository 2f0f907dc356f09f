"""Tests for importance resampling: held-out accuracy, sample size and edge cases."""

import pytest
from pyspark.sql.functions import avg, col

from dealcast.llm.corpus import read_corpus_table
from dealcast.llm.importance import ImportanceResampler
from dealcast.llm.jobs import read_quality_labels
from tests.building import table, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, is_target boolean"


def test_keeps_high_quality_non_toxic_documents_in_holdout_set(spark, large_data):
    is_holdout = col("doc_id") % 4 == 0
    train_labels_df = read_quality_labels(spark, large_data).filter(~is_holdout)
    docs_df = read_corpus_table(spark, large_data, "documents")
    sampled_df = ImportanceResampler().resample(docs_df, train_labels_df)
    holdout_labels_df = read_corpus_table(spark, large_data, "labels").filter(
        is_holdout
    )
    grouped_by_label = sampled_df.join(holdout_labels_df, "doc_id").groupBy(
        "quality", "toxic"
    )
    retention_df = grouped_by_label.agg(avg(col("kept").cast("int")))
    retention_rates = {
        (quality, toxic): rate for quality, toxic, rate in retention_df.collect()
    }
    assert (
        retention_rates[1, 0] > 0.99
        and retention_rates[0, 0] < 0.05
        and retention_rates[1, 1] < 0.15
    )


def log_weights(spark, rows: list[tuple], labels: list[tuple]) -> dict[int, float]:
    result_df = ImportanceResampler().resample(
        make_documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )
    return dict(collect_tuples(result_df, "doc_id", "log_weight"))


@pytest.fixture(scope="module")
def weight_of(spark) -> dict[str, float]:
    """Return the log weights of unlabelled texts, keyed by case name.

    The negative training examples contain synthetic insults or a single repeated word.
    """
    target_texts = [generate_text(n, 100) for n in range(400)]
    toxic_texts = [f"{generate_text(n, 100)} insult{n % 5}" for n in range(400, 500)]
    repetitive_texts = [generate_text(n, 50) + " buy" * 20 for n in range(500, 520)]
    base_text = generate_text(600, 100)
    cases = {
        "plain": base_text,
        "rude": f"{base_text} insult0",
        "inflected": f"{base_text} insulting",
        "long and rude": f"{base_text} insult0 " * 50,
        "new stutter": base_text + " sell" * 20,
        "much copied": "words that no label has seen",
    }
    train_texts = [*target_texts, *toxic_texts, *repetitive_texts]
    rows = list(
        enumerate([*train_texts, *cases.values(), *[cases["much copied"]] * 300])
    )
    weights = log_weights(
        spark, rows, [(n, n < len(target_texts)) for n in range(len(train_texts))]
    )
    return {name: weights[n] for n, name in enumerate(cases, len(train_texts))}


def test_rare_non_target_word_outweighs_common_words(weight_of):
    assert weight_of["rude"] < -15 and weight_of["plain"] > -1


def test_unseen_inflection_is_scored_by_stem(weight_of):
    assert weight_of["rude"] < weight_of["inflected"] < -15


def test_weight_is_insensitive_to_text_length(weight_of):
    assert weight_of["long and rude"] == pytest.approx(weight_of["rude"], rel=0.05)


def test_word_repetition_lowers_weight(weight_of):
    assert weight_of["new stutter"] < -100


def test_duplicate_documents_do_not_lower_weight(weight_of):
    assert weight_of["much copied"] > -1


def test_learns_from_positive_labels_only(spark):
    rows = [(n, generate_text(n, 30) + " ###" * (n % 2)) for n in range(400)]
    weights = log_weights(spark, rows, [(n, True) for n in range(0, 200, 2)])
    clean_weights, noisy_weights = (
        [weights[n] for n in range(start, 400, 2)] for start in (0, 1)
    )
    assert max(noisy_weights) < min(clean_weights) - 50


def test_sample_selects_top_keys_and_respects_weights(spark):
    rows = [(n, generate_text(n, 30) + " ###" * 20 * (n % 2)) for n in range(400)]
    labels_df = table(spark, LABELS_SCHEMA, [(n, n % 2 == 0) for n in range(200)])

    def sample_doc_ids(seed: int, num_partitions: int) -> list:
        docs_df = make_documents(spark, rows).repartition(num_partitions)
        result_df = ImportanceResampler(seed=seed).resample(
            docs_df, labels_df, size=100
        )
        ranked_rows = collect_tuples(result_df, "sample_key", "doc_id", "kept")
        assert [is_kept for *_, is_kept in ranked_rows] == [False] * 300 + [True] * 100
        return sorted(doc_id for _, doc_id, is_kept in ranked_rows if is_kept)

    sampled_ids = sample_doc_ids(1, 2)
    assert all(doc_id % 2 == 0 for doc_id in sampled_ids)
    assert sample_doc_ids(1, 5) == sampled_ids != sample_doc_ids(2, 2)


def test_handles_edge_cases_and_column_name_collisions(spark):
    label_rows = [
        (5, True),
        (5, True),
        (7, True),
        (7, False),
        (None, True),
        (8, None),
        (10, True),
    ]
    labels_df = with_clashing_columns(
        table(spark, LABELS_SCHEMA, label_rows), "calibrates", "text"
    )
    docs_df = with_clashing_columns(
        make_documents(spark), "log_weight", "is_target", "sample_key"
    )
    results = ImportanceResampler().resample(docs_df, labels_df, size=10).collect()
    assert (
        len(results) == len(EDGE_CASE_DOCUMENTS)
        and 10 <= sum(row.kept for row in results) <= 11
    )
    assert all(row.log_weight == 0 for row in results if not row.text)
    assert len({(row.sample_key, row.kept) for row in results if row.doc_id == 5}) == 1


def test_preserves_all_rows_and_schema_without_labels(spark):
    docs_df = with_clashing_columns(make_documents(spark), "log_weight")
    sampled_df = ImportanceResampler().keep_sample(
        docs_df, table(spark, LABELS_SCHEMA, [])
    )
    assert sampled_df.dtypes == docs_df.dtypes and sampled_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_input(spark):
    labels_df = table(spark, LABELS_SCHEMA, [(1, True)])
    assert (
        ImportanceResampler().resample(make_documents(spark, []), labels_df).collect()
        == []
    )
