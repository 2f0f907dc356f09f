"""Jobs that run each operator on the tables in a data directory and return a compact per-row report.

Reports contain digests instead of long outputs, so that two runs are cheap to compare.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from dealcast.llm.bpe import read_codec
from dealcast.llm.corpus import read_corpus_table, read_texts, text_or_empty
from dealcast.llm.decontamination import find_contamination
from dealcast.llm.exact_dedup import DigestIndex
from dealcast.llm.html_extraction import extract_main_text
from dealcast.llm.importance import ImportanceResampler
from dealcast.llm.language_model import score_texts
from dealcast.llm.line_dedup import dedup_lines
from dealcast.llm.passage_dedup import dedup_passages
from dealcast.llm.simhash import group_near_duplicates
from dealcast.llm.spans import total_span_length
from dealcast.llm.token_counts import count_tokens, read_unigram_counter

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SCORED_VOCABULARY = "piece_bpe_32k.model"


def get_sql_statement(name: str) -> str:
    """Return the DuckDB statement equivalent to the job called ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, defaulting to the local TOKENIZER_DIR."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, marking high-quality documents not flagged as toxic as targets."""
    is_target = (col("quality") == 1) & ~equal_null("toxic", lit(1))
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", is_target.alias("is_target"))


def _array_size(column_name: str) -> Column:
    return size(column_name).cast("long")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and report removals per document."""
    return dedup_lines(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split by id hash."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_texts(spark, data_dir), held_out)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether it is in the quality sample."""
    docs = read_texts(spark, data_dir)
    sampled = ImportanceResampler().resample(docs, read_quality_labels(spark, data_dir))
    return sampled.select("doc_id", "log_weight", "sample_key", "kept")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report the canonical row for each."""
    docs = read_texts(spark, data_dir)
    return DigestIndex(spark).admit(docs, batch="documents").drop("text_key")


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a scored vocabulary."""
    counter = read_unigram_counter(
        spark, vocabulary_path(SCORED_VOCABULARY, tokenizer_dir)
    )
    docs = read_texts(spark, data_dir)
    return count_tokens(docs, counter).select("doc_id", "n_tokens")


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and report removals per document."""
    return dedup_passages(read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    return group_near_duplicates(read_texts(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs = read_texts(spark, data_dir)
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_pair_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through BPE encoding and decoding."""
    codec = read_codec(spark, vocabulary_path(BYTE_PAIR_VOCABULARY, tokenizer_dir))
    docs = read_texts(spark, data_dir)
    return codec.encode(docs, with_decoded=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )
