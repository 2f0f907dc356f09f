"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return a subset of their input rows unchanged, including any extra columns. See the operators in
``dealcast.llm`` for how nulls, ties and duplicate rows are handled. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dealcast.llm.bpe import read_codec
from dealcast.llm.corpus import read_corpus_table, read_texts, text_or_empty
from dealcast.llm.decontamination import drop_contaminated
from dealcast.llm.exact_dedup import DigestIndex
from dealcast.llm.importance import ImportanceResampler
from dealcast.llm.jobs import BYTE_PAIR_VOCABULARY, read_quality_labels, vocabulary_path
from dealcast.llm.simhash import drop_near_duplicates
from dealcast.session import session_builder
from dealcast.sources.outputs import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the importance sample of documents that resemble those labelled good and not toxic."""
    return ImportanceResampler().keep_sample(docs, read_quality_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical or differ only in whitespace."""
    return DigestIndex(spark).drop_copies(docs, batch="documents")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check."""
    codec = read_codec(spark, vocabulary_path(BYTE_PAIR_VOCABULARY))
    columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded_text") == text_or_empty(),
    }
    return (
        codec.encode(docs, with_decoded=True)
        .withColumns(columns)
        .drop("text", "decoded_text")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's result as Parquet under ``output``."""
    folder = OutputFolder(spark, output)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    options = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), options.data, options.output)


if __name__ == "__main__":
    main()
