"""Text scoring with a hidden Markov language model trained on the corpus itself.

Emissions are class-based: a state emits a symbol, and the symbol emits a word. Each frequent word
has a dedicated symbol. All other words are bucketed by prefix and suffix, and split their bucket's
probability in proportion to their counts. Every word therefore keeps its exact count, in a table
that grows with the corpus, while the matrices sent to tasks stay bounded in size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from dealcast.functions.draws import DEFAULT_SEED
from dealcast.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    to_struct_array,
    text_chunk_slices,
)
from dealcast.llm.corpus import materialize, text_or_empty, with_struct_fields
from dealcast.llm.markov import HiddenMarkov
from dealcast.llm.words import WHITE_SPACE_RULE, split_words

SMOOTHING = 0.5
OOV_BUCKETS = 4096

# A word gets a dedicated symbol if it occurs at least once per this many tokens, which also caps
# the number of such words at this value.
SYMBOL_INVERSE_FREQUENCY = 50_000
# The same rule bounds the tasks' in-memory lookup of short words; other counts require a join.
LOOKUP_INVERSE_FREQUENCY = 1_000_000
LOOKUP_WORD_BYTES = 32

_END_TOKEN = b""
_ENCODED_SCHEMA = (
    "symbols binary, n_tokens bigint, log_counts double, rare_words array<binary>"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 16,
    n_iterations: int = 6,
    segment_length: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the ``docs`` that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Each of the
    ``n_iterations`` Baum-Welch iterations covers all training tokens, in segments of
    ``segment_length``. Scoring treats each text as a single sequence.

    Returns for every row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score``, from a unigram baseline with
    add-0.5 smoothing, and the model's ``score``. Other input columns are ignored. A null or empty
    text has only the end token. A null ``held_out`` is treated as false, duplicate rows are counted
    separately, and with an empty training set every word is unknown.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    vocabulary = materialize(_count_words(texts.filter(~col("held_out"))), "vocabulary")
    lexicon = _Lexicon.of(vocabulary)
    encoded = with_struct_fields(
        texts, map_texts(col("text"), lexicon.spell, _ENCODED_SCHEMA)
    )
    with_row_ids = encoded.drop("text").withColumn("row", monotonically_increasing_id())
    encoded = materialize(with_row_ids, "spelled")

    model = HiddenMarkov.untrained(lexicon.masses, n_states, seed)
    training = encoded.filter(~col("held_out")).select("symbols")
    for _ in range(n_iterations):
        model = HiddenMarkov.from_counts(
            _expected_counts(training, model, segment_length), lexicon.masses
        )

    # P(word | state) is the word's smoothed count times P(symbol | state) / the symbol's mass.
    scaled_model = HiddenMarkov(
        model.initial, model.transitions, model.emissions / lexicon.masses
    )
    hmm_score = map_texts(
        col("symbols"), partial(_score, scaled_model), "double", 4 * CHUNK_BYTES
    )
    scored = encoded.withColumns({"n_rare": size("rare_words"), "by_states": hmm_score})
    n_unknown = col("n_rare") - coalesce("n_rare_known", lit(0))
    log_counts = (
        col("log_counts")
        + coalesce("rare_log_counts", lit(0.0))
        + n_unknown * math.log10(SMOOTHING)
    )
    smoothed_total = lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)
    return scored.join(
        _lookup_rare_word_counts(encoded, vocabulary), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - n_unknown).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias("base_score"),
        (log_counts + col("by_states")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token count per text."""
    words = split_words(texts, WHITE_SPACE_RULE)
    distinct, codes = words.distinct()
    codes = np.insert(
        codes.astype(np.intp), sizes_to_offsets(words.counts)[1:], len(distinct)
    )
    return (
        pa.concat_arrays([distinct, pa.array([_END_TOKEN], distinct.type)]),
        codes,
        words.counts + 1,
    )


def _oov_buckets(words: pa.LargeBinaryArray) -> np.ndarray:
    """Assign each word to a bucket by hashing its first two and last two bytes."""
    affixes = [
        pc.binary_slice(words, 0, 2),
        pc.binary_slice(pc.binary_reverse(words), 0, 2),
    ]
    padding, separator = (pa.scalar(value, words.type) for value in (b"    ", b""))
    padded = pc.binary_join_element_wise(*affixes, padding, separator)
    content, _ = flatten_bytes(pc.binary_slice(padded, 0, 4))
    hashes = content.view("<u4") * np.uint32(0x9E3779B1)
    return (hashes // (2**32 // OOV_BUCKETS)).astype(np.int32)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], 3 * CHUNK_BYTES):
                words, codes, _ = _tokenize(batch["text"][chunk])
                columns = [
                    words.cast(pa.binary()),
                    _oov_buckets(words),
                    np.bincount(codes),
                ]
                yield pa.record_batch(columns, ["word", "spelling", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, spelling int, count bigint"
    )
    return partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _Lexicon:
    """Vocabulary lookup sent to tasks: common ``words`` by descending count, and symbol masses."""

    words: pa.LargeBinaryArray
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_Lexicon":
        bucket_stats = (
            vocabulary.groupBy("spelling").agg(F.sum("count"), count("*")).toArrow()
        )
        buckets, n_tokens, n_distinct = (
            column.to_numpy() for column in bucket_stats.columns
        )
        total = int(n_tokens.sum())
        is_common = col("count") >= total / LOOKUP_INVERSE_FREQUENCY
        common = vocabulary.filter(
            is_common & (length("word") <= LOOKUP_WORD_BYTES)
        ).toArrow()
        common = common.sort_by([("count", "descending"), ("word", "ascending")])
        counts = common["count"].to_numpy()
        word_masses = counts[counts >= total / SYMBOL_INVERSE_FREQUENCY] + SMOOTHING
        # Each bucket also reserves mass for one unseen word.
        bucket_masses = np.full(OOV_BUCKETS, SMOOTHING)
        bucket_masses[buckets] += n_tokens + SMOOTHING * n_distinct
        np.subtract.at(
            bucket_masses,
            common["spelling"].to_numpy()[: len(word_masses)],
            word_masses,
        )
        words = common["word"].combine_chunks().cast(pa.large_binary())
        return cls(
            words,
            counts,
            np.concatenate([bucket_masses, word_masses]),
            total,
            int(n_distinct.sum()),
        )

    def spell(self, texts: pa.Array) -> pa.StructArray:
        """Encode texts as symbols and list the rare words whose counts require a join."""
        words, codes, lengths = _tokenize(texts)
        word_ids = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        word_symbols = word_ids + OOV_BUCKETS
        symbols = np.where(
            word_symbols < len(self.masses), word_symbols, _oov_buckets(words)
        ).astype(np.uint16)
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[word_ids]
        text_indices = sizes_to_parent_indices(lengths)
        rare = np.flatnonzero((word_ids == len(self.words))[codes])
        return to_struct_array(
            symbols=to_binary_array(symbols[codes], 2 * sizes_to_offsets(lengths)),
            n_tokens=lengths,
            log_counts=np.bincount(text_indices, log_counts[codes]),
            rare_words=to_list_array(
                words.take(codes[rare]), text_indices[rare], len(texts)
            ),
        )


def _unpack_sequences(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_bytes(packed)
    return content.view(np.uint16), np.diff(offsets) // 2


def _expected_counts(
    training: DataFrame, model: HiddenMarkov, segment_length: int
) -> np.ndarray:
    """Compute an expected count matrix per partition, sum by row, and collect to the driver."""
    n_states, n_symbols = model.emissions.shape
    shape = (n_symbols + n_states + 1, n_states)
    names = [f"state_{n}" for n in range(n_states)]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunk in text_chunk_slices(batch["symbols"], CHUNK_BYTES // 4):
                counts += model.expected_counts(
                    *_unpack_sequences(batch["symbols"][chunk]), segment_length
                )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *names])

    schema = ", ".join(["row bigint", *(f"{name} double" for name in names)])
    summed = (
        training.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*names)
        .toArrow()
    )
    rows, *columns = (column.to_numpy() for column in summed.columns)
    total = np.zeros(shape)
    total[rows] = np.transpose(columns)
    return total


def _score(model: HiddenMarkov, packed: pa.Array) -> pa.Array:
    return pa.array(model.log10_likelihoods(*_unpack_sequences(packed)))


def _lookup_rare_word_counts(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up counts for words missing from the lexicon, which keeps hot keys out of the join."""
    return (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
