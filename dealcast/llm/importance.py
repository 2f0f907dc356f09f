"""Quality-based data selection with importance resampling (DSIR, Xie et al., 2023).

The target and raw distributions are each modelled as a bag of hashed unigrams, stems and bigrams.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights (the Gumbel top-k trick).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, desc, log, struct, when

from dealcast.functions.draws import DEFAULT_SEED, ticket, hash_uniform
from dealcast.llm.batches import (
    map_texts,
    sizes_to_parent_indices,
    run_start_mask,
    text_chunk_slices,
)
from dealcast.llm.corpus import materialize, text_or_empty
from dealcast.llm.words import WORD_PUNCTUATION_RULE, split_words
from dealcast.models.arrays import sigmoid
from dealcast.operators.ordering import number_rows

# Unigrams and bigrams are each counted in two tables, indexed by different bits of their hash.
BUCKET_BITS = 18
_HASH_TABLE_SHAPE = (2, 2)
_ALL_BUCKET_BITS = BUCKET_BITS + 2

# A word's prefix is counted as an extra unigram, so that rare inflected forms share statistics.
_STEM_LENGTH = 6

# A document's role during fitting. The raw model counts documents of all three roles.
_ROLES = _UNLABELLED, _TARGET, _UNWANTED = range(3)

# Hashing uses tens of bytes of memory per byte of text, so keep chunks small.
_CHUNK_BYTES = 2**19

# Consecutive repeats of a word get distinct hashes up to this limit.
_MAX_REPEATS = 4

# Gumbel noise alone falls below this once in 1,600 draws, so a calibrated sample keeps nearly every
# document with no negative evidence, even when there are very few labels.
_MAX_THRESHOLD = -2.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ImportanceResampler:
    """A quality classifier that keeps a weighted sample of the corpus.

    The raw model is fitted on all documents. At most ``max_labels`` labelled ids are used, and a
    ``calibration_share`` fraction of them is held out of the target model to calibrate the sample
    size. The size minimises misclassification cost on that set, where dropping a target document
    costs ``loss_cost`` and keeping an unwanted one costs 1.

    An n-gram is counted once per document, and both models add ``smoothing`` to each bucket. The
    target set is small, so its model is shrunk towards the raw model and uses its own counts only
    to the extent that the labels show an n-gram to be discriminative. A discriminative n-gram
    multiplies the odds that a document is unwanted by ``telling_odds``, and ``telling_share`` is
    the prior probability of being discriminative. Ordinary n-grams are therefore neutral and cannot
    outweigh a few that never occur in the target set.

    Log weights are normalised to a length of ``common_length`` tokens to avoid length bias. The
    target model's normalising constant is then the same for all documents, and is omitted.
    """

    max_labels: int = 100_000
    calibration_share: float = 0.25
    loss_cost: float = 5.0
    smoothing: float = 0.5
    telling_odds: float = 30.0
    telling_share: float = 0.0003
    common_length: int = 1024
    seed: int = DEFAULT_SEED

    def resample(
        self, docs: DataFrame, labels: DataFrame, size: int | None = None
    ) -> DataFrame:
        """Add ``log_weight``, the noisy ``sample_key``, and ``kept`` for the top ``size`` keys.

        ``labels`` has ``doc_id`` and ``is_target``. Labels containing a null are ignored, and an id
        is a target only if all its labels are true. With no targets, all weights are equal, and
        every row is kept unless ``size`` is given. If only targets are labelled, the rest of the
        corpus is used as the negative class.

        A null or empty text has log weight 0. Rows with the same id and text get the same noise,
        and all rows tied at the cutoff key are kept. All rows are returned without a shuffle, and
        input columns are preserved unless an output column has the same name.
        """
        examples = broadcast(self._examples(labels))
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            examples, "doc_id", "left"
        )
        train_label = when(~col("calibrates"), col("is_target"))
        role = (
            when(train_label, _TARGET)
            .when(~train_label, _UNWANTED)
            .otherwise(_UNLABELLED)
        )
        log_ratios = self._log_ratios(
            _count_ngrams(texts.select("text", role.alias("role")))
        )
        weight_fn = partial(_log_weights, log_ratios, self.common_length)
        log_weight = map_texts(text_or_empty(), weight_fn, "double", _CHUNK_BYTES)
        gumbel = -log(
            -log(hash_uniform("importance", self.seed, "doc_id", text_or_empty()))
        )
        weighted = docs.withColumn("log_weight", log_weight)
        keyed = weighted.withColumn("sample_key", col("log_weight") + gumbel)
        keys = materialize(keyed.select("doc_id", "sample_key"), "sample-keys")
        size = self._calibrated_size(keys, examples) if size is None else size
        return keyed.withColumn("kept", col("sample_key") >= _kth_largest(keys, size))

    def keep_sample(
        self, docs: DataFrame, labels: DataFrame, size: int | None = None
    ) -> DataFrame:
        """Return the rows that ``resample`` keeps, unchanged."""
        packed = docs.select("doc_id", "text", struct("*").alias("row"))
        return self.resample(packed, labels, size).filter("kept").select("row.*")

    def _examples(self, labels: DataFrame) -> DataFrame:
        is_calibration = (
            hash_uniform("calibration", self.seed, "doc_id") < self.calibration_share
        )
        examples = (
            labels.select("doc_id", "is_target")
            .dropna()
            .groupBy("doc_id")
            .agg(bool_and("is_target").alias("is_target"))
            .orderBy(ticket("labels", self.seed, "doc_id"))
            .limit(self.max_labels)
        )
        return materialize(
            examples.withColumn("calibrates", is_calibration), "examples"
        )

    def _log_ratios(self, counts: np.ndarray) -> np.ndarray:
        """Return the log ratio of target to raw probability for each bucket."""
        raw, target = counts.sum(axis=0), counts[_TARGET]
        unwanted = counts[_UNWANTED] if counts[_UNWANTED].any() else counts[_UNLABELLED]
        ratios = (target + self.smoothing) / (
            raw * _count_fraction(target, raw) + self.smoothing
        )
        shortfall = np.minimum(ratios - 1, 0)
        return np.log1p(self._chance_telling(target, unwanted) * shortfall).astype(
            np.float32
        )

    def _chance_telling(self, target: np.ndarray, unwanted: np.ndarray) -> np.ndarray:
        """Return the probability that each bucket is discriminative, given its document counts."""
        labelled = target + unwanted
        normaliser = np.log1p(
            _count_fraction(unwanted, labelled) * (self.telling_odds - 1)
        )
        log_bayes_factor = unwanted * np.log(self.telling_odds) - labelled * normaliser
        return sigmoid(
            log_bayes_factor + np.log(self.telling_share / (1 - self.telling_share))
        )

    def _calibrated_size(self, keys: DataFrame, examples: DataFrame) -> int:
        calibration = (
            keys.join(examples, "doc_id")
            .filter("calibrates")
            .groupBy("doc_id", "is_target")
            .agg(F.min("sample_key").alias("sample_key"))
            .toArrow()
            .sort_by("sample_key")
        )
        threshold = _min_cost_threshold(
            calibration["sample_key"].to_numpy(),
            calibration["is_target"].to_numpy(),
            self.loss_cost,
        )
        return keys.filter(col("sample_key") > min(threshold, _MAX_THRESHOLD)).count()


def _count_fraction(subset: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the ``subset`` counts as a fraction of the ``total`` counts, per hash table."""
    return subset.sum(axis=1, keepdims=True) / np.maximum(
        total.sum(axis=1, keepdims=True), 1
    )


def _log_weights(
    log_ratios: np.ndarray, common_length: int, texts: pa.Array
) -> pa.Array:
    """Return the length-normalised log importance weight of each text.

    Each n-gram uses the higher log ratio of its two buckets, so that a single hash collision
    cannot penalise it.
    """
    text_indices, buckets = _hashed_ngrams(texts)
    sums = np.bincount(
        text_indices, log_ratios.take(buckets).max(axis=0).sum(axis=0), len(texts)
    )
    lengths = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    return pa.array(sums * common_length / lengths, pa.float64())


def _hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and stem hash of each token.

    A word that repeats the previous one is hashed by its position in the run, so that repetition
    features generalise across words.
    """
    words = split_words(texts, WORD_PUNCTUATION_RULE)
    distinct, codes = words.distinct()
    forms = distinct.to_numpy(False)
    stems = (form.decode(errors="replace")[:_STEM_LENGTH].encode() for form in forms)
    hashes, stem_hashes = (
        np.fromiter(map(xxhash.xxh64_intdigest, it), np.uint64)[codes]
        for it in (forms, stems)
    )
    text_indices = sizes_to_parent_indices(words.counts)
    is_run_start = run_start_mask(hashes) | run_start_mask(text_indices)
    positions = np.arange(len(hashes), dtype=np.uint64)
    repeats = np.minimum(
        positions - np.maximum.accumulate(positions * is_run_start), _MAX_REPEATS
    )
    return (
        text_indices,
        np.where(is_run_start, hashes, repeats * _HASH_MULTIPLIER),
        stem_hashes,
    )


def _hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and the buckets of the n-grams ending at that token.

    Buckets are indexed by (hash function, feature type, token).
    """
    text_indices, hashes, stem_hashes = _hashed_tokens(texts)
    prev_hashes = np.roll(hashes, 1) * ~run_start_mask(text_indices)
    bigram_hashes = (prev_hashes * _HASH_MULTIPLIER + hashes) * _HASH_MULTIPLIER
    features = (0, hashes), (0, stem_hashes), (1, bigram_hashes)
    buckets = np.empty((_HASH_TABLE_SHAPE[0], len(features), len(hashes)), np.int64)
    for hash_index, feature_index in np.ndindex(buckets.shape[:2]):
        order, ngrams = features[feature_index]
        bits = ngrams.view(np.int64) >> (64 - BUCKET_BITS * (hash_index + 1))
        table = hash_index * _HASH_TABLE_SHAPE[1] + order
        buckets[hash_index, feature_index] = (
            bits & (2**BUCKET_BITS - 1) | table << BUCKET_BITS
        )
    return text_indices, buckets


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, bucket) pairs."""
    text_indices, buckets = _hashed_ngrams(texts)
    pairs = np.sort(text_indices << _ALL_BUCKET_BITS | buckets, axis=None)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> _ALL_BUCKET_BITS, pairs & (2**_ALL_BUCKET_BITS - 1)


def _count_ngrams(texts: DataFrame) -> np.ndarray:
    """Compute document frequencies by (role, table, bucket), pre-aggregating per partition."""
    names = [
        f"texts_{role}_{a}{b}"
        for role in _ROLES
        for a, b in np.ndindex(_HASH_TABLE_SHAPE)
    ]
    shape = len(names), 2**BUCKET_BITS

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                text_indices, buckets = _distinct_ngrams(batch["text"][chunk])
                roles = batch["role"][chunk].to_numpy()[text_indices]
                np.add.at(
                    counts.ravel(), roles << _ALL_BUCKET_BITS | buckets, np.int32(1)
                )
        used_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [used_buckets, *counts[:, used_buckets]], ["bucket", *names]
        )

    partial_counts = texts.mapInArrow(
        count_partition, ", ".join(f"{name} int" for name in ["bucket", *names])
    )
    buckets, *columns = partial_counts.groupBy("bucket").sum(*names).toArrow().columns
    totals = np.zeros(shape)
    totals[:, buckets.to_numpy()] = [column.to_numpy() for column in columns]
    return totals.reshape(len(_ROLES), -1, 2**BUCKET_BITS)


def _min_cost_threshold(
    keys: np.ndarray, is_target: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold over ascending ``keys``, choosing the lowest on ties."""
    costs = np.cumsum(np.append(0, np.where(is_target, false_negative_cost, -1)))
    n_rejected = int(np.argmin(costs))
    if not n_rejected or n_rejected == len(keys):
        return -np.inf
    return float(keys[n_rejected - 1 : n_rejected + 1].mean())


def _kth_largest(keys: DataFrame, size: int) -> float:
    """Return the smallest of the top ``size`` keys, using a global sort."""
    ranked = number_rows(keys.select("sample_key"), [desc("sample_key")], "rank")
    min_key = ranked.filter(col("rank") < size).agg(F.min("sample_key")).first()[0]
    return np.inf if min_key is None else min_key
