"""Seeded splits, samples and assignments that do not depend on row order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
)

from dealcast.functions.draws import (
    DEFAULT_SEED,
    RANDOM_HASH_BITS,
    ticket,
    hash_uniform,
)
from dealcast.operators.ordering import running_totals
from dealcast.workspace import checkpoint

TEST_FRACTION = 0.3

# Finding the n-th smallest hash collects at most 2 ** 12 bucket counts per pass, and then at most
# MAX_SORTED_KEYS keys.
_BUCKET_BITS = 12
MAX_SORTED_KEYS = 10_000

_BITS_WITHIN_CLUSTER = 27

# Weights are quantized into this many integer slots, so that their ranges have no gaps or overlaps.
_NUM_SAMPLING_SLOTS = 2**48
_MIN_SLOT_BLOCKS = 1024


def hash_split(key: str, fraction: float, seed: int, salt: str = "split") -> Column:
    """Return a predicate matching about ``fraction`` of the keys, each assigned independently."""
    return hash_uniform(salt, seed, key) < fraction


def group_split(
    df: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    exact: bool = True,
) -> DataFrame:
    """Add ``is_test``, which is true for all rows of a random ``test_fraction`` of the keys.

    The exact split holds out the ``floor(test_fraction * n)`` keys with the lowest hashes. It
    finds the threshold hash and compares each row against it, so no row is shuffled. The
    approximate split only comes close to the fraction, but is stable when keys are added.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie from 0 to 1, not {test_fraction}")
    if not exact:
        return df.withColumn("is_test", hash_split(key, test_fraction, seed))
    key_hash = ticket("split", seed, key)
    return df.withColumn(
        "is_test", _is_in_lowest_fraction(df, key, key_hash, test_fraction)
    )


def clustered_split(
    df: DataFrame, key: str, cluster_col: str, fraction: float, seed: int, salt: str
) -> Column:
    """Return a predicate matching exactly ``floor(fraction * n)`` of the ``n`` keys, by cluster.

    Clusters are selected in random order, and only the cluster at the threshold is split.
    """
    key_mask = 2**_BITS_WITHIN_CLUSTER - 1
    cluster_bits = ticket(salt, seed, cluster_col).bitwiseAND(~key_mask)
    key_bits = ticket(salt, seed, key).bitwiseAND(key_mask)
    return _is_in_lowest_fraction(df, key, cluster_bits + key_bits, fraction)


def _is_in_lowest_fraction(
    df: DataFrame, key: str, key_hash: Column, fraction: float
) -> Column:
    hashes_df = df.select(key_hash.alias("ticket"), col(key).alias("key")).distinct()
    threshold = _find_sample_threshold(hashes_df, Fraction(str(fraction)))
    if threshold is None:
        return lit(False)
    tiebreaker = coalesce(col(key) <= lit(threshold.key), isnull(key))
    return (key_hash < threshold.ticket) | ((key_hash == threshold.ticket) & tiebreaker)


def _find_sample_threshold(hashes_df: DataFrame, fraction: Fraction) -> Row | None:
    """Find the last row in the lowest ``fraction`` of hashes by iterative histogram refinement."""
    rank = None
    for shift in range(RANDOM_HASH_BITS - _BUCKET_BITS, 0, -_BUCKET_BITS):
        bucket = shiftright("ticket", shift)
        histogram = sorted(hashes_df.groupBy(bucket).count().collect())
        if rank is None:
            rank = math.floor(fraction * sum(size for _, size in histogram))
        if rank == 0:
            return None
        for bucket_id, size in histogram:
            if rank <= size:
                break
            rank -= size
        hashes_df = hashes_df.filter(bucket == bucket_id)
        if size <= MAX_SORTED_KEYS:
            break
    return hashes_df.orderBy("ticket", "key").take(rank)[-1]


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all if there are fewer; ``key`` must be unique."""
    order = [ticket("sample", seed, key), key]
    sampled_df = df.orderBy(*order).limit(size)
    return sampled_df.select(
        row_number().over(Window.orderBy(*order)).alias("draw_no"), "*"
    )


def weighted_sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    weight_col: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take a weighted sample of up to ``size`` items per group, without replacement.

    Each item gets an exponentially distributed sort key with its weight as the rate, and the
    smallest keys are selected (Efraimidis and Spirakis, 2006). Spark keeps only ``size`` items per
    group and task before the shuffle, so a group may be of any size.
    """
    sort_key = -log(hash_uniform("weighted-sample", seed, *group_cols, item_col)) / col(
        weight_col
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(sort_key, item_col)
    )
    ranked_df = df.filter(col(weight_col) > 0).withColumn("draw_no", rank)
    return ranked_df.filter(col("draw_no") <= size)


def weighted_assign(
    df: DataFrame,
    key: str,
    choices: DataFrame,
    choice_col: str,
    weight_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``choice_col`` to each row, sampled by weight from ``choices``; null if there are none.

    Each choice covers a range of slots and each row hashes to one slot. Ranges are exploded into
    every block of slots they overlap, which turns the range join into a balanced equi-join with
    about two candidate ranges per row, regardless of the number of choices or skew in the weights.
    """
    choices = checkpoint(choices.filter(col(weight_col) > 0))
    num_choices, total_weight = choices.agg(count("*"), F.sum(weight_col)).first()
    if num_choices == 0:
        return df.withColumn(
            choice_col, lit(None).cast(choices.schema[choice_col].dataType)
        )
    block_size = _NUM_SAMPLING_SLOTS // max(num_choices, _MIN_SLOT_BLOCKS)
    # The extra slot ensures that the ranges cover the last slot despite rounding errors.
    num_slots = ceil(col(weight_col) / total_weight * _NUM_SAMPLING_SLOTS) + 1
    ranges_df = running_totals(
        choices.select(choice_col, num_slots.alias("lots")), [choice_col], ["lots"]
    ).select(
        choice_col,
        (col("running_lots") - col("lots")).alias("_low"),
        (col("running_lots") - 1).alias("_high"),
    )

    def get_block_id(slot: Column) -> Column:
        return floor(slot / block_size)

    low, high = col("_low"), col("_high")
    block_ranges_df = ranges_df.withColumn(
        "_block", explode(sequence(get_block_id(low), get_block_id(high)))
    )
    slot = ticket("assign", seed, key) % _NUM_SAMPLING_SLOTS
    join_condition = (get_block_id(slot) == col("_block")) & slot.between(low, high)
    return df.join(block_ranges_df, join_condition).select(*df.columns, choice_col)
