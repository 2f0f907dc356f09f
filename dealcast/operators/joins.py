"""Joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    equal_null,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from dealcast.functions.names import quoted_col
from dealcast.workspace import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SCREEN_WORDS = 2**19


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``summary``, which has few rows per key, onto ``rows`` using null-safe equality.

    This replaces a window partitioned by the key, which would send a hot key to a single task. The
    null-safe condition also makes Spark reshuffle ``summary`` instead of fusing its last
    aggregation with the join. Adaptive query execution therefore sees its true size and broadcasts
    it if it is small, and otherwise splits the skewed partition across many tasks.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_by_duplicate_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a definitely unique key and possible duplicates.

    Rows with the same key stay together. Only key hashes are shuffled. ``rows`` is scanned three
    times, so materialize it first if it is expensive to compute.
    """
    # Nearly all hashes are distinct, so partial aggregation before the shuffle would only spill.
    hashes_df = rows.select(_digest(keys)).repartition("_digest")
    duplicates_df = hashes_df.groupBy("_digest").count().filter("count > 1")
    return _split_by_bloom_filter(
        rows, keys, materialize(_build_bloom_filter(duplicates_df), "screen")
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to keys in ``keys_df`` without shuffling them; may keep false positives."""
    return _split_by_bloom_filter(
        rows, keys, _build_bloom_filter(keys_df.select(_digest(keys)))
    )[1]


def _digest(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted_col, keys)).alias("_digest")


def _word() -> Column:
    return pmod("_digest", lit(SCREEN_WORDS)).alias("_word")


def _bits() -> Column:
    bit_masks = [
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52)
    ]
    return expr(" | ".join(bit_masks))


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy(_word()).agg(bit_or(_bits()).alias("_bits"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those definitely absent from the Bloom filter and possible matches.

    The false positive rate rises as the filter fills up, but there are no false negatives.
    """
    hashed_df = rows.select("*", _digest(keys)).select("*", _word())
    joined_df = hashed_df.join(broadcast(bloom_filter_df), "_word", "left")
    is_absent = zeroifnull("_bits").bitwiseAND(_bits()) != _bits()
    columns = list(map(quoted_col, rows.columns))
    return joined_df.filter(is_absent).select(columns), joined_df.filter(
        ~is_absent
    ).select(columns)
