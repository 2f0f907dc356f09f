"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dealcast.llm.batches import (
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    rebatch_by_key,
)
from dealcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
    build_star_edges,
)
from dealcast.llm.corpus import (
    keep_documents,
    document_sort_order,
    materialize,
    text_key,
    text_or_empty,
)
from dealcast.llm.words import WHITE_SPACE_RULE, split_words

SEED = 42

_TILE_SIZE = 256
_SHINGLE_BATCH_SIZE = 2**16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, part_size: int = 4096
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` (the component's smallest id)
    and ``kept`` for every row; other input columns are ignored. Exactly one row per component is
    kept, even among duplicate rows: one with the smallest id, nulls last. Null and empty texts have
    fingerprint 0 and are matched like any other.

    The search has no false negatives. Buckets with more than ``part_size`` distinct fingerprints
    are split into parts, and pairs of parts are compared in separate tasks.
    """
    fingerprints = docs.select(
        "doc_id",
        text_key(),
        fingerprint(text_or_empty(), shingle_words).alias("node"),
        monotonically_increasing_id().alias("row"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(
        F.min(struct(*document_sort_order(), "row")).alias("best")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    edges = (
        _assign_buckets(nodes, radius, part_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_compare_buckets, radius), EDGE_SCHEMA)
    )
    components = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        ),
        "rooted-fingerprints",
    )
    representatives = materialize(
        components.groupBy("parent").agg(F.min("best").alias("leader")), "leaders"
    )
    return fingerprints.join(components.join(representatives, "parent"), "node").select(
        "doc_id",
        "text_key",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("row") == col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns."""
    return keep_documents(
        docs, group_near_duplicates(docs, shingle_words, radius).filter("kept")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITE_SPACE_RULE)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    content, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    text_indices = sizes_to_parent_indices(shingle_counts)
    hashes = _hash_shingles(
        content.tobytes(), offsets[starts], offsets[starts + widths[text_indices]] - 1
    )

    # Counting byte values takes eight passes, whereas counting individual bits would take 64.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _hash_shingles(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [digest(content[start:end], SEED) for start, end in bounds]
    return hashes


def _blocking_masks(radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into ``radius + 2`` blocks, so at least two blocks must match exactly.
    """
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + 2))
        for block in range(radius + 2)
    ]
    return (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(nodes: DataFrame, radius: int, part_size: int) -> DataFrame:
    """Bucket fingerprints so that any two within ``radius`` share a ``cell`` of bounded size."""
    buckets = [
        xxhash64(lit(mask), col("node").bitwiseAND(mask))
        for mask in _blocking_masks(radius)
    ]
    bucketed_nodes = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    shared_buckets = (
        bucketed_nodes.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", ceil(col("count") / part_size).alias("parts"))
    )
    salt = pmod(xxhash64("node"), "parts")
    cell = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    return (
        bucketed_nodes.join(materialize(shared_buckets, "shared-buckets"), "bucket")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select("node", cell.alias("cell"))
    )


def _compare_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints, batching small cells into a few tiles and processing large cells alone."""
    for rows in rebatch_by_key(
        batches, "cell", lambda rows: np.ones(len(rows), int), 4 * _TILE_SIZE
    ):
        yield _compare_tiles(np.unique(rows["node"].to_numpy()), radius)


def _compare_tiles(nodes: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return fewer than ``len(nodes)`` edges that connect every pair of nodes within ``radius``.

    Nodes are sorted by popcount and tiled. The popcount difference is a lower bound on the Hamming
    distance, so pairs of tiles whose popcount ranges are more than ``radius`` apart are skipped.
    """
    nodes = nodes[np.argsort(np.bitwise_count(nodes.view(np.uint64)), kind="stable")]
    fingerprints = nodes.view(np.uint64)
    popcounts = np.bitwise_count(fingerprints).astype(int)
    roots = np.arange(len(nodes))
    for left_start in range(0, len(nodes), _TILE_SIZE):
        tile = fingerprints[left_start : left_start + _TILE_SIZE]
        search_end = np.searchsorted(
            popcounts, popcounts[left_start + len(tile) - 1] + radius, "right"
        )
        for right_start in range(left_start, search_end, _TILE_SIZE):
            distances = np.bitwise_count(
                tile[:, None] ^ fingerprints[right_start : right_start + _TILE_SIZE]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            roots = union_components(roots, left_start + left, right_start + right)
    return build_star_edges(nodes, roots)
