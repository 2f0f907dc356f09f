"""Exact substring deduplication: remove every passage repeated in a corpus, using suffix arrays.

1. Split texts into segments of consecutive windows that share an anchor. A segment whose anchor
   occurs nowhere else cannot contain a duplicate and is filtered out.
2. Partition the remaining segments into shards by anchor to co-locate equal windows. Build a suffix
   array per shard, in which equal windows are adjacent and have a long common prefix.
3. Salt skewed anchors across several shards. Each shard emits the anchor's distinct windows in
   suffix order, and these sorted runs are merged by binary search.

Hashes are only used for partitioning. Window equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    first,
    inline,
    isnotnull,
    isnull,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dealcast.llm.anchors import split_into_segments
from dealcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    text_chunk_slices,
    rebatch_by_key,
)
from dealcast.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    evaluate_once,
    materialize,
    text_key,
    text_or_empty,
)
from dealcast.llm.spans import SPANS_TYPE, remove_spans, merge_span_arrays, merge_spans
from dealcast.llm.suffixes import lcp_array, suffix_array

# Expanding a segment into windows takes many times the bytes of its passage.
_MERGES_PER_PART = 16

_SEGMENT_SCHEMA = "doc_id bigint, text_key bigint, start int, windows int, anchor bigint, recurs boolean"

_LOCATION_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_key", pa.int64()),
    ("start", pa.int64()),
]
_DUPLICATE_SPAN_SCHEMA = pa.schema([*_LOCATION_FIELDS, ("end", pa.int64())])
# A run's windows are concatenated. ``places`` is null for windows already known to be duplicates.
_SORTED_RUN_SCHEMA = pa.schema(
    [
        ("merge", pa.int64()),
        ("windows", pa.binary()),
        ("places", pa.list_(pa.struct(_LOCATION_FIELDS))),
    ]
)
_SHARD_RESULT_SCHEMA = pa.unify_schemas([_DUPLICATE_SPAN_SCHEMA, _SORTED_RUN_SCHEMA])


def dedup_passages(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 2**18,
    segments_per_part: int = 512,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs at another position.

    Occurrences may be in the same text and may overlap, but never cross a text boundary. All
    occurrences are removed, so duplicate rows lose their entire text unless it is shorter than a
    window. Nothing is removed from such short texts, including null and empty ones.

    Adds ``removed_spans`` (maximal UTF-8 byte ranges), ``kept_bytes``, and ``kept_text``, in which
    partially removed characters become U+FFFD. All rows are returned, and existing columns are
    preserved unless an output column has the same name.

    Each suffix array covers about ``shard_bytes``, and skewed anchors are salted into parts of
    about ``segments_per_part`` segments. Neither setting affects the result.
    """
    if window < 8:
        raise ValueError("a window must have at least 8 bytes")
    texts = docs.select(
        col("doc_id").cast("long"),
        text_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    passages = _extract_passages(
        texts, _find_candidate_segments(texts, window, segments_per_part), window
    )
    # Materialize in document order: overlapping passages compress well, and the text shuffle is freed.
    shard_results = (
        materialize(passages, "passages", "zstd")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_search_shards, window, shard_bytes),
            from_arrow_schema(_SHARD_RESULT_SCHEMA),
        )
    )
    shard_results = materialize(shard_results, "shard-findings", "zstd")
    intra_shard_spans = shard_results.filter(isnull("merge")).select(
        *_DUPLICATE_SPAN_SCHEMA.names
    )
    cross_shard_spans = (
        shard_results.filter(isnotnull("merge"))
        .select(*_SORTED_RUN_SCHEMA.names)
        .groupBy("merge")
        .applyInArrow(
            lambda runs: _merge_runs(runs, window),
            from_arrow_schema(_DUPLICATE_SPAN_SCHEMA),
        )
    )
    spans_by_doc = (
        intra_shard_spans.unionByName(cross_shard_spans)
        .groupBy(*DOCUMENT_KEY)
        .agg(merge_spans(collect_set(struct("start", "end"))).alias("removed_spans"))
    )
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    return (
        join_results(docs, materialize(spans_by_doc, "removed-spans"))
        .withColumns(
            {"removed_spans": spans, "kept_bytes": remove_spans(text_or_empty(), spans)}
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, segments_per_part: int
) -> DataFrame:
    """Collect the segments of each document that may contain a duplicate window."""
    segments = materialize(
        texts.mapInArrow(partial(_segment_batches, window), _SEGMENT_SCHEMA),
        "stretches",
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(count("*").alias("stretches"), bool_or("recurs").alias("recurs"))
        .filter((col("stretches") > 1) | col("recurs"))
        .select("anchor", ceil(col("stretches") / segments_per_part).alias("parts"))
    )
    candidates = (
        segments.join(materialize(shared_anchors, "shared-anchors"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(struct("start", "windows", "anchor", "parts")).alias(
                "stretches"
            )
        )
    )
    return materialize(candidates, "shared-stretches")


def _segment_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            segments = split_into_segments(batch["text"][chunk], window)
            keys = batch[chunk].select(DOCUMENT_KEY).take(segments.pop("text"))
            yield pa.record_batch({**dict(zip(DOCUMENT_KEY, keys.columns)), **segments})


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each candidate segment and assign its salted anchor key, ``part``.

    The salt is derived from the segment's location, so duplicate rows get the same key. They are
    counted and deduplicated before the texts are shuffled, so only one copy is shuffled.
    """

    def attach_passages(text: Column) -> Column:
        return transform(
            "stretches",
            lambda seg: seg.withField(
                "passage", text.substr(seg.start + 1, seg.windows + window - 1)
            ),
        )

    deduped = texts.groupBy(*DOCUMENT_KEY).agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    salted_key = xxhash64("anchor", pmod(xxhash64(*DOCUMENT_KEY, "start"), "parts"))
    return (
        deduped.join(
            candidates,
            [equal_null(deduped[name], candidates[name]) for name in DOCUMENT_KEY],
        )
        .select(
            *[deduped[name] for name in DOCUMENT_KEY],
            "copies",
            inline(evaluate_once(col("text"), attach_passages)),
        )
        .select(
            *DOCUMENT_KEY,
            "start",
            "copies",
            "anchor",
            "parts",
            "passage",
            salted_key.alias("part"),
        )
    )


def _search_shards(
    window: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_passage_sizes(rows: pa.Table) -> np.ndarray:
        return pc.binary_length(rows["passage"]).to_numpy()

    for rows in rebatch_by_key(batches, "part", get_passage_sizes, shard_bytes):
        shard = _Shard(rows, window)
        results = [_SHARD_RESULT_SCHEMA.empty_table(), shard.repeats(), shard.runs()]
        yield from pa.concat_tables(results, promote_options="default").to_batches()


class _Shard:
    """A suffix array over a shard's passages. Identical passages are indexed once, with a count."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows, self.window = rows, window
        encoded = rows["passage"].combine_chunks().dictionary_encode()
        self.passage_of_row = encoded.indices.to_numpy()
        self.content, self.offsets = flatten_bytes(encoded.dictionary)
        suffix_order = suffix_array(self.content)
        # Equal windows share a rank, and ranks increase in suffix order.
        self.ranks = np.empty(len(suffix_order), np.int64)
        self.ranks[suffix_order] = np.cumsum(
            lcp_array(self.content, suffix_order) < window
        )
        self.window_counts = np.diff(self.offsets) - window + 1
        self.starts = concat_ranges(self.offsets[:-1], self.window_counts)
        passage_counts = np.bincount(self.passage_of_row, rows["copies"].to_numpy())
        occurrences = np.bincount(
            self.ranks[self.starts], np.repeat(passage_counts, self.window_counts)
        )
        self.is_repeated = occurrences > 1

    def repeats(self) -> pa.Table:
        """Return the document spans covered by windows duplicated within this shard."""
        duplicate_starts = self.starts[self.is_repeated[self.ranks[self.starts]]]
        starts, ends = merge_span_arrays(duplicate_starts, duplicate_starts + 1)
        span_offsets = np.searchsorted(starts, self.offsets)
        counts = np.diff(span_offsets)[self.passage_of_row]
        span_indices = concat_ranges(span_offsets[self.passage_of_row], counts)
        locations = self._places(sizes_to_parent_indices(counts), starts[span_indices])
        lengths = (ends - starts)[span_indices] + self.window - 1
        return pa.table(
            {**locations, "end": locations["start"] + lengths}, _DUPLICATE_SPAN_SCHEMA
        )

    def runs(self) -> pa.Table:
        """Return the distinct windows of salted anchors, as one sorted run per merge key.

        Each anchor has several merge keys per part, and windows are assigned by content hash.
        """
        part_counts = self.rows["parts"].to_numpy()
        counts = np.where(part_counts > 1, self.window_counts[self.passage_of_row], 0)
        starts = concat_ranges(self.offsets[self.passage_of_row], counts)
        ranks, first_indices = np.unique(self.ranks[starts], return_index=True)
        starts = starts[first_indices]
        row_indices = sizes_to_parent_indices(counts)[first_indices]
        windows = np.lib.stride_tricks.sliding_window_view(self.content, self.window)[
            starts
        ]
        weights = np.random.default_rng(0).integers(2**40, size=self.window)
        buckets = (
            np.einsum("ij,j->i", windows, weights)
            // 2**8
            % (part_counts[row_indices] * _MERGES_PER_PART)
        )
        merge_keys = self.rows["anchor"].to_numpy()[row_indices] ^ buckets
        order = np.argsort(merge_keys, kind="stable")
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(merge_keys[order])), len(order)
        )
        locations = to_struct_array(**self._places(row_indices, starts))
        locations = locations.take(pa.array(order, mask=self.is_repeated[ranks[order]]))
        columns = [
            merge_keys[order[run_offsets[:-1]]],
            to_binary_array(windows[order].ravel(), run_offsets * self.window),
            pa.ListArray.from_arrays(run_offsets, locations),
        ]
        return pa.table(columns, names=_SORTED_RUN_SCHEMA.names).cast(
            _SORTED_RUN_SCHEMA
        )

    def _places(self, row_indices: np.ndarray, starts: np.ndarray) -> dict:
        """Map shard offsets ``starts`` to document keys and offsets for the given rows."""
        shifts = self.rows["start"].to_numpy() - self.offsets[self.passage_of_row]
        keys = {
            name: self.rows[name].take(row_indices).combine_chunks()
            for name in DOCUMENT_KEY
        }
        return {**keys, "start": starts + shifts[row_indices]}


def _merge_runs(runs: pa.Table, window: int) -> pa.Table:
    """Merge sorted runs pairwise and return the spans of windows found in more than one run."""
    content, offsets = flatten_bytes(runs["windows"].combine_chunks())
    windows = content.view(f"S{window}")
    is_repeated = np.zeros(len(windows), bool)
    pending = np.split(np.arange(len(windows)), offsets[1:-1] // window)
    while len(pending) > 1:
        merged = pending[-1:] if len(pending) % 2 else []
        for left, right in zip(pending[::2], pending[1::2]):
            insertion_points = np.searchsorted(windows[left], windows[right])
            candidates = left.take(insertion_points, mode="clip")
            is_match = windows[candidates] == windows[right]
            is_repeated[candidates[is_match]] = is_repeated[right[is_match]] = True
            merged.append(
                np.insert(left, insertion_points[~is_match], right[~is_match])
            )
        pending = merged
    locations = (
        pc.list_flatten(runs["places"]).filter(is_repeated).drop_null().combine_chunks()
    )
    return pa.table(
        [*locations.flatten(), pc.add(locations.field("start"), window)],
        schema=_DUPLICATE_SPAN_SCHEMA,
    )
