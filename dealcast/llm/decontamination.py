"""Detect benchmark contamination in training text using a per-shard FM-index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dealcast.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from dealcast.llm.corpus import (
    evaluate_once,
    materialize,
    text_or_empty,
    with_struct_fields,
)
from dealcast.llm.fm_index import PADDING, FmIndex
from dealcast.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    remove_spans,
    merge_span_arrays,
    merge_spans,
)
from dealcast.llm.words import ALPHANUMERIC_RULE, split_words

_HITS_SCHEMA = f"struct<n_words:bigint,hit_words:{SPANS_TYPE},hit_bytes:{SPANS_TYPE},item_ids:array<string>>"

# Words outside the benchmark vocabulary share one id, which is also the end-of-text separator.
_UNKNOWN_WORD_ID = 1
_FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Annotate ``docs`` with the word spans that match any n-gram from ``benchmark``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    A document is ``contaminated`` if it has a match and at least one in every ``words_per_hit``
    of its words is matched.

    Also adds ``n_words``, ``n_hit``, the merged spans ``hit_words`` and ``hit_bytes``, the matched
    ``item_ids`` as sorted strings, and ``clean_text`` with the matched spans removed. Null and
    empty texts have no words. Duplicate items count once. Items with a null id still match but
    are omitted from ``item_ids``. All rows are returned, and input columns are preserved unless
    an output column has the same name.

    Documents are not shuffled. The benchmark is sent to the tasks in blocks of about
    ``block_bytes``, with one pass over the documents per block.
    """
    annotated_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        hits = map_texts(
            text_or_empty(),
            partial(_search_shard, _BenchmarkIndex(items, window_words)),
            _HITS_SCHEMA,
        )
        if annotated_df is None:
            annotated_df = with_struct_fields(docs, hits)
        else:
            annotated_df = with_struct_fields(
                materialize(annotated_df, "contamination"), _merge_previous_hits(hits)
            )
    n_hit = col("n_hit")
    return annotated_df.withColumn(
        "n_hit", total_span_length(col("hit_words"))
    ).withColumns(
        {
            "contaminated": (n_hit > 0) & (n_hit * words_per_hit >= col("n_words")),
            "clean_text": remove_spans(text_or_empty(), col("hit_bytes")).cast(
                "string"
            ),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter(~col("contaminated")).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct items one block at a time. An empty benchmark yields one empty block."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_id in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()


def _merge_previous_hits(hits: Column) -> Column:
    def merge_hits(new_hits: Column) -> Column:
        spans = [
            merge_spans(concat(new_hits[name], name)).alias(name)
            for name in ("hit_words", "hit_bytes")
        ]
        item_ids = sort_array(array_union(new_hits["item_ids"], "item_ids"))
        return struct(*spans, item_ids.alias("item_ids"))

    return evaluate_once(hits, merge_hits)


class _BenchmarkIndex:
    """The distinct n-grams of a benchmark block, encoded as word ids and mapped to their items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_RULE)
        self.vocabulary, codes = words.distinct()
        widths = np.minimum(words.counts, window_words)
        window_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        item_rows = sizes_to_parent_indices(window_counts)
        window_starts = concat_ranges(
            sizes_to_offsets(words.counts)[:-1], window_counts
        )
        phrases = np.empty((len(window_starts), window_words), np.int32)
        for column in range(window_words):
            word_offsets = widths[item_rows] - window_words + column
            word_ids = (
                codes[window_starts + np.maximum(word_offsets, 0)] + _FIRST_WORD_ID
            )
            phrases[:, column] = np.where(word_offsets < 0, PADDING, word_ids)
        self.phrases, window_to_phrase = np.unique(phrases, axis=0, return_inverse=True)
        self.widths = (self.phrases != PADDING).sum(axis=1)

        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        window_to_item = (
            pc.index_in(items["item_id"], self.item_ids)
            .fill_null(-1)
            .to_numpy()[item_rows]
        )
        pairs = np.stack([window_to_phrase.ravel(), window_to_item])[
            :, window_to_item >= 0
        ]
        phrase_indices, item_indices = np.unique(pairs, axis=1)
        self.items_of_phrase = to_list_array(
            item_indices, phrase_indices, len(self.phrases)
        )

    def items_found(
        self, phrases: np.ndarray, texts: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return the matched item ids per text, given the phrase and text index of each match."""
        texts, phrases = _distinct_pairs(texts, phrases)
        items = self.items_of_phrase.take(phrases)
        text_indices = texts[pc.list_parent_indices(items).to_numpy()]
        text_indices, item_indices = _distinct_pairs(
            text_indices, items.flatten().to_numpy()
        )
        return to_list_array(self.item_ids.take(item_indices), text_indices, num_texts)


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major * 2**32 + minor), 2**32)


def _search_shard(windows: _BenchmarkIndex, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC_RULE)
    codes = pc.index_in(words.values, windows.vocabulary).fill_null(
        _UNKNOWN_WORD_ID - _FIRST_WORD_ID
    )
    text_ends = sizes_to_offsets(words.counts)[1:]
    word_ids = np.insert(codes.to_numpy() + _FIRST_WORD_ID, text_ends, _UNKNOWN_WORD_ID)
    index = FmIndex(word_ids, len(windows.vocabulary) + _FIRST_WORD_ID)

    first_rows, match_counts = index.search(windows.phrases)
    phrase_indices = sizes_to_parent_indices(match_counts)
    positions = index.locate(concat_ranges(first_rows, match_counts))
    starts, ends = merge_span_arrays(
        positions, positions + windows.widths[phrase_indices]
    )

    offsets = sizes_to_offsets(words.counts + 1)
    position_to_text = sizes_to_parent_indices(words.counts + 1)
    text_indices = position_to_text[starts]
    # Byte spans extend to the start of the next word so that adjacent spans are contiguous.
    byte_offsets = np.insert(
        words.starts, text_ends, pc.binary_length(texts).to_numpy()
    )
    word_spans = to_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    byte_spans = to_struct_array(start=byte_offsets[starts], end=byte_offsets[ends])
    return to_struct_array(
        n_words=words.counts,
        hit_words=to_list_array(word_spans, text_indices, len(texts)),
        hit_bytes=to_list_array(byte_spans, text_indices, len(texts)),
        item_ids=windows.items_found(
            phrase_indices, position_to_text[positions], len(texts)
        ),
    )
