"""Content-defined anchors (minimizers) for grouping equal byte windows without enumerating them.

A window's anchor is the minimum hash of its n-grams, so equal windows have equal anchors.
A *segment* is a run of consecutive windows in one text that share an anchor.
"""

import numpy as np
import pyarrow as pa

from dealcast.llm.batches import (
    flatten_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from dealcast.llm.suffixes import sliding_uint64

# Cap the windows per segment, because a periodic text has the same anchor throughout.
MAX_SEGMENT_WINDOWS = 1024

_BLOCK_WINDOWS = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(texts: pa.Array, window_size: int) -> dict[str, np.ndarray]:
    """Group all windows of ``window_size`` bytes in ``texts`` into segments.

    Returns each segment's ``text`` (input index), ``start``, count of ``windows`` and ``anchor``.
    ``recurs`` is set if the anchor n-gram slides out of one of its windows but also occurs in the
    next. A segment without this flag cannot contain duplicate windows.
    """
    data, offsets = flatten_bytes(texts)
    anchors = np.zeros(len(data), np.uint64)
    recurs = np.zeros(len(data), bool)
    for start in range(0, len(data) - window_size + 1, _BLOCK_WINDOWS):
        block = data[start : start + _BLOCK_WINDOWS + window_size - 1]
        hashes, ngram_size = _ngram_hashes(block, window_size // 2)
        min_hashes = _sliding_minimum(hashes, window_size - ngram_size + 1)
        anchors[start : start + len(min_hashes)] = min_hashes
        recurs[start : start + len(min_hashes)] = (
            hashes[: len(min_hashes)] == min_hashes
        )
    is_start = run_start_mask(anchors)
    recurs[:-1] &= ~is_start[1:]

    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    n_chunks = -(-window_counts // MAX_SEGMENT_WINDOWS)
    is_start[
        offsets[sizes_to_parent_indices(n_chunks)]
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * MAX_SEGMENT_WINDOWS
    ] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), (offsets[:-1] + window_counts)[text_indices]
    )
    text_indices, starts, ends = (
        values[ends > starts] for values in (text_indices, starts, ends)
    )
    recurrences = np.flatnonzero(recurs)
    return {
        "text": text_indices,
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "recurs": np.searchsorted(recurrences, ends - 1)
        > np.searchsorted(recurrences, starts),
    }


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _ngram_hashes(data: np.ndarray, max_size: int) -> tuple[np.ndarray, int]:
    """Return byte n-gram hashes and n, the largest power of two up to ``max_size`` (minimum 8)."""
    hashes = _mix_hashes(sliding_uint64(data)[: len(data) - 7])
    ngram_size = 8
    while 2 * ngram_size <= max_size:
        hashes = _mix_hashes(
            hashes[:-ngram_size] * _HASH_MULTIPLIER + hashes[ngram_size:]
        )
        ngram_size *= 2
    return hashes, ngram_size


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
