"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item ``sizes`` to start offsets, followed by the last item's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split items of ``sizes`` into slices exceeding ``chunk_size`` by at most their last item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``chunk_bytes`` bytes, keeping each text intact."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of the strings and their offsets. The input must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from flat bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group ``values``, which must be sorted by ``parent_indices``, into ``count`` lists."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=count)), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``texts``, which must not be null, in chunks of about ``chunk_bytes``."""

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_chunk_slices(batch, chunk_bytes):
                yield func(batch[chunk])

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for filters on its result.
    return map_chunks.asNondeterministic()(texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_fn: Callable[[pa.Table], np.ndarray],
    chunk_size: int,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``chunk_size``, keeping groups intact."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if not len(table):
            continue
        group_starts = np.flatnonzero(run_start_mask(table[key].to_numpy()))
        *complete, last = chunk_slices(
            np.add.reduceat(size_fn(table), group_starts), chunk_size
        )
        for chunk in complete:
            yield table[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = table[group_starts[last.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
