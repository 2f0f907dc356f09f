"""Suffix array and longest common prefix (LCP) array construction for one shard of text."""

import numpy as np

from dealcast.llm.batches import run_start_mask

_KEY_BITS = 63
_LANE_SIZE = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols`` using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many leading symbols as fit in one integer. A suffix's rank is
    the start position of its group. Each pass sorts only the groups that still have ties, by the
    rank of the suffix ``depth`` positions ahead, which doubles the sorted depth.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    keys, depth = _pack_prefixes(symbols, _KEY_BITS - index_bits)
    suffix_order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_keys(keys, suffixes, index_bits)
        is_group_start = run_start_mask(keys)
        group_ids = np.cumsum(is_group_start) - 1
        suffix_order[slots] = suffixes
        ranks[suffixes] = slots[is_group_start][group_ids] + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (group_ids[tied] << index_bits) | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_order


def _pack_prefixes(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack the leading symbols of each suffix into ``key_bits`` bits, zero-padding past the end."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = max(key_bits // symbol_bits, 1)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)]
    return keys, depth


def _sort_by_keys(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``, packing them into one if they fit, which is several times faster."""
    if int(keys.max()).bit_length() + index_bits > _KEY_BITS:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = (keys << index_bits) | suffixes
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=(1,)).copy()


def lcp_array(content: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix in ``suffix_order`` and its predecessor.

    Follows Kasai et al.: in text order, the LCP drops by at most one from one suffix to the next,
    so comparison resumes from there. The text is split into lanes for vectorized processing.
    """
    size = len(content)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_order] = np.append(size, suffix_order)[:-1]
    blocks = sliding_uint64(content)
    lcp = np.zeros(size, np.int64)
    lane_size = max(_LANE_SIZE, int(np.sqrt(size)))
    positions = np.arange(0, size, lane_size)
    lengths = np.zeros(len(positions), np.int64)
    while len(positions):
        prev_suffixes = predecessors[positions]
        max_lengths = size - np.maximum(positions, prev_suffixes)
        diff_bits = (
            blocks[positions + lengths]
            ^ blocks[np.minimum(prev_suffixes + lengths, size)]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lengths = np.minimum(lengths + equal_bytes, max_lengths)
        lcp[positions] = lengths
        is_complete = (diff_bits != 0) | (lengths == max_lengths)
        positions = positions + is_complete
        lengths = np.maximum(lengths - is_complete, 0)
        is_active = ~is_complete | ((positions % lane_size != 0) & (positions < size))
        positions = positions[is_active]
        lengths = lengths[is_active]
    return lcp[suffix_order]
