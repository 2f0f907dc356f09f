"""Per-shard FM-index (Ferragina and Manzini, 2000) with vectorized phrase search."""

import numpy as np

from dealcast.llm.batches import sizes_to_offsets
from dealcast.llm.suffixes import suffix_array

# Left-padding value for phrases shorter than the width of the phrase matrix.
PADDING = -1

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        bit_offsets = (positions & 63).astype(np.uint64)
        words = self.words[word_indices]
        ranks = self.before[word_indices] + np.bitwise_count(
            words & ((_ONE << bit_offsets) - _ONE)
        )
        return ((words >> bit_offsets) & _ONE).astype(bool), ranks


class WaveletTree:
    """A wavelet tree stored level by level, with 0-bit nodes before 1-bit nodes.

    Descending along a symbol's bits gives its leaf offset plus its rank.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.levels = []
        for bit in range(max(alphabet_size - 1, 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self.levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        self.leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self.levels):
            is_set, ranks = level.read(positions)
            symbols |= is_set.astype(np.int64) << bit
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return symbols, positions - self.leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self.levels):
            _, ranks = level.read(positions)
            positions = np.where(
                symbols & (1 << bit), level.zeros + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """An FM-index over ``symbols``, whose values must be in ``[1, alphabet_size)``.

    Stores the Burrows-Wheeler transform in a wavelet tree and samples the suffix array at every
    ``sample_step``-th text position.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_step: int = 16
    ) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_starts = suffix_array(terminated)
        self.transform = WaveletTree(terminated[suffix_starts - 1], alphabet_size)
        self.first_rows = sizes_to_offsets(
            np.bincount(terminated, minlength=alphabet_size)
        )
        is_sampled = suffix_starts % sample_step == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_starts[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search."""
        last_symbols = phrases[:, -1]
        bounds = np.stack(
            [self.first_rows[last_symbols], self.first_rows[last_symbols + 1]]
        )
        active = np.arange(len(phrases))
        for column in phrases.T[-2::-1]:
            active = active[
                (bounds[0, active] < bounds[1, active]) & (column[active] != PADDING)
            ]
            symbols = column[active]
            ranks = self.transform.rank(symbols, bounds[:, active])
            bounds[:, active] = self.first_rows[symbols] + ranks
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self.sampled.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            symbols, ranks = self.transform.symbol_and_rank(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
