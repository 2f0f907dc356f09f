"""Vectorized pre-tokenization for byte-level BPE.

Uses the classes of adjacent characters to produce the same splits as this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from dealcast.llm.batches import to_binary_array, flatten_bytes, run_start_mask

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode planes 4 to 16 contain no letters, numbers or whitespace.
_CLASSED_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))


class PreTokenizer:
    """Splits texts into words, always treating each of ``special_tokens`` as a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # Use the tokenizer's own regex engine, since character classes vary by Unicode version.
        self.classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        characters = "".join(
            chr(code) for codes in _CLASSED_CODE_POINTS for code in codes
        )
        for char_class, pattern in _PATTERNS.items():
            matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                characters
            )
            self.classes[_code_points(matching_chars)] = char_class

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return a flat array of the words in ``texts``, and each text's offset into it."""
        content, offsets = flatten_bytes(texts)
        raw = content.tobytes()
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self.special.finditer(raw, start, end)
        ]
        # Splitting rules never look across the boundary of a text or a special token.
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True

        byte_classes = self._kinds(raw)
        is_word_start = np.append(run_start_mask(byte_classes), True)
        is_space = byte_classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_word_start[last_spaces + 1] = content[last_spaces] != ord(" ")
        is_word_start[_character_starts(content, last_spaces)] = True
        is_word_start |= is_boundary
        _join_contractions(content, is_word_start, is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return to_binary_array(raw, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _kinds(self, raw: bytes) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        content = np.frombuffer(raw, np.uint8)
        byte_classes = np.frombuffer(
            raw.translate(self.classes[:256].tobytes()), np.uint8
        ).copy()
        positions = np.flatnonzero(content >= 0x80)
        non_ascii = content[positions]
        char_classes = self.classes[_code_points(non_ascii.tobytes().decode())]
        byte_classes[positions] = char_classes[np.cumsum(non_ascii >= 0xC0) - 1]
        return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_starts(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := content[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation
    return positions


def _join_contractions(
    content: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((content == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[content[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
