"""Vectorized splitting of texts into lowercase words."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dealcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
)


def compile_word_rule(*patterns: bytes) -> bytes:
    """Compile a rule that defines words as maximal runs of bytes matching the same pattern.

    Returns a lookup table from each byte to the 1-based index of its first matching pattern, or 0.
    """
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


_NOT_WHITE_SPACE = rb"[^\x20\x09-\x0D]"
_LETTER_OR_DIGIT = rb"[0-9a-z\x80-\xFF]"

WHITE_SPACE_RULE = compile_word_rule(_NOT_WHITE_SPACE)
ALPHANUMERIC_RULE = compile_word_rule(_LETTER_OR_DIGIT)
WORD_PUNCTUATION_RULE = compile_word_rule(_LETTER_OR_DIGIT, _NOT_WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    ``counts`` holds each text's word count, and ``starts`` each word's byte offset within its text.
    """

    values: pa.LargeBinaryArray
    counts: np.ndarray
    starts: np.ndarray

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Lowercase A-Z in ``texts`` and split them using a ``rule`` from ``compile_word_rule``."""
    content, offsets = flatten_bytes(texts)
    lowered = content.tobytes().lower()
    byte_classes = np.frombuffer(lowered.translate(rule) + b"\0", np.uint8)
    is_run_start = run_start_mask(byte_classes)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    word_runs = np.flatnonzero(byte_classes[run_starts])
    starts = run_starts[word_runs]
    ends = run_starts[word_runs + 1]
    word_bytes = lowered.translate(
        None, bytes(byte for byte in range(256) if not rule[byte])
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    values = to_binary_array(word_bytes, sizes_to_offsets(ends - starts))
    return Words(values, counts, starts - np.repeat(offsets[:-1], counts))


class WordCache(dict):
    """Memoizes ``compute`` by word. A miss clears the whole cache once it has ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 2**19) -> None:
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str | bytes) -> object:
        if len(self) >= self.limit:
            self.clear()
        self[word] = result = self.compute(word)
        return result
