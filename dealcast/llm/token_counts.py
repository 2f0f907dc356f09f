"""Token counting for unigram tokenizers, without materializing the token sequence."""

import heapq
import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from dealcast.llm.batches import map_texts
from dealcast.llm.corpus import read_vocabulary_file, valid_utf8_text
from dealcast.llm.words import WordCache

SPACE_MARK = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count-only Viterbi search over a vocabulary of pieces with ``scores``.

    Matches the unigram model of the ``tokenizers`` library. Scores are summed in double precision,
    and ties at a position are broken by the longest final piece. With ``byte_fallback``, an
    out-of-vocabulary character counts as one token per UTF-8 byte; otherwise a run of such
    characters counts as one token. ``normalize`` is applied to each text first.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ) -> None:
        self.byte_fallback = byte_fallback
        self.normalize = normalize
        self.matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Words can be tokenized independently unless a piece spans a word boundary.
        cross_word_regex = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        is_separable = SPACE_MARK in scores and not any(
            map(cross_word_regex.search, scores)
        )
        word_pattern = f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+"
        self.independent_parts = re.compile(word_pattern if is_separable else "(?s).+")

    def count_part(self, part: str) -> int:
        """Return the number of pieces on the best path through normalized text."""
        scores = [0.0] + [-math.inf] * len(part)
        counts = [0] * (len(part) + 1)
        # Matches are ordered by end position, then longest first.
        matches = self.matcher.iter(part)
        if not self.characters.issuperset(part):
            unknown_positions = (
                pos for pos, char in enumerate(part) if char not in self.characters
            )
            unknown_matches = (
                (pos, (1, self.unknown_score)) for pos in unknown_positions
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        unknown_run_end = None
        for last_pos, (length, score) in matches:
            end = last_pos + 1
            path_score = scores[end - length] + score
            if path_score > scores[end]:
                scores[end], counts[end] = path_score, counts[end - length] + 1
                if score == self.unknown_score:
                    n_tokens = (
                        len(part[last_pos].encode())
                        if self.byte_fallback
                        else unknown_run_end != last_pos
                    )
                    counts[end], unknown_run_end = counts[last_pos] + n_tokens, end
        return counts[-1]

    def count(self, text: str, cache: WordCache | None = None) -> int:
        """Return the number of tokens in ``text``, using ``cache`` for per-word counts if given."""
        parts = self.independent_parts.findall(self.normalize(text))
        return sum(map(self.count_part if cache is None else cache.__getitem__, parts))


def read_unigram_counter(spark: SparkSession, path: str) -> UnigramCounter:
    """Load the pieces, scores and normalizer of the SentencePiece model at ``path``.

    The pieces are treated as a unigram vocabulary, regardless of the training algorithm.
    """
    model = SentencePieceProcessor(model_proto=read_vocabulary_file(spark, path))
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    tokens = range(model.get_piece_size())
    regular_tokens = [
        token for token in tokens if not any(check(token) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(token): model.get_score(token) for token in regular_tokens
    }
    return UnigramCounter(
        scores, any(map(model.is_byte, tokens)), lambda text: model.normalize(text)
    )


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add an ``n_tokens`` column that excludes BOS and EOS tokens. Does not shuffle.

    Null texts have zero tokens, and invalid UTF-8 bytes are treated as U+FFFD. All rows are returned,
    including duplicates. Other columns are preserved, but an existing ``n_tokens`` is overwritten.
    """
    cache = WordCache(counter.count_part)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.count(text, cache) for text in texts.to_pylist()], pa.int64()
        )

    return docs.withColumn(
        "n_tokens", map_texts(valid_utf8_text(), count_batch, "bigint")
    )
