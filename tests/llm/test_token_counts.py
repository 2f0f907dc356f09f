"""Tests comparing Viterbi token counts with the ``tokenizers`` library's unigram model."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from dealcast.llm.jobs import SCORED_VOCABULARY
from dealcast.llm.token_counts import UnigramCounter, count_tokens, read_unigram_counter
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents, with_clashing_columns

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], SCORED_VOCABULARY)

# Small integer scores produce frequent ties between Viterbi paths.
PIECES = st.builds(
    str.__add__, st.sampled_from(["", "", "▁", "a▁"]), st.text("abé", max_size=3)
)
SCORES = st.dictionaries(
    PIECES.filter(len), st.sampled_from([-1.0, -2.0, -3.0]), min_size=1
)


@settings(max_examples=1000, deadline=None)
@given(SCORES, st.booleans(), st.text("abé▁日", max_size=25))
def test_matches_reference_on_ties_and_unknown_characters(scores, byte_fallback, text):
    reserved_pieces = [
        (piece, -1.0) for piece in ["<unk>", *(f"<0x{n:02X}>" for n in range(256))]
    ]
    reference_model = Unigram([*reserved_pieces, *scores.items()], 0, byte_fallback)
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        reference_model.tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_handles_edge_cases_and_column_name_collisions(spark):
    processor = SentencePieceProcessor(model_file=MODEL_FILE)
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(processor.get_piece_size())
    ]
    reference_model = Unigram(pieces, processor.unk_id(), True)
    docs_df = with_clashing_columns(make_documents(spark), "n_tokens")
    results = count_tokens(docs_df, read_unigram_counter(spark, MODEL_FILE)).collect()
    assert len(results) == len(EDGE_CASE_DOCUMENTS)
    for row in results:
        assert row.n_tokens == len(
            reference_model.tokenize(processor.normalize(row.text or ""))
        )


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            make_documents(spark, []), UnigramCounter({"a": -1.0}, False)
        ).collect()
        == []
    )
