"""Encode and decode text with a byte-level BPE vocabulary compiled to an automaton."""

import json
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from dealcast.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    chunk_slices,
    to_struct_array,
)
from dealcast.llm.corpus import (
    read_vocabulary_file,
    valid_utf8_text,
    with_struct_fields,
)
from dealcast.llm.presplit import PreTokenizer
from dealcast.llm.token_automaton import TokenAutomaton
from dealcast.llm.words import WordCache

# Vocabulary files store these bytes as themselves and map the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Tokenizer options that would change the encoding and so must be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BytePairCodec:
    """Byte-level BPE codec that matches the ``tokenizers`` library, without inserting any tokens.

    Special tokens are recognized anywhere in the text. There is no truncation or padding.
    Null text is treated as empty and has no tokens, and invalid UTF-8 bytes become U+FFFD.
    All rows are returned without a shuffle. Result columns replace input columns of the same name;
    other columns pass through.
    """

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, 0x100))
        labels = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        labels |= {token_id: label for label, token_id in self.specials.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.automaton = TokenAutomaton(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )
        self.labels = pa.array(self.automaton.labels, pa.large_binary())
        self.presplitter = PreTokenizer(self.specials)

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Add ``token_ids`` and, if ``with_decoded`` is set, the round-tripped ``decoded_text``."""
        cache = WordCache(self._packed_path)

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids = self.ids_of(texts, cache)
            decoded = {"decoded_text": self.texts_of(ids)} if with_decoded else {}
            return to_struct_array(token_ids=ids, **decoded)

        schema = "token_ids array<int>" + ", decoded_text string" * with_decoded
        return with_struct_fields(
            docs, map_texts(valid_utf8_text(), encode_batch, schema)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping null and unknown ids."""

        @arrow_udf("string")
        def decode_batch(ids: pa.Array) -> pa.Array:
            chunks = chunk_slices(ids.value_lengths().to_numpy() + 1, CHUNK_BYTES)
            return pa.concat_arrays([self.texts_of(ids[chunk]) for chunk in chunks])

        valid_ids = F.filter(
            token_ids, lambda token_id: token_id.between(0, len(self.labels) - 1)
        )
        return decode_batch(coalesce(valid_ids, F.array().cast("array<int>")))

    def ids_of(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Encode ``texts`` within a task, traversing the automaton once per distinct word."""
        cache = WordCache(self._packed_path) if cache is None else cache
        words, word_offsets = self.presplitter.split(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(map(cache.__getitem__, distinct_words), pa.large_binary())
        data, byte_offsets = flatten_bytes(packed_ids.take(words.indices))
        return pa.ListArray.from_arrays(
            byte_offsets[word_offsets] // 4, data.view(np.int32)
        )

    def texts_of(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode ``ids`` within a task by concatenating each token's bytes."""
        data, byte_offsets = flatten_bytes(self.labels.take(ids.flatten()))
        texts = to_binary_array(
            data, byte_offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _packed_path(self, word: bytes) -> bytes:
        token_ids = (
            [self.specials[word]]
            if word in self.specials
            else self.automaton.path(word)
        )
        return array("i", token_ids).tobytes()


def read_codec(spark: SparkSession, path: str) -> BytePairCodec:
    """Compile the JSON vocabulary file at ``path``. Only the driver needs access to the file."""
    return BytePairCodec(json.loads(read_vocabulary_file(spark, path)))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normalizer, can be compiled"
        )
