"""Text encoding with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    to_binary_array,
    get_utf8_buffers,
    to_list_array,
    counts_to_offsets,
)

EncodeFn = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_BYTES = 2**21

_CACHE_BYTES = 2**24
_WORDS_PER_CALL = 4096
_WORDS_PER_RUN = 64

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]


def get_default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> EncodeFn:
    """Build an executor-side function that returns flattened token ids and per-text counts.

    The only special token added is ``end_id``, after each text. The tokenizer file is read on
    the driver and broadcast; its size depends on the vocabulary, not on the corpus.
    """
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_encoder(definition.value).encode(texts)
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    return encode


class _CachingEncoder:
    """Tokenizer wrapper with a size-bounded cache of token ids per word.

    The byte-level pre-tokenizer always splits at the last whitespace character before a word, and
    BPE merges never cross these boundaries. Encoding the segments separately therefore gives the
    same ids as encoding the full text. For other tokenizer types, texts are not split.
    """

    def __init__(self, definition: str):
        # Spark runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _build_word_start_mask(json.loads(definition))
        self._id_bytes = _id_bytes(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, offsets = get_utf8_buffers(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, np.diff(boundaries))
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        # Never split at a text's last byte: the byte after it belongs to the next text.
        is_boundary[offsets[1:] - 1] = False
        return is_boundary

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        ids = self._ids.take(cache_indices)
        # Evict the newer half of the cache, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Encode runs of words joined at safe boundaries, then split the ids by byte offset."""
        data, offsets = get_utf8_buffers(words)
        is_run_boundary = ~self._safe_cuts(data, offsets)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = to_binary_array(data, np.diff(offsets[is_run_boundary])).view(
            pa.string()
        )
        encodings = self._tokenizer.encode_batch_fast(
            runs.to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], self._ids.type)
        if len(runs) == len(words):
            return ids
        token_byte_offsets = counts_to_offsets(self._id_bytes[ids.values])
        return to_list_array(
            ids.values, np.diff(np.searchsorted(token_byte_offsets, offsets))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _id_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _build_word_start_mask(definition: dict) -> np.ndarray:
    """Return a mask of the byte values for which it is safe to split before a preceding space.

    Added tokens are extracted before pre-tokenization, so a space before one is not a boundary.
    """
    added_lead_bytes = [
        token["content"].encode()[0] for token in definition["added_tokens"]
    ]
    return ~np.isin(
        np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
    ) & _splits_at_spaces(definition)


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
    )
