"""Faster batch tokenization that produces exactly the same ids as the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from brickwatch.llm.batches import lengths_to_offsets, broadcast_resource

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 512


class TokenEncoder:
    """Encodes batches of texts, without adding special tokens.

    A byte-level tokenizer never merges across a space followed by a visible character, or between a
    letter and the punctuation after it. Texts are split into words at these boundaries, and only
    cache misses are sent to the tokenizer. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and " " not in token.content
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

        # UTF-8 leading bytes, excluding those that can start a whitespace character.
        self._opens_word = np.zeros(256, bool)
        self._opens_word[
            [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        ] = True
        self._opens_word[[token.content.encode()[0] for token in added_tokens]] = False
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        texts = texts.cast(pa.string())
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(encoding.ids, np.uint32)
            for text in texts.to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *ids_per_text])
        return ids, lengths_to_offsets(
            np.array([len(token_ids) for token_ids in ids_per_text], np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[text_offsets - 1] = False
        punct_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        is_boundary[punct_positions] = self._is_letter[data[punct_positions - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _strings_from_buffers(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(boundaries, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the lookup table from the batch's words, since the batch is smaller than the cache.
        batch_indices = pc.index_in(self._words, words)
        hit_indices = batch_indices.drop_null().to_numpy()
        cached_ids = self._word_ids.filter(batch_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices] = np.arange(len(hit_indices))
        is_new = take_indices < 0
        new_words = words.filter(is_new)
        new_ids = self._encode_new(new_words)
        take_indices[is_new] = len(hit_indices) + np.arange(len(new_words))
        ids = pa.concat_arrays([cached_ids, new_ids]).take(take_indices)
        if len(self._words) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, new_ids.filter(is_cacheable)]
            )
        return ids

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, then map the ids back to words by byte offset."""
        data, offsets = _get_string_buffers(words)
        starts = offsets[:-1]
        joins_previous = (np.diff(offsets) > 1) & (data[starts] == ord(" "))
        joins_previous[joins_previous] = self._opens_word[
            data[starts[joins_previous] + 1]
        ]
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            _strings_from_buffers(data, np.append(starts[~joins_previous], len(data)))
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), pa.array(ids)
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TokenEncoder]:
    """Broadcast the tokenizer file at ``path`` and return an encoder getter for use in tasks.

    Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. The file is read on the driver, so
    executors do not need a local copy.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return broadcast_resource(
        spark, TokenEncoder, tokenizer_path.read_text(encoding="utf-8")
    )


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and serialize each slice as little-endian uint32 bytes."""
    buffers = [
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``strings``, and each string's offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
