"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one file of token ids.

Token ids are assigned codes by descending frequency, and each code is split into chunks, low bits
first. Level ``l`` stores the ``l``-th chunk of every code that has one, a continuation bitmap, and
a rank directory for that bitmap. The rank of a set bit is the index of the next chunk, which gives
random access to any token in a few lookups per level without decoding adjacent tokens.

A file consists of magic bytes followed by little-endian arrays, each length-prefixed and padded to
a multiple of eight bytes: level widths, level sizes, token ids by frequency, document ids, null
flags and offsets, and then each level's chunks, bitmap and rank directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAGIC = b"TOKDAC01"
DEFAULT_WIDTHS = (8, 2, 2, 4, 8, 8)

# The rank directory has one entry per 512 bits of a bitmap.
_WORDS_PER_BLOCK = 8


def validate_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack evenly into bytes and cover a 32-bit id."""
    if sum(widths) < 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError(
            "Chunk widths must be 1, 2, 4 or 8 bits and add up to 32 or more"
        )


def encode_file(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ma.MaskedArray,
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> bytes:
    """Encode documents as file bytes. ``offsets`` marks their boundaries in ``token_ids``."""
    frequency = np.bincount(token_ids)
    symbols = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    code_by_id = np.zeros(len(frequency), np.uint32)
    code_by_id[symbols] = np.arange(len(symbols))

    remaining, sizes, levels = code_by_id[token_ids], [], []
    for width in widths:
        if not len(remaining):
            break
        sizes.append(len(remaining))
        chunks = remaining.astype(np.uint8) & ((1 << width) - 1)
        has_next = remaining >= (1 << width)
        remaining = remaining[has_next] >> width
        bitmap = _pad_to_multiple(
            np.packbits(has_next, bitorder="little"), 8 * _WORDS_PER_BLOCK
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, _WORDS_PER_BLOCK)
            .sum(axis=1)
        )
        levels += [
            _pack_chunks(chunks, width),
            bitmap.view("<u8"),
            (popcounts.cumsum() - popcounts).astype("<u4"),
        ]

    header = [
        np.array(widths[: len(sizes)], "u1"),
        np.array(sizes, "<i8"),
        symbols.astype("<u4"),
        doc_ids.filled(0).astype("<i8"),
        np.ma.getmaskarray(doc_ids),
        offsets.astype("<i8"),
    ]
    return MAGIC + b"".join(
        len(array).to_bytes(8, "little")
        + _pad_to_multiple(array.view(np.uint8), 8).tobytes()
        for array in header + levels
    )


@dataclass(frozen=True)
class _Level:
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        blocks, bit_offsets = np.divmod(indices, 64 * _WORDS_PER_BLOCK)
        words = self.bitmap.reshape(-1, _WORDS_PER_BLOCK)[blocks]
        shifts = np.clip(bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64)
        popcounts = np.bitwise_count(words) - np.bitwise_count(
            words >> shifts.astype(np.uint64)
        )
        return self.directory[blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def all_chunks(self) -> np.ndarray:
        shifts = range(0, 8, self.width)
        columns = [(self.chunks >> shift) & ((1 << self.width) - 1) for shift in shifts]
        return np.stack(columns, axis=1).ravel()[: self.size]

    def all_continuing(self) -> np.ndarray:
        bits = np.unpackbits(
            self.bitmap.view(np.uint8), count=self.size, bitorder="little"
        )
        return np.flatnonzero(bits.view(bool))


class EncodedTokenFile:
    """Zero-copy view of an encoded file. With a memory map, only accessed pages are read."""

    def __init__(self, buffer):
        self._bytes = np.frombuffer(buffer, np.uint8)
        if self._bytes[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("Not a file of directly addressable token codes")
        self._cursor = len(MAGIC)
        widths = self._next("u1")
        sizes = self._next("<i8")
        self._symbols = self._next("<u4")
        self.doc_ids = np.ma.MaskedArray(self._next("<i8"), self._next("?"))
        self.offsets = self._next("<i8")
        self._levels = [
            _Level(
                int(width),
                int(size),
                self._next("u1"),
                self._next("<u8"),
                self._next("<u4"),
            )
            for width, size in zip(widths, sizes, strict=True)
        ]

    def _next(self, dtype: str) -> np.ndarray:
        length = np.frombuffer(self._bytes, "<i8", 1, self._cursor)[0]
        array = np.frombuffer(self._bytes, dtype, length, self._cursor + 8)
        self._cursor += 8 + array.nbytes + -array.nbytes % 8
        return array

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at the given ``positions``."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self.offsets[-1])).any():
            raise IndexError("A position lies outside the file")
        codes = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            codes[pending] |= level.chunks_at(indices) << shift
            has_next = level.continues_at(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift += level.width
        return self._symbols[codes]

    def all_tokens(self) -> np.ndarray:
        """Decode all token ids by merging levels from last to first, avoiding rank lookups."""
        codes = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            chunks = level.all_chunks().astype(np.uint32)
            chunks[level.all_continuing()] |= codes << level.width
            codes = chunks
        return self._symbols[codes]


def _pad_to_multiple(array: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(array, (0, -len(array) % multiple))


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    chunks = _pad_to_multiple(chunks, per_byte)
    return np.bitwise_or.reduce(
        [chunks[i::per_byte] << (i * width) for i in range(per_byte)]
    )
