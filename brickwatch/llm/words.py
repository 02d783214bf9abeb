"""Vectorized word tokenization and span hashing for batches of texts."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex

from brickwatch.llm.batches import expand_counts, lengths_to_offsets

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"
SPACE = ord(" ")

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + (values.astype(np.uint64) + 1) * _HASH_BASE)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of ``texts``, joined and padded with spaces, and per-text offsets.

    Text ``i`` spans ``offsets[i] : offsets[i + 1] - 1``.
    """
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(lengths) + 1


def build_character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points matching the regex ``[character_class]``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros(len(code_points), bool)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(f"[{character_class}]+", characters):
        table[match.start() : match.end()] = True
    return table


class SpanHasher:
    """Computes the polynomial hash of any span of a sequence in constant time using prefix sums."""

    def __init__(self):
        self._powers = self._inverse_powers = self._sums = np.empty(0, np.uint64)

    def load(self, values: np.ndarray) -> "SpanHasher":
        """Precompute prefix sums over unsigned ``values`` for subsequent calls to :meth:`spans`."""
        size = len(values)
        if len(self._powers) <= size:
            self._powers = np.cumprod(np.full(size + 2**16, _HASH_BASE, np.uint64))
            inverse = pow(_HASH_BASE, -1, 2**64)
            self._inverse_powers = np.cumprod(np.full(size + 2**16, inverse, np.uint64))
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(values, self._powers[:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        return self

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each span, which depends only on its values and not its position."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words.

    Attributes:
        characters: Lowercased code points of all texts, with non-word characters replaced by spaces.
        starts, ends: Start and end offsets of each word in ``characters``.
        offsets: Text ``i`` contains the words ``offsets[i] : offsets[i + 1]``.
    """

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class WordScanner:
    """Splits texts into lowercased words, defined as runs of characters in ``character_class``."""

    def __init__(self, character_class: str):
        self.hasher = SpanHasher()
        lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        uppercase = np.flatnonzero(build_character_table(r"\p{Lu}\p{Lt}"))
        lowercase_table[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._folded = np.where(
            build_character_table(character_class), lowercase_table, SPACE
        )

    def scan(self, texts: Sequence[str]) -> WordBatch:
        """Tokenize ``texts`` into words."""
        code_points, offsets = to_code_points(texts)
        characters = self._folded.take(code_points)
        in_word = characters != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordBatch(characters, starts, ends, np.searchsorted(starts, offsets))

    def shingles(
        self, texts: Sequence[str], size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and their per-text offsets.

        A text with fewer than ``size`` words yields a single shingle, or none if it has no words.
        """
        words = self.scan(texts)
        word_hashes = self.hasher.load(words.characters).spans(words.starts, words.ends)
        word_counts = np.diff(words.offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        text_indices, positions = expand_counts(shingle_counts)
        starts = words.offsets[text_indices] + positions
        ends = starts + np.minimum(word_counts, size)[text_indices]
        return self.hasher.load(word_hashes).spans(starts, ends), lengths_to_offsets(
            shingle_counts
        )
