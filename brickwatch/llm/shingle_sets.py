"""Weighted word shingle sets and exact weighted Jaccard similarity."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from brickwatch.llm import words
from brickwatch.llm.batches import expand_counts
from brickwatch.llm.dart_minhash import WeightedSets

_CELLS_PER_PRODUCT = 2**21


def term_frequency_weight(count: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency weight, so that repeated shingles do not dominate."""
    return 1 + np.log(count)


class Shingler:
    """Splits texts into shingles of ``size`` words, ignoring case and punctuation."""

    def __init__(self, size: int):
        self._scanner = words.WordScanner(words.LETTERS_AND_DIGITS)
        self._size = size

    def weighted_sets(self, texts: Sequence[str]) -> WeightedSets:
        """Return each text's distinct shingles and their weights."""
        text_indices, shingles, counts = self._count(texts)
        return WeightedSets(
            len(texts), text_indices, shingles, term_frequency_weight(counts)
        )

    def similarities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarity matrix of ``texts``.

        The ``n``-th occurrence of a shingle is a separate feature, weighted by its marginal
        contribution to the shingle's weight. The sum of minimum weights then equals the total
        weight of the shared features, which can be computed as a matrix product.
        """
        text_indices, shingles, counts = self._count(texts)
        total_weights = np.bincount(
            text_indices, term_frequency_weight(counts), len(texts)
        )
        entry_ids, ranks = expand_counts(counts)
        feature_ids, _ = pd.factorize(words.combine_hashes(shingles[entry_ids], ranks))
        is_shared = np.bincount(feature_ids) > 1
        shared = np.flatnonzero(is_shared[feature_ids])
        rows = text_indices[entry_ids[shared]]
        columns = (np.cumsum(is_shared) - 1)[feature_ids[shared]]
        ranks = ranks[shared]
        weight_deltas = term_frequency_weight(ranks + 1) - (
            ranks > 0
        ) * term_frequency_weight(np.maximum(ranks, 1))

        intersection = np.zeros((len(texts), len(texts)))
        n_columns = np.count_nonzero(is_shared)
        block_width = _CELLS_PER_PRODUCT // len(texts) + 1
        for block_start in range(0, n_columns, block_width):
            in_block = (columns >= block_start) & (columns < block_start + block_width)
            block = np.zeros((len(texts), min(block_width, n_columns - block_start)))
            block[rows[in_block], columns[in_block] - block_start] = np.sqrt(
                weight_deltas[in_block]
            )
            intersection += block @ block.T
        np.fill_diagonal(intersection, total_weights)
        return intersection / np.maximum(
            total_weights[:, None] + total_weights - intersection, 1
        )

    def _count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each text's distinct shingles, in text order."""
        shingles, offsets = self._scanner.shingles(texts, self._size)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        entry_ids, unique_keys = pd.factorize(shingles + text_indices.view(np.uint64))
        unique_indices = np.empty(len(unique_keys), np.int64)
        unique_indices[entry_ids] = np.arange(len(entry_ids))
        return (
            text_indices[unique_indices],
            shingles[unique_indices],
            np.bincount(entry_ids),
        )
