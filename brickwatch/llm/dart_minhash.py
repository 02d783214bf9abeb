"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets.

Each element has a (weight, rank) plane with points, called darts, drawn from a unit-rate Poisson
process. Darts are derived from hashes alone, so they are identical for all sets. A dart hits a set
if its weight is below the element's weight in that set. Each dart maps to one signature coordinate,
which stores the minimum rank of its hits. Two sets match in a coordinate with probability equal to
their weighted Jaccard similarity, and ``k`` coordinates cost about ``k log k`` darts rather than
``k`` per element.
"""

import math
from dataclasses import dataclass

import numpy as np

from brickwatch.llm.batches import expand_counts
from brickwatch.llm.words import combine_hashes, mix64

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_PER_CELL = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

_SETS_PER_BATCH = 32


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets stored as parallel arrays, with one entry per (set, element), sorted by set."""

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.n_sets)

    def take(self, set_ids: np.ndarray) -> "WeightedSets":
        """Return the selected sets, reindexed from 0."""
        starts = np.searchsorted(self.owners, set_ids)
        new_ids, offsets = expand_counts(
            np.searchsorted(self.owners, set_ids, "right") - starts
        )
        indices = starts[new_ids] + offsets
        return WeightedSets(
            len(set_ids), new_ids, self.elements[indices], self.weights[indices]
        )


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Compute each set's minimum dart rank per coordinate. Empty sets get infinity."""
    signatures = np.full((sets.n_sets, n_hashes), np.inf)
    totals = sets.totals()
    pending = np.flatnonzero(totals)
    n_darts = n_hashes * (math.log(n_hashes) + 2)
    while len(pending):
        for start in range(0, len(pending), _SETS_PER_BATCH):
            batch = pending[start : start + _SETS_PER_BATCH]
            signatures[batch] = _compute_min_ranks(
                sets.take(batch), n_darts / totals[batch], n_hashes
            )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        n_darts *= 1.5
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each to a signed integer."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _compute_min_ranks(
    sets: WeightedSets, rank_limits: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute the minimum rank per set and coordinate among hits below the set's rank limit.

    Region ``v`` of an element spans weights ``2**v - 1`` to ``2**(v + 1) - 1`` and is split along
    the rank axis into unit-area cells, so even a large weight needs only a few regions.
    """
    entry_idx, region = expand_counts(
        np.ceil(np.log2(1 + sets.weights)).astype(np.int64)
    )
    set_ids = sets.owners[entry_idx]
    width = np.exp2(region)
    coverage = (sets.weights[entry_idx] - (width - 1)) / width
    region_hashes = combine_hashes(sets.elements[entry_idx], region)

    cell_region, cell_number = expand_counts(
        np.ceil(rank_limits[set_ids] * width).astype(np.int64)
    )
    cell_hashes = combine_hashes(region_hashes[cell_region], cell_number)
    cell, dart_number = expand_counts(
        _DARTS_PER_CELL[(cell_hashes >> 48).view(np.int64)]
    )

    # A dart's hash gives its rank within the cell, its weight within the region and its coordinate.
    darts = combine_hashes(cell_hashes[cell], dart_number).view(np.int64)
    dart_region = cell_region[cell]
    ranks = (cell_number[cell] + (darts & 0xFFFFFFFF) / 2**32) / width[dart_region]
    ranks[(darts >> 32) & 0xFFFF >= coverage[dart_region] * 2**16] = np.inf
    coordinates = ((darts >> 48) & 0xFFFF) * n_hashes >> 16

    min_ranks = np.full((sets.n_sets, n_hashes), np.inf)
    np.minimum.at(
        min_ranks.reshape(-1), set_ids[dart_region] * n_hashes + coordinates, ranks
    )
    return np.where(min_ranks < rank_limits[:, None], min_ranks, np.inf)
