"""Exact Shapley values of a tree ensemble, computed per Arrow batch.

Implements path-dependent Tree SHAP (Lundberg, Erion and Lee, 2018, arXiv:1802.03888): a split on an
excluded feature averages its branches, weighted by training row count. The value function is a sum
over leaves, and each leaf's contribution depends only on which of its few split conditions a row
satisfies. Contributions are therefore precomputed in a lookup table per leaf, and tasks only
evaluate the conditions and look up the results.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SplitCondition(NamedTuple):
    """A leaf's bounds ``low < x <= high`` on one feature, and the fraction of rows that pass."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's weighted prediction and its split conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, SplitCondition]


def extract_leaves(nodes: Mapping[int, Row], weight: float) -> Iterator[Leaf]:
    """Yield the leaves of one MLlib tree, with their values multiplied by ``weight``."""
    stack = [(nodes[0], {})]
    while stack:
        node, conditions = stack.pop()
        if node.leftChild < 0:
            yield Leaf(node.prediction * weight, conditions)
            continue
        feature_index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover_fraction = conditions.get(feature_index, SplitCondition())
        for child, bounds in (
            (nodes[node.leftChild], (low, min(high, threshold))),
            (nodes[node.rightChild], (max(low, threshold), high)),
        ):
            child_condition = SplitCondition(
                *bounds, cover_fraction * child.rawCount / node.rawCount
            )
            stack.append((child, {**conditions, feature_index: child_condition}))


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the SHAP base value: the expected score with all features excluded."""
    return math.fsum(
        leaf.value
        * math.prod(condition.share for condition in leaf.conditions.values())
        for leaf in leaves
    )


def _build_contribution_table(
    leaf: Leaf, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build a leaf's lookup table of SHAP contributions.

    ``table[i, bitmask]`` is the contribution of condition ``i`` for a row that satisfies the
    conditions set in ``bitmask``. If each other feature is included with probability ``t``, the row
    reaches the leaf with probability equal to the product of ``t * satisfied + (1 - t) * share``.
    The Shapley value is the integral over ``t`` of feature ``i``'s marginal contribution, a
    polynomial that the given quadrature rule integrates exactly.
    """
    cover_fractions = np.array(
        [condition.share for condition in leaf.conditions.values()]
    )
    size = len(cover_fractions)
    deltas = ((np.arange(2**size) >> np.arange(size)[:, None]) & 1) - cover_fractions[
        :, None
    ]
    factors = cover_fractions[:, None] + points[:, None, None] * deltas
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return leaf.value * deltas * np.tensordot(weights, leave_one_out_products, axes=1)


def shapley_values(leaves: Sequence[Leaf], feature_cols: Sequence[Column]) -> Column:
    """Return an array column of per-feature SHAP values. Features must be non-null doubles."""
    max_conditions = max(len(leaf.conditions) for leaf in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_conditions // 2 + 1)
    lookup_tables = [
        (
            leaf.conditions,
            _build_contribution_table(leaf, (points + 1) / 2, weights / 2),
        )
        for leaf in leaves
        if leaf.conditions
    ]

    @arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy() for column in columns]
        shap_values = np.zeros((len(values), len(values[0])))
        for conditions, table in lookup_tables:
            bitmask = np.zeros(shap_values.shape[1], np.min_scalar_type(table.shape[1]))
            for feature_index, (low, high, _) in reversed(conditions.items()):
                bitmask += bitmask
                bitmask += (values[feature_index] > low) & (
                    values[feature_index] <= high
                )
            bitmask = bitmask.astype(np.intp)
            for feature_index, contributions in zip(conditions, table, strict=True):
                shap_values[feature_index] += contributions.take(bitmask)
        offsets = np.arange(0, shap_values.size + 1, len(values), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, shap_values.T.ravel())

    return compute_contributions(*feature_cols)
