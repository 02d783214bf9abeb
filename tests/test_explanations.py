"""Tests for Shapley values against a brute-force calculation over all feature subsets."""

import itertools
import math
import random

import pytest

from brickwatch.models import explanations
from brickwatch.models.boosting import (
    BoostedModel,
    BoostingSettings,
    train_boosted_trees,
)
from tests.support import table, values

FEATURE_NAMES = ("feat_a", "feat_b", "feat_c", "feat_unused")
SETTINGS = BoostingSettings(trees=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng, examples = random.Random(11), []
    for i in range(400):
        a = rng.random()
        b = rng.randrange(5)
        c = rng.choice([None, 1e9, rng.random()])
        examples.append((f"P{i:03}", int(a * b + rng.random() > 1.6), a, b, c, 0))
    schema = "project_id string, is_delayed int, " + ", ".join(
        f"{n} double" for n in FEATURE_NAMES
    )
    return table(schema, *examples)


@pytest.fixture(scope="module")
def model(rows, tmp_path_factory):
    return train_boosted_trees(
        rows, str(tmp_path_factory.mktemp("model")), SETTINGS, FEATURE_NAMES
    )


def expected_output(nodes, node, inputs, subset):
    """Return a tree's expected output given only the features whose indices are in ``subset``."""
    if node.leftChild < 0:
        return node.prediction
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    feature = node.split.featureIndex
    if feature in subset:
        next_node = (
            left
            if inputs[feature] <= node.split.leftCategoriesOrThreshold[0]
            else right
        )
        return expected_output(nodes, next_node, inputs, subset)
    return sum(
        child.rawCount / node.rawCount * expected_output(nodes, child, inputs, subset)
        for child in (left, right)
    )


def shapley_value(trees, inputs, feature):
    """Return the mean marginal log-odds contribution of ``feature`` over all permutations."""

    def log_odds(subset):
        return 2 * sum(
            w * expected_output(nodes, nodes[0], inputs, subset) for nodes, w in trees
        )

    perms = list(itertools.permutations(range(len(inputs))))
    prefixes = [perm[: perm.index(feature)] for perm in perms]
    return sum(
        log_odds((*subset, feature)) - log_odds(subset) for subset in prefixes
    ) / len(perms)


def test_contributions_are_exact_shapley_values(spark, rows, model):
    trees = list(zip(model.trees(spark), model.ensemble.treeWeights, strict=True))
    sample_df = rows.filter("project_id < 'P030'")
    probabilities = dict(
        values(model.with_probability(sample_df), "project_id", "delay_probability")
    )
    for project_id, attributions, base_value in explanations.compute_attributions(
        model, sample_df
    ).collect():
        inputs = [attribution.feature_value for attribution in attributions]
        contributions = [attribution.contribution for attribution in attributions]
        expected = [
            shapley_value(trees, inputs, index) for index in range(len(FEATURE_NAMES))
        ]
        assert contributions == pytest.approx(expected, abs=1e-12)
        probability = 1 / (1 + math.exp(-base_value - sum(contributions)))
        assert probability == pytest.approx(probabilities[project_id], abs=1e-12)


def test_model_is_independent_of_row_order_and_survives_save_and_load(
    spark, rows, model, tmp_path
):
    assert BoostedModel.load(spark, str(tmp_path)) is None
    train_boosted_trees(rows.repartition(5), str(tmp_path), SETTINGS, FEATURE_NAMES)
    loaded_model = BoostedModel.load(spark, str(tmp_path))
    assert values(loaded_model.with_probability(rows)) == values(
        model.with_probability(rows)
    )
