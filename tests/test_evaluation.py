"""Tests for model metrics against hand-calculated values."""

import pytest
from pytest import approx

from brickwatch.models import evaluation, exploration, scoring
from tests.support import apply_column_function, table, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def scored_projects():
    """Return two delayed and three on-time projects, with one score tied across classes."""
    pairs = [(1, 0.8), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.2)]
    return table(
        "model string, is_delayed int, delay_probability double, predicted_delayed int",
        *(("m", label, score, int(score > 0.5)) for label, score in pairs),
    )


def test_confusion_matrix_has_four_cells_per_model():
    counts = values(evaluation.confusion_matrix(scored_projects(), ["m", "unused"]))
    assert [row[-1] for row in counts] == [3, 0, 1, 1, 0, 0, 0, 0]


def test_classification_report():
    assert {
        row[1]: row[2:]
        for row in values(evaluation.classification_report(scored_projects()))
    } == {
        "On Time": approx((3 / 4, 1, 6 / 7, 3)),
        "Delayed": approx((1, 1 / 2, 2 / 3, 2)),
        "accuracy": approx((0.8, 0.8, 0.8, 5)),
        "macro avg": approx((7 / 8, 3 / 4, 16 / 21, 5)),
        "weighted avg": approx((17 / 20, 4 / 5, 82 / 105, 5)),
    }


def test_tied_scores_share_one_roc_point_and_count_half_in_auc():
    assert [row[1:] for row in values(evaluation.roc_curve(scored_projects()))] == [
        (None, 0, 0, 0, 0),
        (0.8, 1, 0, 0.5, 0),
        (0.5, 2, 1, 1, 1 / 3),
        (0.2, 2, 3, 1, 1),
    ]
    assert values(evaluation.compare_models(scored_projects())) == [
        ("m", 5, approx(5.5 / 6), 1, 0.5)
    ]


def test_roc_auc_is_null_for_single_class():
    assert values(evaluation.roc_auc(scored_projects().filter("is_delayed = 0"))) == [
        ("m", 0, 3, None)
    ]


def test_risk_bands_include_their_upper_bound():
    expected = {
        "0": None,
        "0.4": "Low",
        "0.65": "Medium",
        "0.8": "High",
        "0.81": "Critical",
    }
    assert (
        apply_column_function(
            lambda col: scoring.risk_band(col.cast("double")), expected
        )
        == expected
    )


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences():
    df = table(
        "is_delayed int, days int", *((1, n) for n in (0, 2, 3, 4, 8)), (None, 99)
    )
    assert values(exploration.feature_box_stats(df, "days")) == [
        (1, 5, 2, 3, 4, 0, 4, 1)
    ]
