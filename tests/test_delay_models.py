"""The delay jobs with their real settings: held-out quality, and agreement with each other."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from brickwatch.operators.features import FEATURES, POINT_IN_TIME_FEATURES
from brickwatch.plans import delay_models
from brickwatch.plans.delay_models import BACKTEST_CUTOFF
from brickwatch.plans.register import Register
from brickwatch.runtime import run_concurrently
from tests import odd_register
from tests.support import assert_same_rows, run_reference_sql, values

# The jobs that use kept models rather than fitting their own.
JOBS = [
    delay_models.score_projects,
    delay_models.score_new_filings,
    delay_models.delay_classification_report,
    delay_models.delay_confusion_matrix,
    delay_models.delay_roc_curve,
    delay_models.delay_feature_importance,
    delay_models.explain_delay_predictions,
    delay_models.explanation_summary,
    delay_models.explanation_waterfall,
    delay_models.delay_risk_watchlist,
]


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return odd_register.write(tmp_path_factory.mktemp("register"), size=2_000)


@pytest.fixture(scope="module")
def results(spark, target, data_dir, sample_dir):
    """Each job's result on an odd register. The trees are trained twice, independently."""

    def fit_a_large_sample():
        folder = str(Path(sample_dir).with_name("sf0.1"))
        scored = delay_models.train_delay_boosted_trees(spark, folder).where(
            "split_name = 'test'"
        )
        signals = Register(spark, folder).model_rows.drop("is_delayed")
        return scored.join(signals, "project_id").toPandas()

    def run(job, *arguments):
        return job(spark, data_dir, *arguments).toPandas()

    fits = {
        "large_sample": fit_a_large_sample,
        "delay_model_run": partial(run, delay_models.delay_model_run, str(target)),
        "train_delay_boosted_trees": partial(
            run, delay_models.train_delay_boosted_trees
        ),
        "train_delay_logistic": partial(run, delay_models.train_delay_logistic),
        "delay_holdout_split": partial(run, delay_models.delay_holdout_split),
        "delay_feature_matrix": partial(run, delay_models.delay_feature_matrix),
    }
    uses = {job.__name__: partial(run, job, str(target)) for job in JOBS}
    return run_concurrently(spark, fits) | run_concurrently(spark, uses)


@pytest.fixture(scope="module")
def split(results):
    return results["delay_holdout_split"].set_index("project_id").sort_index()


def pivot_by_project(rows, column, by="feature_name"):
    return rows.pivot(index="project_id", columns=by, values=column).sort_index()


@pytest.fixture(scope="module")
def probabilities(results):
    return pivot_by_project(results["score_projects"], "delay_probability", by="model")


def pairwise_auc(scores, labels):
    differences = np.subtract.outer(
        scores[labels == 1].values, scores[labels == 0].values
    )
    return (np.sign(differences).mean() + 1) / 2


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def impute_and_scale(raw, is_train):
    filled = raw.fillna(raw[is_train].median()).fillna(0)
    return ((filled - filled[is_train].mean()) / filled[is_train].std(ddof=0)).fillna(0)


def newton_fit(scaled, labels):
    """The minimum of the class-balanced, penalized log loss, with the intercept last."""
    x = scaled.assign(intercept=1.0).to_numpy()
    y = labels.to_numpy()
    weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.diag([1.0] * scaled.shape[1] + [0.0])
    fit = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ fit)
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        fit -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ fit)
    return fit


def test_features_are_filled_and_scaled_from_training_rows_alone(results, split):
    matrix = results["delay_feature_matrix"]
    expected = impute_and_scale(
        pivot_by_project(matrix, "raw_value"), split.split_name == "train"
    )
    assert pivot_by_project(matrix, "scaled_value").to_numpy() == approx(
        expected.to_numpy(), abs=1e-9
    )


def test_the_logistic_model_is_the_minimum_of_its_objective(
    results, split, probabilities
):
    scaled = pivot_by_project(results["delay_feature_matrix"], "scaled_value")
    is_train = split.split_name == "train"
    fit = results["train_delay_logistic"].set_index("term").coefficient
    expected = newton_fit(scaled[is_train], split.is_delayed[is_train])
    assert fit[[*scaled.columns, "intercept"]].to_numpy() == approx(expected, abs=1e-4)
    assert fit.feat_approval_lag_days == 0
    by_formula = sigmoid(scaled @ fit[scaled.columns] + fit.intercept)
    assert probabilities.logistic.to_numpy() == approx(by_formula.to_numpy(), abs=1e-6)


def test_training_the_trees_again_gives_the_same_model(results, probabilities):
    again = (
        results["train_delay_boosted_trees"].set_index("project_id").delay_probability
    )
    assert again.to_numpy() == approx(
        probabilities.boosted_trees[again.index].to_numpy()
    )


@pytest.mark.parametrize("model", ["logistic", "boosted_trees"])
def test_held_out_figures_agree_and_match_the_best_single_feature(
    results, split, probabilities, model
):
    def of_model(job):
        return results[job][results[job].model == model]

    is_test = split.split_name == "test"
    labels = split.is_delayed[is_test]
    scores = probabilities[model][is_test]
    [summary] = of_model("delay_model_run").itertuples()
    assert summary.train_rows + summary.test_rows == split.is_delayed.count()
    assert summary.roc_auc == approx(pairwise_auc(scores, labels))
    raw = pivot_by_project(results["delay_feature_matrix"], "raw_value")[is_test]
    assert (
        summary.roc_auc
        > pairwise_auc(raw.feat_builder_delay_rate_pct, labels) - 0.1
        > 0.5
    )

    curve = of_model("delay_roc_curve").sort_values(
        ["true_positives", "false_positives"]
    )
    assert len(curve) == scores.nunique() + 1
    heights = curve.true_positive_rate.rolling(2).mean()
    assert (heights * curve.false_positive_rate.diff()).sum() == approx(summary.roc_auc)

    delayed = of_model("delay_classification_report").set_index("entry").loc["Delayed"]
    assert delayed.precision_score == summary.precision_delayed
    assert delayed.precision_score == approx(labels[scores > 0.5].mean())
    assert delayed.recall_score == approx((scores[labels == 1] > 0.5).mean())
    for cell in of_model("delay_confusion_matrix").itertuples():
        in_cell = (labels == cell.is_delayed) & (
            (scores > 0.5) == cell.predicted_delayed
        )
        assert cell.project_count == in_cell.sum()


def test_contributions_add_up_to_the_score(results, probabilities):
    explained = results["explain_delay_predictions"]
    [base_value] = explained.base_value.unique()
    log_odds = base_value + pivot_by_project(explained, "contribution").sum(axis=1)
    assert sigmoid(log_odds).to_numpy() == approx(
        probabilities.boosted_trees.to_numpy(), abs=1e-9
    )

    sizes, starts, ends = (
        pivot_by_project(
            results["explanation_waterfall"], column, by="step_no"
        ).to_numpy()
        for column in ("contribution", "start_value", "end_value")
    )
    assert (np.diff(abs(sizes)) <= 0).all()
    assert (starts[:, 0] == base_value).all() and (starts[:, 1:] == ends[:, :-1]).all()
    assert ends[:, -1] == approx(log_odds.to_numpy(), abs=1e-9)


def test_features_are_ranked_by_gain_and_by_impact(results, split):
    gains = results["delay_feature_importance"].sort_values("sort_position")
    assert (
        gains.importance.is_monotonic_increasing and gains.importance.sum() == approx(1)
    )
    assert tuple(gains.iloc[0]) == ("feat_approval_lag_days", "Approval Lag Days", 0, 1)

    contributions = pivot_by_project(
        results["explain_delay_predictions"], "contribution"
    )
    held_out = contributions[split.split_name == "test"]
    expected = held_out.abs().mean().sort_values(ascending=False, kind="stable")
    impacts = results["explanation_summary"].sort_values("impact_rank")
    assert list(impacts.feature_name) == list(expected.index) and len(impacts) == len(
        FEATURES
    )
    assert impacts.mean_abs_contribution.to_numpy() == approx(expected.to_numpy())


def test_the_watchlist_holds_the_riskiest_active_projects(
    results, split, probabilities, target
):
    active = probabilities.boosted_trees[split.split_name == "active"]
    expected = list(active.sort_values(ascending=False, kind="stable").index[:20])
    stored = pd.read_parquet(target / "delay_study" / "watchlist.parquet")
    for watchlist in (results["delay_risk_watchlist"], stored):
        assert list(watchlist.sort_values("watch_rank").project_id) == expected


def test_on_enough_held_out_rows_the_trees_beat_the_builders_delay_rate(results):
    rows = results["large_sample"]
    alone = pairwise_auc(
        rows.feat_builder_delay_rate_pct.astype(float), rows.is_delayed
    )
    assert (
        len(rows) >= 2_000
        and pairwise_auc(rows.delay_probability, rows.is_delayed) >= alone
    )


@pytest.mark.parametrize(
    ("stored", "job"),
    [
        ("classification_report", "delay_classification_report"),
        ("roc_curve", "delay_roc_curve"),
        ("feature_importance", "delay_feature_importance"),
        ("explanation_summary", "explanation_summary"),
    ],
)
def test_a_study_stores_what_the_single_jobs_give(results, target, stored, job):
    rows = pd.read_parquet(target / "delay_study" / f"{stored}.parquet")[
        results[job].columns
    ]
    assert_same_rows(
        *(frame.fillna(-1).itertuples(index=False) for frame in (rows, results[job]))
    )


def test_a_named_model_scores_other_rows_and_is_never_fitted(
    spark, results, target, odd_dir
):
    [kept] = (target / "models").iterdir()
    shutil.copytree(kept, target / "models" / "spring")
    files = set(target.rglob("*"))
    for job in (delay_models.score_projects, delay_models.score_new_filings):
        assert (
            job(spark, odd_dir, str(target), model="spring").first().delay_probability
            > 0
        )
    with pytest.raises(FileNotFoundError, match="train it first"):
        delay_models.delay_feature_importance(
            spark, odd_dir, str(target), model="autumn"
        )
    assert set(target.rglob("*")) == files


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_the_backtest_knows_nothing_from_the_cut_on(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = pd.DataFrame(run_reference_sql("point_in_time_features", folder)).set_index(
        "project_id"
    )
    rows = rows[rows.registration_date < BACKTEST_CUTOFF].sort_index()
    built = pd.read_parquet(f"{folder}/registered_projects.parquet").set_index(
        "project_id"
    )
    was_delivered = (
        built.actual_completion_date[rows.index].fillna(BACKTEST_CUTOFF)
        < BACKTEST_CUTOFF
    )
    is_train = was_delivered & rows.is_delayed.notna()
    scaled = impute_and_scale(
        rows[list(POINT_IN_TIME_FEATURES)].astype(float), is_train
    )
    fit = newton_fit(scaled[is_train], rows.is_delayed[is_train])
    expected = sigmoid(scaled[~was_delivered] @ fit[:-1] + fit[-1])

    forecast = delay_models.delay_model_backtest(spark, folder)
    actual = dict(values(forecast, "project_id", "delay_probability"))
    assert actual == approx(expected.to_dict(), abs=1e-5)


def test_there_is_no_forecast_without_deliveries_to_learn_from(spark, empty_dir):
    assert values(delay_models.delay_model_backtest(spark, empty_dir)) == []
