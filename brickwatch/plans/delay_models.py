"""Jobs for feature exploration and for delay model training, evaluation and scoring.

The mart's builder features include each project's own outcome (target leakage), so holdout metrics
do not reflect forecast accuracy. Use ``delay_model_backtest`` to measure that.

Training jobs save their models to ``<target>/models`` under the name ``model``. Given that name,
the other jobs apply the saved models to the current data and never retrain. Without a name, they
load the models that exactly match the current training data, and train them if none exist.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brickwatch import tables
from brickwatch.functions.dates import load_timestamp
from brickwatch.models import dataset, evaluation, explanations, exploration, scoring
from brickwatch.models.boosting import BoostingSettings
from brickwatch.models.study import (
    BOOSTED_TREES,
    LOGISTIC_ONE_HOT,
    MODELS,
    DelayExperiment,
    backtest,
)
from brickwatch.operators import cleaning, features
from brickwatch.operators.features import LABEL
from brickwatch.operators.staging import stg_projects
from brickwatch.plans import marts
from brickwatch.plans.register import Register, open_marts
from brickwatch.sources.warehouse import Warehouse

# The backtest treats everything from this date onward as unseen data.
BACKTEST_CUTOFF = dt.date(2023, 1, 1)


def _create_study(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
    tasks: int | None = None,
) -> DelayExperiment:
    features_df = open_marts(spark, data_dir).model_rows
    return DelayExperiment(features_df, target, BoostingSettings(tasks=tasks), model)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled and unlabeled rows in the feature mart and compute the delay rate."""
    return exploration.label_summary(open_marts(spark, data_dir).delay_features)


def delay_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per builder risk tier and for the whole feature mart."""
    return exploration.delay_rate_by_tier(open_marts(spark, data_dir).delay_features)


def builder_delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of builders' mean past delay for on-time and delayed projects."""
    return exploration.feature_box_stats(open_marts(spark, data_dir).delay_features)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC for separating delayed from on-time projects."""
    return exploration.single_feature_auc(open_marts(spark, data_dir).delay_features)


def delay_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split of completed projects, stratified by label."""
    features_df = open_marts(spark, data_dir).model_rows.select(
        "project_id", LABEL, "feat_builder_risk_tier", "feat_complaints_per_100_units"
    )
    return dataset.stratified_split(features_df)


def delay_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's raw, imputed (with training medians) and standardized features."""
    experiment = _create_study(spark, data_dir)
    medians = dataset.compute_training_medians(experiment.train)
    scaling_stats = dataset.compute_scaling_stats(
        dataset.impute_median(experiment.train, medians)
    )
    return dataset.build_feature_matrix(experiment.rows, medians, scaling_stats)


def train_delay_logistic(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Train and save the class-balanced logistic regression, and return its coefficients."""
    return _create_study(spark, data_dir, target, model).train_logistic().terms(spark)


def train_delay_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Train and save the boosted trees, and return each completed project's delay probability."""
    experiment = _create_study(spark, data_dir, target, model, tasks)
    labeled_df = experiment.rows.filter(col(LABEL).isNotNull())
    scored_df = experiment.train_boosted_trees().with_probability(labeled_df)
    return scored_df.select("project_id", "split_name", LABEL, "delay_probability")


def score_projects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score all completed and active projects with both models."""
    experiment = _create_study(spark, data_dir, target, model)
    return experiment.score(experiment.rows).select(
        "project_id",
        "model",
        "split_name",
        LABEL,
        "delay_probability",
        "predicted_delayed",
    )


def score_new_filings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score filed but unregistered projects with the boosted trees and one-hot logistic model.

    Builder and market features come only from the loaded tables, so a filing cannot affect
    training or another project's score.
    """
    register = open_marts(spark, data_dir)
    filings_df = cleaning.clean_projects(register.source.read(tables.PROJECT_FILINGS))
    new_projects_df = filings_df.join(register.projects, "project_id", "left_anti")
    scorecard_df, snapshot_df = register.derive("scorecard", "market_snapshot")
    features_df = features.delay_features(
        stg_projects(new_projects_df.withColumn(tables.LOADED_AT, load_timestamp())),
        features.select_riskiest_scorecard_rows(scorecard_df),
        snapshot_df,
        history=features.compute_builder_history(register.stg_projects),
    )
    experiment = DelayExperiment(register.model_rows, target, name=model)
    models = {
        BOOSTED_TREES: experiment.boosted_trees,
        LOGISTIC_ONE_HOT: experiment.logistic_one_hot,
    }
    scored_df = scoring.score_projects(models, features_df.filter(col(LABEL).isNull()))
    band = scoring.risk_band(col("delay_probability")).alias("risk_band")
    return scored_df.select(
        "project_id", "model", *features.FEATURES, "delay_probability", band
    )


def delay_classification_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Report both models' precision, recall, F1 and support on the test set."""
    experiment = _create_study(spark, data_dir, target, model)
    return evaluation.classification_report(experiment.test_scores, MODELS)


def delay_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute both models' confusion matrices on the test set."""
    experiment = _create_study(spark, data_dir, target, model)
    return evaluation.confusion_matrix(experiment.test_scores, MODELS)


def delay_roc_curve(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute both models' full ROC curves on the test set."""
    experiment = _create_study(spark, data_dir, target, model)
    return evaluation.roc_curve(experiment.test_scores, MODELS)


def delay_feature_importance(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank the features by their share of the boosted trees' gain."""
    experiment = _create_study(spark, data_dir, target, model)
    return explanations.feature_importance(spark, experiment.boosted_trees)


def explain_delay_predictions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute exact per-feature Shapley values for each project's boosted-tree score."""
    experiment = _create_study(spark, data_dir, target, model)
    attributions_df = explanations.compute_attributions(
        experiment.boosted_trees, experiment.rows
    )
    return explanations.explode_attributions(attributions_df)


def explanation_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Rank the features by their mean absolute contribution on the test set."""
    return _create_study(spark, data_dir, target, model).explanation_summary()


def explanation_waterfall(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Build each project's waterfall from base value to score, ordered by contribution size."""
    experiment = _create_study(spark, data_dir, target, model)
    attributions_df = explanations.compute_attributions(
        experiment.boosted_trees, experiment.rows
    )
    return explanations.explanation_waterfall(attributions_df)


def delay_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """List the top 20 active projects by delay probability, with their risk bands."""
    return _create_study(spark, data_dir, target, model).watchlist()


def delay_model_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    model: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run the full experiment: train both models on the stored feature mart and compare them.

    The mart is built first if it is missing from ``data_dir``. Reports, ROC curves, feature
    importances, explanations and the watchlist are written to ``<target>/delay_study``.
    """
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if source.exists(tables.DELAY_FEATURES):
        mart_df = source.read(tables.DELAY_FEATURES)
    else:
        mart_df = marts.mart_delay_features(spark, data_dir, warehouse.root)
    features_df = features.deduplicate_projects(mart_df)
    experiment = DelayExperiment(
        features_df, target, BoostingSettings(tasks=tasks), model
    )
    experiment.train_all()
    results = {
        "model_comparison": experiment.comparison(),
        "classification_report": evaluation.classification_report(
            experiment.test_scores, MODELS
        ),
        "roc_curve": evaluation.roc_curve(experiment.test_scores, MODELS),
        "feature_importance": explanations.feature_importance(
            spark, experiment.boosted_trees
        ),
        "explanation_summary": experiment.explanation_summary(),
        "watchlist": experiment.watchlist(),
    }
    return warehouse.section("delay_study").replace_all(results)["model_comparison"]


def delay_model_backtest(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest by training on projects completed before a cutoff and scoring those still active."""
    return backtest(
        features.point_in_time_features(Register(spark, data_dir).stg_projects), as_of
    )
