"""Prepare per-project model inputs from the feature mart: train/test split, imputation, scaling.

Imputation values and scaling statistics are computed from the training set only and saved with
the model, so a project's score never depends on the other projects in the scoring batch.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from brickwatch.operators.features import FEATURES, LABEL
from brickwatch.operators.quantiles import quantiles_for_few_groups, value_counts
from brickwatch.operators.ranking import with_position
from brickwatch.runtime import checkpoint

SEED = 42
TEST_FRACTION = 0.2


class ScalingStats(NamedTuple):
    """A feature's mean and population standard deviation over the training rows."""

    mean: float
    stddev: float


class ClassCounts(NamedTuple):
    """Number of training rows in each class."""

    on_time: int
    delayed: int

    @property
    def total(self) -> int:
        """Total number of training rows."""
        return self.on_time + self.delayed


class TrainingProfile(NamedTuple):
    """Training set statistics required to fit a model.

    Attributes:
        medians: Exact median of each feature, or 0 for an all-null feature.
        scales: Scaling statistics of each feature after median imputation.
    """

    sizes: ClassCounts
    medians: dict[str, float]
    scales: dict[str, ScalingStats]


class SingleClassError(ValueError):
    """Raised when the training data does not contain both delayed and on-time projects."""


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``active`` for unlabeled rows, otherwise ``train`` or ``test``.

    Each class is ordered by a seeded hash of the project ID and split at exactly ``test_fraction``,
    so the result is independent of row order and storage layout. Only IDs are sorted to find the
    two cutoffs. The input is checkpointed, so the result is cheap to reuse.
    """
    checkpointed_df = checkpoint(df)
    id_hash = xxhash64(lit(seed), "project_id")
    labeled_df = checkpointed_df.filter(col(LABEL).isNotNull()).select(
        LABEL, id_hash.alias("draw"), "project_id"
    )
    ranked_df = with_position(
        labeled_df, [col("draw"), col("project_id")], groups=[LABEL]
    )
    cutoffs_df = ranked_df.filter(
        col("position") == F.round(col("group_size") * test_fraction)
    )
    split_name = when(col(LABEL).isNull(), "active")
    for cutoff in cutoffs_df.collect():
        is_tied = (id_hash == cutoff.draw) & (col("project_id") <= cutoff.project_id)
        is_test = (col(LABEL) == cutoff[LABEL]) & ((id_hash < cutoff.draw) | is_tied)
        split_name = split_name.when(is_test, "test")
    return checkpointed_df.withColumn("split_name", split_name.otherwise("train"))


def compute_training_profile(
    train_df: DataFrame, names: Sequence[str] = FEATURES
) -> TrainingProfile:
    """Compute class counts, medians and scaling statistics in one pass over the labeled rows.

    Raises:
        SingleClassError: If the training data does not contain both classes.
    """
    column_stats = _compute_column_stats(
        train_df.filter(col(LABEL).isNotNull()), [LABEL, *names]
    )
    label_stats = column_stats.pop(LABEL, Row(known=0, zeros=0))
    class_counts = ClassCounts(label_stats.zeros, label_stats.known - label_stats.zeros)
    if not all(class_counts):
        raise SingleClassError(
            f"Training needs delayed and on-time projects, but got {class_counts}"
        )
    medians = dict.fromkeys(names, 0.0)
    scales = dict.fromkeys(names, ScalingStats(0.0, 0.0))
    for name, stats in column_stats.items():
        medians[name], scales[name] = stats.median, _compute_imputed_scaling_stats(
            stats, class_counts.total
        )
    return TrainingProfile(class_counts, medians, scales)


def _compute_column_stats(df: DataFrame, names: Sequence[str]) -> dict[str, Row]:
    """Compute statistics over each column's non-null values, omitting all-null columns."""
    value = col("value")
    occurrences = col("occurrences")
    mean = col("group_mean")
    stats_df = quantiles_for_few_groups(
        value_counts(unpivot_features(df, names=names), ["feature_name"], "value"),
        ["feature_name"],
        "value",
        {"least": 0, "median": 0.5, "greatest": 1},
        F.sum(occurrences).alias("known"),
        F.sum(when(value == 0, occurrences).otherwise(0)).alias("zeros"),
        F.max(mean).alias("mean"),
        F.sum(occurrences * (value - mean) ** 2).alias("squared_deviations"),
    )
    return {stats.feature_name: stats for stats in stats_df.collect()}


def _compute_imputed_scaling_stats(stats: Row, row_count: int) -> ScalingStats:
    """Combine the moments of a feature's observed and median-imputed values."""
    # Floating-point error in the sums can give a constant feature a nonzero standard deviation.
    if stats.least == stats.greatest:
        return ScalingStats(stats.median, 0.0)
    null_fraction = 1 - stats.known / row_count
    delta = stats.median - stats.mean
    squared_deviations = (
        stats.squared_deviations + delta**2 * stats.known * null_fraction
    )
    return ScalingStats(
        stats.mean + delta * null_fraction, math.sqrt(squared_deviations / row_count)
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str] = (), names: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot features to ``id_cols``, ``feature_name`` and ``value``, dropping null values."""
    wide_df = df.select(*id_cols, *(col(name).cast("double") for name in names))
    long_df = wide_df.unpivot(list(id_cols), list(names), "feature_name", "value")
    return long_df.filter(col("value").isNotNull())


def compute_training_medians(
    train_df: DataFrame, names: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Return the exact median of each feature, or 0 for an all-null feature."""
    medians = {
        name: stats.median
        for name, stats in _compute_column_stats(train_df, names).items()
    }
    return dict.fromkeys(names, 0.0) | medians


def impute_median(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Cast features to double and impute nulls with values from :func:`compute_training_medians`."""
    return df.withColumns({name: filled(name, medians) for name in medians})


def compute_scaling_stats(
    imputed_df: DataFrame, names: Sequence[str] = FEATURES
) -> dict[str, ScalingStats]:
    """Return the mean and population standard deviation of each imputed training feature."""

    def stddev(name: str) -> Column:
        # Rounding error from merging partial moments can give a constant feature a nonzero stddev.
        return when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)

    moments = imputed_df.agg(
        *(struct(avg(name), stddev(name)) for name in names)
    ).first()
    return {
        name: ScalingStats(*stats) for name, stats in zip(names, moments, strict=True)
    }


def standardize(df: DataFrame, scales: Mapping[str, ScalingStats]) -> DataFrame:
    """Standardize imputed features with statistics from :func:`compute_scaling_stats`.

    Constant features become 0.
    """
    return df.withColumns({name: z_score(col(name), scales[name]) for name in scales})


def filled(name: str, medians: Mapping[str, float]) -> Column:
    """Cast a feature to double and replace nulls with its training median."""
    return coalesce(col(name).cast("double"), lit(medians[name]))


def z_score(value: Column, stats: ScalingStats) -> Column:
    """Return the z-score of an imputed feature, or 0 if its training standard deviation is 0."""
    return (value - stats.mean) / stats.stddev if stats.stddev else lit(0.0)


def build_feature_matrix(
    df: DataFrame, medians: Mapping[str, float], scales: Mapping[str, ScalingStats]
) -> DataFrame:
    """Return one row per project and feature, with its split and raw, imputed and scaled values."""
    feature_structs = [
        struct(
            lit(name).alias("feature_name"),
            "split_name",
            col(name).cast("double").alias("raw_value"),
            filled(name, medians).alias("filled_value"),
            z_score(filled(name, medians), scales[name]).alias("scaled_value"),
        )
        for name in medians
    ]
    return df.select("project_id", inline(array(*feature_structs)))


def to_dense_vector(feature_cols: Sequence[Column | str]) -> Column:
    """Assemble imputed features into an MLlib dense vector."""
    return array_to_vector(array(*feature_cols))
