"""Classification metrics, computed exactly without binning or sampling scores.

The functions take scored DataFrames with ``model``, ``is_delayed``, ``delay_probability`` and
``predicted_delayed`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from brickwatch.functions.numbers import ratio_or_zero
from brickwatch.operators.features import LABEL
from brickwatch.operators.ranking import with_running_totals
from brickwatch.operators.relational import union_all
from brickwatch.runtime import small_table

# Display names for labels 0 and 1.
CLASS_NAMES = ("On Time", "Delayed")

_OUTCOMES = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
_METRIC_NAMES = ("precision_score", "recall_score", "f1_score")


def _pad_missing_groups(
    df: DataFrame, group: str, group_names: Sequence[str]
) -> DataFrame:
    """Append a null-filled placeholder row per group name so that empty groups are reported."""
    placeholders_df = small_table(
        df.sparkSession, [(name,) for name in group_names], f"{group} string"
    )
    return union_all([df, placeholders_df])


def _count(actual: int, predicted: int) -> Column:
    return col(f"count_{actual}_{predicted}")


def _count_outcomes(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Aggregate confusion matrix counts per model into the columns read by :func:`_count`."""
    count_exprs = [
        count_if(
            (col(LABEL) == actual) & (col("predicted_delayed") == predicted)
        ).alias(f"count_{actual}_{predicted}")
        for actual, predicted in _OUTCOMES
    ]
    return (
        _pad_missing_groups(scored_df, "model", model_names)
        .groupBy("model")
        .agg(*count_exprs)
    )


def _support(label: int) -> Column:
    return _count(label, 0) + _count(label, 1)


def _class_metrics(label: int) -> tuple[Column, Column, Column]:
    """Return the precision, recall and F1 score of one class."""
    true_positives = _count(label, label)
    predicted_positives = _count(0, label) + _count(1, label)
    return (
        ratio_or_zero(true_positives, predicted_positives),
        ratio_or_zero(true_positives, _support(label)),
        ratio_or_zero(true_positives * 2, predicted_positives + _support(label)),
    )


def confusion_matrix(
    scored_df: DataFrame, model_names: Sequence[str] = ()
) -> DataFrame:
    """Return all four confusion matrix cells for each model in ``scored_df`` or ``model_names``."""
    cells = [
        struct(
            lit(actual).alias(LABEL),
            lit(predicted).alias("predicted_delayed"),
            _count(actual, predicted).alias("project_count"),
        )
        for actual, predicted in _OUTCOMES
    ]
    return _count_outcomes(scored_df, model_names).select(
        "model", inline(array(*cells))
    )


def classification_report(
    scored_df: DataFrame, model_names: Sequence[str] = ()
) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus averages and accuracy."""
    row_count = _support(0) + _support(1)
    metric_pairs = list(zip(_class_metrics(0), _class_metrics(1), strict=True))
    weighted_avgs = [
        ratio_or_zero(a * _support(0) + b * _support(1), row_count)
        for a, b in metric_pairs
    ]
    entries = {
        **{
            name: (_class_metrics(label), _support(label))
            for label, name in enumerate(CLASS_NAMES)
        },
        "accuracy": (
            [ratio_or_zero(_count(0, 0) + _count(1, 1), row_count)] * 3,
            row_count,
        ),
        "macro avg": ([(a + b) / 2 for a, b in metric_pairs], row_count),
        "weighted avg": (weighted_avgs, row_count),
    }
    entry_structs = [
        struct(
            lit(entry).alias("entry"),
            *(
                metric.alias(name)
                for metric, name in zip(metrics, _METRIC_NAMES, strict=True)
            ),
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    ]
    return _count_outcomes(scored_df, model_names).select(
        "model", inline(array(*entry_structs))
    )


def _cumulative_counts_by_threshold(df: DataFrame, group: str, score: str) -> DataFrame:
    """Count each class per group and distinct score, with running totals by descending score."""
    counts_df = df.groupBy(group, col(score).alias("threshold")).agg(
        count_if(col(LABEL) == 1).alias("delayed"),
        count_if(col(LABEL) == 0).alias("on_time"),
    )
    return with_running_totals(
        counts_df, ["delayed", "on_time"], [desc("threshold")], [group]
    )


def roc_curve(scored_df: DataFrame, model_names: Sequence[str] = ()) -> DataFrame:
    """Return each model's ROC points: one per distinct probability, plus a null-threshold origin."""
    points_df = _cumulative_counts_by_threshold(scored_df, "model", "delay_probability")
    origins_df = (
        _pad_missing_groups(points_df, "model", model_names)
        .groupBy("model")
        .agg(*(F.max(name).alias(name) for name in ("total_delayed", "total_on_time")))
    )
    true_positives = zeroifnull("running_delayed")
    false_positives = zeroifnull("running_on_time")
    return union_all([origins_df, points_df]).select(
        "model",
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "total_delayed").alias("true_positive_rate"),
        try_divide(false_positives, "total_on_time").alias("false_positive_rate"),
    )


def roc_auc(
    df: DataFrame,
    group_names: Sequence[str] = (),
    group: str = "model",
    score: str = "delay_probability",
) -> DataFrame:
    """Compute ROC AUC per group.

    AUC is the probability that a delayed row scores higher than an on-time row, with ties counted
    as 0.5. It is null unless both classes are present. Groups in ``group_names`` are reported even
    if they have no rows.
    """
    positives_above = col("running_delayed") - col("delayed") / 2
    positives = zeroifnull(F.sum("delayed"))
    negatives = zeroifnull(F.sum("on_time"))
    auc = try_divide(
        F.sum(col("on_time") * positives_above), positives.cast("double") * negatives
    )
    return (
        _pad_missing_groups(
            _cumulative_counts_by_threshold(df, group, score), group, group_names
        )
        .groupBy(group)
        .agg(
            positives.alias("delayed_rows"),
            negatives.alias("on_time_rows"),
            auc.alias("roc_auc"),
        )
    )


def compare_models(scored_df: DataFrame, model_names: Sequence[str] = ()) -> DataFrame:
    """Return each model's test row count, ROC AUC, and delayed-class precision and recall."""
    precision, recall, _ = _class_metrics(1)
    return (
        _count_outcomes(scored_df, model_names)
        .join(roc_auc(scored_df, model_names), "model")
        .select(
            "model",
            (_support(0) + _support(1)).alias("test_rows"),
            "roc_auc",
            precision.alias("precision_delayed"),
            recall.alias("recall_delayed"),
        )
    )
