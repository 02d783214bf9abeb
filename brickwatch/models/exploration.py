"""Exploratory analysis of the feature mart before training. Projects are not deduplicated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from brickwatch.models.dataset import unpivot_features
from brickwatch.models.evaluation import roc_auc
from brickwatch.operators.features import FEATURES, LABEL
from brickwatch.operators.quantiles import quantiles_for_few_groups, value_counts
from brickwatch.operators.relational import union_all
from brickwatch.runtime import checkpoint, small_table

# Maximum box plot whisker length, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5


def _outcome_counts() -> dict[str, Column]:
    return {
        "labelled_rows": count(LABEL),
        "active_rows": count_if(col(LABEL).isNull()),
        "delayed_rows": count_if(col(LABEL) == 1),
    }


def _summarize(grouped: GroupedData, count_exprs: Mapping[str, Column]) -> DataFrame:
    totals_df = grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    delay_rate = try_divide(col("delayed_rows") * 100, "labelled_rows")
    return totals_df.withColumn("delay_rate_pct", delay_rate)


def label_summary(features_df: DataFrame) -> DataFrame:
    """Return labeled and unlabeled row counts and the delay rate among labeled rows."""
    return _summarize(features_df.groupBy(), _outcome_counts())


def delay_rate_by_tier(features_df: DataFrame) -> DataFrame:
    """Compute :func:`label_summary` per builder risk tier, plus a grand total with a null tier."""
    count_exprs = _outcome_counts()
    tiers_df = _summarize(
        features_df.groupBy(col("feat_builder_risk_tier").alias("risk_tier")),
        count_exprs,
    )
    exploded_df = tiers_df.withColumn(
        "risk_tier", explode(array("risk_tier", lit(None)))
    )
    # Unlike a rollup, this produces a grand total row even when the mart is empty.
    placeholder_df = small_table(features_df.sparkSession, [(None,)], "risk_tier int")
    total_exprs = {name: zeroifnull(F.sum(name)) for name in count_exprs}
    return _summarize(
        union_all([exploded_df, placeholder_df]).groupBy("risk_tier"), total_exprs
    )


def feature_box_stats(
    features_df: DataFrame, feature_name: str = "feat_builder_avg_delay_days"
) -> DataFrame:
    """Compute a feature's box plot statistics per class: quartiles, whiskers and outlier count."""
    counts_df = checkpoint(
        value_counts(
            unpivot_features(features_df, [LABEL], [feature_name]), [LABEL], "value"
        )
    )
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    quartiles_df = quantiles_for_few_groups(counts_df, [LABEL], "value", quartiles)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    # Broadcast the quartiles (one row per class). The inner join drops unlabeled rows.
    return (
        counts_df.join(broadcast(quartiles_df), LABEL)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.sum("occurrences").alias("row_count"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("occurrences"))).alias(
                "outlier_count"
            ),
        )
        .select(
            LABEL,
            "row_count",
            "q1",
            "median_value",
            "q3",
            "whisker_low",
            "whisker_high",
            "outlier_count",
        )
    )


def single_feature_auc(features_df: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC as a baseline for the models."""
    long_df = unpivot_features(features_df.filter(col(LABEL).isNotNull()), [LABEL])
    return roc_auc(long_df, FEATURES, group="feature_name", score="value")
