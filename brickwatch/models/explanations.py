"""Global feature importance and per-project SHAP explanations for the boosted model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    avg,
    col,
    desc,
    initcap,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
)

from brickwatch.models import dataset, shapley
from brickwatch.models.boosting import BoostedModel
from brickwatch.operators.features import FEATURES
from brickwatch.operators.ranking import top_ranked
from brickwatch.runtime import small_table

# MLlib's GBT margin is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


def _display_name() -> Column:
    words = translate(regexp_replace("feature_name", "^feat_", ""), "_", " ")
    return initcap(words).alias("display_name")


def feature_importance(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return normalized gain-based feature importances, ranked in ascending order."""
    importances = zip(
        model.medians, model.ensemble.featureImportances.toArray().tolist(), strict=True
    )
    sorted_importances = sorted(importances, key=lambda item: item[::-1])
    rows = [
        (*item, position) for position, item in enumerate(sorted_importances, start=1)
    ]
    importance_df = small_table(
        spark, rows, "feature_name string, importance double, sort_position int"
    )
    return importance_df.select(
        "feature_name", _display_name(), "importance", "sort_position"
    )


def compute_attributions(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Compute each project's SHAP ``base_value`` and array of per-feature ``attributions``.

    The base value and the contributions sum to the project's log-odds of delay.
    """
    trees = zip(model.trees(df.sparkSession), model.ensemble.treeWeights, strict=True)
    leaves = [
        leaf
        for nodes, weight in trees
        for leaf in shapley.extract_leaves(nodes, weight * _LOG_ODDS_PER_MARGIN)
    ]
    contributions = shapley.shapley_values(
        leaves, [col(name) for name in model.medians]
    )
    attributions = [
        struct(
            lit(name).alias("feature_name"),
            col(name).alias("feature_value"),
            col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(model.medians)
    ]
    return (
        dataset.impute_median(df, model.medians)
        .withColumn("contributions", contributions)
        .select(
            "project_id",
            array(*attributions).alias("attributions"),
            lit(shapley.base_value(leaves)).alias("base_value"),
        )
    )


def explode_attributions(attributions_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`compute_attributions` to one row per project and feature."""
    return attributions_df.select(
        "project_id", inline_outer("attributions"), "base_value"
    )


def explanation_summary(
    explanations_df: DataFrame, k: int = len(FEATURES)
) -> DataFrame:
    """Return the top ``k`` features from :func:`explode_attributions` by mean absolute SHAP value."""
    impact_df = explanations_df.groupBy("feature_name").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    order_by = [desc("mean_abs_contribution"), asc("feature_name")]
    return top_ranked(impact_df, order_by, k, "impact_rank").select(
        "feature_name", _display_name(), "mean_abs_contribution", "impact_rank"
    )


def explanation_waterfall(attributions_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`compute_attributions` to waterfall chart steps.

    Steps run from the base value to the score in descending order of absolute contribution. They
    are sorted and summed within each project's row to avoid a shuffle.
    """
    steps = sort_array(
        transform(
            "attributions",
            lambda attribution: struct(
                (-F.abs(attribution.contribution)).alias("smallness"),
                attribution.feature_name.alias("feature_name"),
                attribution.contribution.alias("contribution"),
            ),
        )
    )
    prior_contributions = F.slice("steps.contribution", 1, col("steps_before"))
    start_value = aggregate(
        prior_contributions, col("base_value"), lambda acc, x: acc + x
    )
    return (
        attributions_df.withColumn("steps", steps)
        .select("*", posexplode_outer("steps").alias("steps_before", "step"))
        .select(
            "project_id",
            "step.feature_name",
            (col("steps_before") + 1).alias("step_no"),
            "step.contribution",
            start_value.alias("start_value"),
        )
        .withColumn("end_value", col("start_value") + col("contribution"))
    )
