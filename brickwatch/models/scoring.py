"""Score projects with fitted delay models."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, when

from brickwatch.operators.features import LABEL
from brickwatch.operators.ranking import top_ranked

DECISION_THRESHOLD = 0.5

# Inclusive upper probability bound of each risk band.
RISK_BANDS = {"Low": 0.4, "Medium": 0.65, "High": 0.8, "Critical": 1.0}


class DelayModel(Protocol):
    """A fitted model that accepts raw feature mart columns, including nulls."""

    def with_probability(
        self, df: DataFrame, output_col: str = "delay_probability"
    ) -> DataFrame:
        """Add the predicted delay probability as ``output_col``."""


def score_projects(models: Mapping[str, DelayModel], df: DataFrame) -> DataFrame:
    """Return each input row once per model, with ``delay_probability`` and ``predicted_delayed``."""
    scored_df = df
    for name, model in models.items():
        scored_df = model.with_probability(scored_df, name)
    prediction = (col("delay_probability") > DECISION_THRESHOLD).cast("int")
    long_df = scored_df.unpivot(df.columns, list(models), "model", "delay_probability")
    return long_df.withColumn("predicted_delayed", prediction)


def risk_band(probability: Column) -> Column:
    """Map a probability to its risk band. Upper bounds are inclusive; exactly 0 maps to null."""
    band_exprs = [
        when(probability <= upper_bound, band)
        for band, upper_bound in RISK_BANDS.items()
    ]
    return when(probability > 0, coalesce(*band_exprs))


def risk_watchlist(scored_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` unlabeled projects by a single model's delay probability."""
    active_df = scored_df.filter(col(LABEL).isNull()).select(
        "project_id",
        "project_name",
        "builder_name",
        "locality",
        "expected_completion_date",
        "delay_probability",
    )
    order_by = [desc("delay_probability"), asc("project_id")]
    watchlist_df = top_ranked(active_df, order_by, k, "watch_rank")
    return watchlist_df.withColumn("risk_band", risk_band(col("delay_probability")))
