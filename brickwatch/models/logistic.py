"""Baseline delay model: class-balanced logistic regression with L2 regularization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, when

from brickwatch.functions.housing import CRITICAL_TIER
from brickwatch.models import dataset
from brickwatch.models.dataset import ScalingStats
from brickwatch.operators.features import FEATURES, LABEL
from brickwatch.runtime import small_table
from brickwatch.sources import paths

_TERM_COLUMNS = "term string, coefficient double, fill_value double, train_mean double, train_stddev double"

_TIER_FEATURE = "feat_builder_risk_tier"

# One-hot indicators that can replace the numeric risk tier, mapped to the tier each encodes.
TIER_INDICATORS = {
    f"{_TIER_FEATURE}_is_{tier}": tier for tier in range(1, CRITICAL_TIER + 1)
}

ONE_HOT_FEATURES = (
    *(name for name in FEATURES if name != _TIER_FEATURE),
    *TIER_INDICATORS,
)


def _build_input_column(
    name: str, medians: Mapping[str, float], scales: Mapping[str, ScalingStats]
) -> Column:
    """Build an imputed, standardized feature, or an indicator on the median-imputed risk tier."""
    if name in TIER_INDICATORS:
        return (
            coalesce(_TIER_FEATURE, lit(medians[name])) == TIER_INDICATORS[name]
        ).cast("double")
    return dataset.z_score(dataset.filled(name, medians), scales[name])


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients for scaled features, with training medians and scaling statistics."""

    intercept: float
    coefficients: Mapping[str, float]
    medians: Mapping[str, float]
    scales: Mapping[str, ScalingStats]

    def with_probability(
        self, df: DataFrame, output_col: str = "delay_probability"
    ) -> DataFrame:
        """Add the predicted delay probability as ``output_col``."""
        log_odds = lit(self.intercept)
        for feature, coefficient in sorted(self.coefficients.items()):
            log_odds += (
                _build_input_column(feature, self.medians, self.scales) * coefficient
            )
        return df.withColumn(output_col, 1 / (1 + exp(-log_odds)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return all model parameters, with one row per feature and one for the intercept."""
        rows = [
            (name, coefficient, self.medians[name], *self.scales[name])
            for name, coefficient in self.coefficients.items()
        ]
        rows.append(("intercept", self.intercept, None, None, None))
        return small_table(spark, rows, _TERM_COLUMNS)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write :meth:`terms` to Parquet, overwriting any existing model."""
        self.terms(spark).write.parquet(model_dir, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel | None":
        """Load a model written by :meth:`save`, or None if missing or incomplete."""
        if not paths.exists(spark, f"{model_dir}/_SUCCESS"):
            return None
        term_rows = spark.read.schema(_TERM_COLUMNS).parquet(model_dir).collect()
        terms = {row.term: row for row in sorted(term_rows)}
        return cls(
            intercept=terms.pop("intercept").coefficient,
            coefficients={name: row.coefficient for name, row in terms.items()},
            medians={name: row.fill_value for name, row in terms.items()},
            scales={
                row.term: ScalingStats(row.train_mean, row.train_stddev)
                for row in terms.values()
            },
        )


def train_logistic(
    train_df: DataFrame, names: Sequence[str] = FEATURES, max_iterations: int = 1_000
) -> LogisticModel:
    """Train a logistic regression with balanced class weights and L2 regularization.

    The objective is the weighted log loss plus half the sum of squared coefficients, where each
    class's weights sum to half the row count. ``train_df`` is scanned more than once, so it should
    be materialized or checkpointed. Pass :data:`ONE_HOT_FEATURES` as ``names`` to fit a separate
    coefficient per risk tier.

    Raises:
        SingleClassError: If the training data does not contain both classes.
    """
    source_cols = {
        name: _TIER_FEATURE if name in TIER_INDICATORS else name for name in names
    }
    class_counts, source_medians, source_scales = dataset.compute_training_profile(
        train_df, list(dict.fromkeys(source_cols.values()))
    )
    medians = {
        name: source_medians[source_col] for name, source_col in source_cols.items()
    }
    scales = {name: source_scales.get(name, ScalingStats(0.0, 1.0)) for name in names}
    class_size = when(col(LABEL) == 1, class_counts.delayed).otherwise(
        class_counts.on_time
    )
    assembled_df = train_df.select(
        dataset.to_dense_vector(
            [_build_input_column(name, medians, scales) for name in names]
        ).alias("features"),
        col(LABEL).alias("label"),
        (class_counts.total / 2 / class_size).alias("weight"),
    )
    # MLlib divides the loss by the total weight, so the penalty is divided by it too.
    model = LogisticRegression(
        regParam=1 / class_counts.total,
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-7,
    ).fit(assembled_df)
    coefficients = dict(zip(names, model.coefficients.toArray().tolist(), strict=True))
    return LogisticModel(model.intercept, coefficients, medians, scales)
