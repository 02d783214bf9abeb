"""Primary delay model: gradient-boosted trees with distributed training in MLlib."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, count, struct, to_json, when, xxhash64

from brickwatch.models import dataset
from brickwatch.operators.features import FEATURES, LABEL
from brickwatch.runtime import checkpoint, small_table
from brickwatch.sources import paths

_INPUT_COLUMNS = "position int, feature_name string, fill_value double"

# Sized so that one pass over a partition takes a few times the task startup overhead.
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Rows are subsampled per tree and features per split.

    Attributes:
        tasks: Number of training partitions. Defaults to one per 50,000 rows, plus one.
            Rows are sampled within partitions, so this value affects the fitted model. It is
            therefore independent of cluster size and storage layout.
    """

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 64
    seed: int = dataset.SEED
    tasks: int | None = None

    def task_count(self, row_count: int) -> int:
        """Return the number of tasks to use for ``row_count`` training rows."""
        return self.tasks or 1 + math.ceil(row_count / _ROWS_PER_TASK)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and its imputation medians, saved in ``folder``."""

    ensemble: GBTClassificationModel
    medians: Mapping[str, float]
    folder: str

    def with_probability(
        self, df: DataFrame, output_col: str = "delay_probability"
    ) -> DataFrame:
        """Add the predicted delay probability as ``output_col``."""
        feature_cols = [
            dataset.filled(feature, self.medians) for feature in self.medians
        ]
        scored_df = self.ensemble.transform(
            df.withColumn("features", dataset.to_dense_vector(feature_cols))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def trees(self, spark: SparkSession) -> list[dict[int, Row]]:
        """Collect each tree's nodes from the saved MLlib model, keyed by node ID.

        The hyperparameters bound the number of nodes collected to the driver.
        """
        trees = [{} for _ in range(self.ensemble.getNumTrees)]
        for row in spark.read.parquet(f"{self.folder}/ensemble/data").collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
        return trees

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BoostedModel | None":
        """Load a model saved by :func:`train_boosted_trees`, or None if missing or incomplete."""
        if not paths.exists(spark, f"{model_dir}/ensemble/data/_SUCCESS"):
            return None
        feature_rows = (
            spark.read.schema(_INPUT_COLUMNS).parquet(f"{model_dir}/inputs").collect()
        )
        medians = {row.feature_name: row.fill_value for row in sorted(feature_rows)}
        return cls(
            GBTClassificationModel.load(f"{model_dir}/ensemble"), medians, model_dir
        )


def training_fingerprint(
    train_df: DataFrame, settings: BoostingSettings, names: Sequence[str] = FEATURES
) -> str:
    """Return a hash of the training data and settings that is independent of row order."""
    row_hash = xxhash64(to_json(struct("project_id", LABEL, *names)))
    data_signature = tuple(train_df.agg(count("*"), bit_xor(row_hash)).first())
    return hashlib.sha256(
        repr((data_signature, settings, tuple(names))).encode()
    ).hexdigest()[:20]


def train_boosted_trees(
    train_df: DataFrame,
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    names: Sequence[str] = FEATURES,
) -> BoostedModel:
    """Train gradient-boosted trees with log loss and balanced class weights.

    The model is saved to ``model_dir``, overwriting any existing model. ``train_df`` is scanned
    several times, so it should be materialized or checkpointed.

    Raises:
        SingleClassError: If the training data does not contain both classes.
    """
    class_counts, medians, _ = dataset.compute_training_profile(train_df, names)
    class_weight = when(
        col(LABEL) == 1, class_counts.on_time / class_counts.delayed
    ).otherwise(1.0)
    # MLlib samples by position within a partition, so partitioning and order must be deterministic.
    partitioned_df = checkpoint(
        dataset.impute_median(train_df.select("project_id", LABEL, *names), medians)
        .repartition(settings.task_count(class_counts.total), "project_id")
        .sortWithinPartitions("project_id")
    )
    assembled_df = partitioned_df.select(
        dataset.to_dense_vector(names).alias("features"),
        col(LABEL).alias("label"),
        class_weight.alias("weight"),
    )
    ensemble = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.bins,
        seed=settings.seed,
        weightCol="weight",
    ).fit(assembled_df)

    feature_rows = [(position, *item) for position, item in enumerate(medians.items())]
    small_table(train_df.sparkSession, feature_rows, _INPUT_COLUMNS).write.parquet(
        f"{model_dir}/inputs", mode="overwrite"
    )
    ensemble.write().overwrite().save(f"{model_dir}/ensemble")
    return BoostedModel(ensemble, medians, model_dir)
