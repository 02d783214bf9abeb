"""Delay prediction experiment: train/test split, model training, evaluation and scoring."""

import datetime as dt
import logging
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from brickwatch.models import boosting, dataset, evaluation, explanations, scoring
from brickwatch.models.boosting import BoostedModel, BoostingSettings
from brickwatch.models.logistic import ONE_HOT_FEATURES, LogisticModel, train_logistic
from brickwatch.operators.features import FEATURES, LABEL, POINT_IN_TIME_FEATURES
from brickwatch.runtime import Result, checkpoint, run_concurrently, get_shared_dir

logger = logging.getLogger(__name__)

LOGISTIC = "logistic"
BOOSTED_TREES = "boosted_trees"
LOGISTIC_ONE_HOT = "logistic_one_hot"

# Models compared in an experiment.
MODELS = (LOGISTIC, BOOSTED_TREES)

_LOGISTIC_INPUTS = {LOGISTIC: FEATURES, LOGISTIC_ONE_HOT: ONE_HOT_FEATURES}


class DelayExperiment:
    """Split ``features_df`` (one row per project), then train, evaluate and apply both models.

    Models are saved to ``<base_dir>/models/<name>``, where ``base_dir`` defaults to the
    application's shared directory. The ``train_*`` methods always retrain; everything else uses
    saved models. If ``name`` is given, models are loaded regardless of their training data and are
    never trained implicitly. Otherwise, the name is a fingerprint of the training data and
    settings, and missing models are trained on demand.
    """

    def __init__(
        self,
        features_df: DataFrame,
        base_dir: str | None = None,
        settings: BoostingSettings = BoostingSettings(),
        name: str | None = None,
    ):
        self.spark = features_df.sparkSession
        self.folder = base_dir or get_shared_dir(self.spark)
        self.settings = settings
        self.name = name
        self._model_rows = features_df

    @cached_property
    def rows(self) -> DataFrame:
        """All projects with their ``split_name``."""
        return dataset.stratified_split(self._model_rows)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(col("split_name") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(col("split_name") == "test")

    @cached_property
    def model_folder(self) -> str:
        """The directory where this experiment's models are saved."""
        name = self.name or boosting.training_fingerprint(self.train, self.settings)
        return f"{self.folder}/models/{name}"

    def train_logistic(self, model_name: str = LOGISTIC) -> LogisticModel:
        """Train and save a logistic model with a numeric or one-hot encoded risk tier."""
        model = train_logistic(self.train, _LOGISTIC_INPUTS[model_name])
        model.save(self.spark, f"{self.model_folder}/{model_name}")
        return model

    def train_boosted_trees(self) -> BoostedModel:
        """Train and save the boosted model."""
        model_dir = f"{self.model_folder}/{BOOSTED_TREES}"
        return boosting.train_boosted_trees(self.train, model_dir, self.settings)

    def train_all(self) -> None:
        """Train and save all models concurrently, replacing those cached on this instance."""
        # This also initializes the cached split and model directory before the threads access them.
        logger.info(
            "Fitting the models of %s on %d rows", self.model_folder, self.train.count()
        )
        train_fns = {
            model_name: partial(self.train_logistic, model_name)
            for model_name in _LOGISTIC_INPUTS
        }
        models = run_concurrently(
            self.spark, {**train_fns, BOOSTED_TREES: self.train_boosted_trees}
        )
        self.logistic, self.logistic_one_hot, self.boosted_trees = models.values()

    def _kept(
        self, model_name: str, model_type: type[Result], train_fn: Callable[[], Result]
    ) -> Result:
        saved_model = model_type.load(self.spark, f"{self.model_folder}/{model_name}")
        if not saved_model and self.name:
            raise FileNotFoundError(
                f"{self.model_folder} has no {model_name} model; train it first"
            )
        return saved_model or train_fn()

    @cached_property
    def logistic(self) -> LogisticModel:
        """The saved logistic model."""
        return self._kept(LOGISTIC, LogisticModel, self.train_logistic)

    @cached_property
    def logistic_one_hot(self) -> LogisticModel:
        """The saved logistic model with a one-hot encoded risk tier."""
        train_fn = partial(self.train_logistic, LOGISTIC_ONE_HOT)
        return self._kept(LOGISTIC_ONE_HOT, LogisticModel, train_fn)

    @cached_property
    def boosted_trees(self) -> BoostedModel:
        """The saved boosted model."""
        return self._kept(BOOSTED_TREES, BoostedModel, self.train_boosted_trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Return each input row once per model, with its delay probability and prediction."""
        models = {LOGISTIC: self.logistic, BOOSTED_TREES: self.boosted_trees}
        return scoring.score_projects(models, df)

    @cached_property
    def test_scores(self) -> DataFrame:
        """Both models' predictions on the test set."""
        columns = ("model", LABEL, "delay_probability", "predicted_delayed")
        return checkpoint(self.score(self.test).select(*columns))

    def comparison(self) -> DataFrame:
        """Return one row per model, with train and test row counts and test metrics."""
        train_count = lit(self.train.count()).cast("bigint").alias("train_rows")
        metrics_df = evaluation.compare_models(self.test_scores, MODELS)
        return metrics_df.select("model", train_count, *metrics_df.columns[1:])

    def explanation_summary(self) -> DataFrame:
        """Rank features by mean absolute SHAP value on the test set."""
        attributions_df = explanations.compute_attributions(
            self.boosted_trees, self.test
        )
        return explanations.explanation_summary(
            explanations.explode_attributions(attributions_df)
        )

    def watchlist(self, k: int = 20) -> DataFrame:
        """Return the top ``k`` active projects by the boosted model's delay probability."""
        return scoring.risk_watchlist(self.boosted_trees.with_probability(self.rows), k)


def backtest(point_in_time_df: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Score projects open at ``cutoff_date`` with a logistic model trained only on earlier data.

    ``is_delayed`` is the eventual outcome. The result is empty if the projects completed before
    the cutoff do not include both classes.
    """
    registered_df = checkpoint(
        point_in_time_df.filter(col("registration_date") < lit(cutoff_date))
    )
    is_completed = coalesce(
        col("actual_completion_date") < lit(cutoff_date), lit(False)
    )
    train_df = registered_df.filter(is_completed & col(LABEL).isNotNull())
    open_df = registered_df.filter(~is_completed)
    try:
        scored_df = train_logistic(train_df, POINT_IN_TIME_FEATURES).with_probability(
            open_df
        )
    except dataset.SingleClassError as error:
        logger.warning("No forecast as of %s: %s", cutoff_date, error)
        scored_df = open_df.limit(0).withColumn(
            "delay_probability", lit(None).cast("double")
        )
    return scored_df.select("project_id", LABEL, "delay_probability")
