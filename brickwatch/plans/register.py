"""The dependency graph from the loaded tables to the marts."""

import datetime as dt
import threading
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from brickwatch import tables
from brickwatch.operators import builders, features, market, pricing, staging
from brickwatch.runtime import checkpoint, run_concurrently
from brickwatch.sources.warehouse import Warehouse

# Default end of the reporting period. Override it with ``as_of``.
REPORTING_DATE = dt.date(2025, 12, 31)


class _locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.locks.setdefault(self.attrname, threading.Lock()):
            return super().__get__(instance, owner)


class Register:
    """The three loaded tables in ``data_dir`` and the DataFrames derived from them.

    Each DataFrame is built on first access and then reused, so a job computes only what it needs.
    Properties without a docstring return the table or operator output of the same name.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.source = Warehouse(spark, data_dir)
        self.locks: dict[str, threading.Lock] = {}

    @_locked_cached_property
    def projects(self) -> DataFrame:
        return self.source.read(tables.PROJECTS)

    @_locked_cached_property
    def complaints(self) -> DataFrame:
        return self.source.read(tables.COMPLAINTS)

    @_locked_cached_property
    def sales(self) -> DataFrame:
        return self.source.read(tables.SALES)

    @_locked_cached_property
    def stg_projects(self) -> DataFrame:
        return staging.stg_projects(self.projects)

    @_locked_cached_property
    def stg_builders(self) -> DataFrame:
        return staging.stg_builders(self.stg_projects)

    @_locked_cached_property
    def stg_complaints(self) -> DataFrame:
        return staging.stg_complaints(self.complaints)

    @_locked_cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.sales)

    @_locked_cached_property
    def scorecard_measures(self) -> DataFrame:
        """The scorecard without quartiles or risk tier, which avoids a global sort of builders."""
        return builders.scorecard_measures(self.stg_projects, self.stg_complaints)

    @_locked_cached_property
    def scorecard(self) -> DataFrame:
        """The builder reliability mart."""
        return builders.build_builder_scorecard(self.stg_projects, self.stg_complaints)

    @_locked_cached_property
    def sales_statistics(self) -> DataFrame:
        """Sales statistics by locality and quarter, eagerly checkpointed for reuse across marts."""
        return checkpoint(market.sales_statistics(self.stg_transactions))

    @_locked_cached_property
    def supply_demand(self) -> DataFrame:
        return market.supply_demand(self.stg_projects, self.stg_transactions)

    @_locked_cached_property
    def market_volumes(self) -> DataFrame:
        """The supply and demand mart without its two price columns; much cheaper to compute."""
        return market.supply_demand(
            self.stg_projects, self.stg_transactions, with_prices=False
        )

    @_locked_cached_property
    def market_snapshot(self) -> DataFrame:
        """Latest locality metrics, eagerly checkpointed to run concurrently with the scorecard."""
        return checkpoint(market.latest_market_snapshot(self.market_volumes))

    @_locked_cached_property
    def price_fairness(self) -> DataFrame:
        return pricing.price_fairness(self.stg_projects, self.stg_transactions)

    @_locked_cached_property
    def priced_projects(self) -> DataFrame:
        """The price fairness mart without its price columns; much cheaper to compute."""
        return pricing.priced_projects(self.stg_projects, self.stg_transactions)

    @_locked_cached_property
    def delay_features(self) -> DataFrame:
        scorecard_df, snapshot_df = self.derive("scorecard", "market_snapshot")
        return features.delay_features(self.stg_projects, scorecard_df, snapshot_df)

    @_locked_cached_property
    def model_rows(self) -> DataFrame:
        """The feature mart deduplicated to the highest-risk row per project."""
        scorecard_df, snapshot_df = self.derive("scorecard", "market_snapshot")
        riskiest_df = features.select_riskiest_scorecard_rows(scorecard_df)
        return features.delay_features(self.stg_projects, riskiest_df, snapshot_df)

    def derive(self, *names: str) -> list[DataFrame]:
        """Build independent DataFrames concurrently so the Spark jobs they trigger overlap."""
        getters = {name: partial(getattr, self, name) for name in names}
        return list(run_concurrently(self.source.spark, getters).values())

    def loaded(self) -> dict[str, DataFrame]:
        """Return the loaded tables keyed by name."""
        return {
            tables.PROJECTS.name: self.projects,
            tables.COMPLAINTS.name: self.complaints,
            tables.SALES.name: self.sales,
        }

    def staging(self) -> dict[str, DataFrame]:
        """Return the staging DataFrames keyed by name."""
        return {
            "stg_projects": self.stg_projects,
            "stg_builders": self.stg_builders,
            "stg_complaints": self.stg_complaints,
            "stg_transactions": self.stg_transactions,
        }

    def marts(self) -> dict[str, DataFrame]:
        """Return the marts keyed by name. The market mart may omit its price columns."""
        volumes_df, prices_df, features_df = self.derive(
            "market_volumes", "price_fairness", "delay_features"
        )
        return {
            tables.SCORECARD.name: self.scorecard,
            tables.SUPPLY_DEMAND.name: volumes_df,
            tables.PRICE_FAIRNESS.name: prices_df,
            tables.DELAY_FEATURES.name: features_df,
        }


class MaterializedRegister(Register):
    """A register that reads the four stored marts from ``data_dir`` instead of recomputing them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.scorecard = self.scorecard_measures = self.source.read(tables.SCORECARD)
        self.supply_demand = self.market_volumes = self.source.read(
            tables.SUPPLY_DEMAND
        )
        self.price_fairness = self.priced_projects = self.source.read(
            tables.PRICE_FAIRNESS
        )
        self.delay_features = self.source.read(tables.DELAY_FEATURES)
        self.model_rows = features.deduplicate_projects(self.delay_features)


def open_marts(spark: SparkSession, data_dir: str) -> Register:
    """Open the marts as last built in ``data_dir``, or derive them all if any is missing."""
    is_materialized = all(map(Warehouse(spark, data_dir).exists, tables.MARTS))
    return (MaterializedRegister if is_materialized else Register)(spark, data_dir)
