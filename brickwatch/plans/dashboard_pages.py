"""Dashboard jobs: KPI measures, the dataset for each visual, and a full refresh.

The jobs read the marts stored in ``data_dir``, or compute them if they are not materialized.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from brickwatch import tables
from brickwatch.functions.housing import CRITICAL_TIER
from brickwatch.operators import dashboard, measures, quality
from brickwatch.operators.dashboard import Localities
from brickwatch.operators.measures import Grouping
from brickwatch.operators.relational import union_all
from brickwatch.plans.marts import materialize_marts
from brickwatch.plans.register import Register, open_marts
from brickwatch.runtime import checkpoint, run_concurrently
from brickwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BY_DISTRICT = ("district",)


@dataclass(frozen=True)
class Bookmark:
    """A saved filter over the built marts. Tiers, rolling sums and premiums are not recomputed.

    Attributes:
        localities: The localities to keep in the market mart.
        builders: A filter on the scorecard, propagated to the matching builders' projects in the
            price and feature marts.
    """

    localities: Localities = None
    builders: Column | None = None

    def apply(self, marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the four marts, keyed by name, with this bookmark's filters applied."""
        scorecard, market, prices, features = marts.values()
        if self.builders is not None:
            prices, features = (
                dashboard.builder_drillthrough(scorecard, mart, self.builders)
                for mart in (prices, features)
            )
            scorecard = scorecard.filter(self.builders)
        filtered = (
            scorecard,
            dashboard.filter_by_localities(market, self.localities),
            prices,
            features,
        )
        # Many visuals read each mart, so checkpoint the filtered ones to run each filter only once.
        return {
            name: mart if mart is marts[name] else checkpoint(mart)
            for name, mart in zip(marts, filtered, strict=True)
        }


def _read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table.name: warehouse.read(table) for table in tables.MARTS}


def _publish_visuals(marts: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write each visual's dataset to ``warehouse`` and return the 24 measures."""
    scorecard, market, prices, features = marts.values()
    visuals = {
        "mart_row_counts": quality.count_rows(marts),
        "projects_by_locality": dashboard.projects_by_locality(prices),
        "status_distribution": dashboard.status_distribution(prices),
        "registration_trend": dashboard.registration_trend(prices),
        "top_delayed_builders": dashboard.top_delayed_builders(scorecard),
        "risk_tier_by_district": dashboard.risk_tier_by_district(scorecard),
        "builder_table": dashboard.builder_table(scorecard),
        "supply_vs_demand_trend": dashboard.oversupply_comparison(market),
        "absorption_trend": dashboard.absorption_trend(market),
        "inventory_matrix": dashboard.inventory_matrix(
            dashboard.inventory_heatmap(market)
        ),
        "price_scatter": dashboard.price_scatter(prices),
        "top_overpriced_projects": dashboard.top_overpriced(prices),
        "high_risk_projects": dashboard.high_risk_projects(features),
    }
    written = warehouse.replace_all(visuals)
    for empty_mart in (
        written["mart_row_counts"].filter(col("row_count") == 0).collect()
    ):
        logger.warning(
            "%s has no rows, so its visuals are empty", empty_mart.table_name
        )
    return measures.unpivot_measures(
        {
            "overview": measures.overview_kpis(scorecard, market, prices),
            "builder": measures.builder_kpis(scorecard),
            "market": measures.market_kpis(market),
            "price": measures.price_kpis(prices),
            "delay": measures.delay_kpis(features),
        }
    )


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    localities: Localities = None,
    where: Column | None = None,
) -> DataFrame:
    """Write each visual's dataset from the marts in ``data_dir`` and return the 24 measures.

    Output is written to ``<target>/dashboard`` with the mart row counts. Empty marts log a warning.
    ``localities`` and the scorecard filter ``where`` apply to all visuals, as in a ``Bookmark``.
    """
    marts = Bookmark(localities, where).apply(_read_marts(Warehouse(spark, data_dir)))
    return _publish_visuals(marts, Warehouse(spark, target).section("dashboard"))


def dashboard_bookmarks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    bookmarks: Mapping[str, Bookmark] | None = None,
) -> DataFrame:
    """Publish the dashboard for each bookmark and return the 24 measures per bookmark.

    The default bookmarks select markets that were ever oversupplied and critical-tier builders.
    Output is written to ``<target>/bookmarks/<name>``. The marts are built if any are missing from
    ``data_dir``.
    """
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if not all(map(source.exists, tables.MARTS)):
        materialize_marts(Register(spark, data_dir), warehouse)
        source = warehouse
    marts = _read_marts(source)
    bookmarks = bookmarks or {
        "oversupplied_markets": Bookmark(
            marts[tables.SUPPLY_DEMAND.name].filter("oversupply_flag")
        ),
        "critical_builders": Bookmark(builders=col("risk_tier") == CRITICAL_TIER),
    }

    def publish(name: str) -> DataFrame:
        kpis = _publish_visuals(
            bookmarks[name].apply(marts), warehouse.section(f"bookmarks/{name}")
        )
        return kpis.select(lit(name).alias("bookmark"), "*")

    return union_all(
        run_concurrently(spark, {n: partial(publish, n) for n in bookmarks}).values()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the marts, publish the dashboard from them and return its 24 headline measures."""
    warehouse = Warehouse(spark, target)
    materialize_marts(Register(spark, data_dir), warehouse)
    return publish_dashboard(spark, warehouse.root, warehouse.root)


def _is_default_query(where: Column | None, by: Grouping) -> bool:
    """Check for the default filter and grouping, which need only columns from the cheaper marts."""
    return where is None and by is BY_DISTRICT


def overview_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | None = None,
    by: Grouping = BY_DISTRICT,
) -> DataFrame:
    """Return the overview page's four measures, grouped by district by default."""
    register = open_marts(spark, data_dir)
    if _is_default_query(where, by):
        marts = (
            register.scorecard_measures,
            register.market_volumes,
            register.priced_projects,
        )
    else:
        marts = register.derive("scorecard", "supply_demand", "price_fairness")
    return measures.overview_kpis(*marts, where, by)


def builder_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | None = None,
    by: Grouping = BY_DISTRICT,
) -> DataFrame:
    """Return the builder page's five measures, grouped by district by default."""
    return measures.builder_kpis(open_marts(spark, data_dir).scorecard, where, by)


def market_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | None = None,
    by: Grouping = BY_DISTRICT,
) -> DataFrame:
    """Return the market page's six measures, grouped by district by default."""
    register = open_marts(spark, data_dir)
    market = (
        register.market_volumes
        if _is_default_query(where, by)
        else register.supply_demand
    )
    return measures.market_kpis(market, where, by)


def price_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | None = None,
    by: Grouping = ("launch_year",),
) -> DataFrame:
    """Return the price page's five measures, grouped by launch year by default."""
    prices = open_marts(spark, data_dir).price_fairness
    prices_with_year = prices.withColumn("launch_year", year("launch_quarter"))
    return measures.price_kpis(prices_with_year, where, by)


def delay_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | None = None,
    by: Grouping = BY_DISTRICT,
) -> DataFrame:
    """Return the delay page's four measures, grouped by district by default."""
    return measures.delay_kpis(open_marts(spark, data_dir).delay_features, where, by)


def projects_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priced projects per locality for the overview map."""
    return dashboard.projects_by_locality(open_marts(spark, data_dir).priced_projects)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of priced projects per status."""
    return dashboard.status_distribution(open_marts(spark, data_dir).priced_projects)


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count project registrations per month and per quarter, each with a trend line."""
    return dashboard.registration_trend(open_marts(spark, data_dir).priced_projects)


def top_delayed_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten builders with the longest mean delay."""
    return dashboard.top_delayed_builders(
        open_marts(spark, data_dir).scorecard_measures
    )


def risk_tier_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count builders per district and risk tier."""
    return dashboard.risk_tier_by_district(open_marts(spark, data_dir).scorecard)


def builder_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all scored builders with a risk tier label, highest risk first."""
    return dashboard.builder_table(open_marts(spark, data_dir).scorecard)


def supply_vs_demand_trend(
    spark: SparkSession, data_dir: str, *, localities: Localities = None
) -> DataFrame:
    """Compare units approved with units sold per quarter, overall and for oversupplied markets."""
    market = dashboard.filter_by_localities(
        open_marts(spark, data_dir).market_volumes, localities
    )
    return dashboard.oversupply_comparison(market)


def absorption_trend(
    spark: SparkSession, data_dir: str, *, localities: Localities = None
) -> DataFrame:
    """Return the quarterly absorption rate for each locality."""
    return dashboard.absorption_trend(
        open_marts(spark, data_dir).market_volumes, localities
    )


def inventory_heatmap(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    localities: Localities = None,
) -> DataFrame:
    """Write the locality-by-quarter inventory matrix and return its cells with health bands."""
    visuals = Warehouse(spark, target).section("dashboard")
    heatmap = dashboard.inventory_heatmap(
        open_marts(spark, data_dir).market_volumes, localities
    )
    cells = visuals.replace(tables.Table("inventory_heatmap"), heatmap)
    visuals.replace(tables.Table("inventory_matrix"), dashboard.inventory_matrix(cells))
    return cells


def price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch price and market price of each priced project."""
    return dashboard.price_scatter(open_marts(spark, data_dir).price_fairness)


def top_overpriced_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifteen overpriced projects with the highest premium."""
    return dashboard.top_overpriced(open_marts(spark, data_dir).price_fairness)


def high_risk_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delay features of all projects whose builder is in the two highest risk tiers."""
    return dashboard.high_risk_projects(open_marts(spark, data_dir).delay_features)


def builder_drillthrough(
    spark: SparkSession, data_dir: str, *, where: Column | None = None
) -> DataFrame:
    """Propagate a scorecard filter (default: critical tier) to the price and feature marts."""
    register = open_marts(spark, data_dir)
    prices, features = register.derive("price_fairness", "delay_features")
    projects = union_all(
        mart.withColumn("source_mart", lit(name))
        for name, mart in {"price": prices, "features": features}.items()
    )
    predicate = col("risk_tier") == CRITICAL_TIER if where is None else where
    return dashboard.builder_drillthrough(
        register.scorecard, projects, predicate
    ).select(
        "source_mart",
        "builder_key",
        "project_id",
        "project_name",
        "locality",
        "premium_over_market_pct",
        "is_delayed",
    )
