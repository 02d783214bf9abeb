"""Datasets for the dashboard visuals, computed from the marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    desc_nulls_last,
    floor,
    inline,
    lit,
    month,
    regr_slope,
    struct,
    trunc,
    year,
)

from brickwatch.functions.housing import HIGH_RISK_TIERS, builder_key, inventory_band
from brickwatch.functions.numbers import unrounded_mean
from brickwatch.functions.text import label_by_position
from brickwatch.operators.market import MARKET_GRAIN
from brickwatch.operators.ranking import nulls_last, top_ranked
from brickwatch.operators.relational import lookup, union_all
from brickwatch.operators.staging import BUILDER_IDENTITY

# Dashboard labels for risk tiers 1 to 4.
RISK_NAMES = ("Low", "Medium", "High", "Critical")

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}

# A locality filter: a sequence of names, a DataFrame with a ``locality`` column, or None for all.
Localities = Sequence[str] | DataFrame | None


def projects_by_locality(price_fairness: DataFrame) -> DataFrame:
    """Count priced projects per locality."""
    return price_fairness.groupBy("locality").agg(count("*").alias("project_count"))


def status_distribution(price_fairness: DataFrame) -> DataFrame:
    """Return the count and percentage of priced projects in each status."""
    counts = price_fairness.groupBy("project_status").agg(
        count("*").alias("project_count")
    )
    total = counts.agg(F.sum("project_count")).scalar()
    return counts.withColumn("share_pct", col("project_count") * 100 / total)


def registration_trend(
    price_fairness: DataFrame, grains: Sequence[str] = ("month", "quarter")
) -> DataFrame:
    """Count registrations per period and fit a least-squares trend line for each time grain.

    Periods with no projects are excluded from the fit but still count as elapsed time.
    """
    reg_date = col("registration_date")
    month_index = year(reg_date) * 12 + month(reg_date) - 1
    periods = [
        struct(
            lit(grain).alias("grain"),
            trunc(reg_date, grain).alias("period_start"),
            floor(month_index / MONTHS_PER_PERIOD[grain]).alias("period_no"),
        )
        for grain in grains
    ]
    counts = (
        price_fairness.select(inline(array(*periods)))
        .groupBy("grain", "period_start", "period_no")
        .agg(count("*").alias("project_count"))
    )
    grain_window = Window.partitionBy("grain")
    slope = regr_slope("project_count", "period_no").over(grain_window)
    centered_period = col("period_no") - avg("period_no").over(grain_window)
    return counts.select(
        "grain",
        "period_start",
        "project_count",
        (avg("project_count").over(grain_window) + slope * centered_period).alias(
            "trend_value"
        ),
        slope.alias("trend_slope"),
    )


def top_delayed_builders(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` scorecard rows with the longest mean delay."""
    builders = scorecard.select(*BUILDER_IDENTITY, "total_projects", "avg_delay_months")
    order = [desc_nulls_last("avg_delay_months"), *nulls_last(*BUILDER_IDENTITY)]
    return top_ranked(builders, order, k, "delay_rank")


def risk_tier_by_district(scorecard: DataFrame) -> DataFrame:
    """Count scorecard rows per district, with one column per risk tier."""
    return scorecard.groupBy("district").agg(
        *(
            count_if(col("risk_tier") == tier).alias(f"{name.lower()}_builders")
            for tier, name in enumerate(RISK_NAMES, start=1)
        )
    )


def builder_table(scorecard: DataFrame) -> DataFrame:
    """Return all scored builders with a risk label, highest risk first."""
    return scorecard.select(
        "builder_name",
        "district",
        "total_projects",
        "total_units",
        "avg_delay_months",
        "on_time_pct",
        "complaints_per_100_units",
        "risk_tier",
        label_by_position(col("risk_tier"), RISK_NAMES).alias("risk_name"),
    ).orderBy(desc("risk_tier"), *nulls_last("builder_name", "district"))


def filter_by_localities(mart: DataFrame, localities: Localities) -> DataFrame:
    """Filter ``mart`` to the selected localities."""
    if localities is None:
        return mart
    if isinstance(localities, DataFrame):
        return lookup(
            mart, localities.select("locality").distinct(), ["locality"], "left_semi"
        )
    return mart.filter(col("locality").isin(list(localities)))


def supply_vs_demand_trend(
    market: DataFrame, localities: Localities = None
) -> DataFrame:
    """Sum units approved and units sold per quarter across the selected localities."""
    return (
        filter_by_localities(market, localities)
        .groupBy("report_quarter")
        .agg(*(F.sum(name).alias(name) for name in ("units_approved", "units_sold")))
    )


def oversupply_comparison(market: DataFrame) -> DataFrame:
    """Union :func:`supply_vs_demand_trend` for the ``all`` and ``oversupplied`` selections.

    A locality counts as oversupplied if it was flagged in any quarter.
    """
    selections = {"all": None, "oversupplied": market.filter(col("oversupply_flag"))}
    return union_all(
        supply_vs_demand_trend(market, localities).select(
            lit(name).alias("selection"), "*"
        )
        for name, localities in selections.items()
    )


def absorption_trend(market: DataFrame, localities: Localities = None) -> DataFrame:
    """Compute the mean absorption rate per selected locality and quarter."""
    return (
        filter_by_localities(market, localities)
        .groupBy(*MARKET_GRAIN)
        .agg(unrounded_mean("absorption_rate_pct").alias("avg_absorption_pct"))
    )


def inventory_heatmap(market: DataFrame, localities: Localities = None) -> DataFrame:
    """Compute mean months of inventory and its health band per locality and quarter."""
    return (
        filter_by_localities(market, localities)
        .groupBy(*MARKET_GRAIN)
        .agg(unrounded_mean("months_of_inventory").alias("avg_inventory_months"))
        .withColumn("band", inventory_band(col("avg_inventory_months")))
    )


def inventory_matrix(
    heatmap: DataFrame, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`inventory_heatmap` to one row per locality and one column per quarter.

    Args:
        quarters: Pivot values such as ``2024_q1`` or ``undated``. Defaults to all in the data.
    """
    label = coalesce(date_format("report_quarter", "yyyy'_q'Q"), lit("undated"))
    return (
        heatmap.withColumn("quarter", label)
        .groupBy("locality")
        .pivot("quarter", quarters and list(quarters))
        .agg(F.max("avg_inventory_months"))
    )


def price_scatter(price_fairness: DataFrame) -> DataFrame:
    """Select each project's launch price and market price for the scatter plot."""
    return price_fairness.select(
        "project_id",
        "project_name",
        "builder_name",
        "locality",
        "market_median_per_sqft",
        "launch_price_per_sqft",
        "approved_units",
        "premium_over_market_pct",
        "overpriced_flag",
    )


def top_overpriced(price_fairness: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` overpriced projects with the highest premium."""
    overpriced = price_fairness.filter(col("overpriced_flag")).select(
        "project_id",
        "project_name",
        "builder_name",
        "locality",
        "premium_over_market_pct",
    )
    order = [desc("premium_over_market_pct"), asc("project_id")]
    return top_ranked(overpriced, order, k, "premium_rank")


def high_risk_projects(features: DataFrame) -> DataFrame:
    """Return delay features for projects whose builder is in one of the two highest risk tiers."""
    return features.filter(col("feat_builder_risk_tier").isin(*HIGH_RISK_TIERS)).select(
        "project_name",
        "builder_name",
        "locality",
        "feat_builder_risk_tier",
        "is_delayed",
        "feat_approved_units",
        "feat_builder_avg_delay_days",
        "feat_builder_delay_rate_pct",
        "feat_complaints_per_100_units",
        "feat_locality_inventory_months",
        "feat_locality_absorption_rate",
        "feat_oversupply_flag",
    )


def builder_drillthrough(
    scorecard: DataFrame, mart: DataFrame, predicate: Column
) -> DataFrame:
    """Filter ``mart`` to builders with a scorecard row matching ``predicate``.

    ``mart`` only needs a ``builder_name`` column. The semi join never duplicates its rows.
    """
    matching_keys = scorecard.filter(predicate).select("builder_key")
    keyed_mart = mart.withColumn("builder_key", builder_key())
    return lookup(keyed_mart, matching_keys, ["builder_key"], "left_semi")
