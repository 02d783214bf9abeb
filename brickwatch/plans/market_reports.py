"""Reports on localities and prices."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brickwatch.operators import (
    approximate,
    builders,
    features,
    market,
    pricing,
    profiles,
)
from brickwatch.plans.register import REPORTING_DATE, Register, open_marts
from brickwatch.runtime import run_concurrently


def quarterly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units approved and projects launched per locality, district and quarter."""
    return market.aggregate_quarterly_supply(Register(spark, data_dir).stg_projects)


def quarterly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold, median unit price and total value per locality and quarter."""
    return market.aggregate_quarterly_demand(Register(spark, data_dir).stg_transactions)


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine supply and demand with a full outer join on locality and quarter."""
    return market.build_market_panel(
        quarterly_supply(spark, data_dir), quarterly_demand(spark, data_dir)
    )


def report_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each locality as undersupplied, healthy or oversupplied per quarter."""
    register = Register(spark, data_dir)
    return market.supply_demand_report(register.projects, register.sales)


def supply_demand_dense_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled quarterly supply and demand, with inventory in calendar months."""
    register = Register(spark, data_dir)
    return market.dense_supply_demand(register.stg_projects, register.stg_transactions)


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory, absorption and oversupply flag for each locality."""
    return market.latest_market_snapshot(open_marts(spark, data_dir).market_volumes)


def locality_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder market signals for each locality, for use without the marts."""
    return features.build_placeholder_market_signals(Register(spark, data_dir).sales)


def quarterly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded unit-price statistics and the market price per locality and quarter."""
    stats_df = pricing.quarterly_price_stats(Register(spark, data_dir).stg_transactions)
    return pricing.add_rolling_market_price(stats_df).select(
        "locality",
        "registration_quarter",
        "transaction_count",
        col("median_price").cast("double"),
        "avg_price",
        "min_price",
        "max_price",
        "trailing_4q_median",
        "trailing_4q_txn_count",
    )


def quarter_spine(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """List every calendar quarter from the earliest sale to the reporting date."""
    return pricing.quarter_spine(Register(spark, data_dir).sales, as_of)


def trailing_price_benchmark(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compute an exact price benchmark per locality from sales in the trailing four quarters."""
    return pricing.trailing_price_benchmark(Register(spark, data_dir).sales, as_of)


def approx_trailing_price_benchmark(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Estimate the trailing price percentiles from mergeable sketches."""
    return approximate.approx_price_benchmark(Register(spark, data_dir).sales, as_of)


def report_price_fairness(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compare each active project's quoted price with its locality's trailing year of sales."""
    register = Register(spark, data_dir)
    return pricing.price_fairness_report(register.projects, register.sales, as_of)


def overpriced_launch_share(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compute the share of active projects priced well above comparable sales, per launch year."""
    return pricing.overpriced_launch_share(
        report_price_fairness(spark, data_dir, as_of=as_of)
    )


def locality_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each locality's market conditions, price premiums and builder risk exposure."""
    marts = open_marts(spark, data_dir).derive(
        "market_volumes", "price_fairness", "model_rows"
    )
    return profiles.build_locality_profiles(*marts)


def buyer_project_brief(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Summarize builder, market and price metrics for home buyers, one row per active project."""
    register = Register(spark, data_dir)
    projects_df = register.stg_projects
    complaints_df = register.stg_complaints
    actions = {
        "launches": lambda: pricing.price_fairness_report(
            register.projects, register.sales, as_of
        ),
        "scorecard": lambda: builders.build_scorecard_per_builder(
            projects_df, complaints_df
        ),
        "complaint_summary": lambda: builders.summarize_complaints(complaints_df),
        "calendar": lambda: market.dense_supply_demand(
            projects_df, register.stg_transactions
        ),
    }
    return profiles.build_buyer_briefs(**run_concurrently(spark, actions), as_of=as_of)
