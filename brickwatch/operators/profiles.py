"""Cross-mart summary views, with one row per locality or per active project."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from brickwatch.functions.housing import HIGH_RISK_TIERS, builder_key
from brickwatch.functions.numbers import unrounded_mean
from brickwatch.operators.market import latest_market_snapshot
from brickwatch.operators.relational import lookup

_MARKET_STATE_COLUMNS = ("locality", "months_of_inventory", "oversupply_flag")


def build_locality_profiles(
    market: DataFrame, price_fairness: DataFrame, features: DataFrame
) -> DataFrame:
    """Summarize market totals, latest state, premiums and delay risk per non-null locality."""
    valid_market = market.filter(col("locality").isNotNull())
    market_totals = valid_market.groupBy("locality").agg(
        F.sum("units_approved").alias("total_supply"),
        F.sum("units_sold").alias("total_demand"),
    )
    premium_stats = price_fairness.groupBy("locality").agg(
        count("*").alias("priced_projects"),
        count_if("overpriced_flag").alias("overpriced_projects"),
        unrounded_mean("premium_over_market_pct").alias("avg_premium_pct"),
    )
    risk_counts = (
        features.groupBy("locality", "project_id")
        .agg(
            F.max("feat_builder_risk_tier").alias("tier"),
            F.max("is_delayed").alias("late"),
        )
        .groupBy("locality")
        .agg(
            count_if(col("tier").isin(*HIGH_RISK_TIERS)).alias("high_risk_projects"),
            count_if(col("late") == 1).alias("delayed_projects"),
        )
    )
    count_columns = [
        "priced_projects",
        "overpriced_projects",
        "high_risk_projects",
        "delayed_projects",
    ]
    return (
        market_totals.join(
            latest_market_snapshot(valid_market).select(*_MARKET_STATE_COLUMNS),
            "locality",
        )
        .join(premium_stats, "locality", "left")
        .join(risk_counts, "locality", "left")
        .fillna(0, count_columns)
    )


def build_buyer_briefs(
    launches: DataFrame,
    scorecard: DataFrame,
    complaint_summary: DataFrame,
    calendar: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Return each active project's price class, builder metrics and market state as of a date.

    Args:
        launches: The price fairness report.
        scorecard: A scorecard with one row per builder key.
        calendar: Gap-filled quarterly supply and demand.
    """
    builder_metrics = scorecard.select(
        "builder_key", "risk_tier", "on_time_pct", "complaints_per_100_units"
    ).join(
        complaint_summary.select("builder_key", "pending_complaints"),
        "builder_key",
        "full",
    )
    market_snapshot = latest_market_snapshot(
        calendar.filter(col("report_quarter") <= lit(as_of))
    )
    return (
        launches.select(
            "project_id",
            "project_name",
            "builder_name",
            "locality",
            "premium_over_market_pct",
            "price_classification",
            builder_key().alias("builder_key"),
        )
        .transform(lookup, builder_metrics, ["builder_key"])
        .transform(lookup, market_snapshot.select(*_MARKET_STATE_COLUMNS), ["locality"])
        .fillna(0, ["pending_complaints"])
        .drop("builder_key")
    )
