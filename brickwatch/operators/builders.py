"""Builder delivery metrics, risk tiers and rankings.

The *scorecard* uses staged projects and computes the on-time rate over all of a builder's
projects. The *leaderboard* uses all loaded projects and computes it over delivered projects only.
Both aggregate projects and complaints before joining them, so a skewed builder key shuffles only
one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
    zeroifnull,
)

from brickwatch.functions.housing import builder_key, delay_days
from brickwatch.functions.numbers import percent, rounded_mean, rounded_ratio
from brickwatch.functions.text import label_by_position
from brickwatch.operators.ranking import with_rank, with_tiles
from brickwatch.operators.staging import BUILDER_IDENTITY

MIN_PROJECTS = 3
DAYS_PER_MONTH = 30

# Leaderboard labels for risk tiers 1 to 4.
RISK_LABELS = ("Low Risk", "Moderate", "High Risk", "Very High Risk")

QUARTILES = ("delay_quartile", "reliability_quartile", "complaint_quartile")


def add_project_delays(projects: DataFrame) -> DataFrame:
    """Add ``delay_days`` and ``delivered_on_time``, which is false for undelivered projects."""
    is_on_time = coalesce(delay_days() <= 0, lit(False))
    return projects.withColumns(
        {"delay_days": delay_days(), "delivered_on_time": is_on_time}
    )


def summarize_complaints(complaints: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate complaints by builder key.

    Returns total and pending counts, mean days to resolution, and any ``extra_aggs``.
    """
    return complaints.groupBy(builder_key().alias("builder_key")).agg(
        count("*").alias("total_complaints"),
        count_if(col("resolution_status") == "pending").alias("pending_complaints"),
        rounded_mean("days_to_resolution", 0).alias("avg_resolution_days"),
        *extra_aggs,
    )


def compute_builder_stats(
    delays: DataFrame,
    complaint_summary: DataFrame,
    group_cols: Sequence[str] = BUILDER_IDENTITY,
    min_projects: int = MIN_PROJECTS,
) -> DataFrame:
    """Compute delivery and complaint totals for builders with at least ``min_projects`` projects.

    Args:
        delays: Output of :func:`add_project_delays`, with a ``builder_key`` column.
        complaint_summary: Output of :func:`summarize_complaints`. Each row that shares a builder
            key gets that key's full complaint totals.
        group_cols: The output grain. If it excludes ``district``, ``district_count`` is added.
    """
    district_aggs = (
        []
        if "district" in group_cols
        else [count_distinct("district").alias("district_count")]
    )
    totals = delays.groupBy(*group_cols).agg(
        *district_aggs,
        count("*").alias("total_projects"),
        F.sum("approved_units").alias("total_units"),
        count("actual_completion_date").alias("completed_projects"),
        F.sum("delay_days").alias("total_delay_days"),
        count("delay_days").alias("known_delays"),
        F.max("delay_days").alias("worst_delay_days"),
        count_if("delivered_on_time").alias("on_time_count"),
    )
    complaint_count = zeroifnull("total_complaints")
    return (
        totals.filter(col("total_projects") >= min_projects)
        .join(complaint_summary, "builder_key", "left")
        .withColumns(
            {
                "avg_delay_months": _mean_delay(1, unit_days=DAYS_PER_MONTH),
                "total_complaints": complaint_count,
                "avg_resolution_days": zeroifnull("avg_resolution_days"),
                "complaints_per_100_units": percent(
                    complaint_count, col("total_units"), 2
                ),
            }
        )
    )


def _mean_delay(scale: int, unit_days: int = 1) -> Column:
    return rounded_ratio(
        col("total_delay_days"), col("known_delays") * unit_days, scale
    )


def builder_quartiles(
    stats: DataFrame, key: Sequence[str] = BUILDER_IDENTITY
) -> DataFrame:
    """Add quartiles for delay, on-time rate and complaint rate; 1 is best and nulls rank last."""
    measures = {
        "delay_quartile": col("avg_delay_days"),
        "reliability_quartile": -col("on_time_pct"),
        "complaint_quartile": col("complaints_per_100_units"),
    }
    return with_tiles(stats, measures, key)


def builder_rank(stats: DataFrame) -> DataFrame:
    """Add ``overall_rank`` by mean delay. Ties share a rank and nulls rank last."""
    return with_rank(stats, "avg_delay_days", "overall_rank")


def builder_risk_tier(quartiles: DataFrame) -> DataFrame:
    """Add ``risk_tier``: the mean of the delay and complaint quartiles, rounded up."""
    mean_quartile = (col("delay_quartile") + col("complaint_quartile")) / 2
    return quartiles.withColumn("risk_tier", ceil(mean_quartile).cast("int"))


def scorecard_measures(
    staged_projects: DataFrame,
    staged_complaints: DataFrame,
    group_cols: Sequence[str] = BUILDER_IDENTITY,
    min_projects: int = MIN_PROJECTS,
) -> DataFrame:
    """Compute the scorecard measures, without quartiles or risk tiers."""
    delays = add_project_delays(
        staged_projects.withColumnRenamed("builder_name_raw", "builder_name")
    )
    stats = compute_builder_stats(
        delays, summarize_complaints(staged_complaints), group_cols, min_projects
    )
    return stats.select(
        *group_cols,
        *({"district_count"} & set(stats.columns)),
        "total_projects",
        "total_units",
        _mean_delay(1).alias("avg_delay_days"),
        "avg_delay_months",
        "on_time_count",
        percent(col("on_time_count"), col("total_projects")).alias("on_time_pct"),
        "total_complaints",
        "complaints_per_100_units",
    )


def build_builder_scorecard(
    staged_projects: DataFrame,
    staged_complaints: DataFrame,
    min_projects: int = MIN_PROJECTS,
) -> DataFrame:
    """Build the reliability mart, with one row per builder name variant and district."""
    measures = scorecard_measures(
        staged_projects, staged_complaints, min_projects=min_projects
    )
    return builder_risk_tier(builder_quartiles(measures))


def build_scorecard_per_builder(
    staged_projects: DataFrame,
    staged_complaints: DataFrame,
    min_projects: int = MIN_PROJECTS,
) -> DataFrame:
    """Build the scorecard with one row per named builder to avoid double-counting complaints."""
    key_cols = ["builder_key"]
    with_builder = staged_projects.filter(col("builder_name_raw").isNotNull())
    measures = scorecard_measures(
        with_builder, staged_complaints, key_cols, min_projects
    )
    return builder_risk_tier(builder_quartiles(measures, key_cols))


def compute_delivery_stats(
    projects: DataFrame, complaints: DataFrame, min_projects: int = MIN_PROJECTS
) -> DataFrame:
    """Compute stats per builder and district over all loaded projects, including undated ones."""
    keyed_projects = projects.withColumns(
        {"builder_key": builder_key(), "builder_name": trim("builder_name")}
    )
    summary = summarize_complaints(complaints)
    return compute_builder_stats(
        add_project_delays(keyed_projects), summary, min_projects=min_projects
    ).select(
        *BUILDER_IDENTITY,
        "total_projects",
        "total_units",
        "completed_projects",
        _mean_delay(0).alias("avg_delay_days"),
        "avg_delay_months",
        "worst_delay_days",
        "on_time_count",
        percent(col("on_time_count"), col("completed_projects")).alias("on_time_pct"),
        "total_complaints",
        "avg_resolution_days",
        "complaints_per_100_units",
    )


def build_builder_leaderboard(
    projects: DataFrame, complaints: DataFrame, min_projects: int = MIN_PROJECTS
) -> DataFrame:
    """Rank and label the output of :func:`compute_delivery_stats` for display.

    Null delays and on-time rates are shown as ``N/A``.
    """

    def format_metric(name: str) -> Column:
        return coalesce(col(name).cast("string"), lit("N/A")).alias(name)

    return (
        compute_delivery_stats(projects, complaints, min_projects)
        .transform(builder_quartiles)
        .transform(builder_risk_tier)
        .transform(builder_rank)
        .select(
            "overall_rank",
            "builder_name",
            "district",
            "total_projects",
            "total_units",
            "completed_projects",
            format_metric("avg_delay_days"),
            format_metric("avg_delay_months"),
            "on_time_count",
            format_metric("on_time_pct"),
            "total_complaints",
            "complaints_per_100_units",
            *QUARTILES,
            "risk_tier",
            label_by_position(col("risk_tier"), RISK_LABELS).alias("risk_label"),
        )
    )
