"""Label and feature engineering for the project delay models.

Builder signals are combined per builder first, so that projects are joined to them only once.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from brickwatch.functions.housing import (
    builder_key,
    delay_days,
    is_delayed,
    planned_duration_days,
)
from brickwatch.functions.numbers import percent, unrounded_mean, rounded_ratio
from brickwatch.operators.ranking import with_tiles
from brickwatch.operators.relational import first_per_key, lookup

LABEL = "is_delayed"
MODELED_STATUSES = ("ongoing", "completed", "new_launch")

# Feature name -> (source column, neutral value used to impute nulls), in model input order.
_FEATURE_SOURCES = {
    "feat_approved_units": ("approved_units", None),
    "feat_planned_duration_days": ("planned_duration_days", None),
    "feat_builder_avg_delay_days": ("avg_delay_days", 0),
    "feat_builder_delay_rate_pct": ("delay_rate_pct", 50),
    "feat_builder_experience": ("completed_projects", 0),
    "feat_complaints_per_100_units": ("complaints_per_100_units", 0),
    "feat_builder_risk_tier": ("risk_tier", 2),
    "feat_locality_inventory_months": ("months_of_inventory", 12),
    "feat_locality_absorption_rate": ("absorption_rate_pct", 50),
    "feat_oversupply_flag": ("oversupply_flag", 0),
    "feat_approval_lag_days": ("approval_lag_days", 0),
}
FEATURES = tuple(_FEATURE_SOURCES)

# Features that can be computed as of a project's registration date.
POINT_IN_TIME_FEATURES = FEATURES[:5]

_PROJECT_COLUMNS = (
    "project_id",
    "project_name",
    "builder_name",
    "locality",
    "district",
)

# Market signal columns and their data types.
_MARKET_SIGNALS = {
    "months_of_inventory": "decimal(18,1)",
    "absorption_rate_pct": "decimal(18,1)",
    "oversupply_flag": "int",
}


def _build_feature_column(name: str) -> Column:
    source_col, fill_value = _FEATURE_SOURCES[name]
    return coalesce(source_col, lit(fill_value)).alias(name)


def _is_modeled() -> Column:
    return col("project_status").isin(*MODELED_STATUSES)


def _is_completed() -> Column:
    return col("project_status") == "completed"


def add_delay_label(projects: DataFrame) -> DataFrame:
    """Add ``is_delayed`` and ``planned_duration_days``; each is null if an input date is null."""
    return projects.withColumns(
        {LABEL: is_delayed(), "planned_duration_days": planned_duration_days()}
    )


def _history_increments() -> dict[str, Column]:
    """Return one completed project's contribution to each builder history total."""
    return {
        "completed": lit(1),
        "delivered": col("actual_completion_date").isNotNull().cast("int"),
        "timed": delay_days().isNotNull().cast("int"),
        "days_late": zeroifnull(delay_days()),
        "late": zeroifnull(is_delayed()),
    }


def _history_signals() -> dict[str, Column]:
    """Derive the builder signals from the summed :func:`_history_increments`."""
    return {
        "completed_projects": col("completed"),
        "avg_delay_days": rounded_ratio(col("days_late"), col("timed"), 0),
        "delay_rate_pct": percent(col("late"), col("delivered")),
    }


def compute_builder_history(projects: DataFrame) -> DataFrame:
    """Compute the completed project count, mean delay and delay rate per ``builder_key``."""
    increments = _history_increments()
    return (
        projects.filter(_is_completed())
        .groupBy("builder_key")
        .agg(*(F.sum(increment).alias(name) for name, increment in increments.items()))
        .withColumns(_history_signals())
        .drop(*increments)
    )


def _with_builder_signals(projects: DataFrame, *signals: DataFrame) -> DataFrame:
    """Join ``projects`` to all ``signals`` on ``builder_key``; null keys never match."""
    combined, *others = (
        signal.filter(col("builder_key").isNotNull()) for signal in signals
    )
    for other in others:
        combined = combined.join(other, "builder_key", "full")
    return lookup(projects, combined, ["builder_key"])


def _with_market_signals(
    projects: DataFrame, conditions: DataFrame | None
) -> DataFrame:
    if conditions is None:
        null_cols = {
            name: lit(None).cast(dtype) for name, dtype in _MARKET_SIGNALS.items()
        }
        return projects.withColumns(null_cols)
    signals = [col(name).cast(dtype) for name, dtype in _MARKET_SIGNALS.items()]
    return lookup(projects, conditions.select("locality", *signals), ["locality"])


def delay_features(
    staged_projects: DataFrame,
    scorecard: DataFrame,
    market_snapshot: DataFrame,
    approval_date: str | None = None,
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the feature mart: the label and eleven features for projects in ``MODELED_STATUSES``.

    Each project fans out to one row per scorecard row of its builder. The builder features leak
    the project's own outcome, so use :func:`point_in_time_features` for forecasting.

    Args:
        market_snapshot: The latest supply and demand mart row for each locality.
        approval_date: Name of a project date column. The approval lag is the number of days from
            this date to registration. The register has no such date, so the lag defaults to 0.
        history: Output of :func:`compute_builder_history`. Computed from ``staged_projects`` by
            default.
    """
    lag = datediff("registration_date", approval_date) if approval_date else lit(0)
    tiers = scorecard.select("builder_key", "complaints_per_100_units", "risk_tier")
    return (
        add_delay_label(staged_projects.filter(_is_modeled()))
        .withColumns(
            {"builder_name": col("builder_name_raw"), "approval_lag_days": lag}
        )
        .transform(_with_market_signals, market_snapshot)
        .transform(
            _with_builder_signals,
            history or compute_builder_history(staged_projects),
            tiers,
        )
        .select(
            *_PROJECT_COLUMNS,
            "expected_completion_date",
            LABEL,
            *map(_build_feature_column, FEATURES),
        )
    )


def deduplicate_projects(mart: DataFrame) -> DataFrame:
    """Deduplicate the feature mart by project, keeping the row with the highest builder risk."""
    riskiest_first = [
        -col("feat_builder_risk_tier"),
        -col("feat_complaints_per_100_units"),
    ]
    return first_per_key(mart, "project_id", riskiest_first)


def select_riskiest_scorecard_rows(scorecard: DataFrame) -> DataFrame:
    """Select the highest risk tier per builder key, breaking ties by highest complaint rate.

    Passing the result to :func:`delay_features` is equivalent to applying
    :func:`deduplicate_projects` afterwards, but avoids the join fan-out.
    """
    riskiest = F.max(struct("risk_tier", "complaints_per_100_units")).alias("riskiest")
    return (
        scorecard.groupBy("builder_key")
        .agg(riskiest)
        .select("builder_key", "riskiest.*")
    )


def compute_complaint_density(complaints: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute complaint rates relative to approved units for each builder key with complaints.

    ``true_rate`` is complaints per 100 units. ``paired_rate``, which the feature report uses, is
    defined over the cross join of a builder's complaints and projects. The complaint count cancels
    out, so the rate is computed from totals without materializing the cross join.
    """
    key = builder_key().alias("builder_key")
    complaint_counts = complaints.groupBy(key).agg(count("*").alias("complaint_count"))
    project_totals = projects.groupBy(key).agg(
        count("*").alias("project_count"), F.sum("approved_units").alias("total_units")
    )
    units = col("total_units")
    return (
        complaint_counts.join(project_totals, "builder_key", "left")
        .fillna(0, ["project_count", "total_units"])
        .withColumns(
            {
                "paired_rate": percent(col("project_count"), units, 2),
                "true_rate": percent(col("complaint_count"), units, 2),
            }
        )
    )


def assign_builder_delay_tiers(projects: DataFrame) -> DataFrame:
    """Assign each raw builder name to a quartile by unrounded mean delay."""
    builders = (
        projects.groupBy("builder_name")
        .agg(unrounded_mean(delay_days()).alias("mean_delay_days"))
        .select("builder_name", builder_key().alias("builder_key"), "mean_delay_days")
    )
    measures = {"delay_tier": col("mean_delay_days")}
    return with_tiles(builders, measures, key=["builder_key", "builder_name"])


def build_placeholder_market_signals(sales: DataFrame) -> DataFrame:
    """Build placeholder market signals per locality, for use before any mart exists."""
    inventory_months = when(count("transaction_id") > 0, 12).otherwise(18)
    return sales.groupBy("locality").agg(
        inventory_months.cast("decimal(18,1)").alias("months_of_inventory"),
        lit(50).cast("decimal(18,1)").alias("absorption_rate_pct"),
        lit(False).alias("oversupply_flag"),
    )


def add_approval_lag(projects: DataFrame) -> DataFrame:
    """Add ``approval_lag_days``: days since the earliest registration date in ``projects``."""
    min_date = projects.agg(F.min("registration_date")).scalar()
    return projects.withColumn(
        "approval_lag_days", datediff("registration_date", min_date)
    )


def delay_features_report(
    projects: DataFrame,
    complaints: DataFrame,
    sales: DataFrame | None = None,
    complaint_rate: Literal["paired_rate", "true_rate"] = "paired_rate",
) -> DataFrame:
    """Compute the label and eleven features directly from the loaded tables, bypassing the marts.

    Each project fans out to one row per variant of its builder's name. The market features are
    placeholders; ``sales`` only affects them for localities where every transaction ID is null.
    ``complaint_rate`` selects one of the two rates from :func:`compute_complaint_density`.
    """
    keyed_df = projects.withColumn("builder_key", builder_key())
    date_cols = ("registration_date", "expected_completion_date")
    eligible_df = keyed_df.filter(
        _is_modeled() & col(date_cols[0]).isNotNull() & col(date_cols[1]).isNotNull()
    )
    rates = compute_complaint_density(complaints, projects).select(
        "builder_key", col(complaint_rate).alias("complaints_per_100_units")
    )
    tiers = assign_builder_delay_tiers(projects).select(
        "builder_key", col("delay_tier").alias("risk_tier")
    )
    return (
        add_delay_label(add_approval_lag(eligible_df))
        .withColumn("builder_name", trim("builder_name"))
        .transform(
            _with_market_signals,
            None if sales is None else build_placeholder_market_signals(sales),
        )
        .transform(
            _with_builder_signals, compute_builder_history(keyed_df), rates, tiers
        )
        .select(
            *_PROJECT_COLUMNS,
            *date_cols,
            "actual_completion_date",
            "project_status",
            LABEL,
            *map(_build_feature_column, FEATURES),
        )
    )


def point_in_time_features(staged_projects: DataFrame) -> DataFrame:
    """Build features using only the builder's deliveries before each project's registration.

    To avoid a project-level self-join, deliveries are aggregated into daily running totals per
    builder, which bounds each window partition by the number of days. Each project is then joined
    to the totals as of its registration date.
    """
    increments = _history_increments()
    with_builder = staged_projects.filter(col("builder_name_raw").isNotNull())
    delivery_date = col("actual_completion_date")
    deliveries = with_builder.filter(
        _is_completed() & delivery_date.isNotNull()
    ).select(
        "builder_key",
        delivery_date.alias("day"),
        *(increment.alias(name) for name, increment in increments.items()),
    )
    registrations = with_builder.filter(_is_modeled()).select(
        "builder_key", col("registration_date").alias("day")
    )
    prior_days_window = (
        Window.partitionBy("builder_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        deliveries.unionByName(registrations, allowMissingColumns=True)
        .groupBy("builder_key", "day")
        .agg(*(F.sum(name).alias(name) for name in increments))
        .withColumns({name: F.sum(name).over(prior_days_window) for name in increments})
        .withColumnRenamed("day", "registration_date")
    )
    # Avoid target leakage: exclude a project delivered before registration from its own history.
    in_own_history = _is_completed() & (delivery_date < col("registration_date"))
    totals_excluding_self = {
        name: col(name) - when(in_own_history, increment).otherwise(0)
        for name, increment in increments.items()
    }
    return (
        add_delay_label(staged_projects.filter(_is_modeled()))
        .transform(lookup, history, ["builder_key", "registration_date"])
        .withColumns(totals_excluding_self)
        .withColumns(_history_signals())
        .select(
            "project_id",
            "registration_date",
            "actual_completion_date",
            LABEL,
            *map(_build_feature_column, POINT_IN_TIME_FEATURES),
        )
    )
