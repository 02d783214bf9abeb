"""Reports on builders and their projects, computed directly from the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from brickwatch.functions.housing import builder_key
from brickwatch.operators import approximate, builders, features, linking
from brickwatch.operators.staging import BUILDER_IDENTITY
from brickwatch.plans.register import Register


def project_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's planned duration, delivery delay and outcome."""
    projects = features.add_delay_label(
        builders.add_project_delays(Register(spark, data_dir).projects)
    )
    return projects.select(
        "project_id",
        builder_key().alias("builder_key"),
        "planned_duration_days",
        "delay_days",
        "delivered_on_time",
        features.LABEL,
    )


def complaint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and pending complaint counts and mean resolution time per builder."""
    return builders.summarize_complaints(Register(spark, data_dir).complaints)


def link_complaints_to_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each complaint to the project it references, or report why it is unmatched."""
    register = Register(spark, data_dir)
    return linking.link_complaints(register.complaints, register.projects)


def builder_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery and complaint statistics per established builder and district."""
    register = Register(spark, data_dir)
    return builders.compute_delivery_stats(register.projects, register.complaints)


def report_builder_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank builders by mean delivery delay, with quartiles and a readable risk label."""
    register = Register(spark, data_dir)
    return builders.build_builder_leaderboard(register.projects, register.complaints)


def scorecard_per_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one scorecard row per builder, aggregated across name variants and districts."""
    register = Register(spark, data_dir)
    return builders.build_scorecard_per_builder(
        register.stg_projects, register.stg_complaints
    )


def approx_builder_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scorecard's quartiles and risk tiers without sorting the builders."""
    measures = Register(spark, data_dir).scorecard_measures
    return approximate.approx_risk_tiers(
        measures.select(*BUILDER_IDENTITY, "avg_delay_days", "complaints_per_100_units")
    )


def approx_distinct_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct builders and localities with launches by district and year, and overall."""
    return approximate.approx_launch_counts(Register(spark, data_dir).stg_projects)


def builder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each builder's completed projects: count, mean delay and late delivery rate."""
    return features.compute_builder_history(Register(spark, data_dir).stg_projects)


def complaint_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each builder's complaint count normalized by approved units."""
    register = Register(spark, data_dir)
    return features.compute_complaint_density(register.complaints, register.projects)


def builder_delay_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every builder, regardless of size, to one of four tiers by mean delay."""
    return features.assign_builder_delay_tiers(Register(spark, data_dir).projects)


def report_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the delay label and eleven features without building any mart."""
    register = Register(spark, data_dir)
    return features.delay_features_report(register.projects, register.complaints)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive builder features using only deliveries before each project's registration date."""
    features_df = features.point_in_time_features(
        Register(spark, data_dir).stg_projects
    )
    return features_df.drop("actual_completion_date")
