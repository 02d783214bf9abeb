"""Data quality jobs for the loaded tables, the staging layer and the marts.

The jobs validate the marts stored in ``data_dir``. If the marts are not materialized, they are
computed on the fly, so the checks reflect what a build would produce.
"""

from pyspark.sql import DataFrame, SparkSession

from brickwatch.operators import quality
from brickwatch.plans.register import Register, open_marts
from brickwatch.runtime import run_concurrently


def _build_all_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    register = open_marts(spark, data_dir)
    layers = run_concurrently(
        spark, {"staging": register.staging, "marts": register.marts}
    )
    return register.loaded() | layers["staging"] | layers["marts"]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 30 declared checks without failing fast, and report the failures per check."""
    return quality.quality_report(_build_all_layers(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key values that violate a declared uniqueness check."""
    return quality.find_duplicate_keys(_build_all_layers(spark, data_dir))


def check_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the loaded tables."""
    return quality.count_nulls(Register(spark, data_dir).loaded())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List project types, project statuses and complaint outcomes outside the accepted values."""
    return quality.find_unaccepted_values(Register(spark, data_dir).loaded())


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each mart."""
    return quality.count_rows(open_marts(spark, data_dir).marts())
