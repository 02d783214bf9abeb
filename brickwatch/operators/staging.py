"""Staging layer: applies the keys and filters shared by all marts to the loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from brickwatch.functions.dates import quarter_start
from brickwatch.functions.housing import builder_key, has_plausible_price
from brickwatch.operators.ranking import nulls_last, with_position
from brickwatch.tables import LOADED_AT

BUILDER_IDENTITY = ("builder_key", "builder_name", "district")

# Candidate sale id columns, in order of precedence.
_SALE_ID_COLUMNS = ("transaction_id", "registration_doc_no")


def stg_projects(projects: DataFrame) -> DataFrame:
    """Keep projects with an id and registration date, add the builder key, set null units to 0."""
    return projects.filter(
        col("project_id").isNotNull() & col("registration_date").isNotNull()
    ).select(
        "project_id",
        "project_name",
        col("builder_name").alias("builder_name_raw"),
        builder_key().alias("builder_key"),
        "district",
        "locality",
        "project_type",
        zeroifnull("approved_units").cast("int").alias("approved_units"),
        col("registration_date").cast("date"),
        col("expected_completion_date").cast("date"),
        col("actual_completion_date").cast("date"),
        "project_status",
        LOADED_AT,
    )


def stg_builders(staged_projects: DataFrame) -> DataFrame:
    """Build the builder dimension: one row per name variant and district, with ids in key order."""
    builders = (
        staged_projects.withColumnRenamed("builder_name_raw", "builder_name")
        .select(*BUILDER_IDENTITY)
        .distinct()
    )
    return with_position(builders, nulls_last(*BUILDER_IDENTITY)).select(
        col("position").alias("builder_id"), *BUILDER_IDENTITY
    )


def stg_complaints(complaints: DataFrame) -> DataFrame:
    """Keep complaints with an id and add the builder key."""
    return complaints.filter(col("complaint_id").isNotNull()).select(
        "complaint_id",
        "builder_name",
        builder_key().alias("builder_key"),
        "project_name",
        "complaint_category",
        col("complaint_date").cast("date"),
        "resolution_status",
        F.round("days_to_resolution").cast("int").alias("days_to_resolution"),
        LOADED_AT,
    )


def stg_transactions(sales: DataFrame) -> DataFrame:
    """Keep sales with a plausible unit price and add the quarter. Null dates are retained."""
    sale_id = coalesce(*(name for name in _SALE_ID_COLUMNS if name in sales.columns))
    return sales.filter(has_plausible_price()).select(
        sale_id.alias("transaction_id"),
        "locality",
        "district",
        col("registration_date").cast("date"),
        quarter_start("registration_date").alias("registration_quarter"),
        "area_sqft",
        "total_price_inr",
        "price_per_sqft",
        "property_type",
        LOADED_AT,
    )
