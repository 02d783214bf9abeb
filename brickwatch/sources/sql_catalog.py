"""Register the staging views and marts in the catalog so they can be queried with Spark SQL.

This module only creates and drops catalog entries. The marts stay in their warehouse as external
tables, and the views re-read the loaded tables' folders on every query.
"""

import threading

from brickwatch import tables
from brickwatch.functions.housing import MAX_UNIT_PRICE, MIN_UNIT_PRICE
from brickwatch.sources import paths
from brickwatch.sources.warehouse import Warehouse

SCHEMA = "marts"

# The catalog stores views as text, so these mirror :mod:`brickwatch.operators.staging` in SQL.
# Builders are numbered within each key prefix and then offset, to avoid a single-partition sort.
STAGING_VIEWS = {
    "stg_projects": """
        SELECT project_id, project_name, builder_name AS builder_name_raw,
               lower(trim(builder_name)) AS builder_key, district, locality, project_type,
               coalesce(approved_units, 0) AS approved_units, registration_date,
               expected_completion_date, actual_completion_date, project_status, _loaded_at
        FROM {projects}
        WHERE project_id IS NOT NULL AND registration_date IS NOT NULL
    """,
    "stg_builders": """
        WITH builders AS (
            SELECT DISTINCT builder_key, builder_name_raw AS builder_name, district,
                   left(builder_key, 3) AS initials
            FROM {schema}.stg_projects
        ), earlier AS (
            SELECT initials, sum(count(*)) OVER (ORDER BY initials NULLS LAST) - count(*) AS n
            FROM builders
            GROUP BY initials
        )
        SELECT earlier.n + row_number() OVER (
                   PARTITION BY builders.initials
                   ORDER BY builder_key, builder_name NULLS LAST, district NULLS LAST
               ) AS builder_id, builder_key, builder_name, district
        FROM builders JOIN earlier ON builders.initials <=> earlier.initials
    """,
    "stg_complaints": """
        SELECT complaint_id, builder_name, lower(trim(builder_name)) AS builder_key, project_name,
               complaint_category, complaint_date, resolution_status, days_to_resolution, _loaded_at
        FROM {complaints}
        WHERE complaint_id IS NOT NULL
    """,
    "stg_transactions": f"""
        SELECT transaction_id, locality, district, registration_date,
               trunc(registration_date, 'quarter') AS registration_quarter, area_sqft,
               total_price_inr, price_per_sqft, property_type, _loaded_at
        FROM {{sales}}
        WHERE price_per_sqft BETWEEN {MIN_UNIT_PRICE} AND {MAX_UNIT_PRICE}
    """,
}

_LOADED_TABLES = {
    "projects": tables.PROJECTS,
    "complaints": tables.COMPLAINTS,
    "sales": tables.SALES,
}

# All sessions of an application share one catalog.
_publish_lock = threading.Lock()


def publish_views(
    source: Warehouse, schema_warehouse: Warehouse, schema: str = SCHEMA
) -> None:
    """Create or replace the staging views over the loaded tables in ``source``."""
    table_refs = {
        name: "parquet."
        + _quote_identifier(paths.qualify_path(source.spark, source.path(table)))
        for name, table in _LOADED_TABLES.items()
    }
    with _publish_lock:
        _create_schema(schema_warehouse, schema)
        for name, template in STAGING_VIEWS.items():
            query = template.format(schema=_quote_identifier(schema), **table_refs)
            source.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{name} AS {query}"
            )


def publish_marts(warehouse: Warehouse, schema: str = SCHEMA) -> None:
    """Register the marts in ``warehouse`` as external tables.

    Raises:
        ValueError: If a name belongs to a managed table, since dropping it would delete its data.
    """
    spark = warehouse.spark
    with _publish_lock:
        _create_schema(warehouse, schema)
        for table in tables.MARTS:
            name = f"{_quote_identifier(schema)}.{table.name}"
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is taken by a table that holds data of its own"
                    )
                spark.sql(f"DROP TABLE {name}")
            location = paths.qualify_path(spark, warehouse.path(table))
            # Recursive lookup disables partition discovery, so the mart gets no segment column.
            spark.catalog.createTable(
                name, location, "parquet", recursiveFileLookup="true"
            )
            warehouse.keep_fresh(table, name)


def _create_schema(warehouse: Warehouse, schema: str) -> None:
    location = paths.qualify_path(warehouse.spark, warehouse.folder("_schemas", schema))
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{escaped}'"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
