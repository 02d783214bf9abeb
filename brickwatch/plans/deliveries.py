"""Jobs that incrementally apply a batch of filings to stored tables without a full rebuild."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from brickwatch import tables
from brickwatch.functions.dates import load_timestamp
from brickwatch.operators import cleaning, increments
from brickwatch.operators.staging import stg_transactions
from brickwatch.plans.register import Register
from brickwatch.runtime import checkpoint, run_concurrently
from brickwatch.sources import layouts
from brickwatch.sources.keyed_tables import KeyedTable, incoming, stored
from brickwatch.sources.warehouse import Warehouse

# Non-key project columns supplied by a filing.
FILING_COLUMNS = tuple(
    name for name in layouts.PROJECTS.aliases if name != layouts.PROJECTS.key
)


def _any_column_changed(names: Sequence[str]) -> Column:
    return struct(*map(incoming, names)) != struct(*map(stored, names))


def merge_project_filings(filings_df: DataFrame, projects: KeyedTable) -> None:
    """Upsert new and changed projects from ``filings_df`` with a new load timestamp."""
    updates_df = cleaning.clean_projects(filings_df).select(
        layouts.PROJECTS.key, *FILING_COLUMNS, load_timestamp().alias(tables.LOADED_AT)
    )
    projects.merge(updates_df, update_when=_any_column_changed(FILING_COLUMNS))


def add_deed_filings(
    filings_df: DataFrame, sales: KeyedTable, mart: KeyedTable
) -> None:
    """Append deeds with new IDs to the sales table and incrementally refresh the market mart.

    The mart is updated first so that retries are safe. A deed counts as new until it is appended,
    so if a run fails between the two writes, the next run repeats the update instead of missing it.
    """
    deeds_df = cleaning.clean_transactions(filings_df).withColumn(
        tables.LOADED_AT, load_timestamp()
    )
    new_sales_df = sales.new_rows(deeds_df)
    updates_df = increments.recompute_affected_market_rows(
        mart.read(), stg_transactions(sales.read()), stg_transactions(new_sales_df)
    )
    mart.merge(updates_df, update_when=_any_column_changed(updates_df.columns))
    sales.append(new_sales_df)


def upsert_project_filings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new and amended filings into the projects table and classify the changes.

    If the target has no projects table, it is initialized from the loaded projects.
    ``change_type`` is relative to those loaded projects.
    """
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    baseline_df = source.read(tables.PROJECTS)
    if warehouse.root == source.root:
        baseline_df = checkpoint(baseline_df)
    projects = KeyedTable(warehouse, tables.PROJECTS)
    projects.start_with(lambda: baseline_df)
    merge_project_filings(source.read(tables.PROJECT_FILINGS), projects)
    merged_df = projects.read().drop(tables.LOADED_AT)
    return increments.classify_changes(
        baseline_df, merged_df, layouts.PROJECTS.key, FILING_COLUMNS
    )


def refresh_market_with_new_deeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new and late-arriving deeds to the sales table and return the refreshed market mart.

    Missing target tables are initialized from the loaded sales and the mart derived from them.
    """
    register = Register(spark, data_dir)
    warehouse = Warehouse(spark, target)
    sales = KeyedTable(warehouse, tables.SALES)
    mart = KeyedTable(warehouse, tables.SUPPLY_DEMAND)
    initializers = {
        "sales": partial(sales.start_with, lambda: register.sales),
        "mart": partial(mart.start_with, lambda: register.supply_demand),
    }
    run_concurrently(spark, initializers)
    add_deed_filings(register.source.read(tables.DEED_FILINGS), sales, mart)
    return mart.read()
