"""Jobs that backfill a streaming table by replaying a stored table, and return the final result.

Rerunning a job with the same ``target`` resumes from where it stopped.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brickwatch import tables
from brickwatch.operators import pricing
from brickwatch.plans.register import REPORTING_DATE, Register
from brickwatch.sources.warehouse import Warehouse
from brickwatch.streaming import maintenance
from brickwatch.streaming.arrivals import replay_as_stream


def stream_ingest_deeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean streaming deed filings and write them to the sales table, deduplicated by deed."""
    warehouse = Warehouse(spark, target)
    filings_df = replay_as_stream(
        Warehouse(spark, data_dir), tables.DEED_FILINGS, warehouse
    )
    maintenance.maintain_sales(filings_df, warehouse).awaitTermination()
    return warehouse.read(tables.SALES, also="line_no bigint").drop(tables.LOADED_AT)


def stream_quarterly_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update sales counts, total value and prices per locality and quarter."""
    warehouse = Warehouse(spark, target)
    sales_df = replay_as_stream(Warehouse(spark, data_dir), tables.SALES, warehouse)
    maintenance.maintain_quarterly_demand(sales_df, warehouse).awaitTermination()
    return warehouse.read(tables.QUARTERLY_DEMAND).drop(
        "price_sum", maintenance.BATCH_ID_COLUMN
    )


def stream_complaint_rates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each builder's complaint counts and complaint rate."""
    register = Register(spark, data_dir)
    warehouse = Warehouse(spark, target)
    complaints_df = replay_as_stream(register.source, tables.COMPLAINTS, warehouse)
    query = maintenance.maintain_complaint_rates(
        complaints_df, register.stg_projects, warehouse
    )
    query.awaitTermination()
    return warehouse.read(tables.COMPLAINT_RATES).drop(maintenance.BATCH_ID_COLUMN)


def stream_launch_price_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    as_of: dt.date = REPORTING_DATE,
) -> DataFrame:
    """Emit an alert for each incoming project priced more than 20% above its locality benchmark."""
    register = Register(spark, data_dir)
    warehouse = Warehouse(spark, target)
    benchmarks_df = warehouse.replace(
        tables.PRICE_BENCHMARKS, pricing.trailing_price_benchmark(register.sales, as_of)
    )
    projects_df = replay_as_stream(register.source, tables.PROJECTS, warehouse)
    maintenance.emit_launch_price_alerts(
        projects_df, benchmarks_df, warehouse
    ).awaitTermination()
    return warehouse.read(tables.LAUNCH_PRICE_ALERTS)
