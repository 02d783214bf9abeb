"""Streaming queries that incrementally update warehouse tables.

Registrations arrive years late, so no watermark could finalize a group and a state store would
grow without bound. The target table holds the state instead: each micro-batch is reduced to one
row per key and upserted. Spark replays the last batch on restart, so every merge is idempotent.
Checkpoints are stored in the warehouse's ``_streams`` directory and are tied to their tables: to
reprocess from scratch, use a new warehouse.

Each function starts its query and returns it. By default the query stops once it has caught up;
pass a ``trigger`` such as ``{"processingTime": "5 minutes"}`` to keep it running.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brickwatch import tables
from brickwatch.functions.dates import load_timestamp
from brickwatch.functions.numbers import percent
from brickwatch.operators import builders, cleaning, pricing
from brickwatch.operators.staging import stg_transactions
from brickwatch.runtime import checkpoint
from brickwatch.sources import layouts
from brickwatch.sources.keyed_tables import KeyedTable, incoming, stored
from brickwatch.sources.warehouse import Warehouse
from brickwatch.tables import Table

# ID of the last micro-batch merged into a row of running totals.
BATCH_ID_COLUMN = "_batch_id"

Trigger = Mapping[str, Any] | None


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, trigger: Trigger
) -> StreamingQuery:
    checkpoint_dir = warehouse.folder("_streams", table.name)
    trigger_options = trigger or {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )


def _merge_sum(col_name: str) -> Column:
    return stored(col_name) + incoming(col_name)


def _merge_min_max(
    merge_fn: Callable[[Column, Column], Column], col_name: str
) -> Column:
    return merge_fn(stored(col_name), incoming(col_name))


def _merge_batch_totals(
    target: KeyedTable, totals: DataFrame, batch_id: int, updates: Mapping[str, Column]
) -> None:
    """Upsert a micro-batch's ``totals``, skipping target rows that already include the batch."""
    is_new_batch = stored(BATCH_ID_COLUMN) < incoming(BATCH_ID_COLUMN)
    totals_with_batch_id = totals.withColumn(
        BATCH_ID_COLUMN, lit(batch_id).cast("bigint")
    )
    target.merge(totals_with_batch_id, is_new_batch, updates)


def maintain_sales(
    deed_filings: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert into the sales table, keeping the valid row with the lowest ``line_no`` per deed."""
    sales = KeyedTable(warehouse, tables.SALES)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deeds = cleaning.clean_records(batch_df.drop("received_at"), layouts.DEEDS)
        is_earlier = incoming("line_no") < stored("line_no")
        sales.merge(deeds.withColumn(tables.LOADED_AT, load_timestamp()), is_earlier)

    writer = deed_filings.writeStream.foreachBatch(merge_batch)
    return _start_query(writer, warehouse, tables.SALES, trigger)


def maintain_quarterly_demand(
    sales: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update sales count, value and price statistics per locality and quarter."""
    table = tables.QUARTERLY_DEMAND
    target = KeyedTable(warehouse, table)
    additive_columns = ("units_sold", "total_transaction_value_inr", "price_sum")
    updates = {
        **{col_name: _merge_sum(col_name) for col_name in additive_columns},
        "avg_price": _merge_sum("price_sum").cast("double") / _merge_sum("units_sold"),
        "min_price": _merge_min_max(least, "min_price"),
        "max_price": _merge_min_max(greatest, "max_price"),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("locality", "registration_quarter").agg(
            count("*").alias("units_sold"),
            zeroifnull(F.sum("total_price_inr")).alias("total_transaction_value_inr"),
            (F.sum("price_per_sqft").cast("double") / count("*")).alias("avg_price"),
            F.min("price_per_sqft").alias("min_price"),
            F.max("price_per_sqft").alias("max_price"),
            F.sum("price_per_sqft").alias("price_sum"),
        )
        _merge_batch_totals(target, totals, batch_id, updates)

    staged_sales = stg_transactions(sales).select(
        *table.key, "total_price_inr", "price_per_sqft"
    )
    return _start_query(
        staged_sales.writeStream.foreachBatch(merge_batch), warehouse, table, trigger
    )


def maintain_complaint_rates(
    complaints: DataFrame,
    staged_projects: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update complaint counts and complaints per 100 approved units by builder."""
    table = tables.COMPLAINT_RATES
    target = KeyedTable(warehouse, table)
    units_by_builder = checkpoint(
        staged_projects.groupBy("builder_key").agg(
            F.sum("approved_units").alias("total_units")
        )
    )
    updates = {
        "total_complaints": _merge_sum("total_complaints"),
        "pending_complaints": _merge_sum("pending_complaints"),
        "latest_complaint_date": _merge_min_max(greatest, "latest_complaint_date"),
        "complaints_per_100_units": percent(
            _merge_sum("total_complaints"), incoming("total_units"), 2
        ),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_date = F.max("complaint_date").alias("latest_complaint_date")
        complaint_rate = percent(col("total_complaints"), col("total_units"), 2)
        totals = (
            builders.summarize_complaints(batch_df, latest_date)
            .drop("avg_resolution_days")
            .join(units_by_builder, "builder_key", "left")
            .fillna(0, ["total_units"])
            .withColumn("complaints_per_100_units", complaint_rate)
        )
        _merge_batch_totals(target, totals, batch_id, updates)

    return _start_query(
        complaints.writeStream.foreachBatch(merge_batch), warehouse, table, trigger
    )


def emit_launch_price_alerts(
    projects: DataFrame,
    benchmarks: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append an alert for each incoming project that is overpriced relative to ``benchmarks``.

    Every micro-batch reads ``benchmarks``, so it should be a materialized table. Spark's file sink
    commits each batch exactly once.
    """
    table = tables.LAUNCH_PRICE_ALERTS
    evaluated_projects = pricing.evaluate_launch_prices(projects, benchmarks)
    # Requiring a benchmark turns the join into an inner join, so a small batch can be broadcast.
    benchmarked_projects = evaluated_projects.filter(
        col("market_median_psf").isNotNull()
    )
    alerts = benchmarked_projects.filter(
        col("price_classification") == "overpriced"
    ).select(
        "project_id",
        "builder_name",
        "locality",
        "launch_quarter",
        "launch_price_psf",
        "market_median_psf",
        "comparable_txn_count",
        "premium_over_market_pct",
    )
    writer = alerts.writeStream.format("parquet").option("path", warehouse.path(table))
    return _start_query(writer, warehouse, table, trigger)
