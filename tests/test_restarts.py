"""Test that restarted jobs produce the same tables as uninterrupted runs."""

import itertools
import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brickwatch import tables
from brickwatch.plans import data_checks, deliveries, market_reports, marts, streams
from brickwatch.runtime import checkpoint
from brickwatch.sources.keyed_tables import KeyedTable
from brickwatch.sources.warehouse import Warehouse
from brickwatch.streaming import maintenance
from brickwatch.streaming.arrivals import SourceChangedError, read_parquet_stream
from tests.support import assert_matches_definition, table, values


def inject_failure_after(monkeypatch, method_name, calls=1):
    """Patch a ``KeyedTable`` method to raise once, right after call number ``calls`` completes."""
    original = getattr(KeyedTable, method_name)
    call_counter = itertools.count(1)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == calls:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(KeyedTable, method_name, call_then_fail)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_ingest_deeds,
        streams.stream_quarterly_demand,
        streams.stream_complaint_rates,
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, odd_dir, warehouse, monkeypatch, job
):
    inject_failure_after(monkeypatch, "merge", calls=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, odd_dir, warehouse.root)
    assert_matches_definition(
        job(spark, odd_dir, warehouse.root), job.__name__, odd_dir
    )


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (streams.stream_ingest_deeds, tables.DEED_FILINGS),
        (streams.stream_quarterly_demand, tables.SALES),
        (streams.stream_complaint_rates, tables.COMPLAINTS),
        (streams.stream_launch_price_alerts, tables.PROJECTS),
    ],
)
def test_stream_handles_source_appends_and_reloads_between_runs(
    spark, odd_dir, warehouse, tmp_path, job, streamed
):
    filename = f"{streamed.name}.parquet"
    source = Warehouse(spark, tmp_path / "source")
    shutil.copytree(odd_dir, source.root, ignore=shutil.ignore_patterns(filename))
    snapshot_dir = shutil.copytree(odd_dir, tmp_path / "so far")
    Path(source.path(streamed)).mkdir()
    rows = pq.read_table(f"{odd_dir}/{filename}")
    batch_size = len(rows) // 4 + 1
    for i in range(4):
        pq.write_table(
            rows.slice(i * batch_size, batch_size),
            f"{source.path(streamed)}/{i}.parquet",
        )
        pq.write_table(rows.slice(0, (i + 1) * batch_size), snapshot_dir / filename)
        assert_matches_definition(
            job(spark, source.root, warehouse.root), job.__name__, snapshot_dir
        )
    source.replace(streamed, checkpoint(source.read(streamed)))
    assert_matches_definition(
        job(spark, source.root, warehouse.root), job.__name__, odd_dir
    )


def test_source_reload_allows_inserts_but_rejects_deletes(
    spark, odd_dir, warehouse, tmp_path
):
    source = Warehouse(spark, tmp_path)
    sales_df = Warehouse(spark, odd_dir).read(tables.SALES)
    for snapshot_df in (sales_df.filter("locality = 'Hill'"), sales_df):
        source.load(tables.SALES, snapshot_df)
        # Fail each first attempt after the new rows are copied but before their files are recorded.
        failure = patch(
            "brickwatch.streaming.arrivals.small_table", side_effect=InterruptedError
        )
        with failure, pytest.raises(InterruptedError):
            streams.stream_quarterly_demand(spark, source.root, warehouse.root)
        demand_df = streams.stream_quarterly_demand(spark, source.root, warehouse.root)
    assert_matches_definition(demand_df, "stream_quarterly_demand", odd_dir)
    source.load(tables.SALES, sales_df.filter("locality = 'Hill'"))
    with pytest.raises(SourceChangedError):
        streams.stream_quarterly_demand(spark, source.root, warehouse.root)


def test_replayed_batch_does_not_duplicate_alerts(spark, odd_dir, warehouse):
    streams.stream_launch_price_alerts(spark, odd_dir, warehouse.root)
    commits_dir = Path(
        warehouse.folder("_streams", tables.LAUNCH_PRICE_ALERTS.name, "commits")
    )
    for filename in ("2", ".2.crc"):
        (commits_dir / filename).unlink()
    alerts_df = streams.stream_launch_price_alerts(spark, odd_dir, warehouse.root)
    assert (commits_dir / "2").exists()
    assert_matches_definition(alerts_df, "stream_launch_price_alerts", odd_dir)


def test_late_arriving_deed_with_lower_line_no_replaces_stored_deed(
    spark, warehouse, tmp_path
):
    schema = "line_no bigint, doc_no string, extent string, amount string"
    input_dir = str(tmp_path / "inbox")

    def ingest_batch(*rows):
        table(schema, *rows).write.parquet(input_dir, mode="append")
        stream_df = read_parquet_stream(spark, input_dir, schema)
        maintenance.maintain_sales(stream_df, warehouse).awaitTermination()
        return values(warehouse.read(tables.SALES), "transaction_id", "price_per_sqft")

    assert ingest_batch((5, "D1", "1", "500"), (6, "D2", "1", "600")) == [
        ("D1", 500),
        ("D2", 600),
    ]
    assert ingest_batch((3, "D1", "1", "900"), (1, "D2", "0", "900")) == [
        ("D1", 900),
        ("D2", 600),
    ]


def test_refresh_interrupted_between_mart_and_sales_writes_is_idempotent(
    spark, odd_dir, warehouse, monkeypatch
):
    inject_failure_after(monkeypatch, "merge")
    with pytest.raises(InterruptedError):
        deliveries.refresh_market_with_new_deeds(spark, odd_dir, warehouse.root)
    for _ in range(2):
        mart_df = deliveries.refresh_market_with_new_deeds(
            spark, odd_dir, warehouse.root
        )
        assert_matches_definition(mart_df, "refresh_market_with_new_deeds", odd_dir)
    ids = values(warehouse.read(tables.SALES), "transaction_id")
    assert len(ids) == len(set(ids))


def test_upsert_is_idempotent_and_timestamps_only_changed_projects(
    spark, odd_dir, warehouse
):
    merged_df = deliveries.upsert_project_filings(spark, odd_dir, warehouse.root)
    changes = dict(values(merged_df, "project_id", "change_type"))
    rows = values(warehouse.read(tables.PROJECTS))
    initial_load_time = min(row[-1] for row in rows)
    assert all(
        (row[-1] == initial_load_time) == (changes[row[0]] == "unchanged")
        for row in rows
    )
    deliveries.upsert_project_filings(spark, odd_dir, warehouse.root)
    assert values(warehouse.read(tables.PROJECTS)) == rows


def test_readers_use_materialized_marts_until_rebuild(spark, odd_dir, warehouse):
    root = shutil.copytree(odd_dir, warehouse.root)
    counts_df = marts.build_warehouse(spark, root, root, layer="marts")
    assert values(counts_df, "layer") == [("marts",)] * 4
    warehouse.replace(tables.SCORECARD, table("stale string", ("row",)))
    assert (tables.SCORECARD.name, 1) in values(
        data_checks.mart_row_counts(spark, root)
    )
    marts.mart_builder_scorecard(spark, root, root)
    for job in (data_checks.quality_report, market_reports.locality_drillthrough):
        assert_matches_definition(job(spark, root), job.__name__, odd_dir)
