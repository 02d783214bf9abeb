"""Jobs that parse and ingest crawled listing pages and downloaded CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brickwatch import tables
from brickwatch.plans.ingestion import load_records
from brickwatch.runtime import run_concurrently, use_all_cores
from brickwatch.sources import csv_files, downloads, layouts, listings
from brickwatch.sources.layouts import Layout
from brickwatch.sources.warehouse import Warehouse


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(
        Warehouse(spark, data_dir).read(tables.LISTING_PAGES), "page_id"
    )


def listing_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data cells from the first HTML table of each stored listing page."""
    return listings.extract_html_tables(_read_listing_pages(spark, data_dir))


def listing_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where each crawl stopped and which pages were used, ignored or missing."""
    return listings.summarize_crawls(_read_listing_pages(spark, data_dir))


def _ingest_listing(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    layout: Layout,
    max_pages: int | None,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    pages_df = _read_listing_pages(spark, data_dir)
    records_df = listings.assemble_listing(pages_df, layout, max_pages)
    mapped_df = records_df.drop("other_cells")
    snapshot_path = warehouse.folder("snapshots", layout.landing_name)
    writes = {
        "snapshot": partial(csv_files.write_csv, records_df, snapshot_path),
        "table": partial(
            load_records, mapped_df, layout, listings.LISTING_ORDER, warehouse
        ),
    }
    run_concurrently(spark, writes)
    return warehouse.read(layout.table, also="page_id bigint").select(
        *layout.aliases, "page_id"
    )


def ingest_project_listings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    max_pages: int | None = None
) -> DataFrame:
    """Snapshot crawled project records as CSV, clean them and overwrite the projects table."""
    return _ingest_listing(spark, data_dir, target, layouts.PROJECTS, max_pages)


def ingest_complaint_listings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    max_pages: int | None = None
) -> DataFrame:
    """Snapshot crawled complaint records as CSV, clean them and overwrite the complaints table."""
    return _ingest_listing(spark, data_dir, target, layouts.COMPLAINTS, max_pages)


def download_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each downloaded file to sales columns."""
    return downloads.map_headers(Warehouse(spark, data_dir).read(tables.DEED_DOWNLOADS))


def download_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivery folders that have no usable file or whose file is missing an ID column."""
    return downloads.find_delivery_problems(
        Warehouse(spark, data_dir).read(tables.DEED_DOWNLOADS)
    )


def ingest_deed_downloads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the sales table with deeds from the preferred file in each delivery folder.

    Folders that cannot be ingested are recorded in the ``download_problems`` table.
    """
    warehouse = Warehouse(spark, target)
    files_df = Warehouse(spark, data_dir).read(tables.DEED_DOWNLOADS)
    raw_df = downloads.extract_download_records(
        downloads.select_preferred_files(use_all_cores(files_df, "file_id"))
    )
    problems_df = downloads.find_delivery_problems(files_df)
    writes = {
        "problems": partial(warehouse.replace, tables.DOWNLOAD_PROBLEMS, problems_df),
        "sales": partial(
            load_records, raw_df, layouts.DEEDS, downloads.DOWNLOAD_ORDER, warehouse
        ),
    }
    run_concurrently(spark, writes)
    return warehouse.read(tables.SALES, also="file_id bigint").drop(tables.LOADED_AT)
