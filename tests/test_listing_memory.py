"""Tests that Python memory usage stays bounded as pages per task grow. The pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from brickwatch.functions import html_tables
from brickwatch.plans import documents
from tests.support import values, write_table

PAGES = 120
FILLER = f"<!-- {'x' * 100_000} -->"


@pytest.fixture(scope="module")
def long_crawl(tmp_path_factory):
    """Write a 12 MB crawl with one project per page and return its directory."""
    data_dir = tmp_path_factory.mktemp("crawl")
    pages = [
        {
            "page_no": page_no,
            "html": f"{FILLER}<table><tr><th>Reg No<tr><td>P{page_no:03}",
        }
        for page_no in range(1, PAGES + 1)
    ]
    write_table(data_dir, "listing_pages", pages)
    return str(data_dir)


@pytest.fixture
def tight_session(spark, monkeypatch):
    """Return a new session where one task parses all pages and fails on any batch over 5 MB."""
    read_tables = html_tables._read_first_tables

    def read_tables_with_size_limit(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 5 * 2**20:
            raise MemoryError(f"Got {pages.nbytes} bytes of pages at once")
        return read_tables(pages)

    monkeypatch.setattr(html_tables, "_read_first_tables", read_tables_with_size_limit)
    monkeypatch.setattr(documents, "use_all_cores", lambda scan, key: scan.coalesce(1))
    return spark.newSession()


def test_batch_is_not_fully_materialized_as_python_objects():
    pages = pa.array([None, "", *["<table>" + "<tr><td>one<td>two" * 50] * 500])
    tracemalloc.start()
    try:
        tables = html_tables._read_first_tables(pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert tables.to_pylist() == [None, [], *[[["one", "two"]] * 50] * 500]
    assert peak_bytes < pages.nbytes


def test_session_arrow_batch_limit_is_preserved(spark, long_crawl):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1000000")
    documents.listing_table_cells(session, long_crawl)
    assert session.conf.get(config_key) == "1000000"


def test_large_crawl_is_summarized_in_bounded_batches(tight_session, long_crawl):
    summary_df = documents.listing_crawl_summary(tight_session, long_crawl)
    assert values(summary_df, "pages_used", "record_count", "pages_missed") == [
        (PAGES, PAGES, 0)
    ]


def test_large_crawl_is_ingested_in_bounded_batches(tight_session, long_crawl):
    projects_df = documents.ingest_project_listings(tight_session, long_crawl)
    assert values(projects_df, "project_id") == [
        (f"P{i + 1:03}",) for i in range(PAGES)
    ]


def test_cells_are_extracted_in_bounded_batches(tight_session, long_crawl):
    cells_df = documents.listing_table_cells(tight_session, long_crawl)
    assert values(cells_df, "cell_text") == [(f"P{i + 1:03}",) for i in range(PAGES)]
