"""Extract records from stored HTML pages of the register's web listing.

A *crawl* is one pass over a listing. It stops at the first page without records; a failed fetch
(null ``html``) is skipped and does not stop the crawl.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    to_json,
    transform,
    try_element_at,
    when,
)

from brickwatch.functions.headers import find_header_position, normalize_header_value
from brickwatch.functions.html_tables import extract_first_table
from brickwatch.operators.relational import lookup
from brickwatch.runtime import checkpoint
from brickwatch.sources import layouts
from brickwatch.sources.layouts import Layout

# Sort columns that put records in listing order.
LISTING_ORDER = ("crawl_id", "page_no", "row_no", "page_id")

_PAGE_COLUMNS = ("page_id", "crawl_id", "listing", "page_no")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset; the default sends a Python worker 10,000 pages at once."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def parse_pages(
    pages_df: DataFrame,
    *,
    header: bool | None = None,
    listings: Sequence[Layout] = (layouts.PROJECTS, layouts.COMPLAINTS),
) -> DataFrame:
    """Return one row per page, with the ``column_names`` and ``records`` of its first table.

    Limits the session's Arrow batches to 4 MB, unless a limit is already configured.

    Args:
        header: Whether a table's first row is a header. By default, it is treated as one if it
            contains an ASCII letter.
        listings: The known listing layouts. A table without a header is assumed to have a serial
            number followed by its layout's target columns.
    """
    _limit_arrow_batch_size(pages_df.sparkSession)
    rows = col("rows")
    first_row = get(rows, 0)
    has_letter = exists(first_row, lambda cell: cell.rlike("[A-Za-z]"))
    has_header = has_letter if header is None else lit(header)
    names = when(has_header, transform(first_row, normalize_header_value))
    for layout in listings:
        names = names.when(
            col("listing") == layout.dataset, lit(["sl_no", *layout.aliases])
        )
    return pages_df.withColumn("rows", extract_first_table(col("html"))).select(
        *_PAGE_COLUMNS,
        names.otherwise(array()).alias("column_names"),
        when(has_header, F.slice(rows, 2, array_size(rows)))
        .otherwise(rows)
        .alias("records"),
    )


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with its ``row_no`` and ``cells`` array."""
    other_columns = [name for name in parsed_df.columns if name != "records"]
    # posexplode_outer prevents Catalyst from adding a filter that would parse each page again.
    records_df = parsed_df.select(
        *other_columns, posexplode_outer("records").alias("row_no", "cells")
    )
    return records_df.filter(col("row_no").isNotNull()).withColumn(
        "row_no", col("row_no") + 1
    )


def extract_html_tables(
    pages_df: DataFrame, *, header: bool | None = None
) -> DataFrame:
    """Return one row per data cell in each page's first table.

    Short records are padded with nulls, and extra cells are named by their position.
    """
    cells_df = _explode_records(parse_pages(pages_df, header=header)).select(
        "page_id", "row_no", posexplode(arrays_zip("column_names", "cells"))
    )
    col_no = col("pos") + 1
    fallback_name = concat(lit("col_"), col_no.cast("string"))
    return cells_df.select(
        "page_id",
        "row_no",
        col_no.alias("col_no"),
        coalesce("col.column_names", fallback_name).alias("column_name"),
        col("col.cells").alias("cell_text"),
    )


def _with_stop_page(pages_df: DataFrame) -> DataFrame:
    """Add ``stop_page_no`` and ``before_stop``. Requires a ``record_count`` column."""
    stop_pages_df = (
        pages_df.filter(col("record_count") == 0)
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("stop_page_no"))
    )
    before_stop = coalesce(col("page_no") < col("stop_page_no"), lit(True))
    return lookup(pages_df, stop_pages_df, ["crawl_id"]).withColumn(
        "before_stop", before_stop
    )


def summarize_crawls(pages_df: DataFrame) -> DataFrame:
    """Return each crawl's stop page, record count and counts of used, ignored and missed pages."""
    record_counts_df = parse_pages(pages_df).select(
        "crawl_id", "page_no", array_size("records").alias("record_count")
    )
    page_no = col("page_no")
    stop_page = col("stop_page_no")
    record_count = col("record_count")
    is_used = col("before_stop") & (record_count > 0)
    was_fetched = col("before_stop") & record_count.isNotNull() & (page_no >= 1)
    pages_expected = greatest(coalesce(stop_page - 1, F.max(page_no)), lit(0))
    return (
        _with_stop_page(checkpoint(record_counts_df))
        .groupBy("crawl_id", "stop_page_no")
        .agg(
            count_if(is_used).alias("pages_used"),
            F.sum(when(is_used, record_count).otherwise(0)).alias("record_count"),
            count_if((page_no > stop_page) & (record_count > 0)).alias("pages_ignored"),
            (pages_expected - count_distinct(when(was_fetched, page_no))).alias(
                "pages_missed"
            ),
        )
    )


def assemble_listing(
    pages_df: DataFrame, layout: Layout, max_pages: int | None = None
) -> DataFrame:
    """Combine one listing's raw records from the pages before each crawl's stop page.

    Headers are mapped to the layout's target columns per page. Unmapped cells are preserved as
    JSON in ``other_cells``.

    Args:
        max_pages: The highest page number to read from each crawl; unlimited by default.
    """
    matches_listing = col("listing") == layout.dataset
    if max_pages is not None:
        pages_df = pages_df.filter(col("page_no") <= max_pages)
    # Parse pages of other listings only if one could be the stop page for a crawl of this listing.
    crawls_df = pages_df.groupBy("crawl_id").agg(
        (F.min(matches_listing) != F.max(matches_listing)).alias("is_mixed")
    )
    if crawls_df.filter(col("is_mixed")).isEmpty():
        pages_df = pages_df.filter(matches_listing)
    parsed_df = checkpoint(parse_pages(pages_df, listings=[layout]))
    parsed_df = parsed_df.withColumn("record_count", array_size("records"))

    names = col("column_names")
    positions = col("positions")
    target_positions = [
        find_header_position(names, layout.headers_for(t)) for t in layout.aliases
    ]
    used_pages_df = (
        _with_stop_page(parsed_df)
        .filter(matches_listing & col("before_stop"))
        .withColumn("positions", array(*target_positions))
    )
    other_cells = F.filter(
        arrays_zip(names.alias("name"), col("cells").alias("text")),
        lambda _, index: array_position(positions, index + 1) == 0,
    )
    return _explode_records(used_pages_df).select(
        *LISTING_ORDER,
        *(
            try_element_at("cells", positions[index]).alias(target)
            for index, target in enumerate(layout.aliases)
        ),
        to_json(other_cells).alias("other_cells"),
    )
