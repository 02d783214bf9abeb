"""Row-level audits of how line-numbered filings are cleaned, used to correct source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from brickwatch.functions.dates import parse_date
from brickwatch.functions.text import strip
from brickwatch.operators import cleaning
from brickwatch.operators.relational import first_per_key, lookup
from brickwatch.runtime import checkpoint
from brickwatch.sources import layouts
from brickwatch.sources.layouts import Layout


def audit_dates(filings: DataFrame, layout: Layout) -> DataFrame:
    """Classify each date field on each line as ``parsed``, ``missing`` or ``unreadable``."""
    date_cols = list(cleaning.DATE_COLUMNS[layout.dataset])
    lines = cleaning.conform_to_layout(filings, layout).select("line_no", *date_cols)
    if layout.resends_lines:
        lines = lines.distinct()
    outcome = (
        when(col("parsed_date").isNotNull(), "parsed")
        .when(col("text").isNull(), "missing")
        .otherwise("unreadable")
    )
    return (
        lines.unpivot("line_no", date_cols, "field_name", "text")
        .withColumn("parsed_date", parse_date(col("text")))
        .select(
            lit(layout.dataset).alias("dataset"),
            "line_no",
            "field_name",
            "parsed_date",
            outcome.alias("outcome"),
        )
    )


def audit_amounts(deed_filings: DataFrame) -> DataFrame:
    """Return each deed line's parsed area, total and unit price, with an ``is_valid`` flag."""
    return (
        cleaning.conform_to_layout(deed_filings, layouts.DEEDS)
        .select("line_no", *cleaning.AMOUNT_PRECISIONS)
        .distinct()
        .transform(cleaning.parse_amounts)
        .transform(cleaning.derive_unit_price)
        .withColumn("is_valid", cleaning.sale_rejection_reason().isNull())
    )


def audit_text(project_filings: DataFrame) -> DataFrame:
    """Return the normalized names and status for each project line."""
    return (
        cleaning.conform_to_layout(project_filings, layouts.PROJECTS)
        .select("line_no", *cleaning.PROJECT_NAME_COLUMNS, "project_status")
        .transform(cleaning.normalize_names, cleaning.PROJECT_NAME_COLUMNS)
        .transform(cleaning.normalize_status)
    )


def get_rejected_records(filings: DataFrame, layout: Layout) -> DataFrame:
    """Return every input row that cleaning drops, with its original columns.

    Adds ``record_id``, ``reason`` and, for ``repeated_id`` rejections, ``kept_line_no``. If a
    retained line has exact duplicates, one copy is kept and the rest are rejected.
    """
    lines = cleaning.flag_invalid_records(
        filings.withColumn("original", struct("*")), layout
    )
    # Exact duplicates differ only by the nondeterministic row ID. Checkpoint so that both sides of
    # the join below see the same IDs.
    lines = checkpoint(
        lines.select(
            "original",
            "line_no",
            strip(col(layout.key)).alias("record_id"),
            "defect",
            monotonically_increasing_id().alias("row_id"),
        )
    )
    is_valid = col("defect").isNull()
    candidates = lines.filter(is_valid).select(
        "record_id",
        col("line_no").alias("kept_line_no"),
        col("row_id").alias("kept_row_id"),
    )
    deduped_df = first_per_key(candidates, "record_id", ["kept_line_no", "kept_row_id"])
    return (
        lookup(lines, deduped_df, ["record_id"])
        .filter(~col("row_id").eqNullSafe(col("kept_row_id")))
        .select(
            "original.*",
            "record_id",
            coalesce("defect", lit("repeated_id")).alias("reason"),
            when(is_valid, col("kept_line_no")).alias("kept_line_no"),
        )
    )
