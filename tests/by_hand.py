"""Compute the expected ingestion output for extracted records without Spark."""

from tests import odd_register
from tests.support import run_reference_sql, sort_rows


def resolve_record(headers, fields, layout):
    """Map a record's fields to target columns using its normalized ``headers``."""
    record = {}
    for column in layout.aliases:
        indices = [
            headers.index(header)
            for header in layout.headers_for(column)
            if header in headers
        ]
        record[column] = (
            fields[indices[0]] if indices and indices[0] < len(fields) else None
        )
    return record


def clean_with_reference_sql(records, layout, columns, data_dir):
    """Write ``(origin, record)`` pairs as filings in order and clean them with the reference SQL.

    Each output row contains ``columns`` followed by the origin of its source record.
    """
    [headers] = [
        [id_header, *other_headers]
        for (table_name, id_header), other_headers in odd_register.FILINGS.items()
        if table_name == layout.filings.name
    ]
    header_to_column = {
        header: column
        for column, header in resolve_record(headers, headers, layout).items()
    }
    filing_rows = [
        (line_no, *(record.get(header_to_column.get(header)) for header in headers))
        for line_no, (_, record) in enumerate(records)
    ]
    odd_register.write(data_dir, size=0)
    odd_register.write_filings(data_dir, layout.filings.name, headers, filing_rows)
    origin_by_id = {
        row["record_id"]: records[row["line_no"]][0]
        for row in run_reference_sql("filing_verdicts", data_dir)
        if row["reason"] is None
    }
    return sort_rows(
        (*(row[column] for column in columns), origin_by_id[row[layout.key]])
        for row in run_reference_sql(f"ingest_{layout.dataset}", data_dir)
    )
