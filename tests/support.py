"""Helpers for building small test tables and comparing results."""

import itertools
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from brickwatch.plans.definitions import load_definition
from brickwatch.runtime import small_table

_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")

# Table schemas as column name -> (Arrow type, default value). Tests can override the defaults.
COLUMNS = {
    "registered_projects": {
        "project_id": (_TEXT, None),
        "project_name": (_TEXT, "Lake View"),
        "builder_name": (_TEXT, "Acme"),
        "district": (_TEXT, "North"),
        "locality": (_TEXT, "Hill"),
        "project_type": (_TEXT, "residential"),
        "approved_units": (pa.int32(), 100),
        "registration_date": (_DAY, "2020-01-15"),
        "expected_completion_date": (_DAY, "2022-01-01"),
        "actual_completion_date": (_DAY, None),
        "project_status": (_TEXT, "ongoing"),
        "launch_price_psf": (pa.decimal128(10, 2), None),
        "_loaded_at": (_MOMENT, "2026-01-01"),
    },
    "builder_complaints": {
        "complaint_id": (_TEXT, None),
        "builder_name": (_TEXT, "Acme"),
        "project_name": (_TEXT, "Lake View"),
        "complaint_category": (_TEXT, "Late handover"),
        "complaint_date": (_DAY, "2022-06-01"),
        "resolution_status": (_TEXT, "pending"),
        "days_to_resolution": (pa.int32(), None),
        "_loaded_at": (_MOMENT, "2026-01-01"),
    },
    "property_registrations": {
        "transaction_id": (_TEXT, None),
        "locality": (_TEXT, "Hill"),
        "district": (_TEXT, "North"),
        "registration_date": (_DAY, "2020-01-15"),
        "area_sqft": (pa.decimal128(12, 2), 1_000),
        "total_price_inr": (pa.decimal128(16, 2), 1_000_000),
        "price_per_sqft": (pa.decimal128(10, 2), 1_000),
        "property_type": (_TEXT, "Flat"),
        "_loaded_at": (_MOMENT, "2026-01-01"),
    },
    "listing_pages": {
        "page_id": (pa.int64(), None),
        "crawl_id": (pa.int64(), 1),
        "listing": (_TEXT, "projects"),
        "page_no": (pa.int32(), 1),
        "url": (_TEXT, "https://register.example/"),
        "fetched_at": (_MOMENT, "2026-01-01"),
        "html": (_TEXT, None),
    },
    "deed_downloads": {
        "file_id": (pa.int64(), None),
        "folder_id": (pa.int64(), 1),
        "file_name": (_TEXT, "transactions.csv"),
        "received_at": (_MOMENT, "2026-01-01"),
        "content": (_TEXT, ""),
    },
}


def arrow_table(name, rows):
    """Build the Arrow table ``name`` from dicts of column overrides, with sequential keys."""
    key = next(iter(COLUMNS[name]))
    rows = [{key: row_id, **row} for row_id, row in enumerate(rows, start=1)]
    assert set(itertools.chain(*rows)) <= set(COLUMNS[name])

    def build_column(field, dtype, default):
        values = (row.get(field, default) for row in rows)
        return pa.array([None if v is None else str(v) for v in values], _TEXT).cast(
            dtype
        )

    return pa.table(
        {field: build_column(field, *spec) for field, spec in COLUMNS[name].items()}
    )


def write_table(data_dir, name, rows):
    pq.write_table(arrow_table(name, rows), Path(data_dir, f"{name}.parquet"))


def make_df(name, rows):
    return SparkSession.active().createDataFrame(arrow_table(name, rows))


def projects(*rows):
    return make_df("registered_projects", rows)


def complaints(*rows):
    return make_df("builder_complaints", rows)


def sales(*rows):
    return make_df("property_registrations", rows)


def table(schema, *rows):
    return small_table(SparkSession.active(), rows, schema)


def apply_column_function(function, texts):
    """Apply a column function to each string and return a dict mapping input to result."""
    input_df = table("text string", *((text,) for text in texts)).repartition(1)
    return dict(input_df.select("text", function(col("text"))).collect())


def sort_rows(rows):
    """Sort tuples by non-float values, then by float values, with nulls last."""

    def sort_key(row):
        exact = [(1, "") if v is None or isinstance(v, float) else (0, v) for v in row]
        return exact, [v if isinstance(v, float) else math.inf for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def values(df, *columns):
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows are equal in any order, allowing a rounding tolerance for floats only."""

    def is_same(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_reference_sql(name, data_dir):
    """Run the SQL definition ``name`` in DuckDB over ``data_dir`` and return rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_definition(name)).to_arrow_table().to_pylist()


def assert_matches_definition(df, name, data_dir):
    expected = run_reference_sql(name, data_dir)
    assert all(set(row) == set(df.columns) for row in expected[:1]), df.columns
    columns = df.columns
    assert_same_rows(
        df.collect(), ([row[column] for column in columns] for row in expected)
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
