"""Test corpus queries against their reference SQL on the sample corpus."""

import duckdb

from brickwatch.llm import definitions, queries
from tests.support import assert_same_rows


def assert_matches_sql(result, sql, data_dir):
    """Assert that ``result`` matches the DuckDB output of ``sql`` and return the collected rows."""
    rows = result.collect()
    with duckdb.connect(config={"threads": 4}) as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    return rows


def test_benchmark_overlap(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    rows = assert_matches_sql(result, definitions.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert {row.contaminated for row in rows} == {True, False}


def test_deduplicated_lines(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    rows = assert_matches_sql(result, definitions.DEDUPLICATED_LINES_SQL, sample_dir)
    assert any(row.exact_lines for row in rows) and any(row.near_lines for row in rows)
