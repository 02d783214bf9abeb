"""Test mart registration in the SQL catalog, report sort order and full refresh output."""

import re
import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brickwatch import tables
from brickwatch.__main__ import main
from brickwatch.plans import marts, reports
from brickwatch.plans.register import Register
from brickwatch.tables import Table
from tests.support import assert_matches_definition, run_reference_sql, values


def test_catalog_exposes_staging_and_marts_and_reflects_table_updates(
    spark, odd_dir, warehouse
):
    root = shutil.copytree(odd_dir, warehouse.root)
    catalog = values(marts.publish_marts_catalog(spark, root, root))
    views = Register(spark, root).staging()
    expected = []
    for name, df in (views | {m.name: warehouse.read(m) for m in tables.MARTS}).items():
        assert_matches_definition(
            spark.sql(f"SELECT * FROM marts.{name}"), name, odd_dir
        )
        rows, table_type = run_reference_sql(name, odd_dir), (
            "view" if name in views else "table"
        )
        expected += [
            (
                name,
                table_type,
                column,
                pos,
                dtype,
                len(rows),
                sum(r[column] is None for r in rows),
            )
            for pos, (column, dtype) in enumerate(df.dtypes, start=1)
        ]
    assert catalog == sorted(expected)

    def get_localities(name):
        return values(spark.sql(f"SELECT DISTINCT locality FROM marts.{name}"))

    warehouse.load(
        tables.SALES, Register(spark, odd_dir).sales.filter("locality = 'Hill'")
    )
    assert (
        get_localities("stg_transactions")
        == [("Hill",)]
        != get_localities("mart_price_fairness")
    )
    marts.mart_price_fairness(spark, root, root)
    assert get_localities("mart_price_fairness") == [("Hill",)]


def test_report_rows_are_numbered_in_sort_order(spark, odd_dir):
    sort_orders = {
        "report_builder_leaderboard": "overall_rank, builder_name, district",
        "report_supply_demand": "locality, report_quarter, district",
        "report_price_fairness": "launch_quarter DESC, locality, project_id",
        "report_delay_features": "registration_date DESC, project_id",
    }
    columns = ("overall_rank", "project_id", "builder_name", "locality", "district")
    expected = []
    for name, order_by in sort_orders.items():
        relation = duckdb.from_arrow(
            pa.Table.from_pylist(run_reference_sql(name, odd_dir))
        ).order(order_by)
        for row_no, row in enumerate(relation.to_arrow_table().to_pylist(), start=1):
            date = row.get("report_quarter") or row.get("launch_quarter")
            expected.append(
                (
                    name,
                    row_no,
                    *map(row.get, columns),
                    date or row.get("registration_date"),
                )
            )
    assert values(reports.publish_reports(spark, odd_dir)) == sorted(expected)


def test_publishes_single_report_in_full_with_row_numbers(spark, odd_dir, warehouse):
    name = "report_price_fairness"
    index_df = reports.publish_reports(spark, odd_dir, warehouse.root, report=name)
    reports_section = warehouse.section("reports")
    assert [path.stem for path in Path(reports_section.root).iterdir()] == [name]
    report_df = reports_section.read(Table(name))
    assert_matches_definition(report_df.drop("row_no"), name, odd_dir)
    assert values(report_df, "row_no", "project_id") == values(
        index_df, "row_no", "project_id"
    )
    with pytest.raises(ValueError, match="Unknown report"):
        reports.publish_reports(spark, odd_dir, report="weather")


def test_cli_prints_report_in_sort_order(spark, odd_dir, capsys):
    main(["report_builder_leaderboard", odd_dir])
    ranks = [
        int(rank) for rank in re.findall(r"(?m)^\| *(\d+)\|", capsys.readouterr().out)
    ]
    assert ranks[0] == 1 and ranks == sorted(ranks)


def test_full_refresh_writes_quality_report_for_rebuilt_tables(
    spark, odd_dir, warehouse, tmp_path
):
    marts.full_refresh(spark, odd_dir, warehouse.root)
    for source in (tables.PROJECTS, tables.COMPLAINTS, tables.SALES):
        pq.write_table(
            warehouse.read(source).toArrow(), tmp_path / f"{source.name}.parquet"
        )
    report_df = warehouse.read(tables.QUALITY_REPORT)
    assert report_df.count() == 30
    assert_matches_definition(report_df, "quality_report", tmp_path)
