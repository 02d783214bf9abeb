"""Tests for dashboard filters, groupings and persisted visual tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from brickwatch import tables
from brickwatch.plans import dashboard_pages, marts
from brickwatch.plans.definitions import load_definition
from brickwatch.runtime import run_concurrently
from brickwatch.sources.warehouse import Warehouse
from brickwatch.tables import Table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_sql,
    values,
)

CRITICAL_BUILDERS_SQL = (
    "SELECT builder_key FROM whole.mart_builder_scorecard WHERE risk_tier = 4"
)
OVERSUPPLIED_LOCALITIES_SQL = (
    "SELECT locality FROM whole.mart_supply_demand WHERE oversupply_flag"
)

# The predicate that each standard bookmark applies to each affected mart.
BOOKMARK_FILTERS = {
    "oversupplied_markets": {
        "mart_supply_demand": f"locality IN ({OVERSUPPLIED_LOCALITIES_SQL})"
    },
    "critical_builders": {
        "mart_builder_scorecard": "risk_tier = 4",
        "mart_price_fairness": f"builder_key IN ({CRITICAL_BUILDERS_SQL})",
        "mart_delay_features": f"lower(trim(builder_name, ' ')) IN ({CRITICAL_BUILDERS_SQL})",
    },
}


@pytest.fixture(scope="module")
def built_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("built"))
    marts.build_warehouse(spark, odd_dir, output_dir, layer="marts")
    return output_dir


def assert_matrix_matches_heatmap(visuals, data_dir):
    matrix = {
        row.locality: row for row in visuals.read(Table("inventory_matrix")).collect()
    }
    for cell in run_reference_sql("inventory_heatmap", data_dir):
        date = cell["report_quarter"]
        quarter = f"{date.year}_q{date.month // 3 + 1}" if date else "undated"
        assert matrix[cell["locality"]][quarter] == pytest.approx(
            cell["avg_inventory_months"]
        )


@pytest.mark.parametrize(
    ("page", "mart", "filtered", "grouped", "measure", "aggregate"),
    [
        (
            "overview",
            tables.SCORECARD,
            "risk_tier",
            "delay_quartile",
            "avg_delay_days",
            "avg(avg_delay_days)",
        ),
        (
            "builder",
            tables.SCORECARD,
            "risk_tier",
            "on_time_count",
            "avg_on_time_pct",
            "avg(on_time_pct)",
        ),
        (
            "market",
            tables.SUPPLY_DEMAND,
            "median_price_per_sqft",
            "total_transaction_value_inr",
            "total_demand",
            "sum(units_sold)",
        ),
        (
            "price",
            tables.PRICE_FAIRNESS,
            "premium_over_market_pct",
            "project_status",
            "avg_launch_price",
            "avg(launch_price_per_sqft)",
        ),
        (
            "delay",
            tables.DELAY_FEATURES,
            "feat_builder_risk_tier",
            "is_delayed",
            "avg_builder_experience",
            "avg(feat_builder_experience)",
        ),
    ],
)
def test_kpis_filter_and_group_by_any_column_on_persisted_and_derived_marts(
    spark, odd_dir, built_dir, page, mart, filtered, grouped, measure, aggregate
):
    relation = duckdb.from_arrow(Warehouse(spark, built_dir).read(mart).toArrow())
    expected = (
        relation.filter(f"{filtered} > 2")
        .aggregate(f"{grouped}, {aggregate}")
        .fetchall()
    )
    assert expected
    for data_dir in (odd_dir, built_dir):
        job = getattr(dashboard_pages, f"{page}_kpis")
        kpis_df = job(spark, data_dir, where=col(filtered) > 2, by=[grouped])
        assert_same_rows(values(kpis_df, grouped, measure), expected)


def test_overview_filter_applies_only_to_marts_with_its_columns(
    spark, odd_dir, built_dir
):
    def get_overview_kpis(predicate):
        return dashboard_pages.overview_kpis(
            spark, built_dir, where=predicate, by=[]
        ).first()

    unfiltered = get_overview_kpis(None)
    filtered = get_overview_kpis(col("locality") == "Hill")
    localities = [
        row["locality"] for row in run_reference_sql("mart_price_fairness", odd_dir)
    ]
    assert filtered.total_projects == localities.count("Hill") > 0
    scorecard = run_reference_sql("mart_builder_scorecard", odd_dir)
    builder_keys = {row["builder_key"] for row in scorecard} - {None}
    delays = [
        row["avg_delay_days"] for row in scorecard if row["avg_delay_days"] is not None
    ]
    mean_delay = float(sum(delays)) / len(delays)
    assert filtered.total_builders == unfiltered.total_builders == len(builder_keys) > 0
    assert (
        filtered.avg_delay_days
        == unfiltered.avg_delay_days
        == pytest.approx(mean_delay, rel=1e-12)
    )
    with pytest.raises(ValueError, match="No mart"):
        get_overview_kpis(col("colour") == "red")


def test_builder_filter_propagates_to_projects(spark, odd_dir, built_dir):
    scorecard = run_reference_sql("mart_builder_scorecard", odd_dir)
    keys = {row["builder_key"] for row in scorecard if row["risk_tier"] == 2} - {None}
    price_rows = run_reference_sql("mart_price_fairness", odd_dir)
    df = dashboard_pages.builder_drillthrough(
        spark, built_dir, where=col("risk_tier") == 2
    )
    expected = sorted(
        (row["project_id"],) for row in price_rows if row["builder_key"] in keys
    )
    assert (
        expected
        and values(df.filter("source_mart = 'price'"), "project_id") == expected
    )


def test_bookmark_filters_every_visual_and_measure(spark, built_dir, warehouse):
    actual = dashboard_pages.dashboard_bookmarks(
        spark, built_dir, warehouse.root
    ).collect()
    for bookmark, filters in BOOKMARK_FILTERS.items():
        conn, visuals = duckdb.connect(), warehouse.section(f"bookmarks/{bookmark}")
        conn.execute("CREATE SCHEMA whole")
        for name in (mart.name for mart in tables.MARTS):
            parquet_glob = f"{built_dir}/{name}.parquet/*/*.parquet"
            conn.execute(f"CREATE VIEW whole.{name} AS FROM '{parquet_glob}'")
            predicate = filters.get(name, "true")
            conn.execute(f"CREATE VIEW {name} AS FROM whole.{name} WHERE {predicate}")

        measures = conn.sql(load_definition("dashboard_refresh", alone=True)).fetchall()
        assert_same_rows(
            [row[1:] for row in actual if row.bookmark == bookmark], measures
        )
        names = {path.stem for path in Path(visuals.root).iterdir()} - {
            "inventory_matrix"
        }
        outputs = run_concurrently(
            spark, {n: visuals.read(Table(n)).toArrow for n in names}
        )
        assert len(outputs) == 12
        for mart in outputs.pop("mart_row_counts").to_pylist():
            assert mart["row_count"] == len(conn.table(mart["table_name"]).fetchall())
        for name, output in outputs.items():
            expected = conn.sql(load_definition(name, alone=True)).select(
                *output.column_names
            )
            assert_same_rows(
                [row.values() for row in output.to_pylist()], expected.fetchall()
            )


def test_publish_dashboard_combines_locality_and_builder_filters(
    spark, built_dir, warehouse
):
    measures_df = dashboard_pages.publish_dashboard(
        spark, built_dir, warehouse.root, localities=["Unsold"], where=lit(False)
    )
    measures = dict(values(measures_df, "measure_name", "measure_value"))
    assert {name for name, value in measures.items() if value} == {"total_supply"}


def test_measures_support_filtering_and_grouping(spark, odd_dir):
    kpis_df = dashboard_pages.market_kpis(
        spark, odd_dir, where=col("locality") == "Hill", by=["locality"]
    )
    hill_rows = [
        row
        for row in run_reference_sql("mart_supply_demand", odd_dir)
        if row["locality"] == "Hill"
    ]
    units_sold = sum(row["units_sold"] for row in hill_rows)
    assert values(kpis_df, "locality", "total_demand") == [("Hill", units_sold)]


def test_empty_selection_returns_null_averages_and_zero_for_other_measures(
    spark, odd_dir
):
    kpis_df = dashboard_pages.market_kpis(spark, odd_dir, where=lit(False), by=[])
    assert values(kpis_df) == [(None, None, 0, 0, 0, 0.0)]


def test_trends_filter_by_locality(spark, odd_dir):
    trend_df = dashboard_pages.absorption_trend(
        spark, odd_dir, localities=["Hill", "Nowhere"]
    )
    assert set(values(trend_df, "locality")) == {("Hill",)}
    unsold_df = dashboard_pages.supply_vs_demand_trend(
        spark, odd_dir, localities=["Unsold"]
    )
    assert set(values(unsold_df, "selection", "units_sold")) == {("all", 0)}


def test_refresh_writes_data_for_every_visual(spark, odd_dir, warehouse):
    dashboard_pages.dashboard_refresh(spark, odd_dir, warehouse.root)
    visuals = warehouse.section("dashboard")
    names = {path.stem for path in Path(visuals.root).iterdir()}
    assert len(names) == 13
    for name in names - {"inventory_matrix"}:
        assert_matches_definition(visuals.read(Table(name)), name, odd_dir)
    assert_matrix_matches_heatmap(visuals, odd_dir)


def test_heatmap_job_writes_inventory_matrix(spark, odd_dir, built_dir, warehouse):
    dashboard_pages.inventory_heatmap(spark, built_dir, warehouse.root)
    assert_matrix_matches_heatmap(warehouse.section("dashboard"), odd_dir)


def test_empty_marts_are_logged(spark, empty_dir, caplog):
    dashboard_pages.dashboard_refresh(spark, empty_dir)
    assert caplog.text.count("has no rows") == 4
