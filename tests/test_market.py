"""Test supply and demand metrics against hand-calculated values."""

import datetime as dt
from decimal import Decimal

import pytest

from brickwatch.operators import market
from brickwatch.operators.staging import stg_projects, stg_transactions
from brickwatch.plans.register import Register
from tests.support import physical_plan, projects, sales, table, values

pytestmark = pytest.mark.usefixtures("spark")


def build_market_mart(projects_df, sales_df, **options):
    return market.supply_demand(
        stg_projects(projects_df), stg_transactions(sales_df), **options
    )


def test_locality_in_two_districts_reports_demand_in_both():
    projects_df = projects({"district": "North"}, {"district": None})
    sales_df = sales(*[{}] * 5)
    assert values(
        build_market_mart(projects_df, sales_df), "district", "units_sold"
    ) == [("Metro", 5), ("North", 5)]
    dense_df = market.dense_supply_demand(
        stg_projects(projects_df), stg_transactions(sales_df)
    )
    assert values(dense_df, "units_approved", "units_sold", "months_of_inventory") == [
        (200, 5, 480)
    ]


def test_rolling_sums_skip_missing_quarters_unless_calendar_is_dense():
    sales_df = sales({}, *[{"registration_date": "2023-03-31"}] * 2)
    columns = ("report_quarter", "rolling_4q_demand", "qoq_demand_growth_pct")
    assert values(build_market_mart(projects(), sales_df), *columns)[-1] == (
        dt.date(2023, 1, 1),
        3,
        100,
    )
    dense_df = market.dense_supply_demand(
        stg_projects(projects()), stg_transactions(sales_df)
    )
    assert [row[1] for row in values(dense_df, *columns)] == [1] * 4 + [0] * 8 + [2]


def test_inventory_metrics_oversupply_flag_and_market_health():
    rolling_df = table(
        "rolling_4q_supply bigint, rolling_4q_demand bigint",
        (0, 5),
        (50, 0),
        (90, 20),
        (91, 20),
    )
    assert values(market.market_health(market.absorption_inventory(rolling_df))) == [
        (0, 5, None, 0, False, "Undersupplied"),
        (50, 0, 0, None, False, "Oversupplied"),
        (90, 20, Decimal("22.2"), 18, False, "Watch"),
        (91, 20, 22, Decimal("18.2"), True, "Oversupplied"),
    ]


def test_true_months_reports_inventory_in_months():
    mart_df = build_market_mart(
        projects({}), sales({}), true_months=True, with_prices=False
    )
    assert values(mart_df, "months_of_inventory") == [(1_200,)]


def test_snapshot_treats_null_quarter_as_latest():
    mart_df = build_market_mart(
        projects(), sales({}, {"registration_date": None}), with_prices=False
    )
    assert values(market.latest_market_snapshot(mart_df), "report_quarter") == [(None,)]


def test_transaction_id_falls_back_to_registration_doc_no():
    sales_df = sales({}).withColumnRenamed("transaction_id", "registration_doc_no")
    assert values(stg_transactions(sales_df), "transaction_id") == [("1",)]


def test_sales_counts_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    sales_df = Register(spark, sample_dir).stg_transactions
    plan = physical_plan(market.count_quarterly_sales(sales_df))
    assert "GreaterThanOrEqual(price_per_sqft,500.00)" in plan
    assert (
        "struct<locality:string,registration_date:date,price_per_sqft:decimal(10,2)>"
        in plan
    )
