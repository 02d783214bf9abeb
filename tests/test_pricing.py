"""Test price fairness metrics against hand-calculated values."""

import datetime as dt
from decimal import Decimal

import pytest

from brickwatch.operators import pricing
from brickwatch.operators.staging import stg_projects, stg_transactions
from tests.support import projects, sales, table, values

pytestmark = pytest.mark.usefixtures("spark")

Q2_START = dt.date(2020, 4, 1)


def sales_with_q2_price_jump():
    return sales(*[{}] * 9, {"registration_date": Q2_START, "price_per_sqft": 2_000})


def test_price_fairness_compares_quarter_with_mean_of_trailing_medians():
    projects_df = projects(
        {"registration_date": Q2_START}, {"registration_date": "2020-07-01"}
    )
    sales_df = stg_transactions(sales_with_q2_price_jump())
    [row] = values(pricing.price_fairness(stg_projects(projects_df), sales_df))
    assert row[-5:] == (2_000, 1_500, 10, Decimal("33.3"), True)


def test_benchmark_requires_ten_sales_in_four_calendar_quarter_window():
    benchmarks_df = pricing.trailing_price_benchmark(
        sales_with_q2_price_jump(), as_of=dt.date(2025, 1, 1)
    )
    assert values(benchmarks_df) == [
        ("Hill", dt.date(2020, month, 1), 1_000, 1_100, 1_000, 1_100, 10)
        for month in (4, 7, 10)
    ]


def test_benchmark_has_one_quarter_when_all_sales_are_after_as_of_date():
    benchmarks_df = pricing.trailing_price_benchmark(
        sales(*[{}] * 10), as_of=dt.date(2010, 1, 1)
    )
    assert values(benchmarks_df, "benchmark_quarter") == [(dt.date(2020, 1, 1),)]


@pytest.mark.parametrize(
    ("sold_on", "quarters"),
    [
        ("2019-12-31", ["2019-10-01", "2020-01-01", "2020-04-01"]),
        ("2021-02-01", ["2021-01-01"]),
    ],
)
def test_quarter_spine_starts_at_earliest_sale_regardless_of_price(sold_on, quarters):
    df = sales(
        {"registration_date": sold_on, "price_per_sqft": 1}, {"registration_date": None}
    )
    assert [
        str(quarter) for (quarter,) in values(pricing.quarter_spine(df, Q2_START))
    ] == quarters


def test_price_classification_boundaries():
    expected = {
        (1_201, 1_000): "overpriced",
        (1_200, 1_000): "premium",
        (1_100, 1_000): "fair_value",
        (900, 1_000): "fair_value",
        (899, 1_000): "below_market",
        (899, None): "below_market",
        (None, 1_000): "benchmark_only",
    }
    launches_df = table("launch_price_psf int, market_median_psf int", *expected)
    classified_rows = pricing.classify_launch_price(launches_df).collect()
    assert {row[:2]: row.price_classification for row in classified_rows} == expected


def test_report_is_benchmark_only_without_price_column():
    df = projects(
        {"registration_date": Q2_START, "locality": " Hill "}, {"project_status": "x"}
    )
    report_df = pricing.price_fairness_report(
        df.drop("launch_price_psf"), sales_with_q2_price_jump(), price_column=None
    )
    assert values(report_df, "market_avg_psf", "price_classification") == [
        (1_100, "benchmark_only")
    ]
