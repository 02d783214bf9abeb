"""Approximate aggregations stay within their documented error bounds."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from brickwatch.operators import approximate
from brickwatch.plans import builder_reports, market_reports
from tests.support import (
    run_reference_sql,
    sort_rows,
    sales,
    table,
    values,
    write_table,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RANK_ERROR = 0.01


def test_approx_price_percentiles_of_large_groups_are_within_rank_error():
    rng = random.Random(3)
    sale_rows = [
        {
            "registration_date": dt.date(2020, rng.randint(1, 12), 1),
            "price_per_sqft": rng.choice([5_000, *rng.sample(range(500, 20_000), 2)]),
        }
        for _ in range(30_000)
    ]
    benchmarks = values(
        approximate.approx_price_benchmark(sales(*sale_rows), dt.date(2020, 12, 31))
    )
    assert len(benchmarks) == 4
    for _, quarter, count, *estimates in benchmarks:
        prices = sorted(
            s["price_per_sqft"]
            for s in sale_rows
            if s["registration_date"].month < quarter.month + 3
        )
        assert count == len(prices)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert bisect_left(prices, estimate) <= (quantile + RANK_ERROR) * count
            assert bisect_right(prices, estimate) >= (quantile - RANK_ERROR) * count


def test_approx_benchmarks_match_exact_groups_and_counts(spark, odd_dir):
    columns = ("locality", "benchmark_quarter", "comparable_txn_count")
    exact = run_reference_sql("trailing_price_benchmark", odd_dir)
    approx_df = market_reports.approx_trailing_price_benchmark(spark, odd_dir)
    assert values(approx_df, *columns) == sort_rows(
        [row[c] for c in columns] for row in exact
    )


@pytest.mark.parametrize("size", [1, 2, 6, 5_000])
def test_approx_quartiles_are_within_rank_error(size):
    rng = random.Random(size)
    delays = [rng.choice([None, 0, *rng.sample(range(9_000), 6)]) for _ in range(size)]
    measures_df = table(
        "avg_delay_days int, complaints_per_100_units int", *zip(delays, delays)
    )
    sorted_delays = sorted(math.inf if delay is None else delay for delay in delays)
    exact = sorted(i % 4 + 1 for i in range(size))
    tolerance = int(RANK_ERROR * size) + 1
    rows = values(
        approximate.approx_risk_tiers(measures_df), "avg_delay_days", "delay_quartile"
    )
    assert [quartile for _, quartile in rows] == sorted(
        quartile for _, quartile in rows
    )
    for delay, (_, quartile) in zip(sorted_delays, rows, strict=True):
        start = bisect_left(sorted_delays, delay)
        end = bisect_right(sorted_delays, delay)
        assert quartile in exact[max(start - tolerance, 0) : end + tolerance]


def test_approx_risk_tiers_preserve_exact_measures(spark, odd_dir):
    columns = ("builder_name", "district", "avg_delay_days", "complaints_per_100_units")
    exact = run_reference_sql("mart_builder_scorecard", odd_dir)
    approx_df = builder_reports.approx_builder_risk_tiers(spark, odd_dir)
    assert values(approx_df, *columns) == sort_rows(
        [row[c] for c in columns] for row in exact
    )


def test_approx_distinct_counts_at_every_grain(spark, tmp_path):
    rng = random.Random(5)
    project_rows = []
    groups = defaultdict(list)
    for _ in range(20_000):
        district = rng.choice(["North", "South", None])
        year = rng.choice([2020, 2021])
        builder = rng.choice(
            [None, "", *(f"b{i}" for i in rng.sample(range(9_000), 4))]
        )
        locality = rng.choice([None, "", "Hill", "hill"])
        project_rows.append(
            {
                "builder_name": builder
                and rng.choice([builder, f" {builder.upper()}"]),
                "locality": locality,
                "district": district,
                "registration_date": f"{year}-06-01",
            }
        )
        groups["district_year", district, year].append(builder)
        groups["district", district, None].append(builder)
        groups["year", None, year].append(builder)
        groups["all", None, None].append(builder)
    write_table(tmp_path, "registered_projects", project_rows)
    estimates = values(builder_reports.approx_distinct_builders(spark, str(tmp_path)))
    assert {row[:3]: row[3:] for row in estimates} == {
        group: (len(builders), pytest.approx(len(set(builders) - {None}), rel=0.05), 3)
        for group, builders in groups.items()
    }
