"""Test that quantiles are exact on both the small-group and large-group code paths."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from brickwatch.operators import quantiles
from brickwatch.plans import market_reports, marts
from brickwatch.plans.register import Register
from tests.support import (
    assert_matches_definition,
    sort_rows,
    physical_plan,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

FRACTIONS = {"lowest": 0, "p10": 0.1, "median": 0.5, "p90": 0.9, "highest": 1}


def reference_quantile(prices, fraction):
    sorted_prices = sorted(prices)
    position = (len(prices) - 1) * Decimal(str(fraction))
    lower = sorted_prices[math.floor(position)]
    upper = sorted_prices[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


@pytest.mark.parametrize(
    ("array_size", "listed_groups"),
    [(10_000, 10), (50, 10), (1, 2)],
    ids=["all small", "some large", "too many large to list"],
)
def test_quantiles_match_sort_based_reference(monkeypatch, array_size, listed_groups):
    monkeypatch.setattr(quantiles, "MAX_ARRAY_SIZE", array_size)
    monkeypatch.setattr(quantiles, "MAX_LISTED_GROUPS", listed_groups)
    rng, groups = random.Random(1), defaultdict(list)
    for _ in range(900):
        place = rng.choice(["hot", "hot", None, f"place {rng.randrange(60)}"])
        price = Decimal(rng.choice([100_050, rng.randrange(50_000, 10_000_000)])) / 100
        groups[place, rng.choice([1, 2, None])].append(price)
    df = table(
        "place string, period int, price decimal(10,2)",
        *((*key, price) for key, prices in groups.items() for price in prices),
    )
    result_df = quantiles.exact_quantiles(
        df, ["place", "period"], "price", FRACTIONS, sums={"total": "price"}
    )
    assert values(
        result_df, "place", "period", "row_count", "total", *FRACTIONS
    ) == sort_rows(
        (
            *key,
            len(prices),
            sum(prices),
            *(reference_quantile(prices, q) for q in FRACTIONS.values()),
        )
        for key, prices in groups.items()
    )


def test_quantiles_are_exact_for_overlapping_windows_of_large_groups(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_ARRAY_SIZE", 15)
    benchmarks_df = market_reports.trailing_price_benchmark(spark, odd_dir)
    assert "Window" in physical_plan(benchmarks_df)
    assert_matches_definition(benchmarks_df, "trailing_price_benchmark", odd_dir)


def test_materialize_marts_scans_sales_three_times_with_large_group(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_ARRAY_SIZE", 15)
    register = Register(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)
    sales_df = register.sales

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    register.sales = sales_df.mapInArrow(count_rows, sales_df.schema)
    for name, mart_df in marts.materialize_marts(register, warehouse).items():
        assert_matches_definition(mart_df, name, odd_dir)
    assert rows_read.value == 3 * sales_df.count()
