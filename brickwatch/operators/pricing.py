"""Benchmark project launch prices against sales in the same locality.

The *mart* compares the median price in a project's launch quarter with the locality's recent
quarters. The *report* compares the project's own quoted price with the pooled sales of the
trailing year.
"""

import datetime as dt
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    trim,
    when,
    year,
)

from brickwatch.functions.dates import quarter_start, quarter_sequence
from brickwatch.functions.housing import has_plausible_price
from brickwatch.functions.numbers import percent, round_half_up, rounded_ratio
from brickwatch.operators.market import sales_statistics
from brickwatch.operators.quantiles import exact_quantiles
from brickwatch.operators.relational import lookup

TRAILING_QUARTERS = 4
MIN_COMPARABLE_SALES = 10
OVERPRICED_PREMIUM_PCT = 20

ACTIVE_STATUSES = ("ongoing", "new_launch")

# Price classification thresholds, as multiples of the benchmark median.
OVERPRICED_RATIO_THRESHOLD = Decimal("1.2")
PREMIUM_RATIO_THRESHOLD = Decimal("1.1")
FAIR_RATIO_THRESHOLD = Decimal("0.9")

BENCHMARK_GRAIN = ("locality", "benchmark_quarter")

# Median prices are whole mills (thousandths of a rupee), allowing fast, exact integer arithmetic.
_MILLS_PER_RUPEE = 1_000

_PRICE = "price_per_sqft"
_PRICE_GRAIN = ("locality", "registration_quarter")
_LAUNCH_GRAIN = ("locality", "launch_quarter")


def quarterly_price_stats(
    staged_sales: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Return sales count and exact median, mean, min and max unit price per locality and quarter.

    Args:
        statistics: Precomputed ``sales_statistics`` for ``staged_sales``, if available.
    """
    return (statistics or sales_statistics(staged_sales)).select(
        *_PRICE_GRAIN,
        col("row_count").alias("transaction_count"),
        "median_price",
        (col("price_sum").cast("double") / col("row_count")).alias("avg_price"),
        col("min_price").cast("decimal(10,2)"),
        col("max_price").cast("decimal(10,2)"),
    )


def _median_mills() -> Column:
    return (col("median_price") * _MILLS_PER_RUPEE).cast("bigint")


def add_rolling_market_price(
    price_stats: DataFrame, quarters: int = TRAILING_QUARTERS
) -> DataFrame:
    """Add the unweighted mean of median prices over each locality's last ``quarters`` rows.

    ``trailing_mills`` and ``trailing_quarters`` hold the mean's exact numerator and denominator.
    """
    rolling_window = (
        Window.partitionBy("locality")
        .orderBy(asc_nulls_last("registration_quarter"))
        .rowsBetween(1 - quarters, Window.currentRow)
    )
    rolling_mean = col("trailing_mills") / (col("trailing_quarters") * _MILLS_PER_RUPEE)
    return price_stats.withColumns(
        {
            "trailing_mills": F.sum(_median_mills()).over(rolling_window),
            "trailing_quarters": count("*").over(rolling_window),
            "trailing_4q_txn_count": F.sum("transaction_count").over(rolling_window),
        }
    ).withColumn("trailing_4q_median", rolling_mean)


def join_launch_market(
    projects: DataFrame, market: DataFrame, quarter_column: str, how: str = "left"
) -> DataFrame:
    """Join projects to ``market`` on locality and launch quarter.

    ``quarter_column`` is the quarter column in ``market``. Quarters must match exactly; there is
    no fallback to an earlier quarter.
    """
    launches = projects.withColumn("launch_quarter", quarter_start("registration_date"))
    return lookup(
        launches,
        market.withColumnRenamed(quarter_column, "launch_quarter"),
        _LAUNCH_GRAIN,
        how,
    )


def priced_projects(staged_projects: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """Return the projects included in :func:`price_fairness` without computing prices."""
    market_keys = staged_sales.select(*_PRICE_GRAIN).distinct()
    return join_launch_market(
        staged_projects, market_keys, "registration_quarter", "left_semi"
    )


def price_fairness(
    staged_projects: DataFrame,
    staged_sales: DataFrame,
    threshold: int = OVERPRICED_PREMIUM_PCT,
    *,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Build the price fairness mart for projects whose locality had sales in their launch quarter.

    The quarter's median is a proxy for the launch price, so projects with the same locality and
    launch quarter have the same premium.
    """
    total_mills = col("trailing_mills")
    quarter_count = col("trailing_quarters")
    market = add_rolling_market_price(
        quarterly_price_stats(staged_sales, statistics)
    ).select(
        *_PRICE_GRAIN,
        round_half_up(col("median_price"), 0).alias("launch_price_per_sqft"),
        rounded_ratio(total_mills, quarter_count * _MILLS_PER_RUPEE, 0).alias(
            "market_median_per_sqft"
        ),
        col("trailing_4q_txn_count").alias("market_txn_count"),
        percent(_median_mills() * quarter_count - total_mills, total_mills).alias(
            "premium_over_market_pct"
        ),
    )
    return join_launch_market(
        staged_projects, market, "registration_quarter", "inner"
    ).select(
        "project_id",
        "project_name",
        col("builder_name_raw").alias("builder_name"),
        "builder_key",
        "locality",
        "district",
        "registration_date",
        "launch_quarter",
        "approved_units",
        "project_status",
        "launch_price_per_sqft",
        "market_median_per_sqft",
        "market_txn_count",
        "premium_over_market_pct",
        (col("premium_over_market_pct") > threshold).alias("overpriced_flag"),
    )


def _reporting_quarter(as_of: dt.date | None) -> Column:
    return quarter_start(lit(as_of or dt.date.today()))


def quarter_spine(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Generate one row per quarter from the earliest sale through ``as_of`` (default: today).

    If all sales are after ``as_of``, only the quarter of the earliest sale is returned.
    """
    first_quarter = col("first")
    quarters = quarter_sequence(
        first_quarter, greatest(first_quarter, _reporting_quarter(as_of))
    )
    return (
        sales.agg(quarter_start(F.min("registration_date")).alias("first"))
        .filter(first_quarter.isNotNull())
        .select(explode(quarters).alias("benchmark_quarter"))
    )


def last_benchmark_quarter(sales: DataFrame, as_of: dt.date | None = None) -> Column:
    """Return the last quarter of :func:`quarter_spine`.

    Short-circuits without a full scan if any sale precedes the reporting quarter.
    """
    reporting_quarter = _reporting_quarter(as_of)
    if sales.filter(col("registration_date") < reporting_quarter).isEmpty():
        return quarter_spine(sales, as_of).agg(F.max("benchmark_quarter")).scalar()
    return reporting_quarter


def filter_comparable_sales(sales: DataFrame) -> DataFrame:
    """Keep dated sales with a plausible unit price; add their quarter as ``benchmark_quarter``."""
    valid_sales = sales.filter(
        has_plausible_price() & col("registration_date").isNotNull()
    )
    return valid_sales.withColumn(
        "benchmark_quarter", quarter_start("registration_date")
    )


def spread_over_pools(quarterly: DataFrame, last_quarter: Column) -> DataFrame:
    """Explode each row into every ``benchmark_quarter`` whose trailing year includes it.

    This avoids a range join with :func:`quarter_spine`.
    """
    quarters = [
        add_months("benchmark_quarter", 3 * offset)
        for offset in range(TRAILING_QUARTERS)
    ]
    exploded_df = quarterly.withColumn("benchmark_quarter", explode(array(*quarters)))
    return exploded_df.filter(col("benchmark_quarter") <= last_quarter)


def trailing_price_benchmark(
    sales: DataFrame,
    as_of: dt.date | None = None,
    min_sales: int = MIN_COMPARABLE_SALES,
) -> DataFrame:
    """Compute exact trailing-year price statistics per locality and quarter.

    Groups with fewer than ``min_sales`` sales are excluded.
    """
    trailing_stats = exact_quantiles(
        filter_comparable_sales(sales),
        BENCHMARK_GRAIN,
        _PRICE,
        {"p10": 0.1, "median": 0.5, "p90": 0.9},
        sums={"price_sum": _PRICE},
        pool=partial(
            spread_over_pools, last_quarter=last_benchmark_quarter(sales, as_of)
        ),
    )
    return trailing_stats.filter(col("row_count") >= min_sales).select(
        *BENCHMARK_GRAIN,
        round_half_up(col("median"), 0).alias("market_median_psf"),
        rounded_ratio(col("price_sum"), col("row_count"), 0).alias("market_avg_psf"),
        round_half_up(col("p10"), 0).alias("market_p10_psf"),
        round_half_up(col("p90"), 0).alias("market_p90_psf"),
        col("row_count").alias("comparable_txn_count"),
    )


def classify_launch_price(launches: DataFrame) -> DataFrame:
    """Add the premium of ``launch_price_psf`` over ``market_median_psf`` and its classification.

    A price with a null benchmark matches no threshold and falls through to ``below_market``.
    """
    price = col("launch_price_psf")
    median = col("market_median_psf")
    price_class = (
        when(price.isNull(), "benchmark_only")
        .when(price > median * lit(OVERPRICED_RATIO_THRESHOLD), "overpriced")
        .when(price > median * lit(PREMIUM_RATIO_THRESHOLD), "premium")
        .when(price >= median * lit(FAIR_RATIO_THRESHOLD), "fair_value")
        .otherwise("below_market")
    )
    return launches.withColumns(
        {
            "premium_over_market_pct": percent(price - median, median),
            "price_classification": price_class,
        }
    )


def evaluate_launch_prices(
    projects: DataFrame,
    benchmarks: DataFrame,
    price_column: str | None = "launch_price_psf",
) -> DataFrame:
    """Classify the quoted price of each active project that has a registration date.

    Args:
        projects: A batch or streaming DataFrame of projects.
        benchmarks: Output of :func:`trailing_price_benchmark`.
        price_column: Column holding the quoted unit price. If None, only benchmarks are reported.
    """
    price = col(price_column) if price_column else lit(None)
    active_projects = projects.filter(
        col("registration_date").isNotNull()
        & col("project_status").isin(*ACTIVE_STATUSES)
    ).withColumns(
        {
            "builder_name": trim("builder_name"),
            "locality": trim("locality"),
            "launch_price_psf": price.cast("decimal(10,2)"),
        }
    )
    launches = join_launch_market(
        active_projects, benchmarks, "benchmark_quarter"
    ).select(
        "project_id",
        "project_name",
        "builder_name",
        "locality",
        "district",
        "launch_quarter",
        "approved_units",
        "project_status",
        "expected_completion_date",
        *(name for name in benchmarks.columns if name not in BENCHMARK_GRAIN),
        "launch_price_psf",
    )
    return classify_launch_price(launches)


def price_fairness_report(
    projects: DataFrame,
    sales: DataFrame,
    as_of: dt.date | None = None,
    price_column: str | None = "launch_price_psf",
) -> DataFrame:
    """Compare each active project's quoted price with its locality's trailing-year sales."""
    return evaluate_launch_prices(
        projects, trailing_price_benchmark(sales, as_of), price_column
    )


def overpriced_launch_share(report: DataFrame) -> DataFrame:
    """Compute the percentage of overpriced launches per year from :func:`price_fairness_report`.

    The denominator includes only launches with both a quoted price and a benchmark.
    """
    compared_count = count("premium_over_market_pct")
    overpriced_count = count_if(col("price_classification") == "overpriced")
    return report.groupBy(year("launch_quarter").alias("launch_year")).agg(
        count("*").alias("active_launches"),
        compared_count.alias("compared_launches"),
        overpriced_count.alias("overpriced_launches"),
        percent(overpriced_count, compared_count).alias("overpriced_pct"),
    )
