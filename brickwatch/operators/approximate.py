"""Sketch-based approximations of the exact operators, trading a bounded error for lower cost.

Sketches are fixed-size and mergeable, so tasks shuffle only a few kilobytes per group regardless
of group size.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    struct,
    year,
)

from brickwatch.operators import pricing
from brickwatch.operators.builders import builder_risk_tier
from brickwatch.runtime import checkpoint


def approx_price_benchmark(
    sales: DataFrame,
    as_of: dt.date | None = None,
    min_sales: int = pricing.MIN_COMPARABLE_SALES,
    sketch_size: int = 1_000,
) -> DataFrame:
    """Estimate trailing-year price percentiles per locality, with exact counts.

    Builds one KLL sketch per quarter, then merges the sketches in each four-quarter pool. The
    default ``sketch_size`` keeps the rank error near 0.3%; pools below that size are exact.
    """
    price = col("price_per_sqft").cast("double")
    quarterly_sketches = (
        pricing.filter_comparable_sales(sales)
        .groupBy(*pricing.BENCHMARK_GRAIN)
        .agg(
            count("*").alias("sales"),
            kll_sketch_agg_double(price, sketch_size).alias("kll"),
        )
    )
    pools = (
        pricing.spread_over_pools(
            quarterly_sketches, pricing.last_benchmark_quarter(sales, as_of)
        )
        .groupBy(*pricing.BENCHMARK_GRAIN)
        .agg(
            F.sum("sales").alias("comparable_txn_count"),
            kll_merge_agg_double("kll", sketch_size).alias("kll"),
        )
    )
    quantiles = {"p10_psf": 0.1, "median_psf": 0.5, "p90_psf": 0.9}
    estimates = {
        name: kll_sketch_get_quantile_double("kll", lit(quantile))
        for name, quantile in quantiles.items()
    }
    eligible_pools = pools.filter(col("comparable_txn_count") >= min_sales)
    return eligible_pools.withColumns(estimates).drop("kll")


def approx_risk_tiers(measures: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Add delay and complaint quartiles and the risk tier using approximate percentiles.

    Avoids a global sort. Equal values share a quartile, and each cut point has a relative rank
    error of at most ``1 / accuracy``.

    Args:
        measures: Builder scorecard measures.
    """
    sources = {
        "delay_quartile": "avg_delay_days",
        "complaint_quartile": "complaints_per_100_units",
    }
    builders = checkpoint(measures)

    def metric(name: str) -> Column:
        return coalesce(col(sources[name]).cast("double"), lit(float("inf")))

    summary = builders.agg(
        struct(
            count("*").alias("rows"),
            *(
                percentile_approx(metric(n), [0.25, 0.5, 0.75], accuracy).alias(n)
                for n in sources
            ),
        )
    ).scalar()

    def assign_quartile(name: str) -> Column:
        cuts_below = array_size(
            F.filter(col("summary")[name], lambda cut: cut < metric(name))
        )
        # Cap at the row count so that fewer than four rows use only the lowest quartiles.
        return least(cuts_below + 1, col("summary.rows")).cast("int")

    quartiles = builders.withColumn("summary", summary).withColumns(
        {name: assign_quartile(name) for name in sources}
    )
    return builder_risk_tier(quartiles.drop("summary"))


def approx_launch_counts(
    staged_projects: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Count projects and estimate distinct builders and localities over a district/year cube.

    HyperLogLog sketches are built once per district and year, then merged for the coarser grains.
    The default sketch size has a standard error of about 0.8%.
    """
    count_cols = {"builder_count": "builder_key", "locality_count": "locality"}
    # HLL sketches ignore empty strings, so prefix every value to make sure they are counted.
    sketches = [
        hll_sketch_agg(concat(lit(":"), source_col), log2_registers).alias(name)
        for name, source_col in count_cols.items()
    ]
    grains = lit(["district_year", "district", "year", "all"])
    return (
        staged_projects.groupBy(
            "district", year("registration_date").alias("launch_year")
        )
        .agg(count("*").alias("project_count"), *sketches)
        .cube("district", "launch_year")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("project_count").alias("project_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in count_cols
            ),
        )
        .select("grain", "district", "launch_year", "project_count", *count_cols)
    )
