"""The dashboard's 24 KPIs, each aggregated from a mart with an optional filter and grouping.

Means are unweighted averages of mart rows, and no values are rounded. For empty input, means are
null and all other measures are 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from brickwatch.functions.housing import CRITICAL_TIER, HIGH_RISK_TIERS
from brickwatch.functions.numbers import unrounded_mean, ratio_or_zero
from brickwatch.operators.relational import union_all

Grouping = Sequence[Column | str]


def _aggregate_measures(
    mart: DataFrame, where: Column | None, by: Grouping, measures: Mapping[str, Column]
) -> DataFrame:
    filtered_df = mart if where is None else mart.filter(where)
    return filtered_df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def _sum_or_zero(name: str) -> Column:
    return zeroifnull(F.sum(name))


def _can_resolve(mart: DataFrame, expressions: Sequence[Column | str | None]) -> bool:
    """Return whether ``mart`` has every column referenced by ``expressions``."""
    try:
        mart.select(
            *(expression for expression in expressions if expression is not None)
        )
    except AnalysisException as error:
        if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
        return False
    return True


def overview_kpis(
    scorecard: DataFrame,
    market: DataFrame,
    price_fairness: DataFrame,
    where: Column | None = None,
    by: Grouping = (),
) -> DataFrame:
    """Compute the counts of priced projects, builders and sales, and the mean delay.

    Each mart is aggregated independently. The filter applies only to marts that have all the
    columns it references. Measures from a mart that lacks a grouping column are null.

    Raises:
        ValueError: If no mart has all the filter columns, or none has all the grouping columns.
    """
    builder_measures = {
        "total_builders": count_distinct("builder_key"),
        "avg_delay_days": unrounded_mean("avg_delay_days"),
    }
    sources = [
        (price_fairness, {"total_projects": count("*")}),
        (scorecard, builder_measures),
        (market, {"total_transactions": _sum_or_zero("units_sold")}),
    ]
    if where is not None and not any(
        _can_resolve(mart, [where]) for mart, _ in sources
    ):
        raise ValueError(f"No mart of the overview has all the columns of {where}")
    sources = [(mart, measures) for mart, measures in sources if _can_resolve(mart, by)]
    if not sources:
        raise ValueError(f"No mart of the overview has all the columns of {list(by)}")

    # Temporarily alias the grouping columns to avoid collisions with measure names.
    group_aliases = [f"group_{i}" for i in range(len(by))]
    mart_aggregates = union_all(
        _aggregate_measures(
            mart, where if _can_resolve(mart, [where]) else None, by, measures
        ).toDF(*group_aliases, *measures)
        for mart, measures in sources
    )
    agg_specs = {
        "total_projects": (_sum_or_zero, "bigint"),
        "total_builders": (_sum_or_zero, "bigint"),
        "total_transactions": (_sum_or_zero, "bigint"),
        "avg_delay_days": (F.max, "double"),
    }
    agg_exprs = (
        (agg_func(name) if name in mart_aggregates.columns else lit(None)).cast(
            data_type
        )
        for name, (agg_func, data_type) in agg_specs.items()
    )
    return (
        mart_aggregates.groupBy(*group_aliases)
        .agg(*agg_exprs)
        .toDF(*sources[0][0].select(*by).columns, *agg_specs)
    )


def builder_kpis(
    scorecard: DataFrame, where: Column | None = None, by: Grouping = ()
) -> DataFrame:
    """Average the delay, on-time and complaint metrics; count critical and high-risk builders."""
    measures = {
        "avg_delay_months": unrounded_mean("avg_delay_months"),
        "avg_on_time_pct": unrounded_mean("on_time_pct"),
        "avg_complaint_rate": unrounded_mean("complaints_per_100_units"),
        "critical_builders": count_if(col("risk_tier") == CRITICAL_TIER),
        "high_risk_builders": count_if(col("risk_tier").isin(*HIGH_RISK_TIERS)),
    }
    return _aggregate_measures(scorecard, where, by, measures)


def market_kpis(
    market: DataFrame, where: Column | None = None, by: Grouping = ()
) -> DataFrame:
    """Compute inventory, absorption, supply and demand, and count localities ever oversupplied.

    Despite its dashboard name, ``total_inventory_months`` is a mean.
    """
    oversupplied_locality = when(col("oversupply_flag"), col("locality"))
    measures = {
        "total_inventory_months": unrounded_mean("months_of_inventory"),
        "avg_absorption_rate": unrounded_mean("absorption_rate_pct"),
        "oversupplied_localities": count_distinct(oversupplied_locality),
        "total_supply": _sum_or_zero("units_approved"),
        "total_demand": _sum_or_zero("units_sold"),
        "supply_demand_ratio": ratio_or_zero(
            _sum_or_zero("units_approved"), _sum_or_zero("units_sold")
        ),
    }
    return _aggregate_measures(market, where, by, measures)


def price_kpis(
    price_fairness: DataFrame, where: Column | None = None, by: Grouping = ()
) -> DataFrame:
    """Compute the count and percentage of overpriced projects, and the mean premium and prices."""
    overpriced_count = count_if("overpriced_flag")
    measures = {
        "overpriced_count": overpriced_count,
        "overpriced_pct": ratio_or_zero(overpriced_count * 100, count("*")),
        "avg_premium_pct": unrounded_mean("premium_over_market_pct"),
        "avg_launch_price": unrounded_mean("launch_price_per_sqft"),
        "avg_market_price": unrounded_mean("market_median_per_sqft"),
    }
    return _aggregate_measures(price_fairness, where, by, measures)


def delay_kpis(
    features: DataFrame, where: Column | None = None, by: Grouping = ()
) -> DataFrame:
    """Compute the delay count and rate, and the mean builder experience and planned duration.

    The delay rate's denominator is all rows, including open projects.
    """
    delayed_count = count_if(col("is_delayed") == 1)
    measures = {
        "delayed_projects": delayed_count,
        "delay_rate": ratio_or_zero(delayed_count * 100, count("*")),
        "avg_builder_experience": unrounded_mean("feat_builder_experience"),
        "avg_planned_duration": unrounded_mean("feat_planned_duration_days"),
    }
    return _aggregate_measures(features, where, by, measures)


def unpivot_measures(kpis_by_page: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ungrouped KPIs into one row per dashboard page and measure."""
    unpivoted_dfs = [
        kpis.select(
            lit(page).alias("page"), *(col(c).cast("double") for c in kpis.columns)
        ).unpivot("page", kpis.columns, "measure_name", "measure_value")
        for page, kpis in kpis_by_page.items()
    ]
    return union_all(unpivoted_dfs)
