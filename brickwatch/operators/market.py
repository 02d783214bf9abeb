"""Supply and demand metrics for identifying oversupplied localities.

Projects and sales are aggregated by locality and quarter before any join or window, so each
locality's window partition holds at most one row per quarter and district.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    row_number,
    trim,
    when,
    zeroifnull,
)

from brickwatch.functions.dates import quarter_start, quarter_sequence
from brickwatch.functions.housing import OVERSUPPLY_INVENTORY, inventory_band
from brickwatch.functions.numbers import CRORE, percent, round_half_up, rounded_ratio
from brickwatch.operators.quantiles import exact_quantiles
from brickwatch.operators.ranking import nulls_last
from brickwatch.operators.staging import stg_projects, stg_transactions

# Fallback for rows with a null district.
DEFAULT_DISTRICT = "Metro"
ROLLING_QUARTERS = 4

MARKET_GRAIN = ("locality", "report_quarter")
SUPPLY_MEASURES = ("units_approved", "projects_launched")
DEMAND_MEASURES = ("units_sold", "median_price_per_sqft", "total_transaction_value_inr")

# Secondary sort keys for rows with the same locality and quarter.
_TIE_BREAKERS = ("district", "projects_launched")


def aggregate_quarterly_supply(
    staged_projects: DataFrame, default_district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Aggregate approved units and launches by locality, district and registration quarter."""
    return staged_projects.groupBy(
        "locality",
        coalesce("district", lit(default_district)).alias("district"),
        quarter_start("registration_date").alias("report_quarter"),
    ).agg(
        F.sum("approved_units").alias("units_approved"),
        count("*").alias("projects_launched"),
    )


def count_quarterly_sales(staged_sales: DataFrame) -> DataFrame:
    """Count units sold per locality and quarter, for callers that do not need prices.

    Unlike :func:`aggregate_quarterly_demand`, this shuffles only one partial count per task and
    group rather than every price.
    """
    quarter = col("registration_quarter").alias("report_quarter")
    return staged_sales.groupBy("locality", quarter).agg(count("*").alias("units_sold"))


def sales_statistics(staged_sales: DataFrame) -> DataFrame:
    """Compute the sales statistics both marts use, per locality and ``registration_quarter``."""
    return exact_quantiles(
        staged_sales,
        ("locality", "registration_quarter"),
        "price_per_sqft",
        {"min_price": 0, "median_price": 0.5, "max_price": 1},
        sums={"price_sum": "price_per_sqft", "value": "total_price_inr"},
    )


def aggregate_quarterly_demand(
    staged_sales: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Return units sold, exact median unit price and total value per locality and quarter.

    Args:
        statistics: Precomputed :func:`sales_statistics` for ``staged_sales``, if available.
    """
    return (statistics or sales_statistics(staged_sales)).select(
        "locality",
        col("registration_quarter").alias("report_quarter"),
        col("row_count").alias("units_sold"),
        round_half_up(col("median_price"), 0).alias("median_price_per_sqft"),
        zeroifnull("value").cast("decimal(26,2)").alias("total_transaction_value_inr"),
    )


def build_market_panel(
    supply: DataFrame, demand: DataFrame, default_district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Full outer join supply and demand on locality and quarter, filling missing measures with 0.

    A locality that spans two districts has its full demand repeated in both. Null localities do
    not match in the join.
    """
    panel = supply.join(demand, list(MARKET_GRAIN), "full")
    measures = [
        name for name in (*SUPPLY_MEASURES, *DEMAND_MEASURES) if name in panel.columns
    ]
    return panel.select(
        "locality",
        coalesce("district", lit(default_district)).alias("district"),
        "report_quarter",
        *(zeroifnull(name).alias(name) for name in measures),
    )


def _locality_window(panel: DataFrame) -> WindowSpec:
    tie_breakers = [name for name in _TIE_BREAKERS if name in panel.columns]
    return Window.partitionBy("locality").orderBy(
        *nulls_last("report_quarter", *tie_breakers)
    )


def add_rolling_supply_demand(
    panel: DataFrame, quarters: int = ROLLING_QUARTERS
) -> DataFrame:
    """Add rolling supply and demand totals over each locality's last ``quarters`` *rows*."""
    rolling_window = _locality_window(panel).rowsBetween(
        1 - quarters, Window.currentRow
    )
    return panel.withColumns(
        {
            "rolling_4q_supply": F.sum("units_approved").over(rolling_window),
            "rolling_4q_demand": F.sum("units_sold").over(rolling_window),
        }
    )


def demand_growth(panel: DataFrame) -> DataFrame:
    """Add the previous row's units sold and the percentage change (null if that value is 0)."""
    prev_sold = col("prev_q_units_sold")
    return panel.withColumn(
        "prev_q_units_sold", lag("units_sold").over(_locality_window(panel))
    ).withColumn(
        "qoq_demand_growth_pct", percent(col("units_sold") - prev_sold, prev_sold)
    )


def absorption_inventory(
    rolling: DataFrame, quarters: int = ROLLING_QUARTERS, *, true_months: bool = False
) -> DataFrame:
    """Add the absorption rate (share of rolling supply sold) and the time to sell that supply.

    For historical reasons, ``months_of_inventory`` is expressed in quarters by default. Set
    ``true_months`` to express it in months.
    """
    supply = col("rolling_4q_supply")
    demand = col("rolling_4q_demand")
    periods = quarters * 3 if true_months else quarters
    return rolling.withColumns(
        {
            "absorption_rate_pct": percent(demand, supply),
            "months_of_inventory": rounded_ratio(supply * periods, demand, 1),
        }
    )


def market_health(metrics: DataFrame) -> DataFrame:
    """Add ``oversupply_flag`` and ``market_health``.

    Inventory is null when there is no demand. Such a market is not flagged, but is still labeled
    ``Oversupplied``.
    """
    inventory = col("months_of_inventory")
    return metrics.withColumns(
        {
            "oversupply_flag": coalesce(inventory > OVERSUPPLY_INVENTORY, lit(False)),
            "market_health": coalesce(inventory_band(inventory), lit("Oversupplied")),
        }
    )


def add_market_trends(panel: DataFrame, *, true_months: bool = False) -> DataFrame:
    """Add rolling totals, absorption rate, inventory, demand growth and the oversupply flag."""
    return (
        add_rolling_supply_demand(panel)
        .transform(demand_growth)
        .transform(absorption_inventory, true_months=true_months)
        .transform(market_health)
        .select(
            *panel.columns,
            "rolling_4q_supply",
            "rolling_4q_demand",
            "prev_q_units_sold",
            "absorption_rate_pct",
            "months_of_inventory",
            "qoq_demand_growth_pct",
            "oversupply_flag",
        )
    )


def supply_demand(
    staged_projects: DataFrame,
    staged_sales: DataFrame,
    *,
    with_prices: bool = True,
    true_months: bool = False,
    default_district: str = DEFAULT_DISTRICT,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Build the supply and demand mart.

    Args:
        with_prices: Whether to include the median price and total value. The median is by far the
            most expensive column to compute.
        statistics: Precomputed :func:`sales_statistics` for ``staged_sales``, if available.
    """
    if with_prices:
        demand = aggregate_quarterly_demand(staged_sales, statistics)
    else:
        demand = count_quarterly_sales(staged_sales)
    supply = aggregate_quarterly_supply(staged_projects, default_district)
    return add_market_trends(
        build_market_panel(supply, demand, default_district), true_months=true_months
    )


def supply_demand_report(projects: DataFrame, sales: DataFrame) -> DataFrame:
    """Return mart measures and market health, trimming localities and dropping undated rows."""

    def clean_source(df: DataFrame) -> DataFrame:
        dated_df = df.filter(col("registration_date").isNotNull())
        return dated_df.withColumn("locality", trim("locality"))

    mart = supply_demand(
        stg_projects(clean_source(projects)), stg_transactions(clean_source(sales))
    )
    return market_health(mart).select(
        "locality",
        "district",
        "report_quarter",
        "units_approved",
        "units_sold",
        col("median_price_per_sqft").alias("median_price_psf"),
        round_half_up(col("total_transaction_value_inr") / CRORE, 2).alias(
            "total_txn_value_cr"
        ),
        "rolling_4q_supply",
        "rolling_4q_demand",
        "absorption_rate_pct",
        "months_of_inventory",
        "qoq_demand_growth_pct",
        "oversupply_flag",
        "market_health",
    )


def dense_supply_demand(
    staged_projects: DataFrame, staged_sales: DataFrame
) -> DataFrame:
    """Return gap-filled supply and demand with one row per locality and calendar quarter.

    Rolling totals cover exactly one year, each sale is counted once, and inventory is in months.
    """
    quarter = col("report_quarter")
    active_quarters = (
        aggregate_quarterly_supply(staged_projects)
        .unionByName(count_quarterly_sales(staged_sales), allowMissingColumns=True)
        .filter(col("locality").isNotNull() & quarter.isNotNull())
        # Both inputs are pre-aggregated; the groupBy and all windows reuse this one shuffle.
        .repartition("locality")
        .groupBy(*MARKET_GRAIN)
        .agg(
            F.sum("units_approved").alias("approved"), F.sum("units_sold").alias("sold")
        )
    )
    # Explode each active quarter to fill the gap before the locality's next active quarter.
    gap_end = coalesce(
        add_months(lead(quarter).over(_locality_window(active_quarters)), -3), quarter
    )
    is_active = col("calendar_quarter") == quarter
    dense_panel = (
        active_quarters.withColumn("last_idle", gap_end)
        .withColumn(
            "calendar_quarter", explode(quarter_sequence(quarter, col("last_idle")))
        )
        .select(
            "locality",
            col("calendar_quarter").alias("report_quarter"),
            zeroifnull(when(is_active, col("approved"))).alias("units_approved"),
            zeroifnull(when(is_active, col("sold"))).alias("units_sold"),
        )
    )
    return add_market_trends(dense_panel, true_months=True).drop("prev_q_units_sold")


def latest_market_snapshot(market: DataFrame) -> DataFrame:
    """Return the latest market metrics per locality. A null quarter (undated sales) ranks first."""
    tie_breakers = [name for name in _TIE_BREAKERS if name in market.columns]
    recency_window = Window.partitionBy("locality").orderBy(
        desc_nulls_first("report_quarter"), *tie_breakers
    )
    return (
        market.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") == 1)
        .select(
            *(name for name in ("locality", "district") if name in market.columns),
            "report_quarter",
            "months_of_inventory",
            "absorption_rate_pct",
            "oversupply_flag",
        )
    )
