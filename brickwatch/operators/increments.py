"""Compute incremental changes to stored tables from a new batch, without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from brickwatch.operators import market
from brickwatch.operators.market import DEMAND_MEASURES, MARKET_GRAIN, SUPPLY_MEASURES
from brickwatch.operators.relational import broadcast_if_small, lookup
from brickwatch.runtime import checkpoint


def classify_changes(
    before: DataFrame, after: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return ``after`` with a ``change_type`` of ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*compare_cols)
    change_type = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous") == values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, values.alias("previous")), key, "left")
    return joined.select(*after.columns, change_type.alias("change_type"))


def recompute_affected_market_rows(
    mart: DataFrame, stored_sales: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Recompute the supply and demand rows for localities affected by ``new_sales``.

    Only quarters with new sales are re-aggregated. Supply, and demand for all other quarters, are
    reused from ``mart``. Both sales inputs must already be staged.
    """
    renames = {"registration_quarter": "report_quarter"}
    changed_keys = checkpoint(
        new_sales.withColumnsRenamed(renames).select(*MARKET_GRAIN).distinct()
    )
    localities = changed_keys.select("locality").distinct()
    affected_rows = lookup(
        mart, localities, ["locality"], "left_semi", match_nulls=True
    )

    join_keys = ["locality", "registration_quarter"]
    all_sales = stored_sales.unionByName(new_sales)
    key_filter = broadcast_if_small(changed_keys.toDF(*join_keys))
    recomputed_demand = market.aggregate_quarterly_demand(
        lookup(all_sales, key_filter, join_keys, "left_semi", match_nulls=True)
    )
    unchanged_demand = (
        affected_rows.filter(col("units_sold") > 0)
        .transform(lookup, changed_keys, MARKET_GRAIN, "left_anti", match_nulls=True)
        .select(*MARKET_GRAIN, *DEMAND_MEASURES)
        .distinct()
    )
    supply = affected_rows.filter(col("projects_launched") > 0).select(
        *MARKET_GRAIN, "district", *SUPPLY_MEASURES
    )
    return market.add_market_trends(
        market.build_market_panel(
            supply, unchanged_demand.unionByName(recomputed_demand)
        )
    )
