"""Jobs that build the warehouse: four staging views and four marts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit

from brickwatch import tables
from brickwatch.operators import features, quality
from brickwatch.operators.market import latest_market_snapshot, supply_demand
from brickwatch.operators.pricing import price_fairness
from brickwatch.operators.relational import union_all
from brickwatch.plans import ingestion
from brickwatch.plans.register import Register
from brickwatch.runtime import run_concurrently
from brickwatch.sources import sql_catalog
from brickwatch.sources.warehouse import Warehouse

LAYERS = ("staging", "marts")


def publish_staging(register: Register) -> dict[str, DataFrame]:
    """Register the staging DataFrames as temporary views and return the views keyed by name."""
    for name, df in register.staging().items():
        df.createOrReplaceTempView(name)
    return {name: register.source.spark.table(name) for name in register.staging()}


def _store_feature_marts(
    register: Register, warehouse: Warehouse, market_mart: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write the scorecard and market marts, then build the feature mart from the stored tables."""
    writes = {
        tables.SCORECARD.name: lambda: warehouse.replace(
            tables.SCORECARD, register.scorecard
        ),
        tables.SUPPLY_DEMAND.name: lambda: warehouse.replace(
            tables.SUPPLY_DEMAND, market_mart()
        ),
    }
    marts = run_concurrently(warehouse.spark, writes)
    scorecard_df, market_df = marts.values()
    df = features.delay_features(
        register.stg_projects, scorecard_df, latest_market_snapshot(market_df)
    )
    return {
        **marts,
        tables.DELAY_FEATURES.name: warehouse.replace(tables.DELAY_FEATURES, df),
    }


def materialize_marts(register: Register, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite all four marts, independent ones concurrently, and return the stored tables.

    The market and price marts share a single aggregation pass over the sales.
    """

    def build_from_stats(build_mart: Callable[..., DataFrame]) -> DataFrame:
        staging_dfs = register.stg_projects, register.stg_transactions
        return build_mart(*staging_dfs, statistics=register.sales_statistics)

    market_mart = partial(build_from_stats, supply_demand)
    writes = {
        "features": partial(_store_feature_marts, register, warehouse, market_mart),
        "prices": lambda: warehouse.replace(
            tables.PRICE_FAIRNESS, build_from_stats(price_fairness)
        ),
    }
    results = run_concurrently(warehouse.spark, writes)
    return {**results["features"], tables.PRICE_FAIRNESS.name: results["prices"]}


def build_layers(
    register: Register,
    warehouse: Warehouse,
    layers: Sequence[str] = LAYERS,
    schema: str = sql_catalog.SCHEMA,
) -> dict[str, dict[str, DataFrame]]:
    """Build ``layers``, publish them to ``schema`` and return DataFrames by layer and name."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}")
    actions = {
        "staging": partial(publish_staging, register),
        "marts": partial(materialize_marts, register, warehouse),
    }
    built_layers = run_concurrently(
        warehouse.spark, {layer: actions[layer] for layer in layers}
    )
    if "staging" in layers:
        sql_catalog.publish_views(register.source, warehouse, schema)
    if "marts" in layers:
        sql_catalog.publish_marts(warehouse, schema)
    return built_layers


def stg_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the projects that have a registration date, with their builder key."""
    return Register(spark, data_dir).stg_projects


def stg_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the builder dimension, with surrogate keys, from the staged projects."""
    return Register(spark, data_dir).stg_builders


def stg_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all complaints with their builder key."""
    return Register(spark, data_dir).stg_complaints


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales that have a plausible unit price, with their quarter."""
    return Register(spark, data_dir).stg_transactions


def mart_builder_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of builder delays, on-time rates, complaint rates and risk tiers."""
    return Warehouse(spark, target).replace(
        tables.SCORECARD, Register(spark, data_dir).scorecard
    )


def mart_supply_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of absorption, inventory and demand growth per locality and quarter."""
    mart_df = Register(spark, data_dir).supply_demand
    return Warehouse(spark, target).replace(tables.SUPPLY_DEMAND, mart_df)


def mart_price_fairness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart that compares launch-quarter prices with trailing market prices."""
    mart_df = Register(spark, data_dir).price_fairness
    return Warehouse(spark, target).replace(tables.PRICE_FAIRNESS, mart_df)


def mart_delay_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the delay models' feature mart and its two upstream marts."""
    register = Register(spark, data_dir)
    marts = _store_feature_marts(
        register, Warehouse(spark, target), lambda: register.supply_demand
    )
    return marts[tables.DELAY_FEATURES.name]


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    layer: str | None = None,
    schema: str = sql_catalog.SCHEMA,
) -> DataFrame:
    """Build and publish the staging views and marts, or one ``layer``, and return row counts.

    They can then be queried by name, e.g. ``SELECT * FROM marts.mart_supply_demand``.
    """
    layers = [layer] if layer else LAYERS
    built_layers = build_layers(
        Register(spark, data_dir), Warehouse(spark, target), layers, schema
    )
    return union_all(
        quality.count_rows(relations).select(
            "table_name", lit(name).alias("layer"), "row_count"
        )
        for name, relations in built_layers.items()
    )


def publish_marts_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    schema: str = sql_catalog.SCHEMA,
) -> DataFrame:
    """Build both layers, publish them to the SQL catalog and return metadata for every column."""
    built_layers = build_layers(
        Register(spark, data_dir), Warehouse(spark, target), LAYERS, schema
    )

    def describe(name: str) -> DataFrame:
        df = spark.table(f"{schema}.{name}")
        column_name = col("column_name")
        is_view = spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW"
        position = array_position(lit(df.columns), column_name).cast("int")
        return quality.check_not_null(df).select(
            lit(name).alias("table_name"),
            lit("view" if is_view else "table").alias("table_type"),
            column_name,
            position.alias("column_no"),
            element_at(lit([dtype for _, dtype in df.dtypes]), position).alias(
                "data_type"
            ),
            "row_count",
            "null_count",
        )

    return union_all(
        describe(name) for relations in built_layers.values() for name in relations
    )


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline: ingest filings, build both layers and write the data quality report.

    Returns the feature mart. Every step fully overwrites its output, so the job is safe to rerun
    after a failure.
    """
    warehouse = Warehouse(spark, target)
    ingestion.ingest_load_only(spark, data_dir, warehouse.root)
    register = Register(spark, warehouse.root)
    layers = build_layers(register, warehouse)
    report_df = quality.quality_report(
        register.loaded() | layers["staging"] | layers["marts"]
    )
    warehouse.replace(tables.QUALITY_REPORT, report_df)
    return layers["marts"][tables.DELAY_FEATURES.name]
