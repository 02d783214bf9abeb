"""Publish the four analytical reports, each in its display order."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from brickwatch.operators.ranking import with_position
from brickwatch.operators.relational import union_all
from brickwatch.plans import builder_reports, market_reports
from brickwatch.plans.register import REPORTING_DATE
from brickwatch.runtime import run_concurrently
from brickwatch.sources.warehouse import Warehouse
from brickwatch.tables import Table

# Sort keys for each job's output. A leading minus sign means descending; nulls always sort last.
REPORT_SORT_ORDERS = {
    "report_builder_leaderboard": ("overall_rank", "builder_name", "district"),
    "report_supply_demand": ("locality", "report_quarter", "district"),
    "report_price_fairness": ("-launch_quarter", "locality", "project_id"),
    "report_delay_features": ("-registration_date", "project_id"),
    "mart_builder_scorecard": ("-avg_delay_days", "builder_name", "district"),
    "mart_supply_demand": ("locality", "report_quarter", "district"),
    "mart_price_fairness": ("-premium_over_market_pct", "project_id"),
    "publish_reports": ("report_name", "row_no"),
    "publish_marts_catalog": ("table_name", "column_no"),
}

# The date column in each report's sort order, if any.
REPORT_DATE_COLUMNS = {
    "report_builder_leaderboard": None,
    "report_supply_demand": "report_quarter",
    "report_price_fairness": "launch_quarter",
    "report_delay_features": "registration_date",
}

_INDEX_COLUMNS = """
    report_name string, row_no bigint, overall_rank bigint, project_id string, builder_name string,
    locality string, district string, report_date date
"""


def get_sort_order(job: str) -> list[Column]:
    """Return the sort expressions for displaying a job's output, or an empty list if undefined."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in REPORT_SORT_ORDERS.get(job, ())
    ]


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    report: str | None = None,
    as_of: dt.date = REPORTING_DATE,
) -> DataFrame:
    """Write all four reports, or a single ``report``, and return an index of their rows.

    Each is written in full to ``<target>/reports``, with ``row_no`` assigned in its sort order.
    """
    jobs = {
        "report_builder_leaderboard": builder_reports.report_builder_leaderboard,
        "report_supply_demand": market_reports.report_supply_demand,
        "report_price_fairness": partial(
            market_reports.report_price_fairness, as_of=as_of
        ),
        "report_delay_features": builder_reports.report_delay_features,
    }
    if report and report not in jobs:
        raise ValueError(f"Unknown report {report}; choose from {list(jobs)}")
    warehouse = Warehouse(spark, target).section("reports")

    def publish(name: str) -> DataFrame:
        df = jobs[name](spark, data_dir)
        numbered_df = with_position(df, get_sort_order(name)).withColumnRenamed(
            "position", "row_no"
        )
        published_df = warehouse.replace(
            Table(name), numbered_df.select("row_no", *df.columns)
        )
        report_date = (
            col(REPORT_DATE_COLUMNS[name]) if REPORT_DATE_COLUMNS[name] else lit(None)
        )
        index_df = published_df.withColumns(
            {"report_name": lit(name), "report_date": report_date}
        )
        return index_df.to(StructType.fromDDL(_INDEX_COLUMNS))

    writes = {name: partial(publish, name) for name in ([report] if report else jobs)}
    return union_all(run_concurrently(spark, writes).values())
