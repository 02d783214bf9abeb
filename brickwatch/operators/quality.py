"""Data quality checks that report violations without dropping rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from brickwatch.functions.text import label_by_position
from brickwatch.operators.relational import union_all
from brickwatch.tables import LOADED_AT

Tables = Mapping[str, DataFrame]


class Check(NamedTuple):
    """A column check: ``not_null``, ``unique`` or ``accepted_values``. The last two allow nulls."""

    table_name: str
    column_name: str
    check_name: str
    accepted: Sequence = ()


def _primary_key_checks(table_name: str, column_name: str) -> tuple[Check, Check]:
    return Check(table_name, column_name, "not_null"), Check(
        table_name, column_name, "unique"
    )


# The 30 checks that run on every build.
DECLARED_CHECKS = (
    *_primary_key_checks("registered_projects", "project_id"),
    Check("registered_projects", "builder_name", "not_null"),
    Check("registered_projects", "registration_date", "not_null"),
    *_primary_key_checks("builder_complaints", "complaint_id"),
    Check("property_registrations", "transaction_id", "not_null"),
    *_primary_key_checks("stg_projects", "project_id"),
    Check("stg_projects", "builder_name_raw", "not_null"),
    Check("stg_projects", "registration_date", "not_null"),
    *_primary_key_checks("stg_builders", "builder_id"),
    *_primary_key_checks("stg_builders", "builder_key"),
    *_primary_key_checks("stg_complaints", "complaint_id"),
    *_primary_key_checks("stg_transactions", "transaction_id"),
    Check("stg_transactions", "price_per_sqft", "not_null"),
    *_primary_key_checks("mart_builder_scorecard", "builder_key"),
    Check("mart_builder_scorecard", "risk_tier", "accepted_values", (1, 2, 3, 4)),
    Check("mart_supply_demand", "locality", "not_null"),
    Check("mart_supply_demand", "report_quarter", "not_null"),
    *_primary_key_checks("mart_price_fairness", "project_id"),
    Check("mart_price_fairness", "market_median_per_sqft", "not_null"),
    *_primary_key_checks("mart_delay_features", "project_id"),
)

# Documented values for the register's categorical columns.
PROJECT_TYPES = ("residential", "commercial", "mixed")
PROJECT_STATUSES = ("completed", "ongoing", "new_launch", "lapsed")
COMPLAINT_OUTCOMES = ("resolved", "pending", "dismissed")

ACCEPTED_VALUES_CHECKS = (
    Check("registered_projects", "project_type", "accepted_values", PROJECT_TYPES),
    Check("registered_projects", "project_status", "accepted_values", PROJECT_STATUSES),
    Check(
        "builder_complaints", "resolution_status", "accepted_values", COMPLAINT_OUTCOMES
    ),
)


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def _is_candidate_violation(check: Check) -> Column:
    value = col(check.column_name)
    match check.check_name:
        case "not_null":
            return value.isNull()
        case "unique":
            return value.isNotNull()
        case "accepted_values":
            return value.isNotNull() & ~value.isin(list(check.accepted))
    raise ValueError(f"Unknown check {check.check_name!r}")


def _find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each violating ``value`` and its ``occurrences`` per 1-based ``check_no``.

    Each table is scanned once for all its checks, and all checks share one shuffle.
    """
    exprs_by_table: dict[str, list[Column]] = {}
    for check_no, check in enumerate(checks, start=1):
        check_expr = struct(
            when(_is_candidate_violation(check), check_no).alias("check_no"),
            when(
                _is_candidate_violation(check), col(check.column_name).cast("string")
            ).alias("value"),
        )
        exprs_by_table.setdefault(check.table_name, []).append(check_expr)
    candidates = union_all(
        tables[name].select(inline(array(*exprs)))
        for name, exprs in exprs_by_table.items()
    )
    unique_check_nos = [
        i for i, check in enumerate(checks, start=1) if check.check_name == "unique"
    ]
    return (
        candidates.filter(col("check_no").isNotNull())
        .groupBy("check_no", "value")
        .agg(count("*").alias("occurrences"))
        .filter(~col("check_no").isin(unique_check_nos) | (col("occurrences") > 1))
    )


def _check_metadata_columns(checks: Sequence[Check], *fields: str) -> list[Column]:
    """Return columns that map ``check_no`` to the given fields of the corresponding check."""
    return [
        label_by_position(
            col("check_no"), [getattr(check, name) for check in checks]
        ).alias(name)
        for name in fields
    ]


def _find_violating_values(
    tables: Tables, checks: Sequence[Check], check_name: str, alias: str
) -> DataFrame:
    matching_checks = [check for check in checks if check.check_name == check_name]
    return _find_violations(tables, matching_checks).select(
        *_check_metadata_columns(matching_checks, "table_name", "column_name"),
        col("value").alias(alias),
        "occurrences",
    )


def find_duplicate_keys(
    tables: Tables, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return the duplicate values for each failed ``unique`` check."""
    return _find_violating_values(tables, checks, "unique", "key_value")


def find_unaccepted_values(
    tables: Tables, checks: Sequence[Check] = ACCEPTED_VALUES_CHECKS
) -> DataFrame:
    """Return the invalid values for each failed ``accepted_values`` check."""
    return _find_violating_values(tables, checks, "accepted_values", "bad_value")


def quality_report(
    tables: Tables, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one result row per check.

    ``failures`` counts null rows for ``not_null`` checks and distinct violating values otherwise.
    """
    violations = _find_violations(tables, checks)
    failure_count = when(col("value").isNull(), col("occurrences")).otherwise(1)
    zero_counts = violations.sparkSession.range(
        1, len(checks) + 1, numPartitions=1
    ).select(col("id").cast("int").alias("check_no"), lit(0).alias("failures"))
    return (
        union_all(
            [
                violations.select("check_no", failure_count.alias("failures")),
                zero_counts,
            ]
        )
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
        .select(
            *_check_metadata_columns(checks, "table_name", "column_name", "check_name"),
            "failures",
            (col("failures") == 0).alias("passed"),
        )
    )


def check_unique(df: DataFrame, column_name: str) -> DataFrame:
    """Return each non-null ``value`` that occurs more than once in the column."""
    return _find_violations({"": df}, [Check("", column_name, "unique")]).drop(
        "check_no"
    )


def check_accepted_values(
    df: DataFrame, column_name: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null ``value`` in the column that is not in ``accepted_values``."""
    return _find_violations(
        {"": df}, [Check("", column_name, "accepted_values", accepted_values)]
    ).drop("check_no")


def check_not_null(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for the given columns (default: all) in one pass."""
    count_structs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name in column_names or df.columns
    ]
    return df.agg(array(*count_structs).alias("counts")).select(inline("counts"))


def count_nulls(tables: Tables) -> DataFrame:
    """Run :func:`check_not_null` on every column of every table."""
    return union_all(
        _with_table_name(check_not_null(df), name) for name, df in tables.items()
    )


def count_rows(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each table."""
    row_count = count("*").alias("row_count")
    return union_all(
        _with_table_name(df.agg(row_count), name) for name, df in tables.items()
    )


def reconcile_sales(sales: DataFrame) -> DataFrame:
    """Compute control totals per registration year: rows, sales value and distinct load times."""
    return sales.groupBy(year("registration_date").alias("registration_year")).agg(
        count("*").alias("row_count"),
        F.sum("total_price_inr").alias("total_price_inr"),
        count_distinct(LOADED_AT).alias("load_times"),
    )
