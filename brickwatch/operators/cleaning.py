"""Conform raw string records to the target schema, parse their values and deduplicate by key.

Each ``clean_*`` function is a chain of native expressions with a single shuffle, on the key. Its
``order`` argument lists the columns that define input order; deduplication keeps the first record
for each key.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, lower, try_divide, when
from pyspark.sql.types import StructType

from brickwatch.functions.dates import parse_date
from brickwatch.functions.headers import (
    column,
    deduplicate_column_names,
    normalize_header,
)
from brickwatch.functions.housing import (
    MAX_UNIT_PRICE,
    MIN_UNIT_PRICE,
    has_plausible_price,
)
from brickwatch.functions.numbers import parse_amount, parse_count
from brickwatch.functions.text import (
    blank_to_null,
    label_by_keywords,
    standard_name,
    strip,
)
from brickwatch.operators.relational import with_pushdown_barrier, first_per_key
from brickwatch.sources import layouts
from brickwatch.sources.layouts import Layout

# Keywords that identify each project status in free text. The first matching status is used.
STATUS_KEYWORDS = {
    "completed": ("complet",),
    "ongoing": ("ongoing", "progress", "active", "under"),
    "lapsed": ("lapse", "cancel", "revoke"),
    "new_launch": ("new", "launch", "register"),
}

DATE_COLUMNS = {
    "projects": (
        "registration_date",
        "expected_completion_date",
        "actual_completion_date",
    ),
    "complaints": ("complaint_date",),
    "deeds": ("registration_date",),
}
PROJECT_NAME_COLUMNS = ("project_name", "builder_name", "district", "locality")

# Decimal precision of each amount column. The scale is always 2.
AMOUNT_PRECISIONS = {"area_sqft": 12, "total_price_inr": 16}

# Placeholder values that spreadsheet exports write for a missing ID.
PLACEHOLDER_IDS = {"projects": ("nan",)}

LINE_ORDER = ("line_no",)


def _map_columns(
    df: DataFrame, names: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: convert(column(name)) for name in names})


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert column names to snake case. On a collision, the leftmost column keeps the name."""
    return df.toDF(*deduplicate_column_names(map(normalize_header, df.columns)))


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each missing target column, rename its first available alias to the target name."""
    existing_cols = set(df.columns)
    sources = {
        target: next(
            (name for name in (target, *candidates) if name in existing_cols), None
        )
        for target, candidates in aliases.items()
    }
    return df.withColumnsRenamed(
        {name: target for target, name in sources.items() if name}
    )


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Map source columns to the layout's target columns and convert blank strings to null.

    Missing target columns are added as nulls, and extra columns pass through.

    Raises:
        ValueError: If no column resolves to the layout's key.
    """
    renamed_df = resolve_aliases(normalize_headers(df), layout.aliases)
    if layout.key not in renamed_df.columns:
        raise ValueError(f"No column of {df.columns} resolves to {layout.key}")
    dtypes = dict(renamed_df.dtypes)
    missing_cols = {
        name: lit(None).cast("string") for name in layout.aliases if name not in dtypes
    }
    string_cols = [
        name
        for name, dtype in dtypes.items()
        if dtype == "string" or name in layout.aliases
    ]
    return renamed_df.withColumns(
        {name: blank_to_null(column(name).cast("string")) for name in string_cols}
        | missing_cols
    )


def parse_dates(
    df: DataFrame, names: Sequence[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse day-first string columns as dates; unparseable values become null."""
    return _map_columns(df, names, lambda col: parse_date(col, extra_formats))


def parse_amounts(
    df: DataFrame, precisions: Mapping[str, int] = AMOUNT_PRECISIONS
) -> DataFrame:
    """Parse rupee amounts and areas as decimals; unparseable values become null."""
    return with_pushdown_barrier(
        df,
        {
            name: parse_amount(column(name), precision)
            for name, precision in precisions.items()
        },
    )


def parse_launch_price(df: DataFrame) -> DataFrame:
    """Parse ``launch_price_psf`` as a decimal if the column exists."""
    return (
        parse_amounts(df, {"launch_price_psf": 10})
        if "launch_price_psf" in df.columns
        else df
    )


def coerce_counts(
    df: DataFrame, name: str, default: int | None, *, allow_commas: bool, truncate: bool
) -> DataFrame:
    """Parse a string column as integers, using ``default`` for null or unparseable values."""
    count = parse_count(column(name), allow_commas=allow_commas, truncate=truncate)
    return df.withColumn(name, coalesce(count, lit(default)))


def normalize_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Trim and title-case names so that case and whitespace variants match."""
    return _map_columns(df, names, standard_name)


def normalize_status(
    df: DataFrame, keywords: Mapping[str, Sequence[str]] = STATUS_KEYWORDS
) -> DataFrame:
    """Map free-text ``project_status`` to a canonical value; unmatched values are lowercased."""
    return df.withColumn(
        "project_status", label_by_keywords(lower("project_status"), keywords)
    )


def derive_unit_price(df: DataFrame) -> DataFrame:
    """Compute ``price_per_sqft`` as total price divided by area, rounded half to even.

    Overwrites any unit price provided by the source.
    """
    price = bround(try_divide("total_price_inr", "area_sqft"), 2)
    return with_pushdown_barrier(df, {"price_per_sqft": price.cast("decimal(20,2)")})


def sale_rejection_reason(
    low: int = MIN_UNIT_PRICE, high: int = MAX_UNIT_PRICE
) -> Column:
    """Return the first validation failure for a parsed sale, or null if the sale is valid."""
    rules = {
        "bad_area": F.col("area_sqft") > 0,
        "bad_total": F.col("total_price_inr") > 0,
        "price_out_of_range": has_plausible_price(low, high),
    }
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def filter_valid_sales(
    df: DataFrame, low: int = MIN_UNIT_PRICE, high: int = MAX_UNIT_PRICE
) -> DataFrame:
    """Keep sales with a positive area and total, and a unit price within the inclusive bounds."""
    return df.filter(sale_rejection_reason(low, high).isNull())


def has_valid_id(layout: Layout) -> Column:
    """Check that a conformed record's key is not null, blank or a placeholder."""
    is_missing = strip(F.col(layout.key)).isin(
        "", *PLACEHOLDER_IDS.get(layout.dataset, ())
    )
    return is_missing.eqNullSafe(False)


def flag_invalid_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Conform ``records`` and add ``defect``: the rejection reason, or null for valid records."""
    conformed = conform_to_layout(records, layout)
    defect = when(~has_valid_id(layout), "missing_id")
    if layout.dataset == layouts.DEEDS.dataset:
        conformed = derive_unit_price(parse_amounts(conformed))
        defect = coalesce(sale_rejection_reason(), defect)
    return conformed.withColumn("defect", defect)


def dedupe_by_key(
    df: DataFrame, layout: Layout, order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Drop records without a valid key and deduplicate on the trimmed key, keeping the first."""
    valid_df = df.filter(has_valid_id(layout)).withColumn(
        layout.key, strip(F.col(layout.key))
    )
    return first_per_key(valid_df, layout.key, order)


def clean_projects(
    records: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    layout: Layout = layouts.PROJECTS,
) -> DataFrame:
    """Return one typed row per project, keeping the first record even if it is incomplete."""
    return (
        conform_to_layout(records, layout)
        .transform(dedupe_by_key, layout, order)
        .transform(parse_dates, DATE_COLUMNS["projects"])
        .transform(coerce_counts, "approved_units", 0, allow_commas=True, truncate=True)
        .transform(normalize_names, PROJECT_NAME_COLUMNS)
        .transform(normalize_status)
        .transform(parse_launch_price)
    )


def clean_complaints(
    records: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    layout: Layout = layouts.COMPLAINTS,
) -> DataFrame:
    """Return one typed row per complaint, keeping the first record.

    Resolution statuses are not normalized.
    """
    return (
        conform_to_layout(records, layout)
        .transform(dedupe_by_key, layout, order)
        .transform(parse_dates, DATE_COLUMNS["complaints"])
        .transform(
            coerce_counts,
            "days_to_resolution",
            None,
            allow_commas=False,
            truncate=False,
        )
        .transform(normalize_names, ["builder_name"])
    )


def clean_transactions(
    records: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    layout: Layout = layouts.DEEDS,
) -> DataFrame:
    """Return one typed row per sale deed, keeping the first *valid* record."""
    return (
        conform_to_layout(records, layout)
        .transform(parse_amounts)
        .transform(derive_unit_price)
        .transform(filter_valid_sales)
        .withColumn("price_per_sqft", F.col("price_per_sqft").cast("decimal(10,2)"))
        .transform(dedupe_by_key, layout, order)
        .transform(parse_dates, DATE_COLUMNS["deeds"])
        .transform(normalize_names, ["locality"])
    )


def clean_records(
    records: DataFrame, layout: Layout, order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Run the cleaner for the layout's dataset and put the table schema's columns first."""
    cleaners = {
        "projects": clean_projects,
        "complaints": clean_complaints,
        "deeds": clean_transactions,
    }
    cleaned = cleaners[layout.dataset](records, order, layout)
    schema_cols = [
        n
        for n in StructType.fromDDL(layout.table.columns).names
        if n in cleaned.columns
    ]
    return cleaned.select(
        *schema_cols, *(column(n) for n in cleaned.columns if n not in schema_cols)
    )
