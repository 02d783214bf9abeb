"""Tests for cleaning raw text records. All malformed values are synthetic."""

from decimal import Decimal

import pytest

from brickwatch.operators import cleaning, filing_audits
from brickwatch.sources import layouts
from brickwatch.sources.warehouse import Warehouse
from tests.support import physical_plan, table, values

pytestmark = pytest.mark.usefixtures("spark")

DEED_COLUMNS = "line_no bigint, `Doc No` string, `Extent (Sqft)` string, Amount string"


def test_uses_preferred_alias_and_passes_other_columns_through():
    raw_df = table(
        "line_no bigint, `Reg No` string, Area string, Mandal string, `Sl. No` string",
        (1, "P1", "2 acres", "hill", "9"),
    )
    cleaned = cleaning.clean_records(raw_df, layouts.PROJECTS).first().asDict()
    assert (cleaned["locality"], cleaned["area"], cleaned["sl._no"]) == (
        "Hill",
        "2 acres",
        "9",
    )
    assert (cleaned["approved_units"], cleaned["builder_name"]) == (0, None)


@pytest.mark.parametrize("layout", layouts.ALL, ids=lambda layout: layout.dataset)
def test_missing_id_column_raises(layout):
    with pytest.raises(ValueError, match=layout.key):
        cleaning.clean_records(table("line_no bigint, remarks string"), layout)


def test_status_normalization_uses_first_matching_keyword():
    expected = {
        "Under Construction": "ongoing",
        "Incomplete": "completed",
        "Inactive": "ongoing",
        "Registration Cancelled": "lapsed",
        "Registered": "new_launch",
        " Stalled ": " stalled ",
    }
    raw_df = table(
        "filed string, project_status string", *((text, text) for text in expected)
    )
    assert dict(cleaning.normalize_status(raw_df).collect()) == expected


def test_project_deduplication_keeps_first_record_even_if_incomplete():
    raw_df = table(
        "line_no bigint, reg_no string, builder string",
        (10, "P1", "later"),
        (9, " P1\xa0", None),
        (3, "p1", "other case"),
        (4, "nan", "placeholder"),
        (5, "\t", "blank"),
    )
    cleaned_df = cleaning.clean_projects(raw_df.repartition(4))
    assert values(cleaned_df, "project_id", "builder_name") == [
        ("P1", None),
        ("p1", "Other Case"),
    ]


def test_deed_deduplication_skips_earlier_invalid_record():
    raw_df = table(DEED_COLUMNS, (1, "D1", "0", "8000"), (2, "D1", "8", "8001"))
    cleaned_df = cleaning.clean_transactions(raw_df)
    assert values(cleaned_df, "line_no", "price_per_sqft") == [(2, Decimal("1000.12"))]


def test_unit_price_bounds_are_inclusive():
    totals = ["499.99", "500", "100000", "100000.01", "9" * 14]
    raw_df = table(
        DEED_COLUMNS, *((i, str(i), "1", total) for i, total in enumerate(totals))
    )
    assert values(cleaning.clean_transactions(raw_df), "price_per_sqft") == [
        (500,),
        (100_000,),
    ]


@pytest.mark.parametrize("layout", layouts.ALL, ids=lambda layout: layout.dataset)
def test_cleaning_uses_one_shuffle_and_is_idempotent(spark, odd_dir, layout):
    cleaned_df = cleaning.clean_records(
        Warehouse(spark, odd_dir).read(layout.filings), layout
    )
    assert physical_plan(cleaned_df).count("Exchange") == 1
    first_pass_df = spark.createDataFrame(cleaned_df.toArrow())
    assert values(
        cleaning.clean_records(first_pass_df, layout), *first_pass_df.columns
    ) == values(first_pass_df)


def test_rejected_records_preserve_raw_fields():
    row = (2, " D1", "8", "8,001")
    raw_df = table(DEED_COLUMNS, (1, "D1", "nil", " "), row, row)
    assert values(filing_audits.get_rejected_records(raw_df, layouts.DEEDS)) == [
        (1, "D1", "nil", " ", "D1", "bad_area", None),
        (*row, "D1", "repeated_id", 2),
    ]
