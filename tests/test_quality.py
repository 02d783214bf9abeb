"""Test that data quality checks detect known violations."""

import pytest

from brickwatch.operators import quality
from brickwatch.operators.quality import Check
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


def codes():
    return table(
        "code string", *((code,) for code in ("a", "a", "a", "A", "", None, None))
    )


def test_checks_detect_nulls_duplicates_and_invalid_values():
    assert values(quality.check_not_null(codes())) == [("code", 7, 2)]
    assert values(quality.check_unique(codes(), "code")) == [("a", 3)]
    assert values(quality.check_accepted_values(codes(), "code", ["a"])) == [
        ("", 1),
        ("A", 1),
    ]


def test_report_has_one_row_per_check_even_for_empty_table():
    checks = [
        Check(table_name, "code", check_type, accepted=["a"])
        for table_name in ("codes", "empty")
        for check_type in ("accepted_values", "not_null", "unique")
    ]
    report_df = quality.quality_report(
        {"codes": codes(), "empty": table("code string")}, checks
    )
    assert [row[3:] for row in values(report_df)] == [(2, False)] * 2 + [(1, False)] + [
        (0, True)
    ] * 3


def test_rejects_unknown_check_type():
    with pytest.raises(ValueError, match="positive"):
        quality.quality_report({"codes": codes()}, [Check("codes", "code", "positive")])
