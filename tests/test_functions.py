"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import datetime as dt
import io
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from brickwatch.functions import csv_text, dates, headers, housing, numbers, text
from tests.support import apply_column_function, table, values

# Each Hypothesis example triggers a Spark job, so test a batch of values per example.
batch_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(autouse=True, scope="module")
def session(spark):
    return spark


def test_parse_date_accepts_only_valid_day_first_and_iso_dates():
    valid = ["02-01-2020", "2/1/2020", "2020-01-02", "\xa02020-1-2\t"]
    invalid = [
        "31/02/2020",
        "12/31/2020",
        "2-1/2020",
        "2/1/20",
        "2020",
        "2020-01-02T00",
        None,
    ]
    invalid += [
        "",
        "1/1/0000",
        "x 2/1/2020",
        "2/1/2020\nx",
        "2/1/\N{TELUGU DIGIT TWO}020",
    ]
    expected = dict.fromkeys(valid, dt.date(2020, 1, 2)) | dict.fromkeys(invalid)
    assert apply_column_function(dates.parse_date, expected) == expected


def test_extra_date_formats_are_tried_last():
    expected = {
        "2.1.2020": dt.date(2020, 1, 2),
        "3/1/2020": dt.date(2020, 1, 3),
        "x": None,
    }
    assert (
        apply_column_function(
            lambda col: dates.parse_date(col, ["d.M.yyyy", "M/d/yyyy"]), expected
        )
        == expected
    )


def test_load_timestamp_is_utc(spark):
    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    timestamp = dates.load_timestamp(dt.datetime(2026, 1, 1, 5, 30, tzinfo=ist))
    assert values(spark.range(1).select(timestamp)) == [(dt.datetime(2026, 1, 1),)]


def test_parse_amount():
    expected = {
        "12,34,567": 1_234_567,
        "₹ 45.5 L": 4_550_000,
        "2l": 200_000,
        "6.12E+06": 6_120_000,
        "-.005": Decimal("-0.01"),
        "0.00000005 L": Decimal("0.01"),
        "0.000000049 L": 0,
        **dict.fromkeys(
            ["1e-9999", "1e-10000", "-.5E-999999999999 L", "0.0e+99999"], 0
        ),
        **dict.fromkeys(["1e10000", "e-10000", ".e-10000"]),
        "99999999999999.99": Decimal("99999999999999.99"),
        **dict.fromkeys(
            ["1.2 Cr", "45 Lakh", "nan", "1 000", "L", "1e14", "1e9 L", "", None]
        ),
    }
    assert (
        apply_column_function(lambda col: numbers.parse_amount(col, 16), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("lenient", "expected"),
    [
        (
            True,
            {
                "1,200": 1200,
                "12.7": 12,
                "-12.7": -12,
                "2147483647.9": 2**31 - 1,
                "n/a": None,
            },
        ),
        (
            False,
            {
                "1,200": None,
                "12.5": 13,
                "-12.5": -13,
                "2147483647.9": None,
                " 1e2 ": 100,
            },
        ),
    ],
)
def test_parse_count(lenient, expected):
    def parse(col):
        return numbers.parse_count(col, allow_commas=lenient, truncate=lenient)

    assert apply_column_function(parse, expected) == expected


@batch_test_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-400, 400)), min_size=60
    )
)
def test_ratios_round_exactly_half_away_from_zero(pairs):
    def compute_exact_ratio(a, b):
        hundredths = math.floor(abs(Fraction(100 * a, b)) + Fraction(1, 2))
        return Decimal(hundredths if a * b > 0 else -hundredths) / 100

    df = table(
        "a bigint, b bigint", *pairs, (1, 200), (-1, 200), (1, -200), (1, 201), (1, 0)
    )
    ratio = numbers.rounded_ratio(F.col("a"), F.col("b"), 2)
    for a, b, result in df.select("*", ratio).collect():
        assert result == (compute_exact_ratio(a, b) if b else None)


def test_percent_avoids_floating_point_error():
    df = table("part int, whole int", (23, 80), (2**31 - 1, 1))
    result_df = df.select(numbers.percent(F.col("part"), F.col("whole")))
    assert values(result_df) == [(Decimal("28.8"),), ((2**31 - 1) * 100,)]


@batch_test_settings
@given(st.lists(st.text("abZÉéñ'-3. \t\xa0"), min_size=60))
def test_standard_name_matches_python_strip_and_title(names):
    examples = [
        "o'neil a-b 3rd",
        "LB  Nagar",
        "Lake View 2",
        "Lake View ",
        "McLake",
        "Lake 2nd",
    ]
    expected = {name: name.strip().title() for name in names + examples}
    assert apply_column_function(text.standard_name, expected) == expected


def test_header_normalization_matches_in_python_and_spark():
    expected = {
        "Extent (Sqft)": "extent_sqft",
        "Sl. No": "sl._no",
        "\xa0REG / DATE__": "reg_date",
        "(-)": "",
    }
    assert {header: headers.normalize_header(header) for header in expected} == expected
    assert apply_column_function(headers.normalize_header_value, expected) == expected


def test_deduplicate_column_names_leaves_first_occurrence_unchanged():
    assert headers.deduplicate_column_names(["a", None, "A", "a"]) == [
        "a",
        "col_2",
        "A_3",
        "a_4",
    ]


def test_inventory_bands_include_their_upper_bound():
    expected = {
        "6": "Undersupplied",
        "6.1": "Healthy",
        "12": "Healthy",
        "18": "Watch",
        "18.1": "Oversupplied",
        None: None,
    }
    assert (
        apply_column_function(
            lambda col: housing.inventory_band(col.cast("double")), expected
        )
        == expected
    )


def read_document(document):
    return transform(
        csv_text.split_csv_records(document),
        lambda record: transform(csv_text.split_csv_fields(record), csv_text.unquote),
    )


@batch_test_settings
@given(st.lists(st.lists(st.text('a₹ ,"\\\r\n'), min_size=2, max_size=5), min_size=30))
def test_csv_documents_round_trip(records):
    documents = []
    for quoting, line_ending in ((csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        documents += [buffer.getvalue(), "\N{BYTE ORDER MARK}\n \n" + buffer.getvalue()]
    assert (
        list(apply_column_function(read_document, documents).values()) == [records] * 4
    )


def test_long_csv_field_is_not_truncated():
    document = 'a,"' + 'x""\n' * 200_000 + '",b'
    assert apply_column_function(read_document, [document])[document] == [
        ["a", 'x"\n' * 200_000, "b"]
    ]
