"""Date parsing and calendar quarters."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    month,
    regexp_replace,
    sequence,
    transform,
    trunc,
    try_to_date,
    year,
)

from brickwatch.functions.text import strip

# Supported formats: day-month-year, day/month/year and year-month-day.
_DAY_FIRST_PATTERN = r"(\d\d?)([-/])(\d\d?)\2(?!0000)(\d{4})"
_YEAR_FIRST_PATTERN = r"(?!0000)(\d{4})-(\d\d?)-(\d\d?)"
_DATE_OR_FALLBACK_PATTERN = (
    rf"(?s)\A(?U:\s*+)(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN})(?U:\s*+)\z|\A.++"
)


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a day-first or ISO date, returning null for unsupported formats and invalid dates.

    Values are parsed independently, so a file may mix formats. ``extra_formats`` are fallback
    Spark datetime patterns, such as ``d.M.yyyy``.
    """
    # Unmatched capture groups are empty, so text in neither format is reduced to dashes.
    parsed = try_to_date(
        regexp_replace(text, _DATE_OR_FALLBACK_PATTERN, "$4$5-$3$6-$1$7")
    )
    return coalesce(parsed, *(try_to_date(strip(text), fmt) for fmt in extra_formats))


def quarter_start(date: Column | str) -> Column:
    """Return the first day of the calendar quarter containing ``date``."""
    return trunc(date, "quarter")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def quarter_sequence(start: Column, end: Column) -> Column:
    """Return the quarter start dates from ``start`` through ``end``. Requires ``start <= end``."""
    offsets = sequence(lit(0), calendar_months_between(start, end), lit(3))
    return transform(offsets, lambda months: add_months(start, months))


def load_timestamp(timestamp: dt.datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC ``timestamp_ntz`` literal.

    The value is constant across rows and task retries.
    """
    timestamp = timestamp or dt.datetime.now(dt.timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
