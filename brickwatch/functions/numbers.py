"""Number parsing and exact arithmetic.

Quartiles and flags are derived from rounded values, so a last-digit error could move a row into
another category. All rounded values are therefore computed without floating point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    get,
    lit,
    regexp_extract_all,
    replace,
    try_divide,
    when,
)

LAKH = 100_000
CRORE = 10_000_000

# A decimal number. Exponent length is capped because rescaling 1e-999999999 would stall a task.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?"

# Fallback for numbers that are zero or underflow to zero, with an exponent of any length.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"[+-]?(?=\.?[0-9])(?:[0-9]*+(?:\.[0-9]*+)?[eE]-|0*+(?:\.0*+)?[eE]\+?)[0-9]++"
)


def _extract_number_text(text: Column, suffix: str = "") -> Column:
    """Return ``text`` without padding and ``suffix`` if the rest is numeric, otherwise null."""
    number_regex, zero_regex = (
        rf"(?U)\A\s*+({p})\s*+{suffix}\s*+\z"
        for p in (_NUMBER_PATTERN, _ZERO_OR_UNDERFLOW_PATTERN)
    )
    # Use null for non-matches: casting an empty string would cost an exception per invalid value.
    number = get(regexp_extract_all(text, lit(number_regex), 1), 0)
    return coalesce(number, when(text.rlike(zero_regex), "0"))


def parse_amount(text: Column, precision: int) -> Column:
    """Parse ``61,20,000``, ``₹ 61.2 L`` or ``6.12E+06`` as a ``decimal(precision, 2)``.

    A trailing ``L`` means lakh. Returns null for other units, non-numeric text and overflow.
    """
    number = _extract_number_text(
        replace(replace(text, lit(",")), lit("₹")), suffix="[Ll]?"
    )
    # Scale 7 in lakhs equals scale 2 in rupees, so both branches are rounded only once.
    from_lakh = number.try_cast(f"decimal({precision},7)") * LAKH
    amount_type = f"decimal({precision},2)"
    is_lakh = text.contains("L") | text.contains("l")
    return when(is_lakh, from_lakh.try_cast(amount_type)).otherwise(
        number.try_cast(amount_type)
    )


def parse_count(text: Column, *, allow_commas: bool, truncate: bool) -> Column:
    """Parse a 32-bit count, truncating or rounding fractions; null if invalid or out of range."""
    if allow_commas:
        text = replace(text, lit(","))
    number = _extract_number_text(text).try_cast("decimal(38,27)")
    return (number if truncate else F.round(number)).try_cast("int")


def round_half_up(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero to ``decimal(18, scale)``, or int if ``scale`` is 0."""
    return F.round(value, scale).cast(f"decimal(18,{scale})" if scale else "int")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers or decimals with exact rounding, returning null on division by zero.

    Rounding needs only one digit beyond ``scale``, which integer division provides at a fraction
    of the cost of full decimal division.
    """
    multiplier = 10 ** (scale + 1)
    scaled_quotient = call_function(
        "div",
        numerator * lit(multiplier).cast("bigint"),
        when(denominator != 0, denominator),
    )
    return round_half_up(scaled_quotient * lit(1 / Decimal(multiplier)), scale)


def percent(part: Column, total: Column, scale: int = 1) -> Column:
    """Return ``100 × part / total`` with exact rounding, or null if ``total`` is zero."""
    return rounded_ratio(part * lit(100).cast("bigint"), total, scale)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or 0 for null input or division by zero."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate the non-null values into an exactly rounded mean."""
    return rounded_ratio(F.sum(value), count(value), scale)


def unrounded_mean(value: Column | str) -> Column:
    """Aggregate into an unrounded double mean, avoiding the limited scale of decimal ``avg``."""
    return try_divide(F.sum(value).cast("double"), count(value))
