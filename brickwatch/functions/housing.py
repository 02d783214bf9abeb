"""Shared business rules for the register: builders, delays, price bounds and market health."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lower, trim, when

# Rupees per square foot. A unit price outside these inclusive bounds is a data entry error.
MIN_UNIT_PRICE = 500
MAX_UNIT_PRICE = 100_000

# Inclusive upper inventory bound of each market health band. Anything higher is oversupply.
INVENTORY_BANDS = {"Undersupplied": 6, "Healthy": 12, "Watch": 18}
OVERSUPPLY_INVENTORY = max(INVENTORY_BANDS.values())

# Builder risk tiers range from 1 (lowest risk) to 4.
HIGH_RISK_TIERS = (3, 4)
CRITICAL_TIER = 4


def builder_key(name: Column | str = "builder_name") -> Column:
    """Return the builder join key used in every table: the trimmed, lowercased name."""
    return lower(trim(name))


def planned_duration_days() -> Column:
    """Return the number of days from a project's registration to its expected completion."""
    return datediff("expected_completion_date", "registration_date")


def delay_days() -> Column:
    """Return the completion delay in days: negative if early, null if a date is missing."""
    return datediff("actual_completion_date", "expected_completion_date")


def is_delayed() -> Column:
    """Return 1 if the project was delivered late, 0 if on time, or null if unknown."""
    return (delay_days() > 0).cast("int")


def has_plausible_price(
    min_price: int = MIN_UNIT_PRICE, max_price: int = MAX_UNIT_PRICE
) -> Column:
    """Check whether a sale's ``price_per_sqft`` is within the inclusive bounds."""
    return col("price_per_sqft").between(min_price, max_price)


def inventory_band(inventory: Column) -> Column:
    """Return the market health band for ``inventory``, or null for null input."""
    bands = [when(inventory <= limit, band) for band, limit in INVENTORY_BANDS.items()]
    return coalesce(*bands, when(inventory > OVERSUPPLY_INVENTORY, "Oversupplied"))
