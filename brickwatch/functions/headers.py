"""Helpers for header names, as Python strings (a file's schema) or as column values."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    btrim,
    col,
    get,
    lit,
    lower,
    regexp_replace,
)

# Word separators in a header name.
_SEPARATOR_PATTERN = r"[\s\-/()_]+"


def normalize_header(header: str) -> str:
    """``Extent (Sqft)`` becomes ``extent_sqft``. Dots stay."""
    return re.sub(_SEPARATOR_PATTERN, "_", header.lower()).strip("_")


def normalize_header_value(header: Column) -> Column:
    """Apply the :func:`normalize_header` rules to a column of header names."""
    return btrim(
        regexp_replace(lower(header), f"(?U){_SEPARATOR_PATTERN}", "_"), lit("_")
    )


def deduplicate_column_names(names: Iterable[str | None]) -> list[str]:
    """Fill in missing names and suffix later duplicates (case-insensitive) with their position."""
    result, seen = [], set()
    for position, name in enumerate(names, start=1):
        name = name or f"col_{position}"
        while name.lower() in seen:
            name = f"{name}_{position}"
        seen.add(name.lower())
        result.append(name)
    return result


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def find_header_position(headers: Column, candidates: Sequence[str]) -> Column:
    """Return the 1-based position in ``headers`` of the first matching candidate, or null."""
    matches = array_intersect(lit(list(candidates)), headers)
    return array_position(headers, get(matches, 0)).cast("int")
