"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a whole group in one task's memory and interpolates in floating point.
This module counts the rows per group first. Small groups are collected and sorted as arrays, which
is several times faster than sorting rows. Large groups are never fully sorted or shuffled: a
histogram locates the narrow bins containing the quantiles, and only those values are examined.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    lit,
    log1p,
    signum,
    sort_array,
    when,
    xxhash64,
)

from brickwatch.operators.ranking import with_running_totals
from brickwatch.operators.relational import broadcast_if_small, lookup, union_all
from brickwatch.runtime import checkpoint

# Maximum number of values per group to collect into an array.
MAX_ARRAY_SIZE = 250_000

# Maximum number of large-group keys to collect. Above this, all groups are treated as large.
MAX_LISTED_GROUPS = 50_000

# Histogram bin width, relative to the values in the bin.
BIN_WIDTH = 0.01

Fractions = Mapping[str, float]


class _QuantileSpec(NamedTuple):
    """The arguments of :func:`exact_quantiles`."""

    keys: Sequence[str]
    value: str
    fractions: Fractions
    sums: Mapping[str, str]
    pool: Callable[[DataFrame], DataFrame] | None

    def partial_sums(self) -> list[Column]:
        sums = [F.sum(source).alias(name) for name, source in self.sums.items()]
        return [count("*").alias("occurrences"), *sums]

    def merged_sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in ("occurrences", *self.sums)]


def _position(size: Column, fraction: float) -> tuple[Column, int]:
    """Return a quantile's 0-based index in ``size`` sorted values as (numerator, denominator)."""
    numerator, denominator = Decimal(str(fraction)).as_integer_ratio()
    return (size - 1) * numerator, denominator


def _interpolate(lower: Column, upper: Column, size: Column, fraction: float) -> Column:
    numerator, denominator = _position(size, fraction)
    if denominator == 1:
        return lower
    weight = (numerator % denominator).cast("decimal(7,0)") * lit(
        1 / Decimal(denominator)
    )
    return lower + (upper - lower) * weight


def _with_running_count(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the inclusive running count (``_through``) and total count (``_size``) per group."""
    window = Window.partitionBy(*keys).orderBy(value)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "_through": F.sum("occurrences").over(running),
            "_size": F.sum("occurrences").over(full),
        }
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``value`` per group."""
    return df.groupBy(*keys, value).agg(count("*").alias("occurrences"))


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Fractions,
    *aggregates: Column,
) -> DataFrame:
    """Compute the named quantiles per group for a low-cardinality column, such as days.

    Args:
        counts: :func:`value_counts` of non-null values. A value may appear in several rows.
        fractions: Mapping of output column to quantile, such as ``{"median": 0.5}``.
    """
    running = _with_running_count(counts, keys, value)
    return running.groupBy(*keys).agg(
        *_quantile_aggregates(value, fractions), *aggregates
    )


def quantiles_for_few_groups(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Fractions,
    *aggregates: Column,
) -> DataFrame:
    """Like :func:`quantiles_from_counts`, for a few groups with values of any cardinality.

    Each group is sorted across many tasks. ``aggregates`` may reference ``group_mean``.
    """
    weighted = counts.withColumn("mass", col(value) * col("occurrences"))
    running = with_running_totals(weighted, ["occurrences", "mass"], [col(value)], keys)
    helper_cols = {
        "_through": col("running_occurrences"),
        "_size": col("total_occurrences"),
        "group_mean": col("total_mass") / col("total_occurrences"),
    }
    grouped = running.withColumns(helper_cols).groupBy(*keys)
    return grouped.agg(*_quantile_aggregates(value, fractions), *aggregates)


def _quantile_aggregates(value: str, fractions: Fractions) -> list[Column]:
    """Build one aggregate expression per quantile. Requires ``_through`` and ``_size`` columns."""

    def build_quantile(fraction: float) -> Column:
        numerator, denominator = _position(col("_size"), fraction)
        lower = when(col("_through") * denominator > numerator, col(value))
        upper = when((col("_through") - 1) * denominator >= numerator, col(value))
        return _interpolate(F.min(lower), F.min(upper), F.max("_size"), fraction)

    return [
        build_quantile(fraction).alias(name) for name, fraction in fractions.items()
    ]


def _quantile_of_array(values: Column, fraction: float, value_type: str) -> Column:
    size = array_size(values).cast("bigint")
    numerator, denominator = _position(size, fraction)
    lower, upper = (
        get(values, round_fn(numerator / denominator).cast("int")).cast(value_type)
        for round_fn in (floor, ceil)
    )
    return _interpolate(lower, upper, size, fraction)


def _quantiles_by_sorted_arrays(rows: DataFrame, spec: _QuantileSpec) -> DataFrame:
    keys, value, fractions, _, pool = spec
    # These aggregations sort by their keys, and a leading hash short-circuits most comparisons.
    group_cols = [xxhash64(*keys).alias("_hash"), *keys]
    values = collect_list(col(value).cast("double")).alias("_values")
    groups = rows.groupBy(*group_cols).agg(*spec.partial_sums(), values)
    if pool:
        merged_values = flatten(collect_list("_values")).alias("_values")
        groups = (
            pool(groups).groupBy(*group_cols).agg(*spec.merged_sums(), merged_values)
        )
    value_type = dict(rows.dtypes)[value]
    quantiles = {
        name: _quantile_of_array(col("_values"), fraction, value_type)
        for name, fraction in fractions.items()
    }
    sorted_groups = groups.withColumn("_values", sort_array("_values"))
    return sorted_groups.withColumns(quantiles).drop("_hash", "_values")


def _is_quantile_bin(fraction: float) -> Column:
    """Check whether a histogram bin contains either of the two values bracketing a quantile."""
    numerator, denominator = _position(col("_size"), fraction)
    index_before = col("_through") - col("occurrences") - 1
    index_after = col("_through")
    return (index_before * denominator < numerator) & (
        numerator < index_after * denominator
    )


def _quantiles_by_histogram(rows: DataFrame, spec: _QuantileSpec) -> DataFrame:
    keys, value, fractions, _, pool = spec
    double_value = col(value).cast("double")
    bin_keys = [*keys, "_band"]
    bin_id = floor(signum(double_value) * log1p(F.abs(double_value)) / BIN_WIDTH)
    binned = rows.withColumn("_band", bin_id)
    min_value = F.min(value).alias(value)
    bins = binned.groupBy(*bin_keys).agg(*spec.partial_sums(), min_value)
    if pool:
        bins = pool(bins).groupBy(*bin_keys).agg(*spec.merged_sums(), min_value)
        binned = pool(binned)
    has_quantile = reduce(operator.or_, map(_is_quantile_bin, fractions.values()))
    histogram = checkpoint(_with_running_count(bins, keys, value))

    quantile_bins = broadcast_if_small(histogram.filter(has_quantile).select(*bin_keys))
    candidates = lookup(binned, quantile_bins, bin_keys, "left_semi", match_nulls=True)
    # Only the count matters for the other bins, so each is represented by its minimum value.
    bin_counts = histogram.withColumn(
        "occurrences", when(~has_quantile, col("occurrences"))
    )
    counts = union_all([bin_counts, value_counts(candidates, keys, value)])
    return quantiles_from_counts(counts, keys, value, fractions, *spec.merged_sums())


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Fractions,
    sums: Mapping[str, str] | None = None,
    pool: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per group with its ``row_count``, the named quantiles and the named sums.

    Args:
        value: Non-null numeric column of up to 15 digits. Quantiles of integers and decimals are
            exact.
        fractions: Mapping of output column to quantile, such as ``{"median": 0.5}``.
        sums: Mapping of output column to the input column to sum.
        pool: Replicates each row of a partial result under the keys of every group it belongs to,
            such as overlapping periods. It must not change the first key.
    """
    spec = _QuantileSpec(keys, value, fractions, sums or {}, pool)
    # Groups that share their first key may be pooled, so they must use the same strategy.
    first_key = col(keys[0])
    large_groups = rows.groupBy(*keys).count().filter(col("count") > MAX_ARRAY_SIZE)
    large_keys = [
        row[0] for row in large_groups.select(first_key).take(MAX_LISTED_GROUPS + 1)
    ]
    if not large_keys:
        result = _quantiles_by_sorted_arrays(rows, spec)
    elif len(large_keys) > MAX_LISTED_GROUPS:
        result = _quantiles_by_histogram(rows, spec)
    else:
        in_large_keys = first_key.isin(sorted(set(large_keys) - {None}))
        if None in large_keys:
            is_large = in_large_keys | first_key.isNull()
            is_small = ~in_large_keys & first_key.isNotNull()
        else:
            is_large = in_large_keys
            is_small = ~in_large_keys | first_key.isNull()
        # Large groups are read twice, so checkpoint the required columns to avoid a second scan.
        required_cols = dict.fromkeys([*keys, value, *spec.sums.values()])
        small_df = rows.filter(is_small)
        large_df = checkpoint(rows.filter(is_large).select(*required_cols))
        result = _quantiles_by_sorted_arrays(small_df, spec).unionByName(
            _quantiles_by_histogram(large_df, spec)
        )
    return result.withColumnRenamed("occurrences", "row_count")
