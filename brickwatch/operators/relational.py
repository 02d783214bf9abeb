"""General relational operators designed to stay fast and balanced under key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from brickwatch.functions.headers import column

MAX_BROADCAST_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_pushdown_barrier(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into each
    predicate, which would parse the same text several times. Pushdown stops at a generator.
    """
    packed = struct(*map(column, values))
    computed = df.withColumns(dict(values)).withColumn(
        "_computed", explode(array(packed))
    )
    unpacked = {name: col("_computed")[name] for name in values}
    return computed.withColumns(unpacked).drop("_computed")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` and add a broadcast hint if it is small enough.

    This scans ``df``, so it should be cheap to read. Without the hint, Spark learns the size only
    after it has shuffled the other side of the join.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``dimension`` (few rows per key).

    Dimensions here grow with the data, so there is no broadcast hint: Spark broadcasts one only if
    it is small enough. Otherwise AQE's skew join optimization splits a hot key across tasks, but
    only if both sides come directly from a shuffle. A dimension just aggregated by ``keys`` would
    reuse its partitioning and prevent that optimization. Adding the hash of the keys to the join
    condition forces a separate shuffle.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to use null-safe equality. By default null keys never match.
    """
    key_types = dict(facts.dtypes)
    dim_keys = {key: col(f"_{key}").cast(key_types[key]) for key in keys}
    conditions = [xxhash64(*keys) == xxhash64(*dim_keys.values())]
    conditions += [
        col(key).eqNullSafe(dim_key) if match_nulls else col(key) == dim_key
        for key, dim_key in dim_keys.items()
    ]
    key_aliases = {key: f"_{key}" for key in keys}
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop(*key_aliases.values())


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ascending ``order_by``.

    Partial aggregation reduces duplicates to one row per key and task before the shuffle.
    """
    payload = struct(*(column(name) for name in df.columns if name != key))
    # The aggregation sorts by its keys, and hashes compare faster than ids with a common prefix.
    grouped = df.groupBy(xxhash64(key), key)
    return grouped.agg(min_by(payload, struct(*order_by)).alias("_first")).select(
        key, "_first.*"
    )
