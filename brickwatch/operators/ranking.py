"""Exact row numbers, tiles, ranks and running totals over a whole table.

An unpartitioned window would send every row to one task. Instead, a global sort range-partitions
the rows, each partition (*slice*) is numbered or summed independently, and the totals of the
preceding partitions are added as an offset. The sorted partitions are checkpointed because Spark
samples the range boundaries and would pick different ones on each evaluation.

Use ``groups`` for a few very large groups, such as classes or models. For many small groups,
prefer a regular window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from brickwatch.operators.relational import lookup
from brickwatch.runtime import checkpoint

_SLICE_KEYS = ["_group", "_slice"]


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in names]


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[Column], groups: Sequence[str]
) -> DataFrame:
    """Sort and checkpoint ``df``, adding a ``_serial`` that is consecutive within a partition."""
    helper_cols = {
        "_group": struct(*groups) if groups else lit(0),
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*groups, *order_by).withColumns(helper_cols))


def _with_slice_offsets(
    sorted_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's sum over the group's preceding partitions and over the whole group."""
    group_window = Window.partitionBy("_group")
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = sorted_df.groupBy(*_SLICE_KEYS).agg(
        F.min("_serial").alias("_first_serial"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    offsets = totals.select(
        *_SLICE_KEYS,
        "_first_serial",
        *(
            zeroifnull(F.sum(name).over(preceding)).alias(f"_earlier_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
    )
    # Safe to broadcast: sorted groups are contiguous, so there are fewer offset rows than sort
    # partitions plus groups.
    return sorted_df.join(broadcast(offsets), _SLICE_KEYS)


def with_position(
    df: DataFrame, order_by: Sequence[Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (1-based row number within the group by ``order_by``) and ``group_size``."""
    sorted_df = _with_slice_offsets(
        _sort_into_slices(df, order_by, groups), {"rows": lit(1)}
    )
    position = col("_earlier_rows") + col("_serial") - col("_first_serial") + 1
    return sorted_df.select(
        *df.columns, position.alias("position"), col("_all_rows").alias("group_size")
    )


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group."""
    sorted_df = _sort_into_slices(df, order_by, groups)
    sorted_df = _with_slice_offsets(sorted_df, {name: col(name) for name in sum_cols})
    running_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.select(
        *df.columns,
        *(
            (col(f"_earlier_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(col(f"_all_{name}").alias(f"total_{name}") for name in sum_cols),
    )


def with_rank(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` of each row by ascending ``value`` with nulls last."""
    counts = df.groupBy(value).agg(count("*").alias("rows"))
    ranks = with_running_totals(counts, ["rows"], nulls_last(value)).select(
        value, (col("running_rows") - col("rows") + 1).alias(rank_col)
    )
    return lookup(df, ranks, [value], match_nulls=True)


def _tile(position: Column, size: Column, num_tiles: int) -> Column:
    """Return the tile of ``position`` among ``size`` rows. The first tiles get the remainder."""
    tile_ends = [
        floor(size / num_tiles) * tile + least(size % num_tiles, lit(tile))
        for tile in range(1, num_tiles)
    ]
    return sum(((position > end).cast("int") for end in tile_ends), lit(1))


def with_tiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    key: Sequence[str],
    num_tiles: int = 4,
) -> DataFrame:
    """Add one column per measure that assigns rows to equal-sized buckets, like SQL's ``NTILE``.

    Measures sort ascending with nulls last. The unique ``key`` breaks ties, so even a heavily
    skewed value is spread across many partitions. Multiple measures share a single sort, which
    shuffles only the key and the values.
    """
    tile = _tile(col("position"), col("group_size"), num_tiles)
    if len(measures) == 1:
        [(name, measure)] = measures.items()
        ranked = with_position(
            df.withColumn("_value", measure), nulls_last("_value", *key)
        )
        return ranked.select(*df.columns, tile.alias(name))

    base_df = checkpoint(df)
    values = posexplode(array(*measures.values())).alias("_measure", "_value")
    ranked = with_position(
        base_df.select(*key, values), nulls_last("_value", *key), ["_measure"]
    )
    tiles_by_key = ranked.groupBy(*key).agg(
        *(
            F.max(when(col("_measure") == index, tile)).alias(name)
            for index, name in enumerate(measures)
        )
    )
    return lookup(base_df, tiles_by_key, key, match_nulls=True)


def top_ranked(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank_col``.

    Each task keeps only its local top ``k`` rows, and the window runs over only the final ``k``.
    """
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
