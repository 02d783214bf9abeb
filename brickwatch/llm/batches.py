"""Run NumPy code over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

# Intermediate arrays use about 40 bytes per character and are fastest when they fit in CPU cache.
SLICE_BYTES = 2**19

Tool = TypeVar("Tool")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already sets a limit.

    Spark's default suits short rows. With documents it buffers far more text than a task needs.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def broadcast_resource(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Broadcast ``args`` and return a lazy getter for ``factory(*args)``, cached per process."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["data"])
        return cache["tool"]

    return get_resource


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows and ``max_bytes`` of ``text``.

    A row larger than ``max_bytes`` gets its own slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_in_budget, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup into tables of ``batch_size`` rows, merging a small remainder into the last table."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while 2 * table.num_rows > 3 * batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to Arrow batch slices of ``df``.

    The ``text`` column must not contain nulls.
    """
    limit_arrow_batches(df.sparkSession)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in slice_text_batches(batches, max_bytes)
        )

    return df.mapInArrow(map_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )
