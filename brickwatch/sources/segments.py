"""Table storage layout: Parquet files range-partitioned by key.

Each partition, or *segment*, is named after its exclusive lower bound, so the directory listing is
the only metadata needed. Segments are written with Spark's dynamic partition overwrite, which
stages the new files and commits them only after every task has succeeded.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    substring,
    when,
)

from brickwatch.sources import paths

logger = logging.getLogger(__name__)

SEGMENT_COLUMN = "segment"
FIRST_SEGMENT = "after_"

# Keys are truncated to this length so that they fit in a folder name once hex-encoded.
_KEY_BYTES = 96


def folder(path: str, segment: str) -> str:
    """Return the partition directory for a segment of the table at ``path``."""
    return f"{path}/{SEGMENT_COLUMN}={segment}"


def list_segments(spark: SparkSession, path: str) -> list[str]:
    """List the segments of the table at ``path`` in key order; empty if it is not segmented."""
    names = (
        child.rpartition(f"/{SEGMENT_COLUMN}=")[2]
        for child in paths.list_children(spark, path)
    )
    return [name for name in names if name.startswith(FIRST_SEGMENT)]


def segment_name_after(key: Sequence[str]) -> Column:
    """Build the name of a segment starting just after a row's key. Names sort in key order."""
    text = concat_ws(
        "\0", *(coalesce(col(name).cast("string"), lit("")) for name in key)
    )
    return concat(
        lit(FIRST_SEGMENT), F.hex(substring(text.cast("binary"), 1, _KEY_BYTES))
    )


def with_segment(
    rows: DataFrame, key: Sequence[str], segments: Sequence[str]
) -> DataFrame:
    """Add each row's segment, found by binary search over the sorted ``segments``."""
    if len(segments) < 2:
        return rows.withColumn(SEGMENT_COLUMN, lit(FIRST_SEGMENT))
    names = from_json(lit(json.dumps(list(segments))), "array<string>")

    def advance(low: Column, step: Column) -> Column:
        return when(
            get(names, low + step) < segment_name_after(key), low + step
        ).otherwise(low)

    steps = lit([2**power for power in reversed(range(len(segments).bit_length()))])
    return rows.withColumn(SEGMENT_COLUMN, names[aggregate(steps, lit(0), advance)])


def overwrite_segments(rows: DataFrame, path: str, n_segments: int) -> None:
    """Overwrite the segments present in ``rows``. If a task fails, no segment is modified."""
    if n_segments > 1:
        # Rebalance to avoid every task writing a small file to every segment.
        rows = rows.hint("rebalance", SEGMENT_COLUMN)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=SEGMENT_COLUMN)


def recover_interrupted_writes(spark: SparkSession, path: str) -> None:
    """Complete any write interrupted by a crash while Spark was committing staged segments."""
    for staging_dir in paths.glob_paths(spark, path, ".spark-staging-*"):
        is_fully_staged = paths.exists(spark, f"{staging_dir}/_SUCCESS")
        if is_fully_staged and not paths.exists(spark, f"{staging_dir}/_RECOVERED"):
            if pending_paths := [
                folder(staging_dir, segment)
                for segment in list_segments(spark, staging_dir)
            ]:
                logger.warning("Completing an interrupted write to %s", path)
                staged_df = spark.read.option("basePath", staging_dir).parquet(
                    *pending_paths
                )
                overwrite_segments(staged_df, path, len(pending_paths))
            paths.touch(spark, f"{staging_dir}/_RECOVERED")
