"""Spark runtime utilities for session setup, shared storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins skewed by builder or locality rely on adaptive execution to split the hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid a per-task sort on write, since each task writes only one or a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A full build has more codegen stages than the default cache size of 100, and many repeat.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName("brickwatch").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if base_dir and (
            current_dir is None or urlparse(base_dir).path not in current_dir
        ):
            sc.setCheckpointDir(base_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="brickwatch-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    # Assign new column IDs; otherwise a sorted checkpoint cannot be joined back to its source.
    return df.toDF(*df.columns).checkpoint()


def use_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by its unique ``key`` if it would otherwise use at most half the cores.

    Intended for documents, which compress into a few input splits that are expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], Result]],
    max_workers: int = 6,
) -> dict[str, Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
