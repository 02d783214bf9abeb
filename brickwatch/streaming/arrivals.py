"""Streaming sources for Parquet directories and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from brickwatch.runtime import small_table
from brickwatch.sources import paths
from brickwatch.sources.warehouse import SCAN_OPTIONS, Warehouse
from brickwatch.tables import LOADED_AT, Table

_FILE_COLUMNS = "path string, length bigint, modified bigint"


class SourceChangedError(RuntimeError):
    """Raised when previously streamed rows have been updated or deleted in the source."""


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``input_dir`` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    # Spark would otherwise skip a file that is a week older than the newest one it has seen.
    options["maxFileAge"] = "36500d"
    return (
        spark.readStream.schema(schema)
        .options(**SCAN_OPTIONS, **options)
        .parquet(input_dir)
    )


def replay_as_stream(
    source: Warehouse, table: Table, target: Warehouse, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream, delivering each row exactly once across restarts.

    Each call stages the table's new rows as a numbered increment alongside ``target``, split into
    about ``num_batches`` micro-batches, and writes a manifest of the table's files. Usually only
    added files are read. If a load or merge has rewritten files, a row-level diff is used instead.

    Raises:
        SourceChangedError: If previously delivered rows are no longer in the table. A stream cannot
            retract rows, so a new target is required.
    """
    spark = source.spark
    staging_dir = target.folder("arrivals", table.name)
    schema = source.read(table).schema
    reader = spark.read.schema(schema).options(**SCAN_OPTIONS, recursiveFileLookup=True)
    # The manifest is written last. An increment without one was never streamed and is rewritten.
    num_increments = len(paths.glob_paths(spark, staging_dir, "files/*/_SUCCESS"))
    current_files, processed_files = _list_files(spark, source.path(table)), set()
    if num_increments:
        processed_files = set(
            spark.read.parquet(f"{staging_dir}/files/{num_increments - 1}").collect()
        )

    if current_files != processed_files or not num_increments:
        if processed_files <= current_files:
            new_rows = reader.parquet(
                *sorted(file.path for file in current_files - processed_files)
            )
        else:
            delivered_rows = reader.parquet(
                *(f"{staging_dir}/rows/{i}" for i in range(num_increments))
            )
            new_rows = _get_undelivered_rows(source.read(table), delivered_rows, table)
        writer = new_rows.write.option(
            "maxRecordsPerFile", math.ceil(new_rows.count() / num_batches)
        )
        writer.parquet(f"{staging_dir}/rows/{num_increments}", mode="overwrite")
        manifest = small_table(spark, sorted(current_files), _FILE_COLUMNS)
        manifest.write.parquet(
            f"{staging_dir}/files/{num_increments}", mode="overwrite"
        )
        num_increments += 1
    latest_files = reader.parquet(
        f"{staging_dir}/rows/{num_increments - 1}"
    ).inputFiles()
    return read_parquet_stream(
        spark, f"{staging_dir}/rows", schema, math.ceil(len(latest_files) / num_batches)
    )


def _list_files(spark: SparkSession, path: str) -> set[tuple]:
    """Return each data file's path, size and modification time from Spark's file listing."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return set(
        files.select("path", "length", unix_micros("modificationTime")).collect()
    )


def _get_undelivered_rows(
    current_rows: DataFrame, delivered_rows: DataFrame, table: Table
) -> DataFrame:
    current_rows = current_rows.drop(LOADED_AT)
    delivered_rows = delivered_rows.drop(LOADED_AT)
    if not delivered_rows.exceptAll(current_rows).isEmpty():
        raise SourceChangedError(
            f"Rows of {table.name} have changed since they were streamed; use a new target"
        )
    return current_rows.exceptAll(delivered_rows)
