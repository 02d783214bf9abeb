"""Read and overwrite Parquet tables under a warehouse root folder.

A table stays readable until its replacement is fully written, and supports one writer at a time.
See :mod:`brickwatch.sources.segments` for the storage layout.
"""

import datetime as dt
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brickwatch.functions.dates import load_timestamp
from brickwatch.runtime import checkpoint, new_scratch_path, run_concurrently
from brickwatch.sources import paths, segments
from brickwatch.sources.segments import SEGMENT_COLUMN
from brickwatch.tables import LOADED_AT, Table

logger = logging.getLogger(__name__)

# To test a pushed-down price range against a row group's dictionary, Parquet hashes every price in
# it, which takes several times as long as the scan. Min/max statistics still prune row groups.
SCAN_OPTIONS = {"parquet.filter.dictionary.enabled": False}


class Warehouse:
    """Parquet tables stored under ``root``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, table: Table) -> str:
        """Return the storage path of ``table``."""
        return f"{self.root}/{table.name}.parquet"

    def folder(self, *names: str) -> str:
        """Return a path under the root for auxiliary files, such as raw snapshots."""
        return "/".join([self.root, *names])

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse for a group of related tables, such as a dashboard's."""
        return Warehouse(self.spark, self.folder(name))

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists and its write completed."""
        path = self.path(table)
        is_incomplete = paths.exists(self.spark, f"{path}/_temporary")
        return not is_incomplete and paths.has_data(self.spark, path)

    def read(self, table: Table, also: str | None = None) -> DataFrame:
        """Read the declared columns plus those in the DDL ``also``; missing columns are null."""
        if not table.columns:
            return self.read_as_stored(table)
        schema_ddl = f"{table.columns}, {also}" if also else table.columns
        reader = self.spark.read.schema(schema_ddl).options(**SCAN_OPTIONS)
        return reader.parquet(self.path(table)).drop(SEGMENT_COLUMN)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read ``table`` with its stored schema, including undeclared columns."""
        return self.spark.read.parquet(self.path(table)).drop(SEGMENT_COLUMN)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return a DataFrame over the written files.

        Raises:
            TypeError: If a column's type differs from the declared schema.
        """
        _check_types(table, df)
        spark, path = self.spark, self.path(table)
        segments.recover_interrupted_writes(spark, path)
        existing_segments = segments.list_segments(spark, path)
        segmented_df = segments.with_segment(df, table.key, existing_segments)
        folders = [
            segments.folder(path, segment)
            for segment in existing_segments or [segments.FIRST_SEGMENT]
        ]
        old_files = {folder: paths.list_children(spark, folder) for folder in folders}
        if not existing_segments and self.exists(table):
            # Files written by another tool have no segments to swap, so materialize the rows first.
            writer = checkpoint(segmented_df).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(path, mode="overwrite", partitionBy=SEGMENT_COLUMN)
        else:
            segments.overwrite_segments(segmented_df, path, len(existing_segments))
        for folder, files in old_files.items():
            if paths.list_children(spark, folder) == files:
                # Dynamic overwrite skips segments that receive no rows, so truncate them here.
                df.limit(0).write.parquet(folder, mode="overwrite")
        self.refresh_names(table)
        return spark.read.schema(df.schema).parquet(path).drop(SEGMENT_COLUMN)

    def keep_fresh(self, table: Table, name: str) -> None:
        """Mark the catalog table ``name`` to be refreshed whenever ``table`` changes."""
        paths.touch(self.spark, self.folder("_names", table.name, name))

    def refresh_names(self, table: Table) -> None:
        """Invalidate the cached file listings for ``table`` in this session's catalog."""
        for marker in paths.list_children(
            self.spark, self.folder("_names", table.name)
        ):
            name = marker.rpartition("/")[2]
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace` concurrently for independent tables, keyed by name."""
        writes = {
            name: partial(self.replace, Table(name), df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def load(
        self,
        table: Table,
        df: DataFrame,
        loaded_at: dt.datetime | None = None,
        *,
        probe: DataFrame | None = None,
    ) -> bool:
        """Overwrite ``table`` with ``df`` plus a load timestamp; return whether it was written.

        Empty input is treated as a failed delivery and leaves an existing table unchanged.

        Args:
            probe: A DataFrame that is empty if and only if ``df`` is, but is cheaper to check.
        """
        if self.exists(table) and (df if probe is None else probe).isEmpty():
            logger.warning("No rows for %s; the stored table stays", table.name)
            return False
        self.replace(table, df.withColumn(LOADED_AT, load_timestamp(loaded_at)))
        return True


def _check_types(table: Table, df: DataFrame) -> None:
    """Validate column types against the declared schema, since a mismatch would break reads."""
    actual = dict(df.dtypes)
    for field in StructType.fromDDL(table.columns) if table.columns else ():
        declared = field.dataType.simpleString()
        if actual.get(field.name, declared) != declared:
            raise TypeError(
                f"{table.name}.{field.name} is {actual[field.name]}, not {declared}"
            )
