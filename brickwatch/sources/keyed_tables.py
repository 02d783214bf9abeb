"""Incremental appends and upserts whose cost scales with the batch rather than the table.

Each key belongs to exactly one segment (a key-range partition). A batch reads only the segments
covering its keys and rewrites only those with changed rows, in a single write. New rows are merged
into existing segments, so small batches create no small partitions. Oversized segments are split.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from brickwatch.runtime import checkpoint
from brickwatch.sources import paths, segments
from brickwatch.sources.segments import SEGMENT_COLUMN
from brickwatch.sources.warehouse import Warehouse
from brickwatch.tables import Table

MAX_SEGMENT_BYTES = 2**30


def incoming(name: str) -> Column:
    """Reference a column of the source row in a merge."""
    return col(f"incoming.{name}")


def stored(name: str) -> Column:
    """Reference a column of the matching target row in a merge."""
    return col(f"stored.{name}")


class KeyedTable:
    """A warehouse table with a unique key that supports appends and upserts.

    Key matching is null-safe. A table that is only ever overwritten has one unsorted segment.
    Opening it with this class splits it into key ranges of at most ``max_segment_bytes``, which
    later loads preserve.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        max_segment_bytes: int = MAX_SEGMENT_BYTES,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.table = table
        self.path = warehouse.path(table)
        self.max_segment_bytes = max_segment_bytes
        self._same_key = [stored(name).eqNullSafe(incoming(name)) for name in table.key]
        segments.recover_interrupted_writes(self.spark, self.path)
        self._split_large(segments.list_segments(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.warehouse.read(self.table)

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Initialize the table only if it does not exist, so reruns preserve later changes."""
        if not self.warehouse.exists(self.table):
            self.warehouse.replace(self.table, build_initial_df())
            self._split_large([segments.FIRST_SEGMENT])

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return a snapshot of the rows in ``batch_df`` whose keys are not yet in the table."""
        source_df, candidate_segments = self._locate(batch_df)
        existing_df = self._rows_of(candidate_segments).join(
            source_df, self._same_key, "left_semi"
        )
        return checkpoint(
            source_df.join(existing_df, self._same_key, "left_anti").drop(
                SEGMENT_COLUMN
            )
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows with new keys. Table columns missing from ``df`` are set to null."""
        extra_columns = set(df.columns) - set(self._schema.names)
        self.merge(df.drop(*extra_columns), update_when=lit(False))

    def merge(
        self,
        changes_df: DataFrame,
        update_when: Column,
        updates: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert ``changes_df`` into the table by key, like SQL's ``MERGE``.

        Args:
            changes_df: At most one row per key. Table columns that it omits keep their values.
            update_when: The update condition, built from :func:`incoming` and :func:`stored`.
            updates: Per-column expressions that override the incoming values in updated rows.
        """
        if not self.warehouse.exists(self.table):
            self.start_with(lambda: changes_df)
            return
        source_df, candidate_segments = self._locate(changes_df)
        column_types = {field.name: field.dataType for field in self._schema}
        if extra_columns := set(changes_df.columns) - set(column_types):
            raise ValueError(
                f"Cannot merge into {self.table.name}: it lacks {sorted(extra_columns)}"
            )

        is_insert = stored(SEGMENT_COLUMN).isNull()
        is_update = incoming(SEGMENT_COLUMN).isNotNull() & update_when
        joined_df = source_df.join(
            self._rows_of(candidate_segments), self._same_key, "left"
        )
        changed_segments = _collect_segment_names(
            joined_df.filter(is_insert | is_update), incoming(SEGMENT_COLUMN)
        )
        if not changed_segments:
            return

        values = {name: stored(name) for name in column_types}
        source_values = {name: incoming(name) for name in source_df.columns}
        for name, value in (source_values | dict(updates or {})).items():
            insert_case = when(is_insert, source_values.get(name))
            values[name] = insert_case.when(is_update, value).otherwise(stored(name))
        merged_df = (
            self._rows_of(changed_segments)
            .join(
                source_df.filter(col(SEGMENT_COLUMN).isin(changed_segments)),
                self._same_key,
                "full",
            )
            .select(
                *(
                    values[name].cast(dtype).alias(name)
                    for name, dtype in column_types.items()
                )
            )
        )
        self._write(merged_df, len(changed_segments))
        self._split_large(changed_segments)

    def _locate(self, batch_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``batch_df`` with a segment assigned to each row, and the segments to scan."""
        all_segments = segments.list_segments(self.spark, self.path)
        if not all_segments:
            raise ValueError(
                f"{self.path} has no segments; store it with Warehouse.replace first"
            )
        segmented_df = checkpoint(
            segments.with_segment(batch_df, self.table.key, all_segments)
        )
        candidates = (
            _collect_segment_names(segmented_df, col(SEGMENT_COLUMN))
            if len(all_segments) > 1
            else all_segments
        )
        return segmented_df.alias("incoming"), candidates or all_segments[:1]

    @cached_property
    def _schema(self) -> StructType:
        first_segment_path = segments.folder(self.path, segments.FIRST_SEGMENT)
        return (
            self.spark.read.option("basePath", self.path)
            .parquet(first_segment_path)
            .schema
        )

    def _rows_of(self, segment_names: Sequence[str]) -> DataFrame:
        """Read the given segments without listing the files of any others."""
        folders = [segments.folder(self.path, segment) for segment in segment_names]
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*folders).alias("stored")

    def _write(self, df: DataFrame, n_segments: int) -> None:
        segments.overwrite_segments(df, self.path, n_segments)
        self.warehouse.refresh_names(self.table)

    def _split_large(self, candidates: Sequence[str]) -> None:
        """Split oversized segments into segments of about half ``max_segment_bytes``."""
        sizes = {
            s: paths.size(self.spark, segments.folder(self.path, s)) for s in candidates
        }
        oversized = [
            segment for segment, size in sizes.items() if size > self.max_segment_bytes
        ]
        if not oversized:
            return
        df = self._rows_of(oversized)
        n_partitions = math.ceil(
            2 * sum(map(sizes.get, oversized)) / self.max_segment_bytes
        )
        names_df = df.select(segments.segment_name_after(self.table.key).alias("name"))
        by_partition = names_df.repartitionByRange(n_partitions, "name").groupBy(
            spark_partition_id()
        )
        # New segments start after a stored key, so each old one keeps a row and gets overwritten.
        if split_points := _collect_segment_names(
            by_partition.agg(F.max("name").alias("name")), col("name")
        )[:-1]:
            new_segments = sorted({*oversized, *split_points})
            self._write(
                segments.with_segment(df, self.table.key, new_segments),
                len(new_segments),
            )


def _collect_segment_names(df: DataFrame, segment: Column) -> list[str]:
    """Collect sorted, distinct segment names (about two per ``max_segment_bytes`` of data)."""
    return sorted(df.agg(collect_set(segment)).first()[0])
