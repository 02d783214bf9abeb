"""Shared helpers for document tables, in which ids may be null or duplicated.

A document is identified by its id and text. Rows that match on both are duplicates. Rows that
share only an id are versions of a document, ordered by the hash of their text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    xxhash64,
)

from brickwatch.runtime import new_scratch_path

# Equivalent to 16 MB of 64-bit hashes.
MAX_BROADCAST_KEYS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and sizes the task count to the data.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` for each row, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build the null-safe join key ``doc``, a struct of ``(doc_id, version)``."""
    key = struct(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    # Match the type of stored keys, since a cast in the join would add a shuffle.
    return key.cast("struct<doc_id: long, version: long>").alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc, text)`` for each row."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def deduplicate_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc, text)`` per document, with map-side deduplication before the shuffle."""
    return select_keyed_texts(docs).dropDuplicates(["doc"])


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys_df`` by ``doc``. ``keys_df`` should be cheap to read twice.

    If there are few keys, a broadcast semi join filters the documents in the scan stage first.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        versions = broadcast(keys_df.select("doc.version"))
        docs = select_texts(docs).join(
            versions, xxhash64("text") == col("version"), "left_semi"
        )
    return keys_df.join(deduplicate_keyed_texts(docs), "doc")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded_df``, preserving all columns."""
    keys = excluded_df.select("doc")
    if 4 * keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return select_keyed_rows(docs).join(keys, "doc", "left_anti").select("row.*")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``(doc, row)``, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_keyed_rows(docs: DataFrame, *, with_text: bool = True) -> DataFrame:
    """Return one ``(doc, row)`` per document.

    Among duplicates, keep the row whose non-text columns sort first when cast to a string.
    """
    metadata = col("row").withField("text", lit(""))
    row = min_by(col("row") if with_text else metadata, metadata.cast("string"))
    return select_keyed_rows(docs).groupBy("doc").agg(row.alias("row"))


def cv_fold(n_folds: int) -> Column:
    """Assign a cross-validation fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def slice_by_index(values: Column, start: Column, length: Column | int) -> Column:
    """Return up to ``length`` elements of ``values`` from the 0-based ``start``, dropping nulls.

    Inside a lambda, ``slice`` copies the whole array on every call. This reads only the range.
    """
    indices = sequence(start, start + length - 1)
    return array_compact(transform(indices, lambda i: get(values, i)))
