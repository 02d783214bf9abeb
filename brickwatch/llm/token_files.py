"""Storage of a corpus as a single token id stream, in files of directly addressable codes (DACs).

A token store is a directory with data files under ``codes/`` and a Parquet ``manifest`` of each
file's offset in the stream. Tasks write uniquely named files, which become visible to readers only
when Spark commits the manifest. Failed or duplicate task attempts therefore leave only orphan files.

Tasks access the directory through Arrow's file systems (a shared mount, HDFS, S3, GCS or Azure).
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from brickwatch.llm import addressable_codes as codes
from brickwatch.llm import batches, corpus, tokenizing
from brickwatch.operators.relational import lookup
from brickwatch.runtime import checkpoint
from brickwatch.sources import paths

FILE_TOKENS = 2**22

_MANIFEST_COLUMNS = "file string, start long, n_tokens long, n_docs long"


def write_token_files(
    docs: DataFrame,
    store_dir: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
    widths: Sequence[int] = codes.DEFAULT_WIDTHS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize every row of ``docs``, append ``end_id`` and write the tokens in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Null ids sort first, ties on id are broken by
    text hash, and duplicate rows are preserved. An empty table produces an empty store.

    Args:
        store_dir: Output directory. Must not already contain a store.
        tokenizer: Path to a ``tokenizers`` file.
        widths: Bit width of each chunk level.
        file_tokens: Target number of tokens per file. A file is closed after the document that
            reaches this size, so documents are never split across files.
    """
    codes.validate_widths(widths)
    spark = docs.sparkSession
    codes_uri = _resolve_codes_uri(spark, store_dir)
    get_encoder = tokenizing.broadcast_encoder(spark, tokenizer)

    def write_partition(
        text_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _group_into_files(
            _encode_rows(text_batches, get_encoder(), end_id), file_tokens
        ):
            ids = documents["ids"].combine_chunks()
            tokens = ids.flatten().to_numpy()
            offsets = ids.offsets.to_numpy()
            doc_id_col = documents["doc_id"]
            doc_ids = np.ma.MaskedArray(
                doc_id_col.fill_null(0).to_numpy(), doc_id_col.is_null().to_numpy()
            )
            content = codes.encode_file(tokens, offsets - offsets[0], doc_ids, widths)
            entry = {
                "part": documents["part"][0].as_py(),
                "offset": offset,
                "file": _write_encoded_file(codes_uri, content),
                "n_tokens": len(tokens),
                "n_docs": len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += len(tokens)

    batches.limit_arrow_batches(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        corpus.select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_files = sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        write_partition,
        "part long, offset long, file string, n_tokens long, n_docs long",
    )
    _add_global_offsets(checkpoint(written_files)).write.parquet(
        f"{store_dir}/manifest"
    )


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``(file, start, n_tokens, n_docs)`` for each file in the store."""
    return spark.read.schema(_MANIFEST_COLUMNS).parquet(f"{store_dir}/manifest")


def read_token_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document.

    ``start`` is the document's offset in the token stream. ``ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    codes_uri = _resolve_codes_uri(spark, store_dir)

    def read_partition(
        manifest_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            file = _open_encoded_file(codes_uri, entry["file"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(file.doc_ids),
                    "start": entry["start"] + file.offsets[:-1],
                    "n_tokens": np.diff(file.offsets),
                    "ids": tokenizing.serialize_token_ids(
                        file.all_tokens(), file.offsets
                    ),
                }
            )

    # An explicit count stops Spark from coalescing partitions: each small row expands to a whole file.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = read_manifest(spark, store_dir).repartition(n_partitions, "start")
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, store_dir: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct stream ``position``, using random access.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    codes_uri = _resolve_codes_uri(spark, store_dir)

    def fetch_tokens(
        request_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_name = current_file = None
        for batch in request_batches:
            for file_name, rows in batch.to_pandas().groupby("file", sort=False):
                if file_name != current_name:
                    current_name = file_name
                    current_file = _open_encoded_file(codes_uri, file_name)
                tokens = current_file.tokens_at((rows.position - rows.start).to_numpy())
                yield pa.record_batch(
                    {
                        "position": rows.position.to_numpy(),
                        "token_id": tokens.astype(np.int64),
                    }
                )

    # Split the stream into fixed-size bins to turn the range join into an equi-join.
    bins_expr = (
        f"sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})"
    )
    manifest = read_manifest(spark, store_dir).withColumn(
        "stretch", explode(expr(bins_expr))
    )
    requests = positions.select(col("position").cast("long")).distinct()
    requests = requests.withColumn("stretch", expr(f"position div {FILE_TOKENS}"))
    return (
        lookup(requests, manifest, ["stretch"], "inner")
        .where("position >= start and position < start + n_tokens")
        .select("file", "start", "position")
        .repartition("start")
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position long, token_id long")
    )


def _encode_rows(
    text_batches: Iterable[pa.RecordBatch],
    encoder: tokenizing.TokenEncoder,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_text_batches(
        text_batches, batches.ARROW_BATCH_BYTES, max_rows=2**16
    ):
        ids, offsets = encoder.encode(batch["text"], end_id)
        encoded = pa.LargeListArray.from_arrays(offsets, ids)
        yield batch.drop_columns("text").append_column("ids", encoded)


def _group_into_files(
    encoded_batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.Table]:
    """Buffer documents in order and flush a table on reaching ``file_tokens`` or the end of input."""
    buffer, remaining_tokens = [], file_tokens
    for batch in encoded_batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], file_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _add_global_offsets(written_files: DataFrame) -> DataFrame:
    """Convert partition-local file offsets to global ones by adding preceding partitions' tokens.

    The unpartitioned window processes one row per write task, not one per file or document.
    """
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partitions = written_files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    partitions = partitions.select(
        "part", coalesce(F.sum("tokens").over(preceding_window), lit(0)).alias("base")
    )
    start = (col("base") + col("offset")).alias("start")
    return written_files.join(partitions, "part").select(
        "file", start, "n_tokens", "n_docs"
    )


def _resolve_codes_uri(spark: SparkSession, store_dir: str) -> str:
    """Return the fully qualified URI of ``codes/``, so tasks use the same file system as Spark."""
    file_system, path = paths.resolve(spark, f"{store_dir}/codes")
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_encoded_file(codes_uri: str, content: bytes) -> str:
    file_system, path = fs.FileSystem.from_uri(codes_uri)
    file_name = f"{uuid.uuid4().hex}.dac"
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(content)
    return file_name


def _open_encoded_file(codes_uri: str, file_name: str) -> codes.EncodedTokenFile:
    """Open a token file, memory-mapping it if locally mounted and downloading it otherwise."""
    file_system, path = fs.FileSystem.from_uri(codes_uri)
    opener = (
        pa.memory_map
        if urlparse(codes_uri).scheme == "file"
        else file_system.open_input_file
    )
    with opener(f"{path}/{file_name}") as stream:
        return codes.EncodedTokenFile(stream.read_buffer())
