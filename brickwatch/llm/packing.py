"""Vector best-fit packing of documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared chunk
lengths). Chunks are placed longest first. Among the sequences where it fits in every dimension, a
chunk is assigned to the one that minimizes the weighted norm of the residual capacities
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from brickwatch.llm import batches, corpus, tokenizing


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single training sequence.

    Attributes:
        attention: Maximum attention cost. Defaults to the cost of one full-length chunk.
        weights: Weights for the normalized residual token, document and attention capacities.
            Unused tokens drive the sequence count, so the other two only break near-ties.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if self.limits().min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be positive and weights must not be negative"
            )

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits as a vector."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.float64)


def chunk_documents(
    docs: DataFrame,
    max_tokens: int = 1024,
    *,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` chunks.

    ``end_id`` is appended to each document, so null or empty text yields a one-token chunk. Only
    documents longer than ``max_tokens`` are split: the first chunk holds the remainder and the rest
    have exactly ``max_tokens`` tokens. ``ids`` holds little-endian unsigned 32-bit integers. Null
    ids and duplicate rows get no special handling.
    """
    encoder = tokenizing.broadcast_encoder(docs.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder().encode(batch["text"], end_id)
        counts = -(-np.diff(offsets) // max_tokens)
        doc_idx, chunk_idx = batches.expand_counts(counts)
        bounds = np.append(
            0, offsets[doc_idx + 1] - (counts[doc_idx] - 1 - chunk_idx) * max_tokens
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_idx],
            "length": np.diff(bounds),
            "ids": tokenizing.serialize_token_ids(ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return batches.map_text_batches(
        corpus.select_texts(docs), chunk_batch, schema, batches.ARROW_BATCH_BYTES
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 2**15,
) -> DataFrame:
    """Pack ``chunks`` by ``length``, adding ``sequence_id`` and ``offset`` to every row.

    Chunks are shuffled by hash, so each pool is a representative sample of lengths even if one
    source dominates. Pools are packed independently, and no chunk is dropped. Ties go to the
    sequence opened first. A chunk that alone exceeds a capacity gets its own sequence, a null
    length counts as 0, and existing ``sequence_id`` and ``offset`` columns are replaced.

    Args:
        pool_size: Number of chunks packed together. Larger pools pack slightly tighter, but each
            task holds one pool in memory and the time per chunk grows with the pool size.
    """
    chunks = chunks.drop("sequence_id", "offset")
    batches.limit_arrow_batches(chunks.sparkSession)
    # The order depends only on row contents, so packing is deterministic across task retries.
    shuffled = (
        chunks.select(struct("*").alias("piece"), xxhash64("*").alias("draw"))
        .repartition("draw")
        .sortWithinPartitions("draw")
        .select(
            "piece",
            coalesce(col("piece.length").cast("long"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("number"),
        )
    )

    def pack_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pool in batches.rebatch_rows(record_batches, pool_size):
            head_indices, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
            assignments = {
                "sequence_id": pool["number"].take(head_indices),
                "offset": offsets,
            }
            yield from pa.table({"piece": pool["piece"], **assignments}).to_batches()

    schema = (
        StructType([shuffled.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return shuffled.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, ids, doc_ids, lengths)`` per sequence."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per chunk, the index of its sequence's first chunk and its offset in the sequence."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        np.float64
    )
    head_indices = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)

    # No two chunks over half the token limit fit together, so each opens a sequence with no search.
    order = np.argsort(-lengths, kind="stable")
    is_long = 2 * lengths[order] > capacity.tokens
    open_sequences = order[is_long & (lengths[order] < capacity.tokens)].tolist()
    residuals = np.empty((3, len(lengths)))
    residuals[:, : len(open_sequences)] = (limits - demands[open_sequences]).T

    for chunk_idx in order[~is_long]:
        demand = demands[chunk_idx]
        candidates = np.flatnonzero(residuals[0, : len(open_sequences)] >= demand[0])
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            remaining.min(axis=0) >= 0, weights @ (remaining * remaining), np.inf
        )
        if len(candidates) and norms[best := norms.argmin()] < np.inf:
            sequence_idx = candidates[best]
            head_indices[chunk_idx] = open_sequences[sequence_idx]
            offsets[chunk_idx] = capacity.tokens - residuals[0, sequence_idx]
            residuals[:, sequence_idx] = remaining[:, best]
        else:
            residuals[:, len(open_sequences)] = limits - demand
            open_sequences.append(chunk_idx)
    return head_indices, offsets
