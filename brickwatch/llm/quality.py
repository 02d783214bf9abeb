"""Document quality scoring with k-nearest neighbours (k-NN) over latent semantic analysis (LSA).

Features are hashed tokens (words and symbol sequences) and token shapes, which generalize to unseen
words and languages. The IDF weights and LSA projection (Deerwester et al., 1990) are fitted on a
bounded sample of labelled documents, which is broadcast. Each batch of documents is then compared
with every training example, so the search is exact and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from brickwatch.llm import batches, corpus, words

_BLANK, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)
_MAX_SHAPE_LENGTH = 12

# Feature layout: token shapes (first character type, last character type, length), then the same
# shapes for tokens that repeat one of the previous two tokens, then the hash buckets.
_NUM_SHAPES = 16 * _MAX_SHAPE_LENGTH
_HASHED_TERM_OFFSET = 2 * _NUM_SHAPES


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and the labelled training examples embedded with it.

    Attributes:
        projection: IDF-weighted projection matrix of shape ``(n_terms, dimensions)``.
        examples: L2-normalized embeddings of shape ``(n_examples, dimensions)``.
        labels: Each example's label, from 0 to 1.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4096,
    n_terms: int = 2048,
    dimensions: int = 64,
) -> QualityModel:
    """Fit the model on documents that have a ``quality`` of 0 or 1 in ``labels``.

    Null labels, null ids and texts without terms are dropped. Conflicting labels for an id are
    averaged, and duplicate ids are resolved by keeping the lexicographically largest text.

    Args:
        max_examples: Maximum number of training examples, sampled by id hash. Together with
            ``n_terms``, it bounds the amount of data collected or broadcast.
    """
    if n_terms <= _HASHED_TERM_OFFSET:
        raise ValueError(f"n_terms must be over {_HASHED_TERM_OFFSET}")
    texts = corpus.select_texts(docs)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    grouped_sample = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    get_counter = batches.broadcast_resource(docs.sparkSession, TermCounter, n_terms)

    def vectorize(batch: pa.RecordBatch) -> dict:
        vectors = get_counter().vectors(batch["text"].to_pylist()).astype("<f2")
        serialized = pa.array([vector.tobytes() for vector in vectors], pa.binary())
        return {"doc_id": batch["doc_id"], "label": batch["label"], "terms": serialized}

    training_texts = grouped_sample.agg(F.max("text").alias("text"))
    vectorized = batches.map_text_batches(
        training_texts, vectorize, "doc_id long, label double, terms binary"
    )
    examples = vectorized.toArrow().sort_by("doc_id")
    term_matrix = np.frombuffer(b"".join(examples["terms"].to_pylist()), "<f2").reshape(
        -1, n_terms
    )
    has_terms = term_matrix.any(axis=1)
    term_matrix = term_matrix[has_terms].astype(np.float32)
    projection = _fit_lsa_projection(term_matrix, dimensions)
    example_labels = examples["label"].to_numpy()[has_terms].astype(np.float32)
    return QualityModel(
        projection, _normalize_rows(term_matrix @ projection), example_labels
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row of ``docs``, based only on its full text.

    The score is the mean label of the nearest neighbours, weighted by cosine similarity and
    including ties with the k-th neighbour. Null or blank text scores 0. A text with no similar
    example falls back to the mean label, or 0.5 if the model has no examples. Null ids and
    duplicate rows are preserved.
    """
    spark = docs.sparkSession
    get_counter = batches.broadcast_resource(spark, TermCounter, len(model.projection))
    get_model = batches.broadcast_resource(
        spark, QualityModel, model.projection, model.examples, model.labels
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        term_matrix = get_counter().vectors(batch["text"].to_pylist())
        scores = _predict_knn(
            _normalize_rows(term_matrix @ get_model().projection),
            get_model(),
            neighbours,
        )
        return {
            "doc_id": batch["doc_id"],
            "score": np.where(term_matrix.any(axis=1), scores, 0.0),
        }

    return batches.map_text_batches(
        corpus.select_texts(docs), score_batch, "doc_id long, score double"
    )


class TermCounter:
    """Vectorizes texts as square-root-scaled term counts."""

    def __init__(self, n_terms: int):
        self._n_terms = n_terms
        self._hasher = words.SpanHasher()
        self._kinds = np.select(
            [
                words.build_character_table(c)
                for c in (r"\s", r"\p{Lu}", words.LETTERS, r"\p{N}")
            ],
            [_BLANK, _UPPER, _LOWER, _DIGIT],
            _SYMBOL,
        ).astype(np.uint8)

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        """Return a document-term matrix of shape ``(len(texts), n_terms)``."""
        code_points, offsets = words.to_code_points(texts)
        char_types = self._kinds.take(code_points)
        token_types = (char_types > _BLANK).view(np.uint8) + (char_types == _SYMBOL)
        boundaries = np.flatnonzero(token_types[1:] != token_types[:-1]) + 1
        start_indices = np.flatnonzero(token_types[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        type_pairs = (4 * (char_types[starts] - 1) + (char_types[ends - 1] - 1)).astype(
            np.int64
        )
        shapes = (
            type_pairs * _MAX_SHAPE_LENGTH
            + np.minimum(ends - starts, _MAX_SHAPE_LENGTH)
            - 1
        )
        hashes = self._hasher.load(code_points).spans(starts, ends)
        buckets = ((hashes >> 32) * (self._n_terms - _HASHED_TERM_OFFSET) >> 32).astype(
            np.int64
        )
        n_tokens = np.diff(np.searchsorted(starts, offsets))
        row_offsets = np.repeat(np.arange(len(texts)) * self._n_terms, n_tokens)
        is_repeat = np.zeros(len(row_offsets), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
                row_offsets[lag:] == row_offsets[:-lag]
            )

        flat_indices = [
            row_offsets + shapes + _NUM_SHAPES * is_repeat,
            row_offsets + _HASHED_TERM_OFFSET + buckets,
        ]
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * self._n_terms
        )
        return np.sqrt(counts.reshape(len(texts), self._n_terms), dtype=np.float32)


def _fit_lsa_projection(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit an IDF-weighted projection by randomized SVD of the TF-IDF matrix (Halko et al., 2011)."""
    n_examples, n_terms = term_matrix.shape
    if not n_examples:
        return np.zeros((n_terms, 0), np.float32)
    idf = 1 + np.log(
        (1 + n_examples) / (1 + np.count_nonzero(term_matrix, axis=0)), dtype=np.float32
    )
    tfidf = _normalize_rows(term_matrix * idf)
    basis = np.random.default_rng(0).standard_normal(
        (n_terms, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    components = np.linalg.svd(tfidf @ basis, full_matrices=False).Vh[:dimensions]
    return idf[:, None] * (basis @ components.T)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.examples.T
    kth_index = max(len(model.labels) - neighbours, 0)
    thresholds = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, kth_index, None], 1e-6
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= thresholds), len(model.labels)
    )
    weights = similarities[rows, neighbour_indices]
    weight_sums = np.bincount(rows, weights, len(vectors))
    weighted_label_sums = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(vectors)
    )
    prior = np.full(len(vectors), model.labels.mean(dtype=float))
    return np.divide(weighted_label_sums, weight_sums, out=prior, where=weight_sums > 0)
