"""FracMinHash document sketches (Broder, 1997; Irber et al., 2022).

A sketch keeps every shingle hash in a fixed fraction of the hash range. Its size therefore grows
with the text, and the sketch of a union is the union of the sketches. Unlike fixed-size sketches,
these can estimate containment between texts of very different lengths, such as a page and a book.

Sketches are sorted hash arrays. Only building them needs a UDF; the rest uses column expressions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    conv,
    count,
    explode,
    explode_outer,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    try_divide,
    when,
)

from brickwatch.llm import batches, corpus, words
from brickwatch.operators.relational import lookup

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches. Only sketches built with the same settings are comparable.

    Attributes:
        shingle_chars: Shingle length in code points. A shorter text is a single shingle.
        scale: Downsampling factor. About one in ``scale`` hashes is kept.
    """

    shingle_chars: int = 16
    scale: int = 32

    @property
    def threshold(self) -> int:
        """The inclusive upper bound of the sampled hash range."""
        return _MAX_HASH // self.scale

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text. Null or empty text gives an empty sketch.

        If every hash exceeds the threshold, the minimum hash is kept as a fallback so that short
        texts remain distinguishable. Containment and merges do not treat that hash as sampled.
        """

        @arrow_udf("array<long>")
        def sketch(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = words.SpanHasher()
            text_batches = (
                pa.record_batch({"text": texts.fill_null("")}) for texts in text_arrays
            )
            for batch in batches.slice_text_batches(text_batches):
                yield self._sketches(batch["text"].to_pylist(), hasher)

        return sketch(text)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of both texts' shingles."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, index: (value <= self.threshold) | (index == 0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; null if none is sampled."""
        has_samples = get(query, 0) <= self.threshold
        return when(
            has_samples, F.size(array_intersect(query, reference)) / F.size(query)
        )

    def _sketches(self, texts: Sequence[str], hasher: words.SpanHasher) -> pa.ListArray:
        size = self.shingle_chars
        code_points, offsets = words.to_code_points(texts)
        n_shingles = max(len(code_points) - size + 1, 0)
        hasher.load(code_points + 1)
        shingle_hashes = (
            hasher.spans(slice(0, n_shingles), slice(size, size + n_shingles)) >> 1
        )
        text_hashes = hasher.spans(offsets[:-1], offsets[1:] - 1) >> 1

        sketches = []
        for i, (text, start) in enumerate(zip(texts, offsets.tolist(), strict=False)):
            if len(text) < size:
                sketches.append(text_hashes[i : i + bool(text)])
                continue
            hashes = shingle_hashes[start : start + len(text) - size + 1]
            sampled = np.sort(hashes[hashes <= max(self.threshold, hashes.min())])
            sketches.append(sampled[np.append(True, sampled[1:] != sampled[:-1])])
        sketch_offsets = batches.lengths_to_offsets(
            np.array([len(sketch) for sketch in sketches])
        )
        values = np.concatenate(sketches).view(np.int64)
        return pa.ListArray.from_arrays(sketch_offsets.astype(np.int32), values)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Two empty sketches score 1.0."""
    n_common = F.size(array_intersect(left, right))
    return coalesce(
        try_divide(n_common, F.size(left) + F.size(right) - n_common), lit(1.0)
    )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a comma-separated string of hexadecimal hashes."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a sketch serialized by :func:`to_fingerprint`."""
    hex_hashes = regexp_extract_all(fingerprint, lit("[0-9A-F]+"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def sketch_documents(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return ``(doc_id, sketch)`` for every row. Null ids and duplicate rows are preserved."""
    batches.limit_arrow_batches(docs.sparkSession)
    return corpus.select_texts(docs).select(
        "doc_id", sketcher.sketch("text").alias("sketch")
    )


def estimate_corpus_containment(
    sketches: DataFrame, reference: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate each document's containment in the reference corpus, as ``(doc_id, containment)``.

    Both inputs use the output schema of :func:`sketch_documents`. The reference is exploded to one
    row per distinct hash, so it can be of any size. Sketches with the same id are merged, and
    containment is null for a document with no sampled shingles.
    """
    sampled = F.filter("sketch", lambda value: value <= sketcher.threshold)
    ref_df = reference.select(
        explode(sampled).alias("hash"), lit(1).alias("found")
    ).distinct()
    query_df = sketches.select(
        "doc_id", explode_outer(sampled).alias("hash")
    ).distinct()
    containment = try_divide(count("found"), count("hash")).alias("containment")
    return lookup(query_df, ref_df, ["hash"]).groupBy("doc_id").agg(containment)
