"""Sequence packing preserves all tokens, respects capacity limits and keeps padding low."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from brickwatch.llm import packing
from brickwatch.llm.packing import SequenceCapacity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
)
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


def reference_packing(lengths, capacity):
    limits, sequences = capacity.limits(), []

    def remaining_capacity(chunks):
        sizes = lengths[chunks]
        return (limits - [sizes.sum(), len(sizes), (sizes**2).sum()]) / limits

    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        candidates = [
            seq for seq in sequences if remaining_capacity(seq + [chunk]).min() >= 0
        ]
        if candidates:
            best = min(
                candidates,
                key=lambda seq: remaining_capacity(seq + [chunk]) ** 2
                @ capacity.weights,
            )
            best.append(chunk)
        else:
            sequences.append([chunk])
    return sequences


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=2),
        SequenceCapacity(64, 8, 1024, weights=(1, 0.25, 0.5)),
    ],
)
def test_best_fit_packing_matches_reference(capacity):
    lengths = np.random.default_rng(0).geometric(0.05, 250)
    first_chunks, offsets = packing.pack_best_fit(lengths, capacity)
    for chunks in reference_packing(lengths, capacity):
        assert set(first_chunks[chunks]) == {chunks[0]}
        assert (
            offsets[chunks].tolist()
            == (lengths[chunks].cumsum() - lengths[chunks]).tolist()
        )


def test_padding_overhead_is_under_one_percent():
    lengths = np.minimum(np.random.default_rng(0).geometric(1 / 400, 5000), 1024)
    first_chunks, _ = packing.pack_best_fit(lengths, SequenceCapacity())
    assert len(set(first_chunks)) < 1.01 * lengths.sum() / 1024


@pytest.mark.usefixtures("like_a_cluster")
def test_packed_sequences_preserve_all_tokens():
    rows = (
        [(i, generate_text(i, i % 70)) for i in range(200)]
        + [(200, " a" * 127)]
        + EDGE_CASE_ROWS
    )
    chunks_df = packing.chunk_documents(documents(rows), 64)
    packed_df = packing.pack_chunks(
        chunks_df, SequenceCapacity(64, documents=3), pool_size=50
    )
    packed_rows = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(text) + [2]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for chunk_index, end in enumerate(ends):
            expected[
                doc_id,
                chunk_index,
                max(end - 64, 0),
                tuple(ids[max(end - 64, 0) : end]),
            ] += 1
    assert (
        Counter(
            (r.doc_id, r.piece, r.start, tuple(unpack_token_ids(r.ids)))
            for r in packed_rows
        )
        == expected
    )

    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids) // 4,
        )
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.ids) for row in assembled
    } == sequences
    assert all(sum(row.lengths) <= 64 and len(row.doc_ids) <= 3 for row in assembled)


def test_packs_chunks_with_oversized_or_null_lengths():
    chunks_df = table("length int, offset string", (99, "x"), (None, "x"), (8, "x"))
    packed_df = packing.pack_chunks(chunks_df, SequenceCapacity(10))
    assert values(packed_df, "length", "offset") == [(8, 0), (99, 0), (None, 8)]


def test_empty_input_produces_no_sequences():
    assert packing.pack_chunks(packing.chunk_documents(documents([]))).count() == 0
