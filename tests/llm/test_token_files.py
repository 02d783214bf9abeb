"""Token files round-trip losslessly with both sequential and random access."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from brickwatch.llm import addressable_codes as codes
from brickwatch.llm import token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
)
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


def encode_token_ids(ids, widths=codes.DEFAULT_WIDTHS):
    return codes.encode_file(
        ids, np.array([0, len(ids)]), np.ma.MaskedArray([1]), widths
    )


@pytest.mark.parametrize(
    "widths", [codes.DEFAULT_WIDTHS, (8,) * 4, (1, 1, 2, 4, 8, 8, 8)]
)
@pytest.mark.parametrize("size", [1, 63, 64, 512, 513, 200_000])
def test_supports_random_access_to_every_token(widths, size):
    ids = np.random.default_rng(size).integers(0, 150_000, size, np.uint32)
    token_file = codes.EncodedTokenFile(encode_token_ids(ids, widths))
    positions = np.random.default_rng(0).permutation(size)
    assert (token_file.tokens_at(positions) == ids[positions]).all()
    assert (token_file.all_tokens() == ids).all()
    with pytest.raises(IndexError):
        token_file.tokens_at([size])


def test_skewed_ids_compress_below_twelve_bits_per_token():
    ids = (50_000 - np.random.default_rng(0).zipf(1.3, 500_000) % 50_000).astype(
        np.uint32
    )
    assert 8 * len(encode_token_ids(ids)) / len(ids) < 12


def test_rejects_unknown_file_format_and_invalid_widths():
    with pytest.raises(ValueError, match="Not a file"):
        codes.EncodedTokenFile(b"PAR1" * 8)
    with pytest.raises(ValueError, match="widths"):
        codes.validate_widths((8, 8, 3))


@pytest.mark.usefixtures("like_a_cluster")
def test_store_round_trips_all_rows_as_contiguous_stream(spark, tmp_path):
    rows = [(i * 37 % 101, generate_text(i, i)) for i in range(101)] + EDGE_CASE_ROWS
    store_dir = str(tmp_path / "a store")
    token_files.write_token_files(documents(rows), store_dir, file_tokens=500)
    # Simulate an orphan file left by a failed task and not listed in the manifest.
    Path(store_dir, "codes", "stray.dac").write_bytes(b"cut sh")
    assert token_files.read_manifest(spark, store_dir).count() > 16

    stored = sorted(
        token_files.read_token_files(spark, store_dir).collect(), key=lambda r: r.start
    )
    expected = Counter((doc_id, (*token_ids(text), 0)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored)
        == expected
    )
    ordered_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *ordered_ids]
    stream = []
    for row in stored:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids) // 4)
        stream += unpack_token_ids(row.ids)

    positions = [*range(0, len(stream) - 1, 97), len(stream) - 1]
    positions_df = table(
        "position long", *((p,) for p in [*positions, 0, -1, len(stream), None])
    )
    assert values(token_files.read_tokens_at(positions_df, store_dir)) == [
        (p, stream[p]) for p in positions
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    token_files.write_token_files(documents([]), str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0
