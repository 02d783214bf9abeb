"""Encoder optimizations produce the same token IDs as the reference tokenizer."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brickwatch.llm.tokenizing import TokenEncoder
from tests.llm.support import token_ids, tokenizer_path

FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\n\n", "\t", " ", " ", "　", "\x85", "\x1c", "\x00"),
    *(
        "the",
        "The",
        "'s",
        "'",
        "ll",
        "42",
        ".",
        ",",
        "...",
        "!?",
        "é",
        "ß",
        "字",
        "😀",
        "«",
    ),
    *("<", "<|endoftext|>", "|>"),
]


@cache
def encoder(name):
    return TokenEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6)
)
def test_encoded_ids_match_full_text_tokenization(name, texts):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    ids, offsets = encoder(name).encode(column, end_id=7)
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [token_ids(text, name) + [7] for text in texts]
