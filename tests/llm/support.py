"""Small synthetic corpora and helpers for the tests."""

import os
import random
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tests.support import table

# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    *(
        "doc",
        "row",
        "version",
        "line",
        "place",
        "term",
        "position",
        "node",
        "load",
        "bucket",
    ),
    *(
        "score",
        "lang_pred",
        "start",
        "length",
        "offset",
        "piece",
        "ids",
        "path",
        "features",
        "a.b",
    ),
)

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "po", "ri"),
    "bb": ("sch", "ber", "ung", "tz", "ei", "öl", "pf", "acht"),
    "cc": ("ра", "но", "ви", "ск", "ой", "де", "лу", "ть"),
}


def generate_text(seed, n_words, language="aa"):
    """Generate text in a synthetic language; different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\n"),
    (903, "?! 42"),
    (904, "𝒳 é 字 😀\x00"),
    (905, generate_text("long", 30_000)),
    (906, generate_text("twice", 30)),
    (906, generate_text("twice", 30)),
    (907, generate_text("one version", 20)),
    (907, generate_text("another version", 20)),
    (None, generate_text("no id", 25)),
    (None, None),
    (-(2**63), "low"),
    (2**63 - 2, "high"),
]


def documents(rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding all ``CLASHING_COLUMNS``."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    padded_rows = [(*row, *["clash"] * len(CLASHING_COLUMNS)) for row in rows]
    return table(
        f"doc_id long, text string, {extra_columns_ddl}", *padded_rows
    ).repartition(num_partitions)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text, name="byte_bpe_50k.json"):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_native_plan(df):
    """Assert the physical plan has no Python operators, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
