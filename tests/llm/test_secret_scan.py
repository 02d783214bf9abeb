"""Tests for secret scanning. All credentials are randomly generated; none are real."""

import random
import string

import pytest
from pyspark.sql.functions import col, when

from brickwatch.llm import secret_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


def make_secret_candidate(seed):
    """Return a text and its single candidate value, which is a secret if ``seed`` is even."""
    rng = random.Random(seed)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
    )
    digest = f"{rng.getrandbits(160):040x}"
    name = "_".join(rng.choices(secret_scan.DICTIONARY, k=5))
    prefix, value = [
        ("password=", token),
        ("password=", name),
        ('api_token = "', digest),
        ('checksum = "', digest),
        ("", f"ghp_{token}"),
        ("", name),
    ][seed % 6]
    return (
        f"é😀 {generate_text(seed, seed % 20)} {prefix}{value}\n{generate_text(-seed, 5)}",
        value,
    )


@pytest.fixture(scope="module")
def forest(spark):
    candidates_df = secret_scan.find_candidates(
        documents([(i, make_secret_candidate(i)[0]) for i in range(300)])
    )
    label = when(col("doc_id") > 0, col("doc_id") % 2 == 0)
    return secret_scan.train_secret_forest(
        candidates_df.withColumn("is_secret", label), trees=8
    )


def test_detects_held_out_secrets_without_false_positives(forest):
    cases = {doc_id: make_secret_candidate(doc_id) for doc_id in range(1000, 1120)}
    docs_df = documents([(doc_id, text) for doc_id, (text, _) in cases.items()])
    secrets_df = secret_scan.scan_secrets(docs_df, forest, path="path")
    actual = {
        r.doc_id: cases[r.doc_id][0][r.start : r.start + r.length]
        for r in secrets_df.collect()
    }
    assert actual == {
        doc_id: value for doc_id, (_, value) in cases.items() if doc_id % 2 == 0
    }
    assert_native_plan(secrets_df)


def test_candidates_are_assigned_values_and_long_tokens():
    text = "Incomprehensibilities at https://a.io key: 'abcdefgh1' A_VERY_LONG_SETTING=abcdefgh1"
    actual = values(
        secret_scan.find_candidates(documents([(1, text)])), "start", "candidate"
    )
    assert actual == [(44, "abcdefgh1"), (55, "A_VERY_LONG_SETTING"), (75, "abcdefgh1")]


def test_reports_each_secret_once_for_edge_case_rows(forest):
    text, _ = make_secret_candidate(6000)
    rows = [
        (None, text),
        *[(1, text)] * 2,
        (2, f"{generate_text(0, 30_000)} {text}"),
        (3, "a" * 99_999),
    ]
    secrets_df = secret_scan.scan_secrets(documents(rows + EDGE_CASE_ROWS), forest)
    assert values(secrets_df, "doc_id") == [(1,), (2,), (None,)]
    assert secret_scan.scan_secrets(documents([]), forest).count() == 0


def test_training_requires_both_classes():
    schema = (
        "path string, before string, candidate string, after string, is_secret boolean"
    )
    with pytest.raises(ValueError, match="both"):
        secret_scan.train_secret_forest(table(schema, (None, None, "x", None, True)))
