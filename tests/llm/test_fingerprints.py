"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from brickwatch.llm import fingerprints
from brickwatch.llm.fingerprints import Sketcher
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")

BOOK = generate_text("book", 100_000)
PAGE = generate_text("page", 1500)


def shingles(text):
    return {text[start : start + 16] for start in range(len(text) - 15)}


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (32, 0.06)])
def test_estimates_are_accurate_for_very_different_text_lengths(scale, tolerance):
    pairs = [
        (BOOK[:4000], BOOK),
        (PAGE + BOOK[-9000:], BOOK),
        (PAGE, BOOK),
        (PAGE, PAGE[:6000]),
    ]
    sketcher = Sketcher(scale=scale)
    part = col("part")
    whole = col("whole")
    texts = table(
        "no int, part string, whole string",
        *((i, *pair) for i, pair in enumerate(pairs)),
    )
    sketches = texts.withColumns(
        {"part": sketcher.sketch(part), "whole": sketcher.sketch(whole)}
    )
    estimates = sketches.select(
        "no",
        sketcher.containment(part, whole),
        fingerprints.estimate_jaccard(part, whole),
    )
    for (_, *estimate), pair in zip(values(estimates), pairs, strict=True):
        left, right = map(shingles, pair)
        expected = [
            len(left & right) / len(left),
            len(left & right) / len(left | right),
        ]
        assert estimate == pytest.approx(expected, abs=tolerance)


def test_sketch_filters_hashes_by_threshold_and_merges_losslessly():
    sketcher = Sketcher()
    rows = [
        (text, text[: offset + 15], text[offset:])
        for text, offset in ((PAGE, 3000), (PAGE[:20], 2))
    ]
    merged_col = sketcher.merge(sketcher.sketch("head"), sketcher.sketch("tail"))
    sketches = table("text string, head string, tail string", *rows).select(
        Sketcher(scale=1).sketch("text"), sketcher.sketch("text"), merged_col
    )
    for all_hashes, sketch, merged_sketch in sketches.collect():
        sampled_hashes = [value for value in all_hashes if value <= sketcher.threshold]
        assert sketch == merged_sketch == (sampled_hashes or all_hashes[:1])


def test_edge_case_fingerprints_match_iff_texts_match():
    fingerprint = fingerprints.to_fingerprint(col("sketch"))
    result = fingerprints.sketch_documents(documents(EDGE_CASE_ROWS)).select(
        "doc_id",
        fingerprint,
        fingerprints.from_fingerprint(fingerprint) == col("sketch"),
    )
    doc_ids, doc_fingerprints, round_trip_matches = zip(*values(result))
    assert len(doc_fingerprints) == len(EDGE_CASE_ROWS) and all(round_trip_matches)
    assert len(set(doc_fingerprints)) == len({text or "" for _, text in EDGE_CASE_ROWS})
    assert [
        doc_id for doc_id, value in zip(doc_ids, doc_fingerprints) if not value
    ] == [900, 901, None]
    assert fingerprints.sketch_documents(documents([])).count() == 0


def test_corpus_containment_detects_text_split_across_documents():
    corpus_sketches = fingerprints.sketch_documents(
        documents([(1, PAGE[:4015]), (2, PAGE[4000:])] * 2)
    )
    doc_sketches = fingerprints.sketch_documents(
        documents([(1, PAGE), (2, PAGE[::-1]), (3, None)])
    )
    containment = fingerprints.estimate_corpus_containment(
        doc_sketches, corpus_sketches
    )
    assert values(containment) == [(1, 1.0), (2, 0.0), (3, None)]
