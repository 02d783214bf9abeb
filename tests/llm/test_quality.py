"""Test quality scores for held-out accuracy and against a per-document weighted k-NN reference."""

import numpy as np
import pytest

from brickwatch.llm import quality
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table, values


def text(doc_id):
    """Generate clean prose for even IDs and deliberately corrupted prose for odd IDs."""
    words = generate_text(
        doc_id, 20 + doc_id % 60, ("aa", "bb")[doc_id % 5 == 0]
    ).split()
    corrupted = {
        1: " | ".join(words),
        3: "!! ".join(words).upper(),
        5: " ".join(word for word in words[:8] for _ in range(6)),
    }
    return corrupted.get(doc_id % 6, " ".join(words) + ".")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents([(i, text(i)) for i in range(300)] + EDGE_CASE_ROWS)
    edge_case_labels = [(None, 1), (7, None), (900, 1), (906, 0), (906, 1), (5000, 1)]
    labels_df = table(
        "doc_id long, quality int",
        *((i, 1 - i % 2) for i in range(300)),
        *edge_case_labels
    )
    return quality.train_quality_model(docs_df, labels_df, max_examples=200)


def test_held_out_scores_are_accurate_and_match_weighted_knn(model):
    assert 190 < len(model.labels) <= 200
    doc_ids = range(1000, 1200)
    scores = dict(
        values(quality.score_quality(documents([(i, text(i)) for i in doc_ids]), model))
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == (doc_id % 2 == 0) for doc_id in doc_ids])
        >= 0.97
    )

    counter = quality.TermCounter(len(model.projection))
    for doc_id in doc_ids:
        vector = counter.vectors([text(doc_id)])[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-9:]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert scores[doc_id] == pytest.approx(expected_score, abs=1e-4)


def test_scores_every_edge_case_row(model):
    scores = values(quality.score_quality(documents(EDGE_CASE_ROWS), model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(900, 0.0), (901, 0.0), (902, 0.0), (None, 0.0)} <= set(scores)
    assert quality.score_quality(documents([]), model).count() == 0


def test_tied_neighbours_all_vote_and_empty_model_scores_one_half(spark):
    docs_df = documents([(i, "same text") for i in range(4)])
    for labels, expected in ([(0, 1), (1, 0), (2, 0), (3, 0)], 0.25), ([], 0.5):
        knn_model = quality.train_quality_model(
            docs_df, table("doc_id long, quality int", *labels)
        )
        assert quality.score_quality(
            docs_df, knn_model, neighbours=1
        ).first().score == pytest.approx(expected)
