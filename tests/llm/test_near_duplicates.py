"""Test MinHash estimates of weighted Jaccard similarity, and clustering against brute force."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from brickwatch.llm import dart_minhash, near_duplicates
from brickwatch.llm.components import connected_components
from brickwatch.llm.near_duplicates import NearDuplicateSettings
from brickwatch.llm.shingle_sets import Shingler
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


def shingle_weights(text):
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(left, right):
    return (left & right).total() / max((left | right).total(), 1e-9)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def perturb_text(text, num_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def corpus_with_duplicates():
    """Build a corpus with borderline, transitive and exact duplicates, plus a shared passage."""
    base_text = generate_text("cloud", 150)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(perturb_text(chain[-1], 2, step))
    texts = [
        base_text,
        *(perturb_text(base_text, 1 + i % 5, 100 + i) for i in range(60)),
        *chain,
    ]
    texts += [generate_text("copy", 40)] * 30 + [
        generate_text("copy", 40).upper() + "!",
        "few words",
        "Few words.",
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, 25)}"
        for seed in range(40)
    ]
    texts.append(perturb_text(texts[-1], 1, 0))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_signatures_estimate_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    base = rng.exponential(1, 60)
    weights = np.stack(
        [base, base * 0.8, base * 30, base + rng.exponential(0.5, 60), base / 1000]
    )
    elements = np.tile(rng.integers(0, 2**63, 60, np.uint64), 5)
    weighted_sets = dart_minhash.WeightedSets(
        6, np.repeat(np.arange(5), 60), elements, weights.ravel()
    )
    signatures = dart_minhash.compute_signatures(weighted_sets, 4096)
    for a, b in itertools.combinations(range(5), 2):
        expected = (
            np.minimum(weights[a], weights[b]).sum()
            / np.maximum(weights[a], weights[b]).sum()
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.025
        )
    assert np.isfinite(signatures[:5]).all() and np.isinf(signatures[5]).all()
    assert (
        dart_minhash.compute_signatures(weighted_sets.take(np.array([3])), 4096)
        == signatures[3]
    ).all()


def test_similarities_are_exact():
    long_text = generate_text(1, 5000)
    texts = [
        "la " * 9,
        "la " * 30,
        "",
        "a b",
        long_text,
        perturb_text(long_text, 50, 0),
        long_text * 2,
    ]
    shingle_sets = [shingle_weights(text) for text in texts]
    expected = [
        [similarity(left, right) for right in shingle_sets] for left in shingle_sets
    ]
    assert np.allclose(Shingler(5).similarities(texts), expected)


@pytest.mark.parametrize("block_texts", [256, 4])
def test_clusters_match_brute_force_regardless_of_block_size(block_texts):
    rows = corpus_with_duplicates()
    shingle_sets = {doc_id: shingle_weights(text) for doc_id, text in rows}
    pairs = itertools.combinations(shingle_sets, 2)
    edges = [
        (a, b) for a, b in pairs if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    expected = reference_connected_components(shingle_sets, edges)
    assert 45 < len(set(expected.values())) < 80
    settings = NearDuplicateSettings(block_texts=block_texts)
    clusters = near_duplicates.cluster_near_duplicates(documents(rows), settings)
    assert values(clusters) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_keeps_one_row_per_cluster_for_edge_cases():
    duplicate_rows = [
        (950, dict(EDGE_CASE_ROWS)[905] + " end"),
        (951, generate_text("no id", 25)),
    ]
    docs = documents(EDGE_CASE_ROWS + duplicate_rows)
    deduplicated_docs = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert values(deduplicated_docs) == values(
        docs.filter("doc_id not in (901, 950)").distinct()
    )


def test_empty_input_returns_no_clusters():
    assert near_duplicates.cluster_near_duplicates(documents([])).count() == 0


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_on_shuffled_path_and_star_graphs():
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path_nodes),
        *((199, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    actual = values(
        connected_components(table("a long, b long", *edges), edges_per_task=16)
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
