"""Test index searches and contamination reports against a brute-force scan."""

import random
import re

import pytest

from brickwatch.llm import decontamination
from brickwatch.llm.positional_index import PositionalIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import sort_rows, table, values

BENCHMARK_ITEMS = [
    (1, generate_text("item 1", 30)),
    (2, generate_text("item 2", 13)),
    (10, generate_text("item 2", 13)),
    (3, "Ünal met 42 Öl"),
    (4, "echo " * 15),
    (5, "solitary"),
    (6, None),
    (7, "?!"),
    (None, generate_text("no id", 14)),
]

ROWS = [
    (
        1,
        f"{generate_text(1, 50)} {BENCHMARK_ITEMS[0][1].upper().replace(' ', ', ')}\n{generate_text(2, 9)}",
    ),
    (2, " ".join(BENCHMARK_ITEMS[0][1].split()[5:17]) + " one word short"),
    (3, f"{BENCHMARK_ITEMS[1][1]} {generate_text(3, 247)}"),
    (4, f"{BENCHMARK_ITEMS[1][1]} {generate_text(4, 248)}"),
    (5, "ÜNAL_MET 42 Öl"),
    (6, "ünal met 42 öl"),
    (7, "echo " * 40),
    (8, f"Solitary! {BENCHMARK_ITEMS[1][1]} solitary {BENCHMARK_ITEMS[1][1]}"),
    (8, f"Solitary! {BENCHMARK_ITEMS[1][1]} solitary {BENCHMARK_ITEMS[1][1]}"),
    *((100 + i, " ".join(random.Random(i).choices("abcde", k=40))) for i in range(20)),
    *EDGE_CASE_ROWS,
]


def split_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_report(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), 20 * len(
            matched_positions
        ) >= max(len(words), 1)


def make_benchmark(items=BENCHMARK_ITEMS):
    return table("item_id long, text string", *items)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return PositionalIndex.build(
        documents(ROWS), str(tmp_path_factory.mktemp("index") / "lists")
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_report_counts_words_in_matching_ngrams(index):
    report = decontamination.build_contamination_report(index, make_benchmark())
    expected = sort_rows(reference_report(ROWS, BENCHMARK_ITEMS))
    assert [row[0] for row in expected if row[-1]] == [1, 3, 5, 7, 8, 8, None]
    assert values(report.drop("spans")) == expected
    assert_native_plan(report)


def test_preserves_clean_rows_with_broadcast_disabled(index, monkeypatch):
    monkeypatch.setattr("brickwatch.llm.corpus.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("brickwatch.operators.relational.MAX_BROADCAST_BYTES", 0)
    result = decontamination.drop_contaminated(index, make_benchmark())
    clean_rows = [
        row
        for row, report_row in zip(ROWS, reference_report(ROWS, BENCHMARK_ITEMS))
        if not report_row[-1]
    ]
    assert result.columns == index.docs.columns and values(result) == values(
        documents(clean_rows)
    )


@pytest.mark.parametrize(("slop", "rarest_terms"), [(0, 1), (2, 3)])
def test_search_matches_ordered_terms_within_slop(index, slop, rarest_terms):
    phrases = dict(enumerate(["abc", "aab", "edcba", "e", "az", ""]))
    expected = []
    for phrase_id, letters in phrases.items():
        pattern = re.compile(".*?".join(letters))
        for doc_id, text in ROWS[9:29] if letters else ():
            compact_text = text.replace(" ", "")
            for start in range(len(compact_text)):
                if match := pattern.match(
                    compact_text, start, start + len(letters) + slop
                ):
                    expected.append((phrase_id, doc_id, start, len(match[0])))
    phrase_queries = table(
        "phrase_id long, words array<string>", *((k, [*v]) for k, v in phrases.items())
    )
    matches = index.search(phrase_queries, slop, rarest_terms)
    assert values(matches, "phrase_id", "doc.doc_id", "start", "length") == expected


def test_detects_long_contaminated_span(spark, tmp_path):
    benchmark_text = generate_text("leak", 40_000)
    index = PositionalIndex.build(
        documents([(1, f"so {benchmark_text}")]), str(tmp_path / "postings")
    )
    report = decontamination.build_contamination_report(
        index, make_benchmark([(7, benchmark_text)])
    )
    assert values(report.drop("spans")) == [(1, 40_001, 40_000, [7], True)]


def test_empty_inputs_produce_no_matches(index, tmp_path):
    assert decontamination.drop_contaminated(index, make_benchmark([])).count() == len(
        ROWS
    )
    empty_index = PositionalIndex.build(documents([]), str(tmp_path / "postings"))
    assert (
        decontamination.build_contamination_report(
            empty_index, make_benchmark()
        ).count()
        == 0
    )
