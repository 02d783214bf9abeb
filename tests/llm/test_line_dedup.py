"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import itertools
import random
from collections import defaultdict
from functools import cache

import pytest

from brickwatch.llm import line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import table, values

pytestmark = pytest.mark.usefixtures("spark")


@cache
def within(left, right, edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return left == right or (
        edits > 0 and any(within(*pair, edits - 1) for pair in suffix_pairs)
    )


def add_typos(line, rng):
    """Apply up to three random single-character edits to a line."""
    for _ in range(rng.randrange(4)):
        pos = rng.choice(
            [0, len(line), len(line) // 2, 63, 64, rng.randrange(len(line) + 1)]
        )
        line = line[:pos] + rng.choice(["", "x", "😀"]) + line[pos + rng.randrange(2) :]
    return line


def reference_line_dedup(rows, max_edits, min_near_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, exact_lines, near_lines = text.split("\n"), [], []
        for line_no, line in enumerate(lines):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_near_chars
            )
            if line.strip() and line in seen:
                exact_lines.append(line_no)
            elif line.strip():
                near_lines += [line_no] * any(
                    within(line, other, max_edits) for other in candidates
                )
                seen.add(line)
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no not in exact_lines + near_lines
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), exact_lines, near_lines


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("max_edits", "min_near_chars"), [(1, 0), (1, 16), (2, 0)])
def test_line_dedup_matches_brute_force(max_edits, min_near_chars):
    rng = random.Random(max_edits + min_near_chars)
    base_lines = [
        generate_text(n, 40)[:n] for n in (1, 2, 3, 15, 16, 17, 40, 63, 64, 65, 129)
    ]
    base_lines += ["", "-" * 66, "ab" * 10, "ba" * 10]
    rows = [
        (
            doc_id,
            "\n".join(
                add_typos(rng.choice(base_lines), rng) for _ in range(rng.randint(1, 9))
            ),
        )
        for doc_id in range(70)
    ]
    result = line_dedup.dedupe_lines(documents(rows), max_edits, min_near_chars)
    expected = list(reference_line_dedup(rows, max_edits, min_near_chars))
    assert sum(len(row[-1]) for row in expected) > 40
    assert values(result) == expected
    assert_native_plan(result)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_deletion_variant_hashes_match_iff_variants_match(max_edits):
    lines = [generate_text(0, 30)[:n] for n in (63, 64, 65, 66)] + ["a", "b", "ab"]
    lines_df = table("place int, line string", *enumerate(lines))
    hashes = defaultdict(set)
    for row in line_dedup.generate_deletion_variants(lines_df, max_edits).collect():
        hashes[row.place].add(row.variant)
    variant_sets = [{line} for line in lines]
    for _ in range(max_edits):
        variant_sets = [
            {v[:i] + v[i + 1 :] for v in variants for i in range(len(v) + 1)}
            for variants in variant_sets
        ]
    for a, b in itertools.product(range(len(lines)), repeat=2):
        assert len(hashes[a] & hashes[b]) == len(variant_sets[a] & variant_sets[b])


def test_preserves_edge_case_text_unless_duplicated():
    long_text = dict(EDGE_CASE_ROWS)[905]
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (950, long_text + "!\nnew"),
            (951, generate_text("no id", 25)),
        ]
    )
    unchanged_rows = {(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS}
    result = values(line_dedup.dedupe_lines(docs), "doc_id", "text")
    assert len(result) == len(set(result)) and set(result) == unchanged_rows | {
        (950, "new"),
        (951, ""),
    }

    deduplicated_docs = line_dedup.remove_duplicate_lines(docs)
    assert deduplicated_docs.columns == docs.columns
    assert values(deduplicated_docs, "doc_id", "text") == [
        row for row in result if row[1].strip()
    ]


def test_detects_single_edit_in_million_character_line():
    line = generate_text("unbroken", 170_000)
    docs = documents([(1, line), (2, f"{line[:500_000]}?{line[500_001:]}")])
    assert values(line_dedup.dedupe_lines(docs), "doc_id", "near_lines") == [
        (1, []),
        (2, [0]),
    ]


def test_empty_input_returns_no_rows():
    assert line_dedup.remove_duplicate_lines(documents([])).count() == 0
