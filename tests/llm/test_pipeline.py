"""Test the pipeline on a synthetic corpus covering every stage, and the queries on sample data."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brickwatch.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, generate_text, token_ids, unpack_token_ids
from tests.llm.test_decontamination import reference_report
from tests.support import table, values

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, doc string"
)


def write_corpus(data_dir, rows):
    full_rows = [(doc_id, text, lang, None, 0, "clash") for doc_id, text, lang in rows]
    table(COLUMNS, *full_rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table("item_id long, text string", (1, generate_text("item", 20)))
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 200, ("aa", "bb")[i % 2]), ("aa", "bb")[i % 2])
        for i in range(20)
    ]
    footer = "\n" + generate_text("footer", 8)
    stage_cases = [
        (20, generate_text(20, 50) + footer, "aa"),
        (21, generate_text(21, 50) + footer + "!", "aa"),
        (22, generate_text(22, 50, "cc"), None),
        (23, clean_rows[0][1], "aa"),
        (24, clean_rows[2][1] + " and three more", "aa"),
        (25, f"{generate_text(25, 60)} {generate_text('item', 20)}", "aa"),
    ]
    data_dir = write_corpus(
        tmp_path,
        clean_rows + stage_cases + [(*row, None) for row in EDGE_CASE_ROWS[:8]],
    )
    tokens_by_doc = {}
    for doc_id, _, ids in values(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(ids))
    expected = [
        *clean_rows,
        stage_cases[0],
        (21, generate_text(21, 50)),
        *EDGE_CASE_ROWS[5:7],
    ]
    assert tokens_by_doc == {row[0]: token_ids(row[1]) + [2] for row in expected}


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes and result_df.count() == 0


@pytest.fixture(scope="module")
def sample(sample_dir):
    def read_rows(name, *columns):
        rows = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return read_rows


def test_token_digests_match_reference_on_sample(spark, sample_dir, sample):
    expected, start = [], 0
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = np.array(token_ids(text) + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_store_digests(spark, sample_dir)) == expected


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir, sample):
    def digest(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    rows = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = [
        (*r[:3], len(r[3]), digest(r[3]), r[4]) for r in reference_report(rows, items)
    ]
    assert values(queries.benchmark_overlap(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("query", "truth", "prediction", "fold"),
    [
        (
            queries.document_languages,
            ("documents", "doc_id", "lang"),
            "lang_pred",
            (5, 0),
        ),
        (
            queries.document_quality,
            ("labels", "doc_id", "quality"),
            "predicted",
            (3, 1),
        ),
    ],
)
def test_held_out_accuracy_on_sample(
    spark, sample_dir, sample, query, truth, prediction, fold
):
    rows = query(spark, sample_dir).collect()
    labels = dict(sample(*truth))
    modulus, remainder = fold
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % modulus == remainder)
        for r in rows
    )
    is_correct = [
        r[prediction] == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97
