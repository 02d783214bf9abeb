"""Queries that run each operator on a corpus directory with its production parameters.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from brickwatch.llm import (
    decontamination,
    language_id,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    token_files,
)
from brickwatch.llm.corpus import cv_fold, read_table
from brickwatch.llm.positional_index import PositionalIndex
from brickwatch.runtime import new_scratch_path


def token_store_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, end_id=0
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line."""
    return line_dedup.dedupe_lines(
        read_table(spark, data_dir, "documents"), max_edits=1
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paragraphs that are licence notices, with their family and closest template."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_default_classifier(spark))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, new_scratch_path(spark, "postings"))
    report = decontamination.build_contamination_report(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in a packed 1024-token sequence."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), 1024, end_id=2
    )
    digests = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(digests, packing.SequenceCapacity(tokens=1024))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given cross-validation fold, or false for a null id."""
    return cv_fold(of).eqNullSafe(fold)
