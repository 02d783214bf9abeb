"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from brickwatch.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
)
from brickwatch.llm.corpus import read_table
from brickwatch.llm.positional_index import PositionalIndex
from brickwatch.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop low-confidence documents.

    Null texts and texts without letters are dropped. If no row is labeled, the result is empty.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents left empty."""
    deduplicated_docs = line_dedup.remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of words overlap passages of the corpus's benchmark."""
    index = PositionalIndex.build(docs, new_scratch_path(spark, "postings"))
    return decontamination.drop_contaminated(
        index, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and pack them into 1024-token sequences."""
    return packing.pack_chunks(packing.chunk_documents(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.parquet(f"{scratch_dir}/{stage_name}")
    return docs
