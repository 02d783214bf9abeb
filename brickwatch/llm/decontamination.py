"""Detect and remove documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from brickwatch.llm import corpus
from brickwatch.llm.positional_index import PositionalIndex, tokenize_words
from brickwatch.operators.relational import broadcast_if_small, lookup
from brickwatch.runtime import checkpoint

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``(item_id, doc, start, length)`` for each match of an n-gram of an item's ``text``.

    Each n-gram is ``window_words`` consecutive words. A shorter item yields one n-gram, and null
    text or text with no words yields none. A match may contain up to ``slop`` intervening words.
    """

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - window_words, lit(0)))
        return transform(
            starts, lambda start: corpus.slice_by_index(words, start, window_words)
        )

    words = explode(
        corpus.evaluate_once(tokenize_words(corpus.text_or_empty()), build_ngrams)
    ).alias("words")
    ngrams = checkpoint(
        benchmark.select("item_id", words)
        .distinct()
        .withColumn("phrase_id", xxhash64("words"))
    )
    matches = index.search(ngrams.select("phrase_id", "words").distinct(), slop)
    items = broadcast_if_small(ngrams.select("phrase_id", "item_id"))
    return matches.join(items, "phrase_id").select("item_id", "doc", "start", "length")


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for every indexed row.

    ``n_hit`` counts the words covered by any match, and ``spans`` lists the matches as
    ``(start, length)`` in words. A document is contaminated if ``n_hit`` is positive and at least
    ``min_hit_percent`` percent of ``n_words``. Null text has zero words. Items with a null id count
    towards ``n_hit`` but are omitted from ``item_ids``. Null document ids and duplicate rows are
    preserved, and an empty benchmark flags no documents.
    """
    report = _compute_contamination(
        index, benchmark, window_words, slop, min_hit_percent
    )
    return report.select(
        "doc.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return indexed rows not flagged by :func:`build_contamination_report`, with all columns."""
    report = _compute_contamination(
        index, benchmark, window_words, slop, min_hit_percent
    )
    return corpus.exclude_documents(
        index.docs, checkpoint(report.filter("contaminated").select("doc"))
    )


def _compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    min_hit_percent: int,
) -> DataFrame:
    hits = (
        find_benchmark_matches(index, benchmark, window_words, slop)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "length"))).alias("spans"),
        )
        .withColumn("n_hit", _count_covered_positions(col("spans")))
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return lookup(index.word_counts(), hits, ["doc"]).select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _count_covered_positions(sorted_spans: Column) -> Column:
    """Count the positions in the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        newly_covered = end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), (acc["total"] + newly_covered).alias("total"))

    initial = struct(lit(0).alias("end"), lit(0).alias("total"))
    return aggregate(sorted_spans, initial, merge_span)["total"]
