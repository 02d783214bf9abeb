"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams. The predicted
language is the one with the highest total word score.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    xxhash64,
)

from brickwatch.llm import batches, corpus, words
from brickwatch.runtime import checkpoint, small_table

UNDETERMINED = "und"

# Whole words are counted alongside the n-grams, as order 0.
_WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams.

    Attributes:
        frequencies: ``(lang, order, unit, log_frequency)``; order 0 denotes whole words.
    """

    frequencies: pa.Table


def train_language_model(
    labeled_df: DataFrame,
    *,
    docs_per_language: int = 4000,
    max_order: int = 4,
    max_units: int = 20_000,
    max_languages: int = 100,
) -> LanguageModel:
    """Train a word and n-gram frequency model on the ``text`` of rows with a non-null ``lang``.

    Args:
        docs_per_language: Target sample size per language. Languages with more rows are
            downsampled by text hash to about this many; the others are used in full.
        max_order: Maximum n-gram length. Words are padded with a space on both sides first.
        max_units: Maximum number of words, and of n-grams of each order, to keep per language.
        max_languages: With ``max_units``, limits the size of the collected and broadcast model.

    Raises:
        ValueError: If ``lang`` has more than ``max_languages`` distinct values.
    """
    df = labeled_df.where(col("lang").isNotNull())
    df = df.select(col("lang").cast("string"), corpus.text_or_empty().alias("text"))
    fractions = (
        df.groupBy("lang").agg(docs_per_language / count("*")).take(max_languages + 1)
    )
    if len(fractions) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; raise max_languages"
        )
    fractions_df = broadcast(
        small_table(df.sparkSession, fractions, "lang string, share double")
    )
    draw = pmod(xxhash64("text"), lit(2**53)) / 2**53
    sample_df = (
        df.join(fractions_df, "lang").where(draw < col("share")).select("lang", "text")
    )

    counts = checkpoint(_with_ngrams(_count_words(sample_df), max_order))
    return LanguageModel(_select_most_frequent(counts, max_units).toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row of ``docs``, based only on its full text.

    ``score`` is the predicted language's softmax score, from 1 / languages to 1. Text that is null
    or has no letters gets ``und`` with score 0, as does all text if the model is empty.
    Ties go to the language that sorts first. Null ids and duplicate rows are preserved.
    """
    return _with_predictions(corpus.select_texts(docs), model, keep=["doc_id"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose language score exceeds ``threshold``, with all columns."""
    metadata = struct("*").withField("text", lit(""))
    packed_df = docs.select(metadata.alias("row"), corpus.text_or_empty().alias("text"))
    filtered_df = _with_predictions(packed_df, model, keep=["row", "text"]).where(
        (col("lang_pred") != UNDETERMINED) & (col("score") > threshold)
    )
    restored_row = col("row").withField("text", col("text"))
    return filtered_df.select(restored_row.alias("row")).select("row.*")


def _count_words(sample_df: DataFrame) -> DataFrame:
    """Count words per language as ``(lang, word, n)``, pre-aggregating within each batch."""
    scanner = batches.broadcast_resource(
        sample_df.sparkSession, words.WordScanner, words.LETTERS
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        languages, tokens, counts = [], [], []
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            counter = Counter(
                scanner().scan(texts).characters.tobytes().decode("utf-32").split()
            )
            languages += [language.as_py()] * len(counter)
            tokens += counter.keys()
            counts += counter.values()
        return {
            "lang": pa.array(languages, pa.string()),
            "word": pa.array(tokens, pa.string()),
            "n": pa.array(counts, pa.int64()),
        }

    partial_counts = batches.map_text_batches(
        sample_df, count_batch, "lang string, word string, n long", 2**21
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Return ``(lang, order, unit, n)`` counts for words and their character n-grams."""
    padded = concat(lit(" "), "word", lit(" "))
    ngrams = [
        regexp_extract_all(
            padded, lit(f"(?=(.{{{order}}}))." if order > 1 else "([^ ])")
        )
        for order in range(1, max_order + 1)
    ]
    units_by_order = posexplode(array(array("word"), *ngrams)).alias("order", "units")
    return (
        word_counts.select("lang", "n", units_by_order)
        .select("lang", "order", explode("units").alias("unit"), "n")
        .groupBy("lang", "order", "unit")
        .agg(F.sum("n").alias("n"))
    )


def _select_most_frequent(counts: DataFrame, max_units: int) -> DataFrame:
    """Select up to ``max_units`` of the most frequent units per language and order.

    A count histogram gives the cutoff without a full sort. Tied units are all kept or all dropped.
    """
    window = Window.partitionBy("lang", "order")
    histogram = counts.groupBy("lang", "order", "n").agg(count("*").alias("units"))
    top_counts = histogram.select(
        "lang",
        "order",
        "n",
        F.sum("units").over(window.orderBy(desc("n"))).alias("rank"),
        log(col("n") / F.sum(col("n") * col("units")).over(window)).alias(
            "log_frequency"
        ),
    ).where(col("rank") <= max_units)
    top_units = counts.join(broadcast(top_counts), ["lang", "order", "n"])
    return top_units.select("lang", "order", "unit", "log_frequency")


def _with_predictions(
    df: DataFrame, model: LanguageModel, keep: list[str]
) -> DataFrame:
    scorer = batches.broadcast_resource(
        df.sparkSession, _LanguageScorer, model.frequencies
    )

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = scorer().predict(batch["text"])
        return {
            **{name: batch[name] for name in keep},
            "lang_pred": languages,
            "score": scores,
        }

    schema = df.select(keep).schema.add("lang_pred", "string").add("score", "double")
    return batches.map_text_batches(df, predict_batch, schema)


class _LanguageScorer:
    """Scores texts using one hash index and one score matrix per n-gram order."""

    def __init__(self, frequencies: pa.Table):
        self._scanner = words.WordScanner(words.LETTERS)
        units = frequencies.to_pandas()
        units["column"], languages = pd.factorize(units["lang"], sort=True)
        self._labels = pa.array([*languages, UNDETERMINED], pa.string())
        code_points, offsets = words.to_code_points(units["unit"].tolist())
        units["hash"] = self._scanner.hasher.load(code_points).spans(
            offsets[:-1], offsets[1:] - 1
        )

        # A unit seen only in other languages is scored as rarer than any unit in the model.
        penalty = units["log_frequency"].min() - 1
        self._tables = {}
        for order, group in units.groupby("order"):
            row_ids, index = pd.factorize(group["hash"])
            scores = np.full((len(index) + 1, len(languages)), penalty, np.float32)
            scores[row_ids, group["column"]] = group["log_frequency"]
            # Out-of-vocabulary units map to index -1, so zero that row to favor no language.
            scores[-1] = 0
            self._tables[order] = index, scores

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and its score for each text."""
        und_index = len(self._labels) - 1
        if not self._tables:
            return self._labels.take([und_index] * len(texts)), np.zeros(len(texts))
        tokens = self._scanner.scan(texts.to_pylist())
        n_words = np.diff(tokens.offsets)
        totals = np.zeros((len(texts), und_index))
        text_offsets = tokens.offsets[:-1][n_words > 0]
        totals[n_words > 0] = np.add.reduceat(
            self._score_words(tokens), text_offsets, dtype=float
        )

        # Words in a text are not independent, so divide by the square root of the word count.
        logits = totals / np.sqrt(np.maximum(n_words, 1))[:, None]
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, totals.argmax(axis=1), und_index)
        return self._labels.take(predictions), np.where(has_letter, confidences, 0.0)

    def _score_words(self, tokens: words.WordBatch) -> np.ndarray:
        hasher = self._scanner.hasher.load(tokens.characters)
        word_scores = np.zeros((len(tokens.starts), len(self._labels) - 1), np.float32)
        unscored = np.arange(len(tokens.starts))
        if _WHOLE_WORD_ORDER in self._tables:
            index, scores = self._tables[_WHOLE_WORD_ORDER]
            row_ids = index.get_indexer(hasher.spans(tokens.starts, tokens.ends))
            word_scores = scores.take(row_ids, axis=0)
            unscored = np.flatnonzero(row_ids < 0)

        for order in sorted(self._tables.keys() - {_WHOLE_WORD_ORDER}, reverse=True):
            index, scores = self._tables[order]
            starts = tokens.starts[unscored] - 1
            ends = tokens.ends[unscored] + 1
            word_ids, positions = batches.expand_counts(
                np.maximum(ends - starts - order + 1, 0)
            )
            ngram_starts = starts[word_ids] + positions
            row_ids = index.get_indexer(
                hasher.spans(ngram_starts, ngram_starts + order)
            )
            n_matches = np.bincount(word_ids[row_ids >= 0], minlength=len(unscored))
            match_offsets = batches.lengths_to_offsets(n_matches)[:-1][n_matches > 0]
            sums = np.add.reduceat(
                scores.take(row_ids[row_ids >= 0], axis=0), match_offsets
            )
            word_scores[unscored[n_matches > 0]] = sums / n_matches[n_matches > 0, None]
            unscored = unscored[n_matches == 0]
        return word_scores
