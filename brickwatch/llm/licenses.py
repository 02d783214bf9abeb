"""License notice detection using a paragraph classifier, confirmed by template matching.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a license
family or ``unknown``. The temperature and ``unknown`` bias are calibrated on held-out examples
(Guo et al., 2017). MLlib fits the weights; inference uses only DataFrame functions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    exp,
    explode,
    explode_outer,
    from_json,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brickwatch.llm import corpus, license_notices
from brickwatch.llm.license_notices import UNKNOWN
from brickwatch.runtime import checkpoint, small_table

# A newline ends a paragraph after a sentence or before a blank line. Others are line wraps.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"

# N-grams made up entirely of these words or numbers are excluded from the features.
STOP_WORDS = tuple("""
    a all along an and any are as at be by can for from has have in into is it may more no not of
    on one or our out should that the their this to under was with without you
    """.split())

_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted license classifier. Its size is bounded by ``max_features`` and the templates.

    Attributes:
        families: Class labels, with ``unknown`` first.
        ngrams: Feature vocabulary. ``weights`` has one row per n-gram and one column per class.
        templates: Notice templates for each class, as ``{"text": ..., "features": ...}``.
    """

    families: Sequence[str]
    ngrams: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[Sequence[dict]]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def logits(self, features: Column) -> Column:
        """Compute uncalibrated class scores from an array of distinct feature ids."""
        weights = _nested_literal(self.weights, "array<array<double>>")
        return aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )


def train_default_classifier(spark: SparkSession) -> LicenseClassifier:
    """Train a classifier for the license families in :mod:`license_notices`."""
    schema = "family string, text string"
    examples = small_table(
        spark, license_notices.generate_training_paragraphs(), schema
    )
    templates = small_table(spark, license_notices.templates(), schema)
    return train_license_classifier(examples.coalesce(2), templates)


def train_license_classifier(
    examples: DataFrame, templates: DataFrame, max_features: int = 20_000
) -> LicenseClassifier:
    """Fit a classifier on about 75% of ``examples`` and calibrate it on the rest.

    Args:
        examples: Labeled ``(family, text)`` paragraphs, including some labeled ``unknown``. Rows
            with nulls are dropped.
        templates: Standard notices with the same schema. They are stored in the model.
    """
    df = examples.select("family", "text").dropna()
    labels = {row.family for row in df.select("family").distinct().collect()}
    if UNKNOWN not in labels or len(labels) < 2:
        raise ValueError(
            f"Training needs examples of '{UNKNOWN}' and of at least one family"
        )
    families = [UNKNOWN, *sorted(labels - {UNKNOWN})]
    df = checkpoint(
        df.select(
            xxhash64("text").alias("example"),
            (array_position(lit(families), col("family")) - 1)
            .cast("int")
            .alias("label"),
            _ngrams(_words(col("text"))).alias("ngrams"),
        )
    )
    is_holdout = pmod("example", lit(4)) == 0
    train_df = df.filter(~is_holdout)
    vectorizer = CountVectorizer(
        inputCol="ngrams",
        outputCol="features",
        binary=True,
        minDF=3,
        vocabSize=max_features,
    ).fit(train_df)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(vectorizer.transform(train_df))

    coefficients = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = dict(zip(vectorizer.vocabulary, coefficients, strict=True))
    bigrams = F.filter(_ngrams(_words(col("text"))), lambda ngram: ngram.contains(" "))
    notices = (
        templates.select("family", "text", bigrams.alias("pairs")).dropna().collect()
    )
    ngrams = sorted(
        {*weights, *(bigram for notice in notices for bigram in notice.pairs)}
    )
    feature_ids = {ngram: index for index, ngram in enumerate(ngrams)}
    model = LicenseClassifier(
        families,
        ngrams,
        [weights.get(ngram, [0.0] * len(families)) for ngram in ngrams],
        lr_model.interceptVector.toArray().tolist(),
        [
            [
                {
                    "text": notice.text,
                    "features": [feature_ids[bigram] for bigram in notice.pairs],
                }
                for notice in notices
                if notice.family == family and notice.pairs
            ]
            for family in families
        ],
    )
    return _calibrate(model, df.filter(is_holdout))


def scan_licenses(
    docs: DataFrame, model: LicenseClassifier, min_similarity: float = 0.6
) -> DataFrame:
    """Return one row for each paragraph classified into a license family.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``family``, ``probability``,
    ``unknown_probability``, the family's closest ``template``, ``similarity`` (the fraction of the
    template's bigrams in the paragraph) and ``confirmed`` (``similarity >= min_similarity``).

    Null or empty text yields no rows. Duplicate rows are reported once, and null ids are preserved.
    Ties go to ``unknown``, then to the family that sorts first.
    """
    paragraphs = corpus.select_keyed_texts(docs).select(
        "doc",
        posexplode(split("text", PARAGRAPH_BREAK_PATTERN)).alias(
            "paragraph_no", "paragraph"
        ),
    )
    # Every feature contains one of these keywords, so paragraphs without any can be skipped.
    keywords = {word for ngram in model.ngrams for word in ngram.split()} - set(
        STOP_WORDS
    )
    keywords = sorted(
        word for word in keywords if not (word.isascii() and word.isdigit())
    )
    ngrams = corpus.evaluate_once(
        _words(col("paragraph")),
        lambda words: when(
            exists(words, lambda word: word.isin(keywords)), _ngrams(words)
        ),
    )
    features_df = _with_features(
        paragraphs.withColumn("ngrams", ngrams).drop("paragraph"), model
    )

    def predict(probs: Column) -> Column:
        family_index = (array_position(probs, array_max(probs)) - 1).cast("int")
        closest = _closest_template(model, family_index, col("features"))
        return struct(
            lit(list(model.families))[family_index].alias("family"),
            probs[family_index].alias("probability"),
            probs[0].alias("unknown_probability"),
            closest.alias("closest"),
        )

    logits = model.logits(col("features"))
    probs = _softmax(logits, lit(model.temperature), lit(model.unknown_bias))
    similarity = coalesce("closest.similarity", lit(0.0))
    return (
        features_df.select(
            "doc", "paragraph_no", inline(transform(array(probs), predict))
        )
        .filter(col("family") != UNKNOWN)
        .select(
            *(
                "doc.doc_id",
                "paragraph_no",
                "family",
                "probability",
                "unknown_probability",
            ),
            col("closest.text").alias("template"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )
    )


def _calibrate(model: LicenseClassifier, holdout_df: DataFrame) -> LicenseClassifier:
    """Return the model with the temperature and bias that minimize log loss on ``holdout_df``."""
    temperature = col("temperature")
    bias = col("bias")
    likelihood = _softmax(col("logits"), temperature, bias)[col("label")]
    losses = (
        _with_features(holdout_df, model)
        .select("label", model.logits(col("features")).alias("logits"))
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("bias", explode(lit(list(_UNKNOWN_BIASES))))
        .groupBy(temperature, bias)
        .agg(avg(-log(likelihood + 1e-12)).alias("loss"))
    )
    best = losses.orderBy("loss", temperature, bias).first()
    return (
        replace(model, temperature=best.temperature, unknown_bias=best.bias)
        if best
        else model
    )


def _with_features(df: DataFrame, model: LicenseClassifier) -> DataFrame:
    """Replace ``ngrams`` with sorted feature ids, dropping rows with no in-vocabulary n-grams."""
    group_keys = [name for name in df.columns if name != "ngrams"]
    vocab_df = small_table(
        df.sparkSession, [*enumerate(model.ngrams)], "feature int, ngram string"
    )
    return (
        df.select(*group_keys, explode_outer("ngrams").alias("ngram"))
        .join(broadcast(vocab_df), "ngram")
        .groupBy(*group_keys)
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _closest_template(
    model: LicenseClassifier, family_index: Column, features: Column
) -> Column:
    def score_template(template: Column) -> Column:
        n_matches = size(array_intersect(template["features"], features))
        similarity = n_matches / size(template["features"])
        return struct(
            similarity.alias("similarity"), n_matches, template["text"].alias("text")
        )

    templates = _nested_literal(
        model.templates, "array<array<struct<text:string,features:array<int>>>>"
    )
    return array_max(transform(templates[family_index], score_template))


def _softmax(logits: Column, temperature: Column, unknown_bias: Column) -> Column:
    def normalize(scores: Column) -> Column:
        exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return corpus.evaluate_once(
            total, lambda denom: transform(exp_scores, lambda x: x / denom)
        )

    scaled_logits = transform(
        logits,
        lambda logit, index: logit / temperature
        + unknown_bias * (index == 0).cast("int"),
    )
    return corpus.evaluate_once(scaled_logits, normalize)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    """Return distinct unigrams and bigrams, excluding those with only stop words and numbers."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(*STOP_WORDS) & ~word.rlike("^[0-9]+$")

    def build_ngrams(words: Column) -> Column:
        bigrams = zip_with(
            words,
            F.slice(words, 2, size(words)),
            lambda a, b: when(
                is_content_word(a) | is_content_word(b), concat(a, lit(" "), b)
            ),
        )
        return array_distinct(
            concat(F.filter(words, is_content_word), array_compact(bigrams))
        )

    return corpus.evaluate_once(words, build_ngrams)


def _nested_literal(value: Sequence, schema: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)
