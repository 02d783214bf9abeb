"""A positional inverted index over a corpus, with phrase and proximity search.

Each task writes the postings for its own documents, sorted by term, so building the index needs no
shuffle and no task holds the full posting list of a frequent word. A search intersects the posting
lists of each phrase's rarest terms, shifted by their offsets in the phrase, then verifies the few
remaining candidates against the source text. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sign,
    size,
    struct,
    transform,
    translate,
    when,
)

from brickwatch.llm import corpus
from brickwatch.operators.relational import broadcast_if_small, lookup
from brickwatch.runtime import checkpoint

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_POSTING_COLUMNS = "term int, doc_id long, version long, position int"


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return transform(_extract_raw_words(text), _folded)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index over ``docs``.

    A term is the hash of a word. Every row of ``docs`` also has a sentinel posting with a null term
    at the position after its last word.
    """

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word in ``docs`` and write the postings to ``path``, which must not exist."""
        tokens = concat(_extract_raw_words(col("text")), array(lit(None)))
        term = when(col("word").isNotNull(), F.hash(_folded(col("word"))))
        (
            corpus.select_keyed_texts(docs)
            .select("doc.*", "text")
            .select("doc_id", "version", posexplode(tokens).alias("position", "word"))
            .select(term.alias("term"), "doc_id", "version", "position")
            .sortWithinPartitions("term")
            .write.parquet(path)
        )
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Load an index previously built from ``docs``."""
        return cls(docs, docs.sparkSession.read.schema(_POSTING_COLUMNS).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``(doc, n_words)`` for each indexed row."""
        sentinels = self.postings.filter(col("term").isNull())
        return sentinels.select(
            _document_key(), col("position").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, rarest_terms: int = 2
    ) -> DataFrame:
        """Return ``(phrase_id, doc, start, length)`` for every occurrence of each phrase.

        ``start`` and ``length`` are measured in words. All overlapping matches are reported, each
        with its shortest length. Matches in duplicate rows appear once. Empty phrases never match.

        Args:
            phrases: ``(phrase_id, words)`` with unique ids, tokenized as by :func:`tokenize_words`.
            slop: Maximum total number of extra words between the phrase's words, which must still
                appear in order. Use 0 for an exact phrase match.
            rarest_terms: Number of posting lists to intersect. Affects cost but not results.
        """
        if slop < 0 or rarest_terms < 1:
            raise ValueError(
                "slop must not be negative and rarest_terms must be positive"
            )
        phrases = checkpoint(
            phrases.select("phrase_id", "words").filter(size("words") > 0)
        )
        plans = checkpoint(self._plan(phrases, rarest_terms))
        anchors = self._intersect(plans.select("probe").distinct(), rarest_terms, slop)

        start = col("position") - col("offset")
        candidates = checkpoint(
            anchors.join(broadcast_if_small(plans), "probe")
            .select(
                "phrase_id",
                "doc",
                explode(sequence(start - slop, start)).alias("start"),
                (col("n_words") + slop).alias("width"),
            )
            .filter("start >= 0")
            .distinct()
        )
        length = _match_length(col("words"), col("passage")).alias("length")
        return (
            candidates.join(self._passages(candidates), ["doc", "start", "width"])
            .join(broadcast_if_small(phrases), "phrase_id")
            .select("phrase_id", "doc", "start", length)
            .filter("length is not null")
        )

    def _plan(self, phrases: DataFrame, rarest_terms: int) -> DataFrame:
        """Return the ``probe`` and rarest-term ``offset`` of each phrase with all terms indexed.

        A probe lists the rarest terms with their offsets relative to the first. Overlapping phrases
        usually share a probe, which is looked up only once.
        """
        terms = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase_id", "offset", F.hash("word").alias("term"))
        term_counts = self._lists_of(terms).groupBy("term").count()
        ranked = array_sort(collect_list(struct("count", "term", "offset")))
        per_phrase = lookup(terms, term_counts, ["term"]).groupBy("phrase_id")

        rarest = col("ranked")[0]
        probe_terms = [
            coalesce(get("ranked", rank), rarest) for rank in range(rarest_terms)
        ]
        probe = [
            struct(
                term["term"].alias("term"),
                (term["offset"] - rarest["offset"]).alias("gap"),
            )
            for term in probe_terms
        ]
        return (
            per_phrase.agg(ranked.alias("ranked"), count("count").alias("n_words"))
            .filter(col("n_words") == size("ranked"))
            .select(
                "phrase_id",
                col("n_words").cast("int"),
                rarest["offset"].alias("offset"),
                array(*probe).alias("probe"),
            )
        )

    def _intersect(self, probes: DataFrame, rarest_terms: int, slop: int) -> DataFrame:
        """Return each probe's first-term postings where its other terms are at expected offsets."""
        first_terms = probes.withColumn("term", col("probe")[0]["term"])
        anchors = self.postings.join(broadcast_if_small(first_terms), "term")
        anchors = anchors.select("probe", _document_key(), "position")
        for rank in range(1, rarest_terms):
            term, gap = (
                col("probe")[rank][field].alias(field) for field in ("term", "gap")
            )
            postings = self._lists_of(probes.select(term))
            postings = postings.select(
                "term", _document_key(), col("position").alias("place")
            )
            exact_position = col("position") + gap
            positions = sequence(
                exact_position, exact_position + sign(gap).cast("int") * slop
            )
            expected = anchors.select("*", term, explode(positions).alias("place"))
            anchors = expected.join(postings, ["place", "term", "doc"], "left_semi")
            anchors = anchors.drop("place", "term")
        return anchors

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        query_terms = broadcast_if_small(terms.select("term").distinct())
        return self.postings.join(query_terms, "term", "left_semi")

    def _passages(self, candidates: DataFrame) -> DataFrame:
        """Extract the words in each candidate span, tokenizing each document only once."""
        span_col = struct("start", "width")
        spans = candidates.groupBy("doc").agg(collect_set(span_col).alias("spans"))

        def with_passage(raw_words: Column, span: Column) -> Column:
            words = transform(
                corpus.slice_by_index(raw_words, span["start"], span["width"]), _folded
            )
            return span.withField("passage", words)

        passages = corpus.evaluate_once(
            _extract_raw_words(col("text")),
            lambda raw_words: transform(
                "spans", lambda span: with_passage(raw_words, span)
            ),
        )
        return corpus.join_texts(spans, self.docs).select("doc", inline(passages))


def _match_length(words: Column, passage: Column) -> Column:
    """Return the shortest in-order match length of ``words`` at the passage start, or null."""

    def merge(state: Column, word: Column) -> Column:
        num_matched = state["met"] + (word == get(words, state["met"])).cast("int")
        next_state = struct(num_matched.alias("met"), (state["read"] + 1).alias("read"))
        return when(state["met"] < size(words), next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return when(state["met"] == size(words), state["read"])

    initial_state = struct(lit(0).alias("met"), lit(0).alias("read"))
    return when(
        get(passage, 0) == words[0], aggregate(passage, initial_state, merge, finish)
    )


def _document_key() -> Column:
    return struct("doc_id", "version").alias("doc")


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _folded(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(word) == F.length(word)
    fallback = translate(word, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(word)).otherwise(fallback)
