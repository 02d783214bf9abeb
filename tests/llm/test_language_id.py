"""Test language identification on held-out texts and against a per-word reference scorer."""

import math
from collections import defaultdict

import pytest

from brickwatch.llm import language_id
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table, values

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 30, language))
        for language in LANGUAGES
        for seed in range(15)
    ]
    rows += [("aa", generate_text(seed, 30)) for seed in range(100, 400)]
    rows += [(None, generate_text(0, 500, "bb")), ("aa", None), ("empty", "")]
    training_docs = table("lang string, text string", *rows)
    return language_id.train_language_model(
        training_docs, docs_per_language=20, max_units=300
    )


def reference_prediction(text, model):
    log_freqs = defaultdict(dict)
    for row in model.frequencies.to_pylist():
        log_freqs[row["order"], row["unit"]][row["lang"]] = row["log_frequency"]
    penalty = min(min(scores.values()) for scores in log_freqs.values()) - 1
    words = text.lower().split()
    totals = dict.fromkeys(LANGUAGES, 0.0)
    for word in words:
        padded = f" {word} "
        backoff_levels = [[(0, word)]]
        backoff_levels += [
            [(n, padded[i : i + n]) for i in range(len(padded))] for n in (4, 3, 2, 1)
        ]
        units = next(
            filter(
                None, ([u for u in level if u in log_freqs] for level in backoff_levels)
            ),
            [],
        )
        for language in LANGUAGES:
            totals[language] += sum(
                log_freqs[u].get(language, penalty) / len(units) for u in units
            )
    best_language = max(LANGUAGES, key=totals.get)
    odds = [
        math.exp((total - totals[best_language]) / math.sqrt(len(words)))
        for total in totals.values()
    ]
    return best_language, 1 / sum(odds)


def test_identifies_held_out_texts_case_insensitively(model):
    texts = [generate_text(f"new {i}", 6, LANGUAGES[i % 3]) for i in range(90)]
    docs = documents(
        [(i, text.upper() if i % 2 else text) for i, text in enumerate(texts)]
    )
    predictions = values(
        language_id.identify_languages(docs, model), "doc_id", "lang_pred"
    )
    assert predictions == [(i, LANGUAGES[i % 3]) for i in range(90)]


def test_unknown_words_back_off_to_shorter_ngrams(model):
    texts = [
        "kalomitunesa",
        "xschx",
        "xxöxx",
        "ka sch",
        "qqq",
        "ранови ber qq kalokalokalo",
    ]
    predictions = values(
        language_id.identify_languages(documents(list(enumerate(texts))), model)
    )
    for (_, language, score), text in zip(predictions, texts, strict=True):
        expected_language, expected_score = reference_prediction(text, model)
        assert (language, score) == (
            expected_language,
            pytest.approx(expected_score, rel=1e-4),
        )


def test_enforces_model_size_limits(model):
    vocab_sizes = model.frequencies.to_pandas().groupby(["lang", "order"]).size()
    assert (
        set(vocab_sizes.index.get_level_values("lang")) == set(LANGUAGES)
        and vocab_sizes.max() <= 300
    )
    two_languages = table("lang string, text string", ("aa", "ka"), ("bb", "ber"))
    with pytest.raises(ValueError, match="languages"):
        language_id.train_language_model(two_languages, max_languages=1)


def test_scores_all_edge_cases_and_drops_low_confidence_rows(model):
    docs = documents(EDGE_CASE_ROWS)
    predictions = values(language_id.identify_languages(docs, model))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    undetermined_ids = [row[0] for row in predictions if row[1:] == ("und", 0.0)]
    assert undetermined_ids == [900, 901, 902, 903, None]
    assert (904, "aa", pytest.approx(1 / 3)) in predictions

    filtered_docs = language_id.filter_by_language_score(
        docs.where("doc_id between 900 and 906"), model
    )
    assert filtered_docs.columns == docs.columns
    assert values(filtered_docs) == values(docs.where("doc_id in (905, 906)"))


def test_handles_empty_training_set_and_empty_input(model):
    empty_model = language_id.train_language_model(table("lang string, text string"))
    assert values(
        language_id.identify_languages(documents([(1, "ka")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert language_id.identify_languages(documents([]), model).count() == 0
