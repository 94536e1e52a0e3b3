"""Tests for language identification: held-out accuracy and backoff scores against a reference."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tapweave.llm.language_id import SMOOTHING_PSEUDOCOUNT, LanguageModel
from tapweave.llm.queries import document_languages
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import documents, generate_text, read_sample_rows

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "ru": "абвгде"}


def make_training_rows() -> list[tuple]:
    rng = random.Random(1)
    labels = list(ALPHABETS) * 8
    rows = [
        (n, generate_text(rng, 30, ALPHABETS[lang]), lang, "web")
        for n, lang in enumerate(labels)
    ]
    return [
        *rows,
        (50, None, "aa", None),
        (51, "xyz", None, None),
        (None, "Abc, abc!", "aa", None),
    ]


def compute_reference_score(text: str) -> tuple[str, float]:
    def tokenize(doc: str | None) -> list[str]:
        return re.findall(r"[^\W\d_]+", (doc or "").lower())

    def featurize(word: str, order: int) -> list[str]:
        padded = f" {word} " if order > 1 else word
        ngrams = [padded[pos : pos + order] for pos in range(len(padded) - order + 1)]
        return ngrams if order else [word]

    def score_word(word: str) -> dict[str, float] | None:
        for order in (0, 4, 3, 2, 1):
            freqs = {lang: counts[lang, order] for lang in ALPHABETS}
            floor = SMOOTHING_PSEUDOCOUNT / max(freq.total() for freq in freqs.values())
            known = [
                f
                for f in featurize(word, order)
                if any(f in freq for freq in freqs.values())
            ]
            if known:
                return {
                    lang: fmean(
                        math.log(freq[f] / freq.total() or floor) for f in known
                    )
                    for lang, freq in freqs.items()
                }
        return None

    counts = defaultdict(Counter)
    for _, doc, lang, _ in make_training_rows():
        for order in range(5):
            counts[lang, order].update(
                f for word in tokenize(doc) for f in featurize(word, order)
            )
    scores = list(filter(None, map(score_word, tokenize(text))))
    n_words = len(tokenize(text))
    likelihood = {
        lang: math.exp(sum(s[lang] for s in scores) / n_words) for lang in ALPHABETS
    }
    best_lang = max(likelihood, key=likelihood.get)
    return (
        best_lang,
        likelihood[best_lang] / sum(likelihood.values()) * len(scores) / n_words,
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, make_training_rows()))


def test_scores_match_reference_backoff(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 6, letters)
        for letters in [*ALPHABETS.values(), "abghгдxy1,"] * 5
    ]
    texts += ["ABC", "é", "語", "abc 語", make_training_rows()[1][1]]
    for row in model.predict(documents(spark, enumerate(texts))).collect():
        lang, score = compute_reference_score(texts[row.doc_id])
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, " 12 ½ … 😀"), (3, " 12 ½ … 😀"), (None, "?")]
    assert_rows_equal(
        model.predict(documents(spark, rows)), [(row[0], "und", 0.0) for row in rows]
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 30_000, ALPHABETS['aa'])} {generate_text(rng, 200_000, ALPHABETS['ru'])}"
    predictions = model.predict(documents(spark, [(1, text), (2, "аб" * 200_000)]))
    assert_rows_equal(predictions.select("lang_pred"), [("ru",)] * 2)


def test_fit_respects_sample_and_model_size_limits(spark):
    docs = documents(
        spark,
        [(n, generate_text(random.Random(n), 1, "abcdefghij") * 3) for n in range(99)],
    )
    assert (
        len(LanguageModel.fit(docs, documents_per_language=7).frequencies[0].features)
        == 7
    )
    pruned = LanguageModel.fit(docs, max_entries=20)
    assert (
        0
        < max(len(order.gain) for order in pruned.frequencies)
        <= 20 / len(pruned.frequencies)
    )


def test_fit_learns_language_when_null_id_rows_exceed_sample_size(spark):
    rng = random.Random(4)
    rows = [
        (None, generate_text(rng, 20, ALPHABETS[lang]), lang, "web")
        for lang in ["aa", "ru"] * 60
    ]
    model = LanguageModel.fit(documents(spark, rows), documents_per_language=10)
    predictions = model.predict(documents(spark, [(1, "abcé"), (2, "абвг")]))
    assert_rows_equal(predictions.drop("score"), [(1, "aa"), (2, "ru")])


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    untrained = LanguageModel.fit(documents(spark, []))
    assert untrained.predict(documents(spark, [])).count() == 0
    assert_rows_equal(
        untrained.predict(documents(spark, [(1, "words")])), [(1, "und", 0.0)]
    )


def test_held_out_accuracy_meets_threshold(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("sf0.01", "documents")
    }
    predictions = document_languages(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        >= 0.98
    )
