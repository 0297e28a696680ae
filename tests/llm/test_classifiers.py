"""Tests for the language and quality classifiers: optimisers and accuracy on unseen text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.language import (
    CharacterNgrams,
    Ftrl,
    identify_languages,
    filter_languages,
    train_language_model,
)
from millrace.llm.quality import (
    DualCoordinateDescent,
    WordNgrams,
    filter_high_quality,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from millrace.llm.training import (
    SampleLimit,
    balanced_sample,
    document_frequencies,
    fit_on_executor,
    fit_temperature,
    log_softmax,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, rows

SYLLABLES = {"aa": "ta ri mo ke lu", "bb": "sch en ung ta ß", "cc": "ка ро ми ну"}
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 40,
]


@pytest.fixture(scope="module")
def language_model(spark):
    generators = {
        lang: TextGenerator(0, syllables) for lang, syllables in SYLLABLES.items()
    }
    valid_rows = [
        (generators[lang].text(25), lang) for lang in ["aa", "aa", "bb", "cc"] * 30
    ]
    invalid_rows = [(None, "aa"), ("123", "zz"), ("ta ri", None)]
    return train_language_model(
        frame(spark, "text string, lang string", *valid_rows, *invalid_rows)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    generator = TextGenerator()
    positives = [(generator.text(40), 1) for _ in range(150)]
    negatives = [(corrupt(generator.text(40)), 0) for corrupt in TEXT_CORRUPTIONS * 15]
    invalid_rows = [("ta ri", None), ("ta ri", 7), (None, 0)]
    return train_quality_model(
        frame(spark, "text string, label int", *positives, *negatives, *invalid_rows)
    )


def test_identifies_language_of_unseen_words(spark, language_model):
    generators = {
        lang: TextGenerator(1, syllables) for lang, syllables in SYLLABLES.items()
    }
    languages = [*SYLLABLES] * 30
    docs = documents(spark, assign_ids(generators[lang].text(12) for lang in languages))
    predictions = rows(
        identify_languages(docs, language_model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == languages
    assert all(0.5 < score < 1 for _, _, score in predictions)


def test_language_identification_does_not_truncate_long_text(spark, language_model):
    text = f"{'ta ' * 2000} {TextGenerator(2, SYLLABLES['cc']).text(100_000)}"
    predictions = identify_languages(documents(spark, {1: text}), language_model)
    assert rows(predictions, "lang_pred") == [("cc",)]


def test_language_is_undetermined_only_for_texts_without_letters(spark, language_model):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions = rows(
        identify_languages(docs, language_model), "text", "lang_pred", "score"
    )
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for text, lang, score in predictions:
        assert (lang != "und") == (score > 0) == any(map(str.isalpha, text or ""))


def test_filters_preserve_rows_and_evaluate_udf_once(
    spark, language_model, quality_model
):
    target_text = TextGenerator(3, SYLLABLES["aa"]).text(40)
    other_text = TextGenerator(3, SYLLABLES["cc"]).text(40)
    docs = with_conflicting_columns(
        documents(spark, {1: target_text, 2: TEXT_CORRUPTIONS[1](other_text), 3: None})
    )
    for filtered in filter_languages(docs, language_model, ["aa"]), filter_high_quality(
        docs, quality_model
    ):
        assert rows(filtered) == rows(docs.filter("doc_id = 1"))
        assert physical_plan(filtered.select("*")).count("ArrowEvalPython") == 1


def test_quality_model_generalises_to_unseen_words(spark, quality_model):
    generator = TextGenerator(1)
    cases = [(generator.text(40), 1) for _ in range(60)]
    cases += [(corrupt(generator.text(40)), 0) for corrupt in TEXT_CORRUPTIONS * 20]
    scored = score_quality(
        frame(spark, "text string, truth int", *cases), quality_model
    )
    assert scored.filter("predicted = truth").count() >= 0.95 * len(cases)


def test_every_row_gets_a_quality_score(spark, quality_model):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, t) for t in [*EDGE_CASE_TEXTS * 2, "ta ri " * 200_000]]
        )
    )
    scores = rows(score_quality(docs, quality_model), "score", "predicted")
    assert len(scores) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )


def test_models_trained_on_empty_data_filter_no_rows(spark):
    docs = documents(spark, {1: "some words"})
    language = train_language_model(frame(spark, "text string, lang string"))
    quality = train_quality_model(frame(spark, "text string, label int"))
    assert rows(identify_languages(docs, language), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert rows(score_quality(docs, quality), "score") == [(0.5,)]
    assert rows(filter_high_quality(filter_languages(docs, language), quality)) == rows(
        docs
    )


def test_character_ngrams_are_counted_per_text():
    ngram_counts = CharacterNgrams(bits=22).count(pa.array(["Ab, 12 ab", "", "éÉ"]))
    for (_, counts), normalised in zip(
        ngram_counts, [" ab ab ", " ", " éé "], strict=True
    ):
        expected = Counter(
            ngram
            for order in (1, 2, 3)
            for ngram in word_ngrams(list(normalised), order)
        )
        assert sorted(counts) == sorted(expected.values())


def test_document_frequencies_cover_all_rows(spark):
    generator = TextGenerator()
    ngrams = WordNgrams(bits=13)
    examples = [(generator.text(n % 9), n % 2) for n in range(3000)]
    expected = np.zeros((2, 1 << 13), np.int64)
    for text, label in examples:
        expected[label, ngrams.count(pa.array([text])).features] += 1
    df = frame(spark, "text string, label int", *examples).repartition(2)
    assert (document_frequencies(df, ngrams.count, 13, 2) == expected).all()


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    examples = [
        *((f"text {n:04}", int(n < 100)) for n in range(2000)),
        *[("same", 0)] * 900,
    ]
    df = frame(spark, "text string, label int", *examples)

    def collect_sample(examples, **limits):
        return fit_on_executor(
            balanced_sample(examples, SampleLimit(**limits)), lambda table: table
        )

    sample = collect_sample(df, max_rows=120)
    assert len(set(sample["text"])) == len(sample) == 120
    assert 40 < sum(sample["label"].to_pylist()) < 80
    assert collect_sample(df.repartition(5), max_rows=120) == sample
    assert len(collect_sample(df, max_bytes=90)) == 10
    assert len(collect_sample(df, max_bytes=3)) == 0


def test_ftrl_regularisation_zeroes_noise_weights():
    noise = np.random.default_rng(0).integers(3, 100, 300)
    values = np.array([1, 0.2], np.float32)
    examples = [
        (np.array([n % 3, noise_feature]), values, n % 3)
        for n, noise_feature in enumerate(noise)
    ]
    weights = Ftrl(l1=0.5).fit(examples, 100, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert (
        np.abs(Ftrl(l1=0.5, l2=50).fit(examples, 100, 3)).sum() < np.abs(weights).sum()
    )


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = rng.integers(0, 2, 60)
    points[:, 0] += labels
    examples = [
        (np.arange(3), x, int(label)) for x, label in zip(points, labels, strict=True)
    ]
    weights = np.append(
        *DualCoordinateDescent(tolerance=1e-7, max_epochs=10**4).fit(examples, 3)
    )

    def loss(w):
        return (
            w @ w / 2
            + np.maximum(0, 1 - (2 * labels - 1) * (points @ w[:3] + w[3])).sum()
        )

    assert all(
        loss(weights) <= loss(weights + step) for step in rng.normal(0, 0.01, (500, 4))
    )


def test_log_count_ratios():
    ratios = log_count_ratios(np.array([[3, 0, 0], [0, 0, 9]]))
    assert ratios == pytest.approx(
        np.log([(1 / 12) / (4 / 6), 1 / 2, (10 / 12) / (1 / 6)])
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = [rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
