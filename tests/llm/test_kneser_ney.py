"""Tests for the sharded Kneser-Ney language model against the textbook formulas."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.kneser_ney import (
    NgramModel,
    estimate_discounts,
    score_documents,
    train_ngram_model,
)
from millrace.llm.ngram_counts import Tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import physical_plan, rows


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        return word_ngrams(
            [*["start"] * (self.order - 1), *words_of(text), "end"], self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.after[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts[ngram[-1]]
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * backoff_prob
        ) / next_counts.total()

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(many_buckets, tmp_path, order):
    generator = TextGenerator()
    train_texts = [*(generator.text(60) for _ in range(250)), *EDGE_CASE_TEXTS]
    eval_texts = assign_ids(
        [*train_texts[-30:], *(generator.edited(text, 5) for text in train_texts[:20])]
    )
    docs = documents(
        many_buckets,
        [
            *assign_ids(train_texts).items(),
            *assign_ids(train_texts).items(),
            (None, "no id"),
        ],
    )
    model_dir = str(tmp_path / "a model")
    train_ngram_model(with_conflicting_columns(docs), model_dir, order)
    model = NgramModel.load(many_buckets, model_dir)
    reference = ReferenceModel(train_texts, order)

    counts = Counter(
        token for text in train_texts for token in [*words_of(text), "end"]
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in eval_texts.items():
        token_counts = [counts[token] for token in [*words_of(text), "end"]]
        scores = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        ), reference.score(text)
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                *map(pytest.approx, scores),
            )
        )
    scored = score_documents(
        with_conflicting_columns(documents(many_buckets, eval_texts)), model
    )
    assert (
        rows(scored, "doc_id", "n_tokens", "n_known", "unigram_score", "score")
        == expected
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))


def test_next_token_probabilities_sum_to_one(spark, tmp_path):
    generator = TextGenerator()
    text = generator.text(3000)
    model = train_ngram_model(documents(spark, {1: text}), str(tmp_path))
    for context in ("", " ".join(text.split()[:2]), "never seen"):
        continuations = [
            context,
            *(f"{context} {word}" for word in {*text.split(), "unknown"}),
        ]
        tokens = Tokens.of(pa.array(continuations), model.vocabulary, 3)
        next_positions = tokens.places[tokens.offsets[:-1] + len(context.split())]
        assert model.probabilities(tokens.ids)[next_positions].sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, {}), str(tmp_path))


def test_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 0, 20, 10)
        == estimate_discounts(9, 1, 50, 1)
        == (0.5, 1, 1.5)
    )


def test_scores_long_text_without_truncation_or_shuffle(spark, tmp_path):
    docs = documents(spark, {1: "a b c " * 800_000}).persist()
    scored = score_documents(docs, train_ngram_model(docs, str(tmp_path)))
    assert "Exchange" not in physical_plan(scored).partition("InMemoryRelation")[0]
    assert rows(scored, "n_tokens", "perplexity") == [
        (2_400_001, pytest.approx(1, abs=1e-3))
    ]
    docs.unpersist()


def test_model_trained_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    model = train_ngram_model(documents(spark, {}), str(tmp_path))
    scored = score_documents(documents(spark, {1: "a b"}), model)
    assert rows(scored, "n_tokens", "n_known", "unigram_score", "score") == [
        (3, 0, 0, 0)
    ]
