"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from millrace.llm.piece_lattice import PieceVocabulary
from millrace.llm.segmentation import decode_segmentations, sample_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return PieceVocabulary.from_file(model_file)


def all_segmentations(text, vocabulary, alpha):
    """Map packed token ids to probability for each segmentation of ASCII text (no byte pieces)."""
    piece_ids = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
    }

    def enumerate_paths(suffix):
        prefixes = [
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids
        ]
        return (
            [
                [piece_ids[prefix], *path]
                for prefix in prefixes
                for path in enumerate_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [[]]
        )

    paths = enumerate_paths(f" {text}".encode())
    weights = np.exp([alpha * vocabulary.log_probs[path].sum() for path in paths])
    return {
        np.array(path, "<u4").tobytes(): p
        for path, p in zip(paths, weights / weights.sum())
    }


def test_samples_are_distinct_and_round_trip(spark, vocabulary, model_file):
    long_texts = [TextGenerator().text(400_000), "7" * 300_000 + " and a late choice"]
    texts = assign_ids([*EDGE_CASE_TEXTS, *TextGenerator().families(3), *long_texts])
    sampled = sample_segmentations(
        with_conflicting_columns(documents(spark, texts)), vocabulary, k=4
    )
    decoded = decode_segmentations(sampled, vocabulary).toArrow()
    actual = rows(decoded.select(["doc_id", "token_ids", "text"]))
    assert len(set(actual)) == len(actual) and all(decoded["round_trips"].to_pylist())
    assert {(doc_id, text) for doc_id, _, text in actual} == {
        (k, t or "") for k, t in texts.items()
    }
    counts = Counter(doc_id for doc_id, _, _ in actual)
    assert all(
        counts[doc_id] == 4 for doc_id, text in texts.items() if len(text or "") > 20
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert all(
        processor.decode(np.frombuffer(ids, "<u4").tolist()) == t
        for _, ids, t in actual
    )


def test_large_k_returns_all_segmentations_with_probabilities(spark, vocabulary):
    expected = all_segmentations("the mill, 7", vocabulary, 0.5)
    sampled = sample_segmentations(
        documents(spark, {1: "the mill, 7"}), vocabulary, k=10**4
    )
    assert rows(sampled, "token_ids", "log_probability", "log_inclusion") == [
        (ids, pytest.approx(math.log(prob)), 0)
        for ids, prob in sorted(expected.items())
    ]


def test_samples_are_drawn_without_replacement_and_weights_are_unbiased(
    spark, vocabulary
):
    n = 20_000
    probs = all_segmentations("to be", vocabulary, 0.1)
    docs = documents(spark, dict.fromkeys(range(n), "to be"))
    sampled = sample_segmentations(docs, vocabulary, k=3, alpha=0.1)
    frequencies = Counter()
    estimates = defaultdict(float)
    columns = ("sample", "token_ids", "log_probability", "log_inclusion")
    for sample_index, ids, log_probability, log_inclusion in rows(sampled, *columns):
        frequencies[sample_index, ids] += 1 / n
        estimates[ids] += math.exp(log_probability - log_inclusion) / n
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        actual = frequencies[0, ids], frequencies[1, ids], estimates[ids]
        assert actual == pytest.approx((prob, second_draw_prob, prob), abs=0.015)


def test_samples_depend_only_on_row_and_seed(spark, vocabulary):
    texts = assign_ids([TextGenerator().text(40)] * 30)

    def collect_samples(docs, seed=0):
        return set(rows(sample_segmentations(docs, vocabulary, seed=seed)))

    docs = documents(spark, texts)
    subset = documents(spark, list(texts.items())[5:9] * 2)
    all_samples = collect_samples(docs)
    assert (
        collect_samples(subset.coalesce(1))
        < all_samples
        == collect_samples(docs.repartition(7))
    )
    assert len(
        {ids for *_, ids, _ in all_samples}
    ) > 80 and not all_samples & collect_samples(docs, seed=1)
    assert len(collect_samples(documents(spark, [(None, "a null id")] * 2))) == 3
