"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import pytest

from millrace.llm import set_links
from millrace.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from millrace.llm.set_links import PrefixIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    brute_force_jaccard_pairs,
    word_ngrams,
    reference_connected_components,
    unique_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows

# Texts with 12, 9 and 8 shingles; the similarity of the first two is exactly the threshold.
THRESHOLD_TEXTS = [
    unique_words("e", 16),
    unique_words("e", 13),
    unique_words("f", 16)[3:],
]
TEXTS = assign_ids(
    [
        *TextGenerator().families(25),
        *THRESHOLD_TEXTS,
        unique_words("f", 12),
        *EDGE_CASE_TEXTS * 2,
    ]
)


def shingles(text):
    words = words_of(text)
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


SHINGLE_SETS = {doc_id: shingles(text) for doc_id, text in TEXTS.items()}


def test_components_match_brute_force(either_plan):
    expected = reference_connected_components(
        SHINGLE_SETS, brute_force_jaccard_pairs(SHINGLE_SETS, 75)
    )
    actual = near_duplicate_components(
        with_conflicting_columns(documents(either_plan, TEXTS))
    )
    assert rows(actual) == [
        (doc_id, len(SHINGLE_SETS[doc_id]), expected[doc_id]) for doc_id in TEXTS
    ]


def test_recovers_edges_missed_by_pivots(many_buckets, monkeypatch):
    pivot_pairs = PrefixIndex._pivot_pairs
    monkeypatch.setattr(
        PrefixIndex, "_pivot_pairs", lambda index: pivot_pairs(index).limit(9)
    )
    actual = near_duplicate_components(documents(many_buckets, TEXTS), threshold=0.6)
    expected = reference_connected_components(
        SHINGLE_SETS, brute_force_jaccard_pairs(SHINGLE_SETS, 60)
    )
    assert dict(rows(actual, "doc_id", "component_id")) == expected


def test_later_pivot_rounds_scan_only_unresolved_keys_without_losing_edges(
    many_buckets, monkeypatch
):
    posting_counts = []
    original_contested = set_links._contested

    def contested_spy(postings):
        posting_counts.append(postings.count())
        return original_contested(postings)

    monkeypatch.setattr(set_links, "_contested", contested_spy)
    monkeypatch.setattr(set_links, "_CROWD", 0)
    actual = near_duplicate_components(documents(many_buckets, TEXTS))
    expected = reference_connected_components(
        SHINGLE_SETS, brute_force_jaccard_pairs(SHINGLE_SETS, 75)
    )
    assert dict(rows(actual, "doc_id", "component_id")) == expected
    assert posting_counts[0] > posting_counts[1] >= posting_counts[-1]


def test_pairs_link_canonical_docs_to_each_other_and_to_their_exact_duplicates(
    many_buckets,
):
    canonical_ids = {
        doc_id: min(
            other_id
            for other_id in SHINGLE_SETS
            if SHINGLE_SETS[other_id] == shingle_set
        )
        for doc_id, shingle_set in SHINGLE_SETS.items()
    }
    expected = [
        (
            a,
            b,
            pytest.approx(
                len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
                / len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
            ),
        )
        for a, b in sorted(brute_force_jaccard_pairs(SHINGLE_SETS, 75))
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    assert rows(find_similar_pairs(documents(many_buckets, TEXTS))) == expected


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = PrefixIndex._verified

    def verified_spy(index, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(index, candidates)

    monkeypatch.setattr(PrefixIndex, "_verified", verified_spy)
    generator = TextGenerator()
    near_duplicates = [generator.edited(unique_words("n", 150), 1) for _ in range(300)]
    # These have too much unique text to meet the threshold, but overlap enough to share a prefix.
    templated = [
        f"{unique_words('t', 82)} {unique_words(f'own{n}_', 22)}" for n in range(300)
    ]
    docs = documents(
        spark,
        assign_ids([*near_duplicates, *templated, *[unique_words("x", 50)] * 300]),
    )
    assert (
        near_duplicate_components(docs).select("component_id").distinct().count() == 302
    )
    assert sum(candidate_counts) < 10 * len(near_duplicates)


def test_deduplication_keeps_first_rows_unchanged(spark):
    input_rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "lost"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows)).select(
        "text", "score", "doc_id", "`a.b`"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (2, "A  b"),
        (5, None),
        (6, None),
        (7, ""),
    ]
