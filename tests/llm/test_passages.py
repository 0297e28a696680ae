"""Tests for compact windows against Cartesian trees, and passage removal against brute force."""

import tracemalloc
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import other_holders
from millrace.llm.compact_windows import (
    PassageRule,
    find_candidate_passages,
    compact_windows,
)
from millrace.llm.corpus import Corpus
from millrace.llm.exchange import with_corpus_totals
from millrace.llm.passage_matches import iter_comparisons
from millrace.llm.passages import (
    drop_repeated_passages,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    word_ngrams,
    unique_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def tree_windows(hashes, left, right, width):
    """Return (min-hash, first start, start count) per Cartesian tree node at least `width` wide."""
    if right - left < width:
        return []
    root = min(range(left, right), key=hashes.__getitem__)
    first = max(left, root - width + 1)
    last = min(root, right - width)
    return [
        *tree_windows(hashes, left, root, width),
        (hashes[root], first, last - first + 1),
        *tree_windows(hashes, root + 1, right, width),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), unique=True), st.integers(1, 12))
def test_compact_windows_match_cartesian_tree(hashes, width):
    starts = np.arange(len(hashes) - width + 1)
    windows = compact_windows(
        np.array(hashes, np.uint64), width, starts, np.zeros_like(starts)
    )
    assert list(zip(*windows, strict=True)) == tree_windows(
        hashes, 0, len(hashes), width
    )


def reference_exact_duplicates(texts, width):
    """Return (doc_id, position) for each word in an n-gram that also occurs in an earlier text."""
    seen, duplicates = set(), set()
    for doc_id, text in sorted(texts.items()):
        ngrams = word_ngrams(words_of(text), width)
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        duplicates |= {
            (doc_id, pos + offset) for pos in starts for offset in range(width)
        }
        seen.update(ngrams)
    return duplicates


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(n_hashes=1, min_collisions=1)]
)
def test_finds_all_exact_duplicates_without_false_positives(either_plan, rule):
    generator = TextGenerator()
    # Boilerplate lines produce min-hashes that first occur in documents without the passage.
    lines = [generator.text(20) for _ in range(4)]
    boilerplate_texts = [
        " ".join(generator.random.choices(lines, k=1 + n // 8)) for n in range(50)
    ]
    texts = assign_ids(
        [*boilerplate_texts, *generator.families(8), *EDGE_CASE_TEXTS * 2]
    )
    spans = rows(find_repeated_passages(documents(either_plan, texts), rule))
    actual = {
        (doc_id, pos) for doc_id, start, stop, _ in spans for pos in range(start, stop)
    }
    assert actual >= reference_exact_duplicates(texts, 50)
    for doc_id, start, stop, source_id in spans:
        span_passages = [
            set(s)
            for s in word_ngrams(word_ngrams(words_of(texts[doc_id]), 5), 46)[
                start : stop - 49
            ]
        ]
        source_passages = [
            set(s) for s in word_ngrams(word_ngrams(words_of(texts[source_id]), 5), 46)
        ]
        assert source_id < doc_id
        assert any(
            4 * len(a & b) >= 3 * len(a | b)
            for a in span_passages
            for b in source_passages
        )


def reference_near_duplicates(texts):
    """Return (doc_id, position) for each word to remove, by brute force against earlier texts."""
    shingles = {
        doc_id: word_ngrams(words_of(text), 5) for doc_id, text in texts.items()
    }
    passages = {
        doc_id: [set(window) for window in word_ngrams(doc_shingles, 46)]
        for doc_id, doc_shingles in shingles.items()
    }
    duplicates = set()
    for source_id, doc_id in combinations(sorted(texts), 2):
        source_shingles, matched = set(shingles[source_id]), set()
        for pos, a in enumerate(passages[doc_id]):
            candidates = (
                passages[source_id]
                if 4 * len(a & source_shingles) >= 3 * len(a)
                else []
            )
            if any(4 * len(a & b) >= 3 * len(a | b) for b in candidates):
                matched.update(range(pos, pos + 46))
        for is_matched, run in groupby(
            range(len(shingles[doc_id])), matched.__contains__
        ):
            hits = [pos for pos in run if shingles[doc_id][pos] in source_shingles]
            if is_matched and hits[-1] + 5 - hits[0] >= 50:
                duplicates |= {(doc_id, pos) for pos in range(hits[0], hits[-1] + 5)}
    return duplicates


def detect_duplicate_words(spark, texts):
    spans = rows(find_repeated_passages(documents(spark, texts)))
    return {
        (doc_id, pos) for doc_id, start, stop, _ in spans for pos in range(start, stop)
    }


def test_finds_near_duplicates_when_earlier_texts_contain_fragments(either_plan):
    texts, generator = [], TextGenerator()
    for n in range(6):
        words = unique_words(f"p{n}_", 60).split()
        near_duplicates = [
            [*words[:30], f"changed{n}_{copy}", *words[31:]] for copy in range(2)
        ]
        texts += map(" ".join, [*[words[:40], words[20:]] * 3, words, *near_duplicates])
    lines = [generator.text(20) for _ in range(4)]
    boilerplate_texts = (
        " ".join(generator.random.sample(lines, k=4)) for _ in range(40)
    )
    texts = assign_ids(
        [*texts, *lines, *(generator.edited(text, 1) for text in boilerplate_texts)]
    )
    assert detect_duplicate_words(either_plan, texts) == reference_near_duplicates(
        texts
    )


def test_candidates_include_sources_with_few_first_occurrence_windows(spark):
    texts = []
    for n in range(20):
        words = unique_words(f"p{n}_", 50).split()
        texts += map(
            " ".join, [words[:42] + [f"a{n}"] * 8, words[:45] + [f"b{n}"] * 5, words]
        )
    corpus = Corpus.of(documents(spark, enumerate(texts)))

    def collect_candidate_pairs(rule):
        candidates = find_candidate_passages(corpus, rule).selectExpr(
            "source_id", "inline(stretches)"
        )
        return {
            (row.doc_id, row.source_id)
            for row in candidates.collect()
            if row.collisions[0] >= 8
        }

    expected = collect_candidate_pairs(PassageRule(min_collisions=1))
    assert any(source_id % 3 == 1 for _, source_id in expected)
    assert collect_candidate_pairs(PassageRule()) == expected


def test_finds_near_duplicate_when_source_has_repeated_lines(spark):
    words = unique_words("p", 50).split()
    generator = TextGenerator()
    source = [*words[10:40], unique_words("between", 60), *words]
    near_duplicate = [*words[:8], "changed", *words[9:]]
    lines = [generator.text(20) for _ in range(4)]
    boilerplate_texts = (
        " ".join(generator.random.choices(lines, k=4)) for _ in range(40)
    )
    edited = (generator.edited(text, 1) for text in boilerplate_texts)
    texts = dict(
        enumerate([" ".join(source), " ".join(near_duplicate), *lines, *edited])
    )
    actual = detect_duplicate_words(spark, texts)
    assert actual >= {(1, pos) for pos in range(50)}
    assert actual == reference_near_duplicates(texts)


def test_removes_only_the_duplicate_passage_from_later_documents(many_buckets):
    passage = unique_words("p", 50)
    short_passage = unique_words("s", 49)
    long_passage = unique_words("q", 90)
    texts = {
        1: f"first {passage} then {short_passage} and {long_passage}",
        2: f"{unique_words('é', 30)}\n{passage.upper()}\n\nThe end",
        3: f"{unique_words('a', 30)} {short_passage} {unique_words('b', 30)}",
        4: f"near {long_passage.replace('q45', 'changed twice')} copy",
        5: f"{unique_words('own', 60)} {unique_words('own', 60)}",
        6: passage,
        7: None,
    }
    cleaned = remove_repeated_passages(documents(many_buckets, texts))
    expected_changes = {2: f"{unique_words('é', 30)}\nThe end", 4: "near copy", 6: ""}
    assert dict(rows(cleaned, "doc_id", "text")) == texts | expected_changes
    assert rows(
        cleaned.filter("n_removed_words > 0"), "doc_id", "n_removed_words", "removed"
    ) == [
        (2, 50, [{"start": 30, "stop": 80}]),
        (4, 91, [{"start": 1, "stop": 92}]),
        (6, 50, [{"start": 0, "stop": 50}]),
    ]


def test_finds_passage_at_end_of_long_text_and_across_many_documents(spark):
    passage = unique_words("p", 60)
    lengths = [200_000, *[5] * 600, 200_000]
    texts = {
        n: f"{unique_words(f'w{n}_', length)} {passage}"
        for n, length in enumerate(lengths)
    }
    cleaned = remove_repeated_passages(documents(spark, texts))
    assert rows(cleaned, "doc_id", "n_removed_words") == [
        (n, 60 if n else 0) for n in texts
    ]


def test_deduplication_preserves_columns_and_drops_only_emptied_documents(spark):
    passage = unique_words("p", 50)
    input_rows = [
        (1, passage),
        (1, passage),
        (2, f" {passage}"),
        (3, ""),
        (4, None),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows)).select(
        "text", "size", "doc_id", "`a.b`"
    )
    deduplicated = drop_repeated_passages(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [(1, passage), (3, ""), (4, None)]


def test_common_passage_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_pairs = other_holders._pairs

    def pairs_spy(*args):
        pairs = original_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(other_holders, "_pairs", pairs_spy)
    passage, n = unique_words("p", 60), 200
    # Each ending occurs earlier without the passage, so it stays unresolved after passage removal.
    endings = [f"{unique_words(f'e{i}_', 60)} p56 p57 p58 p59 end{i}" for i in range(n)]
    texts = [*endings, *endings, *(f"{passage} end{i}" for i in range(n))]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts)))
    expected = [0] * n + [65] * n + [0] + [60] * (n - 1)
    assert rows(cleaned, "doc_id", "n_removed_words") == list(enumerate(expected))
    assert sum(pair_counts) <= 2 * n


def test_batched_comparisons_match_pairwise_reference():
    generator = TextGenerator()
    lines = [generator.text(20) for _ in range(3)] + ["to and fro " * 7]
    texts = [
        generator.edited(" ".join(generator.random.choices(lines, k=4)), 1)
        for _ in range(30)
    ]
    source_ids, doc_ids = np.array(list(combinations(range(len(texts)), 2))).T
    candidate_texts = pa.array(texts).take(doc_ids)
    actual = set()
    for batch, comparison in iter_comparisons(
        candidate_texts, source_ids, pa.array(texts), PassageRule()
    ):
        for pair, start, stop in zip(*comparison.spans(), strict=True):
            actual |= {(doc_ids[batch][pair], pos) for pos in range(start, stop)}
    assert actual == reference_near_duplicates(dict(enumerate(texts)))


def test_large_bucket_is_fully_deduplicated_with_bounded_memory(spark, monkeypatch):
    def run_in_single_bucket(corpus, n_buckets, summarise, combine, finish, schema):
        def finish_with_memory_check(docs, changes):
            tracemalloc.start()
            try:
                result, (_, peak) = (
                    finish(docs, changes),
                    tracemalloc.get_traced_memory(),
                )
            finally:
                tracemalloc.stop()
            if peak > 10 * docs["text"].nbytes:
                raise MemoryError(f"{peak} bytes for {docs['text'].nbytes} of text")
            return result

        return with_corpus_totals(
            corpus, 1, summarise, combine, finish_with_memory_check, schema
        )

    for module in ("other_holders", "compact_windows"):
        monkeypatch.setattr(
            f"millrace.llm.{module}.with_corpus_totals", run_in_single_bucket
        )
    texts = dict(enumerate([unique_words(f"{i}w", 600) for i in range(500)] * 2))
    actual = remove_repeated_passages(documents(spark, texts)).select(
        "doc_id", "n_removed_words"
    )
    assert dict(rows(actual)) == {doc_id: 600 * (doc_id >= 500) for doc_id in texts}
