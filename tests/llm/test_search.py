"""Tests for sharded, pruned BM25 search against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import search as search_module
from millrace.llm.exchange import unpack_varints
from millrace.llm.search import SCORE_UNIT, Bm25, Shard, build_index, search, traverse
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def brute_force_search(texts, queries, k, k1=1.2, b=0.75):
    """Score every document and return the top-k (query_id, rank, doc_id, score) rows per query."""
    counts = {doc_id: Counter(words_of(text)) for doc_id, text in texts.items()}
    doc_freqs = Counter(word for term_freqs in counts.values() for word in term_freqs)
    mean_length = sum(term_freqs.total() for term_freqs in counts.values()) / len(
        counts
    )

    def score_term(word, term_freqs):
        idf = math.log(
            1 + (len(counts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = k1 * (1 - b + b * term_freqs.total() / mean_length)
        return idf * term_freqs[word] * (k1 + 1) / (term_freqs[word] + length_norm)

    results = []
    for query_id, text in sorted(queries.items()):
        query_terms = words_of(text)
        scores = {
            doc_id: math.fsum(
                score_term(word, term_freqs)
                for word in query_terms
                if word in term_freqs
            )
            for doc_id, term_freqs in counts.items()
        }
        top_k = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[
            :k
        ]
        for rank, (neg_score, doc_id) in enumerate(top_k, 1):
            results.append(
                (query_id, rank, doc_id, pytest.approx(-neg_score, rel=1e-5))
            )
    return results


def as_queries(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "query_id")


def build_shard(texts):
    return Shard.of(pa.table({"doc_id": list(texts), "text": list(texts.values())}))


@pytest.mark.parametrize(("k", "bm25"), [(5, Bm25()), (1, Bm25(2, 0.3)), (500, Bm25())])
def test_sharded_search_matches_brute_force(many_buckets, monkeypatch, k, bm25):
    monkeypatch.setattr("millrace.llm.search._MERGE_FAN_IN", 1 + k)
    generator = TextGenerator()
    texts = assign_ids(
        [*generator.families(40), *[generator.text(30)] * 60, *EDGE_CASE_TEXTS]
    )
    queries = assign_ids(
        [*list(texts.values())[::4], *EDGE_CASE_TEXTS, "unknown", generator.text(1500)]
    )
    docs = documents(many_buckets, [*texts.items(), *texts.items(), (None, "no id")])
    index = build_index(with_conflicting_columns(docs))
    assert index.count() > 3
    actual = search(
        index, with_conflicting_columns(as_queries(many_buckets, queries)), k, bm25
    )
    assert rows(actual) == brute_force_search(texts, queries, k, bm25.k1, bm25.b)


def test_selective_queries_prune_most_documents_without_losing_hits():
    generator = TextGenerator()
    texts = dict(
        enumerate(generator.text(generator.random.randint(5, 60)) for _ in range(3000))
    )
    shard = Shard.of(pa.table({"doc_id": list(texts), "text": list(texts.values())}))
    blocks = shard.document_blocks(
        Bm25().weights(shard, len(texts), shard.n_words.sum()), size=32
    )
    n_scored = 0
    for query in (
        f"{generator.words[0]} {word}" for word in generator.words[303:383:4]
    ):
        query_block = Shard.of(pa.table({"doc_id": [0], "text": [query]})).query_block(
            shard.terms
        )
        traversal = traverse(query_block, blocks, len(shard.terms), 3)
        hits = traversal.hits()
        n_scored = n_scored + traversal.n_scored
        actual = zip(
            hits.query_ids, np.arange(1, 4), hits.doc_ids, hits.scores * SCORE_UNIT
        )
        assert list(actual) == brute_force_search(texts, {0: query}, 3)
    assert n_scored < 0.2 * 20 * len(texts)


def test_partial_hit_count_is_bounded_by_cores_not_shards(many_buckets, monkeypatch):
    original_merged = search_module._merged
    hit_counts = []

    def merged_spy(partial_hits, *args):
        hit_counts.append(len(unpack_varints(partial_hits.toArrow()["doc_ids"])))
        return original_merged(partial_hits, *args)

    monkeypatch.setattr(search_module, "_merged", merged_spy)
    generator = TextGenerator()
    n_cores = many_buckets.sparkContext.defaultParallelism
    texts = assign_ids(generator.text(300) for _ in range(80 * n_cores))
    queries = assign_ids(list(texts.values())[:5])
    index = build_index(documents(many_buckets, texts))
    assert index.count() > 2 * n_cores
    actual = search(index, as_queries(many_buckets, queries), 3)
    assert rows(actual) == brute_force_search(texts, queries, 3)
    assert 0 < sum(hit_counts) <= n_cores * len(queries) * 3


def test_partitioned_multilingual_queries_match_brute_force(many_buckets):
    generators = [
        TextGenerator(),
        TextGenerator(1, "bu ge fo xa"),
        TextGenerator(2, "ta ri zo we qu"),
    ]
    monolingual = [
        generator.text(generator.random.randint(1, 90))
        for generator in generators
        for _ in range(130)
    ]
    texts = assign_ids(
        [
            *monolingual,
            *(f"{a} {b}" for a, b in zip(monolingual[:20], monolingual[-20:])),
            *EDGE_CASE_TEXTS,
        ]
    )
    queries = as_queries(many_buckets, texts)
    assert len(search_module._write_query_parts(queries, 10)) > len(generators)
    actual = search(build_index(documents(many_buckets, texts)), queries)
    assert rows(actual) == brute_force_search(texts, texts, 10)


def test_full_document_queries_need_few_exact_scores():
    generator = TextGenerator()
    texts = dict(
        enumerate(
            generator.text(generator.random.randint(50, 150)) for _ in range(2000)
        )
    )
    queries = dict(list(texts.items())[:20])
    shard = build_shard(texts)
    blocks = shard.document_blocks(
        Bm25().weights(shard, len(texts), shard.n_words.sum())
    )
    traversal = traverse(
        build_shard(queries).query_block(shard.terms), blocks, len(shard.terms), 3
    )
    assert list(traversal.hits().doc_ids) == [
        row[2] for row in brute_force_search(texts, queries, 3)
    ]
    assert traversal.n_exact < 0.01 * len(queries) * len(texts)


@pytest.mark.parametrize("spread", [1, 50, 2**20])
@pytest.mark.parametrize("n_unrelated", [0, 2000])
def test_ranking_is_exact_for_score_gaps_below_float32_precision(spread, n_unrelated):
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(30)]
    shard = build_shard(dict.fromkeys(range(400), " ".join(words)))
    weights = 2**31 + 100 + rng.integers(0, spread, len(shard.members))
    # Adding many unrelated queries makes these terms rare within the query block.
    queries = dict(enumerate([" ".join(words * 3)] * 2 + ["unrelated"] * n_unrelated))
    blocks = shard.document_blocks(weights.astype(float), size=64)[::-1]
    hits = traverse(
        build_shard(queries).query_block(shard.terms), blocks, len(words), 5
    ).hits()
    scores = {
        doc_id: 3 * weights[shard.members == i].sum()
        for i, doc_id in enumerate(shard.ids)
    }
    top_k = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
    assert list(zip(hits.doc_ids, hits.scores)) == top_k * 2


@pytest.mark.parametrize(
    ("texts", "queries"), [({}, {1: "a"}), ({1: "a"}, {}), ({1: ""}, {1: "a"})]
)
def test_empty_corpus_or_queries_return_no_hits(spark, texts, queries):
    assert (
        rows(search(build_index(documents(spark, texts)), as_queries(spark, queries)))
        == []
    )
