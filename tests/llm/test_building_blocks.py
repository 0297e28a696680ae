"""Tests for the helpers shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from millrace.llm.arrays import argsort_hashes, merge_intervals, mix64
from millrace.llm.components import Components
from millrace.llm.corpus import Corpus
from millrace.llm.exchange import (
    KeyedValues,
    pack_varints,
    unpack_varints,
    with_corpus_totals,
)
from millrace.llm.hash_tables import HashTable, shard_of, write_shard
from millrace.llm.words import Words
from tests.llm.support import (
    TextGenerator,
    assign_ids,
    documents,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame, rows

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.text("abAB é\n\t\x00", max_size=40) | st.text(), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            words.hashes.tolist(),
            (w for doc_words in expected for w in doc_words),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    offsets = np.array([0, len(numbers) // 2, len(numbers)])
    packed = pack_varints(np.array(numbers, np.int64), offsets)
    assert unpack_varints(packed).tolist() == numbers
    assert unpack_varints(packed[1:]).tolist() == numbers[offsets[1] :]


@no_deadline
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@no_deadline
@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    first_indices, stops, merged_ids = merge_intervals(starts, starts + lengths, groups)
    assert (
        (starts[first_indices][merged_ids] <= starts) & (starts < stops[merged_ids])
    ).all()
    points = {
        (group, pos) for group, start, n in intervals for pos in range(start, start + n)
    }
    merged = list(zip(groups[first_indices], starts[first_indices], stops, strict=True))
    assert [
        (g, pos) for g, start, stop in merged for pos in range(start, stop)
    ] == sorted(points)
    assert not any((group, stop) in points for group, _, stop in merged)


@pytest.mark.parametrize(("n_keys", "shard_bits"), [(1, 0), (3, 3), (5000, 2)])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, n_keys, shard_bits
):
    lookup_keys = np.sort(mix64(np.arange(2 * n_keys, dtype=np.uint64)))
    expected = np.zeros((2, len(lookup_keys)), np.int64)
    expected[:, ::2] = [np.arange(n_keys) % 7 + 1, np.arange(n_keys) % 3 << 40]
    keys = lookup_keys[::2]
    columns = expected[:, ::2]
    files = [None] * 2**shard_bits
    for shard in set(shard_of(keys, shard_bits)):
        in_shard = shard_of(keys, shard_bits) == shard
        files[shard] = write_shard(
            tmp_path.as_uri(), shard_bits, keys[in_shard], columns[:, in_shard]
        )
    assert (
        HashTable(tmp_path.as_uri(), tuple(files), 2).get(lookup_keys) == expected
    ).all()


def test_corpus_deduplicates_by_doc_id(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")])
    )
    corpus = Corpus.of(docs.union(docs))
    assert rows(corpus.texts) == [(1, "b"), (2, "")]
    assert corpus.documents.columns == docs.columns


def test_invalid_utf8_decodes_to_replacement_character(spark):
    binary_docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").alias("text")
    )
    docs = binary_docs.withColumn("text", col("text").cast("string"))
    assert rows(Corpus.of(docs).texts) == [(0, "a�")]


def test_each_bucket_receives_corpus_totals_for_its_keys(many_buckets):
    def count_words(docs: pa.Table) -> KeyedValues:
        return KeyedValues(
            *np.unique(Words.of(docs["text"]).hashes, return_counts=True)
        )

    def emit_totals(docs: pa.Table, updates: KeyedValues) -> pa.Table:
        local_counts = count_words(docs)
        return pa.table(
            {
                "key": local_counts.keys.view(np.int64),
                "total": local_counts.updated(updates),
            }
        )

    generator = TextGenerator()
    texts = [generator.text(30) for _ in range(40)]
    corpus = Corpus.of(documents(many_buckets, assign_ids(texts)))
    totals = with_corpus_totals(
        corpus, 7, count_words, np.add, emit_totals, "key long, total long"
    )
    expected = Counter(Words.of(pa.array(texts)).hashes.view(np.int64).tolist())
    assert set(rows(totals)) == set(expected.items())


def test_connected_components_of_shuffled_chain_and_star_graphs(either_plan):
    chain = TextGenerator().random.sample(range(40), 40)
    edges = {
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(50, 90)),
    }
    edges_df = frame(either_plan, "left_id long, right_id long", *edges)
    labelled = (
        Components.unlinked(either_plan)
        .merged(edges_df)
        .label(either_plan.range(100), "id")
    )
    assert dict(rows(labelled)) == reference_connected_components(range(100), edges)
