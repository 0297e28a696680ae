"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros et al. 2012).

Shingles are ordered by document frequency. Documents with the same prefix and size are grouped, and
candidate group pairs are filtered before their members are compared.

Each document is represented by its set of distinct shingles of ``shingle_words`` words. A shorter
document has its whole word sequence as its only shingle. A document with no words has an empty set
and matches nothing. Rows with a null id are dropped, and rows that share an id count as one document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from millrace.llm.arrays import (
    chain,
    argsort_hashes,
    mix64,
    lengths_to_offsets,
    run_ids,
    find_runs,
    sliding_reduce,
)
from millrace.llm.cluster import checkpoint
from millrace.llm.components import Components
from millrace.llm.corpus import Corpus
from millrace.llm.exchange import KeyedValues, with_corpus_totals
from millrace.llm.set_links import (
    PrefixIndex,
    JaccardThreshold,
    prefix,
    prefix_postings,
    group_by_elements,
    collapse_equivalent_sets,
)
from millrace.llm.words import Words
from millrace.operators.joins import SideTable


def near_duplicate_components(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's lowest id."""
    sets = _build_ranked_sets(
        Corpus.of(docs), JaccardThreshold(threshold), shingle_words
    )
    sizes = sets.select("doc_id", col("size").alias("n_shingles"))
    return _find_components(sets, JaccardThreshold(threshold)).label(sizes)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id row of each component, unchanged. Texts with no words are always kept."""
    corpus = Corpus.of(docs)
    sets = _build_ranked_sets(corpus, JaccardThreshold(threshold), shingle_words)
    duplicates = _find_components(sets, JaccardThreshold(threshold)).table
    return duplicates.join(corpus.documents, ["text"], "anti").to(
        corpus.documents.schema
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return similar pairs and their ``similarity``, with ``left_id`` less than ``right_id``.

    Documents with identical sets are each paired with the first of them, which represents them in
    all other pairs. Distinct but mutually similar texts still produce a quadratic number of pairs;
    use :func:`near_duplicate_components` to avoid this when only the clusters are needed.
    """
    sets = _build_ranked_sets(
        Corpus.of(docs), JaccardThreshold(threshold), shingle_words
    )
    distinct_sets, duplicate_pairs = collapse_equivalent_sets(
        sets.filter(size("shared") > 0), JaccardThreshold(1.0)
    )
    pairs = _build_grouped_index(distinct_sets, JaccardThreshold(threshold)).pairs()
    return pairs.union(duplicate_pairs.withColumn("similarity", lit(1.0)))


def _find_components(sets: DataFrame, threshold: JaccardThreshold) -> Components:
    distinct_sets, duplicate_pairs = collapse_equivalent_sets(
        sets.filter(size("shared") > 0), threshold
    )
    return _build_grouped_index(distinct_sets, threshold).components(duplicate_pairs)


def _build_grouped_index(sets: DataFrame, threshold: JaccardThreshold) -> PrefixIndex:
    """Build a prefix index with postings for only one representative of each prefix group."""
    members = group_by_elements(sets, prefix(threshold))
    non_representatives = SideTable.of(
        members.filter("doc_id != group").select("doc_id"), ["doc_id"]
    )
    postings = prefix_postings(
        non_representatives.join(sets, ["size"], "anti"), threshold
    )
    return PrefixIndex(sets, members, checkpoint(postings), threshold)


def _build_ranked_sets(
    corpus: Corpus, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Rank each document's shared shingles by frequency, omitting them if too few to match."""

    def count_shingles(docs: pa.Table) -> KeyedValues:
        return _Shingles.of(docs["text"], width).frequencies

    def rank_shingles(docs: pa.Table, updates: KeyedValues) -> pa.Table:
        shingles = _Shingles.of(docs["text"], width)
        local_counts = shingles.frequencies
        doc_indices = shingles.holders
        doc_freq = np.repeat(local_counts.updated(updates), local_counts.values)
        sizes = np.bincount(doc_indices, minlength=len(docs))
        n_shared = np.bincount(doc_indices[doc_freq > 1], minlength=len(docs))
        n_shared *= threshold.reachable(n_shared, sizes)
        selected = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[doc_indices])
        selected = selected[np.lexsort((doc_freq[selected], doc_indices[selected]))]
        elements = np.repeat(local_counts.keys, local_counts.values)[selected].view(
            np.int64
        )
        shared = pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared).astype(np.int32), elements
        )
        return pa.table({"doc_id": docs["doc_id"], "size": sizes, "shared": shared})

    schema = "doc_id long, size long, shared array<long>"
    return checkpoint(
        with_corpus_totals(
            corpus, corpus.n_buckets(), count_shingles, np.add, rank_shingles, schema
        )
    )


@dataclass(frozen=True)
class _Shingles:
    """Inverted index for one bucket: each shingle's document frequency and document indices."""

    frequencies: KeyedValues
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, width: int) -> "_Shingles":
        shingles, doc_indices = _shingle_occurrences(Words.of(texts), width)
        sort_order = argsort_hashes(shingles)
        shingles = shingles[sort_order]
        doc_indices = doc_indices[sort_order]
        unique_indices, _ = find_runs(shingles, doc_indices)
        run_starts, counts = find_runs(shingles[unique_indices])
        return cls(
            KeyedValues(shingles[unique_indices[run_starts]], counts),
            doc_indices[unique_indices],
        )


def _shingle_occurrences(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle occurrence."""
    starts, counts_per_doc = words.sequence_starts(width)
    shingles = [words.sequences(width)[starts]]
    doc_indices = [run_ids(counts_per_doc)]
    for length in range(1, width):
        short_docs = np.flatnonzero(words.counts == length)
        (doc_hashes,) = sliding_reduce(
            words.hashes[words.offsets[short_docs] + np.c_[:length]], length, chain
        )
        shingles.append(mix64(doc_hashes + np.uint64(length)))
        doc_indices.append(short_docs)
    return np.concatenate(shingles), np.concatenate(doc_indices)
