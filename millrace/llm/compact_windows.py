"""Candidate generation for duplicate passages using compact windows (Peng, Wang and Deng 2023).

Hash a document's tokens, here word shingles, and build the Cartesian tree of the hashes: the
minimum is the root, and the hashes to its left and right form the subtrees. All passages that
contain a node and stay within its subtree have that node's hash as their min-hash. They form one
*compact window*, and only about ``2 / width`` of the nodes have a subtree that can fit a passage.

Those nodes are exactly the minima of spans of ``width`` tokens, so the top of the tree comes from
a sliding minimum and the rest is never built. Longer passages are unions of minimum-length ones,
so a window is stored as the interval of start positions of its minimum-length passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    argsort_hashes,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from millrace.llm.corpus import Corpus, bucket_batches
from millrace.llm.exchange import KeyedValues, with_corpus_totals
from millrace.llm.words import Words

_CANDIDATES_SCHEMA = (
    "source_id long, stretches array<struct<"
    "doc_id: long, first_word: long, collisions: binary, expected: binary, text: string>>"
)
# Sized so that a batch's shingles stay in the CPU cache across hash functions.
_PASSAGES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class PassageRule:
    """Match criteria and search parameters for duplicate passages.

    Two passages of ``min_words`` words match if their shingle sets have at least ``threshold``
    Jaccard similarity. A passage is compared with the first document containing each of its
    ``n_hashes`` min-hashes if at least ``min_collisions`` of them occur in earlier documents.
    Missed matches are left to the slower search in :mod:`millrace.llm.other_holders`.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    n_hashes: int = 16
    min_collisions: int = 8

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold at least one shingle")
        if not 1 <= self.min_collisions <= self.n_hashes <= 255:
            raise ValueError("expected 1 <= min_collisions <= n_hashes <= 255")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: np.ndarray, width: int, starts: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's min-hash, first passage index and passage count.

    Passages are indexed by position in ``starts``, and ``text_idx`` maps each one to its text.
    """
    minima = sliding_reduce(hashes, width, np.minimum)[starts]
    run_starts, lengths = find_runs(minima, text_idx)
    return minima[run_starts], run_starts, lengths


def find_candidate_passages(corpus: Corpus, rule: PassageRule) -> DataFrame:
    """Find each bucket's spans (``stretches``) that may duplicate part of an earlier ``source_id``.

    A window is joined only with the first document that has its min-hash, so a passage present in
    every document produces one row per bucket. ``collisions`` has one byte per passage start in a
    span: the number of hash functions under which that passage occurs earlier. ``expected`` flags
    passages that collide under every hash function. It is set only in the span of their latest
    source, since no earlier source can contain the whole passage.

    Texts may be document fragments, if a ``first_word`` column gives their starting word offsets.
    """

    def find_first_docs(docs: pa.Table) -> KeyedValues:
        batch_windows = (_Windows.of(batch, rule) for batch in bucket_batches(docs))
        return KeyedValues.combined(
            (batch.first_holders for batch in batch_windows), np.minimum
        )

    def find_candidates(docs: pa.Table, updates: KeyedValues) -> pa.Table:
        first_docs = find_first_docs(docs).with_changes(updates)
        matches = pa.concat_tables(
            _Windows.of(b, rule).candidates(b, first_docs, rule)
            for b in bucket_batches(docs)
        ).sort_by("source_id")
        sources = matches["source_id"].to_numpy()
        spans = matches["stretch"].combine_chunks()
        run_starts, counts = find_runs(sources)
        span_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), spans
        )
        return pa.table({"source_id": sources[run_starts], "stretches": span_lists})

    return with_corpus_totals(
        corpus,
        corpus.n_buckets(),
        find_first_docs,
        np.minimum,
        find_candidates,
        _CANDIDATES_SCHEMA,
    )


def _windows_by_hash(
    shingles: np.ndarray, starts: np.ndarray, text_idx: np.ndarray, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the windows for each hash function, one batch of passages at a time."""
    odd_factors = mix64(np.arange(1, rule.n_hashes + 1, dtype=np.uint64)) | 1
    yield shingles[:0], starts[:0], starts[:0]
    for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
        batch = slice(offset, offset + _PASSAGES_PER_BATCH)
        hashes = shingles[starts[offset] : starts[batch][-1] + rule.width]
        positions = starts[batch] - starts[offset]
        for factor in odd_factors:
            minima, first, lengths = compact_windows(
                hashes * factor, rule.width, positions, text_idx[batch]
            )
            yield minima, first + offset, lengths


@dataclass(frozen=True)
class _Windows:
    """A bucket's compact windows for all hash functions, sorted by signature."""

    words: Words
    starts: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    first_holders: KeyedValues
    per_signature: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, rule: PassageRule) -> "_Windows":
        words = Words.of(docs["text"])
        starts, counts = words.sequence_starts(rule.min_words)
        text_idx = run_ids(counts).astype(np.int32)
        shingles = words.sequences(rule.shingle_words)
        windows = _windows_by_hash(shingles, starts, text_idx, rule)
        minima, first, lengths = map(np.concatenate, zip(*windows, strict=True))

        signatures = mix64(minima)
        order = argsort_hashes(signatures)
        signatures = signatures[order]
        first = first[order]
        lengths = lengths[order]
        run_starts, signature_counts = find_runs(signatures)
        min_doc_ids = np.minimum.reduceat(
            docs["doc_id"].to_numpy()[text_idx[first]], run_starts
        )
        first_docs = KeyedValues(signatures[run_starts], min_doc_ids)
        return cls(
            words,
            starts,
            text_idx,
            first,
            first + lengths,
            first_docs,
            signature_counts,
        )

    def candidates(
        self, docs: pa.Table, first_docs: KeyedValues, rule: PassageRule
    ) -> pa.Table:
        """Merge colliding windows across hashes and extract the spans with enough collisions."""
        doc_ids = docs["doc_id"].to_numpy()
        sources = np.repeat(
            first_docs.only(self.first_holders.keys).values, self.per_signature
        )
        collides = sources < doc_ids[self.texts[self.first]]
        sources = sources[collides]
        first = self.first[collides]
        stop = self.stop[collides]

        size = len(self.starts) + 1
        deltas = np.bincount(first, minlength=size) - np.bincount(stop, minlength=size)
        collisions = deltas.cumsum().astype(np.uint8)
        is_candidate = collisions >= rule.min_collisions
        candidates = np.flatnonzero(is_candidate)
        prefix_counts = lengths_to_offsets(is_candidate)
        low = prefix_counts[first]
        high = prefix_counts[stop]
        mask = low < high
        sources = sources[mask]
        first = candidates[low[mask]]
        stop = candidates[high[mask] - 1] + 1

        # Merge windows with the same source and overlapping words into one span.
        heads, ends, _ = merge_intervals(
            first, stop + rule.min_words, sources, self.texts[first]
        )
        stop = ends - rule.min_words

        spans = self._cut_out(
            docs, sources[heads], first[heads], stop, collisions, rule
        )
        return pa.table({"source_id": sources[heads], "stretch": spans})

    def _cut_out(
        self,
        docs: pa.Table,
        sources: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
        collisions: np.ndarray,
        rule: PassageRule,
    ) -> pa.StructArray:
        text_idx, (data, _) = self.texts[first], to_byte_buffer(docs["text"])
        byte_starts = self.words.byte_starts[self.starts[first]]
        byte_ends = self.words.byte_ends[self.starts[stop - 1] + rule.min_words - 1]
        passages = concat_ranges(first, stop - first)
        offsets = lengths_to_offsets(stop - first)
        sources = np.repeat(sources, stop - first)
        latest_sources = np.full(len(collisions), np.iinfo(np.int64).min)
        np.maximum.at(latest_sources, passages, sources)
        expected = (collisions[passages] == rule.n_hashes) & (
            sources == latest_sources[passages]
        )
        first_words = self.starts[first] - self.words.offsets[text_idx]
        if "first_word" in docs.column_names:
            first_words += docs["first_word"].to_numpy()[text_idx]
        fields = {
            "doc_id": docs["doc_id"].to_numpy()[text_idx],
            "first_word": first_words,
            "collisions": to_binary_array(collisions[passages], offsets),
            "expected": to_binary_array(expected, offsets),
            "text": byte_slices(data, byte_starts, byte_ends).cast(pa.string()),
        }
        return pa.record_batch(fields).to_struct_array()


def byte_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return one binary value per byte range."""
    return pa.array(
        [data[a:b].tobytes() for a, b in zip(starts, stops, strict=True)], pa.binary()
    )
