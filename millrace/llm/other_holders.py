"""Find additional sources for passages not matched by the first sources of their min-hashes.

All min-hashes of a passage can first occur in documents that contain only parts of it. Joining on
min-hashes against every other document would pair all documents that share a line, so this search
joins on the shingles instead:

1. Both passages of a match consist mostly of shingles that occur more than once. Only regions made
   up of such passages are kept.
2. Prefix filtering: under any global shingle order, matching passages share a shingle in their
   prefixes. Rare shingles sort first, with ties going to those that first occur late in the corpus.
3. A passage probes for sources only if it has an *uncovered* shingle: one that occurs in an earlier
   document and has not been removed yet.
4. A source removes more text only if it contains an uncovered shingle or bridges a gap between
   removed ones. A passage whose uncovered shingles are rare therefore probes only for those, which
   avoids comparing it with every other copy of the text that was already removed.
5. For hot keys, the earliest sources are tried first. They usually resolve a passage, and only the
   unresolved remainder is compared with all other sources.

None of these steps drops a match that would remove an additional word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    flatten,
    octet_length,
    struct,
)

from millrace.llm.arrays import (
    to_byte_buffer,
    distinct,
    argsort_hashes,
    hash_rows,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    run_sums,
    find_runs,
    sliding_reduce,
)
from millrace.llm.cluster import checkpoint
from millrace.llm.compact_windows import PassageRule, byte_slices
from millrace.llm.corpus import Corpus, bucket_batches, text_batches
from millrace.llm.exchange import KeyedValues, with_corpus_totals
from millrace.llm.passage_matches import iter_comparisons
from millrace.llm.set_links import JaccardThreshold
from millrace.llm.words import Words
from millrace.operators.joins import SideTable, lookup_join
from millrace.operators.keyed import top_per_key

_STRETCHES = "doc_id long, first_word long, digest long, text string, magnitudes binary"
# The last four columns are populated only for regions with probes, and are used to recompute them.
_POSTINGS = (
    "doc_id long, first_word long, digest long, keys array<long>, probes array<long>,"
    " text string, magnitudes binary, removed array<array<long>>, holders array<long>"
)
# A join key is a shingle hash with a grade in its two low bits: 0 if the shingle is not in the
# prefix of any passage in the region, otherwise its maximum slack plus one (see _Shingles._leading).
_TOP_GRADE = 3
_PASSAGES_PER_SORT = 1 << 11
# Maximum number of sources per key in each round, before a final round with no limit.
_EARLIEST_HOLDERS = (32, 512)


class CandidateRegions(Corpus):
    """A corpus of document regions that allows multiple rows per id and retains all columns."""

    @property
    def texts(self) -> DataFrame:
        return self.documents


def find_spans_from_other_sources(
    stretches: CandidateRegions, known_spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``stop``, ``source_id``) that complete ``known_spans``."""
    postings = checkpoint(
        _build_postings(stretches, known_spans, rule),
        **{"parquet.enable.dictionary": "false"},
    )
    queries = postings.filter(F.size("probes") > 0)
    span_dfs = []
    for max_sources in (*_EARLIEST_HOLDERS, math.inf):
        probes, sources = _probes_and_sources(queries, postings)
        hot_keys = (
            sources.groupBy("key")
            .count()
            .filter(col("count") > max_sources)
            .select("key")
        )
        if is_last_round := hot_keys.isEmpty():
            pairs = _pairs(probes, sources)
        else:
            pairs = _pairs(
                probes,
                checkpoint(top_per_key(sources, ["key"], ["source"], max_sources)),
            )
        span_dfs.append(_verified(pairs, queries, stretches.documents, rule))
        if is_last_round:
            break
        queries = checkpoint(_unresolved_regions(queries, hot_keys, span_dfs[-1], rule))
    return reduce(DataFrame.unionByName, span_dfs)


def find_shared_regions(corpus: Corpus, rule: PassageRule) -> CandidateRegions:
    """Return the ``text`` of each region whose passages have enough shared shingles to match.

    Regions with the same ``digest`` differ only in shingles that occur once, so they have the same
    matches. ``magnitudes`` stores one byte per shingle: the bit length of its corpus-wide count.
    """

    def hash_shingles(docs: pa.Table) -> np.ndarray:
        words = Words.of(docs["text"])
        first_words, _ = words.sequence_starts(rule.shingle_words)
        return mix64(words.sequences(rule.shingle_words)[first_words])

    def count_shingles(docs: pa.Table) -> KeyedValues:
        sorted_hashes = np.sort(
            np.concatenate([hash_shingles(batch) for batch in bucket_batches(docs)])
        )
        run_starts, run_lengths = find_runs(sorted_hashes)
        return KeyedValues(sorted_hashes[run_starts], run_lengths)

    def extract_regions(docs: pa.Table, updates: KeyedValues) -> pa.Table:
        totals = count_shingles(docs).with_changes(updates)
        chunks = (_Shingles.of(batch, rule) for batch in bucket_batches(docs))
        return pa.concat_tables(
            chunk.stretches(totals.only(chunk.keys)) for chunk in chunks
        )

    regions = with_corpus_totals(
        corpus, corpus.n_buckets(), count_shingles, np.add, extract_regions, _STRETCHES
    )
    regions = checkpoint(regions)
    return CandidateRegions(
        regions, regions.agg(F.sum(octet_length("text"))).first()[0] or 0
    )


def _probes_and_sources(
    queries: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the last query region (``own``) and the first ``source`` per ``key`` and digest."""
    probes = (
        _explode_keys(queries, "probes")
        .groupBy("key", "digest")
        .agg(F.max(_region_position()).alias("own"))
    )
    probes = checkpoint(probes)
    probe_keys = SideTable.of(probes.select("key").distinct(), ["key"])
    matched_postings = probe_keys.join(
        _explode_keys(postings, "keys"), ["doc_id"], "semi"
    )
    sources = matched_postings.groupBy("key", "digest").agg(
        F.min(_region_position()).alias("source")
    )
    return probes, checkpoint(sources.drop("digest"))


def _pairs(probes: DataFrame, holders: DataFrame) -> DataFrame:
    pairs = lookup_join(holders, probes, ["key"], ["source"], "inner")
    pairs = pairs.filter("source.doc_id < own.doc_id").groupBy("digest", "source")
    return checkpoint(pairs.agg(F.max("own").alias("own")))


def _verified(
    pairs: DataFrame, queries: DataFrame, stretches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify one region per digest against each source, then copy its spans to the other regions."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_rows = np.arange(len(batch))
            for chunk, comparison in iter_comparisons(
                batch["own_text"], source_rows, batch["text"], rule
            ):
                region_idx, starts, stops = map(pa.array, comparison.spans())
                rows = batch[chunk].select(["digest", "source_id"]).take(region_idx)
                yield rows.append_column("start", starts).append_column("stop", stops)

    query_texts = queries.select(
        _region_position().alias("own"), col("text").alias("own_text")
    )
    sources = stretches.select(
        _region_position().alias("source"), col("doc_id").alias("source_id"), "text"
    )
    pairs = checkpoint(lookup_join(pairs, query_texts, ["own"], ["source"], "inner"))
    pairs = lookup_join(pairs, sources, ["source"], ["own"], "inner").drop(
        "own", "source"
    )
    matches = pairs.mapInArrow(
        verify, "digest long, source_id long, start long, stop long"
    )
    matches = matches.groupBy("digest", "start", "stop").agg(
        F.min("source_id").alias("source_id")
    )
    spans = SideTable.of(matches, ["digest"]).join(
        stretches.drop("text"), ["doc_id"], "inner"
    )
    bounds = ((col("first_word") + col(name)).alias(name) for name in ("start", "stop"))
    return spans.filter("source_id < doc_id").select("doc_id", *bounds, "source_id")


def _unresolved_regions(
    queries: DataFrame, hot_keys: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the regions that probed a hot key, with the probes left after removing ``spans``."""

    def recompute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingles = _Shingles.of(pa.table(batch), rule)
            first_doc_ids = batch["holders"].flatten().to_numpy()
            first_doc_by_key = KeyedValues(
                shingles.keys[shingles.places], first_doc_ids
            )
            yield from shingles.postings(first_doc_by_key).to_batches()

    hot_probes = SideTable.of(hot_keys, ["key"]).join(
        _explode_keys(queries, "probes"), ["doc_id"], "semi"
    )
    join_keys = ["doc_id", "first_word"]
    regions = queries.drop("keys", "probes").join(
        hot_probes.select(join_keys).distinct(), join_keys, "semi"
    )
    regions = _with_removed_spans(regions.withColumnRenamed("removed", "before"), spans)
    regions = regions.withColumn(
        "removed", flatten(array_compact(array("before", "removed")))
    )
    return (
        regions.drop("before")
        .mapInArrow(recompute_probes, _POSTINGS)
        .filter(F.size("probes") > 0)
    )


def _with_removed_spans(stretches: DataFrame, spans: DataFrame) -> DataFrame:
    removed = spans.groupBy("doc_id").agg(
        collect_set(array("start", "stop")).alias("removed")
    )
    return SideTable.of(removed, ["doc_id"]).join(stretches, ["first_word"])


def _explode_keys(postings: DataFrame, column: str) -> DataFrame:
    return postings.select(
        "doc_id", "first_word", "digest", explode(column).alias("key")
    )


def _region_position() -> Column:
    return struct("doc_id", "first_word")


def _sliding_distinct_counts(
    shingles: np.ndarray, width: int, mask: np.ndarray
) -> np.ndarray:
    """Count the distinct shingles selected by ``mask`` in each sliding window of size ``width``."""
    positions = np.flatnonzero(mask)
    size = len(shingles)
    order = argsort_hashes(shingles[positions])
    repeats = np.flatnonzero(np.diff(shingles[positions][order]) == 0)
    # A shingle counts in each window that contains it but not its previous occurrence.
    first_window = np.maximum(positions - width + 1, 0)
    first_window[order[repeats + 1]] = np.maximum(
        first_window[order[repeats + 1]], positions[order[repeats]] + 1
    )
    deltas = np.bincount(first_window, minlength=size)
    deltas[1:] -= mask[:-1]
    return deltas.cumsum()


def _build_postings(
    stretches: CandidateRegions, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    def find_first_doc_ids(rows: pa.Table) -> KeyedValues:
        chunks = (_Shingles.of(batch, rule) for batch in bucket_batches(rows))
        return KeyedValues.combined(
            (chunk.first_holders() for chunk in chunks), np.minimum
        )

    def build_bucket_postings(rows: pa.Table, updates: KeyedValues) -> pa.Table:
        first_doc_ids = find_first_doc_ids(rows).with_changes(updates)
        chunks = (_Shingles.of(batch, rule) for batch in bucket_batches(rows))
        return pa.concat_tables(
            chunk.postings(first_doc_ids.only(chunk.keys)) for chunk in chunks
        )

    corpus = CandidateRegions(
        checkpoint(_with_removed_spans(stretches.documents, spans)), stretches.n_bytes
    )
    return with_corpus_totals(
        corpus,
        corpus.n_buckets(),
        find_first_doc_ids,
        np.minimum,
        build_bucket_postings,
        _POSTINGS,
    )


@dataclass(frozen=True)
class _Shingles:
    """The concatenated shingles of a bucket's texts, as indices (``places``) into sorted ``keys``."""

    rows: pa.Table
    rule: PassageRule
    words: Words
    first_words: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, rule: PassageRule) -> "_Shingles":
        words = Words.of(rows["text"])
        first_words, n_shingles = words.sequence_starts(rule.shingle_words)
        keys, key_idx = distinct(
            mix64(words.sequences(rule.shingle_words)[first_words])
        )
        passages = concat_ranges(
            lengths_to_offsets(n_shingles)[:-1],
            np.maximum(n_shingles - rule.width + 1, 0),
        )
        return cls(
            rows, rule, words, first_words, run_ids(n_shingles), keys, key_idx, passages
        )

    def counts(self) -> KeyedValues:
        return KeyedValues(self.keys, np.bincount(self.places))

    def first_holders(self) -> KeyedValues:
        first_doc_ids = np.full(len(self.keys), np.iinfo(np.int64).max)
        np.minimum.at(
            first_doc_ids, self.places, self.rows["doc_id"].to_numpy()[self.texts]
        )
        return KeyedValues(self.keys, first_doc_ids)

    def stretches(self, updates: KeyedValues) -> pa.Table:
        """Extract the regions whose passages have enough shingles that repeat in the corpus."""
        rule = self.rule
        words = self.words
        shingles = self.keys[self.places]
        magnitudes = np.frexp(self.counts().updated(updates))[1].astype(np.uint8)[
            self.places
        ]
        is_shared = magnitudes > 1
        threshold = JaccardThreshold(rule.threshold)
        singleton_cumsum = lengths_to_offsets(~is_shared)
        n_singletons = singleton_cumsum[rule.width :] - singleton_cumsum[: -rule.width]
        candidates = self.passages[
            threshold.reachable(rule.width - n_singletons, rule.width)[self.passages]
        ]
        n_shared = _sliding_distinct_counts(shingles, rule.width, is_shared)[candidates]
        candidates = candidates[
            threshold.reachable(n_shared, n_shared + n_singletons[candidates])
        ]
        first_idx, stops, _ = merge_intervals(
            candidates, candidates + rule.width, self.texts[candidates]
        )
        starts = candidates[first_idx]
        text_idx = self.texts[candidates[first_idx]]

        positions = concat_ranges(starts, stops - starts)
        hashes = mix64(
            hash_rows(
                [
                    shingles[positions] * is_shared[positions],
                    concat_ranges(0, stops - starts),
                ]
            )
        )
        byte_starts = words.byte_starts[self.first_words[starts]]
        byte_ends = words.byte_ends[
            self.first_words[stops - 1] + rule.shingle_words - 1
        ]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"].to_numpy()[text_idx],
                "first_word": self.first_words[starts] - words.offsets[text_idx],
                "digest": run_sums(hashes, lengths_to_offsets(stops - starts)).view(
                    np.int64
                ),
                "text": byte_slices(
                    to_byte_buffer(self.rows["text"])[0], byte_starts, byte_ends
                ).cast(pa.string()),
                "magnitudes": byte_slices(magnitudes, starts, stops),
            }
        )

    def postings(self, updates: KeyedValues) -> pa.Table:
        """Return each region with the ``keys`` it is indexed by and the ``probes`` it looks up."""
        first_doc_ids = self.first_holders().updated(updates)
        doc_ids = self.rows["doc_id"].to_numpy()
        is_old = first_doc_ids[self.places] < doc_ids[self.texts]
        magnitudes = np.empty(len(self.keys), np.uint8)
        ranks = np.empty(len(self.keys), np.int32)
        magnitudes[self.places] = to_byte_buffer(self.rows["magnitudes"])[0]
        ranks[np.lexsort((~first_doc_ids, magnitudes))] = np.arange(len(self.keys))
        ranks = ranks[self.places]
        sizes, limits = self._leading(ranks)
        probe_limits, probe_all = self._probing(ranks, sizes, limits, is_old)

        # The slack values on the two sides of a match sum to at least 2.
        min_grades = np.where(
            probe_all, 0, _TOP_GRADE + 1 - self._grades(ranks, probe_limits)
        )
        probe_idx = np.flatnonzero(is_old & (min_grades <= _TOP_GRADE))
        counts = _TOP_GRADE + 1 - min_grades[probe_idx]
        has_probes = np.bincount(self.texts[probe_idx], minlength=len(self.rows)) > 0
        query_rows = pa.array(np.arange(len(has_probes)), mask=~has_probes)
        in_query = has_probes[self.texts]
        query_columns = ("text", "magnitudes", "removed")
        return pa.table(
            {
                **{
                    name: self.rows[name] for name in ("doc_id", "first_word", "digest")
                },
                "keys": self._key_lists(
                    np.arange(len(ranks)), self._grades(ranks, limits)
                ),
                "probes": self._key_lists(
                    np.repeat(probe_idx, counts),
                    concat_ranges(min_grades[probe_idx], counts),
                ),
                **{name: self.rows[name].take(query_rows) for name in query_columns},
                "holders": self._lists(
                    self.texts[in_query], first_doc_ids[self.places[in_query]]
                ),
            }
        )

    def _probing(
        self,
        ranks: np.ndarray,
        sizes: np.ndarray,
        limits: np.ndarray,
        is_old: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's probe rank limits and a mask of shingles that probe all sources."""
        width = self.rule.width
        threshold = JaccardThreshold(self.rule.threshold)
        removed = self._removed()
        is_uncovered = is_old & ~removed
        max_uncovered_rank = sliding_reduce(
            np.where(is_uncovered, ranks, -1), width, np.maximum
        )[self.passages]
        removed_cumsum = lengths_to_offsets(removed)
        overlaps = np.minimum(
            removed_cumsum[self.passages + width] - removed_cumsum[self.passages], sizes
        )
        can_match_smaller = threshold.reachable(overlaps, sizes)
        can_match_equal = threshold.met(overlaps, sizes, sizes)
        gap_limits = np.where(
            [can_match_smaller, can_match_equal, can_match_equal], limits, -1
        )
        # A region that probed in an earlier round keeps probing until its gaps are also resolved.
        should_probe = (
            np.bincount(self.texts[is_uncovered], minlength=len(self.rows)) > 0
        )
        should_probe |= "holders" in self.rows.column_names
        bridges_gap = (
            self._bridges(removed, gap_limits[1])
            & should_probe[self.texts[self.passages]]
        )
        needs_full_prefix = max_uncovered_rank > limits[1]
        probe_limits = np.where(
            needs_full_prefix, limits, np.where(bridges_gap, gap_limits, -1)
        )
        return probe_limits, is_uncovered & (self._highest(~needs_full_prefix) > 0)

    def _bridges(self, removed: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether each passage contains the probe point of a gap between removed shingles.

        Matches must cover the entire gap, so it is enough to probe where the limits are lowest.
        """
        starts, lengths = find_runs(removed, self.texts)
        text_idx = self.texts[starts]
        gaps = 1 + np.flatnonzero(
            ~removed[starts[1:-1]] & (text_idx[:-2] == text_idx[2:])
        )
        starts, lengths = starts[gaps], lengths[gaps]
        gap_positions = concat_ranges(starts, lengths)
        midpoint_distance = np.abs(
            gap_positions - np.repeat(starts + lengths // 2, lengths)
        )
        order = np.lexsort(
            (midpoint_distance, self._highest(limits)[gap_positions], run_ids(lengths))
        )
        is_probe_point = np.zeros(len(removed), bool)
        is_probe_point[gap_positions[order[lengths_to_offsets(lengths)[:-1]]]] = True
        return sliding_reduce(is_probe_point, self.rule.width, np.logical_or)[
            self.passages
        ]

    def _highest(self, values: np.ndarray) -> np.ndarray:
        """Return, for each shingle, the maximum value over the passages that contain it."""
        padded = np.full(len(self.places) + self.rule.width - 1, -1, np.int32)
        padded[self.passages + self.rule.width - 1] = values
        return sliding_reduce(padded, self.rule.width, np.maximum)

    def _grades(self, ranks: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.sum(
            [ranks <= self._highest(limit) for limit in limits], axis=0, dtype=np.int8
        )

    def _key_lists(self, positions: np.ndarray, grades: np.ndarray) -> pa.Array:
        """Return one list of distinct join keys per region for the given shingles and grades."""
        codes = np.sort(
            (self.texts[positions] * len(self.keys) + self.places[positions]) << 2
            | grades
        )
        codes = codes[find_runs(codes)[0]]
        text_idx, key_idx = np.divmod(codes >> 2, len(self.keys))
        return self._lists(
            text_idx, self.keys[key_idx].view(np.int64) << 2 | codes & _TOP_GRADE
        )

    def _lists(self, texts: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(np.bincount(texts, minlength=len(self.rows)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def _removed(self) -> np.ndarray:
        """Return whether each shingle is fully covered by its document's ``removed`` spans."""
        spans = self.rows["removed"].combine_chunks()
        size = len(self.words.hashes) + 1
        text_idx = pc.list_parent_indices(spans).to_numpy()
        bounds = spans.flatten().flatten().to_numpy().reshape(-1, 2).T
        bounds = bounds - self.rows["first_word"].to_numpy()[text_idx]
        starts, stops = (
            np.clip(bounds, 0, self.words.counts[text_idx])
            + self.words.offsets[text_idx]
        )
        coverage = (
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        ).cumsum()
        return sliding_reduce(coverage > 0, self.rule.shingle_words, np.logical_and)[
            self.first_words
        ]

    def _leading(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct shingle count and its maximum prefix rank per slack level.

        A shingle's slack determines which passages can match if it is the first shared shingle:
        only those with fewer distinct shingles (0), also those with the same number (1), or
        possibly those with more (2).
        """
        width = self.rule.width
        threshold = JaccardThreshold(self.rule.threshold)
        size = np.arange(width + 1)[:, None]
        n_skipped = np.arange(1, width)
        can_match = threshold.reachable(size - n_skipped, size), threshold.met(
            size - n_skipped, size, size
        )
        prefix_end_by_size = np.sum(can_match, axis=2)
        sizes = np.full(len(self.passages), width)
        limits = np.empty((3, len(self.passages)), np.int32)
        for start in range(0, len(self.passages), _PASSAGES_PER_SORT):
            chunk = slice(start, start + _PASSAGES_PER_SORT)
            windows = sliding_window_view(ranks, width)[self.passages[chunk]]
            windows.sort()
            rows, columns = np.divmod(
                np.flatnonzero(windows[:, 1:] == windows[:, :-1]), width - 1
            )
            windows[rows, columns] = len(self.keys)
            run_starts, n_duplicates = find_runs(rows)
            windows[rows[run_starts]] = np.sort(windows[rows[run_starts]])
            sizes[start + rows[run_starts]] -= n_duplicates
            limits[:2, chunk] = windows[
                np.arange(len(windows)), prefix_end_by_size[:, sizes[chunk]]
            ]
        limits[2] = np.where(sizes < width, limits[1], -1)
        return sizes, limits
