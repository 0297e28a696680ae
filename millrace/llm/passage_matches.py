"""Vectorized comparison of passages in candidate regions against their source texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    argsort_hashes,
    merge_intervals,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from millrace.llm.compact_windows import PassageRule
from millrace.llm.set_links import JaccardThreshold
from millrace.llm.words import Words

# Limits on text bytes and source shingle positions, chosen so that a batch fits in the CPU cache.
_BYTES_PER_BATCH = 1 << 18
_POSITIONS_PER_BATCH = 1 << 15


def iter_comparisons(
    stretches: pa.Array, source_rows: np.ndarray, sources: pa.Array, rule: PassageRule
) -> Iterator[tuple[slice, "Comparison"]]:
    """Compare each region with the source text selected by ``source_rows``, in batches.

    Consecutive regions with identical source text share the work of processing it.
    """
    source_changed = pc.not_equal(sources[1:], sources[:-1]).to_numpy(
        zero_copy_only=False
    )
    source_groups = lengths_to_offsets(source_changed)[source_rows]
    sizes = pc.binary_length(stretches).to_numpy().astype(np.int64)
    group_starts = find_runs(source_groups)[0]
    sizes[group_starts] += pc.binary_length(sources).to_numpy()[
        source_rows[group_starts]
    ]
    for chunk in bounded_slices(sizes, max(_BYTES_PER_BATCH, sizes.max(initial=0))):
        run_starts, counts = find_runs(source_groups[chunk])
        source_texts = sources.take(source_rows[chunk][run_starts])
        yield chunk, Comparison(stretches[chunk], source_texts, run_ids(counts), rule)


class Comparison:
    """A batch of regions, each compared with the source selected by ``source_idx``.

    Every text must contain at least one passage. The words of all texts are concatenated, sources
    first, and a shingle or passage is identified by the position of its first word in that array.
    """

    def __init__(
        self,
        stretches: pa.Array,
        sources: pa.Array,
        source_idx: np.ndarray,
        rule: PassageRule,
    ):
        self._rule = rule
        self._threshold = JaccardThreshold(rule.threshold)
        words = Words.of(pa.concat_arrays([sources, stretches]))
        self._offsets = words.offsets
        self._n_sources = len(sources)
        self._texts = run_ids(words.counts)
        self._sources = np.append(np.arange(len(sources)), source_idx)[self._texts]
        n_words = len(words.hashes)
        n_source_words = words.offsets[len(sources)]

        positions, run_starts, counts = self._equal_sequences(words, rule.min_words)
        self._passages = words.sequence_starts(rule.min_words)[0]
        self._passages = self._passages[self._passages >= n_source_words]
        in_source = np.zeros(n_words, bool)
        in_source[positions] = np.repeat(positions[run_starts] < n_source_words, counts)
        self._exact = in_source[self._passages]
        # Deduplicate identical passages within a source, keeping the first as the match target.
        self._is_target = np.zeros(n_words, bool)
        self._is_target[positions[run_starts]] = positions[run_starts] < n_source_words
        self._words = words

        positions, run_starts, counts = self._equal_sequences(words, rule.shingle_words)
        self._first_place = np.full(n_words, n_words)
        self._first_place[positions] = np.repeat(positions[run_starts], counts)
        self._is_hit = self._first_place < n_source_words
        # A shingle counts in each passage that contains it but not its previous occurrence.
        after_previous = np.zeros(n_words, np.int64)
        after_previous[positions[1:]] = positions[:-1] + 1
        after_previous[positions[run_starts]] = 0
        self._since = np.maximum(after_previous, np.arange(n_words) - rule.width + 1)
        self._sizes = np.bincount(self._since, minlength=n_words).cumsum() - np.arange(
            n_words
        )

        padded = np.append(np.zeros(rule.width - 1, bool), self._is_target)
        in_target = sliding_reduce(padded, rule.width, np.logical_or)[positions]
        self._shingles = np.zeros(n_words, np.int64)
        self._shingles[positions] = run_ids(counts)
        self._target_places = positions[in_target]
        self._target_offsets = lengths_to_offsets(in_target)[lengths_to_offsets(counts)]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matched span's region index, start and stop, with unmatched ends trimmed."""
        rule = self._rule
        inexact = self._passages[~self._exact]
        matches = np.append(
            self._passages[self._exact], inexact[self._have_match(inexact)]
        )
        first_idx, ends, _ = merge_intervals(
            matches, matches + rule.width, self._texts[matches]
        )
        hits = np.flatnonzero(self._is_hit)
        hit_cumsum = lengths_to_offsets(self._is_hit)
        starts = hits[hit_cumsum[matches[first_idx]]]
        stops = hits[hit_cumsum[ends] - 1] + rule.shingle_words
        is_long_enough = stops - starts >= rule.min_words
        region_idx, first_words = self._located(starts[is_long_enough])
        return region_idx, first_words, first_words + (stops - starts)[is_long_enough]

    def unconfirmed(
        self, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the region index, start and hash of selected passages with no exact source match."""
        starts = self._passages[mask & ~self._exact]
        return *self._located(starts), self._words.sequences(self._rule.min_words)[
            starts
        ].view(np.int64)

    def _equal_sequences(self, words: Words, width: int) -> tuple[np.ndarray, ...]:
        """Return positions grouped by n-gram and source, plus each group's start and length."""
        positions = words.sequence_starts(width)[0]
        hashes = (
            words.sequences(width)[positions] + self._sources[positions].view(np.uint64)
        ) * GOLDEN_GAMMA
        order = argsort_hashes(hashes)
        return positions[order], *find_runs(hashes[order])

    def _located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_idx = self._texts[positions]
        return text_idx - self._n_sources, positions - self._offsets[text_idx]

    def _have_match(self, starts: np.ndarray) -> np.ndarray:
        """Return whether each passage meets the Jaccard threshold with any passage in its source."""
        width = self._rule.width
        threshold = self._threshold
        is_hit = self._is_hit
        n_entered = np.bincount(self._since[is_hit], minlength=len(is_hit)).cumsum()
        n_hits = n_entered[starts] - lengths_to_offsets(is_hit)[starts]
        sizes = self._sizes[starts]
        target_sizes = np.where(self._is_target, self._sizes, width)
        min_target_sizes = np.minimum.reduceat(target_sizes, self._offsets[:-1])[
            self._sources[starts]
        ]
        matched = threshold.met(n_hits, sizes, np.maximum(min_target_sizes, n_hits))
        starts = starts[matched]
        n_hits = n_hits[matched]
        sizes = sizes[matched]

        # Fast path: usually all shared shingles first occur within a single source passage.
        first_hit = sliding_reduce(self._first_place, width, np.minimum)[starts]
        last_hit = sliding_reduce(self._first_place * is_hit, width, np.maximum)[starts]
        last_start = self._offsets[self._sources[starts] + 1] - self._rule.min_words
        confirmed = threshold.met(
            n_hits, sizes, self._sizes[np.minimum(first_hit, last_start)]
        )
        confirmed &= last_hit - first_hit < width
        pending = np.flatnonzero(~confirmed)
        offsets = lengths_to_offsets(np.diff(self._target_offsets)[self._shingles])
        for chunk in bounded_slices(
            offsets[starts[pending] + width] - offsets[starts[pending]],
            _POSITIONS_PER_BATCH,
        ):
            confirmed[
                pending[chunk][self._matching_anywhere(starts[pending[chunk]])]
            ] = True
        matched[matched] = confirmed
        return matched

    def _matching_anywhere(self, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the passages that match at any position in their source.

        Uses a sweep line, since the overlap along a source changes only at shared shingles.
        """
        positions = starts[:, None] + np.arange(self._rule.width)
        is_first_occurrence = self._since[positions] <= starts[:, None]
        shingles = self._shingles[positions[is_first_occurrence]]
        n_words = len(self._sizes)
        offsets = self._target_offsets[shingles]
        counts = self._target_offsets[shingles + 1] - offsets
        hits = self._target_places[concat_ranges(offsets, counts)]
        row_offsets = np.repeat(np.nonzero(is_first_occurrence)[0] * n_words, counts)
        events = np.sort(
            np.append(
                2 * (row_offsets + self._since[hits]) + 1, 2 * (row_offsets + hits + 1)
            )
        )
        overlaps = (2 * (events & 1) - 1).cumsum()
        bounds = events >> 1

        segments = np.flatnonzero(
            self._threshold.reachable(overlaps, self._sizes[starts][bounds // n_words])
        )
        lengths = bounds[segments + 1] - bounds[segments]
        rows, targets = np.divmod(concat_ranges(bounds[segments], lengths), n_words)
        overlaps = np.repeat(overlaps[segments], lengths)
        meets_threshold = self._threshold.met(
            overlaps, self._sizes[starts[rows]], self._sizes[targets]
        )
        return rows[meets_threshold & self._is_target[targets]]
