"""Block-max WAND (Ding and Suel 2011), vectorized over thousands of queries.

Posting lists use document-aligned blocks (Dimopoulos et al. 2013), so the cursors of all terms
and all queries advance together, and each check in the algorithm is one vector operation:

1. Skip the block unless, for some query, the sum of its terms' block maxima reaches its
   threshold, the k-th best score found so far.
2. Read the postings of the rare terms. A document is a pivot for a query if its rare-term score
   plus the block maxima of the common terms can reach the threshold.
3. Read the postings of the common terms for the pivots, or for the whole block if every document
   is a pivot for most queries, and raise the thresholds.

These sums are single-precision estimates, so a pair is pruned only if it misses the threshold by
more than the rounding error bound. The remaining pairs are rescored in double precision. Weights
are integers, so those scores are exact in any summation order, and identical texts tie exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from millrace.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    run_sums,
    find_runs,
)

# A term is common if it has more than one match per this many query-document pairs.
# Above that density, a matrix product is cheaper than iterating over the two lists.
_PAIRS_PER_MATCH = 90
# Cost of fetching a term's row for that product, as an equivalent number of extra documents.
_DOCS_PER_FETCH = 48
# A term with few matches stays rare, to select pivots, if at most 1 in this many documents has it.
_DOCS_PER_POSTING = 16
# Size limit of the query matrix. Only the most frequent query terms that fit in it can be common.
_MATRIX_CELLS = 1 << 23
# List entries per batch, sized to fit in the CPU cache.
_ENTRIES_PER_BATCH = 1 << 18
_ENTRIES_PER_LINE = 16


@dataclass(frozen=True)
class Block:
    """Postings grouped by text. ``lengths`` holds the number of terms and weights per text."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, blocks: "list[Block]") -> "Block":
        """Concatenate blocks into one."""
        columns = (
            (block.ids, block.lengths, block.terms, block.weights) for block in blocks
        )
        return cls(*map(np.concatenate, zip(*columns, strict=True)))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's postings, followed by the final end offset."""
        return lengths_to_offsets(self.lengths)

    def cut(self, rows: slice) -> "Block":
        """Return a zero-copy slice of consecutive texts."""
        span = slice(self.offsets[rows.start], self.offsets[rows.stop])
        return Block(
            self.ids[rows], self.lengths[rows], self.terms[span], self.weights[span]
        )


@dataclass(frozen=True)
class Hits:
    """Scored query-document pairs."""

    query_ids: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(cls, parts: "list[Hits]", k: int) -> "Hits":
        """Return each query's top ``k`` hits in order, breaking ties by ascending ``doc_id``."""
        columns = ([hits.query_ids, hits.doc_ids, hits.scores] for hits in parts)
        query_ids, doc_ids, scores = np.concatenate(
            [np.zeros((3, 0), np.int64), *columns], axis=1
        )
        order = np.lexsort((doc_ids, -scores, query_ids))
        starts, lengths = find_runs(query_ids[order])
        top_k = order[concat_ranges(starts, np.minimum(lengths, k))]
        return cls(query_ids[top_k], doc_ids[top_k], scores[top_k])


class Traversal:
    """Top-k search for one block of queries over document blocks from any number of shards.

    ``n_scored`` counts the pairs for which all terms were read, which shows how much was pruned.
    ``n_exact`` counts the subset that came close enough to the threshold to need exact rescoring.
    """

    def __init__(self, queries: Block, n_terms: int, k: int):
        self._queries = _QueryBlock(queries, n_terms)
        self._k = k
        # An estimate is within this factor of the true sum: each query word, and each of a few
        # conversions, adds a relative error of at most half an epsilon.
        self._slack = np.exp(
            -(self._queries.words.lengths + 8) * float(np.finfo(np.float32).eps)
        )
        # A hit must contain at least one query term, so the minimum score is 1.
        self._best_scores = np.ones((len(queries.ids), k))
        self._found: list[Hits] = []
        self.n_scored = self.n_exact = 0

    def cross(self, block: Block) -> None:
        """Advance all cursors past this block and update the top-k hits."""
        cursors = _Cursors(self._queries, block, np.float32)
        rare_thresholds = (
            self._best_scores[:, 0] * self._slack - cursors.common_bounds()
        )
        if (rare_thresholds > 0).all() and (
            cursors.rare_bounds() < rare_thresholds
        ).all():
            return
        rare_scores = cursors.rare_scores()
        doc_idx, query_idx = map(np.arange, rare_scores.shape)
        if 2 * np.count_nonzero(rare_thresholds > 0) > len(query_idx):
            query_idx = np.flatnonzero(rare_scores.max(axis=0) >= rare_thresholds)
            rare_scores = _take_subset(rare_scores, query_idx, axis=1)
            doc_idx = np.flatnonzero(
                (rare_scores >= rare_thresholds[query_idx]).any(axis=1)
            )
            rare_scores = _take_subset(rare_scores, doc_idx, axis=0)
        estimates = cursors.common_scores(doc_idx, query_idx)
        estimates += rare_scores
        self.n_scored += estimates.size
        rows, query_idx = self._close_pairs(estimates, query_idx)
        if len(rows):
            scores = self._exact_scores(block, cursors, doc_idx[rows], query_idx)
            self._offer(query_idx, block.ids[doc_idx[rows]], scores)

    def hits(self) -> Hits:
        """Return each query's top-k documents from the blocks processed so far."""
        return Hits.best(self._found, self._k)

    def _close_pairs(
        self, estimates: np.ndarray, query_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row and query index of each estimate that could be in the top k."""
        slack = self._slack[query_idx]
        cutoffs = self._best_scores[query_idx, 0] * slack
        active = np.flatnonzero(estimates.max(axis=0, initial=0) >= cutoffs)
        estimates = _take_subset(estimates, active, axis=1)
        cutoffs = cutoffs[active]
        is_candidate = estimates >= cutoffs
        over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=0) > self._k)
        if len(over_k):
            kth_best = np.partition(estimates.T[over_k], -self._k)[:, -self._k]
            cutoffs[over_k] = np.maximum(
                cutoffs[over_k], kth_best * slack[active[over_k]] ** 2
            )
            is_candidate = estimates >= cutoffs
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(active))
        return rows, query_idx[active[columns]]

    def _exact_scores(
        self,
        block: Block,
        cursors: "_Cursors",
        doc_idx: np.ndarray,
        query_idx: np.ndarray,
    ) -> np.ndarray:
        """Rescore pairs individually, or the whole block if many ties make that cheaper."""
        self.n_exact += len(doc_idx)
        if self._queries.words.lengths[query_idx].sum() <= 2 * cursors.work:
            return self._queries.scores(block, doc_idx, query_idx)
        exact_cursors = _Cursors(self._queries, block, np.float64)
        scores = exact_cursors.rare_scores()
        scores += exact_cursors.common_scores(*map(np.arange, scores.shape))
        return scores[doc_idx, query_idx]

    def _offer(
        self, query_idx: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        top_k = Hits.best([Hits(query_idx, doc_ids, scores.astype(np.int64))], self._k)
        starts, counts = find_runs(top_k.query_ids)
        updated_queries = top_k.query_ids[starts]
        merged_scores = np.pad(
            self._best_scores[updated_queries], [(0, 0), (0, counts.max())]
        )
        merged_scores[run_ids(counts), concat_ranges(self._k, counts)] = top_k.scores
        merged_scores.partition(-self._k, axis=1)
        self._best_scores[updated_queries] = merged_scores[:, -self._k :]
        self._found.append(
            Hits(self._queries.ids[top_k.query_ids], top_k.doc_ids, top_k.scores)
        )
        if sum(len(hits.scores) for hits in self._found) > 2 * self._best_scores.size:
            self._found = [self.hits()]


class _PaddedLists:
    """Lists of integers below a limit, stored in fixed-length lines that are copied whole.

    The last line of each list is padded with sentinel values from the limit up to ``n_slots``.
    """

    def __init__(self, entries: np.ndarray, lengths: np.ndarray, limit: int):
        self.lengths = lengths
        self.n_slots = limit + _ENTRIES_PER_LINE
        n_lines = -(-lengths // _ENTRIES_PER_LINE)
        self._spans = np.column_stack(
            [lengths_to_offsets(n_lines)[:-1], n_lines]
        ).astype(np.int32)
        padding = np.arange(limit, self.n_slots, dtype=np.min_scalar_type(self.n_slots))
        self._lines = np.tile(padding, (n_lines.sum(), 1))
        run_lengths = np.column_stack([lengths, -lengths % _ENTRIES_PER_LINE]).ravel()
        self._lines.reshape(-1)[
            np.tile([True, False], len(lengths)).repeat(run_lengths)
        ] = entries

    def joined(
        self, list_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the concatenated entries and padded list sizes of each offset-delimited group."""
        starts, n_lines = self._spans.take(list_ids, axis=0).T.astype(
            np.intp, order="C"
        )
        sizes = n_lines * _ENTRIES_PER_LINE
        totals = run_sums(sizes, offsets)
        offsets = offsets.tolist()
        for batch in bounded_slices(totals, _ENTRIES_PER_BATCH):
            span = slice(offsets[batch.start], offsets[batch.stop])
            remaining = self._lines.take(
                concat_ranges(starts[span], n_lines[span]), axis=0
            ).ravel()
            for group, total in enumerate(totals[batch].tolist(), batch.start):
                yield remaining[:total].astype(np.intp), sizes[
                    offsets[group] : offsets[group + 1]
                ]
                remaining = remaining[total:]


class _QueryBlock:
    """A block of queries with its terms ranked by frequency. Unused terms share the last rank.

    ``askers`` maps ranks to queries and ``words`` maps queries to ranks, one entry per occurrence.
    ``matrix`` holds the per-query counts of the top-ranked terms.
    """

    def __init__(self, queries: Block, n_terms: int):
        self.ids, counts = queries.ids, queries.weights
        term_freqs = np.bincount(queries.terms, counts, n_terms).astype(np.int64)
        ranked_terms = np.argsort(-term_freqs)[: np.count_nonzero(term_freqs)]
        self.rank_of_term = np.full(n_terms, len(ranked_terms), np.int32)
        self.rank_of_term[ranked_terms] = np.arange(len(ranked_terms))
        ranks = self.rank_of_term[queries.terms]
        query_idx = run_ids(queries.lengths).astype(np.min_scalar_type(len(self.ids)))
        n_words = run_sums(counts.astype(np.int64), queries.offsets)
        self.words = _PaddedLists(
            np.repeat(ranks, counts), n_words, len(ranked_terms) + 1
        )
        order = np.argsort(ranks)
        sizes = np.append(term_freqs[ranked_terms], 0)
        self.askers = _PaddedLists(
            np.repeat(query_idx[order], counts[order]), sizes, len(self.ids)
        )
        n_rows = min(len(ranked_terms), _MATRIX_CELLS // max(len(self.ids), 1))
        self.matrix = np.zeros((n_rows, len(self.ids)), counts.dtype)
        in_matrix = ranks < n_rows
        self.matrix[ranks[in_matrix], query_idx[in_matrix]] = counts[in_matrix]

    def scores(
        self, block: Block, doc_idx: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given pairs, which must be grouped by document."""
        scores = []
        weight_by_rank = np.zeros(self.words.n_slots)
        starts, counts = find_runs(doc_idx)
        query_words = self.words.joined(query_idx, lengths_to_offsets(counts))
        for doc, (words, sizes) in zip(doc_idx[starts], query_words, strict=True):
            span = slice(*block.offsets[doc : doc + 2])
            ranks = self.rank_of_term.take(block.terms[span])
            weight_by_rank.put(ranks, block.weights[span])
            scores.append(
                np.add.reduceat(weight_by_rank.take(words), sizes.cumsum() - sizes)
            )
            weight_by_rank.put(ranks, 0)
        return np.concatenate(scores)


class _Cursors:
    """Terms shared by the queries and a block: common terms as matrices, rare terms as lists.

    Scores have a row per document and a column per query. ``work`` is the scoring cost in matches.
    """

    def __init__(self, queries: _QueryBlock, block: Block, dtype: type):
        self._queries = queries
        n_docs = len(block.ids)
        n_rows = len(queries.matrix)
        ranks = queries.rank_of_term.take(block.terms)
        weights = block.weights.astype(dtype)
        rows = np.minimum(ranks, n_rows, dtype=np.intp)
        query_freqs = queries.askers.lengths
        doc_freqs = np.bincount(rows, minlength=n_rows)[:n_rows]
        n_matches = doc_freqs * query_freqs[:n_rows]
        is_selective = (doc_freqs * _DOCS_PER_POSTING <= n_docs) & (n_matches <= n_docs)
        break_even = (n_docs + _DOCS_PER_FETCH) * len(queries.ids) / _PAIRS_PER_MATCH
        common = np.flatnonzero((n_matches > break_even) & ~is_selective)

        # Map all other terms to an extra column that is then dropped.
        row_to_column = np.full(n_rows + 1, len(common))
        row_to_column[common] = np.arange(len(common))
        columns = row_to_column.take(rows)
        dense = np.zeros((n_docs, len(common) + 1), dtype)
        dense.put(
            np.repeat(np.arange(n_docs) * dense.shape[1], block.lengths) + columns,
            weights,
        )
        self._held = dense[:, :-1]
        self._asked = queries.matrix[common].astype(dtype)

        rare = np.flatnonzero((columns == len(common)) & (ranks < len(query_freqs) - 1))
        self._ranks = ranks.take(rare)
        self._weights = weights.take(rare)
        self._offsets = np.searchsorted(rare, block.offsets)
        self.work = break_even * len(common) + query_freqs.take(self._ranks).sum()

    def common_bounds(self) -> np.ndarray:
        return self._held.max(axis=0) @ self._asked

    def common_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return _take_subset(self._held, rows, axis=0) @ _take_subset(
            self._asked, columns, axis=1
        )

    def rare_bounds(self) -> np.ndarray:
        maxima = np.zeros(len(self._queries.askers.lengths), self._weights.dtype)
        np.maximum.at(maxima, self._ranks, self._weights)
        ranks = np.flatnonzero(maxima > 0)
        return self._sums(ranks, maxima[ranks], lengths_to_offsets([len(ranks)]))[0]

    def rare_scores(self) -> np.ndarray:
        return self._sums(self._ranks, self._weights, self._offsets)

    def _sums(
        self, ranks: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Sum the weights per query for each offset-delimited group of postings."""
        index = self._queries.askers
        sums = np.zeros((len(offsets) - 1, index.n_slots), weights.dtype)
        matches = zip(
            sums, pairwise(offsets.tolist()), index.joined(ranks, offsets), strict=True
        )
        for row, (start, stop), (query_idx, sizes) in matches:
            np.add.at(row, query_idx, weights[start:stop].repeat(sizes))
        return sums[:, : len(self._queries.ids)]


def _take_subset(matrix: np.ndarray, indices: np.ndarray, axis: int) -> np.ndarray:
    return matrix if len(indices) == matrix.shape[axis] else matrix.take(indices, axis)
