"""Sample distinct SentencePiece segmentations of each text for subword regularisation.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` is
equivalent to sampling without replacement (Kool et al. 2019). A* search finds the top ``k`` without
enumerating the rest. Its priority queue holds sets of paths, each with the exact maximum of its
perturbed scores, sampled top-down (Maddison et al. 2014). The best path in a set is distributed
like an ordinary sample from that set, and this sampling is vectorised over a batch of texts.
"""

import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from millrace.llm.corpus import text_batches, text_slices, valid_text
from millrace.llm.piece_lattice import Lattice, PieceVocabulary
from millrace.sources.shipping import ship_package

_BATCH_BYTES = 2 << 20
_SAMPLES_SCHEMA = (
    "doc_id long, sample long, n_tokens long, log_probability double, log_inclusion double,"
    " token_ids binary, round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations per text, or all of them if fewer exist.

    Returns ``doc_id``, a zero-based ``sample`` index, ``n_tokens``, ``token_ids``,
    ``log_probability`` (natural log) and ``log_inclusion``: the log probability of being in the top
    ``k``, conditional on the other segmentations' noise. Weighting samples by probability divided
    by inclusion probability gives unbiased estimates. A lower ``alpha`` makes the distribution more
    uniform. ``round_trips`` indicates whether the sample decodes back to its input text.

    A row's samples depend only on its ``doc_id``, its text and the arguments, so duplicate rows and
    retried tasks produce the same samples. A null id is treated like any other key. A null or empty
    text has a single segmentation with no tokens.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(docs.sparkSession)

    def sample_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lattice = Lattice.of(batch["text"], vocabulary, alpha)
        searches = _search_all(
            lattice, batch["key"].to_numpy().view(np.uint64).tolist(), k
        )
        for row_slice in text_slices(batch["text"], 1 + _BATCH_BYTES // (4 * k)):
            yield _to_record_batch(batch[row_slice], searches[row_slice], vocabulary)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _BATCH_BYTES):
            yield from sample_batch(batch)

    doc_id = col("doc_id").cast("long")
    row_seed = xxhash64(lit(seed).cast("long"), doc_id).alias("key")
    return docs.select(doc_id, row_seed, valid_text().alias("text")).mapInArrow(
        sample_partition, _SAMPLES_SCHEMA
    )


def decode_segmentations(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Null ids decode to an empty string.

    Every sample decodes to exactly its original text.
    """
    ship_package(df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vocabulary.decode(ids[row_slice]) for row_slice in text_slices(ids)]
        )

    decoded = arrow_udf(decode, "binary")("token_ids")
    return df.withColumn("text", valid_text(decoded.cast("string")))


@dataclass
class _Search:
    """Gumbel-perturbed A* search over the lattice of one text.

    ``agenda`` is a min-heap whose entries each represent a set of paths with a common prefix:
    ``(negated best perturbed score, serial number, prefix edges, prefix log probability,
    excluded)``. If ``excluded`` is None, the set contains every path with that prefix. Otherwise it
    identifies an already sampled path that is omitted from the set.
    """

    lattice: Lattice
    start: int
    noise: random.Random
    agenda: list = field(default_factory=list)
    paths: list[tuple[np.ndarray, float]] = field(default_factory=list)
    serial: Iterator[int] = field(default_factory=count)

    def __post_init__(self):
        self._add(self._gumbel(), np.zeros(0, np.int32), 0.0, None)

    def best_beginning(self) -> np.ndarray | None:
        """Split sets until the best has no excluded path. Return its prefix, or None if exhausted."""
        while self.agenda and self.agenda[0][-1] is not None:
            neg_score, _, prefix, log_prob, excluded = heapq.heappop(self.agenda)
            self._split(-neg_score, len(prefix), log_prob, *excluded)
        return self.agenda[0][2] if self.agenda else None

    def complete(self, suffix: np.ndarray) -> None:
        """Record the best prefix plus ``suffix`` as a result and requeue the set's other paths."""
        neg_score, _, prefix, log_prob, _ = heapq.heappop(self.agenda)
        path = np.concatenate([prefix, suffix])
        # Log probability of the path's suffix starting at each step.
        suffix_log_probs = np.zeros(len(path) + 1)
        np.cumsum(self.lattice.log_probs[path[::-1]], out=suffix_log_probs[-2::-1])
        self.paths.append((path, float(suffix_log_probs[0])))
        remaining_log_mass = log_prob + _log_complement(suffix_log_probs[len(prefix)])
        self._add(
            self._gumbel_below(remaining_log_mass, -neg_score),
            prefix,
            log_prob,
            (path, suffix_log_probs),
        )

    def results(self) -> Iterator[tuple[int, np.ndarray, float, float]]:
        """Yield each path's index, token ids, log probability and log inclusion probability."""
        runner_up_score = -self.agenda[0][0] if self.agenda else -math.inf
        for sample_index, (path, log_prob) in enumerate(self.paths):
            margin = min(log_prob - runner_up_score, 30.0)
            log_inclusion = (
                margin if margin < -30 else _log_complement(-math.exp(margin))
            )
            yield sample_index, self.lattice.pieces.take(path), log_prob, log_inclusion

    def _split(
        self, score: float, step: int, log_prob: float, path, suffix_log_probs
    ) -> None:
        """Split a set at its next branch. One subset inherits ``score``; the others score lower."""
        step = int(suffix_log_probs.searchsorted(suffix_log_probs[step], "right")) - 1
        lattice = self.lattice
        node = self.lattice.sources[path[step]]
        subsets, log_masses = [], []
        for edge in range(lattice.first_edges[node], lattice.first_edges[node + 1]):
            prefix_log_prob = log_prob + float(lattice.log_probs[edge])
            is_on_path = edge == path[step]
            prefix = path[: step + 1].copy()
            prefix[-1] = edge
            subsets.append(
                (
                    prefix,
                    prefix_log_prob,
                    (path, suffix_log_probs) if is_on_path else None,
                )
            )
            log_masses.append(
                prefix_log_prob
                + (_log_complement(suffix_log_probs[step + 1]) if is_on_path else 0)
            )
        best_index = max(
            range(len(subsets)), key=lambda i: log_masses[i] + self._gumbel()
        )
        for i, subset in enumerate(subsets):
            self._add(
                score if i == best_index else self._gumbel_below(log_masses[i], score),
                *subset,
            )

    def _add(self, score: float, *subset) -> None:
        if score > -math.inf:
            heapq.heappush(self.agenda, (-score, next(self.serial), *subset))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.noise.random() or 0.5))

    def _gumbel_below(self, log_mass: float, upper_bound: float) -> float:
        """Sample a set's best score from a Gumbel at ``log_mass``, truncated at ``upper_bound``."""
        untruncated = log_mass + self._gumbel()
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _to_record_batch(
    docs: pa.RecordBatch, searches: list[_Search], vocabulary: PieceVocabulary
) -> pa.RecordBatch:
    results = [
        (row, *result)
        for row, search in enumerate(searches)
        for result in search.results()
    ]
    row_indices, sample_indices, ids, log_probabilities, log_inclusions = map(
        list, zip(*results, strict=True)
    )
    lengths = [len(sample_tokens) for sample_tokens in ids]
    token_ids = to_binary_array(np.concatenate(ids), lengths_to_offsets(lengths))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "sample": sample_indices,
            "n_tokens": lengths,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "token_ids": token_ids,
            "round_trips": pc.equal(
                vocabulary.decode(token_ids), docs["text"].take(row_indices)
            ),
        }
    )


def _log_complement(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob)) if log_prob < 0 else -math.inf


def _search_all(lattice: Lattice, seeds: list[int], k: int) -> list[_Search]:
    starts = lattice.text_starts.tolist()
    searches = [
        _Search(lattice, starts[row], random.Random(seed))
        for row, seed in enumerate(seeds)
    ]
    for _ in range(k):
        active, cursors = [], []
        for search, end in zip(searches, starts[1:], strict=True):
            if (prefix := search.best_beginning()) is not None:
                position = search.start + lattice.lengths[prefix].sum()
                node = lattice.targets[prefix[-1]] if len(prefix) else 0
                # Key the noise on the offset within the text so it is independent of batch layout.
                stream = search.noise.getrandbits(62) - search.start
                active.append(search)
                cursors.append((position, node, end, stream))
        if active:
            for search, suffix in zip(
                active, _sample_suffix_paths(lattice, *np.array(cursors).T), strict=True
            ):
                search.complete(suffix)
    return searches


def _sample_suffix_paths(
    lattice: Lattice,
    starts: np.ndarray,
    nodes: np.ndarray,
    ends: np.ndarray,
    streams: np.ndarray,
) -> list[np.ndarray]:
    """Sample edges from a byte offset and node to the end of each text, vectorised over spans."""
    first_span, stop_span = np.searchsorted(lattice.span_starts, [starts, ends])
    spans = concat_ranges(first_span, stop_span - first_span)
    positions = np.concatenate([starts, lattice.span_starts[spans]])
    nodes = np.concatenate([nodes, lattice.span_nodes[spans]])
    streams = np.concatenate([streams, np.repeat(streams, stop_span - first_span)])

    edge_by_position = np.full(lattice.text_starts[-1], -1, np.int32)
    while len(active := np.flatnonzero(nodes > 0)):
        positions = positions[active]
        streams = streams[active]
        uniforms = (
            mix64((streams + positions).view(np.uint64) * GOLDEN_GAMMA) >> 11
        ).view(np.int64) * 2.0**-53
        edge_by_position[positions] = edges = lattice.draw(nodes[active], uniforms)
        positions = positions + lattice.lengths[edges]
        nodes = lattice.targets[edges]
    edge_starts = np.flatnonzero(edge_by_position >= 0)
    return np.split(
        edge_by_position[edge_starts], np.searchsorted(edge_starts, ends[:-1])
    )
