"""Cost-balanced packing of documents into training sequences.

Attention cost is quadratic in document length, so two full sequences can differ widely in compute,
and a training step waits for the slowest one. Packing by cost balances the load.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from millrace.llm.arrays import to_binary_array, lengths_to_offsets
from millrace.llm.corpus import Corpus
from millrace.llm.token_ids import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from millrace.llm.worker_memory import Step

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, token_ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of ``n`` tokens that attends only to itself.

    A transformer layer with hidden size ``d`` takes about ``24 d^2 n + 4 d n^2`` operations. The
    defaults match that ratio for a hidden size of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, n: int | np.ndarray) -> float | np.ndarray:
        """Return the cost of a piece of ``n`` tokens, element-wise for arrays."""
        return self.linear * n + self.quadratic * n * n


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    group_bytes: int = ENCODE_BYTES,
) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its ``cost`` and its
    ``token_ids``. Every token is in exactly one piece. Sequence ids are unique but not consecutive.

    Documents are bucketed by id into groups of about ``group_bytes`` of text. Each group is packed
    by :func:`assign_pieces`, which leaves less than one sequence's worth of padding per group. The
    result does not depend on the order or partitioning of the input.

    A null or empty text is encoded as just the end token. Rows with a null id are dropped, and
    duplicate ids are packed once. Ties in document length are broken by ascending id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    corpus, step = Corpus.of(docs), Step()
    n_groups = max(1, math.ceil(corpus.n_bytes / group_bytes))

    def pack_group(group_key: tuple, group_docs: pa.Table) -> pa.Table:
        step.begin()
        group_docs = group_docs.sort_by("doc_id")
        token_ids, offsets = encoder.encode(group_docs["text"])
        doc_tokens = np.diff(offsets)
        pieces = sorted(assign_pieces(doc_tokens.tolist(), capacity, cost))
        doc_idx, start, length, seq_idx, offset = np.array(pieces).T
        return pa.table(
            {
                "doc_id": group_docs["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": seq_idx * n_groups + group_key[0].as_py(),
                "offset": offset,
                "cost": cost.of(length.astype(np.float64)),
                "token_ids": to_binary_array(token_ids, lengths_to_offsets(length)),
            }
        )

    return corpus.buckets(n_groups).applyInArrow(pack_group, _PIECES_SCHEMA)


def assign_pieces(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack into the fewest sequences, yielding ``(doc_idx, start, length, seq_idx, offset)``.

    Each document first fills as many whole sequences as it can. The remainders are assigned,
    longest first, to the lowest-cost sequence with enough free space. A remainder is split again
    only if it fits nowhere, in which case it fills the sequence with the most free space.
    """
    pending, n_full = [], 0
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield doc_idx, start, capacity, n_full, 0
            n_full += 1
        if remainder:
            pending.append((-remainder, doc_idx, length - remainder))
    heapq.heapify(pending)

    # Piece lengths are non-increasing, so a sequence that fits one piece also fits any later one.
    n_sequences = -(-sum(lengths) // capacity)
    by_free_space = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(n_full, n_sequences)
    ]
    eligible_by_cost = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while by_free_space and by_free_space[0][0] <= neg_length:
            neg_free, seq_cost, seq_idx = heapq.heappop(by_free_space)
            heapq.heappush(eligible_by_cost, (seq_cost, seq_idx, neg_free))
        if eligible_by_cost:
            seq_cost, seq_idx, neg_free = heapq.heappop(eligible_by_cost)
        else:
            neg_free, seq_cost, seq_idx = heapq.heappop(by_free_space)
        n_assigned = min(-neg_length, -neg_free)
        yield doc_idx, start, n_assigned, seq_idx, capacity + neg_free
        if neg_free + n_assigned:
            heapq.heappush(
                by_free_space,
                (neg_free + n_assigned, seq_cost + cost.of(n_assigned), seq_idx),
            )
        if neg_length + n_assigned:
            heapq.heappush(
                pending, (neg_length + n_assigned, doc_idx, start + n_assigned)
            )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per training sequence.

    Returns ``sequence_id``, its ``cost``, the ordered ``doc_ids`` and ``lengths`` of its pieces
    (which determine the attention mask), and ``token_ids`` padded to ``capacity``.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("cost").alias("cost"), sort_array(collect_list(piece)).alias("pieces")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "cost",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("token_ids"),
    )
