"""Tokenize a batch of texts into 64-bit word hashes.

A word is a run of characters other than ASCII whitespace, with A-Z lowercased. Words and n-grams
are compared by hash; the collision probability for any distinct pair is 2^-64.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    sliding_reduce,
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Sized so that a batch of hashes stays in the CPU cache during mixing.
_SPANS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Byte positions index the concatenated texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize the texts and hash each word."""
        data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        hashes = _hash_spans(data, starts, ends - starts)
        return cls(hashes, np.searchsorted(starts, text_offsets), starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sequences(self, width: int) -> np.ndarray:
        """Hash each n-gram of ``width`` words, including those that cross text boundaries."""
        return sliding_reduce(self.hashes, width, chain)

    def sequence_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and per-text counts of n-grams contained in a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    def hash_batch(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += run_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return hashes

    bounds = range(_SPANS_PER_BATCH, len(starts), _SPANS_PER_BATCH)
    return np.concatenate(
        list(map(hash_batch, np.split(starts, bounds), np.split(lengths, bounds)))
    )
