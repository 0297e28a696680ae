"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved lanes (Giesen 2014).

Token ids are split into blocks that share a frequency table but are otherwise independent. Within
a block, token ``i`` goes to lane ``i % LANES``, and the lanes write 32-bit words to a single
stream. Each step is vectorised across all lanes of all blocks.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.token_ids import ID_TYPE

LANES = 32
BLOCK_TOKENS = 1 << 15
WORD = np.dtype("<u4")
# A token id and its quantised frequency. Frequencies sum to 2^_PRECISION.
FREQUENCY = np.dtype([("id", "<u4"), ("share", "<u4")])
# Metadata needed to decode and verify one block.
CHECKPOINT = np.dtype(
    [
        ("n_tokens", "<u4"),
        ("n_words", "<u4"),
        ("ids_crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)

_PRECISION = 20
# Between steps, a lane's state lies in [2^31, 2^63).
_LOWEST_STATE = 1 << 31


class CorruptTokens(ValueError):
    """Raised when stored token ids do not match their checksum."""


@dataclass(frozen=True)
class Blocks:
    """Consecutive encoded blocks: frequency table, per-block checkpoints and compressed words."""

    table: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Build a quantised frequency table in which every observed id has a frequency of 1 or more."""
    counts = np.bincount(ids)
    unique_ids = np.flatnonzero(counts)
    free_slots = (1 << _PRECISION) - len(unique_ids)
    if free_slots < 0:
        raise ValueError(f"more than 2^{_PRECISION} different ids")
    freqs = 1 + counts[unique_ids] * free_slots // len(ids)
    freqs[freqs.argmax()] += (1 << _PRECISION) - freqs.sum()
    table = np.empty(len(unique_ids), FREQUENCY)
    table["id"], table["share"] = unique_ids, freqs
    return table


def encode(ids: np.ndarray) -> Blocks:
    """Encode a non-empty array of token ids."""
    table = frequency_table(ids)
    # Pad the last block with an id of probability 1, which takes no bits to encode.
    pad_id = int(table["id"][-1]) + 1
    freqs, cum_freqs = np.zeros((2, pad_id + 1), np.uint64)
    freqs[table["id"]], freqs[pad_id] = table["share"], 1 << _PRECISION
    cum_freqs[table["id"]] = lengths_to_offsets(table["share"])[:-1]

    blocks = [
        ids[start : start + BLOCK_TOKENS] for start in range(0, len(ids), BLOCK_TOKENS)
    ]
    grid = np.full((len(blocks), -(-len(blocks[0]) // LANES), LANES), pad_id, ID_TYPE)
    grid.reshape(-1)[: len(ids)] = ids
    states = np.full((len(blocks), LANES), _LOWEST_STATE, np.uint64)
    words = np.empty(grid.shape, WORD)
    emitted = np.empty(grid.shape, bool)
    for step in reversed(range(grid.shape[1])):
        symbols = grid[:, step].astype(np.intp)
        freq = freqs[symbols]
        needs_renorm = states >= freq << (63 - _PRECISION)
        words[:, step], emitted[:, step] = states, needs_renorm
        states >>= needs_renorm * np.uint64(32)
        states += states // freq * ((1 << _PRECISION) - freq) + cum_freqs[symbols]

    checkpoints = np.empty(len(blocks), CHECKPOINT)
    checkpoints["n_tokens"] = [len(block) for block in blocks]
    checkpoints["n_words"] = [np.count_nonzero(block_mask) for block_mask in emitted]
    checkpoints["ids_crc32"] = [
        zlib.crc32(block.astype(ID_TYPE, copy=False)) for block in blocks
    ]
    checkpoints["states"] = states
    return Blocks(table, checkpoints, words[emitted])


def decode(blocks: Blocks) -> np.ndarray:
    """Decode blocks to token ids, verifying each block's checksum."""
    table = blocks.table
    checkpoints = blocks.checkpoints
    freqs = table["share"].astype(np.uint64)
    cum_freqs = lengths_to_offsets(table["share"]).astype(np.uint64)
    rows = np.arange(len(table), dtype=np.min_scalar_type(len(table)))
    slot_to_row = np.repeat(rows, table["share"])
    row_to_id = table["id"].copy()

    words = np.append(blocks.words, WORD.type(0))
    last_read = lengths_to_offsets(checkpoints["n_words"])[:-1, None] - 1
    states = checkpoints["states"].copy()
    n_steps = -(-int(checkpoints["n_tokens"].max()) // LANES)
    grid = np.empty((len(checkpoints), n_steps, LANES), ID_TYPE)
    for step in range(n_steps):
        slots = states & ((1 << _PRECISION) - 1)
        row = slot_to_row[slots.view(np.int64)].astype(np.intp)
        grid[:, step] = row_to_id[row]
        states = freqs[row] * (states >> _PRECISION) + slots - cum_freqs[row]
        underflow = states < _LOWEST_STATE
        offsets = last_read + underflow.cumsum(axis=1)
        states[underflow] = states[underflow] << 32 | words.take(
            offsets[underflow], mode="clip"
        )
        last_read = offsets[:, -1:]

    for ids, checkpoint in zip(grid, checkpoints, strict=True):
        if (
            zlib.crc32(ids.reshape(-1)[: checkpoint["n_tokens"]])
            != checkpoint["ids_crc32"]
        ):
            raise CorruptTokens("a block of ids does not match its checksum")
    return grid.reshape(-1)[: checkpoints["n_tokens"].sum()]
