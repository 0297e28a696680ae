"""Shuffle large numbers of small records by packing them into one row per sender and receiver.

Corpus statistics have about as many keys as the corpus has words. One Spark row per key would be
several times larger than the text itself, so tasks serialize their keys into binary columns.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    argsort_hashes,
    lengths_to_offsets,
    find_runs,
)
from millrace.llm.corpus import Corpus
from millrace.llm.worker_memory import Step

KEYED_VALUES_SCHEMA = (
    "receiver int, sender int, key_tops binary, key_rests binary, values binary"
)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of integers as one binary value of 7-bit varints, to keep small ones short."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    widths = np.ones(len(values), np.uint8)
    pending = np.flatnonzero(values > 0x7F)
    pending_by_byte = []
    while len(pending):
        pending_by_byte.append(pending)
        widths[pending] = len(pending_by_byte) + 1
        pending = pending[values[pending] >> 7 * len(pending_by_byte) > 0x7F]
    if not pending_by_byte:
        return to_binary_array(values.astype(np.uint8), offsets)
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    # The least significant bits come first; the high bit is set on every byte after the first.
    data[byte_offsets[:-1]] = values.astype(np.uint8) & 0x7F
    for byte, pending in enumerate(pending_by_byte, 1):
        data[byte_offsets[pending] + byte] = (values[pending] >> 7 * byte).astype(
            np.uint8
        ) | 0x80
    return to_binary_array(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varints of all binary values into one flat array."""
    data = np.append(to_byte_buffer(packed)[0], np.uint8(0))
    if data.max() < 0x80:
        return data[:-1].astype(np.int64)
    byte_offsets = np.flatnonzero(data < 0x80)[:-1]
    values = data[byte_offsets].astype(np.int64)
    pending = np.flatnonzero(data[1:][byte_offsets] > 0x7F)
    byte = 1
    while len(pending):
        positions = byte_offsets[pending] + byte
        values[pending] |= (data[positions] & 0x7F).astype(np.int64) << 7 * byte
        pending = pending[data[1:][positions] > 0x7F]
        byte = byte + 1
    return values


@dataclass(frozen=True)
class KeyedValues:
    """Integer values keyed by 64-bit hashes."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def combined(
        cls, parts: "Iterable[KeyedValues]", combine: np.ufunc
    ) -> "KeyedValues":
        """Reduce the parts by key with ``combine``, returning the keys in ascending order."""
        columns = zip(*((part.keys, part.values) for part in parts), strict=True)
        keys, values = map(np.concatenate, columns)
        order = argsort_hashes(keys)
        keys, values = keys[order], values[order]
        starts, _ = find_runs(keys)
        return cls(keys[starts], combine.reduceat(values, starts))

    def with_changes(self, updates: "KeyedValues") -> "KeyedValues":
        """Return the same keys with their :meth:`updated` values."""
        return KeyedValues(self.keys, self.updated(updates))

    def only(self, keys: np.ndarray) -> "KeyedValues":
        """Select a subset of the keys with their values. The stored keys must be sorted."""
        return KeyedValues(keys, self.values[np.searchsorted(self.keys, keys)])

    def updated(self, updates: "KeyedValues") -> np.ndarray:
        """Return the values with updates applied. Keys must be sorted and include those updated."""
        values = self.values.copy()
        values[np.searchsorted(self.keys, updates.keys)] = updates.values
        return values


def with_corpus_totals(
    corpus: Corpus,
    n_buckets: int,
    aggregate: Callable[[pa.Table], KeyedValues],
    combine: np.ufunc,
    finalize: Callable[[pa.Table, KeyedValues], pa.Table],
    schema: str,
) -> DataFrame:
    """Process buckets of documents using a per-key aggregate over the whole corpus.

    ``aggregate`` reduces a bucket to one value per key, sorted by key. These partial aggregates are
    combined across buckets, and each total is sent back only to buckets whose partial value differs
    from it. ``finalize`` then receives each bucket again, along with those updates.

    A key present in every document is therefore sent once per bucket, and a key present in only
    one bucket is never sent back.
    """
    partial_step = Step()
    merge_step = Step()
    finalize_step = Step()

    def emit_partials(bucket_key: tuple, docs: pa.Table) -> pa.Table:
        partial_step.begin()
        local = aggregate(docs)
        return send(
            local,
            (local.keys >> 32) * np.uint64(n_buckets) >> 32,
            bucket_key[0].as_py(),
        )

    def merge_partials(shard_key: tuple, packed: pa.Table) -> pa.Table:
        merge_step.begin()
        partials = receive(packed)
        counts = pc.binary_length(packed["key_tops"]).to_numpy() // 2
        order = argsort_hashes(partials.keys)
        starts, lengths = find_runs(partials.keys[order])
        totals = np.empty_like(partials.values)
        totals[order] = np.repeat(
            combine.reduceat(partials.values[order], starts), lengths
        )
        is_changed = totals != partials.values
        senders = np.repeat(packed["sender"].to_numpy(), counts)[is_changed]
        updates = KeyedValues(partials.keys[is_changed], totals[is_changed])
        return send(updates, senders, shard_key[0].as_py())

    def finalize_bucket(docs: pa.Table, packed_updates: pa.Table) -> pa.Table:
        finalize_step.begin()
        return finalize(docs, receive(packed_updates))

    buckets = corpus.buckets(n_buckets)
    partials_df = buckets.applyInArrow(emit_partials, KEYED_VALUES_SCHEMA)
    updates_df = partials_df.groupBy("receiver").applyInArrow(
        merge_partials, KEYED_VALUES_SCHEMA
    )
    return buckets.cogroup(updates_df.groupBy("receiver")).applyInArrow(
        finalize_bucket, schema
    )


def send(records: KeyedValues, receivers: np.ndarray, sender: int = 0) -> pa.Table:
    """Serialize each run of records with the same receiver into one row."""
    starts, lengths = find_runs(receivers)
    offsets = lengths_to_offsets(lengths)
    # Sorted keys share their high bits, which compress well in the shuffle if stored separately.
    key_parts = records.keys.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "key_tops": to_binary_array(key_parts[:, 3], offsets),
            "key_rests": to_binary_array(key_parts[:, :3], offsets),
            "values": pack_varints(records.values, offsets),
        }
    )


def receive(packed: pa.Table) -> KeyedValues:
    """Deserialize and concatenate the records in rows produced by :func:`send`."""
    low_bits = to_byte_buffer(packed["key_rests"])[0].view("<u2").reshape(-1, 3)
    high_bits = to_byte_buffer(packed["key_tops"])[0].view("<u2")
    keys = np.column_stack([low_bits, high_bits]).ravel().view("<u8")
    return KeyedValues(keys, unpack_varints(packed["values"]))
