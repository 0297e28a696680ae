"""Corpus word and n-gram counts for Kneser-Ney smoothing.

Each step pre-aggregates within the task and then shuffles by the hash of the whole n-gram, so
frequent words or contexts cannot skew a partition. Words are encoded as ids, with smaller ids for
frequent words. A *shard* is one row that packs all n-grams whose hashes share their top bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    argsort_hashes,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from millrace.llm.cluster import checkpoint
from millrace.llm.corpus import text_batches
from millrace.llm.exchange import (
    KEYED_VALUES_SCHEMA,
    KeyedValues,
    pack_varints,
    receive,
    send,
    unpack_varints,
)
from millrace.llm.hash_tables import HashTable, shard_of, write_shard
from millrace.llm.words import Words

# Per-n-gram statistics. ``count`` is the raw frequency at the highest order, and the continuation
# count (number of distinct preceding words) at lower orders. The rest describe the longer n-grams
# that start with it: the sum of their counts, and how many have a count of 1, 2 and 3+.
STATISTICS = ("count", "total", "once", "twice", "more")
BATCH_BYTES = 4 << 20

# Id 0 is reserved for unknown words, matching what a table lookup returns for a missing key.
_START_ID = 1
_FIRST_WORD_ID = 2
_END_HASH = GOLDEN_GAMMA
_FILES_SCHEMA = "shard long, file string"


@dataclass(frozen=True)
class Tokens:
    """Concatenated word ids of texts, each preceded by start tokens and followed by an end token."""

    ids: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashTable, order: int) -> "Tokens":
        """Encode the texts. Only ``ids`` includes start tokens; ``places`` indexes the other tokens."""
        hashes, offsets = _token_hashes(texts)
        unique_hashes, inverse = distinct(hashes)
        word_ids, frequencies = vocabulary.get(unique_hashes)
        cumulative_padding = (order - 1) * np.arange(1, len(offsets))
        positions = concat_ranges(offsets[:-1] + cumulative_padding, np.diff(offsets))
        ids = np.full(positions[-1] + 1, _START_ID)
        ids[positions] = word_ids[inverse]
        return cls(ids, positions, frequencies[inverse], offsets)


def write_vocabulary(texts: DataFrame, folder_uri: str, shard_bits: int) -> HashTable:
    """Count all words and write a table mapping each word's hash to its id and frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            hashes = np.sort(_token_hashes(batch["text"])[0])
            run_starts, counts = find_runs(hashes)
            word_counts = KeyedValues(hashes[run_starts], counts)
            yield from send(
                word_counts, shard_of(word_counts.keys, shard_bits)
            ).to_batches()

    def merge_and_write(key: tuple, rows: pa.Table) -> pa.Table:
        shard, word_counts = key[0].as_py(), receive(rows)
        sort_order = argsort_hashes(word_counts.keys)
        run_starts, _ = find_runs(word_counts.keys[sort_order])
        counts = np.add.reduceat(word_counts.values[sort_order], run_starts)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        columns = np.array([_FIRST_WORD_ID + (ranks << shard_bits) + shard, counts])
        file_name = write_shard(
            folder_uri,
            shard_bits,
            word_counts.keys[sort_order[run_starts]],
            columns,
            64,
        )
        return pa.table({"shard": [shard], "file": [file_name]})

    files = (
        texts.mapInArrow(count_words, KEYED_VALUES_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(merge_and_write, _FILES_SCHEMA)
    )
    return _table_from_files(checkpoint(files), folder_uri, shard_bits, 2)


def count_ngrams(
    texts: DataFrame, vocabulary: HashTable, order: int, shard_bits: int
) -> list[DataFrame]:
    """Return checkpointed shards per order, unigrams first. Each order derives from the one above.

    A shard's ``spectrum`` lists how many of its n-grams have a count of 1, 2, 3, 4 and 5+, and
    ``mass`` is the sum of their counts.
    """

    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            tokens = Tokens.of(batch["text"], vocabulary, order)
            words = [tokens.ids[tokens.places - lag] for lag in reversed(range(order))]
            yield _Ngrams(words, {"count": np.ones(len(words[0]), np.int64)}).summed(
                shard_bits
            )

    def derive_lower_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, ngrams in _iter_shards(batches):
            counts = ngrams.statistics["count"]
            nonzero = slice(None) if counts.all() else np.flatnonzero(counts)
            words = [column[nonzero] for column in ngrams.words]
            counts = counts[nonzero]
            context_stats = {
                "total": counts,
                "once": counts == 1,
                "twice": counts == 2,
                "more": counts > 2,
            }
            yield _Ngrams(words[1:], {"count": counts > 0}).summed(shard_bits)
            yield _Ngrams(words[:-1], context_stats).summed(shard_bits)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        shard = _Ngrams.unpacked(partial_counts).summed(shard_bits)
        counts = unpack_varints(shard["count"])
        spectrum = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        shard = shard.append_column("spectrum", pa.array([spectrum]))
        return pa.Table.from_batches(
            [shard.append_column("mass", pa.array([counts.sum()]))]
        )

    shards_by_order = []
    source = texts
    map_fn = count_highest_order
    for length in range(order, 0, -1):
        columns = (*(f"word{i}" for i in range(length)), *STATISTICS)
        schema = ", ".join(
            ["shard int", "size long", *(f"{name} binary" for name in columns)]
        )
        partial_counts = source.mapInArrow(map_fn, schema).groupBy("shard")
        shards = partial_counts.applyInArrow(
            merge_counts, f"{schema}, spectrum array<long>, mass long"
        )
        source = checkpoint(shards, compression="zstd", maxRecordsPerFile=1)
        map_fn = derive_lower_order
        shards_by_order.insert(0, source)
    return shards_by_order


def write_ngram_table(
    shards: DataFrame, folder_uri: str, shard_bits: int, statistics: tuple[str, ...]
) -> HashTable:
    """Write a table mapping the hash of each n-gram's ids to the given statistics."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ngrams in _iter_shards(batches):
            columns = np.array([ngrams.statistics[name] for name in statistics])
            name = write_shard(folder_uri, shard_bits, hash_rows(ngrams.words), columns)
            yield pa.record_batch({"shard": [shard], "file": [name]})

    return _table_from_files(
        shards.mapInArrow(write_partition, _FILES_SCHEMA),
        folder_uri,
        shard_bits,
        len(statistics),
    )


@dataclass(frozen=True)
class _Ngrams:
    """N-grams with an id column per word and a column per statistic; missing statistics are zero."""

    words: list[np.ndarray]
    statistics: dict[str, np.ndarray]

    @classmethod
    def unpacked(cls, rows: pa.Table | pa.RecordBatch) -> "_Ngrams":
        word_columns = [name for name in rows.column_names if name.startswith("word")]
        words = [unpack_varints(rows[name]) for name in word_columns]
        statistics = {}
        for name in STATISTICS:
            statistics[name] = values = unpack_varints(rows[name])
            if not len(values):
                statistics[name] = np.broadcast_to(0, len(words[0]))
            elif len(values) < len(words[0]):
                statistics[name] = np.zeros(len(words[0]), np.int64)
                statistics[name][
                    np.repeat(rows[name].is_valid(), rows["size"])
                ] = values
        return cls(words, statistics)

    def summed(self, shard_bits: int) -> pa.RecordBatch:
        """Sum the statistics by n-gram and pack the results into one row per shard."""
        keys = hash_rows(self.words)
        sort_order = argsort_hashes(keys)
        run_starts, _ = find_runs(keys[sort_order])
        unique_indices = sort_order[run_starts]
        shards = shard_of(keys[unique_indices], shard_bits)
        shard_starts, sizes = find_runs(shards)
        offsets = lengths_to_offsets(sizes)
        columns = {"shard": shards[shard_starts], "size": sizes}
        for i, ids in enumerate(self.words):
            columns[f"word{i}"] = pack_varints(ids[unique_indices], offsets)
        for name in STATISTICS:
            columns[name] = pa.nulls(len(shard_starts), pa.binary())
            if np.any(self.statistics.get(name, 0)):
                prefix_sums = lengths_to_offsets(self.statistics[name][sort_order])
                columns[name] = pack_varints(
                    np.diff(prefix_sums[run_starts], append=prefix_sums[-1]), offsets
                )
        return pa.record_batch(columns)


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes, words.offsets[1:], _END_HASH), offsets


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Ngrams]]:
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            yield shard, _Ngrams.unpacked(batch[row : row + 1])


def _table_from_files(
    files: DataFrame, folder_uri: str, shard_bits: int, n_columns: int
) -> HashTable:
    """Build a table from the files of successful tasks; files from failed attempts are ignored."""
    file_by_shard = dict(files.collect())
    return HashTable(
        folder_uri, tuple(map(file_by_shard.get, range(1 << shard_bits))), n_columns
    )
