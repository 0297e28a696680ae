"""Read-only maps from 64-bit hashes to rows of integers, as sorted arrays that workers memory-map.

A hash's high bits select a shard file, and the next bits select a cell of about 16 keys within it.
Only the bits after those are stored, in ascending order. With 32 stored bits, the false positive
rate is about four in a billion, regardless of table size; with 64, there are no false positives.

Files use the Arrow IPC format. All workers on a machine share the mapped pages, which the operating
system can evict at any time, so a table can be far larger than memory.
"""

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from millrace.llm.arrays import distinct, hash_rows, lengths_to_offsets, find_runs
from millrace.llm.cluster import locate

_KEYS_PER_CELL = 16
_MAX_MAPPED_FILES = 1 << 14


def shard_of(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard index of each key."""
    return (keys >> (64 - shard_bits)).astype(np.int32)


def write_shard(
    folder_uri: str,
    shard_bits: int,
    keys: np.ndarray,
    columns: np.ndarray,
    stored_bits: int = 32,
) -> str:
    """Write one shard's sorted keys and their values, and return the new file's name."""
    cell_bits = (len(keys) // _KEYS_PER_CELL).bit_length()
    cells, tags = _cells_and_tags(keys << shard_bits, cell_bits, stored_bits)
    # Dictionary-encode the values: in a table of counts, most keys share a few distinct rows.
    unique_hashes, codes = distinct(hash_rows(columns))
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    arrays = {
        "cell_starts": _downcast(
            lengths_to_offsets(np.bincount(cells, minlength=1 << cell_bits))
        ),
        "tags": tags,
        "codes": _downcast(codes),
        "values": _downcast(columns[:, unique_idx].ravel()),
    }
    table = pa.table(
        {k: pa.LargeListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()}
    )
    filename = f"{uuid.uuid4().hex}.arrow"
    filesystem, path = locate(f"{folder_uri}/{filename}")
    with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write_table(table)
    return filename


@dataclass(frozen=True)
class HashTable:
    """A handle to a stored table, with one file name per shard, or None for an empty shard."""

    folder_uri: str
    files: tuple[str | None, ...]
    n_columns: int

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value columns for sorted keys, returning zeros for missing keys."""
        shard_bits = len(self.files).bit_length() - 1
        shards = shard_of(keys, shard_bits)
        columns = np.zeros((self.n_columns, len(keys)), np.int64)
        for start, count in zip(*find_runs(shards), strict=True):
            if filename := self.files[shards[start]]:
                cell_starts, tags, codes, values = _memory_map(
                    f"{self.folder_uri}/{filename}"
                )
                found, pos = _binary_search(
                    cell_starts, tags, keys[start : start + count] << shard_bits
                )
                dictionary = values.reshape(self.n_columns, -1)
                columns[:, start + found] = dictionary.take(codes[pos], axis=1)
        return columns


def _cells_and_tags(
    keys: np.ndarray, cell_bits: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    tags = (keys << cell_bits >> (64 - bits)).astype(f"uint{bits}")
    return (keys >> (64 - cell_bits)).view(np.int64), tags


def _binary_search(
    cell_starts: np.ndarray, tags: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search all keys' cells at once, returning the found keys' indices and tag positions."""
    cell_bits = (len(cell_starts) - 1).bit_length() - 1
    cells, target_tags = _cells_and_tags(keys, cell_bits, 8 * tags.itemsize)
    low = cell_starts[cells].astype(np.int64)
    high = cell_starts[1:][cells].astype(np.int64) - 1
    pos = np.minimum(low, high)
    for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = np.minimum(pos + (1 << bit), high)
        pos += (probe - pos) * (tags[probe] <= target_tags)
    found = np.flatnonzero((pos >= low) & (tags[pos] == target_tags))
    return found, pos[found]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


@lru_cache(maxsize=_MAX_MAPPED_FILES)
def _memory_map(uri: str) -> list[np.ndarray]:
    """Memory-map a file's arrays, first copying a remote file to ephemeral executor storage."""
    filesystem, path = locate(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = SparkFiles.get(os.path.basename(path))
        if not os.path.exists(local_path):
            temp_path = f"{local_path}.{uuid.uuid4().hex}"
            fs.copy_files(path, temp_path, source_filesystem=filesystem)
            os.replace(temp_path, local_path)
        path = local_path
    with pa.memory_map(path) as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]
