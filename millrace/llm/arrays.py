"""Vector primitives that the operators use inside their tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers; different inputs give different outputs."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    chained = first ^ (first >> 29)
    chained *= _MIX_FIRST
    chained += second
    return chained


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of some columns of 64-bit integers."""
    return reduce(
        chain, (mix64(column.view(np.uint64) + GOLDEN_GAMMA) for column in columns)
    )


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every stretch of ``width`` values, by doubling; the last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(begins)
    return first, np.diff(first, append=len(begins))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit hashes.

    Sorting values is far quicker than sorting indexes, so the row number rides in the low bits.
    That leaves only a few neighbours out of order, which the second, adaptive sort puts right.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    order = tagged.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and the place of each given hash among them."""
    order = argsort_hashes(hashes)
    ascending = hashes[order]
    first, lengths = find_runs(ascending)
    places = np.empty(len(hashes), np.int64)
    places[order] = run_ids(lengths)
    return ascending[first], places


def find_sorted(
    ascending: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted value is in an ascending array, and the first place of those that are."""
    places = np.searchsorted(ascending, wanted)
    found = places < len(ascending)
    found[found] = ascending[places[found]] == wanted[found]
    return found, places[found]


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray, *groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the intervals of each group that overlap or touch, and order the unions likewise.

    Returns the interval that each union starts with, each union's stop, and each interval's union.
    """
    order = np.lexsort((starts, *reversed(groups)))
    # Lifting each group above the one before lets a single running maximum serve them all.
    lift = np.zeros(len(order), np.int64)
    if groups:
        lift = run_ids(find_runs(*(group[order] for group in groups))[1]) * (
            stops.max(initial=0) + 1
        )
    reach = np.maximum.accumulate(stops[order] + lift)
    is_head = starts[order] + lift > np.append(-1, reach)[:-1]
    heads = np.flatnonzero(is_head)
    unions = np.empty_like(order)
    unions[order] = is_head.cumsum() - 1
    return order[heads], np.maximum.reduceat(stops[order], heads), unions


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of rows between two offsets; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets that part them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per run of rows between two offsets, holding those rows' bytes."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Cut rows into consecutive slices within both bounds; a larger row is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
