"""Small array routines that tasks share."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 over the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of every range, the number of its range and the member itself."""
    ranges = np.repeat(np.arange(len(sizes)), sizes)
    return (
        ranges,
        np.arange(len(ranges)) + (starts - sizes_to_offsets(sizes)[:-1])[ranges],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values come directly before each value."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the first one that equals it."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    places = np.empty(len(values), np.int64)
    places[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(values))
    )
    return places


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `values` the sorted `table` holds, and where it holds them."""
    places = np.searchsorted(table, values)
    found = np.flatnonzero(places < len(table))
    found = found[table[places[found]] == values[found]]
    return found, places[found]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `budget`. A larger item gets a slice to itself."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers at seven bits to the byte, low bits first, with the byte offset of each."""
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = sizes_to_offsets(widths)
    encoded = np.empty(offsets[-1], np.uint8)
    places = offsets[:-1]
    while len(values):
        more = values > 127
        encoded[places] = values.astype(np.uint8) | more.view(np.uint8) << 7
        values = values[more] >> 7
        places = places[more] + 1
    return encoded, offsets


def decode_varints(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for back in range(1, widths.max(initial=0)):
        wide = np.flatnonzero(widths > back)
        values[wide] = values[wide] << 7 | encoded[ends[wide] - back] & 127
    return values


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array between neighbouring `bounds`."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def join_bytes(values: pa.Array | pa.ChunkedArray) -> bytes:
    """Binary values end to end."""
    return b"".join(values.drop_null().to_numpy(zero_copy_only=False))
