"""NumPy and Arrow helpers for vectorized batch processing in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 1 << 23
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def split_batches(batches: Batches, column: str, size: int = 1 << 21) -> Batches:
    """Split batches at row boundaries so `column` has about `size` bytes or list items in each."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
        for start, stop in pairwise([*run_starts(ends // size), len(batch)]):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Buffer rows into Arrow batches of bounded size."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 1024 + sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if size >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the n + 1 boundary offsets of n consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of integers with the given sizes."""
    return np.diff(offsets(values)[offsets(sizes)])


def to_list_array(values, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each slice as a little-endian integer.

    `data` must have at least eight bytes available from every start offset.
    """
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return sliding_view[starts] & _BYTE_MASKS.take(sizes, mode="clip")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
