"""Helpers for processing Arrow text batches within a task as flat arrays with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgemate.plans.tasks import register_modules_by_value

SLICE_BYTES = 4 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of ``column``, plus one extra row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        for start, stop in bounded_ranges(offsets, size):
            yield batch.slice(start, stop - start)


def bounded_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of rows that begin in the same block of ``size`` values."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range ``i`` into ``counts[i]`` consecutive integers from ``starts[i]``.

    Returns two flat arrays: the range index of each value, and the values.
    """
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array holding the raw bytes of ``values`` for each range in ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


register_modules_by_value(__name__)
