"""Utilities for processing Arrow batches as flat NumPy arrays.

A list column is represented by a values array and an offsets array, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing needs about 30x the input size in memory, so tasks use slices of this many bytes.
SLICE_SIZE = 2 * 1024**2

BatchTransform = Callable[..., Iterator[pa.RecordBatch]]


def after_all_input(step: BatchTransform) -> BatchTransform:
    """Spill a task's output to a temporary file until the task has consumed all its input.

    Input and output share one socket. A worker that fills its output buffers while unread input
    fills the other direction can deadlock and hang the job.
    """

    @wraps(step)
    def wrapper(*args) -> Iterator[pa.RecordBatch]:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
        with tempfile.TemporaryFile(dir=spill_dir) as spill_file:
            batch_metadata = [
                (spill_file.write(batch.serialize()), batch.schema)
                for batch in step(*args)
            ]
            spill_file.seek(0)
            for size, schema in batch_metadata:
                yield pa.ipc.read_record_batch(
                    pa.py_buffer(spill_file.read(size)), schema
                )

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(row_offsets // size)):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lookup_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's values and offsets. Null lists count as empty; null elements raise."""
    values = lists.flatten()
    if values.null_count:
        raise ValueError("A list holds a null.")
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return values.to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from the raw bytes of each row's values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
