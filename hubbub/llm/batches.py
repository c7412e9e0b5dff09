"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

_TARGET_BATCH_BYTES = 4 * 2**20


def split_batches(batches: Batches, column: str) -> Batches:
    """Split batches at row boundaries so that each holds a few megabytes of the string or list ``column``."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        sizes = (
            pc.multiply(pc.list_value_length(values), 8)
            if is_list
            else pc.binary_length(values)
        )
        byte_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(
            find_run_boundaries(byte_offsets // _TARGET_BATCH_BYTES)
        ):
            yield batch.slice(start, end - start)
    # The worker process outlives the task and would otherwise retain this memory while idle.
    pa.default_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete, contiguous groups, keyed by the integer ``column``.

    Intended for many small groups, where per-group call overhead would dominate. Group sizes must be bounded.
    """

    def process_partition(batches: Batches) -> Batches:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_keys = buffer[column].to_numpy()
            if last_group_start := np.searchsorted(group_keys, group_keys[-1]):
                yield from function(buffer.slice(0, last_group_start))
                buffer = buffer.slice(last_group_start)
        if buffer is not None:
            yield from function(buffer)

    return (
        df.repartition(column)
        .sortWithinPartitions(column)
        .mapInArrow(process_partition, schema)
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_strings(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> pa.LargeListArray:
    """Split each string from `flatten_strings` into a list of parts, starting one wherever ``start_mask`` is true."""
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    bounds = np.flatnonzero(start_mask)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(bounds, offsets), to_binary_array(data, bounds)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ``lists`` between consecutive ``offsets``; return the flattened values and the new offsets."""
    return (
        lists.flatten().to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy())[offsets],
    )
