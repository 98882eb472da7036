"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.session import scoped_settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 3 << 20
# Spark defaults to 64 MB per batch. The JVM holds two off-heap copies of each, and the Python worker a third.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def _use_shared_allocator() -> None:
    """Make Arrow share the system allocator with NumPy. Separate allocators would each retain their peak memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through `func`, then release unused memory, since Python workers outlive their tasks."""

    def process_partition(batches: Batches) -> Batches:
        _use_shared_allocator()
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must bound the group size."""

    def process_group(group):
        _use_shared_allocator()
        return func(group)

    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def materialize_python_output(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that sends texts through Python workers, using small Arrow batches."""
    with scoped_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialize(df)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the `len(strings) + 1` offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `offsets` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column created by `pack_binary` into a flat array of `dtype`."""
    return flatten_strings(column.combine_chunks())[0].view(dtype)


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Convert non-null Arrow strings to a list of Python `bytes`."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment (0 to `length - 1`) as a flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text`. A single text is never split."""
    for batch in batches:
        text_starts = flatten_strings(batch["text"])[1][:-1]
        for start, end in pairwise(run_offsets(text_starts // target_bytes)):
            yield batch.slice(start, end - start)
