"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from aforo.errors import JobError

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20
MAX_SHARED_BYTES = 512 << 20

Model = TypeVar("Model")


def share(
    spark: SparkSession, model: Model, max_bytes: int = MAX_SHARED_BYTES
) -> Callable[[], Model]:
    """Broadcast a model after checking its size, and return a getter that deserializes it once per worker."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > max_bytes:
        raise JobError(
            f"a {type(model).__name__} of {len(pickled):,} bytes is too large to send to every executor"
        )
    broadcast = spark.sparkContext.broadcast({"pickled": pickled})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("pickled"))
        return cache["model"]

    return get_model


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes without splitting individual texts."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], limit):
            yield batch[row_slice]


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on a few megabytes of text at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slice_texts(columns[0])
            ]
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def cumulative_count(keys: np.ndarray) -> np.ndarray:
    """Return, for each entry, the number of preceding entries with the same key."""
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return counts


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def from_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary` into values and offsets. Nulls are treated as empty runs."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offset_buffer, data = packed.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
