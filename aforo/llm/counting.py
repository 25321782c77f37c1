"""Distributed aggregation of fixed-size, per-task count tables."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aforo.llm.tasks import from_binary, to_binary

_CELLS_PER_CHUNK = 4096


def aggregate_count_table(
    df: DataFrame, n_cells: int, update: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Build a count table of ``n_cells`` integers by calling ``update(table, batch)`` on every batch of ``df``.

    Each task builds a partial table and splits it into chunks. Spark sums the chunks across tasks, so the driver
    collects only one table regardless of the number of tasks.
    """
    chunk_bounds = np.append(np.arange(0, n_cells, _CELLS_PER_CHUNK), n_cells)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_cells, np.int64)
        for batch in batches:
            update(table, batch)
        chunks = pa.record_batch(
            {"first_cell": chunk_bounds[:-1], "counts": to_binary(table, chunk_bounds)}
        )
        yield chunks.filter(np.logical_or.reduceat(table != 0, chunk_bounds[:-1]))

    def sum_chunks(
        key: tuple[pa.Scalar, ...], chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            from_binary(batch["counts"], np.int64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in chunks
        )
        yield pa.record_batch(
            {"first_cell": [key[0].as_py()], "counts": [total.tobytes()]}
        )

    schema = "first_cell bigint, counts binary"
    totals_df = (
        df.mapInArrow(count_partition, schema)
        .groupBy("first_cell")
        .applyInArrow(sum_chunks, schema)
    )
    table = np.zeros(n_cells, np.int64)
    for first_cell, counts in totals_df.collect():
        table[first_cell : first_cell + _CELLS_PER_CHUNK] = np.frombuffer(
            counts, np.int64
        )
    return table
