"""Flat-map rows with a Python generator, for formats that Spark cannot read natively."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024


def expand_rows(
    df: DataFrame,
    generate_rows: Callable[..., Iterable[tuple]],
    input_cols: Sequence[Column | str],
    schema: str,
    keep: Sequence[str] = (),
    estimate_size: Callable[[tuple], int] | None = None,
) -> DataFrame:
    """Call ``generate_rows(*input_cols)`` per row and return each yielded tuple with the ``keep`` columns.

    Output is streamed from the worker in Arrow batches of about ``BATCH_BYTES`` while the generator is
    still running, so one row may expand to more than fits in memory. ``estimate_size`` returns a tuple's
    size in bytes; pass it when tuples may be large.
    """
    generated_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(generated_schema).types
    output_names = [*keep, *generated_schema.names]
    n_passthrough = len(keep)

    def to_batch(
        source: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices)
        passthrough = [
            column.take(indices) for column in source.columns[:n_passthrough]
        ]
        generated = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*rows), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(passthrough + generated, output_names)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, values in enumerate(
                zip(*(c.to_pylist() for c in batch.columns[n_passthrough:]))
            ):
                for row in generate_rows(*values):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + (
                        estimate_size(row) if estimate_size else 0
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield to_batch(batch, source_indices, rows)

    inputs = [
        (col(c) if isinstance(c, str) else c).alias(f"_{i}")
        for i, c in enumerate(input_cols)
    ]
    output_schema = StructType(
        [df.schema[name] for name in keep] + generated_schema.fields
    )
    return df.select(*keep, *inputs).mapInArrow(expand_batches, output_schema)
