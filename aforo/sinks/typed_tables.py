"""Write any number of Parquet or CSV tables, each with its own schema, in one Spark job.

Spark's writer takes one schema per job, and a portal has nearly as many schemas as files. So Spark
groups the blocks of string values into parts of bounded size, and each task writes its parts with Arrow.
Each part has a deterministic name and is committed by rename, making retried and speculative tasks idempotent.
"""

import errno
import io
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from aforo.operators.expand import expand_rows
from aforo.operators.partitions import repartition_round_robin
from aforo.sources.content import open_content
from aforo.sources.csv_text import BLOCK_CHARACTERS, iter_record_batches
from aforo.storage import OwnFolder, resolve_task_file_system, unique_name

# Bytes of CSV text per Parquet file, which is also how much a task holds in memory at a time.
PART_BYTES = 64 << 20

# Backoff in seconds before each retry after a storage error. The task fails once retries are exhausted.
_RETRY_WAITS = (0.5, 3)
# Errors caused by the file's name or size, which would recur on retry.
_NON_RETRYABLE_ERRNOS = (errno.ENAMETOOLONG, errno.EILSEQ, errno.EINVAL, errno.EFBIG)

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
_WRITE_RESULT_SCHEMA = (
    "owner bigint, path string, n_written bigint, n_bytes bigint, error string"
)
_WRITE_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "path": pa.string(),
        "n_written": pa.int64(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def write_typed_tables(blocks: DataFrame, root: str) -> DataFrame:
    """Lazily write tables under ``root``. The writes run when the returned write results are evaluated.

    ``blocks`` has ``table`` (a relative folder, written as CSV if it ends in '.csv'), ``part_no``, ``block_no``,
    ``rows`` (arrays of one string per column) and an ``owner`` id to tag the results with. ``column_names`` and
    ``data_types`` are taken from a part's first block, which may have no rows.

    Each part's result has its relative ``path``, and either the row count and size read back from the file or a
    non-retryable ``error``. Storage errors that persist after retries fail the job instead.
    """
    extension = when(col("table").endswith(".csv"), "csv").otherwise("snappy.parquet")
    path = format_string("%s/part-%05d.%s", "table", "part_no", extension).alias("path")
    parts = repartition_round_robin(blocks, "table", "part_no").select(
        path, "owner", "block_no", "column_names", "data_types", "rows"
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_results = [
            _write_part(
                root, part_path, pa.Table.from_batches([batch for _, batch in slices])
            )
            for part_path, slices in groupby(
                _slices_by_path(batches), key=itemgetter(0)
            )
        ]
        yield pa.RecordBatch.from_pylist(write_results, _WRITE_RESULT_ARROW_SCHEMA)

    return parts.sortWithinPartitions("path", "block_no").mapInArrow(
        write_parts, _WRITE_RESULT_SCHEMA
    )


def write_file(path: str, write: Callable[[pa.NativeFile], object]) -> None:
    """Write a file from inside a task under a hidden temporary name, then rename it once complete."""
    file_system, final_path = resolve_task_file_system(path)
    folder = final_path.rpartition("/")[0]
    temp_path = f"{folder}/.{unique_name()}.draft"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(temp_path) as sink:
            write(sink)
        file_system.move(temp_path, final_path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def discard_parts(write_results: DataFrame, run_folder: OwnFolder) -> None:
    """Delete the part files in ``write_results``, which this run wrote for tables it could not complete."""
    root = str(run_folder)

    def delete_part(path: str) -> Iterator[tuple]:
        file_system, resolved_path = resolve_task_file_system(f"{root}/{path}")
        with suppress(FileNotFoundError):
            file_system.delete_file(resolved_path)
        yield (path,)

    expand_rows(
        write_results.filter(col("error").isNull()),
        delete_part,
        ["path"],
        "removed string",
    ).count()


def _slices_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        start = 0
        for path, group in groupby(batch["path"].to_pylist()):
            length = len(list(group))
            yield path, batch.slice(start, length)
            start += length


def _write_part(root: str, path: str, blocks: pa.Table) -> dict:
    result = {"owner": blocks["owner"][0].as_py(), "path": path}
    writer = _write_csv if path.endswith(".csv") else _write_parquet
    retry_waits = list(_RETRY_WAITS)
    while True:
        try:
            n_written, n_bytes = writer(f"{root}/{path}", blocks)
            return {**result, "n_written": n_written, "n_bytes": n_bytes}
        except (pa.ArrowInvalid, pa.ArrowCapacityError, OSError) as error:
            if not isinstance(error, OSError) or error.errno in _NON_RETRYABLE_ERRNOS:
                return {**result, "error": f"{type(error).__name__}: {error}"}
            if not retry_waits:
                raise
            time.sleep(retry_waits.pop(0))


def _write_parquet(path: str, blocks: pa.Table) -> tuple[int, int]:
    table = _build_typed_table(blocks)
    write_file(path, lambda sink: pq.write_table(table, sink, compression="snappy"))
    with open_content(None, path) as stream:
        return pq.read_metadata(stream).num_rows, stream.size()


def _write_csv(path: str, blocks: pa.Table) -> tuple[int, int]:
    """Write CSV with strings quoted and nulls empty. Single-column nulls are quoted, as readers skip blank lines."""
    rows = pc.list_flatten(blocks["rows"])
    names = blocks["column_names"][0].as_py()
    columns = [pc.list_element(rows, index) for index in range(len(names))]
    table = pa.table(columns if len(columns) > 1 else [columns[0].fill_null("")], names)
    write_file(path, lambda sink: arrow_csv.write_csv(table, sink))
    with open_content(None, path) as stream:
        n_bytes = stream.size()
        text = io.TextIOWrapper(stream, "utf-8", newline="\n")
        return (
            sum(map(len, iter_record_batches(text, ",", BLOCK_CHARACTERS))) - 1,
            n_bytes,
        )


def _build_typed_table(blocks: pa.Table) -> pa.Table:
    rows = pc.list_flatten(blocks["rows"])
    columns = {}
    for index, (name, data_type) in enumerate(
        zip(blocks["column_names"][0].as_py(), blocks["data_types"][0].as_py())
    ):
        values = pc.list_element(rows, index)
        if data_type in _ARROW_TYPES:
            values = pc.ascii_ltrim(values, "+").cast(_ARROW_TYPES[data_type])
        # A header such as a, a, a.1 still has duplicates after numbering, and Parquet needs unique column names.
        while name in columns:
            name += "_"
        columns[name] = values
    return pa.table(columns)
