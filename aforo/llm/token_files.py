"""Store a tokenized corpus as compressed binary files that support parallel reads and writes.

=====================  =====================================================================================
``blocks/*.rans``      independent blocks of whole documents in the :mod:`aforo.llm.rans` format; file
                       names and blocks are sorted by ascending ``doc_id``
``index/``             Parquet, one row per block: file name, byte range, id range and global token offset
``frequencies.json``   the frequency table shared by all blocks; written last to act as the commit marker
=====================  =====================================================================================

Each task attempt writes to a unique file name, and readers only use files listed in the index. A failed or
speculative task can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aforo.errors import JobError, MissingInputError
from aforo.llm.counting import aggregate_count_table
from aforo.llm.frames import select_id_and_text, materialize
from aforo.llm.ranges import with_prefix_sum
from aforo.llm.rans import Block, FrequencyTable, encode_block
from aforo.llm.tasks import (
    lengths_to_offsets,
    share,
    slice_by_weight,
    split_batches,
    to_binary,
)
from aforo.llm.tokens import TextEncoder
from aforo.operators.partitions import task_count, ensure_parallelism
from aforo.storage import Location, scratch_scope, resolve_task_file_system, unique_name

BLOCK_TOKENS = 1 << 21

_FREQUENCIES_FILE = "frequencies.json"
_BLOCKS_SCHEMA = "part_no int, file string, first_byte bigint, n_bytes bigint, n_tokens bigint, least_id bigint, greatest_id bigint"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to ``output_dir`` in ``doc_id`` order.

    Texts are tokenized once, and the frequency table is built from the counts of all tokens. A block holds as many
    whole documents as fit in ``block_tokens``, or a single oversized document.

    A null or empty text produces only ``end_id``. Every row is written: rows with duplicate ids are adjacent and
    ordered by content hash, and rows with null ids come last. Other columns are ignored. Empty input produces an
    empty corpus. If ``output_dir`` is not empty, it is left unchanged and :class:`JobError` is raised.
    """
    spark = documents.sparkSession
    target = Location(spark, output_dir)
    if target.names():
        raise JobError(
            f"{target} is not empty; token files are only written to a new folder"
        )
    encoder = TextEncoder(tokenizer_path, end_id)
    vocab_size = encoder.id_count()
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_slice in slice_by_weight(batch["n_tokens"].to_numpy(), BLOCK_TOKENS):
            counts += np.bincount(
                _decompress_tokens(batch["staged"][row_slice], id_dtype),
                minlength=vocab_size,
            )

    with scratch_scope():
        staged_df = materialize(
            _tokenize_and_compress(
                select_id_and_text(documents), encoder.shared(spark), id_dtype
            ),
            "token-ids",
        )
        table = FrequencyTable.from_counts(
            aggregate_count_table(staged_df, vocab_size, update_counts)
        )
        (target / "blocks").make_folder()
        blocks = materialize(
            _write_blocks(
                staged_df, str(target / "blocks"), table, id_dtype, block_tokens
            ),
            "token-blocks",
        )
        index = with_prefix_sum(
            blocks, "first_token", col("n_tokens"), "part_no", "first_byte"
        )
        index.write.parquet(str(target / "index"))
    (target / _FREQUENCIES_FILE).create_text(json.dumps(table.frequencies.tolist()))


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: range | None = None
) -> DataFrame:
    """Decode a corpus into one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. Given a contiguous range of ``doc_ids``, only the
    matching blocks are read, and decoding starts from the nearest checkpoint. A corrupt block fails the job.
    """
    source = Location(spark, input_dir)
    if not (source / _FREQUENCIES_FILE).exists():
        raise MissingInputError(f"there is no finished set of token files at {source}")
    get_table = share(
        spark,
        FrequencyTable(
            np.array(json.loads((source / _FREQUENCIES_FILE).read_text()), np.uint64)
        ),
    )
    blocks_dir = str(source / "blocks")
    index = spark.read.parquet(str(source / "index"))
    if doc_ids is not None:
        index = index.where(
            (col("greatest_id") >= doc_ids.start) & (col("least_id") < doc_ids.stop)
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_task_file_system(blocks_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                block = Block(
                    get_table(), file.read_at(entry["n_bytes"], entry["first_byte"])
                )
            yield _decode_documents(block, entry["first_token"], doc_ids)

    sorted_index = index.repartitionByRange(
        task_count(spark), "first_token"
    ).sortWithinPartitions("first_token")
    return sorted_index.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_and_compress(
    texts: DataFrame, get_encoder: Callable[[], TextEncoder], id_dtype: np.dtype
) -> DataFrame:
    """Each document's ids, compressed for the wait and the shuffle until the frequency table is known."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            compressed = [
                compressor.compress(part)
                for part in np.split(ids.astype(id_dtype), offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "staged": compressed,
                }
            )

    return ensure_parallelism(texts, "doc_id").mapInArrow(
        tokenize_partition, "doc_id bigint, n_tokens bigint, staged binary"
    )


def _decompress_tokens(
    compressed: pa.Array | pa.ChunkedArray, id_dtype: np.dtype
) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())),
        id_dtype,
    )


def _write_blocks(
    staged_df: DataFrame,
    blocks_dir: str,
    table: FrequencyTable,
    id_dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Write one file per ``doc_id`` range partition and return one metadata row per block."""
    spark = staged_df.sparkSession
    get_table = share(spark, table)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _group_into_blocks(batches, block_tokens)
        first_block = next(blocks, None)
        if first_block is None:
            return
        partition_id = first_block["part_no"][0].as_py()
        file_name = f"part-{partition_id:07d}-{unique_name()}.rans"
        entries = []
        file_system, path = resolve_task_file_system(blocks_dir)
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for rows in chain([first_block], blocks):
                doc_ids, tokens = rows[
                    "doc_id"
                ].drop_null().to_numpy(), _decompress_tokens(rows["staged"], id_dtype)
                block = encode_block(
                    get_table(), doc_ids, rows["n_tokens"].to_numpy(), tokens
                )
                id_range = doc_ids[[0, -1]].tolist() if len(doc_ids) else [None, None]
                entries.append(
                    (
                        partition_id,
                        file_name,
                        file.tell(),
                        len(block),
                        len(tokens),
                        *id_range,
                    )
                )
                file.write(block)
        yield pa.record_batch(list(zip(*entries)), entry_schema)

    entry_schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("staged")]
    sorted_df = staged_df.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("part_no", spark_partition_id()).mapInArrow(
        write_partition, _BLOCKS_SCHEMA
    )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        *full_slices, remainder = slice_by_weight(
            rows["n_tokens"].to_numpy(), block_tokens
        )
        yield from (rows[row_slice] for row_slice in full_slices)
        buffered = rows[remainder].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _decode_documents(
    block: Block, token_offset: int, id_range: range | None
) -> pa.RecordBatch:
    n_docs = len(block.lengths)
    start, stop = (
        (0, n_docs)
        if id_range is None
        else np.searchsorted(block.doc_ids, [id_range.start, id_range.stop])
    )
    offsets = lengths_to_offsets(block.lengths)[start : stop + 1]
    doc_ids = pa.concat_arrays(
        [pa.array(block.doc_ids), pa.nulls(n_docs - len(block.doc_ids), pa.int64())]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:stop],
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary(
                block.tokens(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
            ),
        }
    )
