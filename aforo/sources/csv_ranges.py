"""Read a very large landed CSV file in parallel by byte range.

Record boundaries in a range depend on whether it starts inside a quoted field, which in turn depends on the
preceding text. Each range is therefore first scanned under both assumptions. A window over these small summaries
then resolves the actual quote state, so each range can be split from a known record offset and record number.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    last,
    lit,
    sequence,
    when,
)

from aforo.operators.expand import expand_rows
from aforo.operators.partitions import repartition_round_robin
from aforo.sources.archives import Entry
from aforo.sources.content import ContentMetadata, inspect_content, open_content
from aforo.sources.csv_text import (
    BLOCK_SCHEMA,
    Block,
    read_header_block,
    iter_numbered_blocks,
    iter_record_batches,
    compile_record_pattern,
)
from aforo.storage import materialize

_SCAN_RESULT_SCHEMA = (
    "struct<first_byte: bigint, n_records: bigint, ends_quoted: boolean>"
)
_MAX_BOM_BYTES = 3


def find_ranges(
    files: DataFrame,
    keep: list[str],
    choose_delimiter: Callable[[str], str],
    range_bytes: int,
) -> DataFrame:
    """Return the byte ranges in which records start. UTF-16 files have none, as they cannot be split on newline bytes."""
    range_starts = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )
    scan_results = expand_rows(
        repartition_round_robin(range_starts, keep[0], col("start") / range_bytes),
        partial(_scan_range, choose_delimiter, range_bytes),
        ["path", "start"],
        f"is_utf8 boolean, if_plain {_SCAN_RESULT_SCHEMA}, if_quoted {_SCAN_RESULT_SCHEMA}",
        [*keep, "path", "start"],
    )

    # A range preserves its initial quote state, flips it, or resets it to a fixed value. So a range's initial
    # state is the state after the most recent reset, toggled once for each flip since then.
    file_window = Window.partitionBy(keep[0])
    preceding = file_window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    after_plain = col("if_plain.ends_quoted")
    after_quoted = col("if_quoted.ends_quoted")
    reset_state = when(after_plain == after_quoted, after_plain != col("flipped"))
    starts_quoted = coalesce(
        last(reset_state, ignorenulls=True).over(preceding), lit(False)
    ) != col("flipped")
    return (
        materialize(scan_results, "csv-ranges")
        .withColumn(
            "flipped", count_if(after_plain & ~after_quoted).over(preceding) % 2 == 1
        )
        .withColumn(
            "reading", when(starts_quoted, col("if_quoted")).otherwise(col("if_plain"))
        )
        .withColumn(
            "record_no", coalesce(F.sum("reading.n_records").over(preceding), lit(0))
        )
        .withColumn(
            "encoding",
            when(bool_and("is_utf8").over(file_window), "utf-8").otherwise("latin-1"),
        )
        .withColumn("range_no", count("*").over(preceding))
        .select(
            *keep,
            "path",
            "encoding",
            "range_no",
            "reading.first_byte",
            "reading.n_records",
            "record_no",
        )
        .filter(col("n_records") > 0)
    )


def read_range_blocks(
    ranges: DataFrame,
    keep: list[str],
    choose_delimiter: Callable[[str], str],
    block_characters: int,
) -> DataFrame:
    """Read the ranges from :func:`find_ranges` as blocks. Block numbers increase within a file, with small gaps."""
    # A range may end with a partial block, so reserve one extra block number per range.
    block_no_from_offset = floor(col("first_byte") / block_characters) + col("range_no")
    first_block_no = when(col("record_no") > 0, block_no_from_offset).otherwise(0)
    return expand_rows(
        repartition_round_robin(ranges, keep[0], "range_no"),
        partial(_split_range, choose_delimiter, block_characters),
        ["path", "encoding", "first_byte", "n_records", "record_no", first_block_no],
        BLOCK_SCHEMA,
        keep,
        Block.n_characters,
    )


def _read_header(
    path: str, encoding: str, choose_delimiter: Callable[[str], str]
) -> tuple[Block, ContentMetadata]:
    with open_content(None, path) as stream:
        bom_info = inspect_content(io.BytesIO(stream.read(_MAX_BOM_BYTES)))
        metadata = ContentMetadata(
            stream.size(),
            "",
            "utf-16" if bom_info.encoding == "utf-16" else encoding,
            bom_info.mark,
        )
    return (
        read_header_block(
            Entry(0, None, metadata, partial(open_content, None, path)),
            choose_delimiter,
        ),
        metadata,
    )


def _scan_range(
    choose_delimiter: Callable[[str], str], range_bytes: int, path: str, start: int
) -> Iterator[tuple]:
    """Summarize the lines that start in a range. Decoding as Latin-1 keeps character and byte offsets equal."""
    header_block, metadata = _read_header(path, "latin-1", choose_delimiter)
    if header_block.header is None or metadata.encoding == "utf-16":
        return
    with io.BufferedReader(open_content(None, path)) as stream:
        stream.seek(len(metadata.mark) + max(start - 1, 0))
        if start:
            stream.readline()
        offset = stream.tell()
        remaining_bytes = len(metadata.mark) + start + range_bytes - offset
        lines = (
            stream.read(remaining_bytes - 1) + stream.readline()
            if remaining_bytes > 0
            else b""
        )
    if not lines:
        return

    def scan_records(open_quote: str) -> tuple:
        pattern = compile_record_pattern(header_block.delimiter)
        text = open_quote + lines.decode("latin-1")
        # The remainder of a record that started in an earlier range.
        continuation = pattern.match(text)[0] if open_quote else ""
        records = pattern.findall(text, len(continuation))
        first_match = pattern.search(text, len(continuation))
        first_byte = first_match and offset + first_match.start() - len(open_quote)
        return (
            first_byte,
            len(records),
            (records[-1] if records else continuation).endswith("\n"),
        )

    is_utf8 = lines.isascii() or lines.decode(errors="ignore").encode() == lines
    yield is_utf8, scan_records(""), scan_records('"')


def _split_range(
    choose_delimiter: Callable[[str], str],
    block_characters: int,
    path: str,
    encoding: str,
    first_byte: int,
    n_records: int,
    record_no: int,
    block_no: int,
) -> Iterator[Block]:
    header_block, _ = _read_header(path, encoding, choose_delimiter)
    with open_content(None, path) as stream:
        stream.seek(first_byte)
        batches = iter_record_batches(
            io.TextIOWrapper(stream, encoding, newline="\n"),
            header_block.delimiter,
            block_characters,
        )
        yield from iter_numbered_blocks(
            header_block._replace(block_no=block_no),
            _take_records(batches, n_records),
            record_no,
        )


def _take_records(batches: Iterator[list[str]], n_records: int) -> Iterator[list[str]]:
    while n_records > 0:
        batch = next(batches)[:n_records]
        n_records -= len(batch)
        yield batch
