"""Read plain or zipped CSV files of unknown encoding and delimiter as evenly sized blocks of records.

Spark's CSV reader supports one dialect per job and cannot read ZIP archives, which for an open-data portal
means one job per file. Here a single job streams all files and only unzips, decodes and splits the text
at record boundaries. The blocks are then shuffled, so that field splitting, casting and writing use the
whole cluster even if one file holds most of the data. Large files in a landing folder are also read in
parallel, by byte range or, for archives, by subsets of their entries.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    desc,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
)

from aforo.functions.csv_fields import split_fields
from aforo.operators.columns import prevent_inlining
from aforo.operators.expand import expand_rows
from aforo.operators.partitions import spread
from aforo.sources.archives import CorruptArchiveError, open_csv_sources
from aforo.sources.content import (
    expand_files,
    inspect_content,
    open_content,
    payload_and_path,
)
from aforo.sources.csv_ranges import find_ranges, read_range_blocks
from aforo.sources.csv_text import BLOCK_SCHEMA, Block, SplitOptions, iter_entry_blocks
from aforo.sources.zip_shares import read_blocks_distributed


def read_csv_blocks(
    files: DataFrame,
    keep: list[str],
    is_zip: Column,
    cutting: SplitOptions = SplitOptions(),
) -> DataFrame:
    """Split files that have content into rows of the ``keep`` columns (file id first) and the :class:`Block` fields.

    ``header`` is returned as an array of fields, or null if the source has none. An archive that yields no
    source produces one row with ``problem`` set to 'bad_zip' or 'no_csv'. Files with a null ``is_zip`` are not split.
    """
    is_large = coalesce(col("length") > cutting.range_bytes, lit(False))
    if (
        cutting.headers_only
        or "payload" in files.columns
        or files.filter(is_large).isEmpty()
    ):
        blocks = _read_whole_file_blocks(files, keep, is_zip, cutting)
    else:
        small_file_blocks = _read_whole_file_blocks(
            files.filter(~is_large), keep, is_zip, cutting
        )
        blocks = small_file_blocks.union(
            _read_large_file_blocks(files.filter(is_large), keep, is_zip, cutting)
        )
    return blocks.withColumn("header", split_fields(col("header"), col("delimiter")))


def read_latest_with_header(
    archives: DataFrame,
    keep: list[str],
    group_keys: list[str],
    header_names: Collection[str],
    cutting: SplitOptions,
) -> DataFrame:
    """Like :func:`read_csv_blocks`, but treat archives with the same ``group_keys`` as versions of one archive.

    One task reads each group in descending id order until it finds a CSV with any of ``header_names``. The remaining
    versions are never opened. Versions tried before the match produce only their first block, without records.
    """
    last_matched_key = None

    def read_version(payload: bytes | None, path: str | None, *key) -> Iterator[Block]:
        nonlocal last_matched_key
        if key == last_matched_key:
            return
        blocks = _split_file(
            cutting._replace(first_entry_only=True), payload, path, is_zip=True
        )
        first_block = next(blocks)
        if set(header_names).isdisjoint(first_block.headings()):
            yield first_block._replace(records=())
        else:
            last_matched_key = key
            yield from chain([first_block], blocks)

    sorted_archives = spread(archives, *group_keys).sortWithinPartitions(
        *group_keys, desc(keep[0])
    )
    arguments = [*payload_and_path(archives), *group_keys]
    blocks = expand_rows(
        sorted_archives, read_version, arguments, BLOCK_SCHEMA, keep, Block.n_characters
    )
    return spread(blocks, keep[0], "block_no").withColumn(
        "header", split_fields(col("header"), col("delimiter"))
    )


def explode_records(
    blocks: DataFrame, *keep: Column | str, outer: bool = False
) -> DataFrame:
    """Explode blocks into one row per data record, with ``record_no``, ``fields`` and the header's ``n_columns``.

    With ``outer``, a block without records produces one row with null ``record_no`` and ``fields``.
    """
    n_columns = array_size("header").alias("n_columns")
    explode = posexplode_outer if outer else posexplode
    return (
        blocks.select(*keep, n_columns, "delimiter", "records_before", "records")
        .select("*", explode("records").alias("_index", "_record"))
        .withColumn("record_no", col("records_before") + col("_index") + 1)
        .withColumn(
            "fields", prevent_inlining(split_fields(col("_record"), col("delimiter")))
        )
        .drop("delimiter", "records_before", "records", "_index", "_record")
    )


def is_overlong() -> Column:
    """Return whether a row from :func:`explode_records` has more fields than its header."""
    return array_size("fields") > col("n_columns")


def extract_named_fields(
    blocks: DataFrame,
    keep: list[str],
    header_map: dict[str, Column],
    outer: bool = False,
) -> DataFrame:
    """Run :func:`explode_records` and add a string column per ``header_map`` entry, null if missing or empty."""
    positions = [
        array_position("header", header).cast("int").alias(name)
        for name, header in header_map.items()
    ]
    records = explode_records(blocks, *keep, *positions, outer=outer)
    return records.withColumns(
        {name: nullif(get("fields", col(name) - 1), lit("")) for name in header_map}
    )


def find_first_header(*candidates: str) -> Column:
    """Return the first of ``candidates`` present in a block's header, or null if none is."""
    return get(array_intersect(lit(list(candidates)), "header"), 0)


def _read_whole_file_blocks(
    files: DataFrame, keep: list[str], is_zip: Column, cutting: SplitOptions
) -> DataFrame:
    blocks = expand_files(
        files,
        partial(_split_file, cutting),
        BLOCK_SCHEMA,
        keep,
        [is_zip],
        Block.n_characters,
    )
    return (
        spread(blocks, keep[0], "entry_no", "block_no")
        if cutting.spread and not cutting.headers_only
        else blocks
    )


def _read_large_file_blocks(
    files: DataFrame, keep: list[str], is_zip: Column, cutting: SplitOptions
) -> DataFrame:
    plain_files = files.filter(~is_zip)
    ranges = find_ranges(
        plain_files, keep, cutting.choose_delimiter, cutting.range_bytes
    )
    if cutting.detect_charset:
        # Charset detection needs the whole file, so only UTF-8 files are read by range.
        ranges = ranges.filter(col("encoding") == "utf-8")
    unsplittable = plain_files.join(
        ranges.select(keep[0]).distinct(), keep[0], "left_anti"
    )
    blocks = (
        read_range_blocks(
            ranges, keep, cutting.choose_delimiter, cutting.block_characters
        )
        .union(
            _read_whole_file_blocks(
                unsplittable,
                keep,
                is_zip,
                cutting._replace(spread=True, with_digests=False),
            )
        )
        .union(read_blocks_distributed(files.filter(is_zip), keep, cutting))
    )
    return (
        blocks.union(expand_files(files, _digest_row, BLOCK_SCHEMA, keep))
        if cutting.with_digests
        else blocks
    )


def _split_file(
    cutting: SplitOptions, payload: bytes | None, path: str | None, is_zip: bool | None
) -> Iterator[Block]:
    if path is not None:
        # Buffer small files in memory to avoid fetching them again on every pass.
        with open_content(None, path) as stream:
            if stream.size() <= cutting.range_bytes:
                payload, path = stream.read(), None
    if cutting.with_digests:
        yield from _digest_row(payload, path)
    if is_zip is None:
        return
    try:
        with open_csv_sources(payload, path, is_zip) as entries:
            if not entries:
                yield Block(problem="no_csv")
            for entry in entries[:1] if cutting.first_entry_only else entries:
                yield from iter_entry_blocks(entry, cutting)
    except CorruptArchiveError as error:
        yield Block(problem="bad_zip", damaged_entry=error.args[0])


def _digest_row(payload: bytes | None, path: str | None) -> Iterator[Block]:
    with open_content(payload, path) as stream:
        metadata = inspect_content(stream)
    yield Block(n_bytes=metadata.n_bytes, sha256=metadata.sha256)
