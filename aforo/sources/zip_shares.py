"""Distributed reading of large landed ZIP archives, with each task processing one split of the entries.

An archive is accepted only if all its entries are valid. All splits are therefore validated first, and the entries of
valid archives are then read into blocks using the encodings detected during validation.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, struct, when

from aforo.operators.expand import expand_rows
from aforo.operators.joins import lookup_join
from aforo.operators.partitions import repartition_round_robin, spread
from aforo.sources.archives import (
    CorruptArchiveError,
    Entry,
    checked_entry,
    open_archive,
    read_whole_archive_entries,
)
from aforo.sources.content import ContentMetadata, open_content
from aforo.sources.csv_text import (
    BLOCK_SCHEMA,
    RANGE_BYTES,
    Block,
    SplitOptions,
    iter_entry_blocks,
)
from aforo.storage import materialize

_VALIDATED_ENTRY_SCHEMA = (
    "entry_no int, entry_name string, is_damaged boolean, is_csv boolean, "
    "facts struct<n_bytes: bigint, sha256: string, encoding: string, mark: binary>"
)


def read_entries(
    archives: DataFrame, keep_cols: list[str], share_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per entry of each readable archive, with the size and checksum of its uncompressed content."""
    if "payload" in archives.columns:
        return read_whole_archive_entries(archives, keep_cols)
    is_large = col("length") > share_bytes
    validation_df = _validate_entries(archives.filter(is_large), keep_cols, share_bytes)
    valid_df = lookup_join(
        validation_df,
        validation_df.filter("is_damaged").select(keep_cols[0]).distinct(),
        keep_cols[:1],
        "left_anti",
    )
    large_df = valid_df.select(
        *keep_cols, "entry_no", "entry_name", "facts.n_bytes", "facts.sha256", "is_csv"
    )
    return read_whole_archive_entries(archives.filter(~is_large), keep_cols).union(
        large_df
    )


def read_blocks_distributed(
    archives: DataFrame, keep_cols: list[str], cutting: SplitOptions
) -> DataFrame:
    """Return the blocks of each landed archive's CSV entries, or a single row with its ``problem`` if it is rejected."""
    file_id_col = keep_cols[0]
    split_keys = [*keep_cols, "path", "share_no"]
    validation_df = _validate_entries(archives, keep_cols, cutting.range_bytes)
    archive_status_df = validation_df.groupBy(file_id_col).agg(
        F.min(when(col("is_damaged"), struct("entry_no", "entry_name"))).alias(
            "damage"
        ),
        F.min(when(col("is_csv"), col("entry_no"))).alias("first_csv"),
    )
    problem = when(col("damage").isNotNull(), "bad_zip").when(
        col("first_csv").isNull(), "no_csv"
    )
    rejected_df = (
        archives.select(keep_cols)
        .join(archive_status_df, file_id_col, "left")
        .filter(problem.isNotNull())
    )
    errors_df = expand_rows(
        rejected_df, _error_row, [problem, "damage.entry_name"], BLOCK_SCHEMA, keep_cols
    )

    is_selected = (
        col("entry_no") == col("first_csv")
        if cutting.first_entry_only
        else col("is_csv")
    )
    selected_df = lookup_join(
        validation_df, archive_status_df, [file_id_col], "inner"
    ).filter(problem.isNull() & is_selected)
    splits_df = selected_df.groupBy(split_keys).agg(
        collect_list(struct("entry_no", "facts")).alias("entries")
    )

    def read_split_blocks(df: DataFrame) -> DataFrame:
        read_fn = partial(_read_entry_blocks, cutting)
        input_cols = ["path", "entries"]
        return expand_rows(
            repartition_round_robin(df, file_id_col, "share_no"),
            read_fn,
            input_cols,
            BLOCK_SCHEMA,
            keep_cols,
            Block.n_characters,
        )

    # A single task must decompress each entry, but field parsing can be distributed across tasks.
    is_large = array_max("entries.facts.n_bytes") > cutting.range_bytes
    large_df = spread(
        read_split_blocks(splits_df.filter(is_large)),
        file_id_col,
        "entry_no",
        "block_no",
    )
    return errors_df.union(read_split_blocks(splits_df.filter(~is_large))).union(
        large_df
    )


def _validate_entries(
    archives: DataFrame, keep_cols: list[str], share_bytes: int
) -> DataFrame:
    plan_fn = partial(_plan_splits, share_bytes)
    passthrough_cols = [*keep_cols, "path"]
    splits_df = expand_rows(
        spread(archives, keep_cols[0]),
        plan_fn,
        ["path"],
        "share_no int, first int, stop int",
        passthrough_cols,
    )
    repartitioned_df = repartition_round_robin(splits_df, keep_cols[0], "share_no")
    validation_df = expand_rows(
        repartitioned_df,
        _validate_split,
        ["path", "first", "stop"],
        _VALIDATED_ENTRY_SCHEMA,
        [*passthrough_cols, "share_no"],
    )
    return materialize(validation_df, "zip-entries")


def _plan_splits(share_bytes: int, path: str) -> Iterator[tuple]:
    """Yield entry ranges of about ``share_bytes`` uncompressed. A corrupt ZIP directory is reported later, by validation."""
    try:
        with open_content(None, path) as stream:
            sizes = [member.file_size for member in open_archive(stream).infolist()]
    except CorruptArchiveError:
        sizes = [0]
    split_no, first, n_bytes = 0, 1, 0
    for entry_no, size in enumerate(sizes, 1):
        n_bytes += size
        if n_bytes >= share_bytes or entry_no == len(sizes):
            yield split_no, first, entry_no + 1
            split_no = split_no + 1
            first = entry_no + 1
            n_bytes = 0


def _validate_split(path: str, first: int, stop: int) -> Iterator[tuple]:
    with open_content(None, path) as stream:
        try:
            archive = open_archive(stream)
            for entry in map(partial(checked_entry, archive), range(first, stop)):
                yield entry.number, entry.name, False, entry.is_csv, tuple(entry.facts)
        except CorruptArchiveError as error:
            yield first, error.args[0], True, False, None


def _error_row(problem: str, damaged_entry: str | None) -> Iterator[Block]:
    yield Block(problem=problem, damaged_entry=damaged_entry)


def _read_entry_blocks(
    cutting: SplitOptions, path: str, entries: list[dict]
) -> Iterator[Block]:
    with open_content(None, path) as stream:
        archive = open_archive(stream)
        for entry in entries:
            member = archive.infolist()[entry["entry_no"] - 1]
            metadata, reopen = ContentMetadata(**entry["facts"]), partial(
                archive.open, member
            )
            yield from iter_entry_blocks(
                Entry(entry["entry_no"], member.filename, metadata, reopen), cutting
            )
