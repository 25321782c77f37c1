"""Read ZIP archives, which Spark does not support natively."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from aforo.sources.content import (
    ContentMetadata,
    expand_files,
    inspect_content,
    open_content,
)

# Exceptions the standard library raises for corrupt or encrypted archives and unsupported compression.
# Storage errors propagate and fail the task, so that Spark retries it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"
# An archive without entries. Locating its central directory seeks before the start, which fails on a landed file.
_EMPTY_ARCHIVE = b"PK\x05\x06" + bytes(18)


class CorruptArchiveError(Exception):
    """An archive cannot be read. The argument is the corrupt entry's name, or None for the central directory."""


class Entry(NamedTuple):
    """A file inside an archive, numbered from 1, or a standalone file, numbered 0."""

    number: int
    name: str | None
    facts: ContentMetadata
    open: Callable[[], BinaryIO]

    @property
    def is_csv(self) -> bool:
        return self.name is None or self.name.lower().endswith(".csv")


def open_archive(stream: BinaryIO) -> zipfile.ZipFile:
    """Open an archive. Raises :class:`CorruptArchiveError` if its central directory is unreadable."""
    is_empty = stream.read(len(_EMPTY_ARCHIVE) + 1) == _EMPTY_ARCHIVE
    with _wrap_corruption_errors(None):
        return zipfile.ZipFile(io.BytesIO(_EMPTY_ARCHIVE) if is_empty else stream)


def checked_entry(archive: zipfile.ZipFile, number: int) -> Entry:
    """Return an entry after verifying that it decompresses with the correct checksum."""
    member = archive.infolist()[number - 1]
    with _wrap_corruption_errors(member.filename), archive.open(member) as content:
        return Entry(
            number,
            member.filename,
            inspect_content(content),
            partial(archive.open, member),
        )


def read_validated_entries(stream: BinaryIO) -> list[Entry]:
    """Return an archive's entries in stored order. Raises :class:`CorruptArchiveError` if any is unreadable."""
    archive = open_archive(stream)
    return [
        checked_entry(archive, number)
        for number in range(1, len(archive.infolist()) + 1)
    ]


@contextmanager
def open_csv_sources(
    payload: bytes | None, path: str | None, is_zip: bool
) -> Iterator[list[Entry]]:
    """Yield the CSV entries of a valid archive, or a single entry for a standalone file."""
    reopen = partial(open_content, payload, path)
    with reopen() as stream:
        entries = (
            read_validated_entries(stream)
            if is_zip
            else [Entry(0, None, inspect_content(stream), reopen)]
        )
        yield [entry for entry in entries if entry.is_csv]


def read_whole_archive_entries(
    archives: DataFrame, keep_columns: list[str]
) -> DataFrame:
    """List each readable archive's entries with their content size and checksum. One task reads a whole archive."""
    schema = (
        "entry_no int, entry_name string, n_bytes bigint, sha256 string, is_csv boolean"
    )
    return expand_files(archives, _iter_entry_rows, schema, keep_columns)


def _iter_entry_rows(payload: bytes | None, path: str | None) -> Iterator[tuple]:
    with suppress(CorruptArchiveError), open_content(payload, path) as stream:
        for entry in read_validated_entries(stream):
            yield entry.number, entry.name, entry.facts.n_bytes, entry.facts.sha256, entry.is_csv


@contextmanager
def _wrap_corruption_errors(entry_name: str | None) -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(entry_name) from error
    except OSError as error:
        if str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        raise CorruptArchiveError(entry_name) from error
