"""Read raw file content from a ``payload`` column or from the file at ``path``.

Files are streamed rather than loaded whole, so they can exceed available memory or Spark's 2 GB limit per value.
"""

import codecs
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple, TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha2

from aforo.operators.expand import expand_rows
from aforo.operators.partitions import ROW_GROUP_BYTES, ensure_parallelism
from aforo.storage import resolve_task_file_system

FIRST_ERROR_STATUS = 400

# Maps each byte-order mark (BOM) to its codec.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_READ_BYTES = 1 << 20


class ContentMetadata(NamedTuple):
    """Size, checksum, encoding and BOM of a byte stream. ``encoding`` is 'utf-8', 'utf-16' or 'latin-1'."""

    n_bytes: int
    sha256: str
    encoding: str
    mark: bytes


def http_failed() -> Column:
    """Return whether a fetch has an HTTP error status. Status 0 means no status and is not an error."""
    return col("http_status") >= FIRST_ERROR_STATUS


def has_content(files: DataFrame) -> Column:
    """Return whether a fetch has a payload or a file, even an empty one."""
    return col("payload" if "payload" in files.columns else "path").isNotNull()


def content_bytes(files: DataFrame) -> Column:
    """Return the content size in bytes, or null if there is no content."""
    return (
        octet_length("payload").cast("bigint")
        if "payload" in files.columns
        else col("length")
    )


def repartition_for_parsing(documents: DataFrame, id_column: str) -> DataFrame:
    """Distribute documents across all cores. They compress so well that one row group can take minutes to parse."""
    return ensure_parallelism(documents, id_column, split_bytes=ROW_GROUP_BYTES)


def expand_files(
    files: DataFrame,
    row_generator: Callable[..., Iterable[tuple]],
    schema: str,
    keep: Sequence[str],
    arguments: Sequence[Column] = (),
    size_fn: Callable[[tuple], int] | None = None,
) -> DataFrame:
    """Run :func:`expand_rows` with ``row_generator(payload, path, *arguments)``. ``keep[0]`` must be the file id."""
    inputs = [*payload_and_path(files), *arguments]
    return expand_rows(
        repartition_for_parsing(files, keep[0]),
        row_generator,
        inputs,
        schema,
        keep,
        size_fn,
    )


def payload_and_path(files: DataFrame) -> list[Column]:
    """Return the payload and path columns for :func:`open_content`. One of them is always null."""
    if "payload" in files.columns:
        return [col("payload").cast("binary"), lit(None).cast("string")]
    return [lit(None).cast("binary"), col("path")]


def open_content(payload: bytes | None, path: str | None) -> BinaryIO:
    """Open a payload or file as a seekable binary stream, for use inside a task."""
    if path is None:
        return io.BytesIO(payload)
    file_system, fs_path = resolve_task_file_system(path)
    return file_system.open_input_file(fs_path)


def inspect_content(stream: BinaryIO) -> ContentMetadata:
    """Compute metadata from the entire stream, since the only non-ASCII character may be on the last line."""
    digest = hashlib.sha256()
    utf8_decoder = codecs.getincrementaldecoder("utf-8")()
    chunk, n_bytes = stream.read(_READ_BYTES), 0
    bom = next((bom for bom in _BOM_ENCODINGS if chunk.startswith(bom)), b"")
    encoding = "utf-16" if len(bom) == 2 else "utf-8"
    while True:
        digest.update(chunk)
        n_bytes += len(chunk)
        if encoding == "utf-8":
            try:
                utf8_decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                encoding = "latin-1"
        if not chunk:
            return ContentMetadata(n_bytes, digest.hexdigest(), encoding, bom)
        chunk = stream.read(_READ_BYTES)


def as_text(stream: BinaryIO, metadata: ContentMetadata) -> TextIO:
    """Decode a stream positioned at its start, skipping the BOM and preserving line endings."""
    stream.read(len(metadata.mark))
    codec = (
        _BOM_ENCODINGS[metadata.mark]
        if metadata.encoding == "utf-16"
        else metadata.encoding
    )
    return io.TextIOWrapper(stream, codec, errors="replace", newline="\n")


def fingerprints(files: DataFrame, keep: list[str]) -> DataFrame:
    """Compute ``n_bytes`` and ``sha256`` for every file that has content."""
    files = files.filter(has_content(files))
    if "payload" in files.columns:
        return files.select(
            *keep,
            content_bytes(files).alias("n_bytes"),
            sha2("payload", 256).alias("sha256")
        )
    return expand_files(files, _fingerprint, "n_bytes bigint, sha256 string", keep)


def _fingerprint(payload: bytes | None, path: str | None) -> Iterator[tuple]:
    with open_content(payload, path) as stream:
        metadata = inspect_content(stream)
    yield metadata.n_bytes, metadata.sha256
