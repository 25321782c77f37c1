"""Legacy character set detection for published CSV files that are not Unicode."""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aforo.functions.urls import RESOURCE_FORMATS, url_format
from aforo.portals.downloads import get_latest_downloads, filter_successful
from aforo.sources.archives import CorruptArchiveError, open_csv_sources
from aforo.sources.content import expand_files
from aforo.sources.legacy_text import SAMPLE_BYTES, guess_charset


def guess_charsets(files: DataFrame, opening_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Return the most likely ``charset`` of each non-Unicode source, using :func:`guess_charset`."""
    guesses = expand_files(
        filter_successful(get_latest_downloads(files), *RESOURCE_FORMATS),
        partial(_iter_charset_guesses, opening_bytes),
        "entry_no int, n_bytes bigint, n_non_ascii_bytes bigint, charset string, confidence double",
        keep=["file_id", "url"],
        arguments=[url_format(col("url")) == "ZIP"],
    )
    return guesses.select("file_id", "entry_no", "url", *guesses.columns[3:])


def _iter_charset_guesses(
    opening_bytes: int, payload: bytes | None, path: str | None, is_zip: bool
) -> Iterator[tuple]:
    with suppress(CorruptArchiveError), open_csv_sources(
        payload, path, is_zip
    ) as entries:
        for entry in entries:
            if entry.facts.encoding == "latin-1":
                with entry.open() as content:
                    yield entry.number, entry.facts.n_bytes, *guess_charset(
                        content, entry.facts.mark, opening_bytes
                    )
