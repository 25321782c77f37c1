"""URL parsing, format detection and file name derivation.

Published links contain spaces and accents that ``parse_url`` rejects, so these functions use string operations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

from aforo.functions.text import sanitize_file_name

RESOURCE_FORMATS = ("CSV", "ZIP")
# Fallback for URLs whose path has no file name.
DEFAULT_FILE_NAME = "recurso"

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
# A URL in free text ends at whitespace, a quote or an angle bracket.
_URL_PATTERN = r"""(?i)https?://[^\p{IsWhite_Space}"'<>]+"""


def extract_urls(text: Column) -> Column:
    """Extract all HTTP(S) URLs from free text, in order, stripping trailing commas and semicolons."""
    matches = regexp_extract_all(text, lit(_URL_PATTERN), 0)
    return transform(matches, lambda url: rtrim(url, lit(",;")))


def url_format(url: Column) -> Column:
    """Return 'CSV', 'ZIP' or 'UNKNOWN' based on an extension at the end or before a '?'. CSV takes precedence."""
    return (
        when(url.rlike(r"(?i)\.csv(?:\?|\z)"), "CSV")
        .when(url.rlike(r"(?i)\.zip(?:\?|\z)"), "ZIP")
        .otherwise("UNKNOWN")
    )


def url_authority(url: Column) -> Column:
    """Extract the host and optional port verbatim; return null if there is none, as in ``mailto:`` links."""
    return nullif(regexp_extract(url, rf"\A(?:{_SCHEME})?//([^/?#]*)", 1), lit(""))


def strip_fragment(url: Column) -> Column:
    """Remove any '#' fragment, leaving the URL of the target page."""
    return substring_index(url, "#", 1)


def url_path(url: Column) -> Column:
    """Extract the path component, excluding any query string or fragment."""
    return regexp_extract(url, rf"\A{_ORIGIN}([^?#]*)", 1)


def join_url(base: Column, link: Column) -> Column:
    """Resolve a link against its base URL (RFC 3986, sections 5.2.2 and 5.2.3).

    Apply :func:`remove_dot_segments` to the result. Nothing is escaped or case-folded.
    """
    origin = regexp_extract(base, rf"\A{_ORIGIN}", 0)
    directory = regexp_extract(url_path(base), r"(?s)\A.*/", 0)
    prefix = (
        when(link == "", base)
        .when(link.startswith("//"), regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(link.startswith("/"), origin)
        .when(link.startswith("#"), strip_fragment(base))
        .when(link.startswith("?"), substring_index(strip_fragment(base), "?", 1))
        .when(link.rlike(rf"\A{_SCHEME}"), "")
        .when((directory == "") & origin.contains("//"), concat(origin, lit("/")))
        .otherwise(concat(origin, directory))
    )
    return concat(prefix, link)


def remove_dot_segments(url: Column) -> Column:
    """Resolve '.' and '..' in a URL's absolute path (RFC 3986, section 5.2.4)."""

    def extract_group(index: int) -> Column:
        return regexp_extract(url, rf"(?s)\A({_ORIGIN})/([^?#]*)(.*)", index)

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(path, r"/[^/]*+\z", ""))
            .when(segment == ".", path)
            .otherwise(concat(path, lit("/"), segment))
        )

    segments = split(regexp_replace(extract_group(2), r"(?<![^/])\.\.?\z", "$0/"), "/")
    resolved = concat(
        extract_group(1), aggregate(segments, lit(""), apply_segment), extract_group(3)
    )
    has_dots = url.contains("/.") & url.rlike(rf"\A{_ORIGIN}/")
    return when(has_dots, resolved).otherwise(url)


def local_name(url: Column) -> Column:
    """Return a resource's sanitized landing file name, adding the extension to CSV files that lack it."""
    segment = substring_index(rtrim(url_path(url), lit("/")), "/", -1)
    name = sanitize_file_name(
        coalesce(nullif(segment, lit("")), lit(DEFAULT_FILE_NAME))
    )
    with_extension = regexp_replace(name, r"(?i)(?<!\.csv)\z", ".csv")
    return when(url_format(url) == "CSV", with_extension).otherwise(name)


def csv_table_stem(csv_name: Column) -> Column:
    """Return the Parquet table name for a landed CSV file, without the '.parquet' suffix."""
    return sanitize_file_name(replace(replace(csv_name, lit(".csv")), lit(".CSV")))


def zip_entry_table_stem(entry_name: Column) -> Column:
    """Return the Parquet table name for a CSV entry in a ZIP archive, without the '.parquet' suffix."""
    return sanitize_file_name(
        regexp_replace(substring_index(entry_name, "/", -1), r"(?i)\.csv\z", "")
    )
