"""Helpers for ``timestamp_ntz`` columns. All are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    regexp_replace,
    trim,
    unix_micros,
    weekday,
    when,
    window,
)

from aforo.functions.text import is_full_match

# Timestamp formats used by publishers. Ambiguous dates are parsed day-first.
TIME_FORMATS = ("Y-M-D h:m:s", "D/M/Y h:m:s", "Y/M/D h:m:s", "Y-M-DTh:m:s", "D/M/Y")

_CASTABLE_FORMATS = ("Y-M-D h:m:s", "Y-M-DTh:m:s")
_FIELD_PATTERNS = {"Y": r"(?!0000)\d\d\d\d", **dict.fromkeys("MDhms", r"\d\d?+")}
_FIELD_WIDTHS = {"Y": 4, **dict.fromkeys("MDhms", 2)}


def parse_time(text: Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse each value with the first fully matching format; return null if none matches or the timestamp is invalid.

    In a format, Y matches four digits and M, D, h, m and s match one or two. Matching by regex first
    and casting once avoids the exception that ``try_to_timestamp`` raises for every format that fails.
    """
    text = trim(text)
    castable = [
        when(
            is_full_match(text, _format_to_regex(fmt)),
            _normalize_time_string(text, fmt),
        )
        for fmt in formats
    ]
    return coalesce(*castable).try_cast("timestamp_ntz")


def _format_to_regex(fmt: str, capture: bool = False) -> str:
    def char_to_regex(char: str) -> str:
        if char not in _FIELD_PATTERNS:
            return re.escape(char)
        return (
            f"(?<{char}>{_FIELD_PATTERNS[char]})" if capture else _FIELD_PATTERNS[char]
        )

    return "".join(map(char_to_regex, fmt))


def _normalize_time_string(text: Column, fmt: str) -> Column:
    """Normalize a string in format ``fmt`` to Y-M-D h:m:s. Most values are zero-padded and skip the second regex."""
    if fmt in _CASTABLE_FORMATS:
        return text
    group_refs = [f"${{{field}}}" if field in fmt else "0" for field in "YMDhms"]
    normalized = regexp_replace(
        text,
        _format_to_regex(fmt, capture=True),
        "{}-{}-{} {}:{}:{}".format(*group_refs),
    )
    if not fmt.endswith(" h:m:s"):
        return normalized
    layout = "".join(char * _FIELD_WIDTHS.get(char, 1) for char in fmt)
    date_part = concat_ws(
        "-",
        *(
            text.substr(layout.index(field) + 1, _FIELD_WIDTHS[field])
            for field in "YMD"
        ),
    )
    time_part = text.substr(layout.index(" hh") + 1, len(" hh:mm:ss"))
    return when(length(text) == len(layout), concat(date_part, time_part)).otherwise(
        normalized
    )


def time_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic."""
    return expr(f"INTERVAL {int(count)} MINUTES")


def floor_time(ts: Column | str, step_minutes: int) -> Column:
    """Floor a timestamp to a multiple of ``step_minutes``, preserving nulls. Use only once per projection or grouping.

    ``date_trunc`` depends on the session time zone. ``window`` is pure arithmetic, but drops rows
    with a null timestamp, so its input is coalesced first.
    """
    return when(
        isnotnull(ts),
        window(coalesce(ts, _epoch()), f"{step_minutes} minutes")["start"],
    )


def time_bucket_id(ts: Column, bucket_minutes: int) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the Unix epoch."""
    return floor((ts - _epoch()).cast("bigint") / (60 * bucket_minutes))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return _interval_to_seconds(end - start).cast("double")


def local_to_utc(ts: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to UTC."""
    return (
        ts if time_zone == "UTC" else convert_timezone(lit(time_zone), lit("UTC"), ts)
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return _epoch() + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")


def is_weekend(ts: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))
