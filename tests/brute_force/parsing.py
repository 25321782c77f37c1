"""Pure-Python reference parsers for timestamps, numbers and CSV."""

import math
import re
from datetime import datetime
from fractions import Fraction

_TIME_OF_DAY_PATTERN = r"(?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?)"
_TIMESTAMP_PATTERNS = (
    rf"(?P<year>\d{{4}})-(?P<month>\d\d?)-(?P<day>\d\d?)[ T]{_TIME_OF_DAY_PATTERN}",
    rf"(?P<year>\d{{4}})/(?P<month>\d\d?)/(?P<day>\d\d?) {_TIME_OF_DAY_PATTERN}",
    rf"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{{4}})(?: {_TIME_OF_DAY_PATTERN})?",
)


def to_time(text):
    for pattern in _TIMESTAMP_PATTERNS:
        if match := re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            try:
                return datetime(
                    **{
                        name: int(digits or 0)
                        for name, digits in match.groupdict().items()
                    }
                )
            except ValueError:
                return None
    return None


def to_double(text):
    if not text or set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def to_whole(text):
    number = None if to_double(text) is None else Fraction(text)
    return (
        int(number)
        if number is not None and number.denominator == 1 and -(2**63) <= number < 2**63
        else None
    )


def to_integer(text, bits=64):
    is_integer = re.fullmatch(r"[+-]?[0-9]+", text or "")
    return (
        int(text)
        if is_integer and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def split_csv(text, delimiter):
    """Parse CSV text into records, each a list of fields, skipping empty lines."""
    records = []
    fields = []
    state = "between records"
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            if pair == '""':
                position += 1
            elif character == '"':
                state = "plain"
                continue
            fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            state = "between records"
        else:
            if state == "between records":
                fields, state = [""], "field start"
                records.append(fields)
            if character == delimiter:
                fields.append("")
                state = "field start"
            elif character == '"' and state == "field start":
                state = "quoted"
            else:
                fields[-1] += character
                state = "plain"
    return records
