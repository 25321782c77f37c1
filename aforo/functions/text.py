"""String trimming, regex matching and file name sanitization."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, substring

# The characters with the Unicode White_Space property.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))
# Maximum file name length, in characters.
MAX_FILE_NAME_LENGTH = 200


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips the space character."""
    return btrim(text, lit(WHITESPACE))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_file_name(text: Column) -> Column:
    """Return a length-limited file name containing only Unicode letters and numbers, '_', '-' and '.'."""
    cleaned = regexp_replace(trim_whitespace(text), r"[^\p{L}\p{N}_.-]+", "_")
    return substring(cleaned, 1, MAX_FILE_NAME_LENGTH)
