"""Field parsing, header normalization and type inference for CSV records whose dialect varies by row.

``from_csv`` requires a fixed delimiter and schema per query; these expressions derive both from the data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from aforo.functions.numbers import DECIMAL_PATTERN, is_finite
from aforo.functions.text import is_full_match

# Strings that publishers use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

# One bit flag per value type, so ``bit_or`` can merge type masks across a column, a file or many files.
_WHOLE, _FRACTIONAL, _BOOLEAN, _TEXT = 1, 2, 4, 8
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_NO_LEADING_ZERO = r"(?![+-]?0\d)"


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields. A quote is special only at the start of a field."""
    escaped = concat(lit("\\"), delimiter)
    field_pattern = concat(
        escaped, lit(f'((?:"{_QUOTED_TEXT}"?)?+[^'), escaped, lit("]*+)")
    )
    quoted_fields = regexp_extract_all(concat(delimiter, record), field_pattern, 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, escaped)
    )


def _unquote(field: Column) -> Column:
    def extract_group(index: int) -> Column:
        return regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"?(.*)', index)

    return (
        when(~field.startswith('"'), field)
        .when(
            locate('"', field, 2) == length(field),
            substring(field, 2, length(field) - 2),
        )
        .otherwise(
            concat(replace(extract_group(1), lit('""'), lit('"')), extract_group(2))
        )
    )


def null_if_marker(field: Column) -> Column:
    """Replace any value in ``NULL_MARKERS`` with null."""
    return when(~field.isin(*NULL_MARKERS), field)


def padded_values(fields: Column, n_columns: Column) -> Column:
    """Convert null markers to null and pad short records with nulls up to ``n_columns``."""
    return zip_with(
        fields, array_repeat(lit(0), n_columns), lambda field, _: null_if_marker(field)
    )


def column_names(header: Column) -> Column:
    """Normalize a header into column names, e.g. 'Unnamed: 3' for an empty field and 'a.1' for the second 'a'."""

    def fill_empty_name(field: Column, index: Column) -> Column:
        return when(
            field == "", concat(lit("Unnamed: "), index.cast("string"))
        ).otherwise(field)

    names = transform(header, fill_empty_name)

    def deduplicate_name(name: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(names, 1, index), name))
        return concat_ws(".", name, when(prior_count > 0, prior_count.cast("string")))

    return when(size(array_distinct(names)) == size(header), names).otherwise(
        transform(names, deduplicate_name)
    )


def infer_type_mask(values: Column) -> Column:
    """Return a bitmask of the types in an array of non-null values. Short-circuits on text, the widest type."""

    def merge_flag(mask: Column, value: Column) -> Column:
        return when(mask >= _TEXT, mask).otherwise(
            mask.bitwiseOR(_infer_type_flag(value))
        )

    return aggregate(array_distinct(values), lit(0), merge_flag)


def _infer_type_flag(value: Column) -> Column:
    """Return a value's type flag. Codes such as '007' and integers over 64 bits are text, to avoid a lossy cast."""
    is_fractional = value.contains(".") | value.contains("e") | value.contains("E")
    numeric_flag = when(
        is_fractional, when(is_finite(value.try_cast("double")), _FRACTIONAL)
    ).when(value.try_cast("bigint").isNotNull(), _WHOLE)
    return (
        when(
            is_full_match(value, _NO_LEADING_ZERO + DECIMAL_PATTERN),
            coalesce(numeric_flag, lit(_TEXT)),
        )
        .when(is_full_match(value, "(?i)true|false"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def type_from_mask(mask: Column) -> Column:
    """Return the narrowest data type for a column, given the ``bit_or`` of its values' type flags."""
    return (
        when(mask == _WHOLE, "bigint")
        .when(mask.isin(_FRACTIONAL, _WHOLE | _FRACTIONAL), "double")
        .when(mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
