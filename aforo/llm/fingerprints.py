"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher; Eppstein et al., 2011).

Each distinct paragraph's 64-bit digest is added to one cell in each of three rows. A cell holds a count, the XOR of
its digests and the XOR of their checksums. Subtracting the sketch of one version from that of another cancels all
shared paragraphs. A digest can be recovered from a pure cell (one that holds a single digest), and removing it from
its other cells exposes more pure cells. If this peeling stalls, the sketches are rebuilt with a larger width.

Everything here is a row-level Spark SQL expression, so it needs neither a Python UDF nor a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from aforo.llm.frames import let
from aforo.storage import unique_name

SKETCH_ROWS = 3

# Cells per sketch row. This is usually enough to decode a difference of up to a dozen paragraphs.
SKETCH_WIDTH = 8

# Retries run out only at hundreds of millions of cells, which is more than a Spark row can hold.
_WIDTH_GROWTH_FACTOR = 2
_MAX_ATTEMPTS = 24

# Peeling that needs more rounds than this is close to stalling and is treated as a failure.
_MAX_PEEL_ROUNDS = 24

# Longer lines are assumed to have lost their line breaks and are split at sentence boundaries.
MAX_PARAGRAPH_LENGTH = 2_000
_SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])\s*"

_CELL_HEX_DIGITS = {"count": 8, "digests": 16, "checks": 16}
_ENTRIES_TYPE = "array<struct<digest: bigint, sign: int>>"


def paragraph_digests(text: Column) -> Column:
    """Return the digests of a text's distinct paragraphs, defined as its trimmed, non-blank lines.

    In a line longer than ``MAX_PARAGRAPH_LENGTH`` characters, each sentence counts as a paragraph.
    """

    def split_long_line(line: Column) -> Column:
        return when(
            length(line) > MAX_PARAGRAPH_LENGTH, split(line, _SENTENCE_END)
        ).otherwise(array(line))

    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\v\f\r"))
    )
    paragraphs = array_remove(flatten(transform(lines, split_long_line)), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column, width: int = SKETCH_WIDTH) -> Column:
    """Return the sketch of a text as a fixed-length hex string. Null text is treated as empty."""
    return _to_hex(
        _build_sketch(_digests_to_entries(paragraph_digests(text)), lit(width))
    )


def fingerprint_difference(
    old: Column, new: Column, width: int = SKETCH_WIDTH
) -> Column:
    """Decode the ``removed`` and ``added`` digests from two stored fingerprints, without the original texts.

    The result is complete only if ``is_whole`` is true. Otherwise the versions differ too much for this ``width``.
    """
    return _peel(_subtract_sketches(_from_hex(old), _from_hex(new)), lit(width))


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str,
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with a paragraph-level diff of ``old_col`` and ``new_col``.

    Its fields are ``old_fingerprint`` and ``new_fingerprint``; the sorted digests of the ``removed`` and ``added``
    paragraphs; the ``width`` at which peeling succeeded; and ``likeness``, the Jaccard similarity of the two
    paragraph sets. Null, empty and blank texts have no paragraphs, and a similarity of 1 to each other.
    Paragraph order and duplicate paragraphs are ignored. Each row is compared independently.
    """
    # Each step gets its own column because Spark's analyser cannot resolve more deeply nested lambdas.
    step_names = [
        f"{step}_{unique_name()}"
        for step in ("digests", "sketches", "first_attempt", "found")
    ]
    digests, sketches, first_attempt, diff = map(col, step_names)
    steps = [
        transform(array(old_col, new_col), paragraph_digests),
        transform(
            digests,
            lambda version_digests: _build_sketch(
                _digests_to_entries(version_digests), lit(width)
            ),
        ),
        _peel(_subtract_sketches(sketches[0], sketches[1]), lit(width)),
        _retry_with_wider_sketch(first_attempt, digests[0], digests[1]),
    ]
    for step_name, step in zip(step_names, steps):
        df = df.withColumn(step_name, step)

    intersection_size = size(digests[0]) - size(diff["removed"])
    union_size = size(digests[0]) + size(diff["added"])
    comparison = struct(
        _to_hex(sketches[0]).alias("old_fingerprint"),
        _to_hex(sketches[1]).alias("new_fingerprint"),
        *(diff[field].alias(field) for field in ("removed", "added", "width")),
        coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias("likeness"),
    )
    return df.withColumn(output_col, comparison).drop(*step_names)


def _digests_to_entries(digests: Column) -> Column:
    return transform(digests, lambda digest: _make_entry(digest, lit(1)))


def _make_entry(digest: Column, sign: Column) -> Column:
    return struct(digest.alias("digest"), sign.alias("sign"))


def _make_cell(count: Column, digest_xor: Column, checksum_xor: Column) -> Column:
    return struct(
        count.alias("count"), digest_xor.alias("digests"), checksum_xor.alias("checks")
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _build_sketch(entries: Column, width: Column) -> Column:
    """Build a sketch from signed digests, as a flat array of cells. The hash is salted with the row and width."""
    rows = array(*map(lit, range(SKETCH_ROWS)))
    return let(
        entries,
        lambda items: flatten(
            transform(rows, lambda row: _build_sketch_row(items, row, width))
        ),
    )


def _build_sketch_row(entries: Column, row: Column, width: Column) -> Column:
    """Build one sketch row by sorting the entries between per-cell sentinels, which avoids O(entries * cells) work.

    A sort key packs the cell index into its high 32 bits and the 1-based entry index (0 for a sentinel) into the rest.
    """

    def make_sort_key(entry: Column, index: Column) -> Column:
        return (
            shiftleft(pmod(xxhash64(entry["digest"], row, width), width), 32)
            + index
            + 1
        )

    def add_entry(cell: Column, sort_key: Column) -> Column:
        entry = element_at(entries, sort_key.bitwiseAND(0xFFFFFFFF).cast("int"))
        digest_xor = cell["digests"].bitwiseXOR(entry["digest"])
        checksum_xor = cell["checks"].bitwiseXOR(_checksum(entry["digest"]))
        return _make_cell(cell["count"] + entry["sign"], digest_xor, checksum_xor)

    def build_cells(keys: Column) -> Column:
        def build_cell(bounds: Column, cell_index: Column) -> Column:
            cell_keys = F.slice(
                keys,
                bounds[cell_index] + 2,
                bounds[cell_index + 1] - bounds[cell_index] - 1,
            )
            return aggregate(
                cell_keys, _make_cell(lit(0), *[lit(0).cast("bigint")] * 2), add_entry
            )

        offsets = F.filter(
            sequence(lit(0), size(keys) - 1),
            lambda i: keys[i].bitwiseAND(0xFFFFFFFF) == 0,
        )
        return let(
            offsets,
            lambda bounds: transform(
                sequence(lit(0), width - 1), lambda i: build_cell(bounds, i)
            ),
        )

    sentinels = sequence(lit(0), shiftleft(width.cast("bigint"), 32), lit(1 << 32))
    return let(
        sort_array(concat(sentinels, transform(entries, make_sort_key))), build_cells
    )


def _subtract_sketches(left: Column, right: Column) -> Column:
    return zip_with(
        left,
        right,
        lambda a, b: _make_cell(
            a["count"] - b["count"],
            a["digests"].bitwiseXOR(b["digests"]),
            a["checks"].bitwiseXOR(b["checks"]),
        ),
    )


def _pure_cell_entries(cells: Column) -> Column:
    """Return the distinct entries of the cells that hold exactly one entry."""

    def get_entries(sign: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return transform(
            array_distinct(pure["digests"]),
            lambda digest: _make_entry(digest, lit(sign)),
        )

    return concat(get_entries(1), get_entries(-1))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a sketch difference by repeatedly removing the entries of its pure cells."""

    def make_state(cells: Column, decoded: Column) -> Column:
        return let(
            cells,
            lambda rest: struct(
                rest.alias("cells"),
                decoded.alias("found"),
                _pure_cell_entries(rest).alias("lone"),
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        rest = _subtract_sketches(state["cells"], _build_sketch(state["lone"], width))
        decoded = concat(state["found"], state["lone"])
        return when(size(state["lone"]) == 0, state).otherwise(
            make_state(rest, decoded)
        )

    def build_result(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda entry: entry["sign"] == sign)["digest"]
            )

        is_complete = forall(
            state["cells"],
            lambda c: (c["count"] == 0) & (c["digests"] == 0) & (c["checks"] == 0),
        )
        return struct(
            get_digests(1).alias("removed"),
            get_digests(-1).alias("added"),
            width.alias("width"),
            is_complete.alias("is_whole"),
        )

    initial_state = make_state(difference, array().cast(_ENTRIES_TYPE))
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, peel_once, build_result
    )


def _retry_with_wider_sketch(
    first_attempt: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Double the width until peeling succeeds, skipping widths too small for the difference in paragraph counts."""
    min_width = F.abs(size(old_digests) - size(new_digests)) / 2

    def try_decode(width: Column) -> Column:
        return _peel(
            _subtract_sketches(
                _build_sketch(_digests_to_entries(old_digests), width),
                _build_sketch(_digests_to_entries(new_digests), width),
            ),
            width,
        )

    def retry(result: Column, _: Column) -> Column:
        next_width = greatest(
            result["width"] * _WIDTH_GROWTH_FACTOR, min_width.cast("int")
        )
        return when(result["is_whole"], result).otherwise(let(next_width, try_decode))

    def require_complete(result: Column) -> Column:
        return when(result["is_whole"], result).otherwise(
            raise_error("two sketches could not be peeled at any size")
        )

    return aggregate(
        sequence(lit(1), lit(_MAX_ATTEMPTS)), first_attempt, retry, require_complete
    )


def _to_hex(cells: Column) -> Column:
    def encode_cell(cell: Column) -> Column:
        return concat(
            *(
                lpad(F.hex(cell[field]), n_digits, "0")
                for field, n_digits in _CELL_HEX_DIGITS.items()
            )
        )

    return array_join(transform(cells, encode_cell), "")


def _from_hex(hex_string: Column) -> Column:
    pattern = "".join(f"(.{{{n_digits}}})" for n_digits in _CELL_HEX_DIGITS.values())

    def parse_cell(text: Column) -> Column:
        count, digest_xor, checksum_xor = (
            conv(regexp_extract(text, pattern, i), 16, -10).cast("bigint")
            for i in (1, 2, 3)
        )
        return _make_cell(count.cast("int"), digest_xor, checksum_xor)

    return transform(regexp_extract_all(hex_string, lit(pattern), 0), parse_cell)
