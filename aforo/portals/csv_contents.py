"""Parsing and profiling of published CSV files: dialects, records, column types and format guide compliance.

A source is a standalone CSV file or a CSV entry in a ZIP, identified by ``file_id`` and ``entry_no``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    array_union,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from aforo.functions.csv_fields import (
    column_names,
    infer_type_mask,
    padded_values,
    split_fields,
    type_from_mask,
)
from aforo.functions.text import is_full_match
from aforo.operators.columns import prevent_inlining
from aforo.operators.ranking import with_row_number
from aforo.portals.downloads import csv_blocks, get_latest_downloads, filter_successful
from aforo.sinks.formats import PARQUET
from aforo.sources.csv_blocks import explode_records, is_overlong
from aforo.sources.csv_text import SplitOptions
from aforo.storage import materialize

SOURCE_KEY = ["file_id", "entry_no"]
# HyperLogLog sketches with 2**13 registers estimate distinct counts to within about 1.2%.
_SKETCH_BITS = 13


def detect_dialects(files: DataFrame) -> DataFrame:
    """Return the size, encoding, delimiter and column count of each source."""
    sources = csv_blocks(
        get_latest_downloads(files), SplitOptions(headers_only=True)
    ).filter(col("problem").isNull())
    n_columns = coalesce(array_size("header"), lit(0)).alias("n_columns")
    return sources.select(
        *SOURCE_KEY, "n_bytes", "encoding", "has_bom", "delimiter", n_columns
    )


def records(files: DataFrame) -> DataFrame:
    """Return records padded to one value per column, excluding those with more fields than the header."""
    valid_records = explode_records(
        csv_blocks(get_latest_downloads(files)), *SOURCE_KEY
    ).filter(~is_overlong())
    return valid_records.select(
        *SOURCE_KEY,
        "record_no",
        padded_values(col("fields"), col("n_columns")).alias("fields"),
    )


def quarantine_overlong(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the overlong records that conversion skips to ``rejected_records``, unmodified, and return them."""
    overlong = explode_records(
        csv_blocks(get_latest_downloads(files)), *SOURCE_KEY
    ).filter(is_overlong())
    rejected = overlong.select(
        *SOURCE_KEY,
        "record_no",
        "n_columns",
        size("fields").alias("n_fields"),
        "fields",
    )
    return PARQUET.write(rejected, output_dir, "rejected_records")


def read_table_blocks(
    downloads: DataFrame, split_options: SplitOptions = SplitOptions()
) -> DataFrame:
    """Read the sources in ``downloads`` as blocks of parsed rows.

    ``rows`` holds the ``n_rows`` valid records, padded to one value per column. ``n_rejected`` counts records
    with more fields than the header. ``columns`` holds per-column statistics for the block, so that types can
    be inferred from materialized blocks without rescanning their rows.
    """
    n_columns = size("header")
    parsed_records = transform(
        "records", lambda record: split_fields(record, col("delimiter"))
    )
    valid_records = F.filter(parsed_records, lambda fields: size(fields) <= n_columns)
    blocks = (
        csv_blocks(downloads, split_options)
        .withColumn(
            "rows",
            prevent_inlining(
                transform(
                    valid_records, lambda fields: padded_values(fields, n_columns)
                )
            ),
        )
        .withColumns(
            {"column_names": column_names(col("header")), "n_rows": size("rows")}
        )
        .withColumn("n_rejected", size("records") - col("n_rows"))
    )
    return with_column_summaries(blocks).drop("header", "records", "records_before")


def with_column_summaries(blocks: DataFrame) -> DataFrame:
    """Add ``columns`` with each column's type mask and non-null count. Requires ``column_names`` and ``rows``."""

    def summarize_column(column: Column) -> Column:
        with_stats = column.withField(
            "kinds", infer_type_mask(column["values"])
        ).withField("n_values", size(column["values"]))
        return with_stats.dropFields("values")

    return blocks.withColumn("columns", transform(block_columns(), summarize_column))


def block_columns() -> Column:
    """Return a block's columns as structs of ``column_no``, ``column_name`` and non-null ``values``."""

    def build_column_struct(name: Column, index: Column) -> Column:
        values = array_compact(transform("rows", lambda row: row[index]))
        return struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            values.alias("values"),
        )

    return transform("column_names", build_column_struct)


def infer_column_kinds(blocks: DataFrame, *extra_keys: str) -> DataFrame:
    """Infer each source column's type mask (``kinds``) and ``data_type`` from :func:`read_table_blocks` output."""
    # Use ``inline_outer``: with ``inline``, the optimizer would recompute ``columns`` just to check if it is empty.
    blocks_with_header = blocks.filter(col("delimiter").isNotNull())
    block_stats = blocks_with_header.select(
        *SOURCE_KEY, *extra_keys, "n_rows", inline_outer("columns")
    )
    columns = block_stats.groupBy(
        *SOURCE_KEY, *extra_keys, "column_no", "column_name"
    ).agg(
        bit_or("kinds").alias("kinds"),
        F.sum("n_values").alias("n_values"),
        F.sum(col("n_rows") - col("n_values")).alias("n_nulls"),
    )
    return columns.withColumn("data_type", type_from_mask(col("kinds")))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column in every source."""
    columns = infer_column_kinds(read_table_blocks(get_latest_downloads(files)))
    return columns.select(
        *SOURCE_KEY, "column_no", "column_name", "data_type", "n_values", "n_nulls"
    )


def pair_consecutive_versions(downloads: DataFrame) -> DataFrame:
    """Pair each URL's consecutive downloads by ID, as ``old`` and ``new`` structs of ``file_id`` and ``columns``."""
    versions = with_row_number(
        downloads, "url", col("file_id"), shiftright("file_id", 16), "edition"
    )

    # Emit each version twice: as ``new`` in its own pair and as ``old`` in the next.
    is_new = col("step") == 0
    exploded = versions.withColumn("step", explode(array(lit(0), lit(1))))
    pairs = exploded.groupBy("url", col("edition") + col("step")).agg(
        F.max(when(is_new, struct("file_id", "columns"))).alias("new"),
        F.max(when(~is_new, struct("file_id", "columns"))).alias("old"),
    )
    return pairs.select("url", "old", "new").dropna()


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Find columns that were added, removed or retyped between consecutive successful downloads of a CSV."""
    columns_by_file = infer_column_kinds(
        read_table_blocks(filter_successful(files, "CSV")), "url"
    ).groupBy("url", "file_id")
    schemas = materialize(
        columns_by_file.agg(
            collect_list(struct("column_name", "data_type")).alias("columns")
        ),
        "schemas",
    )
    pairs = pair_consecutive_versions(schemas)

    def get_column_type(version: str) -> Column:
        position = array_position(
            f"{version}.columns.column_name", col("column_name")
        ).cast("int")
        return get(f"{version}.columns.data_type", position - 1)

    old_type = col("old_type")
    new_type = col("new_type")
    return (
        pairs.withColumn(
            "column_name",
            explode(array_union("new.columns.column_name", "old.columns.column_name")),
        )
        .withColumns(
            {"old_type": get_column_type("old"), "new_type": get_column_type("new")}
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "new.file_id",
            "column_name",
            "url",
            col("old.file_id").alias("previous_file_id"),
            when(old_type.isNull(), "added")
            .when(new_type.isNull(), "removed")
            .otherwise("retyped")
            .alias("change"),
            old_type,
            new_type,
        )
    )


def audit_format_compliance(files: DataFrame) -> DataFrame:
    """Check that each source is UTF-8 and comma-separated, with no D/M/Y dates or mixed numeric/text columns."""
    source_columns = [*SOURCE_KEY, "url", "encoding", "delimiter"]

    def any_value_matches(predicate: Callable[[Column], Column]) -> Column:
        return bool_or(exists("values", predicate))

    def is_numeric(value: Column) -> Column:
        return is_full_match(value, r"[+-]?\d++(?:[.,]\d++)?")

    column_chunks = read_table_blocks(get_latest_downloads(files)).select(
        *source_columns, inline(block_columns())
    )
    column_flags = (
        column_chunks.withColumn("values", array_distinct("values"))
        .groupBy(*source_columns, "column_no")
        .agg(
            any_value_matches(
                lambda value: value.contains("/") & value.rlike(r"\A\d\d?/\d\d?/\d{4}")
            ).alias("has_local_date"),
            (
                any_value_matches(is_numeric)
                & any_value_matches(lambda value: ~is_numeric(value))
            ).alias("is_mixed"),
        )
    )
    audit = column_flags.groupBy(*source_columns).agg(
        (col("encoding") == "utf-8").alias("is_utf8"),
        ((col("delimiter") == ",") | (count("*") == 1)).alias("is_comma"),
        count_if("has_local_date").cast("int").alias("n_local_date_columns"),
        count_if("is_mixed").cast("int").alias("n_mixed_columns"),
    )
    has_valid_columns = (col("n_local_date_columns") == 0) & (
        col("n_mixed_columns") == 0
    )
    return audit.drop("encoding", "delimiter").withColumn(
        "compliant", col("is_utf8") & col("is_comma") & has_valid_columns
    )


def estimate_column_cardinality(files: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count for each column name across all sources."""
    column_chunks = read_table_blocks(get_latest_downloads(files)).select(
        *SOURCE_KEY, inline(block_columns())
    )
    distinct_values = posexplode(array_distinct("values")).alias("index", "value")
    values = column_chunks.withColumn("n_values", size("values")).select(
        "column_name", *SOURCE_KEY, "n_values", distinct_values
    )
    per_source = values.groupBy("column_name", *SOURCE_KEY).agg(
        F.sum(when(col("index") == 0, col("n_values"))).alias("n_values"),
        hll_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
    )
    return per_source.groupBy("column_name").agg(
        count("*").alias("n_sources"),
        F.sum("n_values").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )
