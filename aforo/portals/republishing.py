"""Republish CSV files per the format guide (UTF-8, commas, ISO dates, decimal points), along with typed Parquet.

A column is normalized only if all of its values match the same rule, so codes or free text that merely look
like dates or numbers in some rows are left unchanged.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    forall,
    inline,
    inline_outer,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from aforo.functions.csv_fields import column_names, padded_values, split_fields
from aforo.functions.text import is_full_match
from aforo.functions.times import parse_time
from aforo.operators.columns import prevent_inlining, collect_sorted
from aforo.operators.joins import lookup_join
from aforo.portals.conversion import assign_parts, build_typed_parts
from aforo.portals.csv_contents import SOURCE_KEY, block_columns, with_column_summaries
from aforo.portals.downloads import csv_blocks, get_latest_downloads, source_folder
from aforo.sinks.formats import PARQUET
from aforo.sinks.typed_tables import PART_BYTES, discard_parts, write_typed_tables
from aforo.sources.csv_text import SplitOptions
from aforo.storage import OwnFolder, materialize

log = logging.getLogger(__name__)

_LOCAL_DATE_FORMATS = ("D/M/Y h:m:s", "D/M/Y")
_LOCAL_NUMBER_PATTERN = r"[+-]?[0-9]++(?:,[0-9]++)?"
_EXTENSIONS = {"csv_path": ".csv", "parquet_path": ".parquet"}


def republish(
    files: DataFrame, output_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write every source that has a header as CSV and as Parquet, and return the published records.

    Sources are read in their detected character set. The ``published_index`` table lists each source's output
    paths. A source that fails row count validation is excluded entirely, with an ``error`` in the index.
    """
    raw_blocks = csv_blocks(
        get_latest_downloads(files), SplitOptions(detect_charset=True)
    )
    blocks = materialize(_with_numbered_rows(raw_blocks), "csv-blocks")
    with_rules = lookup_join(
        blocks,
        _infer_normalization_rules(blocks),
        SOURCE_KEY,
        "inner",
        salt_by=["block_no"],
    )
    normalized = transform("rows", lambda row: zip_with(row, "rules", _normalize_value))
    published = materialize(
        with_column_summaries(
            with_rules.withColumn("rows", prevent_inlining(normalized))
        ),
        "published",
    )

    parquet_parts = build_typed_parts(published, part_bytes)
    csv_parts = assign_parts(published, ".csv", part_bytes).withColumn(
        "column_names", col("header")
    )
    parts = parquet_parts.unionByName(csv_parts, allowMissingColumns=True)
    folder = OwnFolder(files.sparkSession, f"{output_dir}/published", "run")
    write_results = materialize(write_typed_tables(parts, str(folder)), "receipts")
    write_results = write_results.withColumn(
        "table", regexp_replace("path", r"/[^/]+\z", "")
    )

    outputs = materialize(_verify_outputs(published, write_results), "outputs")
    PARQUET.write(_index(outputs, folder), output_dir, "published_index")
    failed_sources = (
        outputs.filter(col("error").isNotNull()).select(SOURCE_KEY).distinct()
    )
    if n_failed := failed_sources.count():
        log.warning(
            "%d source(s) could not be republished; published_index tells why", n_failed
        )
        discard_parts(
            write_results.join(
                outputs.join(failed_sources, SOURCE_KEY), "table", "left_semi"
            ),
            folder,
        )
        published = lookup_join(
            published, failed_sources, SOURCE_KEY, "left_anti", salt_by=["block_no"]
        )
    records = arrays_zip(
        col("record_nos").alias("record_no"), col("rows").alias("fields")
    )
    return published.select(*SOURCE_KEY, inline(records))


def _with_numbered_rows(blocks: DataFrame) -> DataFrame:
    """Parse each block into ``rows`` and ``record_nos``, dropping records with more fields than the header."""
    n_columns = size("header")

    def parse_record(record: Column, index: Column) -> Column:
        record_no = col("records_before") + index + 1
        return struct(
            record_no.alias("record_no"),
            split_fields(record, col("delimiter")).alias("fields"),
        )

    valid_records = F.filter(
        transform("records", parse_record),
        lambda record: size(record["fields"]) <= n_columns,
    )
    parsed_blocks = blocks.filter(col("delimiter").isNotNull()).withColumn(
        "fitting", prevent_inlining(valid_records)
    )
    return parsed_blocks.select(
        *SOURCE_KEY,
        *("url", "entry_name", "delimiter", "header", "block_no"),
        column_names(col("header")).alias("column_names"),
        size("fitting").alias("n_rows"),
        col("fitting.record_no").alias("record_nos"),
        transform(
            "fitting.fields", lambda fields: padded_values(fields, n_columns)
        ).alias("rows"),
    )


def _infer_normalization_rules(blocks: DataFrame) -> DataFrame:
    """For each source, infer the rule that matches all values of each column: 'date', 'number' or null."""
    column_chunks = blocks.select(*SOURCE_KEY, inline_outer(block_columns()))
    columns = column_chunks.groupBy(*SOURCE_KEY, "column_no").agg(
        bool_and(
            forall("values", lambda value: _parse_local_time(value).isNotNull())
        ).alias("has_dates"),
        bool_and(
            forall("values", lambda value: is_full_match(value, _LOCAL_NUMBER_PATTERN))
        ).alias("has_numbers"),
    )
    rule = when(col("has_dates"), "date").when(col("has_numbers"), "number")
    return columns.groupBy(SOURCE_KEY).agg(
        collect_sorted("column_no", rule).alias("rules")
    )


def _parse_local_time(value: Column) -> Column:
    return when(value == trim(value), parse_time(value, _LOCAL_DATE_FORMATS))


def _normalize_value(value: Column, rule: Column) -> Column:
    iso_time = replace(_parse_local_time(value).cast("string"), lit(" "), lit("T"))
    iso_value = when(value.contains(" "), iso_time).otherwise(
        substring_index(iso_time, "T", 1)
    )
    return (
        when(rule == "date", iso_value)
        .when(rule == "number", translate(value, ",", "."))
        .otherwise(value)
    )


def _verify_outputs(published: DataFrame, write_results: DataFrame) -> DataFrame:
    """Return both outputs of each source, with an ``error`` if the write failed or the row counts do not match."""
    sources = published.groupBy(*SOURCE_KEY, "url", "entry_name").agg(
        F.sum("n_rows").alias("n_rows")
    )
    expected = sources.withColumn(
        "table", explode(array(*map(source_folder, _EXTENSIONS.values())))
    )
    written = write_results.groupBy("table").agg(
        F.sum("n_written").alias("n_written"), F.min("error").alias("error")
    )
    mismatch = when(
        ~col("n_written").eqNullSafe(col("n_rows")),
        "the output did not match its source",
    )
    return expected.join(written, "table", "left").withColumn(
        "error", coalesce("error", mismatch)
    )


def _index(outputs: DataFrame, folder: OwnFolder) -> DataFrame:
    def get_output_path(extension: str) -> Column:
        table = F.max(when(col("table").endswith(extension), col("table")))
        return when(F.min("error").isNull(), concat(lit(f"{folder}/"), table))

    paths = [
        get_output_path(extension).alias(name)
        for name, extension in _EXTENSIONS.items()
    ]
    return outputs.groupBy(*SOURCE_KEY, "url", "entry_name", "n_rows").agg(
        *paths, F.min("error").alias("error")
    )
