"""Audit and conversion queries for downloaded files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aforo.functions.times import time_literal
from aforo.portals import (
    charsets,
    csv_contents,
    data_sets,
    downloads,
    landing_area,
    record_changes,
    republishing,
)
from aforo.portals.conversion import Converter
from aforo.sources.tables import DOWNLOADS
from aforo.storage import scratch_folder

# Default cutoff for the first run in convert_resume.
CONVERSION_CUTOFF = datetime(2025, 7, 5)


def resource_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive safe file names from URLs and resolve name collisions.

    Many resources are simply named 'data.csv'. When Parquet names collide, ``unique_name`` adds a
    deterministic hash of the URL.
    """
    return downloads.assign_output_names(DOWNLOADS.load(spark, data_dir))


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of the downloaded ZIP archives.

    Returns one row per entry of each readable archive, with the size and checksum of its uncompressed content.
    """
    return downloads.list_archive_entries(DOWNLOADS.load(spark, data_dir))


DUPLICATES_SQL = """
SELECT url, sha256(payload) AS sha256, octet_length(payload) AS n_bytes, count(*) OVER copies AS n_urls,
       arg_min(url, file_id) OVER copies AS kept_url
FROM (FROM portal_files QUALIFY file_id = max(file_id) OVER (PARTITION BY url))
WHERE http_status < 400 AND octet_length(payload) > 0
WINDOW copies AS (PARTITION BY payload) QUALIFY n_urls > 1
"""


def duplicate_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files published under several URLs.

    Duplicates are byte-identical. Each row references the copy that was downloaded first, which is the only
    one that needs to be stored and converted.
    """
    return downloads.find_duplicates(DOWNLOADS.load(spark, data_dir))


def csv_dialect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter and column count of every CSV.

    Covers standalone files (``entry_no`` 0) and ZIP entries. The encoding is detected from the entire file,
    and the delimiter from the header.
    """
    return csv_contents.detect_dialects(DOWNLOADS.load(spark, data_dir))


def csv_charset_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the legacy character set of every non-Unicode CSV.

    Unless charset detection is enabled, conversion decodes these files as Latin-1. This shows where that
    corrupts characters such as '€', along with the ``confidence`` of each guess.
    """
    return charsets.guess_charsets(DOWNLOADS.load(spark, data_dir))


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV into records, padding those with too few fields and skipping those with too many.

    ``fields`` has one string per header column. Empty fields and null markers such as NA or null become null.
    """
    return csv_contents.records(DOWNLOADS.load(spark, data_dir))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with more fields than their header, so that publishers can fix them.

    The usual cause is an unquoted delimiter. The records are written to a quarantine table exactly as they
    were published.
    """
    return csv_contents.quarantine_overlong(
        DOWNLOADS.load(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of each CSV column from the entire file.

    A column is bigint, double or boolean only if every value is. Codes such as '007', decimal commas and
    dates remain strings, so that conversion is lossless.
    """
    return csv_contents.infer_column_types(DOWNLOADS.load(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive downloads of the same CSV.

    Added columns, removed columns and type changes break downstream consumers. Failed and empty downloads
    in between are skipped.
    """
    return csv_contents.detect_schema_drift(DOWNLOADS.load(spark, data_dir))


def format_guide_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every CSV for UTF-8 encoding, comma delimiters, ISO dates and consistent column types.

    These are the format guide's rules for open data. A file is ``compliant`` if it passes all four.
    """
    return csv_contents.audit_format_compliance(DOWNLOADS.load(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality per column name, to identify shared keys and code lists.

    File and value counts are exact; ``n_distinct`` is usually accurate to within 2%.
    """
    return csv_contents.estimate_column_cardinality(DOWNLOADS.load(spark, data_dir))


def csv_union_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV files into one Parquet dataset per distinct header.

    Portals split datasets into many yearly or monthly files. Each dataset uses column types compatible with
    all its files, and every row records its source file.
    """
    return data_sets.union_by_header(
        DOWNLOADS.load(spark, data_dir), scratch_folder(spark, "union")
    ).drop("path")


def landed_files_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all downloads to Parquet and return the ledger.

    The ledger has one row for each URL's latest download, with its checksum and its table and row counts, or
    the ``reason`` it was not converted.
    """
    ledger = Converter(spark, scratch_folder(spark, "converted")).run(
        DOWNLOADS.load(spark, data_dir)
    )
    return ledger.drop("note", "parquet_path", "previous_status", "action")


def convert_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = CONVERSION_CUTOFF
) -> DataFrame:
    """Convert files fetched before ``stopped_at``, then resume with all files and report on the second run.

    The ledger is the only state shared between runs. ``action`` indicates whether a URL was new, retried,
    skipped as unchanged, or reconverted.
    """
    files = DOWNLOADS.load(spark, data_dir)
    output_dir = scratch_folder(spark, "converted")
    Converter(spark, output_dir).run(
        files.filter(col("fetched_at") < time_literal(stopped_at))
    )
    ledger = Converter(spark, output_dir).run(files)
    return ledger.select(
        "url",
        col("previous_status").alias("first_status"),
        "action",
        "status",
        "sha256",
        "n_rows",
    )


def downloads_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloads as files to a landing directory, and return its manifest.

    The manifest maps every file to its URL, status, size and checksum, so batch conversion, streaming conversion
    and the inventory need only this directory. A repeat download with identical content reuses the earlier file.
    """
    return landing_area.land_downloads(
        DOWNLOADS.load(spark, data_dir), scratch_folder(spark, "landing")
    )


def csv_guide_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every CSV in UTF-8 with comma delimiters, ISO dates and decimal points, and as typed Parquet.

    Files are decoded using their detected character set. Returns the published string values of every record.
    """
    return republishing.republish(
        DOWNLOADS.load(spark, data_dir), scratch_folder(spark, "republished")
    )


def csv_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that each new download of a CSV adds or removes.

    These changes let consumers update their copy incrementally instead of reloading the entire file. An update
    appears as one delete and one insert.
    """
    return record_changes.record_changes(DOWNLOADS.load(spark, data_dir))
