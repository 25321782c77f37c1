"""Output naming, archive listing, and duplicate and broken link detection for downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from aforo.functions.urls import (
    RESOURCE_FORMATS,
    zip_entry_table_stem,
    local_name,
    csv_table_stem,
    url_format,
)
from aforo.operators.joins import lookup_join
from aforo.operators.latest import max_per_key, get_latest_fetches
from aforo.sources.content import content_bytes, fingerprints, has_content, http_failed
from aforo.sources.csv_blocks import read_csv_blocks
from aforo.sources.csv_text import SplitOptions
from aforo.sources.zip_shares import read_entries
from aforo.storage import materialize

# Names in output paths are truncated to this many characters so they fit in 255 bytes in any Unicode script.
_PATH_NAME_LENGTH = 50


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Return the latest download of each URL, even if it failed and an older one succeeded."""
    return get_latest_fetches(files, "url", "file_id")


def filter_successful(downloads: DataFrame, *formats: str) -> DataFrame:
    """Return successful downloads with content, optionally filtered by the format inferred from the URL."""
    successful = downloads.filter(~http_failed() & has_content(downloads))
    return (
        successful.filter(url_format(col("url")).isin(*formats))
        if formats
        else successful
    )


def csv_blocks(
    downloads: DataFrame, options: SplitOptions = SplitOptions()
) -> DataFrame:
    """Read the blocks of every downloaded CSV source, whether standalone (``entry_no`` 0) or inside a ZIP."""
    file_format = url_format(col("url"))
    files = (
        filter_successful(downloads)
        if options.with_digests
        else filter_successful(downloads, *RESOURCE_FORMATS)
    )
    return read_csv_blocks(
        files,
        ["file_id", "url"],
        when(file_format.isin(*RESOURCE_FORMATS), file_format == "ZIP"),
        options,
    )


def build_numbered_name(id_col: str, name: Column, extension: str) -> Column:
    """Build a file name prefixed with the value of ``id_col`` to avoid collisions."""
    truncated_name = substring(name, 1, _PATH_NAME_LENGTH)
    return concat(col(id_col).cast("string"), lit("-"), truncated_name, lit(extension))


def download_folder(extension: str) -> Column:
    """Return the output folder for a standalone CSV's table or a ZIP's tables."""
    url = col("url")
    csv_folder = build_numbered_name(
        "file_id", csv_table_stem(local_name(url)), extension
    )
    return when(url_format(url) == "CSV", csv_folder).otherwise(
        build_numbered_name("file_id", local_name(url), "")
    )


def source_folder(extension: str) -> Column:
    """Return the output folder for the table of a standalone or zipped CSV source."""
    entry_folder = build_numbered_name(
        "entry_no", zip_entry_table_stem(col("entry_name")), extension
    )
    return concat_ws("/", download_folder(extension), entry_folder)


def assign_output_names(files: DataFrame) -> DataFrame:
    """Assign each URL sanitized local and Parquet file names, plus a unique name that resolves collisions."""
    url = col("url")
    names = (
        files.select(url)
        .distinct()
        .withColumns({"format": url_format(url), "local_name": local_name(url)})
    )
    with_stems = names.withColumn(
        "stem", when(col("format") == "CSV", csv_table_stem(col("local_name")))
    )
    with_stems = materialize(with_stems, "names")
    stem_counts = (
        with_stems.dropna(subset=["stem"])
        .groupBy("stem")
        .agg(count("*").alias("n_sharing"))
    )
    # '.csv' has been stripped from the stems, so suffixed names cannot collide with unsuffixed ones.
    hash_suffix = when(
        col("n_sharing") > 1, concat(lit(".csv-"), substring(sha2(url, 256), 1, 32))
    )
    return lookup_join(with_stems, stem_counts, ["stem"]).select(
        *names.columns,
        concat("stem", lit(".parquet")).alias("parquet_name"),
        "n_sharing",
        concat("stem", hash_suffix.otherwise(""), lit(".parquet")).alias("unique_name"),
    )


def list_archive_entries(files: DataFrame) -> DataFrame:
    """List the entries of every readable ZIP, with size, checksum and, for CSV entries, an output name."""
    entries = read_entries(
        filter_successful(get_latest_downloads(files), "ZIP"), ["file_id"]
    )
    parquet_name = concat(zip_entry_table_stem(col("entry_name")), lit(".parquet"))
    return entries.withColumn("parquet_name", when(col("is_csv"), parquet_name))


def find_duplicates(files: DataFrame) -> DataFrame:
    """Return URLs with byte-identical content, each with the canonical URL to keep."""
    checksums = fingerprints(
        filter_successful(get_latest_downloads(files)), ["file_id", "url"]
    ).filter(col("n_bytes") > 0)
    checksums = materialize(checksums, "fingerprints")
    content_groups = checksums.groupBy("sha256").agg(
        count("*").alias("n_urls"),
        F.min(struct("file_id", "url"))["url"].alias("kept_url"),
    )
    duplicates = lookup_join(
        checksums, content_groups.filter(col("n_urls") > 1), ["sha256"], "inner"
    )
    return duplicates.select("url", "sha256", "n_bytes", "n_urls", "kept_url")


def find_broken_links(anchors: DataFrame, files: DataFrame) -> DataFrame:
    """Return the CSV and ZIP links whose download failed, is missing or is empty, each with a referring page."""
    resources = anchors.filter(col("format").isin(*RESOURCE_FORMATS))
    links = resources.groupBy(col("target").alias("url")).agg(
        count("*").alias("n_links"),
        count_distinct("page_url").alias("n_pages"),
        F.min("page_url").alias("first_page_url"),
    )
    files_with_size = files.withColumn("n_bytes", content_bytes(files))
    latest_downloads = max_per_key(
        files_with_size, ["url"], ["file_id", "http_status", "n_bytes"]
    )
    problem = (
        when(col("file_id").isNull(), "never_fetched")
        .when(http_failed(), "http_error")
        .when(col("n_bytes").isNull(), "no_payload")
        .when(col("n_bytes") == 0, "zero_bytes")
    )
    broken_links = links.join(latest_downloads, "url", "left").filter(
        problem.isNotNull()
    )
    return broken_links.select(
        "url", problem.alias("problem"), "http_status", *links.columns[1:]
    )
