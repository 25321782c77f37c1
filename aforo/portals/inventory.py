"""End-to-end portal pipeline: discover resources, convert the downloaded ones, and write the inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from aforo.errors import EmptyInputError
from aforo.functions.urls import url_authority, local_name, url_path, strip_fragment
from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.operators.latest import max_per_key
from aforo.portals.conversion import REASON_NOTES, Converter, dry_run_conversion
from aforo.portals.csv_contents import audit_format_compliance
from aforo.portals.discovery import Discovery
from aforo.sinks.formats import CSV
from aforo.sources.landing import has_manifest, is_table, read_landed
from aforo.sources.tables import DOWNLOADS
from aforo.storage import Location, materialize

INVENTORY_COLUMNS = (
    "portal_id url source dataset_title resource_title format http_status bytes sha256 local_path "
    "parquet_path status reason note n_rows"
).split()

# Default inventory values for a resource with no download record.
_NO_DOWNLOAD_DEFAULTS = {
    "http_status": 0,
    "bytes": 0,
    "sha256": "",
    "status": "error",
    "reason": "not_landed",
    "note": REASON_NOTES["not_landed"],
    "n_rows": 0,
}


def convert_portals(
    discovery: Discovery,
    downloads_location: str,
    output_dir: str,
    overwrite: bool = False,
    detect_charset: bool = False,
) -> DataFrame:
    """Convert the portals' resources, write ``inventory.csv`` and return its rows.

    Portals with no resources are listed in ``portals_without_resources.csv``.

    ``downloads_location`` is a Parquet table of downloads or a landing folder. Failed resources are
    recorded as error rows; :class:`EmptyInputError` is raised only if no portal has any resources.
    """
    resources = discovery.resources
    if resources.isEmpty():
        raise EmptyInputError(
            "no CSV or ZIP resource was found; check the catalogs and start URLs"
        )
    discovery.log_fruitless_portals()
    CSV.write(
        discovery.fruitless_portals(), output_dir, "portals_without_resources.csv"
    )

    downloads = _read_downloads_for_urls(
        resources.select("url").distinct(), downloads_location
    )
    ledger = Converter(
        resources.sparkSession, output_dir, detect_charset=detect_charset
    ).run(downloads, overwrite)
    outcomes = ledger.join(
        downloads.select("file_id", "local_path"), "file_id"
    ).withColumn("local_path", when(col("sha256") != "", col("local_path")))
    inventory = (
        _with_outcomes(resources, outcomes)
        .withColumn("dataset_title", lit(""))
        .select(INVENTORY_COLUMNS)
    )
    return CSV.write(
        inventory.fillna("", ["local_path", "parquet_path"]),
        output_dir,
        "inventory.csv",
    )


def count_outcomes(discovery: Discovery, files: DataFrame) -> DataFrame:
    """Summarize a dry run of :func:`convert_portals` by portal, discovery source, format and outcome."""
    resources = discovery.resources
    outcomes = dry_run_conversion(
        _get_latest_downloads_for_urls(files, resources.select("url").distinct())
    )
    return (
        _with_outcomes(resources, outcomes)
        .groupBy("portal_id", "source", "format", "status", "reason")
        .agg(
            count("*").alias("n_resources"),
            F.sum("bytes").alias("bytes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def build_scorecard(discovery: Discovery, files: DataFrame) -> DataFrame:
    """Count, per portal, the resources that contain a readable table and those that pass each format guide rule.

    A ZIP passes a rule only if all of its tables do.
    """
    rules = {
        "n_utf8": col("is_utf8"),
        "n_comma": col("is_comma"),
        "n_iso_dates": col("n_local_date_columns") == 0,
        "n_unmixed": col("n_mixed_columns") == 0,
        "n_compliant": col("compliant"),
    }
    resources = discovery.resources
    audit = audit_format_compliance(
        _get_latest_downloads_for_urls(files, resources.select("url").distinct())
    )
    rule_results = audit.groupBy("url").agg(
        *(bool_and(condition).alias(name) for name, condition in rules.items())
    )
    counts = (
        resources.join(rule_results, "url", "left")
        .groupBy("portal_id")
        .agg(
            count("*").alias("n_resources"),
            count("n_compliant").alias("n_readable"),
            *(count_if(name).alias(name) for name in rules),
        )
    )
    return counts.withColumn("compliant_share", col("n_compliant") / col("n_resources"))


def _with_outcomes(resources: DataFrame, outcomes: DataFrame) -> DataFrame:
    return resources.join(outcomes.drop("format"), "url", "left").fillna(
        _NO_DOWNLOAD_DEFAULTS
    )


def _get_latest_downloads_for_urls(files: DataFrame, urls: DataFrame) -> DataFrame:
    latest_ids = (
        files.groupBy("url")
        .agg(F.max("file_id").alias("file_id"))
        .join(urls, "url", "left_semi")
    )
    return semi_join_by_id(
        files, materialize(latest_ids.select("file_id"), "wanted"), "file_id"
    )


def _read_downloads_for_urls(urls: DataFrame, location: str) -> DataFrame:
    """Read the latest download, if any, for each of ``urls``, along with its ``local_path``."""
    spark = urls.sparkSession
    root = str(Location(spark, location))
    if is_table(location):
        row_uri = concat(lit(f"{root}#file_id="), col("file_id").cast("string"))
        return _get_latest_downloads_for_urls(
            DOWNLOADS.read(spark, location), urls
        ).withColumn("local_path", row_uri)
    files = read_landed(spark, DOWNLOADS, location)
    if not has_manifest(spark, location):
        files = materialize(_with_mirrored_urls(files, urls, root), "mirrored")
    return _get_latest_downloads_for_urls(files, urls).withColumn(
        "local_path", col("path")
    )


def _with_mirrored_urls(files: DataFrame, urls: DataFrame, root: str) -> DataFrame:
    """Match URLs to files in a landing folder that has no manifest.

    Candidate paths, in priority order, are the URL's host, path and query (the layout mirroring tools use), its host
    and path, and its sanitized name. Each path is assigned to its best-matching URL, or left unmatched on a tie.
    """
    url = col("url")
    host_path = concat(url_authority(url), url_path(url))
    query = regexp_extract(strip_fragment(url), r"(?s)\?.*", 0)
    paths = posexplode(
        array(concat(host_path, query), host_path, local_name(url))
    ).alias("looseness", "name")
    files = files.withColumnRenamed("url", "name")
    candidates = urls.select(url, paths).withColumn(
        "name", concat(lit(f"{root}/"), "name")
    )
    match_counts = candidates.groupBy("name", "looseness").agg(
        F.min(url).alias("url"), count("*").alias("n_urls")
    )
    best_matches = max_per_key(
        match_counts.withColumn("fit", -col("looseness")),
        ["name"],
        ["fit", "n_urls", "url"],
    )
    unique_matches = best_matches.filter(col("n_urls") == 1).join(
        files.select("name").distinct(), "name", "left_semi"
    )
    return lookup_join(
        files, max_per_key(unique_matches, ["url"], ["fit", "name"]), ["name"], "inner"
    ).drop("name", "fit")
