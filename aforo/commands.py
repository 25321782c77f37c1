"""CLI jobs. Each function's parameters become its CLI arguments, and its docstring becomes its help text.

If a job returns a DataFrame, the CLI prints its first rows.
"""

import inspect
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, expr, lit, split, to_json
from pyspark.sql.types import ArrayType

from aforo.errors import JobError, MissingInputError
from aforo.functions.urls import url_authority
from aforo.operators.columns import create_empty_df
from aforo.plans import named_queries
from aforo.portals import landing_area, republishing
from aforo.portals.conversion import Converter
from aforo.portals.discovery import Discovery
from aforo.portals.inventory import convert_portals
from aforo.portals.ledger import LEDGER_FOLDER, Ledger
from aforo.portals.links import MAX_PAGES, LinkGraph
from aforo.sinks.catalog import publish_table, temporary_views
from aforo.sinks.formats import CSV, OPEN_FORMATS, PARQUET
from aforo.sinks.reloads import resolve_load_folder, list_superseded_loads
from aforo.sinks.versioned import open_versioned_tables
from aforo.sources.catalog_text import read_catalog_file
from aforo.sources.landing import StreamSource, is_table, read_raw
from aforo.sources.tables import (
    ARCHIVES,
    CATALOG_LINES,
    DOWNLOADS,
    PAGES,
    POINT_FILES,
    POINTS,
    PORTALS,
    READINGS,
    SNAPSHOTS,
    read_parquet,
)
from aforo.storage import unique_name
from aforo.streaming import ingest, monitors, summaries
from aforo.traffic import (
    dashboard,
    exports,
    feed,
    geo,
    history,
    history_load,
    points,
    quality,
    realtime,
    views,
)
from aforo.traffic.live_tables import CurrentSnapshots, ReadingStore

# Maps each streaming job name to its job class and source table.
STREAMS = {
    "feed-ingest": (ingest.FeedIngest, SNAPSHOTS),
    "file-conversion": (ingest.FileConversion, DOWNLOADS),
    "deduplicate": (ingest.Deduplication, READINGS),
    "minute-summary": (summaries.MinuteSummary, READINGS),
    "district-traffic": (summaries.DistrictTraffic, READINGS),
    "top-points": (summaries.TopPoints, READINGS),
    "latest-state": (monitors.LatestState, READINGS),
    "validate": (monitors.QualityLog, READINGS),
    "point-outages": (monitors.PointOutages, READINGS),
}


def ingest_feed(
    spark: SparkSession, snapshots: str, output_dir: str, source_zone: str = "UTC"
) -> None:
    """Load XML snapshots into OUTPUT_DIR/readings."""
    feed.ingest_feed(
        read_raw(spark, SNAPSHOTS, snapshots), output_dir, source_zone=source_zone
    )


def report_feed(spark: SparkSession, snapshots: str, output_dir: str) -> DataFrame:
    """Write each snapshot's load status and any failure reason to OUTPUT_DIR/ingest_report."""
    return (
        feed.write_ingest_report(read_raw(spark, SNAPSHOTS, snapshots), output_dir)
        .groupBy("outcome")
        .count()
    )


def refresh_current(spark: SparkSession, snapshots: str, output_dir: str) -> DataFrame:
    """Refresh the live table with the latest valid snapshot for each zone."""
    return CurrentSnapshots(spark, output_dir).refresh(
        read_raw(spark, SNAPSHOTS, snapshots)
    )


def upsert_feed(
    spark: SparkSession, snapshots: str, output_dir: str, start_from: str | None = None
) -> DataFrame:
    """Upsert snapshots into the reading store, optionally reinitializing it from a readings table first."""
    store = ReadingStore(spark, output_dir)
    if start_from:
        store.initialize(READINGS.read(spark, start_from))
    return store.upsert(read_raw(spark, SNAPSHOTS, snapshots))


def ingest_points(
    spark: SparkSession,
    point_lists: str,
    output_dir: str,
    key_column: str | None = None,
    current_only: bool = False,
) -> None:
    """Load monthly CSV lists of points into OUTPUT_DIR/points."""
    key_candidates = [key_column] if key_column else points.KEY_COLUMN_CANDIDATES
    point_files_df = read_raw(spark, POINT_FILES, point_lists)
    points.ingest_points(
        point_files_df,
        output_dir,
        current_only=current_only,
        key_headings=key_candidates,
    )


def live(
    spark: SparkSession,
    snapshots: str,
    point_lists: str,
    output_dir: str,
    source_zone: str = "UTC",
) -> None:
    """Load the feed and the point lists, create the views and preview the enriched view."""
    realtime.run_live_flow(spark, snapshots, point_lists, output_dir, source_zone)


def validate(
    spark: SparkSession,
    readings: str,
    quarantine_dir: str | None = None,
    enforce: bool = False,
) -> None:
    """Run data quality checks on a Parquet table of readings; with --enforce, fail unless all pass."""
    readings_df = read_parquet(spark, readings)
    report_df = quality.build_check_report(readings_df)
    report_df.show()
    if quarantine_dir:
        quality.quarantine(readings_df, quarantine_dir)
    if enforce:
        quality.enforce_checks(report_df)


def load_history(
    spark: SparkSession,
    archives: str,
    output_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> None:
    """Load monthly ZIP archives (all by default) into OUTPUT_DIR/history."""
    history_load.load_months(
        read_raw(spark, ARCHIVES, archives), output_dir, year, month
    )


def report_history(spark: SparkSession, archives: str, output_dir: str) -> DataFrame:
    """Write each archive's load status and content summary to OUTPUT_DIR/load_report."""
    report_df = history_load.load_report(read_raw(spark, ARCHIVES, archives))
    return (
        PARQUET.write(report_df, output_dir, "load_report").groupBy("outcome").count()
    )


def backfill_history(spark: SparkSession, archives: str, output_dir: str) -> DataFrame:
    """Start or resume a backfill, extracting only missing and reissued archives."""
    return (
        history_load.Backfill(spark, output_dir)
        .run(read_raw(spark, ARCHIVES, archives))
        .groupBy("action")
        .count()
    )


def order_history(spark: SparkSession, table: str, output_dir: str) -> DataFrame:
    """Rewrite a Parquet history table, clustered by time, to a new directory under OUTPUT_DIR."""
    publish_table(
        spark, history.HISTORY_TABLE, table, read_parquet(spark, table).schema
    )
    return history.compute_daily_time_profile(
        history.cluster_by_time(spark, output_dir)
    ).orderBy("dia")


def export_summary(
    spark: SparkSession,
    table: str,
    output_dir: str,
    time: str = "fecha",
    key: str = "id",
) -> DataFrame:
    """Export a Parquet table's mean intensity and occupancy per time and point, as Parquet and CSV."""
    return history.export_summary(read_parquet(spark, table), output_dir, time, key)


def export_readings(
    spark: SparkSession, readings: str, output_dir: str, plain_text: bool = False
) -> DataFrame:
    """Export readings as gzipped CSV and JSON Lines, and as Parquet."""
    return exports.export_readings(
        READINGS.read(spark, readings).select(READINGS.columns), output_dir, plain_text
    )


def export_points(
    spark: SparkSession,
    readings: str,
    points_table: str,
    output_dir: str,
    utm_zone: int | None = None,
) -> DataFrame:
    """Export points as GeoJSON and GeoParquet; with --utm-zone, reproject to longitude and latitude."""
    return geo.export_points(
        READINGS.read(spark, readings),
        POINTS.read(spark, points_table),
        output_dir,
        utm_zone,
    )


def land_downloads(
    spark: SparkSession, table: str, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Store a Parquet table of downloads as files in OUTPUT_DIR, with a manifest of their URLs."""
    return (
        landing_area.land_downloads(DOWNLOADS.read(spark, table), output_dir, overwrite)
        .groupBy("outcome")
        .count()
    )


def republish_files(spark: SparkSession, downloads: str, output_dir: str) -> DataFrame:
    """Republish CSV files as comma-delimited UTF-8 with ISO dates and decimal points, and as typed Parquet."""
    return republishing.republish(read_raw(spark, DOWNLOADS, downloads), output_dir)


def convert_files(
    spark: SparkSession,
    downloads: str,
    output_dir: str,
    overwrite: bool = False,
    detect_charset: bool = False,
) -> DataFrame:
    """Convert CSV and ZIP files to Parquet, skipping those marked as completed in the ledger."""
    converter = Converter(spark, output_dir, detect_charset=detect_charset)
    ledger_df = converter.run(read_raw(spark, DOWNLOADS, downloads), overwrite)
    return ledger_df.groupBy("action", "status", "reason").count()


def convert_portal(
    spark: SparkSession,
    downloads: str,
    output_dir: str,
    catalog: str | None = None,
    start_url: str | None = None,
    allowed_hosts: str = "",
    portals: str | None = None,
    pages: str | None = None,
    max_pages: int = MAX_PAGES,
    overwrite: bool = False,
    detect_charset: bool = False,
) -> DataFrame:
    """Discover resources, convert them and write the inventory.

    For a single portal, pass a catalog file, a start URL or both. For multiple portals, pass --portals and --catalog.
    """
    if portals:
        portals_df = PORTALS.read(spark, portals)
    else:
        seed_url = lit(start_url).cast("string")
        hosts = array_append(split(lit(allowed_hosts), ","), url_authority(seed_url))
        portals_df = (
            spark.range(1)
            .toDF("portal_id")
            .withColumns({"start_url": seed_url, "allowed_hosts": hosts})
        )
    if catalog:
        catalog_df = (
            CATALOG_LINES.read(spark, catalog)
            if is_table(catalog)
            else read_catalog_file(spark, catalog, 0)
        )
    else:
        catalog_df = create_empty_df(spark, CATALOG_LINES.schema)
    graph = LinkGraph(
        PAGES.read(spark, pages) if pages else create_empty_df(spark, PAGES.schema)
    )
    discovery = Discovery(portals_df, catalog_df, graph, max_pages)
    inventory_df = convert_portals(
        discovery, downloads, output_dir, overwrite, detect_charset
    )
    return inventory_df.groupBy("source", "status", "reason").count()


def stream(
    spark: SparkSession,
    name: str,
    source: str,
    output_dir: str,
    points_table: str | None = None,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on all available data, or indefinitely at a trigger interval such as --every '5 minutes'.

    NAME is feed-ingest or file-conversion for raw files; for readings it is deduplicate, minute-summary,
    district-traffic, top-points, latest-state, validate or point-outages. Restarting a job with the
    same OUTPUT_DIR resumes it.
    """
    job_class, table = _resolve_choice(STREAMS, name, "stream")
    if job_class is not summaries.DistrictTraffic:
        job = job_class(spark, output_dir)
    elif points_table:
        job = job_class(spark, output_dir, POINTS.read(spark, points_table))
    else:
        raise MissingInputError(f"{name} needs --points-table")
    stream_source = StreamSource(spark, table, source, output_dir, files_per_batch)
    if every:
        poll_interval = spark.range(1).select(expr(f"INTERVAL {every}")).first()[0]
        with job.running(stream_source.stream, processingTime=every) as streaming_query:
            while not streaming_query.awaitTermination(poll_interval.total_seconds()):
                stream_source.look()
    else:
        job.catch_up(stream_source.stream)
    return job.result()


def refresh_dashboard(
    spark: SparkSession,
    output_dir: str,
    panels: str = ",".join(dashboard.PANELS),
    now: str | None = None,
    windows: str = "",
) -> None:
    """Compute the dashboard panels from the tables in OUTPUT_DIR, print them and write them to OUTPUT_DIR/dashboard.

    Uses live data if both the feed and the points are loaded, and otherwise falls back to the history table.
    """
    names = panels.split(",")
    try:
        window_end = datetime.fromisoformat(now) if now else None
        window_specs = [spec.rpartition("=") for spec in windows.split(",") if spec]
        lookbacks = {
            name: int(minutes)
            for panel, _, minutes in window_specs
            for name in ([panel] if panel else names)
        }
    except ValueError as error:
        raise JobError(f"cannot read --now or --windows: {error}") from error
    tables = _load_output_tables(spark, output_dir)
    if views.ENRICHED_VIEW in tables:
        window_end = window_end or feed.newest_fetch(spark, output_dir)
    # Use a unique view prefix so that catalog tables published from other output directories are ignored.
    prefix = f"loaded_{unique_name()}_"
    with temporary_views({prefix + name: df for name, df in tables.items()}):
        refreshed = dashboard.refresh(spark, names, window_end, lookbacks, prefix)
    for name, df in refreshed.panels.items():
        print(f"{name}, from {refreshed.source_name}")
        PARQUET.write(df, f"{output_dir}/dashboard", name).show(truncate=40)


def describe(name: str | None = None) -> None:
    """List the named queries, or print the full description of the query given by --name."""
    if name:
        print(inspect.getdoc(_resolve_choice(named_queries(), name, "query")))
        return
    for query_name, query_fn in sorted(named_queries().items()):
        print(f"{query_name:28}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    explain: bool = False,
) -> DataFrame:
    """Run a named query on the tables in DATA_DIR, and optionally save the result as parquet, csv or jsonl."""
    sink = _resolve_choice(OPEN_FORMATS, file_format, "file format")
    result_df = _resolve_choice(named_queries(), name, "query")(spark, data_dir)
    if explain:
        result_df.explain("formatted")
    if sink is CSV:
        array_columns = [
            field.name
            for field in result_df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        result_df = result_df.withColumns(
            {column: to_json(column) for column in array_columns}
        )
    return (
        sink.write(result_df, output_dir, f"{name}.{file_format}")
        if output_dir
        else result_df
    )


def sql(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run SQL on the tables that earlier jobs wrote to OUTPUT_DIR.

    Load jobs provide feed_readings, listed_points and history; the first two together also provide the views
    traffic_enriched and traffic_summary. Versioned tables, such as ledger, are named after their directories.
    """
    tables = {
        name: table.read()
        for name, table in open_versioned_tables(spark, output_dir).items()
    }
    if LEDGER_FOLDER in tables:
        tables[LEDGER_FOLDER] = Ledger(spark, output_dir).read()
    # Scope the temp views to this statement so they do not shadow tables from later loads.
    with temporary_views(tables | _load_output_tables(spark, output_dir)):
        return spark.sql(statement)


def list_superseded(spark: SparkSession, output_dir: str) -> None:
    """List superseded load and table version directories in OUTPUT_DIR; safe to delete while no job runs there."""
    old_versions = (
        table.superseded_folders()
        for table in open_versioned_tables(spark, output_dir).values()
    )
    for folder in chain(list_superseded_loads(spark, output_dir), *old_versions):
        print(folder)


JOBS = (
    ingest_feed,
    report_feed,
    refresh_current,
    upsert_feed,
    ingest_points,
    live,
    validate,
    load_history,
    report_history,
    backfill_history,
    order_history,
    export_summary,
    export_readings,
    export_points,
    land_downloads,
    convert_files,
    republish_files,
    convert_portal,
    stream,
    refresh_dashboard,
    describe,
    query,
    sql,
    list_superseded,
)


def _load_output_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the loaded tables by name, plus the enriched and summary views if readings and points both exist."""
    folder_names = {
        feed.READINGS_TABLE: feed.READINGS_FOLDER,
        points.POINTS_TABLE: points.POINTS_FOLDER,
        history.HISTORY_TABLE: "history",
    }
    folders = {
        name: resolve_load_folder(spark, output_dir, folder)
        for name, folder in folder_names.items()
    }
    tables = {
        name: read_parquet(spark, str(folder))
        for name, folder in folders.items()
        if folder.exists()
    }
    if feed.READINGS_TABLE in tables and points.POINTS_TABLE in tables:
        tables[views.ENRICHED_VIEW] = views.enriched(
            tables[feed.READINGS_TABLE], tables[points.POINTS_TABLE]
        )
        tables[views.SUMMARY_VIEW] = views.minute_summary(tables[feed.READINGS_TABLE])
    return tables


def _resolve_choice(choices: dict, name: str, label: str):
    if name not in choices:
        raise MissingInputError(
            f"there is no {label} named {name}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]
