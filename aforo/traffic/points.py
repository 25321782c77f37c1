"""Measurement points: monthly list ingestion, change detection, and join key auditing against readings."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    regexp_extract,
    struct,
    trim,
    when,
)

from aforo.errors import EmptyInputError
from aforo.functions.text import is_full_match
from aforo.operators.columns import create_empty_df
from aforo.operators.joins import lookup_join
from aforo.operators.latest import max_per_key
from aforo.sinks.catalog import publish_table
from aforo.sinks.reloads import resolve_load_folder, reloading
from aforo.sources.content import has_content
from aforo.sources.csv_blocks import (
    find_first_header,
    is_overlong,
    extract_named_fields,
    read_csv_blocks,
)
from aforo.sources.csv_text import SplitOptions
from aforo.sources.tables import POINTS
from aforo.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

POINTS_TABLE = "listed_points"
POINTS_FOLDER = "points"
POINT_ATTRIBUTES = ["descripcion", "cod_cent", "distrito", "barrio"]
# Candidate header names for the point id column, in priority order.
KEY_COLUMN_CANDIDATES = ("id", "idelem")


def listed_points(
    point_files: DataFrame, key_headings: Sequence[str] = KEY_COLUMN_CANDIDATES
) -> DataFrame:
    """Return one typed row per record from every point list with a key column. Codes remain strings."""
    return _select_valid_points(_parse_point_lists(point_files, key_headings))


def build_point_list_report(
    point_files: DataFrame, key_headings: Sequence[str] = KEY_COLUMN_CANDIDATES
) -> DataFrame:
    """Report each list's load outcome, key column, and counts of accepted, rejected and null-id records."""
    counts = (
        _parse_point_lists(point_files, key_headings)
        .groupBy("list_id", "key_column")
        .agg(
            count_if(~is_overlong()).alias("n_rows"),
            count_if(is_overlong()).alias("n_rejected"),
            count_if(~is_overlong() & col("id").isNull()).alias("n_no_id"),
        )
    )
    has_key_column = col("key_column").isNotNull()
    outcome = (
        when(has_key_column, "loaded")
        .when(col("n_rows").isNull(), "no_payload")
        .otherwise("no_key_column")
    )
    return point_files.join(counts, "list_id", "left").select(
        "list_id",
        "zone_id",
        "file_name",
        outcome.alias("outcome"),
        "key_column",
        *(
            when(has_key_column, col(name)).otherwise(0).alias(name)
            for name in ("n_rows", "n_rejected", "n_no_id")
        ),
    )


def _parse_point_lists(
    point_files: DataFrame, key_headings: Sequence[str]
) -> DataFrame:
    month = regexp_extract("file_name", r"(?<!\d)(?!0000)\d{4}-\d\d(?!\d)", 0).try_cast(
        "date"
    )
    files = point_files.filter(has_content(point_files)).withColumn("list_month", month)
    passthrough_cols = ["list_id", "zone_id", "list_month"]
    blocks = read_csv_blocks(
        files, passthrough_cols, lit(False), SplitOptions(_detect_delimiter)
    )
    header_mapping = {
        "id": col("key_column"),
        **{name: lit(name) for name in POINT_ATTRIBUTES},
    }
    keyed_blocks = blocks.withColumn("key_column", find_first_header(*key_headings))
    trimmed_id = trim("id")
    return extract_named_fields(
        keyed_blocks, [*passthrough_cols, "key_column"], header_mapping, outer=True
    ).withColumn(
        "id", when(is_full_match(trimmed_id, r"\d+"), trimmed_id.try_cast("bigint"))
    )


def _select_valid_points(records: DataFrame) -> DataFrame:
    valid_df = records.filter(col("key_column").isNotNull() & ~is_overlong())
    return valid_df.select(
        "list_id",
        col("record_no").cast("int"),
        "zone_id",
        "list_month",
        "id",
        *POINT_ATTRIBUTES,
    )


def _detect_delimiter(header: str) -> str:
    return ";" if ";" in header else ","


def get_current_points(points: DataFrame) -> DataFrame:
    """Return the rows of each zone's latest list. ``points`` is scanned more than once."""
    latest_lists = max_per_key(points, ["zone_id"], ["list_month", "list_id"]).select(
        "list_id"
    )
    return lookup_join(points, latest_lists, ["list_id"], "left_semi")


@scratch_scope()
def ingest_points(
    point_files: DataFrame,
    output_dir: str,
    table_name: str = POINTS_TABLE,
    current_only: bool = False,
    key_headings: Sequence[str] = KEY_COLUMN_CANDIDATES,
) -> DataFrame:
    """Parse all point lists, or only each zone's latest, and write them with :func:`store_points`.

    Lists without a key column are skipped with a warning; :func:`build_point_list_report` identifies them.
    """
    skip_metrics = Observation()
    is_keyless = col("key_column").isNull() & (col("record_no") == 1)
    records = _parse_point_lists(point_files, key_headings).observe(
        skip_metrics, count_if(is_keyless).alias("n_lists")
    )
    points = _select_valid_points(records)
    if current_only:
        points = get_current_points(materialize(points, "points"))
    table = store_points(points, output_dir, table_name)
    if skip_metrics.get["n_lists"]:
        log.warning(
            "Left out %d list(s) without a column %s",
            skip_metrics.get["n_lists"],
            " or ".join(key_headings),
        )
    return table


def store_points(
    points: DataFrame, output_dir: str, table_name: str = POINTS_TABLE
) -> DataFrame:
    """Overwrite the ``points`` folder with the given points and publish it as a table.

    The previous load is preserved on failure. Raises :class:`EmptyInputError` if there are no points.
    """
    spark = points.sparkSession
    with reloading(spark, output_dir, POINTS_FOLDER) as folder:
        points.write.parquet(str(folder))
        n_points = spark.read.schema(points.schema).parquet(str(folder)).count()
        if not n_points:
            raise EmptyInputError("no list has a key column and a point")
    log.info("Loaded %d points into %s", n_points, table_name)
    return publish_table(
        spark, table_name, f"{output_dir}/{POINTS_FOLDER}", points.schema
    )


def publish_stored_points(
    spark: SparkSession, output_dir: str, table_name: str = POINTS_TABLE
) -> DataFrame:
    """Publish the most recently loaded points as a table, or an empty table if nothing has been loaded."""
    folder = resolve_load_folder(spark, output_dir, POINTS_FOLDER)
    if not folder.exists():
        create_empty_df(spark, POINTS.schema).write.parquet(str(folder))
    return publish_table(
        spark, table_name, str(folder), spark.read.parquet(str(folder)).schema
    )


def compute_monthly_changes(points: DataFrame) -> DataFrame:
    """Diff each zone's monthly list against its previous one and return the added, removed and changed points."""
    # Keep null ids until each month's list is selected: a list still counts even if none of its ids can be parsed.
    entries = max_per_key(
        points.filter(col("list_month").isNotNull()),
        ["zone_id", "list_month", "list_id", "id"],
        ["record_no", *POINT_ATTRIBUTES],
    )
    entries = materialize(entries, "list-entries")
    zone_window = Window.partitionBy("zone_id").orderBy("list_month")
    monthly_lists = (
        entries.groupBy("zone_id", "list_month")
        .agg(F.max("list_id").alias("list_id"))
        .select(
            "list_id",
            lag("list_month").over(zone_window).alias("before"),
            lead("list_month").over(zone_window).alias("after"),
        )
    )

    # Each entry appears in two diffs: as the new side for its own month, and as the old
    # side for the zone's next list.
    diff_sides = array(
        _diff_side_struct("list_month", "before", is_new=True),
        _diff_side_struct("after", "list_month", is_new=False),
    )
    diff_df = (
        lookup_join(
            entries.filter(col("id").isNotNull()), monthly_lists, ["list_id"], "inner"
        )
        .select(
            "zone_id",
            "id",
            struct(*POINT_ATTRIBUTES).alias("entry"),
            inline(diff_sides),
        )
        .filter(col("list_month").isNotNull())
        .groupBy("zone_id", "list_month", "id", "previous_month")
        .agg(
            F.max(when(col("is_new"), col("entry"))).alias("new"),
            F.max(when(~col("is_new"), col("entry"))).alias("old"),
        )
    )
    new, old = col("new"), col("old")
    return diff_df.filter(~new.eqNullSafe(old)).select(
        "zone_id",
        "list_month",
        "id",
        "previous_month",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        *(coalesce(new, old)[name].alias(name) for name in POINT_ATTRIBUTES),
    )


def _diff_side_struct(month_col: str, previous_month_col: str, is_new: bool) -> Column:
    return struct(
        col(month_col).alias("list_month"),
        col(previous_month_col).alias("previous_month"),
        lit(is_new).alias("is_new"),
    )


def audit_join_keys(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Report whether each id is unlisted, has no readings or is duplicated, and count the extra rows from join fan-out."""
    reading_stats = readings.groupBy(col("idelem").alias("id")).agg(
        count("*").alias("n_readings"), F.max("fetched_at").alias("last_fetched_at")
    )
    point_counts = points.groupBy("id").agg(count("*").alias("n_listed"))
    key_stats = (
        reading_stats.join(point_counts, "id", "full")
        .filter(col("id").isNotNull())
        .fillna(0, ["n_readings", "n_listed"])
    )
    n_readings = col("n_readings")
    n_listed = col("n_listed")
    finding = (
        when(n_listed == 0, "unlisted")
        .when(n_readings == 0, "silent")
        .when(n_listed > 1, "listed_twice")
    )
    return key_stats.select(
        "id",
        finding.otherwise("ok").alias("finding"),
        n_readings,
        n_listed,
        (n_readings * greatest(n_listed - 1, lit(0))).alias("n_extra_rows"),
        "last_fetched_at",
    )
