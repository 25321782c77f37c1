"""Load the monthly history ZIP archives, either in a single run or as a resumable backfill.

A zone may republish a month. The highest ``archive_id`` that loads successfully is used, so a corrupt new
version never replaces a valid one. Older versions are read only if the latest fails to load.
"""

import logging
from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from aforo.errors import DataValidationError, EmptyInputError
from aforo.functions.numbers import parse_double, parse_integer
from aforo.functions.times import parse_time
from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.sinks.catalog import publish_table
from aforo.sinks.formats import PARQUET, format_partition_value
from aforo.sinks.time_ordered import (
    TimeProfile,
    sort_by_time,
    minute_column,
    minute_column_ddl,
    profile_columns,
)
from aforo.sinks.versioned import VersionedTable
from aforo.sources.content import has_content
from aforo.sources.csv_blocks import (
    find_first_header,
    is_overlong,
    extract_named_fields,
    read_csv_blocks,
    read_latest_with_header,
)
from aforo.sources.csv_text import SplitOptions
from aforo.sources.tables import HISTORY
from aforo.storage import Location, materialize, materialize_and_count, scratch_scope
from aforo.traffic.history import HISTORY_TABLE, TIME_HEADERS

log = logging.getLogger(__name__)

# Key shared by all versions of a zone's monthly file.
MONTH_FILE_KEY = ["zone_id", "file_name"]
# A backfill commits a batch of whole months once it reaches this many archives.
ARCHIVES_PER_BATCH = 2_000

_ARCHIVE_COLUMNS = ["archive_id", *MONTH_FILE_KEY, "archive_month"]
_DIAGNOSTIC_COLUMNS = ["problem", "entry_name", "time_column"]
_COUNT_COLUMNS = ["n_rows", "n_rejected", "n_no_time"]
_ROW_SCHEMA = (
    "archive_id bigint, record_no bigint, zone_id bigint, file_name string, archive_month date, "
    f"{HISTORY.schema}, ts timestamp_ntz, {minute_column_ddl('ts')}"
)
_MANIFEST_SCHEMA = "archive_id bigint, zone_id bigint, file_name string, loads boolean"
_EMPTY_PROFILE = TimeProfile(0, None, None)
_CSV_SPLIT_OPTIONS = SplitOptions(lambda header: ";", first_entry_only=True)
_NUM_RECENT_VERSIONS = 4


def load_report(archives: DataFrame) -> DataFrame:
    """Report each archive's load outcome, ZIP entry, time column, row counts and time range."""
    outcome = (
        when(col("loads"), "loaded")
        .when(col("entry_name").isNotNull(), "no_time_column")
        .when(col("problem") == "no_csv", "no_csv")
        .otherwise("unreadable")
    )
    blocks = read_csv_blocks(
        _filter_archives_with_content(archives),
        _ARCHIVE_COLUMNS,
        lit(True),
        _CSV_SPLIT_OPTIONS,
    )
    summaries = _summarize_archives(_parse_blocks(blocks)).drop(*MONTH_FILE_KEY)
    report = archives.join(summaries, "archive_id", "left").fillna(0, _COUNT_COLUMNS)
    return report.select(
        "archive_id",
        *MONTH_FILE_KEY,
        outcome.alias("outcome"),
        "entry_name",
        "time_column",
        *_COUNT_COLUMNS,
        "ts_min",
        "ts_max",
    )


@scratch_scope()
def load_months(
    archives: DataFrame,
    output_dir: str,
    year: int | None = None,
    month: int | None = None,
    table_name: str = HISTORY_TABLE,
) -> DataFrame:
    """Load the archives into ``history``, optionally filtered by year or month, and return the whole table.

    The table is partitioned by ``archive_month`` and each partition is sorted by time. Loading a zone's month
    fully replaces its previous version; other zones and months are preserved.
    """
    for filter_value, date_part in ((year, F.year), (month, F.month)):
        if filter_value is not None:
            archives = archives.filter(date_part(_archive_month()) == filter_value)
    records = _read_latest_valid_archives(
        archives, archives.select("archive_id", *MONTH_FILE_KEY)
    )
    valid_archives = _summarize_archives(records).filter("loads")
    expected = _collect_monthly_profiles(valid_archives)
    if not expected:
        raise EmptyInputError("no archive holds a CSV with a time column")

    spark = archives.sparkSession
    path = f"{output_dir}/history"
    rows = _select_valid_rows(records)
    if Location(spark, path).exists():
        stored = (
            spark.read.schema(rows.schema).parquet(path).filter(_in_months(expected))
        )
        retained = materialize(
            lookup_join(
                stored,
                valid_archives.select(MONTH_FILE_KEY),
                MONTH_FILE_KEY,
                "left_anti",
            ),
            "other-zones",
        )
        retained_profiles = retained.groupBy("archive_month").agg(
            *profile_columns("ts")
        )
        rows, expected = rows.unionByName(retained), _collect_monthly_profiles(
            retained_profiles.union(valid_archives.select(retained_profiles.columns))
        )

    sorted_rows = sort_by_time(rows, "ts", "archive_month")
    sorted_rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="archive_month"
    )
    # Dynamic partition overwrite skips months that were reloaded with no rows, so clear those explicitly.
    for empty_month in (
        archive_month
        for archive_month, profile in expected.items()
        if profile == _EMPTY_PROFILE
    ):
        PARQUET.write(
            sorted_rows.drop("archive_month").limit(0),
            path,
            f"archive_month={format_partition_value(empty_month)}",
        )

    table = publish_table(spark, table_name, path, sorted_rows.schema, "archive_month")
    _validate_written_months(table, expected)
    return table


def _validate_written_months(
    table: DataFrame, expected: dict[date | None, TimeProfile]
) -> None:
    actual = _collect_monthly_profiles(
        table.filter(_in_months(expected))
        .groupBy("archive_month")
        .agg(*profile_columns("ts"))
    )
    for month, profile in expected.items():
        if actual.get(month, _EMPTY_PROFILE) != profile:
            raise DataValidationError(
                f"the month {month} was stored with {actual.get(month)} instead of {profile}"
            )
        log.info("Loaded the month %s: %d rows, from %s to %s", month, *profile)


def _collect_monthly_profiles(profiles: DataFrame) -> dict[date | None, TimeProfile]:
    totals = profiles.groupBy("archive_month").agg(
        F.sum("n_rows"), F.min("ts_min"), F.max("ts_max")
    )
    return {month: TimeProfile(*profile) for month, *profile in totals.collect()}


def _in_months(months: Collection[date | None]) -> Column:
    month = col("archive_month")
    return month.isin(list(filter(None, months))) | (
        month.isNull() & lit(None in months)
    )


class Backfill:
    """Resumable backfill of a history table, tracked by a persistent manifest of processed archives.

    Work is committed in batches of whole months, so an interruption loses at most one batch. Rows are committed
    before the manifest (``record``). If a run stops between the two commits, the next run reprocesses the same
    archives and overwrites their rows idempotently.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        wave_archives: int = ARCHIVES_PER_BATCH,
    ):
        self.table = VersionedTable(
            spark, f"{output_dir}/backfill", _ROW_SCHEMA, col("archive_month")
        )
        self.record = VersionedTable(
            spark, f"{output_dir}/backfill_record", _MANIFEST_SCHEMA
        )
        self._wave_archives = wave_archives

    def run(self, archives: DataFrame) -> DataFrame:
        """Load the monthly files that the manifest shows as missing or outdated; report the action taken per file."""
        manifest = self.record.read()
        previously_loaded = materialize(
            _get_loaded_archive_ids(manifest, "first_archive_id"), "loaded-before"
        )
        unprocessed = archives.select("archive_id", *MONTH_FILE_KEY).join(
            manifest, "archive_id", "left_anti"
        )
        pending = lookup_join(unprocessed, previously_loaded, MONTH_FILE_KEY).filter(
            col("first_archive_id").isNull()
            | (col("archive_id") > col("first_archive_id"))
        )
        with scratch_scope():
            pending = materialize(
                pending.select(
                    "archive_id",
                    *MONTH_FILE_KEY,
                    _archive_month().alias("archive_month"),
                ),
                "due",
            )
            for months in self._waves(pending):
                self._load(archives, pending.filter(_in_months(months)))
        return self._report(archives, previously_loaded)

    def _waves(self, pending: DataFrame) -> Iterator[list[date | None]]:
        months, n_archives = [], 0
        for month, count in sorted(
            pending.groupBy("archive_month").count().collect(),
            key=lambda row: row[0] or date.max,
        ):
            months.append(month)
            n_archives += count
            if n_archives >= self._wave_archives:
                yield months
                months, n_archives = [], 0
        if months:
            yield months

    @scratch_scope()
    def _load(self, archives: DataFrame, pending: DataFrame) -> None:
        records = _read_latest_valid_archives(archives, pending)
        summaries = materialize(_summarize_archives(records), "examined")

        def replace_month_files(
            stored: DataFrame, valid_archives: DataFrame
        ) -> DataFrame:
            retained = lookup_join(
                stored.drop(minute_column("ts")),
                valid_archives.select(MONTH_FILE_KEY),
                MONTH_FILE_KEY,
                "left_anti",
            )
            return sort_by_time(
                retained.unionByName(_select_valid_rows(records)), "ts", "archive_month"
            )

        self.table.merge(summaries.filter("loads"), replace_month_files)
        self.record.append(summaries)

    def _report(self, archives: DataFrame, previously_loaded: DataFrame) -> DataFrame:
        previous_id = col("first_archive_id")
        current_id = col("final_archive_id")
        action = (
            when(current_id.isNull(), "missing")
            .when(previous_id.isNull(), "added")
            .when(previous_id == current_id, "kept")
        )
        return (
            archives.select(MONTH_FILE_KEY)
            .distinct()
            .join(previously_loaded, MONTH_FILE_KEY, "left")
            .join(
                _get_loaded_archive_ids(self.record.read(), "final_archive_id"),
                MONTH_FILE_KEY,
                "left",
            )
            .withColumn("action", action.otherwise("replaced"))
            .join(
                self.table.read().groupBy(MONTH_FILE_KEY).agg(*profile_columns("ts")),
                MONTH_FILE_KEY,
                "left",
            )
            .fillna(0, ["n_rows"])
        )


def _get_loaded_archive_ids(manifest: DataFrame, alias: str) -> DataFrame:
    return (
        manifest.filter("loads")
        .groupBy(MONTH_FILE_KEY)
        .agg(F.max("archive_id").alias(alias))
    )


def _archive_month() -> Column:
    month_and_year = regexp_extract("file_name", r"(?<!\d)\d\d-(?!0000)\d{4}(?!\d)", 0)
    return regexp_replace(month_and_year, "(.+)-(.+)", "$2-$1").try_cast("date")


def _read_latest_valid_archives(
    archives: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the records of each monthly file's latest valid candidate, plus one row per newer invalid candidate.

    A monthly file's versions are tried in a single task, so only the most recent few are sent to it unless all fail.
    """

    def read_records(selected: DataFrame) -> DataFrame:
        files = _filter_archives_with_content(
            semi_join_by_id(archives, selected, "archive_id")
        )
        blocks = read_latest_with_header(
            files, _ARCHIVE_COLUMNS, MONTH_FILE_KEY, TIME_HEADERS, _CSV_SPLIT_OPTIONS
        )
        return materialize(_parse_blocks(blocks), "history-records")

    is_recent = (
        row_number().over(
            Window.partitionBy(MONTH_FILE_KEY).orderBy(desc("archive_id"))
        )
        <= _NUM_RECENT_VERSIONS
    )
    versions = candidates.withColumn("is_recent", is_recent)
    versions, n_older = materialize_and_count(
        versions, "issues", only=~col("is_recent")
    )
    records = read_records(versions.filter("is_recent"))
    if not n_older:
        return records
    loaded_keys = _summarize_archives(records).filter("loads").select(MONTH_FILE_KEY)
    return records.union(
        read_records(
            lookup_join(
                versions.filter(~col("is_recent")),
                loaded_keys,
                MONTH_FILE_KEY,
                "left_anti",
            )
        )
    )


def _filter_archives_with_content(archives: DataFrame) -> DataFrame:
    return archives.filter(has_content(archives)).withColumn(
        "archive_month", _archive_month()
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse CSV blocks into typed records. An archive with no records yields one row with a null ``fits``."""
    blocks = blocks.withColumn("time_column", find_first_header(*TIME_HEADERS))
    header_mapping = {name: lit(name) for name in HISTORY.columns} | {
        "fecha": col("time_column")
    }
    typed = extract_named_fields(
        blocks, [*_ARCHIVE_COLUMNS, *_DIAGNOSTIC_COLUMNS], header_mapping, outer=True
    ).withColumns(
        {
            "id": parse_integer(col("id")),
            "periodo_integracion": parse_integer(col("periodo_integracion"), "int"),
            **{
                name: parse_double(col(name))
                for name in ("intensidad", "ocupacion", "carga", "vmed")
            },
            "ts": parse_time(col("fecha")),
            "fits": ~is_overlong(),
        }
    )
    return typed.drop("fields", "n_columns")


def _summarize_archives(records: DataFrame) -> DataFrame:
    is_loadable = col("time_column").isNotNull()
    is_valid_row = col("fits")
    ts = col("ts")
    return records.groupBy(*_ARCHIVE_COLUMNS, *_DIAGNOSTIC_COLUMNS).agg(
        is_loadable.alias("loads"),
        count_if(is_loadable & is_valid_row).alias("n_rows"),
        count_if(is_loadable & ~is_valid_row).alias("n_rejected"),
        count_if(is_loadable & is_valid_row & ts.isNull()).alias("n_no_time"),
        F.min(when(is_valid_row, ts)).alias("ts_min"),
        F.max(when(is_valid_row, ts)).alias("ts_max"),
    )


def _select_valid_rows(records: DataFrame) -> DataFrame:
    return records.filter("fits").select(
        "archive_id",
        "record_no",
        *MONTH_FILE_KEY,
        "archive_month",
        *HISTORY.columns,
        "ts",
    )
