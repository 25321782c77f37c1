"""Tables updated incrementally from new snapshots. Updates are idempotent and order-independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, to_date, unix_date, when

from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.operators.latest import max_per_key
from aforo.session import run_concurrently
from aforo.sinks.versioned import VersionedTable
from aforo.sources.content import http_failed
from aforo.sources.feed_xml import FEED_READINGS_SCHEMA, feed_readings
from aforo.storage import materialize, scratch_scope
from aforo.traffic.readings import READING_KEY, VERSION_ORDER, deduplicate, has_key

_SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]
# Days this far apart share a partition, which caps the number of partitions that faulty clocks can create.
_DAY_PARTITIONS = 1024


class CurrentSnapshots:
    """Table of the readings from each zone's latest valid snapshot."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = VersionedTable(
            spark, f"{output_dir}/current", FEED_READINGS_SCHEMA
        )

    @scratch_scope()
    def refresh(self, snapshots: DataFrame) -> DataFrame:
        """Replace the rows of every zone that has a newer snapshot with readings; return the table.

        Only each zone's latest snapshot is parsed, falling back to earlier ones if it yields no readings.
        """
        stored = self.table.read()
        current_versions = stored.groupBy("zone_id").agg(
            F.max(struct(*_SNAPSHOT_ORDER)).alias("in_use")
        )
        successful_fetches = snapshots.filter(~http_failed()).select(
            "zone_id", *_SNAPSHOT_ORDER
        )
        newer_snapshots = lookup_join(
            successful_fetches, current_versions, ["zone_id"]
        ).filter(col("in_use").isNull() | (struct(*_SNAPSHOT_ORDER) > col("in_use")))

        def parse_snapshots(selected: DataFrame) -> DataFrame:
            return materialize(
                feed_readings(semi_join_by_id(snapshots, selected, "snapshot_id")),
                "readings",
            )

        latest = parse_snapshots(_get_latest_snapshot_ids(newer_snapshots))
        fallback = parse_snapshots(_exclude_zones(newer_snapshots, latest))
        updates = latest.unionByName(
            lookup_join(
                fallback,
                _get_latest_snapshot_ids(fallback),
                ["snapshot_id"],
                "left_semi",
            )
        )
        self.table.replace(updates.unionByName(_exclude_zones(stored, updates)))
        return self.table.read()


def _get_latest_snapshot_ids(df: DataFrame) -> DataFrame:
    return max_per_key(df, ["zone_id"], _SNAPSHOT_ORDER).select("snapshot_id")


def _exclude_zones(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return lookup_join(
        df, excluded.select("zone_id").distinct(), ["zone_id"], "left_anti"
    )


class ReadingStore:
    """Table of each reading's latest version, partitioned by day so that a merge rewrites only affected partitions.

    ``origin`` records the source of each key: the initial load ('stored'), a merge ('inserted'), or both
    ('matched').
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.keyless = VersionedTable(
            spark, f"{output_dir}/keyless", FEED_READINGS_SCHEMA, to_date("fetched_at")
        )
        self.table = VersionedTable(
            spark,
            f"{output_dir}/store",
            "idelem bigint, fecha_hora timestamp_ntz, intensidad double, ocupacion double, "
            "nivel_servicio double, fetched_at timestamp_ntz, origin string",
            partition=pmod(unix_date(to_date("fecha_hora")), lit(_DAY_PARTITIONS)),
        )

    def initialize(self, readings: DataFrame) -> None:
        """Overwrite the table with a deduplicated initial load of existing readings."""
        self.table.replace(deduplicate(readings).withColumn("origin", lit("stored")))

    @scratch_scope()
    def upsert(self, snapshots: DataFrame) -> DataFrame:
        """Upsert the snapshots' readings and return the table. Readings without a key go to ``keyless``."""
        incoming = materialize(feed_readings(snapshots), "readings")
        keyed = incoming.filter(has_key()).select(
            *READING_KEY, *VERSION_ORDER, lit("inserted").alias("origin")
        )
        run_concurrently(
            snapshots.sparkSession,
            lambda: self.keyless.merge(incoming.filter(~has_key()), _union_distinct),
            lambda: self.table.merge(keyed, _merge_latest_versions),
        )
        return self.table.read()


def _union_distinct(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.unionByName(incoming).distinct()


def _merge_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    origin = when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "matched"
    )
    return max_per_key(
        stored.unionByName(incoming), READING_KEY, VERSION_ORDER, origin.alias("origin")
    )
