"""Queries that publish the loaded data for dashboards and SQL users. Each query uses its own database."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.errors import EmptyInputError
from aforo.sinks.catalog import create_unique_database, qualify_name
from aforo.sinks.formats import PARQUET
from aforo.sources.tables import HISTORY, POINT_FILES, POINTS, READINGS, SNAPSHOTS
from aforo.storage import scratch_folder
from aforo.traffic import dashboard, feed, history, points, recent, views
from aforo.traffic.realtime import run_live_flow


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard panels twice: first with only the history, then after loading the live feed.

    The dashboard selects its source based on availability, so it is never blank. All panels are returned in one
    DataFrame, identified by ``source_name`` and ``panel``.
    """
    output_dir = scratch_folder(spark, "dashboard")
    database = create_unique_database(spark, output_dir)
    history.write_time_sorted_history(
        HISTORY.load(spark, data_dir),
        output_dir,
        qualify_name(database, history.HISTORY_TABLE),
    )
    history_panels = dashboard.refresh(spark, name_prefix=f"{database}.")

    run_live_flow(
        spark,
        SNAPSHOTS.path_in(data_dir),
        POINT_FILES.path_in(data_dir),
        output_dir,
        database=database,
    )
    last_fetched_at = recent.get_latest_timestamp(SNAPSHOTS.load(spark, data_dir))
    live_panels = dashboard.refresh(
        spark, now=last_fetched_at, name_prefix=f"{database}."
    )
    return history_panels.as_one_table(spark).union(live_panels.as_one_table(spark))


def shared_views_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both traffic views once, reload their base tables, and report control totals from another session.

    That session defines nothing and queries the views by name after publishing, after reloading the readings, and
    after reloading the points. A reload with empty input leaves the table unchanged.
    """
    output_dir = scratch_folder(spark, "shared")
    database = create_unique_database(spark, output_dir)
    reader_session = spark.newSession()
    readings_table, points_table = (
        qualify_name(database, name)
        for name in (feed.READINGS_TABLE, points.POINTS_TABLE)
    )

    def snapshot_totals(stage: str) -> DataFrame:
        totals = views.compute_hourly_control_totals(reader_session, database).select(
            lit(stage).alias("stage"), "*"
        )
        return PARQUET.read(
            spark,
            f"{output_dir}/{stage}",
            PARQUET.write(totals, output_dir, stage).schema,
        )

    feed.store_readings(READINGS.load(spark, data_dir), output_dir, readings_table)
    points.store_points(POINTS.load(spark, data_dir), output_dir, points_table)
    views.publish_views(spark, database)
    stage_totals = [snapshot_totals("published")]
    with suppress(EmptyInputError):
        feed.ingest_feed(SNAPSHOTS.load(spark, data_dir), output_dir, readings_table)
    stage_totals.append(snapshot_totals("new_readings"))
    with suppress(EmptyInputError):
        points.ingest_points(
            POINT_FILES.load(spark, data_dir),
            output_dir,
            points_table,
            current_only=True,
        )
    return reduce(DataFrame.union, [*stage_totals, snapshot_totals("new_points")])
