"""Tests for the jobs that ingest, upsert, validate and publish the live feed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, raise_error

from aforo.errors import DataValidationError, MissingInputError, EmptyInputError
from aforo.session import temporary_settings
from aforo.sinks.catalog import publish_view
from aforo.sources.tables import POINT_FILES, POINTS, READINGS, SNAPSHOTS
from aforo.storage import Location
from aforo.traffic import dashboard, maps, quality, recent, views
from aforo.traffic.feed import READINGS_TABLE, ingest_feed, newest_fetch, store_readings
from aforo.traffic.live_tables import CurrentSnapshots, ReadingStore
from aforo.traffic.points import (
    POINTS_TABLE,
    ingest_points,
    publish_stored_points,
    store_points,
)
from aforo.traffic.realtime import run_live_flow
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    counting_jobs,
    make_feed_xml,
    get_file_stats,
    write_landing_files,
    count_scanned_rows,
    stop,
    make_table_df,
    values,
)


def make_snapshot(snapshot_id, minute, *readings, zone_id=1):
    return {
        "snapshot_id": snapshot_id,
        "zone_id": zone_id,
        "fetched_at": at(minute),
        "payload": make_feed_xml(*readings),
    }


def reading(idelem, intensity="", minute=0):
    return {"idelem": idelem, "fecha_hora": at(minute), "intensidad": intensity}


def test_ingest_feed_overwrites_table_unless_input_has_no_readings(spark, out, caplog):
    caplog.set_level("INFO", "aforo")
    empty_snapshots = [{"payload": "<pms/>"}] * 100
    ingest_feed(make_table_df(spark, SNAPSHOTS, [make_snapshot(1, 0, reading(1))]), out)
    ingest_feed(
        make_table_df(
            spark,
            SNAPSHOTS,
            [*empty_snapshots, make_snapshot(101, 5, reading(2), reading(3, minute=5))],
        ),
        out,
    )
    assert (
        "Loaded 2 readings into feed_readings; the newest is from 2025-07-08 12:05:00"
        in caplog.text
    )

    stats_before = get_file_stats(out)
    with pytest.raises(EmptyInputError):
        ingest_feed(make_table_df(spark, SNAPSHOTS, empty_snapshots), out)
    assert get_file_stats(out) == stats_before
    assert values(spark.table(READINGS_TABLE), "idelem") == [2, 3]


def test_point_files_without_key_column_are_skipped_with_warning(spark, out, caplog):
    point_files = [
        {"file_name": "a.csv", "payload": text}
        for text in ("code;cod_cent\n1;007\n", "id;cod_cent\n2;8\n3;9\n")
    ]
    points = ingest_points(
        make_table_df(spark, POINT_FILES, point_files), out, key_headings=["code"]
    )
    assert values(points, "id", "cod_cent") == [(1, "007")]
    assert "Left out 1 list(s) without a column code" in caplog.text


def test_failed_or_empty_reload_leaves_tables_readable(spark, out):
    ingest_feed(make_table_df(spark, SNAPSHOTS, [make_snapshot(1, 0, reading(1))]), out)
    ingest_points(
        make_table_df(
            spark, POINT_FILES, [{"file_name": "a.csv", "payload": "id\n1\n"}]
        ),
        out,
    )
    stats_before = get_file_stats(out)
    with pytest.raises(EmptyInputError):
        ingest_points(
            make_table_df(
                spark, POINT_FILES, [{"file_name": "a.csv", "payload": "no key\n2\n"}]
            ),
            out,
        )
    failing_df = (
        make_table_df(spark, READINGS, [{}])
        .repartition(1)
        .filter(raise_error("lost the source").isNull())
    )
    with pytest.raises(Exception, match="lost the source"):
        store_readings(failing_df, out)
    assert get_file_stats(out) == stats_before
    assert (
        values(spark.table(READINGS_TABLE), "idelem")
        == values(spark.table(POINTS_TABLE), "id")
        == [1]
    )


def test_previous_load_is_restored_after_crash_between_renames(spark, out, monkeypatch):
    store_points(make_table_df(spark, POINTS, [{"id": 1}]), out)
    side_effects = [stop, Location.move_to]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Location,
            "move_to",
            lambda source, target: side_effects.pop()(source, target),
        )
        store_points(make_table_df(spark, POINTS, [{"id": 2}]), out)
    assert values(publish_stored_points(spark, out), "id") == [1]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_enriched_view_is_lazy_and_reflects_new_points(spark, out, threshold):
    readings = store_readings(make_table_df(spark, READINGS, [{"idelem": 2}]), out)
    points = store_points(make_table_df(spark, POINTS, [{"id": 1}]), out)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        with counting_jobs(spark) as n_jobs:
            publish_view(views.enriched(readings, points), "own_view")
            views.publish_views(spark)
        assert n_jobs() == 0
        spark.sql(f"INSERT INTO {POINTS_TABLE} (id, barrio) VALUES (2, 'Ribera')")
        for view in ("own_view", views.ENRICHED_VIEW):
            assert values(spark.table(view), "barrio") == ["Ribera"]


def test_persistent_views_match_dataframe_functions(spark, awkward_dir, out):
    readings = store_readings(READINGS.load(spark, awkward_dir), out)
    points = store_points(POINTS.load(spark, awkward_dir), out)
    views.publish_views(spark)
    assert_same_rows(
        spark.newSession().table(views.ENRICHED_VIEW), views.enriched(readings, points)
    )
    assert_same_rows(
        spark.newSession().table(views.SUMMARY_VIEW), views.minute_summary(readings)
    )


def test_recent_window_query_skips_most_stored_rows(spark, out):
    rows = [
        {"idelem": 1, "fecha_hora": at(-n / 20), "fetched_at": at(-n / 20)}
        for n in range(100_000)
    ]
    with temporary_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        store_readings(make_table_df(spark, READINGS, rows), out)
    store_points(make_table_df(spark, POINTS, [{"id": 1}]), out)
    views.publish_views(spark)
    (series,) = dashboard.refresh(
        spark, ["minute_intensity_series"], newest_fetch(spark, out)
    ).panels.values()
    assert sum(values(series, "n_rows")) == 2401 and count_scanned_rows(series) < 5000


def test_large_load_bounds_partition_size_and_restores_session_config(
    spark, bulky_dir, out
):
    readings = READINGS.load(spark, bulky_dir)
    original_settings = spark.conf.getAll
    table = store_readings(readings, out)
    bytes_per_file = table.groupBy("_metadata.file_path").agg(
        F.sum(length("descripcion")).alias("n_bytes")
    )
    assert max(values(bytes_per_file, "n_bytes")) <= 8 << 20
    assert_same_rows(readings, table)
    assert spark.conf.getAll == original_settings


def test_live_flow_from_landed_files_is_idempotent(spark, tmp_path, out):
    files = {
        "a.xml": make_feed_xml(reading(1, 100), reading(2, 300)),
        "puntos_2025-07.csv": "id,descripcion\n1,Peña\n",
    }
    landing = write_landing_files(
        tmp_path / "landing",
        files | {"puntos_2025-06.csv": "id,descripcion\n2,no longer listed\n"},
    )
    for _ in range(2):
        assert values(
            run_live_flow(spark, landing, landing, out), "idelem", "desc_punto"
        ) == [(1, "Peña"), (2, None)]
        assert values(
            spark.sql("SELECT * FROM traffic_summary"), "minuto", "intensidad_media"
        ) == [(at(), 200)]


def test_live_table_keeps_latest_non_empty_snapshot_per_zone(spark, out):
    initial = [
        make_snapshot(2, 5, reading(1), reading(2)),
        make_snapshot(3, 5, reading(9), zone_id=2),
    ]
    newer_and_empty = [
        make_snapshot(4, 10, reading(3)),
        make_snapshot(5, 15),
        make_snapshot(6, 15, zone_id=2),
    ]
    late_and_replayed = [make_snapshot(7, 0, reading(4)), *newer_and_empty]
    for batch in (initial, newer_and_empty, late_and_replayed):
        table = CurrentSnapshots(spark, out).refresh(
            make_table_df(spark, SNAPSHOTS, batch)
        )
    assert values(table, "zone_id", "snapshot_id", "idelem") == [(1, 4, 3), (2, 3, 9)]


def test_upsert_handles_crashes_replays_and_out_of_order_batches(
    spark, out, monkeypatch
):
    existing_rows = [
        {"idelem": idelem, "fecha_hora": at(), "intensidad": 10.0} for idelem in (1, 2)
    ]
    ReadingStore(spark, out).initialize(make_table_df(spark, READINGS, existing_rows))
    earlier = make_table_df(
        spark,
        SNAPSHOTS,
        [make_snapshot(1, 5, reading(2, 20), reading(3, 30), reading("junk", 99))],
    )
    later = make_table_df(
        spark, SNAPSHOTS, [make_snapshot(2, 10, reading(2), reading(3, 31))]
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "create_text", stop)
        ReadingStore(spark, out).upsert(later)
    assert values(ReadingStore(spark, out).table.read(), "intensidad") == [10, 10]

    for batch in (later, earlier, earlier):
        table = ReadingStore(spark, out).upsert(batch)
    assert values(table, "idelem", "intensidad", "origin") == [
        (1, 10, "stored"),
        (2, None, "matched"),
        (3, 31, "inserted"),
    ]
    assert values(ReadingStore(spark, out).keyless.read(), "intensidad") == [99]


def test_empty_table_fails_only_row_count_check(spark):
    report = quality.build_check_report(make_table_df(spark, READINGS, []))
    assert values(report, "passed") == [False, True, True, True]
    with pytest.raises(DataValidationError, match=r"failed checks: row_count \(1\)"):
        quality.enforce_checks(report)


def test_quarantine_is_lossless_and_idempotent(spark, awkward_dir, out):
    readings = READINGS.load(spark, awkward_dir)
    quality.quarantine(readings, out)
    rejected = quality.quarantine(readings, out).drop("failed_checks")
    assert_same_rows(
        rejected.unionByName(spark.read.parquet(f"{out}/accepted")), readings
    )


def test_recent_window_has_inclusive_start_and_no_upper_bound(spark):
    times = [at(-30, -1e-6), at(-30), at(600), None]
    readings = make_table_df(spark, READINGS, [{"fecha_hora": time} for time in times])
    assert values(recent.filter_recent_window(readings, 30), "fecha_hora") == [
        at(-30),
        at(600),
    ]
    assert values(
        recent.filter_recent_window(readings, 30, now=at(1)), "fecha_hora"
    ) == [at(600)]


def test_marker_popup_shows_missing_values_as_na(spark):
    row = {
        "fecha_hora": at(0, 0.5),
        "ocupacion": 12.0,
        "descripcion": "Peña",
        "st_x": 1.0,
        "st_y": 2.0,
    }
    readings = make_table_df(spark, READINGS, [row]).withColumnsRenamed(
        {"st_x": "longitude", "st_y": "lat"}
    )
    expected_popup = (
        "<b>idelem:</b> NA<br><b>hora:</b> 2025-07-08 12:00:00<br><b>intensidad:</b> NA<br>"
        "<b>ocupación:</b> 12<br><b>punto:</b> Peña"
    )
    assert values(maps.markers(readings), "lon", "lat", "radius", "popup") == [
        (1, 2, None, expected_popup)
    ]


def test_query_errors_identify_missing_source_or_column(spark):
    readings = make_table_df(spark, READINGS, [])
    points = make_table_df(spark, POINTS, [])
    points.createOrReplaceTempView("timeless")
    with pytest.raises(
        MissingInputError, match="no table or view named nothing or nowhere"
    ):
        recent.resolve_source(spark, ["nothing", "nowhere"])
    with pytest.raises(MissingInputError, match="none of the columns fecha_hora, ts"):
        recent.resolve_source(spark, ["nothing", "timeless"])
    with pytest.raises(MissingInputError, match="the points table lacks"):
        recent.newest_with_points(readings, points.drop("id"))
    with pytest.raises(MissingInputError, match="the readings table lacks"):
        recent.newest_with_points(readings.drop("idelem"), points)
