"""Tests for streaming jobs with restarts, reprocessed batches and late data. The truncated snapshot is synthetic."""

import pytest
from pyspark.sql import functions as F

from aforo.operators.partitions import shuffle_partitions
from aforo.plans import streams
from aforo.sources.landing import StreamSource
from aforo.sources.tables import DOWNLOADS, POINTS, READINGS, SNAPSHOTS
from aforo.streaming.ingest import Deduplication, FeedIngest, FileConversion
from aforo.streaming.lateness import is_on_time
from aforo.streaming.monitors import LatestState, PointOutages, QualityLog
from aforo.streaming.replay import Replay
from aforo.streaming.summaries import DistrictTraffic, MinuteSummary, TopPoints
from tests.support import (
    assert_same_rows,
    at,
    make_feed_xml,
    get_file_stats,
    write_landing_files,
    local,
    run_sql,
    make_table_df,
    values,
    write_tables,
)

EXPECTED_SQL = {
    Deduplication: streams.UNIQUE_READINGS_SQL,
    MinuteSummary: streams.ON_TIME_MINUTE_SUMMARY_SQL,
    DistrictTraffic: streams.DISTRICT_TRAFFIC_SQL,
    TopPoints: streams.SLIDING_TOP_POINTS_SQL,
    LatestState: streams.LATEST_STATE_SQL,
    QualityLog: streams.QUALITY_LOG_SQL,
    PointOutages: streams.OUTAGES_SQL,
}


def remove_last_batch_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in local(output_dir).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def catch_up(job, table, source_path, files_per_batch=100):
    job.catch_up(
        StreamSource(
            job.spark, table, str(source_path), job.output_dir, files_per_batch
        ).stream
    )
    return job.result()


def ingest_readings(job, input_dir, *readings):
    make_table_df(job.spark, READINGS, readings).write.parquet(
        str(input_dir), mode="append"
    )
    return catch_up(job, READINGS, input_dir)


@pytest.mark.parametrize("job_class", EXPECTED_SQL)
def test_restarts_and_batch_reprocessing_are_idempotent(
    spark, awkward_dir, out, job_class
):
    lookup_dfs = (
        [POINTS.load(spark, awkward_dir)] if job_class is DistrictTraffic else []
    )
    replay = Replay(READINGS.load(spark, awkward_dir), n_batches=4)
    for batch_no in replay.deliveries():
        job_class(spark, out, *lookup_dfs).catch_up(replay.stream)
        if batch_no == 2:
            remove_last_batch_commit(out)
    assert_same_rows(
        job_class(spark, out, *lookup_dfs).result(),
        run_sql(awkward_dir, EXPECTED_SQL[job_class]),
    )


@pytest.mark.parametrize(
    "job_class", [Deduplication, MinuteSummary, TopPoints, PointOutages]
)
def test_out_of_order_backlog_in_single_file_batches_matches_reference_sql(
    spark, tmp_path, out, job_class
):
    def make_reading(idelem, event_minute, fetch_minute):
        return {
            "idelem": idelem,
            "intensidad": float(event_minute % 7),
            "fecha_hora": at(event_minute),
            "fetched_at": at(fetch_minute),
        }

    batches = [
        [make_reading(1, 3000, 3000), make_reading(1, 0, 0), make_reading(2, 0, 120)],
        [make_reading(1, 0, 5), make_reading(1, 10, 10), make_reading(2, 9000, 10)],
        [make_reading(1, 1500, 1500), make_reading(2, 0, 0), make_reading(2, 0, 121)],
    ]
    for rows in batches:
        make_table_df(spark, READINGS, rows).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
    reference_dir = write_tables(
        tmp_path, {READINGS: [row for rows in batches for row in rows]}
    )
    result_df = catch_up(
        job_class(spark, out), READINGS, tmp_path / "inbox", files_per_batch=1
    )
    assert_same_rows(result_df, run_sql(reference_dir, EXPECTED_SQL[job_class]))


@pytest.mark.parametrize("job_class", [Deduplication, MinuteSummary])
def test_finalized_hourly_partitions_are_not_reread(spark, tmp_path, out, job_class):
    ingest_readings(
        job_class(spark, out), tmp_path / "inbox", {"idelem": 1, "fecha_hora": at()}
    )
    for path in local(out).glob(f"{job_class.name}/*/*/part-*"):
        path.write_bytes(b"made unreadable for the test")
    ingest_readings(
        job_class(spark, out),
        tmp_path / "inbox",
        {"idelem": 1, "fecha_hora": at(300), "fetched_at": at(300)},
    )


def test_readings_outside_lateness_bounds_are_quarantined_unchanged(
    spark, awkward_dir, out
):
    readings_df = READINGS.load(spark, awkward_dir)
    job = MinuteSummary(spark, out)
    n_aggregated = job.replay(readings_df, n_batches=2).agg(F.sum("n_rows")).first()[0]
    assert_same_rows(job.set_aside(), readings_df.filter(~is_on_time()))
    assert n_aggregated + job.set_aside().count() == readings_df.count()


def test_large_batch_is_partitioned_for_staging_reading_and_aggregation(
    spark, bulky_dir, out
):
    original_conf = spark.conf.getAll
    partition_counts = []

    class MinuteSummarySpy(MinuteSummary):
        def _take(self, readings_df, batch_id):
            staged_dirs = local(spark.conf.get("spark.checkpoint.dir")).glob(
                "replay-*/inbox/batch-0"
            )
            partition_counts.append(
                max(len(list(batch_dir.glob("part-*"))) for batch_dir in staged_dirs)
            )
            partition_counts.extend(
                [
                    readings_df.rdd.getNumPartitions(),
                    *map(shuffle_partitions, (readings_df.sparkSession, spark)),
                ]
            )
            super()._take(readings_df, batch_id)

    summary_df = MinuteSummarySpy(spark, out).replay(
        READINGS.load(spark, bulky_dir), n_batches=1
    )
    assert min(partition_counts) >= 6
    assert_same_rows(summary_df, run_sql(bulky_dir, EXPECTED_SQL[MinuteSummary]))
    assert spark.conf.getAll == original_conf


def test_late_readings_shorten_and_remove_an_outage(spark, tmp_path, out):
    def ingest_and_get_outages(event_minute, fetch_minute):
        reading = {
            "idelem": 1,
            "fecha_hora": at(event_minute),
            "fetched_at": at(fetch_minute),
        }
        return values(
            ingest_readings(PointOutages(spark, out), tmp_path / "inbox", reading),
            "last_seen",
            "back_at",
        )

    assert ingest_and_get_outages(0, 16) == [(at(0), None)]
    assert ingest_and_get_outages(40, 40) == [(at(0), at(40))]
    assert ingest_and_get_outages(10, 45) == [(at(10), at(40))]
    assert ingest_and_get_outages(25, 50) == []


def test_late_reading_can_evict_point_from_ranking(spark, tmp_path, out):
    def make_reading(idelem, intensity, fetch_minute):
        return {
            "idelem": idelem,
            "intensidad": intensity,
            "fecha_hora": at(),
            "fetched_at": at(fetch_minute),
        }

    job = TopPoints(spark, out, limit=1)
    input_dir = tmp_path / "inbox"
    assert (
        values(
            ingest_readings(
                job, input_dir, make_reading(1, 100.0, 0), make_reading(2, 60.0, 0)
            ),
            "idelem",
        )
        == [1] * 4
    )
    assert (
        values(ingest_readings(job, input_dir, make_reading(1, 0.0, 120)), "idelem")
        == [2] * 4
    )


def test_quality_check_aggregates_snapshot_across_batches(spark, tmp_path, out):
    job = QualityLog(spark, out)
    input_dir = tmp_path / "inbox"
    assert values(
        ingest_readings(job, input_dir, {"fecha_hora": at()}), "n_rows", "passed"
    ) == [(1, True)]
    assert values(
        ingest_readings(job, input_dir, {"fetched_at": at(1440)}), "n_rows", "passed"
    ) == [(2, False)]


def test_landed_snapshots_are_appended_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "landing zone"
    for files in (
        {"a.xml": make_feed_xml({"idelem": 1}), "cut.xml": "<pms><pm>"},
        {"b.xml": make_feed_xml({"idelem": 2})},
    ):
        catch_up(
            FeedIngest(spark, out),
            SNAPSHOTS,
            write_landing_files(landing_dir, files),
            files_per_batch=1,
        )
        remove_last_batch_commit(out)
    assert values(FeedIngest(spark, out).result(), "idelem") == [1, 2]


def test_conversion_skips_reprocessed_batches_and_older_downloads(spark, tmp_path, out):
    def convert_download(file_id, payload):
        input_dir = str(tmp_path / "downloads.parquet")
        download = {"file_id": file_id, "url": "http://site/a.csv", "payload": payload}
        make_table_df(spark, DOWNLOADS, [download]).write.parquet(
            input_dir, mode="append"
        )
        catch_up(FileConversion(spark, out), DOWNLOADS, input_dir)
        return get_file_stats(f"{out}/tables")

    stats_before = convert_download(2, b"a\n1\n2\n")
    remove_last_batch_commit(out)
    assert convert_download(1, b"a\n1\n") == stats_before
    assert values(
        FileConversion(spark, out).result(), "file_id", "n_downloads", "n_rows"
    ) == [(2, 2, 2)]


def test_ledger_includes_empty_files_and_is_written_incrementally(spark, tmp_path, out):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.csv": "a\n1\n", "empty.csv": "", "http_status=404/gone.csv": ""},
    )
    assert values(
        catch_up(FileConversion(spark, out), DOWNLOADS, landing_dir), "reason"
    ) == ["", "empty_csv", "http_error"]
    stats_before = get_file_stats(f"{out}/ledger")
    assert (
        catch_up(
            FileConversion(spark, out),
            DOWNLOADS,
            write_landing_files(landing_dir, {"b.csv": "b\n"}),
        ).count()
        == 4
    )
    new_files = [
        str(path)
        for path in get_file_stats(f"{out}/ledger").keys() - stats_before
        if path.suffix == ".parquet"
    ]
    assert values(spark.read.parquet(*new_files), "url") == [
        f"file:{landing_dir}/b.csv"
    ]
