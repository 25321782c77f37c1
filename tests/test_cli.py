"""End-to-end tests for every CLI command: arguments, console output and written files."""

import time

import pytest

from aforo.cli import main
from aforo.sources.landing import StreamSource
from aforo.sources.tables import READINGS
from aforo.traffic.dashboard import PANELS
from tests.awkward_tables import SITE
from tests.support import (
    SimulatedCrash,
    at,
    make_feed_xml,
    write_landing_files,
    local,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "ingest-feed {data}/feed_snapshots.parquet {out} --source-zone Europe/Paris",
            "readings/*=2025-07-08/part-*",
        ),
        ("report-feed {data}/feed_snapshots.parquet {out}", "ingest_report/part-*"),
        (
            "refresh-current {data}/feed_snapshots.parquet {out}",
            "current/commits/*.json",
        ),
        (
            "ingest-points {data}/point_files.parquet {out} --key-column code --current-only",
            "points/part-*",
        ),
        (
            "load-history {data}/history_archives.parquet {out} --year 2024 --month 11",
            "history/*=2024-11-01/part-*",
        ),
        ("report-history {data}/history_archives.parquet {out}", "load_report/part-*"),
        (
            "backfill-history {data}/history_archives.parquet {out}",
            "backfill/commits/*.json",
        ),
        ("order-history {data}/traffic_history.parquet {out}", "history-*/part-*"),
        (
            "export-summary {data}/traffic_readings.parquet {out} --time fecha_hora --key idelem",
            "summary.csv/part-*",
        ),
        (
            "export-readings {data}/traffic_readings.parquet {out}",
            "readings.jsonl/part-*",
        ),
        (
            "export-points {data}/traffic_readings.parquet {data}/measure_points.parquet {out}",
            "*/geojson/*.geojson",
        ),
        (
            "convert-files {data}/portal_files.parquet {out} --detect-charset",
            "tables/*/*-plain.parquet/part-*",
        ),
        ("land-downloads {data}/portal_files.parquet {out}", "files/*/*/*-plain.csv"),
        (
            "republish-files {data}/portal_files.parquet {out}",
            "published/*/*-plain.csv/part-*.csv",
        ),
        (
            "query csv_records {data} --output-dir {out} --file-format csv --explain",
            "csv_records.csv/part-*",
        ),
    ],
)
def test_job_writes_expected_output(run, awkward_dir, out, command, written):
    run(*(arg.format(data=awkward_dir, out=out) for arg in command.split()))
    assert list(local(out).glob(written))


def test_sql_reads_data_loaded_by_live_pipeline(run, tmp_path, out):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.xml": make_feed_xml({"idelem": 1}), "a.csv": "id;barrio\n1;Ribera\n"},
    )
    run("live", landing_dir, landing_dir, out)
    assert "Ribera" in run("sql", out, "SELECT barrio FROM traffic_enriched")


def test_dashboard_uses_loaded_tables_with_given_time_and_windows(
    run, spark, awkward_dir, tmp_path, out
):
    run("refresh-dashboard", out, status=1)
    run("load-history", f"{awkward_dir}/history_archives.parquet", out)
    assert "latest_readings, from history" in run(
        "refresh-dashboard", out, "--panels", "latest_readings"
    )

    feed = make_feed_xml(
        *(
            {"idelem": 1, "fecha_hora": at(minute), "st_x": 1, "st_y": 2}
            for minute in (-50, -20, -5)
        )
    )
    landing_dir = write_landing_files(
        tmp_path / "landing", {"a.xml": feed, "a.csv": "id;barrio\n1;Ribera\n"}
    )
    run("live", landing_dir, landing_dir, out)
    assert (
        run(
            "refresh-dashboard", out, "--now", at(), "--windows", "25,map_markers=10"
        ).count("from enriched")
        == 7
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in local(out).glob("dashboard/*")
    }
    assert row_counts == dict.fromkeys(PANELS, 2) | {
        "map_markers": 1,
        "top_points_last_hour": 1,
    }
    run("refresh-dashboard", out, "--windows", "soon", status=1)


def test_sql_reads_current_table_version_after_upsert(run, spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, {READINGS: [{"idelem": 1, "fecha_hora": at(), "intensidad": 111.0}]}
    )
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a.xml": make_feed_xml({"idelem": 1, "fecha_hora": at(), "intensidad": 222})},
    )
    run("upsert-feed", landing_dir, out, "--start-from", READINGS.path_in(data_dir))
    assert "222.0" in run("sql", out, "SELECT sum(intensidad) FROM store")
    (superseded_path,) = run("list-superseded", out).splitlines()
    assert values(spark.read.parquet(superseded_path), "intensidad") == [111]


def test_stream_processes_existing_landing_files(run, tmp_path, out):
    landing_dir = write_landing_files(
        tmp_path / "landing", {"a.xml": make_feed_xml({"descripcion": "Ribera"})}
    )
    assert "Ribera" in run("stream", "feed-ingest", landing_dir, out)
    run("stream", "district-traffic", landing_dir, out, status=1)


def test_stream_processes_ingested_readings_one_file_per_batch(run, tmp_path, out):
    files = {
        f"fetched_at=2025070{n}T120000/a.xml": make_feed_xml(
            {"fecha_hora": f"{n}/7/2025 11:0:0"}
        )
        for n in (7, 8)
    }
    run("ingest-feed", write_landing_files(tmp_path / "landing", files), out)
    stdout = run(
        "stream", "minute-summary", f"{out}/readings", out, "--files-per-batch", 1
    )
    assert "2025-07-07 11:00:00" in stdout and "2025-07-08 11:00:00" in stdout


def test_running_stream_polls_for_new_landing_files(run, tmp_path, out, monkeypatch):
    landing_dir = write_landing_files(tmp_path / "landing", {"a.csv": ""})
    original_look = StreamSource.look
    deadline = time.monotonic() + 120

    def poll_until_two_batches_commit(source):
        n_batches = len(list(local(out).glob("checkpoints/conversion/commits/[0-9]")))
        if n_batches == 2 or time.monotonic() > deadline:
            raise SimulatedCrash
        if n_batches and not (local(landing_dir) / "b.csv").exists():
            write_landing_files(landing_dir, {"b.csv": ""})
        original_look(source)

    monkeypatch.setattr(StreamSource, "look", poll_until_two_batches_commit)
    with pytest.raises(SimulatedCrash):
        run("stream", "file-conversion", landing_dir, out, "--every", "1 second")
    assert run("sql", out, "SELECT reason FROM ledger").count("empty_csv") == 2


def test_converts_portal_from_catalog_file_and_start_url(
    run, awkward_dir, tmp_path, out
):
    write_landing_files(
        tmp_path, {"catalog.csv": f"title;link\nSame;{SITE}/same.csv\n"}
    )
    source_args = [
        "--catalog",
        tmp_path / "catalog.csv",
        "--start-url",
        f"{SITE}/a",
        "--max-pages",
        1,
    ]
    page_args = ["--pages", f"{awkward_dir}/portal_pages.parquet"]
    stdout = run(
        "convert-portal",
        f"{awkward_dir}/portal_files.parquet",
        out,
        *source_args,
        *page_args,
    ).replace(" ", "")
    assert "|catalog|converted||1|" in stdout
    assert "|crawl|converted||4|" in stdout


def test_catalog_with_direct_links_does_not_require_pages(
    run, awkward_dir, tmp_path, out
):
    write_landing_files(tmp_path, {"catalog.csv": f"{SITE}/same.csv"})
    stdout = run(
        "convert-portal",
        f"{awkward_dir}/portal_files.parquet",
        out,
        "--catalog",
        tmp_path / "catalog.csv",
    )
    assert "|catalog|converted||1|" in stdout.replace(" ", "")


def test_validation_failures_exit_nonzero_only_when_enforced(run, awkward_dir, out):
    readings_path = f"{awkward_dir}/traffic_readings.parquet"
    assert "ocupacion_range" in run("validate", readings_path, "--quarantine-dir", out)
    assert "ocupacion_range" in run("validate", readings_path, "--enforce", status=1)


def test_lists_queries_and_rejects_unknown_query(run, awkward_dir, caplog):
    assert "latest_readings" in run("describe")
    assert "50 newest" in run("describe", "--name", "latest_readings")
    run("query", "latest", awkward_dir, status=1)
    assert "there is no query named latest; choose from" in caplog.text
