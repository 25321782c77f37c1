"""Tests for the jobs that load, rebuild and export historical data."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from aforo.errors import JobError, MissingInputError, EmptyInputError
from aforo.functions.times import time_literal
from aforo.session import temporary_settings
from aforo.sinks.formats import CSV
from aforo.sinks.time_ordered import sort_by_time, filter_time_range
from aforo.sources.landing import read_landed
from aforo.sources.tables import ARCHIVES, HISTORY
from aforo.traffic import history
from aforo.traffic.history_load import Backfill, load_months
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_df,
    write_landing_files,
    local,
    collect_rows,
    count_scanned_rows,
    stop,
    make_table_df,
    values,
    make_zip,
)


def make_month_zip(*records):
    return make_zip(("month.csv", "\n".join(["id;fecha", *records])))


def make_archive_row(archive_id, file_name, *records, zone_id=1):
    return {
        "archive_id": archive_id,
        "zone_id": zone_id,
        "file_name": file_name,
        "payload": make_month_zip(*records),
    }


def test_landed_archives_are_partitioned_by_month_and_sorted_by_time(
    spark, tmp_path, out
):
    november_zip = make_month_zip("1;never", "2;20/11/2024", "3;2024-11-03 00:00:00")
    landing = write_landing_files(
        tmp_path / "landing",
        {
            "11-2024.zip": november_zip,
            "12-2024.zip": make_month_zip("4;"),
            "01-2025.zip": "",
        },
    )
    table = load_months(read_landed(spark, ARCHIVES, landing), out)
    assert values(table, "archive_month") == [date(2024, 11, 1)] * 3 + [
        date(2024, 12, 1)
    ]
    assert pq.read_table(f"{out}/history/archive_month=2024-11-01")[
        "id"
    ].to_pylist() == [3, 2, 1]


def test_reload_overwrites_only_selected_months(spark, out):
    names = ["11-2024.zip", "12-2024.zip", "12-2025.zip"]
    load_months(
        make_table_df(
            spark,
            ARCHIVES,
            [make_archive_row(n, name, f"{n};") for n, name in enumerate(names, 1)],
        ),
        out,
    )
    new_versions = make_table_df(
        spark,
        ARCHIVES,
        [
            make_archive_row(4, names[0]),
            make_archive_row(5, names[1], "5;"),
            make_archive_row(6, names[2], "6;"),
        ],
    )
    assert values(load_months(new_versions, out, year=2024), "id") == [3, 5]
    with pytest.raises(EmptyInputError):
        load_months(new_versions, out, year=2025, month=11)


def test_reloading_one_zone_preserves_other_zones_in_same_month(spark, out):
    load_months(
        make_table_df(
            spark,
            ARCHIVES,
            [make_archive_row(n, "11-2024.zip", f"{n};", zone_id=n) for n in (1, 2)],
        ),
        out,
    )
    reloaded = load_months(
        make_table_df(
            spark, ARCHIVES, [make_archive_row(3, "11-2024.zip", "3;", zone_id=2)]
        ),
        out,
    )
    assert values(reloaded, "zone_id", "id") == [(1, 1), (2, 3)]


def test_older_archive_version_is_read_only_if_latest_fails_to_load(
    spark, tmp_path, out
):
    names = [
        f"archive_id={n}/{month}-2024.zip"
        for n, month in enumerate([11, 11, 12, 12, 12], 1)
    ]
    landing = write_landing_files(
        tmp_path / "landing",
        {name: make_month_zip(f"{n};") for n, name in enumerate(names, 1)}
        | {names[4]: ""},
    )
    archives = read_landed(spark, ARCHIVES, landing)
    (local(landing) / names[0]).unlink()
    assert values(load_months(archives, out), "id") == [2, 4]


def test_load_falls_back_to_latest_valid_version_after_many_malformed_archives(
    spark, out
):
    malformed = [
        make_archive_row(n, "11-2024.zip")
        | {"payload": make_zip(("a.csv", 'id;"fecha;"\n9;'))}
        for n in range(3, 12)
    ]
    archives = make_table_df(
        spark,
        ARCHIVES,
        [
            make_archive_row(1, "11-2024.zip", "1;"),
            make_archive_row(2, "11-2024.zip", "2;"),
            *malformed,
        ],
    )
    assert values(load_months(archives, out), "id") == [2]


def test_interrupted_backfill_keeps_committed_months(spark, out, monkeypatch):
    archives = make_table_df(
        spark,
        ARCHIVES,
        [make_archive_row(n, f"0{n}-2025.zip", f"{n};") for n in (1, 2)],
    )
    interrupted = Backfill(spark, out, wave_archives=1)
    side_effects = [stop, interrupted.table.merge]
    monkeypatch.setattr(
        interrupted.table, "merge", lambda *args: side_effects.pop()(*args)
    )
    with pytest.raises(SimulatedCrash):
        interrupted.run(archives)
    assert values(Backfill(spark, out).run(archives), "final_archive_id", "action") == [
        (1, "kept"),
        (2, "added"),
    ]


def test_backfill_resumes_after_crash_without_reprocessing_loaded_archives(
    spark, out, monkeypatch
):
    archive_rows = [
        make_archive_row(1, "11-2024.zip", "1;", "2;"),
        make_archive_row(2, "11-2024.zip", "3;", zone_id=2),
    ]
    Backfill(spark, out).run(make_table_df(spark, ARCHIVES, archive_rows))

    # Change the payload of an already loaded archive so that reprocessing it would show up in the table.
    archive_rows = [
        make_archive_row(2, "11-2024.zip", "99;", zone_id=2),
        make_archive_row(3, "11-2024.zip", "4;"),
    ]
    interrupted = Backfill(spark, out)
    monkeypatch.setattr(interrupted.record, "append", stop)
    with pytest.raises(SimulatedCrash):
        interrupted.run(make_table_df(spark, ARCHIVES, archive_rows))

    for action in ("replaced", "kept"):
        report = Backfill(spark, out).run(make_table_df(spark, ARCHIVES, archive_rows))
        assert values(report, "zone_id", "action", "n_rows") == [
            (1, action, 1),
            (2, "kept", 1),
        ]
    assert values(Backfill(spark, out).table.read(), "id") == [3, 4]


def test_cluster_by_time_is_crash_safe_and_idempotent(
    spark, awkward_dir, out, monkeypatch
):
    df = HISTORY.load(spark, awkward_dir)
    history.store_history(df, out, "rebuilt")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(history, "publish_table", stop)
        history.cluster_by_time(spark, out, "rebuilt")
    assert_same_rows(spark.table("rebuilt"), df)
    for _ in range(2):
        assert_same_rows(
            history.cluster_by_time(spark, out, "rebuilt").drop("ts__minute"),
            history.with_ts(df),
        )


def test_time_range_filter_on_clustered_table_skips_data_and_ignores_unrelated_columns(
    spark, out
):
    rows = [(str(at(n * 7919 % 50_000)), date(1999, 1, 1)) for n in range(50_000)]
    history.store_history(
        make_df(spark, "fecha string, dia date", rows), out, "rebuilt"
    )
    with temporary_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        table = history.cluster_by_time(spark, out, "rebuilt")
    filtered = filter_time_range(
        table, "ts", time_literal(at(20_000, 30)), time_literal(at(20_100, 30))
    )
    assert (
        values(filtered, "dia") == [date(1999, 1, 1)] * 100
        and count_scanned_rows(filtered) <= 2000
    )


def test_user_column_named_like_pruning_column_is_not_filtered_on_or_overwritten(spark):
    df = make_df(spark, "ts timestamp_ntz, ts__minute bigint", [(at(), 0)])
    assert filter_time_range(df, "ts", time_literal(at())).count() == 1
    with pytest.raises(JobError, match="ts__minute is reserved"):
        sort_by_time(df, "ts")


def test_timestamp_column_is_resolved_by_priority(spark):
    df = make_df(
        spark, "fecha string, fecha_hora string, id int", [("1/1/2025", "2/1/2025", 1)]
    )
    assert values(history.with_ts(df), "ts") == [datetime(2025, 1, 2)]
    with pytest.raises(MissingInputError):
        history.with_ts(df.select("id"))


def test_csv_and_parquet_summaries_match_and_are_sorted_by_date_string_descending(
    spark, awkward_dir, out
):
    summary = history.export_summary(HISTORY.load(spark, awkward_dir), out)
    assert_same_rows(CSV.read(spark, f"{out}/summary.csv", summary.schema), summary)

    expected_dates = sorted(
        (row["fecha"] or "" for row in collect_rows(summary)), reverse=True
    )
    csv_parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(local(out).glob("summary.csv/part-*"))
    ]
    assert [
        row["fecha"] for lines in csv_parts for row in csv.DictReader(lines)
    ] == expected_dates
    assert [
        text or ""
        for text in pq.read_table(f"{out}/summary.parquet")["fecha"].to_pylist()
    ] == expected_dates
