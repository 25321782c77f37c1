"""Tests that sinks round-trip data without loss and that interrupted writes do not corrupt it."""

import gzip
import json
import math
import struct
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from aforo.errors import JobError
from aforo.plans.readings import geo_points_export
from aforo.session import temporary_settings
from aforo.sinks import catalog, geo, versioned
from aforo.sinks.formats import CSV, JSON_LINES, OPEN_FORMATS, PARQUET
from aforo.sinks.time_ordered import sort_by_time
from aforo.sinks.typed_tables import write_typed_tables
from aforo.sinks.versioned import VersionedTable
from aforo.sources.tables import POINTS, READINGS
from aforo.traffic import exports
from aforo.traffic.geo import export_points
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_df,
    local,
    collect_rows,
    make_table_df,
    values,
)

PAIR_SCHEMA = "day string, number int"


@pytest.mark.parametrize("name", OPEN_FORMATS)
def test_open_formats_round_trip_exactly(spark, out, name):
    texts = [
        None,
        "",
        " ",
        "007",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb\rc\n",
        "#",
        "null",
        "ñ🚗",
        "x" * 70_000,
    ]
    rows = [(text, 0.1 + 0.2, at(0, 1e-6)) for text in texts] + [
        (None, None, None),
        ("", math.nan, at()),
    ]
    df = make_df(spark, "text string, number double, time timestamp_ntz", rows)
    assert_same_rows(OPEN_FORMATS[name].write(df, out, name), df)


def test_text_formats_write_iso_timestamps(spark, out):
    df = make_df(spark, "place string, time timestamp_ntz", [("Peña", at())]).coalesce(
        1
    )
    CSV.write(df, out, "csv")
    JSON_LINES.write(df, out, "json")
    assert [
        path.read_text("utf-8") for path in sorted(local(out).glob("*/part-*"))
    ] == [
        "place,time\nPeña,2025-07-08T12:00:00.000000Z\n",
        '{"place":"Peña","time":"2025-07-08T12:00:00.000000Z"}\n',
    ]


def test_gzip_export_limits_rows_per_file_and_matches_uncompressed_export(
    spark, out, monkeypatch
):
    rows = [
        {"idelem": n % 9, "descripcion": 'Peña, "N-S"', "fetched_at": at(n)}
        for n in range(3000)
    ]
    readings = make_table_df(spark, READINGS, rows)
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 500, raising=False)
    totals = exports.export_readings(readings, f"{out}/packed")
    assert sum(
        path.stat().st_size for path in local(out).glob("packed/*/part-*")
    ) < 100 * len(rows)

    assert_same_rows(
        totals, exports.export_readings(readings, f"{out}/plain", plain_text=True)
    )
    for name, n_header_lines in (("csv", 1), ("jsonl", 0)):
        gzip_paths, plain_paths = (
            local(out).glob(f"{kind}/readings.{name}/part-*")
            for kind in ("packed", "plain")
        )
        lines_per_file = [
            gzip.decompress(path.read_bytes()).splitlines() for path in gzip_paths
        ]
        assert max(map(len, lines_per_file)) == 500 + n_header_lines
        assert set(sum(lines_per_file, [])) == {
            line for path in plain_paths for line in path.read_bytes().splitlines()
        }


def test_file_time_ranges_do_not_overlap_with_skewed_timestamps(spark, out):
    times = (
        [at(number * 37 % 900) for number in range(900)]
        + [at(450)] * 2000
        + [None] * 100
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        PARQUET.write(
            sort_by_time(
                make_df(spark, "id int, ts timestamp_ntz", enumerate(times)), "ts"
            ),
            out,
            "rows",
        )
    times_per_file = [
        pq.read_table(path)["ts"].to_pylist()
        for path in sorted(local(out).glob("rows/part-*"))
    ]
    assert sum(times_per_file, []) == sorted(filter(None, times)) + [None] * 100
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(times_per_file))
    assert max(map(len, times_per_file)) < 2000


def test_retried_typed_table_write_does_not_duplicate_parts(spark, out):
    schema = (
        "owner bigint, table string, part_no int, block_no int, column_names array<string>, "
        "data_types array<string>, rows array<array<string>>"
    )
    blocks = [
        (1, "numbers", number // 2, number, ["n"], ["bigint"], [[f"+{number}"]])
        for number in range(4)
    ]
    for _ in range(2):
        assert values(
            write_typed_tables(make_df(spark, schema, blocks), out), "n_written"
        ) == [2, 2]
    assert len(list(local(out).glob("numbers/*"))) == 2
    assert pq.read_table(f"{out}/numbers").to_pydict() == {"n": [0, 1, 2, 3]}


def append(stored, incoming):
    return stored.unionByName(incoming)


def test_merge_rewrites_only_affected_partitions(spark, out):
    table = VersionedTable(spark, out, PAIR_SCHEMA, col("day"))
    table.replace(make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    unaffected_files = set(table.read(["a"]).inputFiles())
    table.merge(make_df(spark, PAIR_SCHEMA, [("b", 4), (None, 5)]), append)
    assert unaffected_files < set(table.read().inputFiles())
    assert values(VersionedTable(spark, out, PAIR_SCHEMA).read(), "number") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_failed_replace_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out, PAIR_SCHEMA)
    table.replace(make_df(spark, PAIR_SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "'a' AS day", "if(id < 8, id, raise_error('stop')) AS number"
            )
        )
    assert values(VersionedTable(spark, out, PAIR_SCHEMA).read(), "number") == [1]


def test_replayed_batch_is_merged_once(spark, out):
    for batch_id in (0, 1, 1):
        VersionedTable(spark, out, PAIR_SCHEMA).merge(
            make_df(spark, PAIR_SCHEMA, [("a", batch_id)]), append, batch_id
        )
    assert values(VersionedTable(spark, out, PAIR_SCHEMA).read(), "number") == [0, 1]


def test_appends_are_compacted_periodically(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 3)
    for batch_id in (1, 2, 2, 3, 4):
        table = VersionedTable(spark, out, "id bigint")
        table.append(
            spark.range(batch_id, batch_id + 1),
            batch_id,
            lambda df: df.selectExpr("sum(id) AS id"),
        )
    assert values(VersionedTable(spark, out, "id bigint").read(), "id") == [4, 6]


def test_writer_deletes_only_its_own_old_versions(spark, out):
    df = make_df(spark, PAIR_SCHEMA, [("a", 1)])
    VersionedTable(spark, out, PAIR_SCHEMA).replace(df)
    (previous_run_dir,) = local(out).glob("data-*")
    table = VersionedTable(spark, out, PAIR_SCHEMA)
    for _ in range(4):
        table.replace(df)
    superseded = set(map(local, table.superseded_folders()))
    assert previous_run_dir in superseded
    assert len(superseded) == 2


def test_previous_table_is_restored_after_interrupted_swap(spark, out, monkeypatch):
    old_df, new_df = (
        PARQUET.write(spark.range(size), out, str(size)) for size in (1, 2)
    )
    catalog.publish_table(spark, "swapped", f"{out}/1", old_df.schema)
    original_rename = catalog._rename

    def crash_before_final_rename(session, source, target):
        if target == "swapped":
            raise SimulatedCrash
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catalog, "_rename", crash_before_final_rename)
        catalog.publish_table(spark, "swapped", f"{out}/2", new_df.schema)
    assert catalog.open_table(spark, "swapped").count() == 1
    assert (
        catalog.publish_table(spark, "swapped", f"{out}/2", new_df.schema).count() == 2
    )
    assert old_df.count() == 1


def test_managed_table_is_never_replaced(spark, out):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(JobError, match="not an external table"):
        catalog.publish_table(spark, "managed", out, spark.table("managed").schema)
    assert spark.table("managed").count() == 3


def test_geojson_and_geoparquet_contain_each_listed_point_once(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(geo, "POINTS_PER_PART", 1)
    points = collect_rows(geo_points_export(spark, awkward_dir))
    assert values(points, "id") == [1, 2, 3, 9]
    for point in points:
        features = json.loads(local(point["geojson_path"]).read_text("utf-8"))[
            "features"
        ]
        (feature,) = [feature for feature in features if feature["id"] == point["id"]]
        assert feature["properties"].items() <= point.items()
        geo_metadata = json.loads(
            pq.read_schema(local(point["geoparquet_path"])).metadata[b"geo"]
        )
        assert geo_metadata["columns"]["geometry"] == {
            "encoding": "WKB",
            "geometry_types": ["Point"],
            "crs": None,
        }
        if point["id"] == 9:
            assert feature["geometry"] is point["geometry"] is None
        else:
            assert feature["geometry"] == {
                "type": "Point",
                "coordinates": [point["st_x"], point["st_y"]],
            }
            assert struct.unpack("<BIdd", point["geometry"]) == (
                1,
                1,
                point["st_x"],
                point["st_y"],
            )


def test_point_geometry_uses_most_frequent_coordinates(spark, out):
    readings = make_table_df(
        spark,
        READINGS,
        [{"idelem": 1, "st_x": x, "st_y": 0.0} for x in (5e5, 5e5, 6e5, None)],
    )
    (point,) = collect_rows(
        export_points(
            readings, make_table_df(spark, POINTS, [{"id": 1}]), out, utm_zone=30
        )
    )
    assert struct.unpack("<BIdd", point["geometry"])[2:] == pytest.approx((-3, 0))
