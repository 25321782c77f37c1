"""Tests for the contents of files republished according to the format guide."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from aforo.portals import republishing
from aforo.portals.republishing import republish
from aforo.sources.tables import DOWNLOADS
from tests.brute_force.parsing import split_csv
from tests.support import get_file_stats, local, make_table_df, values, make_zip

SOURCES = [
    "día;precio €;casi;código\n1/2/2025;7,5;1,5;007\n3/4/2025 5:6:7;-8;x;NA\n1;2;3;4;5\n;\n".encode(
        "cp1252"
    ),
    b'"one;column"\n"a;b"\nNA\n"two\nlines"\n',
    b"a,a,\n31/2/2025, 1/2/2025,1/2/2025\n",
    b"only;header\n",
]


def downloads(spark, payloads, file_name="data.csv"):
    rows = [
        {"url": f"http://site/{index}/{file_name}", "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    return make_table_df(spark, DOWNLOADS, rows)


def test_published_files_match_returned_records_and_round_trip(spark, out):
    records = values(
        republish(downloads(spark, SOURCES), out), "file_id", "record_no", "fields"
    )
    assert [row[1:] for row in records if row[0] in (1, 3)] == [
        (1, ["2025-02-01", "7.5", "1,5", "007"]),
        (2, ["2025-04-03T05:06:07", "-8", "x", None]),
        (4, [None] * 4),
        (1, ["31/2/2025", " 1/2/2025", "2025-02-01"]),
    ]
    index = values(
        spark.read.parquet(f"{out}/published_index"),
        "file_id",
        "csv_path",
        "parquet_path",
    )
    csv_payloads = [
        (local(path) / "part-00000.csv").read_bytes() for _, path, _ in index
    ]
    for file_id, payload in enumerate(csv_payloads, 1):
        expected = [
            [field or "" for field in fields]
            for record_file_id, _, fields in records
            if record_file_id == file_id
        ]
        assert split_csv(payload.decode(), ",")[1:] == expected
    assert pq.read_table(local(index[0][2]))["precio €"].to_pylist() == [
        7.5,
        -8.0,
        None,
    ]
    assert values(
        republish(downloads(spark, csv_payloads), out), "file_id", "fields"
    ) == values(
        [{"file_id": file_id, "fields": fields} for file_id, _, fields in records],
        "file_id",
        "fields",
    )


def test_failed_write_leaves_no_partial_output_and_does_not_block_other_sources(
    spark, out, monkeypatch
):
    original_write = republishing.write_typed_tables

    def write_as_bigint(blocks, root):
        return original_write(blocks.withColumn("data_types", lit(["bigint"])), root)

    monkeypatch.setattr(republishing, "write_typed_tables", write_as_bigint)
    archive = make_zip(("x/a.csv", "a\n1\n"), ("y/a.csv", "a\ntext\n"))
    assert values(
        republish(downloads(spark, [archive], "a.zip"), out), "entry_no", "fields"
    ) == [(1, ["1"])]
    assert sorted(path.parent.name for path in get_file_stats(f"{out}/published")) == [
        "1-a.csv",
        "1-a.parquet",
    ]
    assert values(
        spark.read.parquet(f"{out}/published_index").filter("error IS NOT NULL"),
        "entry_no",
    ) == [2]
