"""Tests for the CSV, ZIP, XML, HTML and landing directory readers. The corrupt documents are synthetic."""

import os
import zipfile
from contextlib import suppress
from datetime import datetime
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from aforo.errors import JobError, MissingInputError
from aforo.sources.archives import CorruptArchiveError, open_csv_sources
from aforo.sources.catalog_text import read_catalog_file
from aforo.sources.csv_blocks import explode_records, read_csv_blocks
from aforo.sources.csv_text import SplitOptions
from aforo.sources.feed_xml import feed_readings, extract_raw_fields
from aforo.sources.html_links import read_links
from aforo.sources.landing import read_landed
from aforo.sources.tables import DOWNLOADS, PAGES, POINTS, READINGS, SNAPSHOTS
from aforo.sources.zip_shares import read_entries
from aforo.storage import materialize
from tests.brute_force.parsing import split_csv
from tests.support import (
    assert_same_rows,
    at,
    make_feed_xml,
    write_landing_files,
    collect_rows,
    make_table_df,
    values,
    make_zip,
)


def read_payload_blocks(spark, payloads, **options):
    files_df = make_table_df(
        spark, DOWNLOADS, [{"payload": payload} for payload in payloads]
    )
    return read_csv_blocks(files_df, ["file_id"], lit(False), SplitOptions(**options))


@pytest.mark.parametrize(
    ("delimiter", "block_characters"), [(";", 1), ("|", 7), ("\t", 10_000)]
)
def test_random_csv_parsing_matches_reference_parser(
    spark, delimiter, block_characters
):
    rng = Random(10)
    alphabet = ["a", "ñ", " ", '"', '"', delimiter, delimiter, "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)]
    payloads = [text.encode() for text in texts]
    blocks_df = read_payload_blocks(
        spark,
        payloads,
        choose_delimiter=lambda header: delimiter,
        block_characters=block_characters,
    )
    expected = [
        (file_id, record_no, fields)
        for file_id, text in enumerate(texts, 1)
        for record_no, fields in enumerate(split_csv(text, delimiter)[1:], 1)
    ]
    assert (
        values(explode_records(blocks_df, "file_id"), "file_id", "record_no", "fields")
        == expected
    )


@pytest.mark.parametrize(
    ("range_bytes", "block_characters"), [(1, 100), (7, 2), (30, 7)]
)
def test_byte_range_read_matches_whole_file_read(
    spark, tmp_path, range_bytes, block_characters
):
    rng = Random(13)
    alphabet = ["a", "ñ", '"', '"', ";", ";", ",", "\n", "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(80)]
    contents = [
        text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1", "utf-16"]))
        for text in [*texts, "\n" * 99]
    ]
    files_df = read_landed(
        spark,
        DOWNLOADS,
        write_landing_files(
            tmp_path, {f"{n}.csv": content for n, content in enumerate(contents)}
        ),
    )
    whole_file_df, byte_range_df = (
        materialize(
            read_csv_blocks(
                files_df, ["file_id"], lit(False), SplitOptions(**size_options)
            ),
            "blocks",
        )
        for size_options in (
            {},
            {"range_bytes": range_bytes, "block_characters": block_characters},
        )
    )
    assert_same_rows(
        explode_records(byte_range_df, "file_id"),
        explode_records(whole_file_df, "file_id"),
    )
    assert_same_rows(
        *(
            blocks_df.filter("block_no = 0").drop("records")
            for blocks_df in (byte_range_df, whole_file_df)
        )
    )
    block_offsets = values(byte_range_df, "file_id", "block_no", "records_before")
    assert all(
        a[0] != b[0] or (a[1] < b[1] and a[2] <= b[2])
        for a, b in pairwise(block_offsets)
    )


def test_detects_csv_encoding_and_dialect(spark):
    expected = {
        b'\n"a,b,c"|d\n': ("utf-8", False, "|", ["a,b,c", "d"]),
        b"a,b;c": ("utf-8", False, ";", ["a,b", "c"]),
        "año\tb".encode("utf-8-sig"): ("utf-8", True, "\t", ["año", "b"]),
        "año,b".encode("utf-16"): ("utf-16", True, ",", ["año", "b"]),
        b"a\n" * 600_000 + b"\xf1": ("latin-1", False, ";", ["a"]),
        b"a" + "\nñ".encode() * 800_000: ("utf-8", False, ";", ["a"]),
        b"\r\n": ("utf-8", False, None, None),
    }
    blocks_df = read_payload_blocks(spark, expected, headers_only=True)
    actual = values(blocks_df, "file_id", "encoding", "has_bom", "delimiter", "header")
    assert [row[1:] for row in actual] == list(expected.values())


def test_large_file_parsing_is_distributed_across_all_partitions(spark):
    records_df = explode_records(
        read_payload_blocks(spark, [b"a;b\n" + b"1;2\n" * 200_000])
    )
    partition_sizes = values(
        records_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 200_000
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(
        [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    ),
    st.integers(0, 400),
    st.integers(1, 255),
)
def test_corrupt_archive_raises_or_returns_correct_content(
    compression, offset, xor_mask
):
    content = b"a;b\n" + b"1;2\n" * 20
    archive = bytearray(make_zip(("a.csv", content), compression=compression))
    archive[offset % len(archive)] ^= xor_mask
    with suppress(CorruptArchiveError), open_csv_sources(
        bytes(archive), None, is_zip=True
    ) as entries:
        assert all(entry.open().read() == content for entry in entries)


@pytest.mark.parametrize("first_entry_only", [False, True])
def test_distributed_archive_read_matches_whole_archive_read(
    spark, tmp_path, first_entry_only
):
    csv_entries = [
        (f"{n}.csv", f"año\n{n}\n".encode(("latin-1", "utf-16")[n % 2]) * 9)
        for n in range(30)
    ]
    valid_zip = make_zip(
        ("notes.txt", "unharmed" * 9), *csv_entries, compression=zipfile.ZIP_STORED
    )
    archives = [
        valid_zip,
        valid_zip.replace(b"unharmed", b"tampered"),
        valid_zip[:-30],
        make_zip(("a.pdf", "x")),
        make_zip(),
    ]
    files_df = read_landed(
        spark,
        DOWNLOADS,
        write_landing_files(
            tmp_path, {f"{n}.zip": content for n, content in enumerate(archives)}
        ),
    )
    split_options = SplitOptions(
        first_entry_only=first_entry_only, with_digests=True, spread=False
    )
    whole_archive_df, distributed_df = (
        read_csv_blocks(
            files_df, ["file_id"], lit(True), split_options._replace(range_bytes=size)
        )
        for size in (10**6, 20)
    )
    assert_same_rows(distributed_df, whole_archive_df)
    assert_same_rows(
        read_entries(files_df, ["file_id"], share_bytes=20),
        read_entries(files_df, ["file_id"]),
    )
    assert ("bad_zip", "notes.txt") in values(
        distributed_df, "problem", "damaged_entry"
    )
    partition_ids_df = (
        distributed_df.filter("entry_no > 0").select(spark_partition_id()).distinct()
    )
    assert first_entry_only or partition_ids_df.count() > 1


def test_empty_landed_archive_is_readable(tmp_path):
    with open_csv_sources(
        None,
        write_landing_files(tmp_path, {"a.zip": make_zip()}) + "/a.zip",
        is_zip=True,
    ) as entries:
        assert entries == []


def test_feed_fields_are_trimmed_decoded_and_typed(spark):
    fields = {
        "fecha_hora": "08/07/2025 14:00:00",
        "idelem": " 007 ",
        "descripcion": "A &amp; B",
        "st_x": "440,5",
    }
    snapshots_df = make_table_df(
        spark,
        SNAPSHOTS,
        [{"payload": make_feed_xml(fields | {"carga": "7,5", "nivelServicio": 2})}],
    )
    (reading,) = collect_rows(feed_readings(snapshots_df, source_zone="Europe/Paris"))
    expected = {
        "fecha_hora": at(),
        "idelem": 7,
        "descripcion": "A & B",
        "st_x": 440.5,
        "nivel_servicio": 2.0,
    }
    assert (
        expected | {"carga": None, "intensidad": None, "subarea": ""}
    ).items() <= reading.items()


def test_large_snapshot_loads_atomically(spark):
    document = make_feed_xml(
        *({"idelem": point_id, "descripcion": "Peña"} for point_id in range(1, 20_001))
    )
    readings_df = feed_readings(
        make_table_df(
            spark, SNAPSHOTS, [{"payload": document}, {"payload": document[:-1]}]
        )
    )
    assert values(readings_df, "pm_no", "idelem", "descripcion") == [
        (n, n, "Peña") for n in range(1, 20_001)
    ]


def test_landed_snapshots_are_read_in_their_declared_encoding(spark, tmp_path):
    xml_template = '<?xml version="1.0" encoding="{}"?>' + make_feed_xml(
        {"descripcion": "Peña"}
    )
    files = {
        f"{encoding}.xml": xml_template.format(encoding).encode("latin-1")
        for encoding in ("ISO-8859-1", "UTF-8", "unheard-of")
    }
    raw_fields_df = extract_raw_fields(
        read_landed(spark, SNAPSHOTS, write_landing_files(tmp_path, files))
    )
    assert values(raw_fields_df, "outcome", "descripcion") == [
        ("ill_formed", None),
        ("ill_formed", None),
        ("loaded", "Peña"),
    ]


def test_extracts_anchors_from_malformed_html(spark):
    expected = {
        "<!--><a href=a>1</a><!---><a href=b>2</a><!-- --!><a href=c>3</a>": [
            ("a", "1"),
            ("b", "2"),
            ("c", "3"),
        ],
        f"<a href='&#{'9' * 5000};'>&#{'0' * 5000}65;&#{'1' * 5000};</a>": [
            ("\ufffd", "A\ufffd")
        ],
        "<a href=one>1<a href=two>2": [("one", "1"), ("two", "2")],
        "<a data-href=no title='href=no' HREF = yes href=no>x</A>": [("yes", "x")],
        "<a href>self</a><abbr href=no>x</abbr><a>none</a>": [("", "self")],
        '<img alt="<a href=no>"><style>a::after{content:"<a href=no>"}</style><!-- <a href=no>': [],
        "<a href='x?a=1&region=2&amp;b=&#51;'>1 &lt; 2 <!--no--><i>< 3</i></a>": [
            ("x?a=1&region=2&b=3", "1 < 2 < 3")
        ],
        "<a\nhref=' a b '\n>\n two\n lines&nbsp;</a >": [("a b", "two\n lines")],
        "<" * 50_000
        + "<p x=1 " * 20_000
        + "><a href=late>"
        + "<b>x</b>" * 20_000: [("late", "x" * 20_000)],
    }
    pages = [
        {"url": f"http://site{page_no}/", "html": html}
        for page_no, html in enumerate(expected)
    ]
    anchors_df = read_links(make_table_df(spark, PAGES, pages)).filter(
        "anchor_no IS NOT NULL"
    )
    assert values(anchors_df, "page_url", "anchor_no", "target", "title") == [
        (page["url"], anchor_no, page["url"] + target, title)
        for page in pages
        for anchor_no, (target, title) in enumerate(expected[page["html"]], 1)
    ]


def test_link_with_empty_path_preserves_base_url_path(spark):
    page = {
        "url": "http://site/a/../b",
        "html": "<a href=''></a><a href='?q'></a><a href='#f'></a><a href=c></a>",
    }
    targets = values(
        read_links(make_table_df(spark, PAGES, [page])), "anchor_no", "target"
    )
    assert targets == [
        (1, page["url"]),
        (2, page["url"] + "?q"),
        (3, page["url"] + "#f"),
        (4, "http://site/c"),
    ]


def test_download_url_excludes_metadata_directories(spark, out):
    write_landing_files(
        out, {"site/file_id=1/a.csv": "old", "site/file_id=2/http_status=404/a.csv": ""}
    )
    assert (
        values(read_landed(spark, DOWNLOADS, out), "url")
        == [f"file:{out}/site/a.csv"] * 2
    )


def test_parses_download_metadata_from_landing_path(spark, out):
    path_with_metadata = (
        "zone_id=3/snapshot_id=17/http_status=503/fetched_at=20250708T120500/feed.XML"
    )
    landed_df = read_landed(
        spark,
        SNAPSHOTS,
        write_landing_files(
            out, {path_with_metadata: "", "notes.txt": "x", ".partial.xml": "x"}
        ),
    )
    assert values(landed_df, "snapshot_id", "zone_id", "http_status", "fetched_at") == [
        (17, 3, 503, at(5))
    ]


def test_files_without_metadata_get_ids_in_modification_time_order(spark, out):
    write_landing_files(out, {"a.csv": "later", "b.csv": "earlier"})
    os.utime(f"{out}/b.csv", (86_400, 86_400))
    earlier, later = values(
        read_landed(spark, DOWNLOADS, out), "file_id", "url", "fetched_at"
    )
    assert earlier[1:] == (f"file:{out}/b.csv", datetime(1970, 1, 2))
    assert later[1] == f"file:{out}/a.csv"


def test_rejects_duplicate_landed_file_ids(spark, out):
    with pytest.raises(JobError, match="share an id"):
        read_landed(
            spark,
            DOWNLOADS,
            write_landing_files(out, {"file_id=1/a.csv": "", "file_id=1/b.csv": ""}),
        )


def test_reads_catalog_file_as_numbered_lines(spark, out):
    write_landing_files(out, {"catalog.csv": "título\r\n\r\nlast".encode("latin-1")})
    lines_df = read_catalog_file(spark, f"{out}/catalog.csv", portal_id=4)
    assert values(lines_df, "portal_id", "line_no", "line_text") == [
        (4, 1, "título"),
        (4, 2, ""),
        (4, 3, "last"),
    ]


def test_missing_inputs_raise_descriptive_errors(spark, awkward_dir, out):
    with pytest.raises(MissingInputError, match="no Parquet table at .*measure_points"):
        POINTS.load(spark, out)
    with pytest.raises(MissingInputError, match=r"lacks the column\(s\) id,"):
        POINTS.read(spark, READINGS.path_in(awkward_dir))
    with pytest.raises(MissingInputError, match="no landed file or folder"):
        read_landed(spark, SNAPSHOTS, out)
