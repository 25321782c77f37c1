"""Tests for bulk conversion: Parquet output, reruns and failure handling."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from aforo.portals import conversion
from aforo.portals.charsets import guess_charsets
from aforo.portals.conversion import Converter
from aforo.portals.data_sets import union_by_header
from aforo.sinks import typed_tables
from aforo.sources.landing import read_landed
from aforo.sources.tables import DOWNLOADS
from tests.brute_force import files as slow_files
from tests.support import (
    SimulatedCrash,
    get_file_stats,
    write_landing_files,
    local,
    get_query_plan,
    collect_rows,
    stop,
    make_table_df,
    values,
    make_zip,
)

TYPE_PARSERS = {
    "bigint": int,
    "double": float,
    "boolean": lambda text: text.lower() == "true",
    "string": str,
}


def downloads(spark, *files):
    return make_table_df(
        spark,
        DOWNLOADS,
        [{"url": f"http://site/{name}", "payload": payload} for name, payload in files],
    )


def content(path):
    return pq.read_table(local(path)).to_pydict()


def test_converted_values_match_source(spark, awkward_dir, out):
    ledger_df = Converter(spark, out).run(DOWNLOADS.load(spark, awkward_dir))
    paths = dict(values(ledger_df, "file_id", "parquet_path"))
    sources = [
        source
        for source in slow_files.csv_dialect_profile(awkward_dir)
        if source["names"]
    ]
    for source in sources:
        path = local(paths[source["file_id"]])
        (table_path,) = (
            path.glob(f"{source['entry_no']}-*") if source["entry_no"] else [path]
        )
        parsers = [
            TYPE_PARSERS[slow_files.type_of(raw_values)]
            for raw_values in source["columns"]
        ]
        assert content(table_path) == {
            name: [
                row[index] and parsers[index](row[index])
                for row in source["kept"].values()
            ]
            for index, name in enumerate(source["names"])
        }
    assert len(list(local(out).glob("tables/**/part-*.snappy.parquet"))) == len(sources)


def test_large_file_is_split_into_ordered_parts_with_consistent_schema(
    spark, tmp_path, out
):
    lines = ["n;late", *(f"{i};{i}" for i in range(50_000)), "50000;0.5"]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a/data.csv": "\n".join(lines), "b/data.csv": "n\n1\n", "empty.csv": ""},
    )
    ledger_df = Converter(spark, out, part_bytes=100_000).run(
        read_landed(spark, DOWNLOADS, landing_dir)
    )
    empty, small, large = values(ledger_df, "n_rows", "reason", "parquet_path")
    assert empty == (0, "empty_csv", "")
    assert content(small[2]) == {"n": [1]}
    assert content(large[2])["n"] == list(range(50_001))
    assert spark.read.parquet(large[2]).dtypes == [("n", "bigint"), ("late", "double")]
    assert len(list(local(large[2]).glob("part-*"))) > 4


def test_rerun_skips_unchanged_files_unless_overwrite_is_set(spark, out):
    files = [("same.csv", b"a\n1\n"), ("edited.csv", b"a\n2\n")]
    Converter(spark, out).run(downloads(spark, *files))
    initial_stats = get_file_stats(f"{out}/tables")

    downloads_df = downloads(spark, *files, files[0], ("edited.csv", b"a\n3\n"))
    runs = [
        (False, ["changed", "skipped"], 1),
        (False, ["skipped", "skipped"], 1),
        (True, ["changed", "changed"], 3),
    ]
    for overwrite, expected_actions, n_new_files in runs:
        ledger = values(
            Converter(spark, out).run(downloads_df, overwrite),
            "url",
            "action",
            "parquet_path",
        )
        assert [action for _, action, _ in ledger] == expected_actions
        assert [content(path) for *_, path in ledger] == [{"a": [3]}, {"a": [1]}]
        assert (
            len(get_file_stats(f"{out}/tables").items() - initial_stats.items())
            == n_new_files
        )

    superseded = values(Converter(spark, out).retired.read(), "parquet_path")
    assert sorted(map(local, [*superseded, *(path for *_, path in ledger)])) == sorted(
        local(out).glob("tables/*/*")
    )


def test_file_is_reprocessed_after_crash_before_ledger_commit(spark, out, monkeypatch):
    downloads_df = downloads(spark, ("a.csv", b"a\n1\n"))
    failing_converter = Converter(spark, out)
    monkeypatch.setattr(failing_converter.ledger, "record", stop)
    with pytest.raises(SimulatedCrash):
        failing_converter.run(downloads_df)
    assert values(Converter(spark, out).run(downloads_df), "action", "status") == [
        ("new", "converted")
    ]


def test_interrupted_run_keeps_committed_batches(spark, out, monkeypatch):
    downloads_df = downloads(spark, *((f"{i}.csv", b"a\n1\n") for i in range(6)))
    failing_converter = Converter(spark, out, wave_files=2)
    commits = [stop, *[failing_converter.ledger.record] * 2]
    monkeypatch.setattr(
        failing_converter.ledger, "record", lambda outcomes: commits.pop()(outcomes)
    )
    with pytest.raises(SimulatedCrash):
        failing_converter.run(downloads_df)
    assert (
        values(Converter(spark, out, wave_files=1).run(downloads_df), "action")
        == ["new"] * 2 + ["skipped"] * 4
    )


def test_transient_storage_error_is_retried_and_persistent_error_fails_task(
    tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("connection reset")

    blocks = pa.table(
        {
            "owner": [1],
            "column_names": [["a"]],
            "data_types": [["bigint"]],
            "rows": [[["1"]]],
        }
    )
    attempts = [fail] * 3 + [typed_tables.write_file, fail]
    monkeypatch.setattr(typed_tables, "_RETRY_WAITS", (0, 0))
    monkeypatch.setattr(typed_tables, "write_file", lambda *args: attempts.pop()(*args))
    assert (
        typed_tables._write_part(str(tmp_path), "t/part.parquet", blocks)["n_written"]
        == 1
    )
    with pytest.raises(OSError, match="connection reset"):
        typed_tables._write_part(str(tmp_path), "t/part.parquet", blocks)


def test_landing_file_content_is_read_once_and_shuffled_once(
    spark, tmp_path, out, without_broadcast, monkeypatch
):
    plans = []
    original_materialize = conversion.materialize
    monkeypatch.setattr(
        conversion,
        "materialize",
        lambda df, name: plans.append(get_query_plan(df))
        or original_materialize(df, name),
    )
    Converter(spark, out).run(
        read_landed(
            spark,
            DOWNLOADS,
            write_landing_files(tmp_path / "landing", {"a.csv": "a\n1\n"}),
        )
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:rows|records)#", "".join(plans)))
        == 1
    )
    assert (
        len(re.findall(r"\) MapInArrow\nInput .*\nArguments: expand", "".join(plans)))
        == 1
    )


@pytest.mark.parametrize(
    ("detect_charset", "price"), [(False, "5 \x80"), (True, "5 €")]
)
def test_charset_detection_preserves_euro_sign(spark, out, detect_charset, price):
    downloads_df = downloads(spark, ("a.csv", "precio\n5 €\n".encode("cp1252")))
    (path,) = values(
        Converter(spark, out, detect_charset=detect_charset).run(downloads_df),
        "parquet_path",
    )
    assert content(path) == {"precio": [price]}


def test_write_failure_leaves_no_partial_output_and_does_not_block_other_files(
    spark, out, monkeypatch
):
    original_write = conversion.write_typed_tables

    def write_as_bigint(blocks_df, root):
        return original_write(blocks_df.withColumn("data_types", lit(["bigint"])), root)

    monkeypatch.setattr(conversion, "write_typed_tables", write_as_bigint)
    downloads_df = downloads(
        spark,
        ("a.zip", make_zip(("fine.csv", "a\n1\n"), ("text.csv", "a\nx\n"))),
        ("b.csv", b"a\n2\n"),
    )
    failed, converted = values(
        Converter(spark, out).run(downloads_df),
        "url",
        "status",
        "reason",
        "parquet_path",
    )
    assert failed[1:] == ("error", "write_failed", "")
    assert [path.parent for path in get_file_stats(f"{out}/tables")] == [
        local(converted[3])
    ]


def test_sources_with_same_header_are_unioned_with_lineage_columns(spark, out):
    archive = make_zip(
        ("b.csv", "n,año\n1.5,\n".encode("latin-1")), ("other.csv", "año,n\n")
    )
    downloads_df = downloads(
        spark, ("a.csv", "n;año\n1;true\n".encode("utf-16")), ("b.zip", archive)
    )
    (_, header_only_path), (_, union_path) = values(
        union_by_header(downloads_df, out, part_bytes=4), "n_rows", "path"
    )
    df = spark.read.parquet(union_path)
    assert values(df, "n", "año", "source_file_id", "source_entry_no") == [
        (1.0, True, 1, 0),
        (1.5, None, 2, 1),
    ]
    assert content(header_only_path)["año"] == []


def test_detected_charset_matches_source_encoding(spark):
    accented_text = "calle;año\nPeñón de Cádiz;1º\n"
    euro_text = "precio\n5 €\n"
    cases = [
        ("latin-1", accented_text),
        ("cp850", accented_text),
        ("mac-roman", accented_text),
        ("iso-8859-15", euro_text),
        ("windows-1252", euro_text + "“oferta”\n"),
        ("windows-1252", "a\n" * 300_000 + euro_text),
    ]
    files = [
        (f"{i}.csv", text.encode(charset)) for i, (charset, text) in enumerate(cases)
    ]
    unicode_files = [
        (f"{charset}.csv", accented_text.encode(charset))
        for charset in ("utf-8", "utf-16")
    ]
    archive = (
        "a.zip",
        make_zip(("ascii.csv", "a\n"), ("a.csv", euro_text.encode("cp1252"))),
    )
    detected = collect_rows(
        guess_charsets(downloads(spark, *files, archive, *unicode_files))
    )
    assert [row[1] for row in values(detected, "file_id", "charset")] == [
        *(name for name, _ in cases),
        "windows-1252",
    ]
    assert set(values(detected, "confidence")) == {1}
