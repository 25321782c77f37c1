"""Tests that every job accepts a landing folder with a manifest in place of the downloads table."""

import pytest

from aforo.portals.conversion import Converter
from aforo.portals.discovery import Discovery
from aforo.portals.downloads import find_broken_links
from aforo.portals.inventory import convert_portals
from aforo.portals.landing_area import land_downloads, read_manifest
from aforo.portals.links import LinkGraph
from aforo.sources.landing import StreamSource, read_landed
from aforo.sources.tables import CATALOG_LINES, DOWNLOADS, PAGES, PORTALS
from aforo.streaming.ingest import FileConversion
from tests.brute_force import discovery as slow_discovery
from tests.brute_force import files as slow_files
from tests.support import (
    assert_same_rows,
    get_file_stats,
    make_df,
    write_landing_files,
    local,
    stored,
    make_table_df,
    values,
)


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    """Land the edge-case downloads in two batches and return the landing folder."""
    files = DOWNLOADS.load(spark, awkward_dir)
    path = str(tmp_path_factory.mktemp("landing area"))
    land_downloads(files.filter(files.file_id <= files.count() // 2), path)
    land_downloads(files, path)
    return path


def test_landed_files_match_download_payloads(spark, awkward_dir, folder):
    manifest = read_manifest(spark, folder)
    assert_same_rows(
        manifest.drop("local_path"), slow_files.downloads_land(awkward_dir)
    )
    payloads = dict(values(stored(awkward_dir, "portal_files"), "file_id", "payload"))
    for file_id, outcome, path in values(manifest, "file_id", "outcome", "local_path"):
        assert (
            local(path).read_bytes() == payloads[file_id]
            if outcome in ("downloaded", "cached")
            else path == ""
        )


def test_rerun_skips_landed_files_unless_overwrite_is_set(spark, out):
    urls = [
        "http://site/a/x.csv",
        "http://site/b/x.csv",
        "http://site/a/X.csv",
        "http://site/a/x.csv?v=2",
    ]
    files = make_table_df(
        spark,
        DOWNLOADS,
        [{"url": url, "payload": url.encode()} for url in [*urls, urls[0]]],
    )
    manifest = values(land_downloads(files, out), "file_id", "local_path")
    stats_before = get_file_stats(out)
    assert len({path.lower() for _, path in manifest}) == len(urls)
    assert (
        values(land_downloads(files, out), "file_id", "local_path") == manifest
        and get_file_stats(out) == stats_before
    )
    local(manifest[0][1]).write_text("damaged for the test")
    assert (
        values(land_downloads(files, out, overwrite=True), "file_id", "local_path")
        == manifest
    )
    assert local(manifest[0][1]).read_text() == urls[0]


def test_batch_conversion_accepts_landing_folder(spark, awkward_dir, folder, out):
    ledger = Converter(spark, out).run(read_landed(spark, DOWNLOADS, folder))
    outcomes = ledger.drop("note", "parquet_path", "previous_status", "action")
    assert_same_rows(outcomes, slow_files.landed_files_convert(awkward_dir))


def test_custom_manifest_allows_minimal_schema_and_missing_files(spark, tmp_path, out):
    landing = write_landing_files(tmp_path / "landing", {"x": "a\n1\n"})
    rows = [
        (1, "http://site/a.csv", "x"),
        (2, "http://site/a.csv?v=2", f"{landing}/x"),
        (3, "http://site/b.csv", "y"),
    ]
    make_df(spark, "file_id bigint, url string, local_path string", rows).write.parquet(
        f"{landing}/manifest"
    )
    ledger = Converter(spark, out).run(read_landed(spark, DOWNLOADS, landing))
    assert values(ledger, "file_id", "reason", "n_rows") == [
        (1, "", 1),
        (2, "", 1),
        (3, "not_landed", 0),
    ]


def test_streaming_conversion_accepts_landing_folder(spark, awkward_dir, folder, out):
    job = FileConversion(spark, out)
    job.catch_up(StreamSource(spark, DOWNLOADS, folder, out, files_per_batch=1).stream)
    outcomes = job.result().drop("note", "parquet_path", "previous_status", "action")
    assert_same_rows(outcomes, slow_files.stream_file_conversion(awkward_dir))


def test_inventory_and_link_check_accept_landing_folder(
    spark, awkward_dir, folder, out
):
    portals, lines, pages = (
        table.load(spark, awkward_dir) for table in (PORTALS, CATALOG_LINES, PAGES)
    )
    graph = LinkGraph(pages)
    inventory = convert_portals(Discovery(portals, lines, graph), folder, out)
    outcomes = inventory.drop("local_path", "parquet_path", "note")
    assert_same_rows(outcomes, slow_discovery.portal_convert_inventory(awkward_dir))
    broken_links = find_broken_links(
        graph.anchors, read_landed(spark, DOWNLOADS, folder)
    )
    assert_same_rows(broken_links, slow_discovery.broken_resource_links(awkward_dir))
