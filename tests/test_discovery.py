"""Tests for resource discovery limits and the end-to-end portal job."""

import csv
import re
from random import Random

import pytest

from aforo.errors import EmptyInputError
from aforo.portals.discovery import Discovery
from aforo.portals.inventory import INVENTORY_COLUMNS, convert_portals
from aforo.portals.links import LinkGraph
from aforo.sources.tables import CATALOG_LINES, PAGES, PORTALS
from tests.brute_force import discovery as slow_discovery
from tests.support import (
    assert_same_rows,
    counting_jobs,
    write_landing_files,
    local,
    collect_rows,
    make_table_df,
    values,
    write_tables,
    make_zip,
)


def discover(spark, data_dir, catalog, links, start_url=None, **limits):
    """Build a ``Discovery`` for a single portal whose pages are given as ``{page name: link targets}``."""
    pages = [
        {
            "url": f"http://site/{name}",
            "html": "".join(f'<a href="{target}">{name}</a>' for target in targets),
        }
        for name, targets in links.items()
    ]
    tables = {
        PORTALS: [{"portal_id": 1, "start_url": start_url, "allowed_hosts": ["site"]}],
        CATALOG_LINES: [
            {"portal_id": 1, "line_text": f"http://site/{name}"} for name in catalog
        ],
        PAGES: pages,
    }
    portals_df, catalog_df, pages_df = (
        table.load(spark, write_tables(data_dir, {table: rows}))
        for table, rows in tables.items()
    )
    return Discovery(portals_df, catalog_df, LinkGraph(pages_df), **limits)


@pytest.mark.parametrize("small_portal_offers", [0, 40, 1000])
def test_links_over_per_page_limit_are_assigned_to_later_pages(
    spark, tmp_path, small_portal_offers
):
    rng = Random(11)
    links = {
        f"p{page}": [f"{rng.randrange(40)}.csv" for _ in range(rng.choice([2, 12]))]
        for page in range(14)
    }
    catalog = [*links, "p1#again"]
    discovery = discover(
        spark,
        tmp_path,
        catalog,
        links,
        max_per_page=3,
        small_portal_offers=small_portal_offers,
    )
    assert_same_rows(
        discovery.catalog_page_resources(),
        slow_discovery.catalog_page_resources(str(tmp_path), 3),
    )


def test_spark_job_count_is_bounded_when_many_pages_share_links(spark, tmp_path):
    links = {f"p{page}": [f"{i}.csv" for i in range(6000)] for page in range(20)}
    discovery = discover(spark, tmp_path, links, links)
    with counting_jobs(spark) as get_job_count:
        resources = values(
            discovery.catalog_page_resources(), "resource_no", "page_url"
        )
    assert resources == [(i + 1, f"http://site/p{i // 300}") for i in range(6000)]
    assert get_job_count() < 25


def test_crawl_stops_at_max_pages_and_rediscovered_resource_keeps_its_number(
    spark, tmp_path
):
    links = {
        "start": ["second", "third", "c.csv"],
        "second": ["a.csv"],
        "third": ["beyond.csv"],
    }
    discovery = discover(
        spark,
        tmp_path,
        ["third", "a.csv", "b.zip"],
        links,
        "http://site/start",
        max_pages=2,
    )
    assert values(
        discovery.numbered_resources(), "resource_no", "url", "source", "resource_title"
    ) == [
        (1, "http://site/a.csv", "crawl", "second"),
        (2, "http://site/b.zip", "catalog", ""),
        (3, "http://site/c.csv", "crawl", "start"),
    ]


def test_inventory_records_status_and_paths_for_each_resource(spark, tmp_path, out):
    files = {
        "site/2024/data.csv": "a\n1\n",
        "site/2025/data.csv": "a\n1\n2\n",
        "año.zip": make_zip(
            ("good.csv", "a\n1\n2\n3\n"), ("blank.csv", ""), ("void.csv", "\n")
        ),
        "undiscovered.csv": "a\n1\n",
    }
    discovery = discover(
        spark,
        tmp_path,
        ["2024/data.csv", "2025/data.csv", "files/año.zip", "missing.csv"],
        {},
    )
    inventory = collect_rows(
        convert_portals(
            discovery, write_landing_files(tmp_path / "landing", files), out
        )
    )

    assert values(inventory, "n_rows", "status", "note") == [
        (0, "error", "no file was landed for this URL"),
        (1, "converted", ""),
        (2, "converted", ""),
        (3, "converted", "entries without a header: blank.csv | void.csv"),
    ]
    for row in inventory:
        for path in (row["local_path"], row["parquet_path"]):
            assert (
                local(path).is_relative_to(tmp_path) and local(path).exists()
                if row["n_rows"]
                else path == ""
            )
    assert len(list(local(out).glob("tables/**/part-*"))) == 3
    parts = [
        csv.DictReader(path.read_text("utf-8").splitlines())
        for path in local(out).glob("inventory.csv/part-*")
    ]
    assert [list(row) for part in parts for row in part] == [INVENTORY_COLUMNS] * 4


def test_mirrored_files_are_matched_by_query_string_and_under_partition_dirs(
    spark, tmp_path, out
):
    files = {
        "site/x.csv": "a\n1\n",
        "site/x.csv?v=2": "a\n1\n2\n",
        "site/y.csv": "a\n1\n2\n3\n",
        "http_status=404/site/gone.csv": "",
        "site/file_id=1/twice.csv": "a\n",
        "site/file_id=2/twice.csv": "a\n1\n2\n3\n4\n",
    }
    discovery = discover(
        spark,
        tmp_path,
        ["x.csv", "x.csv?v=2", "x.csv?v=3", "y.csv?v=1", "gone.csv", "twice.csv"],
        {},
    )
    inventory = values(
        convert_portals(
            discovery, write_landing_files(tmp_path / "landing", files), out
        ),
        "url",
        "reason",
        "n_rows",
    )
    assert [row[1:] for row in inventory] == [
        ("http_error", 0),
        ("", 4),
        ("", 1),
        ("", 2),
        ("not_landed", 0),
        ("", 3),
    ]


def test_every_portal_without_resources_is_reported(spark, tmp_path, out, caplog):
    discovery = discover(spark, tmp_path, ["a.csv"], {})
    discovery.portals = make_table_df(
        spark, PORTALS, [{"portal_id": portal_id} for portal_id in range(1, 252)]
    )
    convert_portals(
        discovery, write_landing_files(tmp_path / "landing", {"a.csv": "a\n"}), out
    )
    logged_ids = re.findall(
        r"\d+", "".join(re.findall(r"portal\(s\)(.*\n)", caplog.text))
    )
    report_df = spark.read.csv(f"{out}/portals_without_resources.csv", header=True)
    assert (
        sorted(logged_ids)
        == values(report_df, "portal_id")
        == sorted(map(str, range(2, 252)))
    )


def test_portal_job_fails_when_no_resources_are_discovered(spark, tmp_path, out):
    with pytest.raises(EmptyInputError):
        convert_portals(
            discover(spark, tmp_path, ["about"], {"about": ["guide.pdf"]}),
            str(tmp_path),
            out,
        )
    assert not local(out).exists()
