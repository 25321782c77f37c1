"""Tests for query plan structure: shuffle counts, JVM-only execution and redundant scans."""

import re

import pytest

from aforo.plans import feed, files, history, readings, recent
from aforo.sources.tables import READINGS
from aforo.traffic.maps import markers
from aforo.traffic.recent import newest_readings
from tests.support import at, counting_jobs, get_query_plan, count_scanned_rows, values


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (readings.traffic_enriched_view, 0),
        (history.traffic_unified_view, 0),
        (recent.latest_enriched_readings, 0),
        (recent.map_markers, 0),
        (readings.traffic_summary_view, 1),
        (readings.traffic_validate, 1),
        (readings.readings_deduplicate, 1),
        (recent.top_points_last_hour, 1),
        (history.history_daily_summary, 1),
    ],
)
def test_typed_queries_have_expected_shuffle_count_and_stay_in_jvm(
    spark, awkward_dir, query, n_shuffles
):
    plan = get_query_plan(query(spark, awkward_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("panel", [newest_readings, markers])
def test_latest_rows_and_fetch_time_use_single_scan(spark, awkward_dir, panel):
    readings_df = READINGS.load(spark, awkward_dir)
    with counting_jobs(spark) as n_jobs:
        latest_df = panel(readings_df)
    assert n_jobs() == 1 and count_scanned_rows(latest_df) == 0


def test_payload_column_is_scanned_at_most_once(spark, awkward_dir):
    for query, n_reads in ((files.csv_records, 1), (files.resource_output_names, 0)):
        assert (
            len(
                re.findall(
                    "ReadSchema: .*payload", get_query_plan(query(spark, awkward_dir))
                )
            )
            == n_reads
        )
