"""Tests comparing the generic operators with reference implementations, on small-input and fully distributed paths."""

import re
from itertools import groupby, islice, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from aforo.functions.times import minutes
from aforo.operators.columns import create_empty_df
from aforo.operators.components import connected_components
from aforo.operators.expand import BATCH_BYTES, expand_rows
from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.operators.partitions import repartition_round_robin, ensure_parallelism
from aforo.operators.proximity import proximity_clusters
from aforo.operators.ranking import exact_medians, with_row_number
from aforo.operators.runs import find_constant_runs
from aforo.operators.traversal import shortest_depths, compute_visit_order
from aforo.session import temporary_settings
from aforo.storage import materialize
from tests.brute_force.discovery import traverse_breadth_first
from tests.brute_force.traffic import clusters_by_distance
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    group_rows,
    get_query_plan,
    collect_rows,
    values,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcast, how):
    keys = [1] * 60 + [None] * 30 + [2, 3, 3]
    facts = make_df(spark, "key int, fact int", zip(keys, range(100)))
    lookup = make_df(
        spark,
        "key int, detail string",
        [(1, "a"), (1, "a"), (3, "c"), (4, "d"), (None, "n")],
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, without_broadcast):
    facts = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined = lookup_join(
            facts,
            spark.range(30_000).selectExpr("id AS key", "-id AS detail"),
            ["key"],
            "inner",
        )
        partition_sizes = values(
            joined.select(spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize(("wanted", "n_rows"), [("id < 5", 5), ("id >= 5", 99_995)])
def test_semi_join_avoids_shuffle_when_few_or_nearly_all_ids_match(
    spark, wanted, n_rows
):
    documents = materialize(
        spark.range(100_000).withColumn("payload", F.hex("id")), "documents"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        matched = semi_join_by_id(documents, documents.filter(wanted), "id")
        assert "hashpartitioning" not in get_query_plan(matched)
        assert matched.filter(wanted).count() == matched.count() == n_rows


def test_fact_table_is_not_broadcast_even_when_smaller_on_disk(spark):
    facts = materialize(
        spark.range(1000).selectExpr("0L AS id", "repeat('x', 1000) AS payload"),
        "facts",
    )
    plan = get_query_plan(lookup_join(facts, spark.range(10_000), ["id"], "inner"))
    (broadcast_input,) = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert "payload" not in broadcast_input


def test_join_with_empty_df_is_optimized_away(spark):
    assert "Join" not in get_query_plan(
        create_empty_df(spark, "id bigint").join(spark.range(10**9), "id", "left_anti")
    )


def test_ensure_parallelism_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_query_plan(ensure_parallelism(spark.range(10), "id"))
    assert "Exchange" not in get_query_plan(
        ensure_parallelism(spark.range(10**9), "id")
    )


def test_round_robin_repartition_distributes_rows_evenly(spark):
    n_tasks = spark.sparkContext.defaultParallelism
    repartitioned = repartition_round_robin(
        spark.range(2 * n_tasks).withColumn("file", lit("a")), "file", "id"
    )
    assert values(
        repartitioned.select(spark_partition_id().alias("task")), "task"
    ) == sorted(2 * list(range(n_tasks)))


def test_one_row_can_expand_into_many_batches(spark):
    def generate_rows(limit):
        return ((number,) for number in range(limit))

    expanded = expand_rows(
        spark.range(6),
        generate_rows,
        ["id"],
        "number int",
        ["id"],
        lambda item: BATCH_BYTES // 2,
    )
    assert values(expanded, "id", "number") == [
        (limit, number) for limit in range(6) for number in range(limit)
    ]


def test_row_numbers_are_consecutive_across_buckets(spark):
    positions = Random(5).sample(range(-500, 500), 200)
    df = make_df(
        spark,
        "key int, place int",
        [(position % 3, position) for position in positions],
    )
    numbered = with_row_number(
        df, "key", col("place"), floor(col("place") / 64), "number"
    )
    expected = [
        (key, position, row_number)
        for key in range(3)
        for row_number, position in enumerate(
            sorted(position for position in positions if position % 3 == key), 1
        )
    ]
    assert values(numbered, "key", "place", "number") == expected


def test_medians_are_exact(spark):
    rng = Random(6)
    candidate_values = [
        0.0,
        -1e-9,
        1e-9,
        -5.0,
        1e300,
        *(100 + step / 1000 for step in range(20)),
    ]
    histogram = [
        {"key": key, "value": value, "count": rng.randint(1, 3)}
        for key in range(200)
        for value in rng.sample(candidate_values, rng.randint(1, 6))
    ]
    expected = []
    for key, rows in group_rows(histogram, "key").items():
        observations = [row["value"] for row in rows for _ in range(row["count"])]
        expected.append(
            {"key": key, "n_values": len(observations), "median": median(observations)}
        )
    histogram_with_null = make_df(
        spark, "key int, value double, count int", [*histogram, (0, None, 9)]
    )
    assert_same_rows(
        exact_medians(histogram_with_null, ["key"], "value", "count"), expected
    )


def test_constant_runs_span_hour_boundaries_and_end_at_gaps(spark):
    rng, rows, expected = Random(7), [], []
    for key in range(20):
        minute, segment_id, value, series = 0, 0, 0, []
        for _ in range(150):
            step = rng.choice([5] * 20 + [15, 16, 130])
            minute, segment_id, value = (
                minute + step,
                segment_id + (step > 15),
                value ^ (rng.random() < key / 40),
            )
            series.append((segment_id, value, at(minute)))
        rows += [(key, time, value) for _, value, time in series]
        runs = (
            [time for *_, time in run]
            for _, run in groupby(series, key=lambda row: row[:2])
        )
        expected += [(key, run[0], run[-1], len(run)) for run in runs if len(run) >= 3]
    series = make_df(spark, "key int, time timestamp_ntz, state int", rows)
    runs = find_constant_runs(
        series,
        "key",
        "time",
        col("state"),
        col("state"),
        col("n_rows") >= 3,
        minutes(15),
    )
    assert values(runs, "key", "first_time", "last_time", "n_rows") == expected


@pytest.mark.parametrize("small_graph_edges", [0, 50, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, small_graph_edges):
    chain = list(range(150))
    star = list(range(1000, 1050))
    edges = (
        [(1, *pair) for pair in pairwise(chain)]
        + [(1, node, 1000) for node in star]
        + [(2, 0, 1000)] * 2
    )
    labels = connected_components(
        make_df(spark, "graph int, a int, b int", edges), "graph", small_graph_edges
    )
    components = [
        values(members, "node")
        for members in group_rows(collect_rows(labels), "graph", "component").values()
    ]
    assert sorted(components) == [chain, [0, 1000], star]


def test_proximity_clusters_are_exact_in_dense_regions(spark):
    rng = Random(8)

    def make_dense_cluster(x, y):
        return [(x + rng.uniform(0, 20), y + rng.uniform(0, 20)) for _ in range(150)]

    # Two dense clusters connected by one pair exactly a radius apart, and two lines just over a radius apart.
    bridged_clusters = [
        *make_dense_cluster(0, 0),
        (50.0, 0.0),
        (350.0, 0.0),
        *make_dense_cluster(370, 0),
    ]
    parallel_lines = [
        (5000.0 + step + offset, 5000.0 + step)
        for step in range(150)
        for offset in (0, 425)
    ]
    scattered = [
        (rng.uniform(-9000, -4000), rng.uniform(-2500, 2500)) for _ in range(300)
    ]
    positions = dict(
        enumerate(
            [*bridged_clusters, *parallel_lines, *scattered, *[(9000.0, 9000.0)] * 50]
        )
    )
    points = make_df(
        spark,
        "hour int, id int, x double, y double",
        [(1, key, *xy) for key, xy in positions.items()],
    )
    expected = [
        (key, min(members), len(members))
        for key, members in clusters_by_distance(positions, 300).items()
    ]
    assert (
        values(
            proximity_clusters(points, "hour", "id", 300),
            "id",
            "cluster_id",
            "cluster_size",
        )
        == expected
    )


@pytest.fixture(scope="module")
def site_links():
    """Return adjacency lists for a large and a small site, including cycles, duplicate links and dead links."""
    rng = Random(9)
    return {
        f"{site}/{page}": [f"{site}/{rng.randrange(size + 2)}" for _ in range(4)]
        for site, size in (("large", 60), ("small", 4))
        for page in range(size)
    }


START_URLS = {1: "large/0", 2: "large/7", 3: "small/0", 4: "large/nowhere"}


@pytest.mark.parametrize("small_graph_links", [100, 10_000])
def test_visit_order_matches_breadth_first_search(spark, site_links, small_graph_links):
    targets_by_page = {
        page: [*targets, f"{targets[0]}#top"] for page, targets in site_links.items()
    }
    links = [
        (page[:5], page, *link)
        for page, targets in targets_by_page.items()
        for link in enumerate(targets)
    ]
    visits = compute_visit_order(
        make_df(
            spark,
            "walk_id int, site string, url string",
            [(walk_id, url[:5], url) for walk_id, url in START_URLS.items()],
        ),
        make_df(spark, "site string, page string, position int, target string", links),
        40,
        small_graph_links,
    )
    expected = [
        (walk_id, visit_no, *visit)
        for walk_id, start in START_URLS.items()
        for visit_no, visit in enumerate(
            islice(
                traverse_breadth_first(
                    start, lambda url: targets_by_page.get(url.split("#")[0], [])
                ),
                40,
            ),
            1,
        )
    ]
    assert (
        values(visits, "walk_id", "visit_no", "url", "depth", "parent_url") == expected
    )


@pytest.mark.parametrize("small_graph_links", [0, 200, 10_000])
def test_shortest_depths_match_breadth_first_search(
    spark, site_links, small_graph_links
):
    pages = [
        (walk_id, url, targets, url == start)
        for walk_id, start in START_URLS.items()
        for url, targets in site_links.items()
    ]
    schema = "walk_id int, url string, targets array<string>, is_start boolean"
    expected = [
        (walk_id, url, depth)
        for walk_id, start in START_URLS.items()
        for url, depth, _ in traverse_breadth_first(
            start, lambda url: site_links.get(url, [])
        )
        if url in site_links
    ]
    depths = shortest_depths(make_df(spark, schema, pages), small_graph_links)
    assert values(depths, "walk_id", "url", "depth") == sorted(expected)
