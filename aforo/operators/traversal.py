"""Breadth-first search (BFS) over the link graphs of many sites at once.

The links available to each traversal are counted first. A traversal with at most ``SMALL_GRAPH_LINKS`` runs in
a single task, so most finish in one pass regardless of depth. Larger traversals run together as a
level-synchronous BFS using joins, so that no task has to hold their entire graph.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from aforo.functions.urls import strip_fragment
from aforo.operators.expand import expand_rows
from aforo.operators.joins import lookup_join
from aforo.storage import materialize, materialize_and_count

# About a second of work and a few tens of megabytes for one task.
SMALL_GRAPH_LINKS = 200_000
_RANKING_BUCKETS = 64


def compute_visit_order(
    starts: DataFrame,
    links: DataFrame,
    max_visits: int,
    small_graph_links: int = SMALL_GRAPH_LINKS,
) -> DataFrame:
    """Return the first ``max_visits`` URLs of each traversal, with ``visit_no``, ``depth`` and ``parent_url``.

    ``starts`` has ``walk_id``, ``site`` and ``url``; ``links`` has ``site``, ``page``, ``target`` and a
    ``position`` that is unique within the page. URLs are matched to pages with their fragment stripped, and
    links must stay within their site.
    """
    # A site's links are replicated per traversal, so even a small site can exceed the threshold.
    sites = links.select("site", "page").unionByName(
        starts.select("site", "url"), allowMissingColumns=True
    )
    sizes = sites.groupBy("site").agg(
        (F.count("page") * F.count("url")).alias("n_links")
    )
    large_sites = sizes.filter(col("n_links") > small_graph_links).select("site")
    large_sites, n_large = materialize_and_count(large_sites, "large-sites")
    if not n_large:
        return _visit_order_locally(starts, links, max_visits)

    def filter_small_sites(df: DataFrame) -> DataFrame:
        return lookup_join(df, large_sites, ["site"], "left_anti")

    def filter_large_sites(df: DataFrame) -> DataFrame:
        return lookup_join(df, large_sites, ["site"], "left_semi").drop("site")

    large_site_visits = _visit_order_by_level(
        filter_large_sites(starts),
        materialize(filter_large_sites(links), "links"),
        max_visits,
    )
    return _visit_order_locally(
        filter_small_sites(starts), filter_small_sites(links), max_visits
    ).unionByName(large_site_visits)


def _visit_order_locally(
    starts: DataFrame, links: DataFrame, max_visits: int
) -> DataFrame:
    site_links = links.select(
        "site", struct("position", "page", "target").alias("link")
    )
    walk_links = lookup_join(site_links, starts, ["site"], "inner")
    walks = walk_links.unionByName(starts, allowMissingColumns=True).groupBy(
        "walk_id", "url"
    )
    return expand_rows(
        walks.agg(sort_array(collect_list("link")).alias("links")),
        partial(_generate_visits, max_visits),
        ["url", "links.page", "links.target"],
        "visit_no int, url string, depth int, parent_url string",
        keep=["walk_id"],
    )


def _generate_visits(
    max_visits: int, start: str, pages: list[str], targets: list[str]
) -> Iterator[tuple]:
    adjacency = defaultdict(list)
    for page, target in zip(pages, targets):
        adjacency[page].append(target)
    traversal = _breadth_first_search(
        {start: 0}, lambda url: adjacency.pop(url.partition("#")[0], ())
    )
    for visit_no, visit in enumerate(islice(traversal, max_visits), 1):
        yield visit_no, *visit


def _visit_order_by_level(
    starts: DataFrame, links: DataFrame, max_visits: int
) -> DataFrame:
    """Run a distributed BFS, keeping at most ``max_visits`` rows per traversal and ranking only their new targets.

    Targets are first hashed into buckets and pruned to the limit within each, so no task has to sort them all.
    """
    walk_window = Window.partitionBy("walk_id")
    visits = starts.select("walk_id", "url").withColumns(
        {
            "visit_no": lit(1),
            "depth": lit(0),
            "parent_url": lit(None).cast("string"),
            "n_queued": lit(1),
        }
    )
    for depth in count():
        is_frontier = (col("depth") == depth) & (col("n_queued") < max_visits)
        visits, n_frontier = materialize_and_count(
            visits.filter(col("visit_no") <= max_visits), "visits", only=is_frontier
        )
        if not n_frontier:
            return visits.drop("n_queued")
        queued = (
            visits.filter(is_frontier)
            .join(links, strip_fragment(col("url")) == col("page"))
            .groupBy("walk_id", "n_queued", "target")
            .agg(F.min(struct("visit_no", "position", "url")).alias("via"))
            .withColumnRenamed("target", "url")
            .join(visits, ["walk_id", "url"], "left_anti")
        )
        bucket_window = Window.partitionBy(
            "walk_id", pmod(F.hash("url"), lit(_RANKING_BUCKETS))
        ).orderBy("via")
        candidates = queued.withColumn(
            "place", row_number().over(bucket_window)
        ).filter(col("place") <= max_visits)
        next_level = candidates.select(
            "walk_id",
            "url",
            (col("n_queued") + row_number().over(walk_window.orderBy("via")))
            .cast("int")
            .alias("visit_no"),
            lit(depth + 1).alias("depth"),
            col("via.url").alias("parent_url"),
            (col("n_queued") + F.count("*").over(walk_window)).alias("n_queued"),
        )
        visits = visits.unionByName(next_level)


def shortest_depths(
    pages: DataFrame, small_graph_links: int = SMALL_GRAPH_LINKS
) -> DataFrame:
    """Return ``walk_id``, ``url`` and the shortest path length, ``depth``, for every reachable page.

    ``pages`` is a materialized table with one row per ``walk_id`` and ``url``, the array of its ``targets``,
    and ``is_start``. Each iteration drops the visited pages, so the input shrinks and even a large site
    finishes its long tail of deep pages in a single task.
    """
    depth = col("depth")
    remaining = pages.select(
        "walk_id", "url", "targets", when(col("is_start"), 0).alias("depth")
    )
    levels, small_graphs = [], []
    while True:
        sizes = remaining.groupBy("walk_id").agg(
            (F.sum(size("targets") + 1) > small_graph_links).alias("is_large"),
            F.count(depth).alias("n_frontier"),
        )
        walks, n_large = materialize_and_count(
            sizes.filter(col("n_frontier") > 0), "walks", only=col("is_large")
        )
        active_pages = lookup_join(
            remaining, walks, ["walk_id"], "inner", salt_by=["url"]
        )
        small_graphs.append(active_pages.filter(~col("is_large")))
        if not n_large:
            break
        frontier = active_pages.filter(col("is_large") & depth.isNotNull())
        levels.append(frontier.select("walk_id", "url", depth))
        reached = frontier.select(
            "walk_id", explode("targets").alias("url"), (depth + 1).alias("depth")
        ).distinct()
        unvisited = active_pages.filter(col("is_large") & depth.isNull()).select(
            "walk_id", "url", "targets"
        )
        remaining = materialize(
            unvisited.join(reached, ["walk_id", "url"], "left"), "pages-ahead"
        )
    return reduce(
        DataFrame.unionByName,
        levels,
        _shortest_depths_locally(reduce(DataFrame.unionByName, small_graphs)),
    )


def _shortest_depths_locally(pages: DataFrame) -> DataFrame:
    walks = pages.groupBy("walk_id").agg(
        collect_list(struct("url", "targets", "depth")).alias("pages")
    )
    input_cols = ["pages.url", "pages.targets", "pages.depth"]
    return expand_rows(
        walks, _generate_depths, input_cols, "url string, depth int", keep=["walk_id"]
    )


def _generate_depths(
    urls: list[str], targets: list[list[str]], depths: list[int | None]
) -> Iterator[tuple]:
    adjacency = dict(zip(urls, targets))
    frontier = {url: depth for url, depth in zip(urls, depths) if depth is not None}
    for url, depth, _ in _breadth_first_search(
        frontier, lambda url: adjacency.keys() & adjacency[url]
    ):
        yield url, depth


def _breadth_first_search(
    starts: dict[str, int], get_neighbors: Callable[[str], Iterable[str]]
) -> Iterator[tuple]:
    """Yield ``(url, depth, parent)`` in BFS order. All start URLs must have the same depth."""
    queue = [(url, depth, None) for url, depth in starts.items()]
    seen = set(starts)
    for url, depth, parent in queue:
        yield url, depth, parent
        for target in get_neighbors(url):
            if target not in seen:
                seen.add(target)
                queue.append((target, depth + 1, url))
