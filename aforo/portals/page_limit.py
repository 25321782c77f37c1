"""Limit the number of new resources accepted from each catalog page visit.

A page's cutoff depends on the URLs accepted from earlier pages, and URLs past the cutoff remain available to later
pages. Only URLs on pages with more links than the limit are affected. A portal with few such candidates is resolved
in a single pass in one task. Larger portals are reduced by rounds of deferred acceptance until resolved or small.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct

from aforo.operators.expand import expand_rows
from aforo.operators.joins import lookup_join
from aforo.storage import materialize, materialize_and_count

# Identifies a page visit by the catalog line that lists the page and its position within that line.
PAGE_VISIT_KEY = ["portal_id", "line_no", "mention_no"]
# About a second of work and a few tens of megabytes for one task.
SMALL_PORTAL_MAX_CANDIDATES = 200_000

_CANDIDATE_ORDER = ["line_no", "mention_no", "anchor_no"]


def apply_page_limit(
    candidates: DataFrame,
    limit: int,
    small_portal_threshold: int = SMALL_PORTAL_MAX_CANDIDATES,
) -> DataFrame:
    """Drop the remaining links of each page visit once it has contributed ``limit`` new resources.

    ``candidates`` has the ``PAGE_VISIT_KEY`` columns, the page's ``n_anchors``, and a link's ``anchor_no`` and ``url``.
    """
    large_page_urls = (
        candidates.filter(col("n_anchors") > limit)
        .select("portal_id", "url")
        .distinct()
    )
    affected_urls, n_affected = materialize_and_count(large_page_urls, "crowded-urls")
    if not n_affected:
        return candidates
    unresolved = lookup_join(
        candidates.select(*PAGE_VISIT_KEY, "anchor_no", "url"),
        affected_urls,
        ["portal_id", "url"],
        "left_semi",
    )
    unresolved, n_unresolved = materialize_and_count(unresolved, "offers")
    cutoffs = []
    while n_unresolved > small_portal_threshold:
        large_portals = (
            unresolved.groupBy("portal_id")
            .count()
            .filter(col("count") > small_portal_threshold)
        )
        with_counts = lookup_join(unresolved, large_portals, ["portal_id"])
        round_cutoffs, remaining = _run_deferred_acceptance_step(
            with_counts.filter(col("count").isNotNull()).drop("count"), limit
        )
        cutoffs += [
            _compute_cutoffs_single_pass(
                with_counts.filter(col("count").isNull()), limit
            ),
            round_cutoffs,
        ]
        unresolved, n_unresolved = materialize_and_count(remaining, "offers")
    all_cutoffs = reduce(
        DataFrame.unionByName, cutoffs, _compute_cutoffs_single_pass(unresolved, limit)
    )
    return _apply_cutoffs(
        all_cutoffs.groupBy(PAGE_VISIT_KEY).agg(F.min("stop").alias("stop")), candidates
    )


def _apply_cutoffs(cutoffs: DataFrame, candidates: DataFrame) -> DataFrame:
    within_cutoff = col("stop").isNull() | (col("anchor_no") <= col("stop"))
    return (
        candidates.join(cutoffs, PAGE_VISIT_KEY, "left")
        .filter(within_cutoff)
        .select(candidates.columns)
    )


def _run_deferred_acceptance_step(
    candidates: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Run one round: assign each URL to its earliest candidate, then cut off each page that exceeds the limit.

    Returns the cutoffs and the unresolved candidates. A portal's pages up to and including its first over-limit page
    are resolved, as are the URLs they accepted. A portal with no over-limit page is fully resolved.
    """
    earliest = candidates.groupBy("portal_id", "url").agg(
        F.min(struct(*_CANDIDATE_ORDER)).alias("turn")
    )
    rank_in_page = row_number().over(
        Window.partitionBy(PAGE_VISIT_KEY).orderBy("anchor_no")
    )
    assignments = materialize(
        earliest.select("portal_id", "url", "turn.*").withColumn(
            "n_given", rank_in_page
        ),
        "claims",
    )
    cutoffs = assignments.filter(col("n_given") == limit + 1).select(
        *PAGE_VISIT_KEY, (col("anchor_no") - 1).alias("stop")
    )

    visit_order = struct(*PAGE_VISIT_KEY[1:])
    last_resolved = cutoffs.groupBy("portal_id").agg(
        F.min(visit_order).alias("last_settled")
    )
    is_resolved = visit_order <= col("last_settled")
    accepted = lookup_join(assignments, last_resolved, ["portal_id"], "inner").filter(
        is_resolved & (col("n_given") <= limit)
    )
    remaining = (
        lookup_join(candidates, last_resolved, ["portal_id"], "inner")
        .filter(~is_resolved)
        .drop("last_settled")
    )
    return cutoffs, _apply_cutoffs(
        cutoffs,
        lookup_join(
            remaining,
            accepted.select("portal_id", "url"),
            ["portal_id", "url"],
            "left_anti",
        ),
    )


def _compute_cutoffs_single_pass(candidates: DataFrame, limit: int) -> DataFrame:
    portals = candidates.groupBy("portal_id").agg(
        sort_array(collect_list(struct(*_CANDIDATE_ORDER, "url"))).alias("offers")
    )
    columns = [col("offers")[name] for name in (*_CANDIDATE_ORDER, "url")]
    schema = "line_no bigint, mention_no int, stop int"
    return expand_rows(
        portals, partial(_iter_cutoffs, limit), columns, schema, keep=["portal_id"]
    )


def _iter_cutoffs(limit: int, *columns: list) -> Iterator[tuple]:
    accepted_urls, accepted_counts = set(), Counter()
    for line_no, mention_no, anchor_no, url in zip(*columns):
        if url not in accepted_urls and accepted_counts[line_no, mention_no] < limit:
            accepted_urls.add(url)
            accepted_counts[line_no, mention_no] += 1
            if accepted_counts[line_no, mention_no] == limit:
                yield line_no, mention_no, anchor_no
