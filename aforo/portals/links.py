"""Build and crawl the link graph of fetched pages. Crawls replay the stored pages and make no HTTP requests."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size, struct, when

from aforo.functions.urls import RESOURCE_FORMATS, url_authority, strip_fragment
from aforo.operators.joins import lookup_join
from aforo.operators.traversal import (
    SMALL_GRAPH_LINKS,
    shortest_depths,
    compute_visit_order,
)
from aforo.sources.html_links import read_links
from aforo.storage import materialize

# Maximum number of URLs visited per crawl.
MAX_PAGES = 2000
# The crawl does not follow links with these file extensions.
FILE_ENDINGS = ("csv", "zip", "pdf", "json", "xml")


def extract_page_anchors(fetched_pages: DataFrame) -> DataFrame:
    """Return every link on the usable pages, with its absolute target URL, title and file format."""
    return (
        read_links(fetched_pages)
        .filter(col("anchor_no").isNotNull())
        .drop("is_blank", "n_anchors")
    )


class LinkGraph:
    """Link queries over a set of fetched pages. The HTML is parsed once, on first use."""

    def __init__(
        self, fetched_pages: DataFrame, small_graph_links: int = SMALL_GRAPH_LINKS
    ):
        self._fetched_pages = fetched_pages
        self._small_graph_links = small_graph_links

    @cached_property
    def anchors(self) -> DataFrame:
        """The materialized output of :func:`read_links`, with ``site`` and ``is_followable`` columns added."""
        target = col("target")
        is_file = target.rlike(rf"(?i)\.(?:{'|'.join(FILE_ENDINGS)})\z")
        links = read_links(self._fetched_pages).withColumn(
            "site", url_authority(col("page_url"))
        )
        classified = links.withColumns(
            {
                "is_followable": (url_authority(target) == col("site")) & ~is_file,
                "title": when(_is_resource(), col("title")),
            }
        )
        return materialize(classified.drop("page_id"), "anchors")

    def resource_links(self) -> DataFrame:
        """Return the anchors that point to a CSV or ZIP ``url``."""
        return self.anchors.filter(_is_resource()).select(
            "page_url",
            col("target").alias("url"),
            "anchor_no",
            "title",
            "is_blank",
            "n_anchors",
        )

    def follow_links(self) -> DataFrame:
        """Return the links that a same-host crawl may follow, flagging those that point to a usable page."""
        edges = self.anchors.filter("is_followable").groupBy("page_url", "target")
        edge_counts = edges.agg(
            F.min("anchor_no").alias("first_anchor_no"), count("*").alias("n_links")
        )
        return self._mark_usable(edge_counts, "target", "target_usable")

    def visits(self, portals: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
        """Return the URLs visited by a breadth-first crawl of each portal, numbered in visit order."""
        visits = self._mark_usable(self._crawl(portals, max_pages), "url", "usable")
        return visits.select(
            "portal_id", "url", "visit_no", "depth", "parent_url", "usable"
        )

    def crawled_resources(
        self, portals: DataFrame, max_pages: int = MAX_PAGES
    ) -> DataFrame:
        """Return each crawl's resources with first-seen ``visit_no`` and ``anchor_no``, link count and last title."""
        pages = self._crawl(portals, max_pages).groupBy(
            "portal_id", strip_fragment(col("url")).alias("page_url")
        )
        visited_pages = pages.agg(
            F.min("visit_no").alias("visit_no"),
            F.max("visit_no").alias("last_visit"),
            count("*").alias("n_visits"),
        )
        resources = (
            visited_pages.join(self.resource_links(), "page_url")
            .groupBy("portal_id", "url")
            .agg(
                F.min(struct("visit_no", "anchor_no")).alias("first"),
                F.max(struct("last_visit", "anchor_no", "title"))["title"].alias(
                    "resource_title"
                ),
                F.sum("n_visits").alias("n_links"),
            )
        )
        return resources.select(
            "portal_id", "url", "first.*", "resource_title", "n_links"
        )

    def page_depths(self, portals: DataFrame) -> DataFrame:
        """Return the click depth from the start URL of each page on a portal's host, or null if unreachable."""
        target = col("target")
        pages = self.anchors.groupBy("site", col("page_url").alias("url")).agg(
            collect_set(when(col("is_followable"), strip_fragment(target))).alias(
                "targets"
            ),
            size(collect_set(when(_is_resource(), target)))
            .cast("bigint")
            .alias("n_resources"),
        )
        start_urls = _starts(portals).select(
            "walk_id", "site", strip_fragment(col("url")).alias("start")
        )
        portal_pages = lookup_join(
            pages, start_urls, ["site"], "inner", salt_by=["url"]
        )
        is_start = (col("url") == col("start")).alias("is_start")
        portal_pages = materialize(
            portal_pages.select("walk_id", "url", "targets", "n_resources", is_start),
            "pages",
        )
        return portal_pages.join(
            shortest_depths(portal_pages, self._small_graph_links),
            ["walk_id", "url"],
            "left",
        ).select(col("walk_id").alias("portal_id"), "url", "depth", "n_resources")

    def _crawl(self, portals: DataFrame, max_pages: int) -> DataFrame:
        links = self.anchors.filter("is_followable").select(
            "site",
            col("page_url").alias("page"),
            "target",
            col("anchor_no").alias("position"),
        )
        visits = compute_visit_order(
            _starts(portals), links, max_pages, self._small_graph_links
        )
        return visits.withColumnRenamed("walk_id", "portal_id")

    def _mark_usable(self, df: DataFrame, url_col: str, output_col: str) -> DataFrame:
        pages = self.anchors.filter((col("anchor_no") == 1) | (col("n_anchors") == 0))
        usable_pages = pages.select(
            col("page_url").alias("_page"), lit(True).alias(output_col)
        )
        flagged = lookup_join(
            df.withColumn("_page", strip_fragment(col(url_col))),
            usable_pages,
            ["_page"],
        )
        return flagged.drop("_page").fillna(False, [output_col])


def _is_resource() -> Column:
    return col("format").isin(*RESOURCE_FORMATS)


def _starts(portals: DataFrame) -> DataFrame:
    start_url = col("start_url")
    return portals.filter(start_url.isNotNull()).select(
        col("portal_id").alias("walk_id"),
        url_authority(start_url).alias("site"),
        start_url.alias("url"),
    )
