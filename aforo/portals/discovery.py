"""Discover each portal's CSV and ZIP resources from its catalog, its catalog pages and a crawl.

Discovery runs in parallel, but its results are ordered. Every match carries a sort key, ``place``, that
records where a sequential scan would have found it. The first and last occurrences and the final numbering
are computed by aggregating and sorting on that key.
"""

import logging
from functools import cached_property, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from aforo.functions.urls import (
    RESOURCE_FORMATS,
    url_authority,
    extract_urls,
    url_format,
    strip_fragment,
)
from aforo.operators.joins import lookup_join
from aforo.operators.ranking import with_row_number
from aforo.portals.links import MAX_PAGES, LinkGraph
from aforo.portals.page_limit import (
    PAGE_VISIT_KEY,
    SMALL_PORTAL_MAX_CANDIDATES,
    apply_page_limit,
)
from aforo.session import run_concurrently
from aforo.storage import materialize

log = logging.getLogger(__name__)

# Maximum number of new resources per catalog page.
MAX_PER_PAGE = 300
# Discovery sources: listed in the catalog, linked from a page listed in the catalog, or found by the crawl.
SOURCES = ("catalog", "catalog_page", "crawl")

_CATALOG_STAGE, _CRAWL_STAGE = 0, 1
# Number of catalog lines or crawl visits processed together in one task when assigning row numbers.
_STEPS_PER_BLOCK = 1024
_IDS_PER_LOG_LINE = 100


def extract_catalog_urls(catalog_lines: DataFrame) -> DataFrame:
    """Return the distinct URLs in each portal's catalog, numbered by first mention."""
    mentions = _get_first_mentions(catalog_lines).withColumn(
        "place", _place(_CATALOG_STAGE, "line_no", "mention_no")
    )
    numbered_urls = _number_resources(materialize(mentions, "mentions"), "url_no")
    return numbered_urls.select(
        "portal_id", "url", "url_no", "line_no", "n_mentions", "format"
    )


class Discovery:
    """Resource discovery for every row of ``portals``. A portal may have a catalog, a start URL or both."""

    def __init__(
        self,
        portals: DataFrame,
        catalog_lines: DataFrame,
        graph: LinkGraph,
        max_pages: int = MAX_PAGES,
        max_per_page: int = MAX_PER_PAGE,
        small_portal_offers: int = SMALL_PORTAL_MAX_CANDIDATES,
    ):
        self.portals = portals
        self.catalog_lines = catalog_lines
        self.graph = graph
        self.max_pages = max_pages
        self.max_per_page = max_per_page
        self.small_portal_offers = small_portal_offers

    def catalog_page_resources(self) -> DataFrame:
        """Return the resources linked from the pages listed in each catalog, in discovery order."""
        self._read_inputs()
        return _number_resources(
            materialize(self._paged(), "paged"), "resource_no"
        ).select(
            "portal_id", "url", "resource_no", "page_url", "resource_title", "format"
        )

    def crawl_resources(self) -> DataFrame:
        """Return the resources found by each crawl, numbered by first occurrence."""
        return _number_resources(
            materialize(self._crawled(), "crawled"), "resource_no"
        ).select(
            "portal_id", "url", "resource_no", "resource_title", "format", "n_links"
        )

    @cached_property
    def resources(self) -> DataFrame:
        """Each portal's direct catalog links (falling back to its catalog page links), plus its crawl results.

        Duplicate URLs keep their earliest ``place`` and take ``source`` and title from their last occurrence.
        """
        deduplicated = (
            self._all_finds(pages_as_fallback=True)
            .groupBy("portal_id", "url")
            .agg(
                F.min("place").alias("place"),
                F.max(struct("place", "source", "resource_title")).alias("last"),
            )
        )
        resources = deduplicated.select(
            "portal_id",
            "url",
            "place",
            "last.source",
            "last.resource_title",
            _url_format_column(),
        )
        return materialize(resources, "resources")

    def numbered_resources(self) -> DataFrame:
        return _number_resources(self.resources, "resource_no").select(
            "portal_id", "url", "resource_no", "source", "resource_title", "format"
        )

    def coverage(self) -> DataFrame:
        """Count, per portal, the URLs found by each discovery source and those omitted from :attr:`resources`."""
        in_catalog, in_pages, in_crawl = map(col, SOURCES)
        source_flags = [
            bool_or(col("source") == source).alias(source) for source in SOURCES
        ]
        urls = (
            self._all_finds(pages_as_fallback=False)
            .groupBy("portal_id", "url")
            .agg(*source_flags)
        )
        counts = urls.groupBy("portal_id").agg(
            count_if(in_catalog).alias("n_direct"),
            count_if(in_pages).alias("n_paged"),
            count_if(in_crawl).alias("n_crawled"),
            count("*").alias("n_total"),
            count_if(~in_catalog & ~in_pages).alias("n_crawl_only"),
            when(bool_or(in_catalog), count_if(~in_catalog & ~in_crawl)).alias(
                "n_missed"
            ),
        )
        return (
            self.portals.select("portal_id").join(counts, "portal_id", "left").fillna(0)
        )

    def fruitless_portals(self) -> DataFrame:
        """Return the portals with no resources, along with the number of URLs in their catalog."""
        url_counts = self._mentions.groupBy("portal_id").agg(
            count("*").alias("n_catalog_urls")
        )
        empty_portals = self.portals.join(
            self.resources.select("portal_id").distinct(), "portal_id", "left_anti"
        )
        return (
            empty_portals.select("portal_id", "start_url")
            .join(url_counts, "portal_id", "left")
            .fillna(0)
        )

    def log_fruitless_portals(self) -> None:
        """Log warnings listing the portals with no resources."""
        nonempty_portals = self.resources.select("portal_id").distinct()
        empty_portals = (
            self.portals.select("portal_id")
            .join(nonempty_portals, "portal_id", "left_anti")
            .toLocalIterator()
        )
        while portal_ids := ", ".join(
            str(row.portal_id) for row in islice(empty_portals, _IDS_PER_LOG_LINE)
        ):
            log.warning("Nothing was found for portal(s) %s", portal_ids)

    def _all_finds(self, pages_as_fallback: bool) -> DataFrame:
        self._read_inputs()
        results = run_concurrently(
            self.portals.sparkSession,
            lambda: self._paged(pages_as_fallback),
            self._crawled,
        )
        columns = ["portal_id", "url", "place", "source", "resource_title"]
        return reduce(
            DataFrame.union, (df.select(columns) for df in (self._direct(), *results))
        )

    def _read_inputs(self) -> None:
        """Load the catalogs and pages concurrently instead of lazily on first use."""
        run_concurrently(
            self.portals.sparkSession,
            lambda: self._mentions,
            lambda: self.graph.anchors,
        )

    @cached_property
    def _mentions(self) -> DataFrame:
        hosts = self.portals.select("portal_id", "allowed_hosts")
        lines = lookup_join(self.catalog_lines, hosts, ["portal_id"], "inner")
        is_allowed_host = bool_or(
            array_contains("allowed_hosts", url_authority(col("url")))
        ).alias("may_open")
        return materialize(_get_first_mentions(lines, is_allowed_host), "mentions")

    def _direct(self) -> DataFrame:
        return self._mentions.filter(
            _url_format_column().isin(*RESOURCE_FORMATS)
        ).withColumns(
            {
                "source": lit("catalog"),
                "resource_title": lit(""),
                "place": _place(_CATALOG_STAGE, "line_no", "mention_no"),
            }
        )

    def _paged(self, as_fallback: bool = False) -> DataFrame:
        page_visits = self._mentions.filter("may_open").select(
            *PAGE_VISIT_KEY, strip_fragment(col("url")).alias("page_url")
        )
        if as_fallback:
            portals_with_direct_links = self._direct().select("portal_id").distinct()
            page_visits = lookup_join(
                page_visits, portals_with_direct_links, ["portal_id"], "left_anti"
            )
        candidates = page_visits.join(
            self.graph.resource_links().filter(~col("is_blank")), "page_url"
        )
        accepted = _deduplicate_candidates(
            apply_page_limit(candidates, self.max_per_page, self.small_portal_offers)
        )
        return accepted.withColumnRenamed("title", "resource_title").withColumns(
            {
                "source": lit("catalog_page"),
                "place": _place(_CATALOG_STAGE, "line_no", "mention_no", "anchor_no"),
            }
        )

    def _crawled(self) -> DataFrame:
        return self.graph.crawled_resources(self.portals, self.max_pages).withColumns(
            {
                "source": lit("crawl"),
                "place": _place(_CRAWL_STAGE, "visit_no", "anchor_no"),
            }
        )


def _get_first_mentions(catalog_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    mentions = catalog_lines.select(
        "*", posexplode(extract_urls(col("line_text"))).alias("mention_no", "url")
    )
    grouped = mentions.groupBy("portal_id", "url").agg(
        F.min(struct("line_no", "mention_no")).alias("first"),
        count("*").alias("n_mentions"),
        *extra_aggs,
    )
    return grouped.select("*", "first.*").drop("first")


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    candidate = struct("line_no", "mention_no", "anchor_no", "page_url", "title")
    return (
        candidates.groupBy("portal_id", "url")
        .agg(F.min(candidate).alias("offer"))
        .select("portal_id", "url", "offer.*")
    )


def _place(
    stage: int, step_col: str, position_col: str, detail_col: str | None = None
) -> Column:
    return struct(
        lit(stage).alias("stage"),
        col(step_col).cast("bigint").alias("step"),
        col(position_col).alias("position"),
        (col(detail_col) if detail_col else lit(0)).alias("detail"),
    )


def _number_resources(resources: DataFrame, output_col: str) -> DataFrame:
    block = struct("place.stage", floor(col("place.step") / _STEPS_PER_BLOCK))
    return with_row_number(
        resources, "portal_id", col("place"), block, output_col
    ).withColumn("format", _url_format_column())


def _url_format_column() -> Column:
    return url_format(col("url")).alias("format")
