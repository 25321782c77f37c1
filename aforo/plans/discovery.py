"""Resource discovery queries for open-data portals."""

from pyspark.sql import DataFrame, SparkSession

from aforo.portals import discovery, downloads, inventory, links
from aforo.sources.tables import CATALOG_LINES, DOWNLOADS, PAGES, PORTALS
from aforo.storage import scratch_folder

CATALOG_URLS_SQL = r"""
WITH mentions AS (
    SELECT portal_id, line_no, rtrim(unnest(found), ',;') AS url, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(line_text, '(?i)https?://[^\pZ\t-\r\x{85}"''<>]+') AS found
          FROM catalog_lines)
)
SELECT portal_id, url, row_number() OVER (PARTITION BY portal_id ORDER BY min([line_no, place])) AS url_no,
       min(line_no) AS line_no, count(*) AS n_mentions,
       CASE WHEN url || '?' ILIKE '%.csv?%' THEN 'CSV' WHEN url || '?' ILIKE '%.zip?%' THEN 'ZIP'
            ELSE 'UNKNOWN' END AS format
FROM mentions GROUP BY portal_id, url
"""


def catalog_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify the distinct URLs in each portal's catalog.

    A catalog export is treated as free text, since its layout differs from portal to portal. Each URL is
    numbered by first occurrence and classified as CSV, ZIP or UNKNOWN by its extension.
    """
    return discovery.extract_catalog_urls(CATALOG_LINES.load(spark, data_dir))


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the fetched pages.

    Only the latest fetch of each URL is used, and only if it returned HTML. Each anchor includes its absolute
    target, its visible text and the target's file format.
    """
    return links.extract_page_anchors(PAGES.load(spark, data_dir))


def crawl_follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph that a same-host crawl may follow.

    An edge connects a page to a target on the same host that is not a data file or PDF. ``target_usable``
    is false when no usable page was fetched for the target.
    """
    return _load_link_graph(spark, data_dir).follow_links()


def crawl_visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each portal breadth-first over the fetched pages, up to 2,000 URLs.

    Returns the order, depth and parent that a single-queue crawler would record, showing how much of a
    portal fits in the crawl budget. Broken links also count against the budget.
    """
    return _load_link_graph(spark, data_dir).visits(PORTALS.load(spark, data_dir))


def crawl_page_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its portal's start URL.

    No crawl budget applies. A null ``depth`` marks an unreachable page, and ``n_resources`` counts the files
    that the page links to.
    """
    return _load_link_graph(spark, data_dir).page_depths(PORTALS.load(spark, data_dir))


def crawl_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the CSV and ZIP links discovered by each crawl.

    Each resource is numbered in discovery order and takes its title from the last link to it.
    """
    return _load_discovery(spark, data_dir).crawl_resources()


def catalog_page_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the CSV and ZIP links on catalog pages, at most 300 new ones per page.

    Intended for catalogs that list dataset pages instead of files. Only pages on a portal's allowed hosts are
    read, and links beyond one page's limit can still be collected from a later page.
    """
    return _load_discovery(spark, data_dir).catalog_page_resources()


def resource_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each portal's resources in discovery order, and log the portals that have none.

    Direct catalog links come first, with links on catalog pages as the fallback, followed by crawled links.
    The result is the input to portal conversion.
    """
    portal_discovery = _load_discovery(spark, data_dir)
    portal_discovery.log_fruitless_portals()
    return portal_discovery.numbered_resources()


def portals_without_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the portals with no discovered resources, so that their configuration can be fixed.

    Includes the start URL and the catalog's URL count to help diagnose which source is misconfigured.
    """
    return _load_discovery(spark, data_dir).fruitless_portals()


def catalog_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resource coverage of the catalog, its pages and the crawl for each portal.

    ``n_crawl_only`` counts files missing from the catalog, and ``n_missed`` counts files that discovery
    skips because it ignores catalog pages when the catalog has direct links.
    """
    return _load_discovery(spark, data_dir).coverage()


def broken_resource_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV and ZIP links whose download failed or is missing.

    Each row includes the failure reason, the number of referring links and pages, and a sample referring
    page for troubleshooting.
    """
    return downloads.find_broken_links(
        page_anchors(spark, data_dir), DOWNLOADS.load(spark, data_dir)
    )


def portal_convert_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every portal's resources, convert them to Parquet and write the inventory.

    Returns one row per portal and resource with its discovery method, landed file, and Parquet path or the
    reason it was not converted. Files that no portal links to are skipped.
    """
    portal_discovery = _load_discovery(spark, data_dir)
    return inventory.convert_portals(
        portal_discovery, DOWNLOADS.path_in(data_dir), scratch_folder(spark, "portals")
    )


def inventory_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dry run of the conversion by portal, discovery method, format and outcome.

    Files are read but not written. Use this to estimate the size of a run or to preview its failures.
    """
    return inventory.count_outcomes(
        _load_discovery(spark, data_dir), DOWNLOADS.load(spark, data_dir)
    )


def portal_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each portal by the share of its files that are readable and comply with the format guide.

    Per-rule counts show a publisher which single change would improve the most files.
    """
    return inventory.build_scorecard(
        _load_discovery(spark, data_dir), DOWNLOADS.load(spark, data_dir)
    )


def _load_link_graph(spark: SparkSession, data_dir: str) -> links.LinkGraph:
    return links.LinkGraph(PAGES.load(spark, data_dir))


def _load_discovery(spark: SparkSession, data_dir: str) -> discovery.Discovery:
    portals = PORTALS.load(spark, data_dir)
    catalog_lines = CATALOG_LINES.load(spark, data_dir)
    return discovery.Discovery(
        portals, catalog_lines, _load_link_graph(spark, data_dir)
    )
