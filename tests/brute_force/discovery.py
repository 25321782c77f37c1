"""Reference implementations of the catalog and page queries. Each public function is named after its query."""

import html
import re
from functools import cache
from urllib.parse import urljoin, urlsplit

from tests.brute_force.files import format_guide_audit, format_of, landed_files_convert
from tests.support import group_rows, stored

_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*"""
_ANCHOR = re.compile(rf"(?is)<a(\s{_ATTRIBUTES})>(.*?)</a>")
_COMMENT_OR_SCRIPT = re.compile(r"(?is)<!--.*?-->|<script.*?</script>")
_HREF = re.compile(r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")


def _host(url):
    return urlsplit(url).netloc


def _strip_fragment(url):
    return url.split("#")[0]


def _filter_resources(rows):
    return [row for row in rows if row["format"] != "UNKNOWN"]


def _number_rows(rows, portal, column="resource_no"):
    return [portal | row | {column: row_no} for row_no, row in enumerate(rows, 1)]


@cache
def _parse_pages(data_dir):
    """Return the anchors of each usable page, keyed by URL. The regexes assume properly closed tags."""
    latest_pages = {
        page["url"]: page
        for page in sorted(stored(data_dir, "portal_pages"), key=lambda p: p["page_id"])
    }
    pages = {}
    for url, page in latest_pages.items():
        if (
            page["http_status"] < 400
            and "text/html" in (page["content_type"] or "")
            and page["html"] is not None
        ):
            anchors = pages[url] = []
            for attributes, content in _ANCHOR.findall(
                _COMMENT_OR_SCRIPT.sub("", page["html"])
            ):
                if match := _HREF.search(attributes):
                    href = html.unescape(match[match.lastindex]).strip()
                    target = urljoin(url, href)
                    title = html.unescape(
                        re.sub(rf"<{_ATTRIBUTES}>", "", content)
                    ).strip()
                    anchor = {
                        "page_id": page["page_id"],
                        "anchor_no": len(anchors) + 1,
                        "page_url": url,
                        "href": href,
                    }
                    anchors.append(
                        anchor
                        | {
                            "target": target,
                            "title": title,
                            "format": format_of(target),
                        }
                    )
    return pages


def page_anchors(data_dir):
    return [anchor for anchors in _parse_pages(data_dir).values() for anchor in anchors]


@cache
def crawl_follow_links(data_dir):
    links = []
    for (page_url, target), anchors in group_rows(
        page_anchors(data_dir), "page_url", "target"
    ).items():
        if _host(target) == _host(page_url) and not re.search(
            r"(?i)\.(csv|zip|pdf|json|xml)\Z", target
        ):
            counts = {
                "first_anchor_no": anchors[0]["anchor_no"],
                "n_links": len(anchors),
            }
            links.append(
                anchors[0]
                | counts
                | {"target_usable": _strip_fragment(target) in _parse_pages(data_dir)}
            )
    return links


def traverse_breadth_first(start, get_neighbors):
    """Yield ``(url, depth, parent)`` for each URL reachable from ``start``, in breadth-first order."""
    visited, frontier, depth = {start}, {start: None}, 0
    while frontier:
        yield from ((url, depth, parent) for url, parent in frontier.items())
        next_frontier = {}
        for url in frontier:
            for target in get_neighbors(url):
                next_frontier.setdefault(target, url)
        frontier = {
            url: parent for url, parent in next_frontier.items() if url not in visited
        }
        visited |= set(frontier)
        depth += 1


def _crawled_portals(data_dir):
    return [
        portal
        for portal in stored(data_dir, "portals")
        if portal["start_url"] is not None
    ]


@cache
def crawl_visit_order(data_dir):
    links = group_rows(crawl_follow_links(data_dir), "page_url")
    visits = []
    for portal in _crawled_portals(data_dir):
        traversal = traverse_breadth_first(
            portal["start_url"],
            lambda url: [link["target"] for link in links[_strip_fragment(url)]],
        )
        rows = [
            {
                "url": url,
                "depth": depth,
                "parent_url": parent,
                "usable": _strip_fragment(url) in _parse_pages(data_dir),
            }
            for url, depth, parent in traversal
        ]
        visits += _number_rows(rows[:2000], portal, "visit_no")
    return visits


def crawl_page_depths(data_dir):
    links = group_rows(crawl_follow_links(data_dir), "page_url")
    pages_by_host = group_rows(
        ({"url": url, "host": _host(url)} for url in _parse_pages(data_dir)), "host"
    )
    for portal in _crawled_portals(data_dir):
        traversal = traverse_breadth_first(
            _strip_fragment(portal["start_url"]),
            lambda url: [_strip_fragment(link["target"]) for link in links[url]],
        )
        depths = {url: depth for url, depth, _ in traversal}
        for page in pages_by_host[_host(portal["start_url"])]:
            n_resources = len(
                group_rows(
                    _filter_resources(_parse_pages(data_dir)[page["url"]]), "target"
                )
            )
            yield portal | page | {
                "depth": depths.get(page["url"]),
                "n_resources": n_resources,
            }


def _as_resource(anchor):
    return anchor | {"url": anchor["target"], "resource_title": anchor["title"]}


def crawl_resources(data_dir):
    for portal_id, visits in group_rows(
        crawl_visit_order(data_dir), "portal_id"
    ).items():
        resource_anchors = [
            anchor
            for visit in visits
            for anchor in _filter_resources(
                _parse_pages(data_dir).get(_strip_fragment(visit["url"]), [])
            )
        ]
        rows = [
            _as_resource(anchors[-1]) | {"n_links": len(anchors)}
            for anchors in group_rows(resource_anchors, "target").values()
        ]
        yield from _number_rows(rows, {"portal_id": portal_id})


def catalog_urls(data_dir):
    lines = sorted(stored(data_dir, "catalog_lines"), key=lambda line: line["line_no"])
    for portal_id, catalog in group_rows(lines, "portal_id").items():
        mentions = [
            line | {"url": match[0].rstrip(",;")}
            for line in catalog
            for token in re.split(r"""[\s"'<>]""", line["line_text"])
            if (match := re.search("(?i)https?://.+", token))
        ]
        url_groups = group_rows(mentions, "url").items()
        rows = [
            group[0] | {"n_mentions": len(group), "format": format_of(url)}
            for url, group in url_groups
        ]
        yield from _number_rows(rows, {"portal_id": portal_id}, "url_no")


def catalog_page_resources(data_dir, max_per_page=300):
    catalogs = group_rows(catalog_urls(data_dir), "portal_id")
    for portal in stored(data_dir, "portals"):
        selected_anchors = {}
        for catalog_entry in catalogs[portal["portal_id"]]:
            if _host(catalog_entry["url"]) in portal["allowed_hosts"]:
                anchors = _filter_resources(
                    _parse_pages(data_dir).get(
                        _strip_fragment(catalog_entry["url"]), []
                    )
                )
                new_anchors = group_rows(
                    (
                        a
                        for a in anchors
                        if a["href"] and a["target"] not in selected_anchors
                    ),
                    "target",
                )
                selected_anchors.update(
                    (url, group[0])
                    for url, group in list(new_anchors.items())[:max_per_page]
                )
        yield from _number_rows(map(_as_resource, selected_anchors.values()), portal)


@cache
def _discover_resources(data_dir):
    """Return each portal with its resources by discovery source, as ``(portal, direct, paged, crawled)``."""
    direct = [
        row | {"source": "catalog", "resource_title": ""}
        for row in _filter_resources(catalog_urls(data_dir))
    ]
    paged = [
        row | {"source": "catalog_page"} for row in catalog_page_resources(data_dir)
    ]
    crawled = [row | {"source": "crawl"} for row in crawl_resources(data_dir)]
    sources = [group_rows(rows, "portal_id") for rows in (direct, paged, crawled)]
    return [
        (portal, *(source[portal["portal_id"]] for source in sources))
        for portal in stored(data_dir, "portals")
    ]


def resource_discovery(data_dir):
    for portal, direct, paged, crawled in _discover_resources(data_dir):
        yield from _number_rows(
            (
                group[-1]
                for group in group_rows((direct or paged) + crawled, "url").values()
            ),
            portal,
        )


def portals_without_resources(data_dir):
    catalogs = group_rows(catalog_urls(data_dir), "portal_id")
    return [
        p | {"n_catalog_urls": len(catalogs[p["portal_id"]])}
        for p, *sources in _discover_resources(data_dir)
        if not any(sources)
    ]


def catalog_crawl_coverage(data_dir):
    resources_by_portal = group_rows(resource_discovery(data_dir), "portal_id")
    for portal, *sources in _discover_resources(data_dir):
        direct, paged, crawled = ({row["url"] for row in source} for source in sources)
        yield portal | {
            "n_direct": len(direct),
            "n_paged": len(paged),
            "n_crawled": len(crawled),
            "n_total": len(direct | paged | crawled),
            "n_crawl_only": len(crawled - direct - paged),
            "n_missed": len(direct | paged | crawled)
            - len(resources_by_portal[portal["portal_id"]]),
        }


def broken_resource_links(data_dir):
    downloads = {
        download["url"]: download for download in landed_files_convert(data_dir)
    }
    for url, anchors in group_rows(
        _filter_resources(page_anchors(data_dir)), "target"
    ).items():
        download = downloads.get(
            url, {"reason": "missing", "http_status": None, "bytes": 0}
        )
        problem_by_reason = {
            "missing": "never_fetched",
            "http_error": "http_error",
            "not_landed": "no_payload",
        }
        if download["bytes"] == 0:
            pages = group_rows(anchors, "page_url")
            counts = {
                "n_links": len(anchors),
                "n_pages": len(pages),
                "first_page_url": min(pages),
            }
            yield download | counts | {
                "url": url,
                "problem": problem_by_reason.get(download["reason"], "zero_bytes"),
            }


def portal_convert_inventory(data_dir):
    downloads = {
        download["url"]: download for download in landed_files_convert(data_dir)
    }
    missing_download = {
        "http_status": 0,
        "bytes": 0,
        "sha256": "",
        "status": "error",
        "reason": "not_landed",
        "n_rows": 0,
    }
    return [
        row | downloads.get(row["url"], missing_download) | {"dataset_title": ""}
        for row in resource_discovery(data_dir)
    ]


def inventory_outcome_counts(data_dir):
    for rows in group_rows(
        portal_convert_inventory(data_dir), "portal_id", "source", "format", "reason"
    ).values():
        totals = {name: sum(row[name] for row in rows) for name in ("bytes", "n_rows")}
        yield rows[0] | totals | {"n_resources": len(rows)}


def portal_quality_scorecard(data_dir):
    audits = group_rows(format_guide_audit(data_dir), "url")
    for portal_id, resources in group_rows(
        resource_discovery(data_dir), "portal_id"
    ).items():
        readable = [
            audits[resource["url"]]
            for resource in resources
            if resource["url"] in audits
        ]
        n_compliant = sum(
            all(table["compliant"] for table in tables) for tables in readable
        )
        yield {
            "portal_id": portal_id,
            "n_resources": len(resources),
            "n_readable": len(readable),
            "n_utf8": sum(
                all(table["is_utf8"] for table in tables) for tables in readable
            ),
            "n_comma": sum(
                all(table["is_comma"] for table in tables) for tables in readable
            ),
            "n_iso_dates": sum(
                not any(table["n_local_date_columns"] for table in tables)
                for tables in readable
            ),
            "n_unmixed": sum(
                not any(table["n_mixed_columns"] for table in tables)
                for tables in readable
            ),
            "n_compliant": n_compliant,
            "compliant_share": n_compliant / len(resources),
        }
