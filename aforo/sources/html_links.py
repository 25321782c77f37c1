"""Extract links from fetched web pages.

Finding anchors only requires tokenizing the HTML, not building a DOM, so a regex is sufficient. A single pattern
scans a page's tags, comments and scripts inside the JVM, in linear time even for malformed markup.
Only strings that may contain an entity are sent to Python, which has the lookup table of named entities.
"""

import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from aforo.functions.text import trim_whitespace
from aforo.functions.urls import join_url, remove_dot_segments, url_format
from aforo.operators.columns import prevent_inlining
from aforo.operators.latest import get_latest_fetches
from aforo.sources.content import repartition_for_parsing, http_failed

_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|{_VALUE})*+"
_MARKUP = "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        *(rf"<{name}(?=[\s/>]).*?(?:</{name}\s*+>|\z)" for name in ("script", "style")),
        r"<[!?][^>]*+>?",
        rf"</?[a-z]{_REST_OF_TAG}>?",
    ]
)
_HREF = r"href(?=[\s/>=])"
_UP_TO_HREF = (
    rf"<a[\s/]++(?:(?!{_HREF})[^\s/>][^\s/>=]*+\s*+(?:{_VALUE})?+[\s/]*+)*+{_HREF}"
)
# As in a browser, an unclosed anchor ends where the next one begins.
_CONTENT = rf"(?:[^<]++|(?!</?a[\s/>])(?:{_MARKUP}|<))*+"
# The capture group spans from just after 'href' to the end of the anchor, and is empty for any other token.
_TOKEN = rf"(?is)(?=<)(?:{_UP_TO_HREF}({_REST_OF_TAG}>{_CONTENT})|{_MARKUP})"


def read_links(fetched_pages: DataFrame) -> DataFrame:
    """Return one row per anchor on each valid page, with its absolute ``target``, ``title`` and ``format``.

    A page is valid if its latest fetch succeeded and returned HTML. ``n_anchors`` counts the page's anchors,
    and ``is_blank`` flags an empty href. A page without anchors produces one row with a null ``anchor_no``.
    """
    valid_pages = get_latest_fetches(fetched_pages, "url", "page_id").filter(
        ~http_failed()
        & col("content_type").contains("text/html")
        & col("html").isNotNull()
    )
    anchors = array_remove(regexp_extract_all("html", lit(_TOKEN), 1), "")
    pages = repartition_for_parsing(valid_pages, "page_id").select(
        "page_id", col("url").alias("page_url"), anchors.alias("anchors")
    )
    anchor = col("anchor")
    href = col("href")
    target = col("target")
    has_path = href.rlike(r"\A[^?#]")
    return (
        pages.withColumn("n_anchors", size("anchors"))
        .select(
            "page_id",
            "page_url",
            "n_anchors",
            posexplode_outer("anchors").alias("index", "anchor"),
        )
        .withColumns(
            {
                "anchor_no": col("index") + 1,
                "href": _extract_href(anchor),
                "title": _extract_text(anchor),
            }
        )
        .withColumns(
            {
                "href": _decode_and_trim(href, _unescape_attribute),
                "title": _decode_and_trim(col("title"), _unescape),
            }
        )
        .withColumn("target", join_url(col("page_url"), href))
        .withColumn(
            "target",
            prevent_inlining(
                when(has_path, remove_dot_segments(target)).otherwise(target)
            ),
        )
        .withColumns({"format": url_format(target), "is_blank": href == ""})
        .select(
            "page_id",
            "anchor_no",
            "page_url",
            "target",
            "title",
            "format",
            "is_blank",
            "n_anchors",
        )
    )


def _extract_href(anchor: Column) -> Column:
    return regexp_extract(
        anchor, r"""\A\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)""", 1
    )


def _extract_text(anchor: Column) -> Column:
    return regexp_replace(anchor, rf"(?is)\A{_REST_OF_TAG}>|(?=<)(?:{_MARKUP})", "")


def _decode_and_trim(text: Column, unescape: Callable[[str], str]) -> Column:
    @arrow_udf("string")
    def decode_entities(texts: pa.Array) -> pa.Array:
        return pa.array(
            [escaped and unescape(escaped) for escaped in texts.to_pylist()],
            pa.string(),
        )

    return trim_whitespace(
        coalesce(decode_entities(when(text.contains("&"), text)), text)
    )


def _unescape(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits. Any value with eight or more digits is outside the
    Unicode range and decodes to U+FFFD anyway.
    """
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _unescape_attribute(value: str) -> str:
    """Decode an attribute value. Named entities need a semicolon, so '&reg' in '?a=1&region=2' is preserved."""
    return _unescape(re.sub("&(?=[A-Za-z0-9]++(?!;))", "&amp;", value))
