"""Tests for URL rules, checked by brute-force matching of every rule against every URL. All URLs are synthetic."""

import random
import re

import pytest

from aforo.errors import JobError
from aforo.llm import queries
from aforo.llm.tables import WEB_PAGES
from aforo.llm.url_rules import filter_allowed_pages, apply_url_rules, create_rules_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, run_sql, values


def brute_force(page_id, url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, rule, verdict = max(matching_rules, default=(None, "allow"))
    return {
        "page_id": page_id,
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
    }


def assert_verdicts_match_brute_force(spark, pages, rules):
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_df(spark, WEB_PAGES.schema, pages)),
        create_rules_df(spark, rules),
    )
    assert_same_rows(verdicts_df, [brute_force(*page, rules) for page in pages])


def test_many_nested_rules_across_ranges(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))
        path = "/" + "".join(rng.choices("a/é ", k=rng.randint(0, 4)))
        return host, rng.choice(["", path, path, path])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    pages = [
        (
            n,
            "https://"
            + ("a.b/hot" if n % 3 == 0 else "".join(generate_host_and_path())),
        )
        for n in range(900)
    ]
    assert_verdicts_match_brute_force(spark, pages, rules)


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "x://net",
            "x://NET/",
            "x://planet/",
            "x://example.net:80/en/",
        ),
        *(
            "x://WWW.Example.NET/en/?a=/de/#b",
            "x://example.net/EN/",
            "x://example.net?/en/",
            "x://É.org/fr/\n",
        ),
        *("x://a/b://example.com/de/", "x://example.com./de/", "x://.net/"),
        "x://" + "a." * 5000 + "net/" + "p" * 50_000,
    ]
    pages = [
        *enumerate(urls),
        (None, "x://a.net/"),
        (None, "x://a.net/"),
        (5, urls[5]),
        (5, "x://org/fr/"),
    ]
    assert_verdicts_match_brute_force(spark, pages, queries.URL_RULES)


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b.org", "/?", "allow"),
    ]
    pages_df = make_df(
        spark, WEB_PAGES.schema, [(1, "x://a.org"), (2, "x://b.org/?"), (3, None)]
    )
    allowed_df = filter_allowed_pages(
        pages_df, create_rules_df(spark, rules), default="block"
    )
    assert values(allowed_df, "page_id", "url") == [(1, "x://a.org")]
    with pytest.raises(JobError, match="verdict"):
        apply_url_rules(pages_df, create_rules_df(spark, [("org", "/", None)]))


@pytest.mark.parametrize(
    ("pages", "rules"), [([], queries.URL_RULES), ([(1, "x://a.net/")], [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    assert_verdicts_match_brute_force(spark, pages, rules)


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        run_sql(data_dir, queries.URL_VERDICTS_SQL),
    )
