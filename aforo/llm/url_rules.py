"""Allow and block rules for URLs, matched by a sort-merge range join.

Reversing the host labels turns ``example.net`` and ``/en/`` into the key ``net.example/ /en/``, so a rule matches
the interval of keys with that prefix. A URL has one such key for its host and for each parent domain. URLs and
rules are range-partitioned on the same boundaries and sorted. A scan of each partition tracks the open intervals on
a stack; overlapping prefix intervals are always nested, so the top of the stack is the longest matching rule.
Neither side of the join needs to be small.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from aforo.errors import JobError
from aforo.llm.frames import bind_once
from aforo.llm.ranges import find_range_index
from aforo.operators.partitions import task_count

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_RANGE = 20

# This byte never occurs in UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples."""
    columns = ("host", "path", "verdict")
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, rule)) for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block).
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule (host
    plus path) takes precedence; ties go to the longer host, then to block. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is evaluated, including duplicates and
    rows with a null id, and other columns are ignored. A rule without a host matches nothing, and a rule without a
    path matches every path. A verdict other than allow or block raises :class:`JobError`.
    """
    intervals = _build_rule_intervals(rules)
    is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    max_depth, n_invalid = intervals.agg(
        F.max(size(_reversed_host_labels(col("host")))), count_if(~is_valid)
    ).first()
    if n_invalid or default not in (ALLOW, BLOCK):
        raise JobError(f"a verdict must be {ALLOW} or {BLOCK}")

    matches = _interval_join(_probes(pages, max_depth or 1), intervals)
    precedence = struct(
        length("rule"), "depth", col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(when(col("rule").isNotNull(), precedence)).alias("best"),
        count_if(col("depth") == 1).alias("n_rows"),
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "row_no", explode(sequence(lit(1), "n_rows"))
    )
    return with_duplicates.select("page_id", "host", "path", "best.rule", verdict)


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages, with all columns, whose ``page_id`` has no URL blocked by :func:`apply_url_rules`."""
    blocked = (
        apply_url_rules(pages, rules, default)
        .filter(col("verdict") == BLOCK)
        .select("page_id")
    )
    return pages.alias("kept").join(
        blocked.alias("blocked"), expr("kept.page_id <=> blocked.page_id"), "left_anti"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _url_sort_key(labels: Column, path: Column) -> Column:
    return concat(array_join(labels, "."), lit("/ "), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the rules that can match a URL, each with the start key of its interval."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]"))
    return valid_rules.select(
        _url_sort_key(_reversed_host_labels(host), path).alias("key"),
        host.alias("host"),
        concat(host, path).alias("rule"),
        "verdict",
    ).distinct()


def _probes(pages: DataFrame, max_depth: int) -> DataFrame:
    """Build a probe key for each domain level of each URL, up to the maximum rule depth.

    Keys are salted with a hash of the page so that a frequent URL spans many range partitions. The salt follows a
    ``?``, which no rule contains.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    labels = _reversed_host_labels(col("host"))
    depths = sequence(lit(1), least(size(labels), lit(max_depth)))
    salted_path = concat("path", lit("?"), F.hex(F.hash("page_id", "host")))
    domains = parsed_urls.withColumn("depth", explode(depths))
    return domains.withColumn(
        "key", _url_sort_key(F.slice(labels, 1, col("depth")), salted_path)
    )


def _interval_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the innermost interval containing its key.

    Each interval is replicated to every range partition it overlaps.
    """
    n_samples = _SAMPLED_KEYS_PER_RANGE * task_count(probes.sparkSession)
    sampled_keys = sorted(
        row["key"] for row in bind_once(probes, n_samples, ["key"]).collect()
    )
    bounds = sampled_keys[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]
    first = find_range_index(col("key"), bounds)
    last = find_range_index(concat("key", lit(_MAX_KEY_SENTINEL)), bounds)
    replicated = intervals.drop("host").withColumn(
        "range_no", explode(sequence(first, last))
    )
    events = probes.withColumn("range_no", first).unionByName(
        replicated, allowMissingColumns=True
    )
    sorted_events = events.repartitionById(
        len(bounds) + 1, col("range_no")
    ).sortWithinPartitions("key", "verdict")
    return sorted_events.drop("range_no").mapInArrow(
        _match_innermost_rules, events.drop("range_no", "key").schema
    )


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the longest-prefix rule for each probe in a sorted partition.

    Block sorts after allow, so it takes precedence when two rules share a key.
    """
    stack = [(b"", None, None)]
    for batch in batches:
        matches = []
        for event in zip(
            *(batch[name].to_pylist() for name in ("key", "rule", "verdict"))
        ):
            key, rule, _ = event
            while not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is None:
                matches.append(stack[-1])
            else:
                stack.append(event)
        probes = batch.filter(batch["rule"].is_null()).drop_columns(
            ["key", "rule", "verdict"]
        )
        probes = probes.append_column(
            "rule", pa.array([rule for _, rule, _ in matches], pa.string())
        )
        yield probes.append_column(
            "verdict", pa.array([verdict for _, _, verdict in matches], pa.string())
        )
