"""Tests for source mixing against brute-force targets and numerically integrated schedules."""

from itertools import cycle

import numpy as np
import pytest

from aforo.llm import queries
from aforo.llm.mixing import mix_sources, assign_schedules_round_robin
from aforo.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, group_rows, collect_rows, stored, values


def make_schedules_df(spark, source_schedules):
    return make_df(
        spark, "source string, schedule array<double>", list(source_schedules)
    )


def brute_force_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while len(targets) < len(sizes):
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        pending = [source for source in sizes if source not in targets]
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in pending)
            for source in pending
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
    return targets


def test_sample_corpus_mix_meets_source_targets(spark, data_dir):
    docs_by_source = group_rows(stored(data_dir, "documents"), "source")
    sizes = {
        source: sum(len(split(row["text"])) for row in rows)
        for source, rows in docs_by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = brute_force_targets(sizes, weights, 1.5, 2)
    mixed_by_id = {
        row["doc_id"]: row for row in collect_rows(queries.source_mix(spark, data_dir))
    }
    assert len(mixed_by_id) == sum(map(len, docs_by_source.values()))
    for source, rows in docs_by_source.items():
        mixed_rows = [mixed_by_id[row["doc_id"]] for row in rows]
        assert [row["size"] for row in mixed_rows] == [
            len(split(row["text"])) for row in rows
        ]
        assert all(row["source_size"] == sizes[source] for row in mixed_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in mixed_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in mixed_rows
        )
        assert (
            abs(sum(row["taken"] for row in mixed_rows) - targets[source])
            <= max(row["size"] for row in mixed_rows) / 2 + 1e-6
        )


def test_sources_are_interleaved_according_to_schedules(spark):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 6.0],
        "flat": [1.0],
        None: [0.0, 3.0, 0.0, 0.0, 2.0],
    }
    docs_df = documents(
        spark,
        [(n, generate_text(n, 5), None, list(schedules)[n % 4]) for n in range(800)],
    )
    mixed_rows = collect_rows(
        mix_sources(docs_df, make_schedules_df(spark, schedules.items()), 1, 3).filter(
            "n_copies > 0"
        )
    )
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )
    grid = np.linspace(0, 1, 4001)
    for source, source_rows in group_rows(mixed_rows, "source").items():
        cum_weight = np.cumsum(
            np.interp(
                grid, np.linspace(0, 1, len(schedules[source])), schedules[source]
            )
        )
        cum_words = 5 * np.searchsorted([row["position"] for row in source_rows], grid)
        assert (
            np.abs(
                cum_words - cum_weight / cum_weight[-1] * source_rows[0]["target"]
            ).max()
            <= 5
        )


def test_sources_stay_near_target_without_splitting_long_documents(spark):
    docs_df = documents(
        spark,
        [
            (n, "word " * (2_000 if n < 30 else 5 + n % 50), None, f"s{n % 10}")
            for n in range(900)
        ],
    )
    mixed_rows = collect_rows(
        mix_sources(docs_df, assign_schedules_round_robin(docs_df, [[1]]), 1.5, 2).drop(
            "text"
        )
    )
    assert {row["n_copies"] for row in mixed_rows} == {1, 2}
    for source_rows in group_rows(mixed_rows, "source").values():
        assert sum(row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.02
        )


def test_mix_is_deterministic_across_partition_counts(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 1 + n % 17), None, "hot" if n % 2 else f"s{n % 5}")
            for n in range(200)
        ],
    )

    def run_mix(n_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            repartitioned_df = docs_df.repartition(n_partitions)
            return collect_rows(
                mix_sources(
                    repartitioned_df,
                    assign_schedules_round_robin(repartitioned_df, queries.SCHEDULES),
                    1.5,
                    2,
                )
            )

    assert run_mix(1) == run_mix(9)


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "", None, source) for source in (None, "a", "B", "😀", "\uffff", "", "a")],
    )
    actual = dict(
        values(
            assign_schedules_round_robin(docs_df, [[0], [1], [2], [3]]),
            "source",
            "schedule",
        )
    )
    assert actual == {"": [0], "B": [1], "a": [2], "\uffff": [3], "😀": [0], None: [1]}


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, generate_text(1, 50_000)),
    ]
    rows += [
        (11, "no schedule", None, "a"),
        (12, "no weight", None, "b"),
        (13, None, None, "no words"),
    ]
    schedules_df = make_schedules_df(
        spark,
        [
            (None, [1.0]),
            (None, [2.0]),
            ("b", [None, -1.0]),
            ("no words", [1.0]),
            ("unused", []),
        ],
    )
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows)), schedules_df, 5, 2
    )
    expected = [
        (row[0], len(split(row[1]))) for row in rows if len(row) == 2 and split(row[1])
    ] * 2
    assert sorted(
        values(mixed_df.filter("position > 0"), "doc_id", "size"), key=str
    ) == sorted(expected, key=str)
    assert values(mixed_df.filter("position IS NULL"), "doc_id", "lot") == [
        (n, "mine") for n in (0, 1, 2, 11, 12, 13)
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert (
        mix_sources(
            empty_df, assign_schedules_round_robin(empty_df, queries.SCHEDULES), 1.5, 2
        ).count()
        == 0
    )
