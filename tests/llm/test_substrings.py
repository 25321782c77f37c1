"""Tests for repeated passage removal, checked against brute-force and SQL reference implementations."""

import random

import pytest

from aforo.llm import queries
from aforo.llm.substrings import remove_repeated_passages, repeated_windows
from aforo.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql, values


def expected_removed_positions(rows, doc_id, text, window):
    def ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    seen = {
        w
        for other_id, t in rows
        if None not in (other_id, doc_id) and other_id < doc_id
        for w in ngrams(split(t))
    }
    starts = [start for start, ngram in enumerate(ngrams(split(text))) if ngram in seen]
    return sorted({start + offset for start in starts for offset in range(window)})


def assert_removals_match_brute_force(result, rows, window):
    assert len(result) == len(rows)
    for row in result:
        words = split(row["source"])
        removed = expected_removed_positions(rows, row["doc_id"], row["source"], window)
        spans = [(span["start"], span["stop"]) for span in row["removed_spans"]]
        assert [pos for span in spans for pos in range(*span)] == removed
        assert all(
            prev_span[1] < next_span[0]
            for prev_span, next_span in zip(spans, spans[1:])
        )
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split(row["text"]) == [
            words[pos] for pos in sorted(set(range(len(words))) - set(removed))
        ]
        assert removed or row["text"] == row["source"]


def cut(spark, rows, window):
    """Remove repeated passages and collect the rows, keeping the original text in the ``source`` column."""
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, text, None, text) for doc_id, text in rows])
    )
    return collect_rows(remove_repeated_passages(docs_df, window))


@pytest.mark.parametrize("window", [1, 5])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "b\n", "A  ", "é\t"], k=rng.randint(0, 40)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert_removals_match_brute_force(cut(spark, rows, window), rows, window)


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (10, f"{passage} and {passage}"),
        (10, f"{passage} again"),
    ]
    rows += [
        (11, f"my {passage} end"),
        (11, f"my {passage} end"),
        (11, "same id"),
        (12, f"{long_text} {passage}"),
    ]
    result = cut(spark, rows, 13)
    assert_removals_match_brute_force(result, rows, 13)
    assert values([row for row in result if row["doc_id"] == 11], "text") == [
        "my end",
        "my end",
        "same id",
    ]


def test_preserves_line_breaks_outside_removed_passage(spark):
    rows = [(1, "one two three"), (2, " title\n\none two\nthree rest\tof it\n")]
    assert values(cut(spark, rows, 3), "doc_id", "text")[1] == (
        2,
        " title\n\nrest\tof it\n",
    )


def test_passage_shared_by_all_documents_is_detected_across_batches(spark):
    docs_df = documents(spark, [(n, f"own{n} x y z") for n in reversed(range(300))])
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        doc_ids = values(
            repeated_windows(docs_df, window=3, pending_windows=5), "doc_id"
        )
    assert doc_ids == list(range(1, 300))


def test_empty_input_returns_no_rows(spark):
    assert cut(spark, [], 13) == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.repeated_passage_removal(spark, data_dir),
        run_sql(data_dir, queries.PASSAGE_REMOVAL_SQL),
    )
