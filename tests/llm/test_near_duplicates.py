"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aforo.llm import queries
from aforo.llm.hamming import MultiIndex, meeting_groups
from aforo.llm.minhash import FALSE_NEGATIVE_RATE, JaccardSimilarity
from aforo.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from aforo.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, group_rows, collect_rows, stored, values

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split((text or "").translate(LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            components[a] != components[b]
            and (n := len(shingle_sets[a] & shingle_sets[b]))
            and 4 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def found(groups):
    return values(groups, "doc_id", "n_shingles", "component_id")


def make_near_duplicate(words, n_edits, rng):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 0), MultiIndex(2, 6, 1), MultiIndex(2, 6, 2)]
)
def test_all_pairs_within_max_distance_are_candidates(spark, index):
    signatures = np.random.default_rng(1).integers(
        2, size=(120, index.n_symbols)
    ) * np.arange(index.n_symbols)
    signatures_df = make_df(
        spark,
        "doc_id bigint, signature array<smallint>",
        list(enumerate(signatures.tolist())),
    )
    groups = group_rows(
        collect_rows(meeting_groups(signatures_df, index)), "group"
    ).values()
    candidate_pairs = {
        pair
        for group in groups
        for pair in combinations(sorted(row["doc_id"] for row in group), 2)
    }
    distances = (signatures[:, None] != signatures).sum(axis=2)
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(120), 2)
        if distances[a, b] <= index.max_distance
    }
    assert expected_pairs and expected_pairs <= candidate_pairs


def test_finds_candidates_with_mismatches_spread_evenly_across_chunks(spark):
    index = JaccardSimilarity().index
    base = list(range(index.n_symbols))
    over_limit = [-1 - n if n % index.chunk_symbols in (1, 3) else n for n in base]
    at_limit = [
        1000 + n if symbol < 0 and n != 1 else n for n, symbol in enumerate(over_limit)
    ]
    signatures_df = make_df(
        spark,
        "doc_id bigint, signature array<smallint>",
        [(1, base), (2, at_limit), (3, over_limit)],
    )
    assert sum(a != b for a, b in zip(base, at_limit)) == index.max_distance
    assert values(meeting_groups(signatures_df, index), "group", "doc_id") == [
        (1, 1),
        (1, 2),
    ]


def test_signature_distances_follow_binomial_distribution_assumed_by_index():
    similarity = JaccardSimilarity()
    texts = [generate_words(seed, 164) for seed in range(400)]
    batches = [
        pa.array([" ".join(text[window]) for text in texts])
        for window in (slice(144), slice(20, None))
    ]
    a, b = (
        np.array(similarity.sketches(batch).field("signature").to_pylist())
        for batch in batches
    )
    distances = (a != b).sum(axis=1)
    n = similarity.index.n_symbols
    assert distances.mean() == pytest.approx(n / 4, rel=0.03)
    assert distances.std() == pytest.approx((n * 3 / 16) ** 0.5, rel=0.12)
    assert similarity.index.miss_chance(0.25) <= FALSE_NEGATIVE_RATE


@pytest.mark.parametrize(
    ("block_members", "broadcast_bytes"), [(1024, "10m"), (6, "-1")]
)
def test_large_clusters_transitive_chains_and_borderline_pairs_match_brute_force(
    spark, block_members, broadcast_bytes
):
    rng = random.Random(2)
    base = generate_words("base", 120)
    chain = generate_words("chain", 400)
    boilerplate = generate_text("shared", 60)
    texts = [make_near_duplicate(base, rng.randint(1, 5), rng) for _ in range(70)] + [
        " ".join(base)
    ]
    texts += [
        " ".join(chain[start : start + 74]) for start in (*range(0, 150, 10), 151, 161)
    ]
    texts += [f"{boilerplate} {generate_text(n, 6 + n)}" for n in range(40)] + [
        generate_text("copy", 30)
    ] * 50
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    expected = brute_force(rows)
    assert 20 < len({component for *_, component in expected}) < 100
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert (
            found(
                near_duplicate_groups(
                    documents(spark, rows), block_members=block_members
                )
            )
            == expected
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_words("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  WORDS",
        "few words",
        "few words É",
        "few words é",
        " ".join(long_text),
    ]
    rows = list(
        enumerate([*texts, make_near_duplicate(long_text, 100, random.Random(1))])
    )
    extra_rows = [
        (None, "few words"),
        (None, "few words"),
        (None, "other"),
        rows[3],
        rows[15],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + extra_rows))
    expected = brute_force(rows)
    assert found(near_duplicate_groups(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        None,
        *(doc_id for doc_id, _, component in expected if doc_id == component),
    ]


def test_keeps_one_row_per_duplicate_doc_id(spark):
    (row,) = collect_rows(
        drop_near_duplicates(documents(spark, [(1, "one text"), (1, "another text")]))
    )
    assert row["text"] in ("one text", "another text")


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    groups = collect_rows(queries.near_duplicate_components(spark, data_dir))
    assert found(groups) == brute_force(
        [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in groups)
