"""Tests for sequence packing: placement against brute force, and lossless token round trips."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from aforo.llm import packing, queries
from aforo.llm.packing import SumOfSquaresPacker, build_sequences, pack_documents
from aforo.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, group_rows, get_query_plan, collect_rows, values

CAPACITY = 64


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.TOKENIZER)


def assert_contiguous(pieces, capacity):
    for sequence_pieces in group_rows(pieces, "sequence_id").values():
        sequence_pieces.sort(key=lambda piece: piece["offset"])
        ends = np.cumsum([piece["length"] for piece in sequence_pieces]).tolist()
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *ends[:-1],
        ] and ends[-1] <= capacity


def test_each_placement_minimises_sum_of_squared_counts():
    def sum_squared_counts(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 20
        )

    rng, packer, levels = random.Random(1), SumOfSquaresPacker(20), [0]
    for size in (rng.randint(1, 20) for _ in range(300)):
        candidate_bins = [n for n, level in enumerate(levels) if level + size <= 20]
        best = min(
            (
                sum_squared_counts([*levels[:n], levels[n] + size, *levels[n + 1 :]]),
                -levels[n],
            )
            for n in candidate_bins
        )
        bin_index, offset = packer.place(size)
        assert offset == levels[bin_index]
        levels[bin_index] += size
        assert (sum_squared_counts(levels), -offset) == best
        levels += [0] * (levels[-1] > 0)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (8, "twice"),
        (8, "twice"),
        (9, generate_text(9, 20_000)),
    ]
    rows += [(n, generate_text(n, n % 40)) for n in range(10, 200)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces = collect_rows(
        pack_documents(docs_df, vocabulary, 1, CAPACITY, least_filled_gap=None)
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        expected.update(
            (doc_id, n, len(ids), ids[n : n + CAPACITY].tobytes())
            for n in range(0, len(ids), CAPACITY)
        )
    assert (
        Counter(
            (row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
            for row in pieces
        )
        == expected
    )
    assert len(group_rows(pieces, "row_id")) == len(rows)
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in pieces)
    assert_contiguous(pieces, CAPACITY)


def test_only_trailing_documents_are_split_to_fill_gaps(spark, vocabulary):
    rows = [(n, "word " * 39) for n in range(100)]
    pieces = collect_rows(
        pack_documents(
            documents(spark, rows), vocabulary, 1, CAPACITY, least_filled_gap=4
        )
    )
    assert_contiguous(pieces, CAPACITY)
    assert len(group_rows(pieces, "sequence_id")) == 63
    for doc_id, doc_pieces in group_rows(pieces, "doc_id").items():
        assert len(doc_pieces) == 1 or doc_id >= 63
        assert [piece["start"] for piece in doc_pieces] == [
            0,
            *np.cumsum([piece["length"] for piece in doc_pieces[:-1]]),
        ]
        assert b"".join(piece["ids"] for piece in doc_pieces) == pieces[0]["ids"]


def test_runs_follow_sort_order_and_do_not_share_sequences(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_RUN_DOCUMENTS", 10)
    docs_df = documents(
        spark, [(n, generate_text(n, n % 9)) for n in range(300)]
    ).repartition(5)
    pieces = collect_rows(
        pack_documents(
            docs_df, vocabulary, 1, CAPACITY, order=[-col("doc_id")]
        ).coalesce(1)
    )
    run_ids = [
        piece["sequence_id"] >> 32
        for piece in sorted(pieces, key=lambda piece: -piece["doc_id"])
    ]
    assert run_ids == sorted(run_ids) and len(set(run_ids)) > 1
    assert_contiguous(pieces, CAPACITY)


def test_few_long_documents_are_not_coalesced_into_one_task(
    spark, vocabulary, out, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_RUN_BYTES", 10_000)
    documents(spark, [(n, generate_text(n, 5_000)) for n in range(6)]).repartition(
        3
    ).write.parquet(out)
    for order in ([], [col("doc_id")]):
        pieces = collect_rows(
            pack_documents(spark.read.parquet(out), vocabulary, 1, order=order)
        )
        assert len({piece["sequence_id"] >> 32 for piece in pieces}) == 3
        assert_contiguous(pieces, 2048)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, TOKEN_DTYPE).tobytes())
        for sequence_id, offset, ids in pieces
    ]
    pieces_df = make_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    sequences = values(
        build_sequences(pieces_df, pad_id=9, sequence_tokens=6),
        "sequence_id",
        "piece_lengths",
        "ids",
    )
    assert [
        (lengths, np.frombuffer(ids, TOKEN_DTYPE).tolist())
        for _, lengths, ids in sequences
    ] == [
        ([2, 1], [5, 6, 7, 9, 9, 9]),
        ([4], [1, 2, 3, 4]),
    ]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).count() == 0


def test_sample_corpus_packs_efficiently_without_shuffle(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    pieces = collect_rows(packed_df)
    assert_contiguous(pieces, 2048)
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * len(
        group_rows(pieces, "sequence_id")
    )
    assert "Exchange" not in get_query_plan(packed_df)
