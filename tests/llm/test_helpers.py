"""Tests for helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from aforo.errors import JobError
from aforo.llm.counting import aggregate_count_table
from aforo.llm.frames import bind_once
from aforo.llm.ranges import find_range_index, with_cyclic_lag, with_rank
from aforo.llm.tasks import share, slice_by_weight
from aforo.llm.tokens import TextEncoder, resolve_tokenizer_path
from aforo.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split
from tests.support import evaluate_column_function, make_df, values

WHITESPACE_TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0", max_size=30),
    min_size=1,
    max_size=6,
)


@given(WHITESPACE_TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts, pa.string()))
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    assert [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(split, texts))


@given(WHITESPACE_TEXTS)
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(texts, pa.string()))
    _, starts, stops = words.windows(3, keep_short=True)
    ngrams = [tuple(words.codes[start:stop]) for start, stop in zip(starts, stops)]
    hashes = words.window_hashes(starts, stops).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(resolve_tokenizer_path(name), end_id=7, cached_words=50)
    tokenizer_edge_cases = [
        "ΟΔΟΣ Σ İ",
        "e \u0301 e\u0301",
        "it 's it's",
        "a<|endoftext|>b <|endoftext|>",
        "\u2003 \xa0 \x85",
    ]
    for seed in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            generate_text(seed, 200),
            *tokenizer_edge_cases,
            generate_text(0, 50, "ru"),
        ]
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


@pytest.fixture(scope="module")
def encoder_and_tokenizer():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    return TextEncoder(path, end_id=7), Tokenizer.from_file(path)


@given(
    st.text(
        st.characters(max_codepoint=0x17F) | st.sampled_from("etaoin .,!'"), max_size=40
    )
)
@settings(deadline=None, max_examples=500)
def test_plain_word_fast_path_matches_tokenizer(encoder_and_tokenizer, text):
    encoder, tokenizer = encoder_and_tokenizer
    assert (
        encoder.encode(pa.array([text]))[0][:-1].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_slices_respect_weight_limit_except_for_oversized_items():
    slices = slice_by_weight(np.array([4, 4, 4, 30, 0, 10]), 10)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_broadcast_rejects_oversized_model(spark):
    with pytest.raises(JobError, match="too large"):
        share(spark, np.zeros(1000), max_bytes=1000)


def test_count_tables_are_summed_across_partitions(spark):
    def update_counts(counts, batch):
        np.add.at(counts, batch["id"].to_numpy() % 5000, 1)

    assert (
        aggregate_count_table(
            spark.range(15_000, numPartitions=4), 9000, update_counts
        ).tolist()
        == [3] * 5000 + [0] * 4000
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    baseline, partitioned = (
        bind_once(spark.range(9000, numPartitions=n), 40, ["id"]).collect()
        for n in (1, 7)
    )
    assert baseline == partitioned and len(baseline) == 40


def test_maps_keys_to_range_indexes(spark):
    index_by_key = evaluate_column_function(
        spark, lambda key: find_range_index(key, [2, 4, 6, 8, 10]), range(1, 13), "int"
    )
    assert list(index_by_key.values()) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_rank_is_global_across_ranges(spark):
    ranked_df = with_rank(spark.range(50), "rank", desc("id"))
    assert values(ranked_df, "id", "rank") == [(n, 49 - n) for n in range(50)]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [None, -(2**62), -1, *range(0, 90, 3), 2**62 + 1, 2**62 + 2],
        [1, 1, 2, 2],
    ],
)
def test_cyclic_lag_returns_previous_value_and_wraps_around(spark, keys):
    df = make_df(
        spark,
        "key bigint, value int",
        [(key, position) for position, key in enumerate(keys)],
    )
    lagged_df = with_cyclic_lag(df.repartition(4), "previous", "value", "key")
    assert values(lagged_df, "value", "previous") == [
        (n, (n - 1) % len(keys)) for n in range(len(keys))
    ]
