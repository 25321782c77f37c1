"""Tests for token files: lossless round trips, compression and corruption detection. Corrupt data is synthetic."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from aforo.errors import DataValidationError, JobError, MissingInputError
from aforo.llm import queries
from aforo.llm.rans import Block, FrequencyTable, encode_block
from aforo.llm.token_files import read_token_files, write_token_files
from aforo.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import local, stored, values

ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    *[(8, "twice")] * 2,
    (9, generate_text(9, 20_000)),
    *((n, generate_text(n, n % 40)) for n in range(10, 200)),
    (2**62, "last id"),
    (None, "no id"),
]


def encode_tokens(tokens):
    freq_table = FrequencyTable.from_counts(np.bincount(tokens))
    return freq_table, encode_block(
        freq_table, np.array([1]), np.array([len(tokens)]), tokens
    )


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    offset = 0
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        yield offset, doc_id, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


def write(spark, rows, output_dir):
    docs_df = with_conflicting_columns(documents(spark, rows)).repartition(4)
    write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=2,
        block_tokens=500,
    )
    return output_dir


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, ROWS, str(tmp_path_factory.mktemp("token files")))


@given(st.lists(st.integers(0, 5) | st.integers(0, 70_000), min_size=1, max_size=700))
@settings(deadline=None, max_examples=30)
def test_block_round_trips_arbitrary_tokens(tokens):
    assert Block(*encode_tokens(np.array(tokens))).tokens().tolist() == tokens


def test_large_block_compresses_near_entropy_and_decodes_from_any_checkpoint():
    tokens = np.random.default_rng(1).zipf(1.3, 1_200_001) % 40_000
    freq_table, data = encode_tokens(tokens)
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    assert (
        len(data)
        < 1.03 * len(tokens) * -(probabilities * np.log2(probabilities)).sum() / 8
    )
    for start, stop in (
        (0, len(tokens)),
        (524_000, 525_000),
        (1_199_990, 1_200_001),
        (7, 7),
    ):
        assert np.array_equal(
            Block(freq_table, data).tokens(start, stop), tokens[start:stop]
        )


def test_detects_corruption_and_mismatched_frequency_table():
    freq_table, data = encode_tokens(np.arange(500) % 7)
    for corrupted in (
        data[:-1],
        data[:3],
        data[:60] + bytes([data[60] ^ 1]) + data[61:],
    ):
        with pytest.raises(DataValidationError, match="checksum"):
            Block(freq_table, corrupted)
    with pytest.raises(DataValidationError, match="frequency table"):
        Block(FrequencyTable.from_counts(np.ones(9, int)), data)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    # Simulate a truncated orphan file left by a failed task.
    (local(folder) / "blocks" / "part-0000000-stray.rans").write_bytes(b"RANS cut off")
    actual = values(
        read_token_files(spark, folder), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == list(expected_documents(ROWS))
    assert spark.read.parquet(f"{folder}/index").count() > 10


def test_reads_only_requested_doc_id_range(spark, folder):
    actual = values(
        read_token_files(spark, folder, range(50, 120)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert actual == [
        row for row in expected_documents(ROWS) if row[1] in range(50, 120)
    ]


def test_write_rejects_non_empty_dir_and_read_rejects_incomplete_dir(
    spark, folder, out
):
    with pytest.raises(JobError, match="not empty"):
        write(spark, ROWS, folder)
    with pytest.raises(MissingInputError):
        read_token_files(spark, out)


def test_read_fails_on_corrupt_file(spark, out):
    (block_file,) = (local(write(spark, [(1, "text")], out)) / "blocks").glob("*.rans")
    block_file.write_bytes(block_file.read_bytes()[::-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, out).collect()


def test_empty_input_writes_empty_corpus(spark, out):
    assert read_token_files(spark, write(spark, [], out)).count() == 0


def test_sample_corpus_round_trips(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in stored(data_dir, "documents"))
    actual = values(
        queries.token_file_round_trip(spark, data_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_documents(rows)
    ]
