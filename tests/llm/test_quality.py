"""Tests for the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from aforo.llm import queries
from aforo.llm.network import Network
from aforo.llm.quality import fit_quality_model, score_quality
from aforo.llm.tables import LABELS
from aforo.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, collect_rows, values


def junk(seed):
    words = generate_words(seed, 60)
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(sorted(words[:4] * 15)),
    ][seed % 3]


TEXTS = [generate_text(n, 60) if n % 4 else junk(n) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    docs_df = documents(spark, [*enumerate(TEXTS), (3, TEXTS[3]), (None, None)])
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        make_df(spark, LABELS.schema, labels),
        max_examples=100,
    )


def test_classifies_unlabelled_texts_correctly(spark, model):
    scores = values(
        score_quality(documents(spark, list(enumerate(TEXTS))[120:]), model),
        "doc_id",
        "score",
    )
    assert all((score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores)


def test_scores_all_edge_case_rows_using_only_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TEXTS[1], "xx", "a"),
        (1, TEXTS[1]),
        (1, TEXTS[1]),
    ]
    scored_rows = collect_rows(
        score_quality(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 and row["row"] == "mine" for row in scored_rows
    )
    assert len({row["score"] for row in scored_rows if row["text"] == TEXTS[1]}) == 1
    assert (
        len({row["score"] for row in scored_rows if not (row["text"] or "").strip()})
        == 1
    )


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(1, 20_000)
    clean_score, noisy_score = model.scores(
        pa.array([prefix, " ".join([prefix, *[junk(0)] * 3000])])
    )
    assert noisy_score < 0.5 and noisy_score < clean_score


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, enumerate(TEXTS[:2]))
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_df(spark, LABELS.schema, labels))
    )
    assert values(scored_df, "score") == [expected] * 2


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_df(spark, LABELS.schema, []))
        ).count()
        == 0
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "seven times nine"]
    vectors = WordVectors.learn(documents(spark, enumerate(texts)))
    cat, dog, times = vectors.pool(pa.array(["cat", "dog", "times"]))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ times) < 0.5


def test_calibration_reduces_confidence_of_overfitted_network():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(600, 20))
    targets = np.eye(2)[rng.integers(2, size=600)]
    network = Network.fit(inputs[:60], targets[:60], n_hidden=32, n_steps=500)
    calibrated = network.calibrated(inputs[60:300], targets[60:300])
    assert network.probabilities(inputs[300:]).max(axis=1).mean() > 0.8
    assert calibrated.probabilities(inputs[300:]).max(axis=1).mean() < 0.62


def test_held_out_balanced_accuracy_on_sample_corpus(spark, data_dir):
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(LABELS.load(spark, data_dir), "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int")).alias("recall")
    )
    assert np.mean(values(recall_df, "recall")) > 0.9
