"""A quality classifier using pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from aforo.llm.frames import bind_once, select_id_and_text, materialize
from aforo.llm.network import Network
from aforo.llm.tasks import share, batched_text_udf, to_binary
from aforo.llm.word_vectors import WordVectors
from aforo.operators.partitions import ensure_parallelism

MAX_EXAMPLES = 10_000
HIDDEN_UNITS = 32
TRAINING_STEPS = 1_500

# Every nth example of each class is held out for temperature calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier trained on them. If ``network`` is None, every text scores ``base_rate``."""

    vectors: WordVectors
    network: Network | None
    base_rate: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        return self.network.probabilities(self.vectors.pool(texts))[:, 1].round(12)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all texts, and the network on at most ``max_examples`` labelled examples.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, nulls and labels with no matching document are
    ignored. Duplicate labels count once, and conflicting labels count once each. If several texts share an id, the
    lexicographically smallest is used. Examples are sampled by hash, so training is deterministic. Unless both classes
    are present, the model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    vectors = WordVectors.learn(ensure_parallelism(texts, "doc_id"))
    shared_vectors = share(spark, vectors)

    def extract_features(batch: pa.Array) -> pa.Array:
        features = shared_vectors().pool(batch)
        return to_binary(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).filter(col("quality").isin(0, 1))
    sampled_labels = bind_once(
        valid_labels.join(texts, "doc_id", "left_semi"),
        max_examples,
        ["doc_id", "quality"],
    )
    labelled = texts.join(broadcast(materialize(sampled_labels, "examples")), "doc_id")
    examples = labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = sorted(
        examples.select(
            "doc_id", "quality", batched_text_udf(extract_features, "binary")("text")
        ).collect()
    )

    classes = np.array([quality for _, quality, _ in rows], int)
    base_rate = (classes.sum() + 1) / (len(classes) + 2)
    if len(set(classes)) < 2:
        return QualityModel(vectors, None, base_rate)
    features = np.array([np.frombuffer(feature_bytes) for _, _, feature_bytes in rows])
    return QualityModel(vectors, _fit_calibrated_network(features, classes), base_rate)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is high quality.

    The score depends only on the text. Null, empty and blank texts are all scored as having no words.
    Every row is scored, including duplicates.
    """
    shared_model = share(documents.sparkSession, model)
    score_udf = batched_text_udf(
        lambda texts: pa.array(shared_model().scores(texts)), "double"
    )
    return documents.withColumn("score", score_udf(col("text").cast("string")))


def _fit_calibrated_network(features: np.ndarray, classes: np.ndarray) -> Network:
    held_out = np.zeros(len(classes), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(classes == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    targets = np.eye(2)[classes]
    network = Network.fit(
        features[~held_out], targets[~held_out], HIDDEN_UNITS, TRAINING_STEPS
    )
    if not held_out.any():
        return network
    # Platt's target smoothing avoids overconfidence when every held-out example is classified correctly.
    n_same_class = targets[held_out] @ targets[held_out].sum(axis=0)
    smoothed_targets = (targets[held_out] * n_same_class[:, None] + 1) / (
        n_same_class[:, None] + 2
    )
    return network.calibrated(features[held_out], smoothed_targets)
