"""Space partitions learned from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain the neighbours of any normalized vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aforo.llm.network import Network
from aforo.llm.tasks import cumulative_count, run_indices

GRAPH_DEGREE = 12
MAX_IMBALANCE = 0.1
HIDDEN_UNITS = 192
TRAINING_STEPS = 1_000

_REFINEMENT_STEPS = 30
_ROWS_PER_BATCH = 256


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = run_indices(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest dimension among the vectors, at least 1."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


@dataclass(frozen=True)
class Router:
    """Ranks the partitions for a vector. ``network`` is None if there is only one partition."""

    n_partitions: int
    network: Network | None

    @classmethod
    def fit(
        cls,
        sample: pa.Array | pa.ChunkedArray,
        max_partitions: int,
        min_rows_per_partition: int,
    ) -> "Router":
        """Learn partitions from a sample of vectors after normalizing and deduplicating them."""
        points = np.unique(
            _normalize_rows(to_padded_matrix(sample, max_dimension(sample))), axis=0
        )
        n_partitions = min(max_partitions, len(points) // min_rows_per_partition)
        if n_partitions < 2:
            return cls(1, None)
        neighbours = build_knn_graph(points, min(GRAPH_DEGREE, len(points) - 1))
        labels = balanced_partition(points, neighbours, n_partitions)
        targets = (
            _count_neighbours_per_part(labels, neighbours, n_partitions)
            + np.eye(n_partitions)[labels]
        )
        targets /= targets.sum(axis=1, keepdims=True)
        return cls(
            n_partitions, Network.fit(points, targets, HIDDEN_UNITS, TRAINING_STEPS)
        )

    def ranking(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        if self.network is None:
            return np.zeros((len(vectors), 1), np.int32)
        probabilities = self.network.probabilities(
            _normalize_rows(to_padded_matrix(vectors, len(self.network.centre)))
        )
        return np.argsort(-probabilities, axis=1, kind="stable").astype(np.int32)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    points = points.astype(np.float32)
    neighbour_batches = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        scores = points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbour_batches.append(
            np.argpartition(scores, -degree, axis=1)[:, -degree:].copy()
        )
    return np.concatenate(neighbour_batches)


def balanced_partition(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Partition the points by recursive bisection, then balanced label propagation (Ugander and Backstrom, 2013).

    In each step a random half of the points may move to the partition with most of their neighbours, largest gain
    first, as long as every partition stays within ``MAX_IMBALANCE`` of the mean size.
    """
    labels = _bisect(points + points[neighbours].mean(axis=1), n_partitions)
    mean_size = len(points) / n_partitions
    point_ids = np.arange(len(points))
    rng = np.random.default_rng(0)
    for _ in range(_REFINEMENT_STEPS):
        votes = _count_neighbours_per_part(labels, neighbours, n_partitions)
        sizes = np.bincount(labels, minlength=n_partitions)
        max_inflow = np.floor(mean_size * (1 + MAX_IMBALANCE)) - sizes
        max_outflow = sizes - np.ceil(mean_size * (1 - MAX_IMBALANCE))
        best_labels = np.where(max_inflow > 0, votes, 0).argmax(axis=1)
        gains = votes[point_ids, best_labels] - votes[point_ids, labels]
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(points)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        candidates = candidates[
            cumulative_count(best_labels[candidates])
            < max_inflow[best_labels[candidates]]
        ]
        candidates = candidates[
            cumulative_count(labels[candidates]) < max_outflow[labels[candidates]]
        ]
        labels[candidates] = best_labels[candidates]
    return labels


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _bisect(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Recursively split the points into equal-sized partitions along their first principal component."""
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        n_left = n_partitions // 2
        left, right = np.split(order, [len(points) * n_left // n_partitions])
        labels[left], labels[right] = _bisect(points[left], n_left), n_left + _bisect(
            points[right], n_partitions - n_left
        )
    return labels


def _count_neighbours_per_part(
    labels: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Count each point's neighbours in each partition, over both incoming and outgoing edges."""
    sources = np.repeat(np.arange(len(labels)), neighbours.shape[1])
    targets = neighbours.ravel()
    flat_indices = np.concatenate(
        [
            sources * n_partitions + labels[targets],
            targets * n_partitions + labels[sources],
        ]
    )
    return np.bincount(flat_indices, minlength=len(labels) * n_partitions).reshape(
        -1, n_partitions
    )
