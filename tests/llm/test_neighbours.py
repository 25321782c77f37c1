"""Tests for nearest-neighbour search over learned partitions against brute-force search."""

import math

import numpy as np
import pytest

from aforo.llm import neighbours, queries
from aforo.llm.learned_partitions import balanced_partition, build_knn_graph
from aforo.llm.neighbours import PartitionIndex
from aforo.llm.tables import EMBEDDINGS
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, stored, values


def make_clustered_vectors(n_rows, n_clusters=12):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(n_clusters, 16))[np.arange(n_rows) % n_clusters]
    return (centroids + 0.3 * rng.normal(size=centroids.shape)).astype(np.float32)


def brute_force(vectors, query_ids, k):
    def dot_product(a, b):
        return float(
            np.cumsum([float(x) * float(y) for x, y in zip(vectors[a], vectors[b])])[-1]
        )

    top_k = {
        a: sorted((-dot_product(a, b), b) for b in vectors if b != a)[:k]
        for a in query_ids
    }
    return sorted(
        (a, rank, b, -neg_score)
        for a in top_k
        for rank, (neg_score, b) in enumerate(top_k[a], 1)
    )


def found(result_df):
    return values(result_df, "query_id", "rank", "vec_id", "score")


def recall(actual, expected):
    return len(
        {(a, b, score) for a, _, b, score in actual}
        & {(a, b, score) for a, _, b, score in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_and_preserve_clusters():
    points = make_clustered_vectors(1200)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(points, 10)
    partition_ids = balanced_partition(points, graph, 12)
    assert (
        90 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 110
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_clustered_vectors_need_few_probes_and_unsampled_rows_are_indexed(spark):
    vectors = dict(enumerate(make_clustered_vectors(1500).tolist()))
    embeddings_df = make_df(spark, EMBEDDINGS.schema, list(vectors.items()))
    index = PartitionIndex.build(embeddings_df, max_sample_rows=600)
    n_probes = index.probes_for(10)
    assert index.sizes.sum() == 1500 and n_probes <= index.router.n_partitions / 2
    actual = found(index.search(embeddings_df.filter("vec_id < 40"), 10, n_probes))
    assert recall(actual, brute_force(vectors, range(40), 10)) >= 0.9


def test_block_search_over_duplicate_vectors_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    points = make_clustered_vectors(300).tolist()
    vectors = {n: points[0 if n % 3 == 0 else n] for n in range(300)}
    embeddings_df = make_df(spark, EMBEDDINGS.schema, list(vectors.items()))
    index = PartitionIndex.build(embeddings_df)
    result_df = index.search(
        embeddings_df.filter("vec_id < 45"), 5, index.router.n_partitions
    )
    assert found(result_df) == brute_force(vectors, range(45), 5)
    assert (
        index.search(embeddings_df.filter("vec_id = 1"), 200, n_probes=1).count() == 200
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [-3.0, 0.5], 3: [2.0], 4: [0.0, 1.0, 9.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 5),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (3, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, EMBEDDINGS.schema, rows))
    index = PartitionIndex.build(embeddings_df)
    assert found(index.search(embeddings_df, 20, index.probes_for(20))) == brute_force(
        valid_vectors, valid_vectors, 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = make_df(spark, EMBEDDINGS.schema, rows)
    index = PartitionIndex.build(embeddings_df)
    assert index.search(embeddings_df, 3, index.probes_for(3)).count() == 0


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(data_dir, "embeddings")
    }
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = found(queries.nearest_neighbours(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
