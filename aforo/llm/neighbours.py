"""Approximate maximum inner product search over learned partitions.

Each row is assigned to its most probable partition according to the router. Each query probes several of its most
probable partitions, and their rows are reranked by exact score. The number of probes is calibrated against brute-force
search, so poorly clustered vectors require more probes rather than reducing recall.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
)

from aforo.llm.frames import bind_once, materialize
from aforo.llm.learned_partitions import Router, to_padded_matrix, max_dimension
from aforo.llm.tasks import lengths_to_offsets, cumulative_count, share
from aforo.operators.partitions import spread
from aforo.operators.ranking import top_rows_per_group

log = logging.getLogger(__name__)

# The default partition count grows with the row count within these bounds, and the sample size grows with it.
MIN_PARTITIONS, MAX_PARTITIONS = 64, 512
MAX_SAMPLE_ROWS = 32_768
TARGET_RECALL = 0.96

# Approximate per-task limits: the number of rows and of queries compared, and the number of scores held in memory.
BLOCK_ROWS = 16_384
_SCORES_PER_BATCH = 1 << 21

_CALIBRATION_QUERIES = 256
_SAMPLE_ROWS_PER_PARTITION = 128
_LEAST_SAMPLE_ROWS_PER_PARTITION = 24
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and double-precision ``embedding`` of rows that are valid for search.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite component. Rows
    with the same id are deduplicated by keeping the lexicographically largest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    return valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index holding all valid rows with their ``partition``, the router, and held-out calibration queries."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    trial_queries: pa.Table

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_partitions: int | None = None,
        max_sample_rows: int = MAX_SAMPLE_ROWS,
    ) -> "PartitionIndex":
        """Learn up to ``n_partitions`` from at most ``max_sample_rows`` rows, sampled by hash, and index every row."""
        vectors = materialize(filter_valid_vectors(embeddings), "vectors")
        n_partitions = n_partitions or int(
            np.clip(math.sqrt(vectors.count()) / 8, MIN_PARTITIONS, MAX_PARTITIONS)
        )
        sample_size = min(max_sample_rows, _SAMPLE_ROWS_PER_PARTITION * n_partitions)
        sample = bind_once(vectors, sample_size, ["vec_id", "embedding"]).toArrow()
        n_held_out = min(_CALIBRATION_QUERIES, len(sample) // 4)
        router = Router.fit(
            sample["embedding"][n_held_out:],
            n_partitions,
            _LEAST_SAMPLE_ROWS_PER_PARTITION,
        )
        shared_router = share(embeddings.sparkSession, router)
        partition_udf = arrow_udf(
            lambda batch: pa.array(shared_router().ranking(batch)[:, 0]), "int"
        )
        rows = materialize(
            vectors.withColumn("partition", partition_udf("embedding")),
            "partitioned-vectors",
        )
        return cls(
            rows, _count_rows_per_partition(rows, router), router, sample[:n_held_out]
        )

    def recall_by_probes(self, k: int) -> np.ndarray:
        """Return the calibration queries' recall@k for 1, 2, ... probes, measured against exact search of all rows."""
        n_partitions = self.router.n_partitions
        if n_partitions == 1:
            return np.ones(1)
        queries = self.rows.sparkSession.createDataFrame(self.trial_queries)
        ground_truth = (
            self._nearest(queries, k, n_partitions)
            .select("query_id", "partition")
            .collect()
        )
        probe_ranks = np.argsort(
            self.router.ranking(self.trial_queries["embedding"]), axis=1
        )
        ranks_by_query = dict(
            zip(self.trial_queries["vec_id"].to_pylist(), probe_ranks)
        )
        hit_ranks = [
            ranks_by_query[query_id][partition] for query_id, partition in ground_truth
        ]
        return np.cumsum(np.bincount(hit_ranks, minlength=n_partitions)) / len(
            ground_truth
        )

    def probes_for(self, k: int, target_recall: float = TARGET_RECALL) -> int:
        """Return the minimum number of probes needed to reach ``target_recall`` on the calibration queries."""
        recalls = self.recall_by_probes(k)
        n_probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
        log.info(
            "Probing %d of %d partitions, for a recall of %.3f",
            n_probes,
            len(recalls),
            recalls[n_probes - 1],
        )
        return n_probes

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have ``vec_id`` and ``embedding`` columns and are filtered by :func:`filter_valid_vectors`. A query
        never matches its own id, and probes extra partitions if needed to get ``k`` other candidates. The score is
        the inner product, summed sequentially in double precision with missing components as 0. Ties are broken by
        smallest id. Other columns are ignored. The result is empty if there are no indexed rows or no queries.
        """
        nearest = self._nearest(filter_valid_vectors(queries), k, n_probes)
        return nearest.select(
            "query_id", col("row_no").alias("rank"), "vec_id", "score"
        )

    def _nearest(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Search every (row block, query block) pair per partition, so skewed partitions are split across tasks."""
        routed = materialize(
            queries.withColumn("probes", self._probes(k, n_probes)), "routed-queries"
        )
        probes = routed.select(
            "vec_id", "embedding", explode("probes").alias("partition")
        )
        n_row_blocks = _partition_block_count(
            np.ceil(self.sizes / np.clip(2 * self.sizes.mean(), 1, BLOCK_ROWS))
        )
        n_query_blocks = _partition_block_count(
            np.ceil(_count_rows_per_partition(probes, self.router) / BLOCK_ROWS)
        )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: Column,
            other_col: str,
            n_other: Column,
        ) -> GroupedData:
            assigned = df.withColumn(block_col, pmod(F.hash("vec_id"), n_blocks))
            replicated = assigned.withColumn(
                other_col, explode(sequence(lit(0), n_other - 1))
            )
            tile_keys = ["partition", "row_block", "query_block"]
            return spread(replicated, *tile_keys).groupBy(*tile_keys)

        query_tiles = group_by_tile(
            probes, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        row_tiles = group_by_tile(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        matches = query_tiles.cogroup(row_tiles).applyInArrow(
            lambda query_block, rows: _rerank(query_block, rows, k), _MATCHES_SCHEMA
        )
        return top_rows_per_group(
            matches, "query_id", k, [desc("score"), col("vec_id")]
        )

    def _probes(self, k: int, n_probes: int) -> Column:
        shared_router = share(self.rows.sparkSession, self.router)
        sizes = self.sizes

        def route_queries(vectors: pa.Array) -> pa.Array:
            ranking = shared_router().ranking(vectors)
            rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (np.arange(len(sizes)) < n_probes) | (rows_before <= k)
            return pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(is_probed.sum(axis=1)), pa.int32()),
                ranking[is_probed],
            )

        return arrow_udf(route_queries, "array<int>")("embedding")


def _count_rows_per_partition(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.n_partitions)]
    )


def _partition_block_count(n_blocks: np.ndarray) -> Column:
    return lit([max(1, int(n)) for n in n_blocks])[col("partition")]


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within a block of rows."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "partition": pa.int32(),
        }
    )
    if not len(queries) or not len(rows):
        return schema.empty_table()
    rows = rows.sort_by("vec_id")
    n_dims = min(max_dimension(queries["embedding"]), max_dimension(rows["embedding"]))
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_padded_matrix(queries["embedding"], n_dims)
    row_matrix = to_padded_matrix(rows["embedding"], n_dims)
    # Duplicate vectors tie on score, so keep only the first k, plus one in case the query itself is among them.
    is_candidate = (
        cumulative_count(
            np.unique(row_matrix.view(f"V{8 * n_dims}").ravel(), return_inverse=True)[1]
        )
        <= k
    )
    row_ids = rows["vec_id"].to_numpy()[is_candidate]
    row_matrix = row_matrix[is_candidate]

    batches = []
    batch_size = max(1, _SCORES_PER_BATCH // len(row_ids))
    for start in range(0, len(query_ids), batch_size):
        batch_slice = slice(start, start + batch_size)
        matches = _top_k_matches(
            query_ids[batch_slice], query_matrix[batch_slice], row_ids, row_matrix, k
        )
        batches.append(
            pa.record_batch(
                [*matches, pa.repeat(rows["partition"][0], len(matches[0]))], schema
            )
        )
    return pa.Table.from_batches(batches)


def _top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist with matmul, then rescore by sequential sum, since matmul can round identical rows differently."""
    approx_scores = queries @ rows.T
    is_not_self = query_ids[:, None] != row_ids
    kth = min(k + 1, len(row_ids))
    error_bound = (
        4
        * rows.shape[1]
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(rows).max(axis=0))
    )
    threshold = np.partition(approx_scores, -kth, axis=1)[:, -kth] - error_bound
    query_idx, row_idx = np.nonzero(~(approx_scores < threshold[:, None]) & is_not_self)
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(queries.T.copy(), rows.T.copy()):
        scores += query_component.take(query_idx) * row_component.take(row_idx)
    order = np.lexsort((row_ids[row_idx], -scores))
    top_k = order[cumulative_count(query_idx[order]) < k]
    return query_ids[query_idx[top_k]], row_ids[row_idx[top_k]], scores[top_k]
