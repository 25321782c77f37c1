"""Multi-index search in Hamming space (Norouzi, Punjani and Fleet, 2012) as a Spark self-join."""

import math
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, xxhash64

from aforo.llm.frames import materialize
from aforo.operators.partitions import spread

# Ratio of the maximum distance an index tolerates to its target distance.
_HEADROOM = 1.6
_MAX_CHUNK_SYMBOLS = 8


@dataclass(frozen=True)
class MultiIndex:
    """Splits signatures into chunks and indexes each under every combination of ``chunk_errors`` masked symbols.

    By the pigeonhole principle, signatures that differ in at most ``max_distance`` symbols have a chunk in which they
    differ in at most ``chunk_errors``. With those symbols masked they share a key, so no such pair is missed.
    """

    n_chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def for_mismatch_rate(
        cls, rate: float, max_false_negative_rate: float
    ) -> "MultiIndex":
        """Return the smallest index that meets ``max_false_negative_rate`` at a per-symbol mismatch ``rate``."""
        chunk_symbols = max(
            2, math.floor(2 / max(_HEADROOM * rate, 2 / _MAX_CHUNK_SYMBOLS))
        )
        indexes = (cls(n_chunks, chunk_symbols) for n_chunks in count(1))
        return next(
            index
            for index in indexes
            if index.miss_chance(rate) <= max_false_negative_rate
        )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, rate: float) -> float:
        """Return the probability of exceeding ``max_distance`` if symbols mismatch independently at ``rate``."""
        n = self.n_symbols
        return sum(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )


def explode_index_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Explode each ``signature`` array into one (``doc_id``, ``key``) row per index key."""
    chunk_numbers = sequence(lit(0), lit(index.n_chunks - 1))
    chunks = signatures.select(
        "doc_id", "signature", explode(chunk_numbers).alias("chunk_no")
    )
    symbols = [
        col("signature")[col("chunk_no") * index.chunk_symbols + i]
        for i in range(index.chunk_symbols)
    ]
    unmasked_subsets = combinations(symbols, index.chunk_symbols - index.chunk_errors)
    keys = [
        xxhash64("chunk_no", lit(mask_index), *subset)
        for mask_index, subset in enumerate(unmasked_subsets)
    ]
    return chunks.select("doc_id", explode(array(*keys)).alias("key"))


def meeting_groups(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return overlapping candidate groups (``group``, ``doc_id``, ``n_keys``) such that every close pair shares one.

    Pairs are never enumerated, so there is at most one row per exploded key, however similar the documents are.
    A group's id is the minimum ``doc_id`` for a key. Keys with the same minimum are mostly redundant and are merged.
    One side of the join has a single row per key, so adaptive query execution can split skewed keys on the other.
    """
    keys = explode_index_keys(
        spread(signatures.select("doc_id", "signature"), "doc_id"), index
    )
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("group"), F.count("*").alias("n_holders")
    )
    shared_keys = materialize(
        key_stats.filter(col("n_holders") > 1).drop("n_holders"), "shared-keys"
    )
    members = (
        keys.join(shared_keys, "key")
        .groupBy("group", "doc_id")
        .agg(F.count("*").alias("n_keys"))
    )
    return materialize(members, "meeting-groups")
