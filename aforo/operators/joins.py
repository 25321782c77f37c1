"""Joins that neither broadcast blindly nor send a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aforo.operators.partitions import is_broadcastable, shuffle_partitions
from aforo.storage import materialize


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, in which any key may be hot, to a table with few rows per key.

    A lookup table within the session's broadcast threshold is broadcast. One that seems larger is stored
    first, since estimates of aggregates and joins run high. If it really is larger, the keys of ``facts`` are
    counted, and each hot one is spread by a hash of the ``salt_by`` columns, by default all, over as many tasks
    as its share of the rows calls for. The facts are never broadcast, however small their files are.

    ``how`` must be a join that emits no unmatched lookup rows: inner, left, left_semi or left_anti.
    """
    if not is_broadcastable(lookup):
        lookup = materialize(lookup, "lookup")
        if not is_broadcastable(lookup):
            return _salted_join(facts, lookup, keys, how, salt_by or facts.columns)
    return facts.join(broadcast(lookup), list(keys), how)


def semi_join_by_id(
    documents: DataFrame, wanted: DataFrame, id_column: str
) -> DataFrame:
    """The ``documents`` whose unique id occurs in ``wanted``, if possible without shuffling their payloads.

    A run usually wants either few of the documents or nearly all. So the ids to keep are broadcast if
    they are within the threshold, or else the ids to leave out. Only if both lists are too long are the
    documents shuffled, evenly, by their id.
    """
    kept = wanted.select(id_column)
    if not is_broadcastable(kept):
        kept = materialize(kept, "kept-ids")
    if is_broadcastable(kept):
        return documents.join(kept, id_column, "left_semi")
    left_out = materialize(
        documents.select(id_column).join(kept, id_column, "left_anti"), "left-out-ids"
    )
    return documents.join(left_out, id_column, "left_anti")


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    hot_keys = broadcast(_find_hot_keys(facts, keys))

    def with_salt_count(rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_key_hash", xxhash64(*keys))
        return hashed.join(hot_keys, "_key_hash", "left").fillna(1, ["_n_salts"])

    salt = pmod(xxhash64(*salt_by), col("_n_salts"))
    every_salt = explode(sequence(lit(0).cast("bigint"), col("_n_salts") - 1))
    salted = with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))
    copies = with_salt_count(lookup).select(*lookup.columns, every_salt.alias("_salt"))
    return salted.join(copies.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of the keys, null included, with over half of a task's fair share of rows: at most two per task."""
    n_shares = 2 * shuffle_partitions(facts.sparkSession)
    seen = Observation()
    counts = (
        facts.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .observe(seen, F.sum("count").alias("n_rows"))
    )
    heaviest = materialize(counts.orderBy(desc("count")).limit(n_shares), "hot-keys")
    rows_per_salt = max(1, (seen.get["n_rows"] or 0) / n_shares)
    return heaviest.select(
        "_key_hash", ceil(col("count") / rows_per_salt).alias("_n_salts")
    )
