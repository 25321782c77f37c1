"""Deduplication by key. Both operators aggregate before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from aforo.operators.joins import semi_join_by_id


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row (nulls sort lowest), plus any ``extra_aggs``."""
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def get_latest_fetches(fetches: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the full row with the highest unique ``id_col`` per key. Payloads are excluded from the aggregation."""
    return semi_join_by_id(
        fetches, fetches.groupBy(key_col).agg(F.max(id_col).alias(id_col)), id_col
    )
