"""Global ordering operations that use range partitioning to avoid moving all rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lag,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from aforo.llm.frames import PassthroughColumns, materialize
from aforo.operators.partitions import task_count


def find_range_index(key: Column, upper_bounds: Sequence) -> Column:
    """Binary search the ascending ``upper_bounds`` for the index of the first bound that is at least ``key``."""
    if not upper_bounds:
        return lit(0)
    bounds = array(*map(lit, upper_bounds))
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(upper_bounds).bit_length())))
    )
    return aggregate(
        strides,
        lit(0),
        lambda low, stride: when(
            get(bounds, low + stride - 1) < key, low + stride
        ).otherwise(low),
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    partition_col: str,
    order: Column | str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` as ``output_col``, ordered by ``partition_col`` and then ``order``.

    ``partition_col`` must be non-null. Running sums are computed within each partition, and only the partition totals
    go through a global window. ``df`` is scanned twice and shuffled once.
    """
    totals = df.groupBy(partition_col).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        partition_col,
        (F.sum("_total").over(Window.orderBy(partition_col)) - col("_total")).alias(
            "_offset"
        ),
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_offset") + F.sum(value).over(running_window) - value
    return df.join(offsets.hint("merge"), partition_col).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_rank(df: DataFrame, output_col: str, order: Column) -> DataFrame:
    """Add the zero-based global row number, sorted by ``order``, as ``output_col``."""
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), order
    ).withColumn("_range", spark_partition_id())
    return with_prefix_sum(
        materialize(partitioned_df, "ranges"), output_col, lit(1), "_range", order
    ).drop("_range")


def with_cyclic_lag(
    df: DataFrame, output_col: str, value_col: str, order_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``, ordered by the integer ``order_col``.

    The first row wraps around to the last row's value. Null keys sort first, and ties are broken by value. Rows are
    shuffled once, with the last row of each range replicated to the next range.
    """
    passthrough = PassthroughColumns(df)
    keyed_df = passthrough.rows.withColumn(
        "place", coalesce(passthrough[order_col].cast("bigint"), lit(-(2**63)))
    )
    upper_bounds = _collect_range_upper_bounds(keyed_df)
    n_ranges = max(1, len(upper_bounds))

    range_index = find_range_index(col("place"), upper_bounds)
    primary = struct(range_index.alias("range_no"), lit(True).alias("is_home"))
    replica = struct(
        ((range_index + 1) % n_ranges).alias("range_no"), lit(False).alias("is_home")
    )
    targets = when(col("place").isin(upper_bounds), array(primary, replica)).otherwise(
        array(primary)
    )
    partitioned_df = keyed_df.select("*", inline(targets)).repartitionById(
        n_ranges, col("range_no")
    )

    previous = lag(passthrough[value_col]).over(
        Window.partitionBy("range_no").orderBy(
            "is_home", "place", passthrough[value_col]
        )
    )
    return passthrough.restore(
        partitioned_df.withColumn("previous", previous).filter("is_home"),
        **{output_col: col("previous")}
    )


def _collect_range_upper_bounds(keyed_df: DataFrame) -> list[int]:
    n_ranges = task_count(keyed_df.sparkSession)
    quantiles = [(i + 1) / n_ranges for i in range(n_ranges)]
    approx_bounds = (
        keyed_df.agg(percentile_approx("place", quantiles, 20 * n_ranges)).first()[0]
        or []
    )
    ranges = keyed_df.groupBy(
        find_range_index(col("place"), approx_bounds).alias("range_no")
    ).agg(F.max("place").alias("last"))
    return sorted(row["last"] for row in ranges.collect())
