"""Top-N lists, row numbers and exact medians without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, row_number, signum

# Number of logarithmic value buckets per factor of e, used to locate medians.
_BANDS_PER_E = 512


def top_rows(df: DataFrame, limit: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``row_no``. Each task emits only its local top rows."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def top_rows_per_group(
    df: DataFrame, group_col: str, limit: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``limit`` rows of each group. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "row_no", row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    other_cols = [name for name in df.columns if name != group_col]
    return ranked.filter(col("row_no") <= limit).select(
        group_col, "row_no", *other_cols
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Column, bucket: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``, for groups of any size.

    ``bucket`` must be non-decreasing in ``order_by``. Rows are numbered within their bucket; only a group's
    bucket sizes are shuffled to a single task, to compute each bucket's offset. ``df`` is read twice.
    """
    bucketed = df.withColumn("_block", bucket)
    bucket_sizes = bucketed.groupBy(group_col, "_block").count()
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("_block")) - col(
        "count"
    )
    offsets = bucket_sizes.select(group_col, "_block", offset.alias("_offset"))
    local_row_number = row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(order_by)
    )
    with_offsets = _join_for_window(bucketed, offsets, [group_col, "_block"])
    return with_offsets.select(
        *df.columns, (col("_offset") + local_row_number).alias(output_col)
    )


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` and the count ``n_values`` per non-null key from a frequency table.

    Spark's ``median`` collects a group's distinct values in one buffer. This instead locates the middle
    ranks from the totals of narrow value buckets, then sorts only the one or two buckets that contain them.
    The histogram is read twice.
    """
    magnitude = floor(log1p(F.abs(value_col)) * _BANDS_PER_E)
    bucketed = histogram.filter(col(value_col).isNotNull()).withColumn(
        "_band", signum(value_col) * magnitude
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(weight_col).alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .withColumn("n_values", F.sum("_size").over(group_window))
        .filter(_contains_median(col("_before"), col("_size")))
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_for_window(bucketed, median_buckets, [*keys, "_band"])
        .withColumn(
            "_before",
            col("_before") + F.sum(weight_col).over(bucket_window) - col(weight_col),
        )
        .filter(_contains_median(col("_before"), col(weight_col)))
        .groupBy(*keys, "n_values")
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )


def _join_for_window(df: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Use a sort-merge join: the next window shuffles by the same keys, so a broadcast would save nothing."""
    return df.join(totals.hint("merge"), keys)


def _contains_median(n_preceding: Column, size: Column) -> Column:
    return (2 * n_preceding <= col("n_values")) & (
        2 * (n_preceding + size) >= col("n_values")
    )
