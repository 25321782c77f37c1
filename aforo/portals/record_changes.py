"""Detect records added or removed between consecutive downloads of a CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from aforo.functions.csv_fields import column_names, null_if_marker
from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.portals.csv_contents import pair_consecutive_versions
from aforo.portals.downloads import csv_blocks, filter_successful
from aforo.sources.csv_blocks import explode_records, is_overlong
from aforo.sources.csv_text import SplitOptions
from aforo.storage import materialize


def record_changes(files: DataFrame) -> DataFrame:
    """Return the distinct records whose count differs between consecutive successful downloads of a URL.

    Only shared columns are compared, matched by name and as exact strings, so row order, column order, encoding
    and delimiter do not affect the result. Identical records are pre-aggregated before the shuffle.
    """
    pairs = materialize(_find_comparable_pairs(files), "csv-pairs")
    sides = pairs.select(
        inline(
            array(
                _build_comparison_side("old", is_new=False),
                _build_comparison_side("new", is_new=True),
            )
        )
    )
    blocks = csv_blocks(
        semi_join_by_id(files, sides.select("file_id").distinct(), "file_id")
    )
    paired_blocks = lookup_join(
        materialize(blocks, "csv-blocks"),
        sides,
        ["file_id"],
        "inner",
        salt_by=["block_no"],
    )
    records = explode_records(paired_blocks, "pair_id", "is_new", "places").filter(
        ~is_overlong()
    )

    shared_fields = transform(
        "places", lambda index: null_if_marker(get("fields", index))
    )
    n_before = col("n_before")
    n_after = col("n_after")
    counts = (
        records.select("pair_id", "is_new", shared_fields.alias("fields"))
        .groupBy("pair_id", "fields")
        .agg(
            count_if(~col("is_new")).alias("n_before"),
            count_if("is_new").alias("n_after"),
        )
    )
    pair_metadata = pairs.select(
        col("new.file_id").alias("pair_id"), "url", "old.file_id", "column_names"
    )
    changes = materialize(counts.filter(n_before != n_after), "record-changes")
    return lookup_join(changes, pair_metadata, ["pair_id"], "inner").select(
        col("pair_id").alias("file_id"),
        "url",
        col("file_id").alias("previous_file_id"),
        "column_names",
        "fields",
        when(n_after > n_before, "added").otherwise("removed").alias("change"),
        n_before,
        n_after,
    )


def _find_comparable_pairs(files: DataFrame) -> DataFrame:
    """Pair consecutive CSV versions that share columns. URLs downloaded only once are skipped without being read."""
    repeated_urls = files.groupBy("url").count().filter(col("count") > 1).select("url")
    candidate_ids = lookup_join(
        files.select("file_id", "url"), repeated_urls, ["url"], "left_semi"
    )
    candidates = filter_successful(
        semi_join_by_id(files, candidate_ids, "file_id"), "CSV"
    )
    headers = csv_blocks(candidates, SplitOptions(headers_only=True)).filter(
        col("delimiter").isNotNull()
    )
    versions = materialize(
        headers.select("url", "file_id", column_names(col("header")).alias("columns")),
        "headers",
    )
    shared_columns = array_intersect("new.columns", "old.columns")
    return (
        pair_consecutive_versions(versions)
        .withColumn("column_names", shared_columns)
        .filter(size("column_names") > 0)
    )


def _build_comparison_side(side: str, is_new: bool) -> Column:
    """Build the struct for one side of a comparison, with the indices of the shared columns in its header."""
    indices = transform(
        "column_names",
        lambda name: array_position(f"{side}.columns", name).cast("int") - 1,
    )
    return struct(
        col(f"{side}.file_id").alias("file_id"),
        col("new.file_id").alias("pair_id"),
        lit(is_new).alias("is_new"),
        indices.alias("places"),
    )
