"""Bulk conversion of downloaded CSV and ZIP files to typed Parquet, with a ledger row for every URL.

Downloads are converted in batches. Each batch writes to its own directory and then commits its rows to the ledger,
which tracks each URL's current output path. A file is therefore marked as converted only once its output is
complete, and an interruption loses at most one batch.

Each download is hashed and split into blocks in a single read. The blocks are materialized, since type inference
depends on all of them, and then shuffled once to the tasks that write the part files.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from aforo.functions.text import null_to_empty
from aforo.functions.urls import url_format
from aforo.operators.columns import collect_sorted
from aforo.operators.joins import semi_join_by_id
from aforo.operators.latest import max_per_key
from aforo.operators.partitions import task_count
from aforo.portals.csv_contents import infer_column_kinds, read_table_blocks
from aforo.portals.downloads import (
    download_folder,
    get_latest_downloads,
    source_folder,
    filter_successful,
)
from aforo.portals.ledger import Ledger
from aforo.sinks.typed_tables import PART_BYTES, discard_parts, write_typed_tables
from aforo.sinks.versioned import VersionedTable
from aforo.sources.content import fingerprints, http_failed
from aforo.sources.csv_text import BLOCK_CHARACTERS, SplitOptions
from aforo.storage import OwnFolder, materialize, scratch_scope

# Ledger note for each conversion failure reason.
REASON_NOTES = {
    "not_landed": "no file was landed for this URL",
    "unsupported": "only CSV and ZIP files are converted",
    "empty_csv": "the CSV has no header",
    "bad_zip": "the ZIP cannot be read",
    "no_csv": "the ZIP holds no CSV",
    "write_failed": "the output did not match its source",
}

# Approximate per-task batch limits, in downloads and in bytes of landed files. The tighter limit applies.
_BATCH_FILES_PER_TASK = 1_000
_BATCH_BYTES_PER_TASK = 512 << 20

_COUNTS = ["n_tables", "n_failed", "n_rows", "n_rejected"]
_OUTCOME_COLUMNS = ["status", "reason", *_COUNTS, "note", "parquet_path"]


def dry_run_conversion(files: DataFrame) -> DataFrame:
    """Return the expected conversion outcome for each URL without writing anything."""
    blocks = read_table_blocks(
        get_latest_downloads(files), SplitOptions(with_digests=True)
    )
    return _build_outcomes(
        _with_null_digests(_get_download_metadata(files)), _aggregate_file_stats(blocks)
    )


def build_typed_parts(blocks: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Prepare materialized table blocks for :func:`write_typed_tables`, with one table per source.

    Each part gets a leading schema block containing only its table's column names and types. The shuffle that
    groups blocks by part then co-locates the schema with the rows, avoiding a join against the row data.
    """
    assigned_blocks = assign_parts(blocks, ".parquet", part_bytes)
    schemas = (
        infer_column_kinds(assigned_blocks, "owner", "table")
        .groupBy("owner", "table")
        .agg(
            collect_sorted("column_no", "column_name").alias("column_names"),
            collect_sorted("column_no", "data_type").alias("data_types"),
        )
    )
    schema_blocks = (
        assigned_blocks.select("table", "part_no")
        .distinct()
        .join(schemas, "table")
        .withColumn("block_no", lit(-1))
    )
    return schema_blocks.unionByName(
        assigned_blocks.select("owner", "table", "part_no", "block_no", "rows"),
        allowMissingColumns=True,
    )


def assign_parts(blocks: DataFrame, extension: str, part_bytes: int) -> DataFrame:
    """Add ``owner``, ``table`` and ``part_no`` to each block, dropping sources without a header."""
    part_no = floor(col("block_no") / max(1, part_bytes // BLOCK_CHARACTERS))
    part_columns = {
        "owner": col("file_id"),
        "table": source_folder(extension),
        "part_no": part_no,
    }
    return blocks.filter(col("delimiter").isNotNull()).withColumns(part_columns)


class Converter:
    """Converts downloads to tables and maintains their ledger in one output directory.

    Non-Unicode text is decoded as Latin-1, or with its most likely character set if ``detect_charset`` is set.

    A run never deletes the output of earlier runs, since it may still have readers. Outputs that the ledger
    no longer references are listed in ``retired`` for the operator to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        part_bytes: int = PART_BYTES,
        detect_charset: bool = False,
        wave_files: int | None = None,
    ):
        self.spark = spark
        self.tables_dir = f"{output_dir}/tables"
        self.ledger = Ledger(spark, output_dir)
        self.retired = VersionedTable(
            spark, f"{output_dir}/retired", "url string, parquet_path string"
        )
        self._part_bytes = part_bytes
        self._cutting = SplitOptions(
            detect_charset=detect_charset, with_digests=True, spread=False
        )
        self._wave_files = wave_files or _BATCH_FILES_PER_TASK * task_count(spark)

    def run(self, files: DataFrame, overwrite: bool = False) -> DataFrame:
        """Run :meth:`update`, then compact and return the full ledger."""
        self.update(files, overwrite)
        self.ledger.compact()
        return self.ledger.read()

    @scratch_scope()
    def update(self, files: DataFrame, overwrite: bool = False) -> None:
        """Convert each URL's latest download and record the outcomes in the ledger.

        ``action`` records how the URL was last processed: 'new', 'retried' after an error, 'changed',
        or 'skipped' if identical content was already converted. ``overwrite`` disables skipping.
        A download older than the one in the ledger is ignored.
        """
        observation = Observation()
        is_pending = col("action") != "skipped"
        totals = count_if(is_pending).alias("n_files"), F.sum(
            when(is_pending, col("length"))
        ).alias("n_bytes")
        plan = materialize(
            self._plan(files, overwrite).observe(observation, *totals),
            "conversion-plan",
        )
        batch_bytes = _BATCH_BYTES_PER_TASK * task_count(self.spark)
        batches_needed = max(
            (observation.get.get("n_files") or 0) / self._wave_files,
            (observation.get.get("n_bytes") or 0) / batch_bytes,
        )
        for batch_filter in _build_id_range_filters(
            plan.filter(is_pending), math.ceil(batches_needed)
        ):
            self._convert(files.filter(batch_filter), plan.filter(batch_filter))

    def _plan(self, files: DataFrame, overwrite: bool) -> DataFrame:
        """Choose each URL's action. Only skip candidates are hashed here; the rest are hashed during splitting."""
        metadata = _get_download_metadata(files)
        previous = col("before")
        ledger_entries = self.ledger.read(files.select("url").distinct()).select(
            "url", struct("*").alias("before")
        )
        current = metadata.join(ledger_entries, "url", "left").filter(
            previous.isNull() | (col("file_id") >= previous["file_id"])
        )
        was_converted = previous["status"] == "converted"
        if overwrite or not self.ledger.table.version:
            hashed = _with_null_digests(current)
        else:
            digests = fingerprints(
                filter_successful(
                    semi_join_by_id(files, current.filter(was_converted), "file_id")
                ),
                ["file_id"],
            )
            hashed = current.join(
                digests.withColumnRenamed("n_bytes", "bytes"), "file_id", "left"
            )
        action = (
            when(previous.isNull(), "new")
            .when(previous["status"] == "error", "retried")
            .when(was_converted & (previous["sha256"] == col("sha256")), "skipped")
            .otherwise("changed")
        )
        return hashed.withColumns(
            {"previous_status": previous["status"], "action": action}
        )

    @scratch_scope()
    def _convert(self, files: DataFrame, plan: DataFrame) -> None:
        action = col("action")
        write_failed = col("reason") == "write_failed"
        pending = plan.filter(action != "skipped")
        batch_dir = OwnFolder(self.spark, self.tables_dir, "run")
        blocks = materialize(
            read_table_blocks(
                semi_join_by_id(files, pending, "file_id"), self._cutting
            ),
            "csv-blocks",
        )
        try:
            write_results = materialize(
                write_typed_tables(
                    build_typed_parts(blocks, self._part_bytes), str(batch_dir)
                ),
                "receipts",
            )
        except Exception:
            batch_dir.remove()
            raise

        converted = _build_verified_outcomes(
            pending, _aggregate_file_stats(blocks), write_results, batch_dir
        ).select(self.ledger.columns)
        skipped = plan.filter(action == "skipped").withColumns(
            {c: col("before")[c] for c in _OUTCOME_COLUMNS}
        )
        observation = Observation()
        outcomes = converted.union(skipped.select(self.ledger.columns))
        counts = count_if(write_failed).alias("failed"), count_if(
            action == "changed"
        ).alias("changed")
        self.ledger.record(outcomes.observe(observation, *counts))

        if observation.get.get("failed"):
            failed = (
                self.ledger.read()
                .filter(write_failed)
                .select(col("file_id").alias("owner"))
            )
            discard_parts(write_results.join(failed, "owner", "left_semi"), batch_dir)
        if observation.get.get("changed"):
            self.retired.append(
                plan.filter(action == "changed").select("url", "before.parquet_path")
            )


def _build_id_range_filters(pending: DataFrame, n_ranges: int) -> list[Column]:
    """Build range filters that cover all IDs, split pending IDs evenly and allow payload row group pruning."""
    if n_ranges <= 1:
        return [lit(True)]
    file_id = col("file_id")
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(pending.agg(percentile_approx(file_id, quantiles)).first()[0])
    )
    inner_ranges = [
        (file_id > low) & (file_id <= high) for low, high in pairwise(boundaries)
    ]
    return [file_id <= boundaries[0], *inner_ranges, file_id > boundaries[-1]]


def _get_download_metadata(files: DataFrame) -> DataFrame:
    """Return metadata for each URL's latest download without opening it. Only landed files have a ``length``."""
    with_length = (
        files
        if "length" in files.columns
        else files.withColumn("length", lit(None).cast("bigint"))
    )
    latest = max_per_key(with_length, ["url"], ["file_id", "http_status", "length"])
    return latest.withColumn("format", url_format(col("url")))


def _with_null_digests(metadata: DataFrame) -> DataFrame:
    return metadata.withColumns(
        {"bytes": lit(None).cast("bigint"), "sha256": lit(None).cast("string")}
    )


def _aggregate_file_stats(blocks: DataFrame) -> DataFrame:
    is_first_block = col("entry_no").isNotNull() & (col("block_no") == 0)
    is_missing_header = is_first_block & col("delimiter").isNull()
    return blocks.groupBy("file_id").agg(
        F.min("problem").alias("problem"),
        F.min("damaged_entry").alias("damaged_entry"),
        F.min("sha256").alias("read_sha256"),
        F.min(when(col("sha256").isNotNull(), col("n_bytes"))).alias("read_bytes"),
        sort_array(collect_list(when(is_missing_header, col("entry_name")))).alias(
            "failed_entries"
        ),
        count_if(is_first_block & ~is_missing_header).cast("int").alias("n_tables"),
        count_if(is_missing_header).cast("int").alias("n_failed"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rejected").alias("n_rejected"),
    )


def _build_verified_outcomes(
    metadata: DataFrame,
    file_stats: DataFrame,
    write_results: DataFrame,
    batch_dir: OwnFolder,
) -> DataFrame:
    """Reconcile written and source row counts, then return the outcomes with ``parquet_path``."""
    write_totals = write_results.groupBy(col("owner").alias("file_id")).agg(
        F.sum(when(col("n_bytes") > 0, col("n_written"))).alias("n_written"),
        F.min("error").alias("error"),
    )
    has_count_mismatch = (col("n_tables") > 0) & ~col("n_written").eqNullSafe(
        col("n_rows")
    )
    verified = file_stats.join(write_totals, "file_id", "left").withColumn(
        "problem",
        when(col("error").isNotNull() | has_count_mismatch, "write_failed").otherwise(
            col("problem")
        ),
    )
    output_path = concat(lit(f"{batch_dir}/"), download_folder(".parquet"))
    return _build_outcomes(metadata, verified).withColumns(
        {
            "parquet_path": when(col("status") == "converted", output_path).otherwise(
                ""
            ),
            "note": coalesce("error", "note"),
        }
    )


def _build_outcomes(metadata: DataFrame, file_stats: DataFrame) -> DataFrame:
    digest_columns = {
        "bytes": coalesce("read_bytes", "bytes"),
        "sha256": null_to_empty(coalesce("read_sha256", "sha256")),
    }
    failure_reason = (
        when(http_failed(), "http_error")
        .when(col("bytes").isNull(), "not_landed")
        .when(col("format") == "UNKNOWN", "unsupported")
        .when((col("format") == "CSV") & (col("n_tables") == 0), "empty_csv")
        .otherwise(null_to_empty("problem"))
    )
    reason = col("reason")
    failed_entries_note = concat(
        lit("entries without a header: "), array_join("failed_entries", " | ")
    )
    note = coalesce(
        when(reason == "http_error", format_string("HTTP %d", "http_status")),
        concat(
            lit(f"{REASON_NOTES['bad_zip']}, as this entry is damaged: "),
            "damaged_entry",
        ),
        *(when(reason == name, text) for name, text in REASON_NOTES.items()),
        when(col("n_failed") > 0, failed_entries_note),
    )
    outcomes = (
        metadata.join(file_stats, "file_id", "left")
        .withColumns(digest_columns)
        .withColumn("reason", failure_reason)
    )
    return outcomes.fillna(0, ["bytes", *_COUNTS]).withColumns(
        {
            "status": when(reason == "", "converted").otherwise("error"),
            "note": null_to_empty(note),
        }
    )
