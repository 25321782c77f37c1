"""Union CSV sources that share a header into one Parquet data set per header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    concat,
    count,
    format_string,
    lit,
    pmod,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    xxhash64,
)

from aforo.errors import DataValidationError
from aforo.functions.csv_fields import type_from_mask
from aforo.operators.columns import collect_sorted
from aforo.operators.joins import lookup_join
from aforo.portals.csv_contents import SOURCE_KEY, infer_column_kinds, read_table_blocks
from aforo.portals.downloads import get_latest_downloads
from aforo.sinks.formats import PARQUET
from aforo.sinks.typed_tables import PART_BYTES, write_typed_tables
from aforo.sources.csv_text import SplitOptions
from aforo.storage import OwnFolder, materialize, materialize_and_count, scratch_scope

# Appended to every data set to identify the source of each row.
PROVENANCE_COLUMNS = ["source_file_id", "source_entry_no"]


@scratch_scope()
def union_by_header(
    files: DataFrame, output_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write one data set per distinct header, regardless of encoding or delimiter, and return their index.

    The index is also saved as ``data_set_index``. Its ``path`` column holds each data set's location, and
    ``n_rows`` is read back from the written files.
    """
    header_hash = sha2(to_json("column_names"), 256)
    unshuffled_blocks = read_table_blocks(
        get_latest_downloads(files), SplitOptions(spread=False)
    )
    blocks = materialize(
        unshuffled_blocks.withColumn("data_set", header_hash), "csv-blocks"
    )
    data_sets = materialize(_build_data_set_metadata(blocks, part_bytes), "data-sets")

    # Hash-partition blocks across part files so that large data sets are written in parallel.
    block_key = [*SOURCE_KEY, "block_no"]
    provenance = array(*(col(name).cast("string") for name in SOURCE_KEY))
    typed_blocks = lookup_join(
        blocks.drop("column_names"), data_sets, ["data_set"], "inner", salt_by=block_key
    ).select(
        col("first_file_id").alias("owner"),
        "table",
        pmod(xxhash64(*block_key), col("n_parts")).alias("part_no"),
        "block_no",
        concat("column_names", lit(PROVENANCE_COLUMNS)).alias("column_names"),
        concat("data_types", lit(["bigint"] * len(PROVENANCE_COLUMNS))).alias(
            "data_types"
        ),
        transform("rows", lambda row: concat(row, provenance)).alias("rows"),
    )
    run_folder = OwnFolder(files.sparkSession, f"{output_dir}/data_sets", "run")
    has_error = col("error").isNotNull()
    write_results, n_failed = materialize_and_count(
        write_typed_tables(typed_blocks, str(run_folder)), "receipts", only=has_error
    )
    if n_failed:
        failure = write_results.filter(has_error).first()
        run_folder.remove()
        raise DataValidationError(
            f"{failure.path} could not be written: {failure.error}"
        )

    table = substring_index("path", "/", 1).alias("table")
    row_counts = write_results.groupBy(table).agg(F.sum("n_written").alias("n_rows"))
    index = data_sets.join(row_counts, "table").withColumn(
        "path", concat(lit(f"{run_folder}/"), "table")
    )
    return PARQUET.write(
        index.drop("table", "data_set", "n_parts"), output_dir, "data_set_index"
    )


def _build_data_set_metadata(blocks: DataFrame, part_bytes: int) -> DataFrame:
    columns = (
        infer_column_kinds(blocks, "data_set", "n_bytes")
        .groupBy("data_set", "column_no", "column_name")
        .agg(
            type_from_mask(bit_or("kinds")).alias("data_type"),
            F.min(struct(*SOURCE_KEY)).alias("first"),
            count("*").alias("n_sources"),
            ceil(F.sum("n_bytes") / part_bytes).alias("n_parts"),
        )
    )
    data_sets = columns.groupBy("data_set", "first", "n_sources", "n_parts").agg(
        collect_sorted("column_no", "column_name").alias("column_names"),
        collect_sorted("column_no", "data_type").alias("data_types"),
    )
    return data_sets.select(
        *(col("first")[name].alias(f"first_{name}") for name in SOURCE_KEY),
        "column_names",
        "data_types",
        "n_sources",
        "data_set",
        "n_parts",
        format_string("%d-%d.parquet", "first.file_id", "first.entry_no").alias(
            "table"
        ),
    )
