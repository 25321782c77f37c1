"""Export readings to open file formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from aforo.functions.times import floor_time
from aforo.operators.partitions import ensure_parallelism
from aforo.session import run_concurrently
from aforo.sinks.formats import OPEN_FORMATS

_CODECS = {"csv": "gzip", "jsonl": "gzip", "parquet": "zstd"}
# Gzip files are not splittable, so each must be small enough for one task to read.
ROWS_PER_FILE = 1_000_000


def export_readings(
    readings: DataFrame, output_dir: str, plain_text: bool = False
) -> DataFrame:
    """Write the readings as CSV, JSON Lines and Parquet, then read each back and return its hourly control totals.

    Text files are gzipped unless ``plain_text`` is set, which makes them about 60 times the size of the stored readings.
    """
    export_df = ensure_parallelism(readings, "snapshot_id", "idelem")

    def export_format(format_name: str) -> DataFrame:
        sink = OPEN_FORMATS[format_name]
        if not plain_text:
            sink = sink.with_options(
                compression=_CODECS[format_name], maxRecordsPerFile=ROWS_PER_FILE
            )
        round_trip_df = sink.write(export_df, output_dir, f"readings.{format_name}")
        return compute_control_totals(round_trip_df).select(
            lit(format_name).alias("format"), "*"
        )

    control_totals = run_concurrently(
        readings.sparkSession,
        *(partial(export_format, format_name) for format_name in OPEN_FORMATS),
    )
    return reduce(DataFrame.unionByName, control_totals)


def compute_control_totals(readings: DataFrame) -> DataFrame:
    """Compute totals per fetch hour to detect missing rows, corrupted text or timestamps, and '' converted to null."""
    return readings.groupBy(floor_time("fetched_at", 60).alias("hora")).agg(
        count("*").alias("n_rows"),
        count_if(col("fecha_hora").isNull()).alias("n_no_time"),
        F.max("fecha_hora").alias("last_time"),
        F.max("fetched_at").alias("last_fetched_at"),
        count_if(col("subarea") == "").alias("n_empty_subarea"),
        F.sum(length("descripcion")).alias("n_text_chars"),
        F.sum("intensidad").alias("sum_intensidad"),
    )
