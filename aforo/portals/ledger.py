"""Persistent record of the conversion outcome for each URL's latest download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.operators.latest import max_per_key
from aforo.sinks.versioned import VersionedTable

LEDGER_FOLDER = "ledger"

_SCHEMA = (
    "url string, file_id bigint, format string, http_status int, bytes bigint, sha256 string, status string, "
    "reason string, n_tables int, n_failed int, n_rows bigint, n_rejected bigint, note string, "
    "parquet_path string, previous_status string, action string"
)


class Ledger:
    """A merge-on-read table keyed by URL. Updates append only their own rows; reads return the latest row per URL."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = VersionedTable(
            spark, f"{output_dir}/{LEDGER_FOLDER}", f"{_SCHEMA}, entered_in bigint"
        )
        self.columns = self.table.schema.names[:-1]

    def read(self, urls: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each URL, optionally restricted to ``urls``."""
        df = (
            self.table.read()
            if urls is None
            else self.table.read().join(urls, "url", "left_semi")
        )
        return (df if self.table.is_compact() else self._latest(df)).select(
            self.columns
        )

    def record(self, outcomes: DataFrame) -> None:
        """Upsert ``outcomes`` by URL."""
        self.table.append(
            outcomes.withColumn("entered_in", lit(self.table.version + 1)),
            fold=self._latest,
        )

    def compact(self) -> None:
        """Rewrite the ledger without superseded rows."""
        if not self.table.is_compact():
            self.table.replace(self._latest(self.table.read()))

    def _latest(self, df: DataFrame) -> DataFrame:
        return max_per_key(df, ["url"], ["entered_in", *self.columns[1:]])
