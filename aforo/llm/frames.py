"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from aforo.errors import MissingInputError
from aforo.session import temporary_settings
from aforo.storage import temporary_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage, so they are computed once and survive executor loss."""
    return materialize_to(rows, str(temporary_folder(rows.sparkSession, label)))


def materialize_to(rows: DataFrame, empty_dir: str) -> DataFrame:
    """Write ``rows`` as Parquet, clean up the upstream shuffle files, and return the stored copy."""
    spark = rows.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(empty_dir, mode="append")
    return spark.read.schema(rows.schema).parquet(empty_dir)


def file_order_columns(rows: DataFrame) -> list[Column]:
    """Return sort columns for Parquet file order, which scans do not preserve. Empty if ``rows`` is not file-backed."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return []
    return [metadata["file_path"], metadata["row_index"]]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


class PassthroughColumns:
    """Gives a table's columns temporary aliases so they pass through an operator without name collisions.

    They remain separate columns, so unused ones are pruned and never read or shuffled.
    """

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self.rows = table.toDF(*(f"carried_{i}" for i in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise MissingInputError(f"the table lacks the column {name}")
        return col(self.rows.columns[self._names.index(name)])

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Select the passthrough columns under their original names. ``results`` replace or are appended to them."""
        restored = [
            results.get(name, col(alias)).alias(name)
            for name, alias in zip(self._names, self.rows.columns)
        ]
        added = {
            name.lower(): column.alias(name)
            for name, column in results.items()
            if name not in self._names
        }
        # Spark column names are case-insensitive.
        retained = [
            column
            for name, column in zip(self._names, restored)
            if name.lower() not in added
        ]
        return rows.select(*retained, *added.values())


def get_struct_fields(rows: DataFrame, struct_col: str) -> dict[str, Column]:
    """Return the fields of a struct column, keyed by name."""
    return {
        name: col(struct_col)[name] for name in rows.schema[struct_col].dataType.names
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at every use inside a lambda."""
    return transform(array(value), body)[0]


def bind_once(rows: DataFrame, limit: int, keys: Sequence[str]) -> DataFrame:
    """Sample up to ``limit`` distinct ``keys`` with the smallest hashes, in hash order, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so only a few times ``limit`` keys reach the shuffle.
    """
    n_keys = rows.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
    candidates = rows.select(*keys).filter(
        hash_fraction <= (2 * limit + 100) / max(n_keys, 1)
    )
    return candidates.distinct().orderBy(hash_fraction, *keys).limit(limit)
