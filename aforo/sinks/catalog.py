"""Register tables and views in the Spark catalog for SQL users.

All tables are external, so dropping one only removes its catalog entry and never deletes data files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aforo.errors import JobError, MissingInputError
from aforo.storage import Location, unique_name


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def publish_permanent_view(
    spark: SparkSession, name: str, statement: str, tables: dict[str, str]
) -> None:
    """Create or replace a permanent view. ``tables`` maps the statement's ``{placeholders}`` to table names."""
    query = statement.format(
        **{
            placeholder: _quote_identifier(table)
            for placeholder, table in tables.items()
        }
    )
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")
    # A temporary view with the same name would shadow the permanent one.
    spark.catalog.dropTempView(name)


@contextmanager
def temporary_views(views: dict[str, DataFrame]) -> Iterator[None]:
    """Register views for the duration of a ``with`` block. DataFrames built on them stay usable afterwards."""
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name, df in views.items():
            df.sparkSession.catalog.dropTempView(name)


def create_unique_database(spark: SparkSession, location: str) -> str:
    """Create a database with a name that is unique across runs, and return the name."""
    database = f"aforo_{unique_name()}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :path",
        {"name": database, "path": location},
    )
    return database


def qualify_name(database: str | None, name: str) -> str:
    """Qualify a table or view name with ``database``. Without one, the name resolves in the current database."""
    return f"{database}.{name}" if database else name


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> DataFrame:
    """Create or replace the external table ``name`` over fully written Parquet data.

    The new table is created under a staging name before the old one is renamed to a backup. If the swap is
    interrupted, :func:`open_table` restores the backup.
    """
    _restore_from_backup(spark, name)
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, path, schema, partition_by)
        return spark.table(name)

    staging_table = f"{name}__incoming"
    backup_table = _backup_table_name(name)
    for table in filter(spark.catalog.tableExists, (name, staging_table, backup_table)):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise JobError(
                f"{table} is not an external table, so it will not be replaced"
            )
        if table != name:
            _drop_table(spark, table)
    _create_table(spark, staging_table, path, schema, partition_by)
    _rename(spark, name, backup_table)
    _rename(spark, staging_table, name)
    _drop_table(spark, backup_table)
    return spark.table(name)


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a table or view as a DataFrame. Raises :class:`MissingInputError` if it does not exist."""
    return open_first_existing_table(spark, [name])[1]


def open_first_existing_table(
    spark: SparkSession, names: Sequence[str]
) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the first table or view in ``names`` that exists."""
    for name in names:
        _restore_from_backup(spark, name)
        if spark.catalog.tableExists(name):
            return name, spark.table(name)
    raise MissingInputError(f"there is no table or view named {' or '.join(names)}")


def _create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None,
) -> None:
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION :path",
        {"name": name, "path": str(Location(spark, path))},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _backup_table_name(name: str) -> str:
    return f"{name}__outgoing"


def _restore_from_backup(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(
        _backup_table_name(name)
    ):
        _rename(spark, _backup_table_name(name), name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": old, "new": new},
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
