"""Read a portal's exported catalog as numbered lines of text."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.errors import MissingInputError
from aforo.operators.expand import expand_rows
from aforo.operators.partitions import spread
from aforo.sources.content import as_text, inspect_content, open_content
from aforo.storage import Location


def read_catalog_file(spark: SparkSession, path: str, portal_id: int) -> DataFrame:
    """Read a UTF-8, UTF-16 or Latin-1 catalog file into a DataFrame with the ``catalog_lines`` schema."""
    catalog = Location(spark, path)
    if not catalog.exists():
        raise MissingInputError(f"there is no catalog at {path}")
    portal_df = spark.range(1, numPartitions=1).select(
        lit(portal_id).cast("bigint").alias("portal_id")
    )
    lines = expand_rows(
        portal_df,
        _iter_lines,
        [lit(str(catalog))],
        "line_no bigint, line_text string",
        ["portal_id"],
    )
    return spread(lines, "line_no")


def _iter_lines(path: str) -> Iterator[tuple]:
    with open_content(None, path) as stream:
        metadata = inspect_content(stream)
    with as_text(open_content(None, path), metadata) as text:
        for line_no, line in enumerate(text, 1):
            yield line_no, line.rstrip("\r\n")
