"""Schema inspection and small projection helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from aforo.errors import MissingInputError


def require_columns(df: DataFrame, columns: Sequence[str], input_name: str) -> None:
    """Raise :class:`MissingInputError` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"{input_name} lacks the column(s) {', '.join(missing)}"
        )


def first_existing_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first name in ``candidates`` that is a column of ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingInputError(
        f"none of the columns {', '.join(candidates)} is among {', '.join(df.columns)}"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter on its result."""
    return explode(array(expression))


def collect_sorted(order_by: str, value: Column | str) -> Column:
    """Aggregate a group of bounded size into an array of ``value``, sorted by ``order_by``."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]
