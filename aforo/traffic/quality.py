"""Data quality checks. Any number of checks is evaluated in a single pass over the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from aforo.errors import DataValidationError
from aforo.session import run_concurrently
from aforo.sinks.formats import PARQUET


@dataclass(frozen=True)
class RowCheck:
    """A named validation rule for one column; the ``rejects`` predicate is true for invalid values."""

    name: str
    column: str
    rejects: Callable[[Column], Column]

    def fails(self) -> Column:
        return coalesce(self.rejects(col(self.column)), lit(False))


def not_null(column: str) -> RowCheck:
    """Build a check that rejects null values."""
    return RowCheck(f"{column}_not_null", column, lambda value: value.isNull())


def in_range(column: str, low: float, high: float) -> RowCheck:
    """Build an inclusive range check. Null values pass."""
    return RowCheck(f"{column}_range", column, lambda value: ~value.between(low, high))


TIME_NOT_NULL = not_null("fecha_hora")
OCCUPANCY_RANGE = in_range("ocupacion", 0, 100)
LEVEL_RANGE = in_range("nivel_servicio", 0, 3)
READING_CHECKS = (TIME_NOT_NULL, OCCUPANCY_RANGE, LEVEL_RANGE)
# Minimum and maximum number of readings expected in a load.
ROW_COUNT_BOUNDS = (1, 50_000)


def count_check_failures(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    checks: Sequence[RowCheck] = READING_CHECKS,
) -> DataFrame:
    """Return ``n_rows`` and a failure count named after each check, per group. The counts are additive."""
    failure_counts = [count_if(check.fails()).alias(check.name) for check in checks]
    return df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"), *failure_counts)


def build_check_report(
    df: DataFrame,
    groups: DataFrame | None = None,
    checks: Sequence[RowCheck] = READING_CHECKS,
    row_count_bounds: tuple[int, int] = ROW_COUNT_BOUNDS,
) -> DataFrame:
    """Return one row per check, including 'row_count', for the whole table or for each row of ``groups``.

    ``groups`` lists the keys to report on, so that an empty group fails its row count check.
    """
    group_cols = [] if groups is None else groups.columns
    counts = count_check_failures(df, group_cols, checks)
    if groups is not None:
        counts = groups.join(counts, group_cols, "left").fillna(
            0, counts.columns[len(group_cols) :]
        )

    def build_result(name: str, column: str | None, n_failed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            lit(column).cast("string").alias("column_name"),
            "n_rows",
            n_failed.alias("n_failed"),
            (n_failed == 0).alias("passed"),
        )

    results = [
        build_result(check.name, check.column, col(check.name)) for check in checks
    ]
    results.append(
        build_result(
            "row_count",
            None,
            (~col("n_rows").between(*row_count_bounds)).cast("bigint"),
        )
    )
    return counts.select(*group_cols, inline(array(*results)))


def enforce_checks(report: DataFrame) -> None:
    """Raise :class:`DataValidationError` if any check in the report failed."""
    failed = (
        report.filter(~col("passed")).groupBy("check_name").sum("n_failed").collect()
    )
    if failed:
        raise DataValidationError(
            "failed checks: "
            + ", ".join(f"{name} ({count})" for name, count in sorted(failed))
        )


def quarantine(
    df: DataFrame, output_dir: str, checks: Sequence[RowCheck] = READING_CHECKS
) -> DataFrame:
    """Write valid rows to ``accepted`` and invalid rows to ``quarantine``; return the latter with ``failed_checks``."""
    fails_any = greatest(lit(False), *(check.fails() for check in checks))
    failed_checks = array_compact(
        array(*(when(check.fails(), check.name) for check in checks))
    )
    _, quarantined_df = run_concurrently(
        df.sparkSession,
        lambda: PARQUET.write(df.filter(~fails_any), output_dir, "accepted"),
        lambda: PARQUET.write(
            df.filter(fails_any).withColumn("failed_checks", failed_checks),
            output_dir,
            "quarantine",
        ),
    )
    return quarantined_df
