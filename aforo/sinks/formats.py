"""Export formats that round-trip losslessly: UTF-8, ISO 8601 timestamps in UTC, and '' distinct from null."""

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options it needs for a lossless round trip."""

    source: str
    options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def write(self, df: DataFrame, output_dir: str, name: str) -> DataFrame:
        """Create or overwrite the dataset ``name`` inside ``output_dir``, then read it back and return it.

        Jobs always write to a subfolder of the location they were given, so a wrong argument can only
        overwrite a previous output of the same job.
        """
        path = f"{output_dir}/{name}"
        df.write.save(path, self.source, mode="overwrite", **self.options)
        return self.read(df.sparkSession, path, df.schema)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.load(
            path, self.source, schema, **self.options, **self.read_options
        )

    def with_options(self, **options) -> "FileFormat":
        return replace(self, options=self.options | options)


def format_partition_value(value: date | int | str | None) -> str:
    """Format a value as it appears after the '=' in a Spark partition folder name."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


_TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

PARQUET = FileFormat("parquet", {"compression": "snappy"})
JSON_LINES = FileFormat("json", {**_TEXT_OPTIONS, "ignoreNullFields": False})
CSV = FileFormat(
    "csv",
    {
        **_TEXT_OPTIONS,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Null is written as an empty field and '' as "". The reader only distinguishes them if nullValue
    # is non-empty, so use a pair of Unicode noncharacters as a sentinel.
    {"multiLine": True, "nullValue": chr(0xFDD0) + chr(0xFDEF)},
)
OPEN_FORMATS = {"csv": CSV, "jsonl": JSON_LINES, "parquet": PARQUET}
