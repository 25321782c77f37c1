"""Schemas and readers for the jobs' Parquet input tables."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aforo.errors import MissingInputError
from aforo.operators.columns import require_columns


@dataclass(frozen=True)
class InputTable:
    """A table's name and schema."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``, raising a descriptive error if it or a required column is missing."""
        df = read_parquet(spark, path)
        require_columns(df, self.columns, f"the table {self.name} at {path}")
        return df

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, self.path_in(data_dir))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising :class:`MissingInputError` if there is none at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"there is no Parquet table at {path}") from error
        raise


READINGS = InputTable(
    "traffic_readings",
    "fecha_hora timestamp_ntz, idelem bigint, descripcion string, acceso_asociado string, "
    "intensidad double, ocupacion double, carga double, nivel_servicio double, intensidad_sat double, "
    "velocidad double, error string, subarea string, st_x double, st_y double, snapshot_id bigint, "
    "fetched_at timestamp_ntz",
)
POINTS = InputTable(
    "measure_points",
    "id bigint, descripcion string, cod_cent string, distrito string, barrio string",
)
HISTORY = InputTable(
    "traffic_history",
    "id bigint, fecha string, tipo_elem string, intensidad double, ocupacion double, carga double, "
    "vmed double, error string, periodo_integracion int",
)
SNAPSHOTS = InputTable(
    "feed_snapshots",
    "snapshot_id bigint, zone_id bigint, fetched_at timestamp_ntz, http_status int, payload string",
)
POINT_FILES = InputTable(
    "point_files",
    "list_id bigint, zone_id bigint, file_name string, fetched_at timestamp_ntz, payload string",
)
ARCHIVES = InputTable(
    "history_archives",
    "archive_id bigint, zone_id bigint, file_name string, fetched_at timestamp_ntz, payload binary",
)
PORTALS = InputTable(
    "portals", "portal_id bigint, start_url string, allowed_hosts array<string>"
)
CATALOG_LINES = InputTable(
    "catalog_lines", "portal_id bigint, line_no bigint, line_text string"
)
PAGES = InputTable(
    "portal_pages",
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, content_type string, html string",
)
DOWNLOADS = InputTable(
    "portal_files",
    "file_id bigint, url string, fetched_at timestamp_ntz, http_status int, payload binary",
)
