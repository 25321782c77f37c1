"""Write point layers as self-contained GeoJSON and GeoParquet part files."""

import json
import math
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)

from aforo.errors import DataValidationError
from aforo.sinks.typed_tables import write_file
from aforo.storage import Location, materialize, unique_name

POINTS_PER_PART = 100_000

_GEOJSON_PART = "/geojson/part-%05d.geojson"
_GEOPARQUET_PART = "/geoparquet/part-%05d.parquet"
# Well-known binary (WKB) layout of a point: little-endian flag, geometry type 1, x, y.
_WKB_POINT = "<BIdd"


def write_point_layers(
    points: DataFrame,
    key: str,
    x: Column,
    y: Column,
    output_dir: str,
    name: str,
    is_lon_lat: bool,
) -> DataFrame:
    """Write the points, which must be unique by ``key``, in both formats to a new folder inside ``output_dir``.

    Returns the rows read back from GeoParquet, each with its WKB ``geometry`` and the paths of the two files
    that contain it. A point without coordinates gets a null geometry.
    """
    geometry = when(
        x.isNotNull(),
        F.struct(lit("Point").alias("type"), array(x, y).alias("coordinates")),
    )
    feature = F.struct(
        lit("Feature").alias("type"),
        col(key).alias("id"),
        geometry.alias("geometry"),
        F.struct(*points.columns).alias("properties"),
    )
    encoded = points.withColumns(
        {"_x": x, "_y": y, "_feature": to_json(feature, {"ignoreNullFields": "false"})}
    )
    encoded = materialize(encoded, "features")
    n_points = encoded.count()
    part_no = pmod(xxhash64(key), lit(max(1, math.ceil(n_points / POINTS_PER_PART))))

    spark = points.sparkSession
    export_folder = Location(spark, output_dir) / f"{name}-{unique_name()}"
    (export_folder / "geoparquet").make_folder()
    export_path = str(export_folder)
    parts = encoded.withColumn("_part", part_no).groupBy("_part")
    write_results = parts.applyInArrow(
        lambda rows: _write_part(export_path, is_lon_lat, rows), "n bigint"
    )
    if (write_results.agg(F.sum("n")).first()[0] or 0) != n_points:
        raise DataValidationError(f"not all points reached {export_folder}")

    schema = points.withColumn("geometry", lit(None).cast("binary")).schema
    return (
        spark.read.schema(schema)
        .parquet(f"{export_folder}/geoparquet")
        .withColumns(
            {
                "geojson_path": concat(
                    lit(export_path), format_string(_GEOJSON_PART, part_no)
                ),
                "geoparquet_path": concat(
                    lit(export_path), format_string(_GEOPARQUET_PART, part_no)
                ),
            }
        )
    )


def _write_part(export_path: str, is_lon_lat: bool, rows: pa.Table) -> pa.Table:
    part_no = rows["_part"][0].as_py()
    # Both formats assume longitude and latitude unless the CRS is explicitly null.
    crs_metadata = {} if is_lon_lat else {"crs": None}

    json_prefix = json.dumps(
        {"type": "FeatureCollection", **crs_metadata, "features": []}
    ).removesuffix("]}")
    collection = json_prefix + ",\n".join(rows["_feature"].to_pylist()) + "]}\n"
    write_file(
        export_path + _GEOJSON_PART % part_no,
        lambda sink: sink.write(collection.encode()),
    )

    coordinates = zip(rows["_x"].to_pylist(), rows["_y"].to_pylist())
    geometry = [
        None if x is None else struct.pack(_WKB_POINT, 1, 1, x, y)
        for x, y in coordinates
    ]
    column_metadata = {"encoding": "WKB", "geometry_types": ["Point"], **crs_metadata}
    geo_metadata = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    table = (
        rows.drop_columns(["_x", "_y", "_feature", "_part"])
        .append_column("geometry", pa.array(geometry, pa.binary()))
        .replace_schema_metadata({"geo": json.dumps(geo_metadata)})
    )
    write_file(
        export_path + _GEOPARQUET_PART % part_no,
        lambda sink: pq.write_table(table, sink),
    )
    return pa.table({"n": [rows.num_rows]})
