"""Store downloads as files, with a manifest recording each file's URL, status, size and checksum.

Files are stored in a folder named after the URL's hash and prefixed with their ID, so paths never collide. The
manifest is append-only so it can be read as a stream. A row is appended only after its file is written and verified.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, when

from aforo.errors import DataValidationError
from aforo.functions.urls import local_name
from aforo.operators.expand import expand_rows
from aforo.operators.joins import lookup_join, semi_join_by_id
from aforo.portals.downloads import build_numbered_name, filter_successful
from aforo.sinks.typed_tables import write_file
from aforo.sources.content import (
    fingerprints,
    repartition_for_parsing,
    http_failed,
    inspect_content,
    open_content,
)
from aforo.sources.landing import MANIFEST_FOLDER, MANIFEST_SCHEMA
from aforo.storage import Location, materialize, materialize_and_count, scratch_scope


@scratch_scope()
def land_downloads(files: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write a table's payloads to a landing folder and return the folder's full manifest.

    A download's ``outcome`` is 'http_error' if the request failed, 'not_landed' if it has no payload, 'cached' if it
    reuses the file of an earlier download with the same URL and content, and 'downloaded' otherwise. Downloads already
    in the manifest keep their rows, and their files are rewritten only if ``overwrite`` is set.
    """
    spark = files.sparkSession
    root = Location(spark, folder)
    (root / MANIFEST_FOLDER).make_folder()
    manifest = _read_raw_manifest(spark, root)

    new_downloads = files.select("file_id", "url", "fetched_at", "http_status").join(
        manifest, "file_id", "left_anti"
    )
    checksums = fingerprints(
        filter_successful(semi_join_by_id(files, new_downloads, "file_id")), ["file_id"]
    )
    new_downloads, n_new = materialize_and_count(
        new_downloads.join(checksums.drop("n_bytes"), "file_id", "left"),
        "new-downloads",
    )
    stored_versions = manifest.filter(col("outcome") == "downloaded").select(
        "url", "sha256", "file_id"
    )
    content_groups = stored_versions.unionByName(
        new_downloads.select(stored_versions.columns).dropna()
    ).groupBy("url", "sha256")
    with_first_id = lookup_join(
        new_downloads,
        content_groups.agg(F.min("file_id").alias("first_id")),
        ["url", "sha256"],
    )

    pending_ids = with_first_id.filter(col("file_id") == col("first_id")).select(
        "file_id"
    )
    written = _write_downloads(
        semi_join_by_id(
            files,
            (
                pending_ids.union(stored_versions.select("file_id"))
                if overwrite
                else pending_ids
            ),
            "file_id",
        ),
        root,
    )
    stored_files = (
        manifest.select(written.columns)
        .union(written)
        .distinct()
        .withColumnRenamed("file_id", "first_id")
    )
    outcome = (
        when(http_failed(), "http_error")
        .when(col("first_id").isNull(), "not_landed")
        .when(col("first_id") < col("file_id"), "cached")
        .otherwise("downloaded")
    )
    if n_new:
        new_rows = lookup_join(
            with_first_id.drop("sha256"), stored_files, ["first_id"]
        ).withColumn("outcome", outcome)
        with_defaults = new_rows.fillna({"local_path": "", "bytes": 0, "sha256": ""})
        with_defaults.select(manifest.columns).write.parquet(
            str(root / MANIFEST_FOLDER), mode="append"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest with absolute paths. ``is_current`` flags each URL's latest download, even if it failed."""
    root = Location(spark, folder)
    manifest = _read_raw_manifest(spark, root)
    path = col("local_path")
    latest_ids = (
        manifest.groupBy("url").agg(F.max("file_id").alias("file_id")).drop("url")
    )
    flagged = manifest.join(
        latest_ids.withColumn("is_current", lit(True)), "file_id", "left"
    ).fillna(False)
    return flagged.withColumn(
        "local_path", when(path == "", "").otherwise(concat(lit(f"{root}/"), path))
    )


def _read_raw_manifest(spark: SparkSession, root: Location) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(str(root / MANIFEST_FOLDER))


def _write_downloads(downloads: DataFrame, root: Location) -> DataFrame:
    """Write each payload to a file, recording paths relative to ``root`` so that the folder can be moved."""
    url_hash = sha2("url", 256)
    file_name = build_numbered_name("file_id", local_name(col("url")), "")
    path = concat_ws(
        "/", lit("files"), url_hash.substr(1, 2), url_hash.substr(3, 14), file_name
    )
    with_paths = repartition_for_parsing(downloads, "file_id").withColumn(
        "local_path", path
    )
    write_fn = partial(_write_payload, str(root))
    schema = "bytes bigint, sha256 string"
    return materialize(
        expand_rows(
            with_paths,
            write_fn,
            ["local_path", "payload"],
            schema,
            ["file_id", "local_path"],
        ),
        "landed",
    )


def _write_payload(root: str, path: str, payload: bytes) -> Iterator[tuple]:
    write_file(f"{root}/{path}", lambda sink: sink.write(payload))
    with open_content(None, f"{root}/{path}") as stream:
        metadata = inspect_content(stream)
    if metadata.sha256 != hashlib.sha256(payload).hexdigest():
        raise DataValidationError(f"{root}/{path} does not hold what was written to it")
    yield metadata.n_bytes, metadata.sha256
