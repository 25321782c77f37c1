"""Read landing folders as DataFrames with the columns of the matching raw table.

The downloader can encode metadata in the path as ``key=value`` folders, for example
``zone_id=3/snapshot_id=17/http_status=200/fetched_at=20250708T090000/feed.xml``. By default the zone is 0,
the status is 200, the fetch time is the file's modification time, and the id increases with that time.

A path cannot hold a full URL, so a downloads folder may have a manifest instead: Parquet files in ``manifest``
with one row per download. Without a manifest, a download's URL is its path with the ``key=value`` folders removed.
"""

from collections.abc import Iterator
from functools import reduce

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftleft,
    substring_index,
    timestamp_micros,
    unix_seconds,
    when,
    xxhash64,
)

from aforo.errors import JobError, MissingInputError
from aforo.functions.times import to_utc_ntz
from aforo.operators.expand import expand_rows
from aforo.operators.partitions import spread
from aforo.sources.tables import ARCHIVES, DOWNLOADS, POINT_FILES, SNAPSHOTS, InputTable
from aforo.storage import (
    Location,
    materialize,
    materialize_and_count,
    scratch_scope,
    resolve_task_file_system,
)

MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = (
    "file_id bigint, url string, fetched_at timestamp_ntz, http_status int, outcome string, local_path string, "
    "bytes bigint, sha256 string"
)

# The file extension to match in each type of landing folder; downloads may have any extension.
_EXTENSIONS = {SNAPSHOTS: ".xml", POINT_FILES: ".csv", ARCHIVES: ".zip", DOWNLOADS: ""}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "path string, is_folder boolean, length bigint, modified_micros bigint"
)
_DOWNLOAD_SCHEMA = "file_id bigint, url string, fetched_at timestamp_ntz, http_status int, path string, length bigint"
_DEFAULT_STATUS = 200
_PATH_HASH_BITS = 31
_METADATA_FOLDER_PATTERN = "(?<=/)(?:file_id|zone_id|http_status|fetched_at)=[^/]+/"


def read_raw(spark: SparkSession, table: InputTable, location: str) -> DataFrame:
    """Read raw files from a Parquet table if ``location`` ends in '.parquet', otherwise from a landing folder."""
    return (
        table.read(spark, location)
        if is_table(location)
        else read_landed(spark, table, location)
    )


def is_table(location: str) -> bool:
    """Return whether a raw input location is a Parquet table of payloads rather than a landing folder."""
    return location.rstrip("/").endswith(".parquet")


def read_landed(spark: SparkSession, table: InputTable, location: str) -> DataFrame:
    """Return one row per landed file, with its ``path`` and ``length`` instead of the payload.

    Spark's ``binaryFile`` source is not used because it skips empty files, which must be reported.
    """
    root = Location(spark, location)
    if not root.exists():
        raise MissingInputError(f"there is no landed file or folder at {location}")
    if table is DOWNLOADS and has_manifest(spark, location):
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
            str(root / MANIFEST_FOLDER)
        )
        return materialize(_as_downloads(manifest, root), "landed")
    files = _extract_file_metadata(_list_files(spark, root), table)
    _require_unique(files, table.columns[0])
    return spread(files, "path")


def has_manifest(spark: SparkSession, location: str) -> bool:
    """Return whether a downloads folder has a manifest recording each file's URL."""
    return (Location(spark, location) / MANIFEST_FOLDER).exists()


class StreamSource:
    """Exposes a ``stream`` of rows appended to a Parquet table or, for raw input, of new files in a landing folder.

    Spark's file streams skip empty files. This is harmless for a feed, but every download needs a ledger row.
    Downloads are therefore streamed from their manifest or, if there is none, from a file listing in ``state_dir``.
    :meth:`look` appends the files that have landed since its last call to that listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: InputTable,
        location: str,
        state_dir: str,
        files_per_batch: int,
    ):
        self._root = Location(spark, location)
        self._listing = None
        if not self._root.exists():
            raise MissingInputError(f"there is no folder to watch at {location}")
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if is_table(location) or table not in _EXTENSIONS:
            self.stream = reader.schema(table.schema).parquet(location)
        elif table is not DOWNLOADS:
            files = reader.load(
                location, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
            )
            self.stream = _extract_file_metadata(files, table)
        elif has_manifest(spark, location):
            manifest = reader.schema(MANIFEST_SCHEMA).parquet(
                str(self._root / MANIFEST_FOLDER)
            )
            self.stream = _as_downloads(manifest, self._root)
        else:
            self._listing = Location(spark, state_dir) / "listing"
            self._listing.make_folder()
            self.stream = reader.schema(_DOWNLOAD_SCHEMA).parquet(str(self._listing))
            self.look()

    @scratch_scope()
    def look(self) -> None:
        """Append newly landed files to the listing. This is a no-op when Spark discovers new files itself."""
        if self._listing is None:
            return
        spark = self._root.spark
        known_files = spark.read.schema(_DOWNLOAD_SCHEMA).parquet(str(self._listing))
        new_files = read_landed(spark, DOWNLOADS, str(self._root)).join(
            known_files, "file_id", "left_anti"
        )
        if not new_files.isEmpty():
            new_files.write.parquet(str(self._listing), mode="append")


def _as_downloads(manifest: DataFrame, root: Location) -> DataFrame:
    """Convert manifest rows to download rows, resolving a relative ``local_path`` against ``root``.

    ``path`` and ``length`` are null if ``local_path`` is empty or the file no longer exists.
    """
    local_path = nullif("local_path", lit(""))
    path = when(local_path.rlike(r"\A(?:\w+:)?/"), local_path).otherwise(
        concat(lit(f"{root}/"), local_path)
    )
    downloads = spread(manifest.fillna(_DEFAULT_STATUS, ["http_status"]), "file_id")
    return expand_rows(
        downloads,
        _stat_if_exists,
        [path],
        "path string, length bigint",
        DOWNLOADS.columns[:-1],
    )


def _stat_if_exists(path: str | None) -> Iterator[tuple]:
    info = None
    if path is not None:
        file_system, fs_path = resolve_task_file_system(path)
        info = file_system.get_file_info(fs_path)
    yield (path, info.size) if info and info.is_file else (None, None)


def _list_files(spark: SparkSession, root: Location) -> DataFrame:
    """List files breadth-first, so that even a single portal's folders are distributed across all executors."""
    folders = spark.range(1, numPartitions=1).select(lit(str(root)).alias("path"))
    n_folders = 1
    levels = []
    while n_folders:
        entries = expand_rows(folders, _list_folder, ["path"], _LISTING_SCHEMA)
        entries, n_folders = materialize_and_count(
            entries, "listing", only=col("is_folder")
        )
        folders = spread(entries.filter("is_folder").select("path"), "path")
        levels.append(entries.filter(~col("is_folder")))
    return reduce(DataFrame.union, levels).withColumn(
        "modificationTime", timestamp_micros("modified_micros")
    )


def _list_folder(path: str) -> Iterator[tuple]:
    file_system, fs_path = resolve_task_file_system(path)
    root = file_system.get_file_info(fs_path)
    entries = (
        [root]
        if root.is_file
        else file_system.get_file_info(arrow_fs.FileSelector(fs_path, True))
    )
    for info in entries:
        yield path + info.path[len(root.path) :], not info.is_file, info.size, (
            info.mtime_ns or 0
        ) // 1000


def _extract_file_metadata(files: DataFrame, table: InputTable) -> DataFrame:
    def extract_path_value(key: str) -> Column:
        return regexp_extract("path", f"/{key}=([^/]+)/", 1)

    id_column = table.columns[0]
    file_name = substring_index("path", "/", -1)
    fallback_id = shiftleft(unix_seconds("modificationTime"), _PATH_HASH_BITS) + pmod(
        xxhash64("path"), lit(1 << _PATH_HASH_BITS)
    )
    path_timestamp = regexp_replace(
        extract_path_value("fetched_at"),
        r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)",
        "$1-$2-$3 $4:$5:",
    )
    metadata_exprs = {
        id_column: coalesce(
            extract_path_value(id_column).try_cast("bigint"), fallback_id
        ),
        "zone_id": coalesce(extract_path_value("zone_id").try_cast("bigint"), lit(0)),
        "http_status": coalesce(
            extract_path_value("http_status").try_cast("int"), lit(_DEFAULT_STATUS)
        ),
        "fetched_at": coalesce(
            path_timestamp.try_cast("timestamp_ntz"),
            to_utc_ntz(col("modificationTime")),
        ),
        "file_name": file_name,
        "url": regexp_replace("path", _METADATA_FOLDER_PATTERN, ""),
    }
    is_input_file = lower(file_name).endswith(
        _EXTENSIONS[table]
    ) & ~file_name.startswith(".")
    metadata_columns = [
        metadata_exprs[column].alias(column)
        for column in table.columns
        if column != "payload"
    ]
    return files.filter(is_input_file).select(*metadata_columns, "path", "length")


def _require_unique(files: DataFrame, id_column: str) -> None:
    paths = files.groupBy(id_column).agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    duplicate = paths.filter(col("one") != col("other")).first()
    if duplicate:
        raise JobError(
            f"{duplicate.one} and {duplicate.other} share an id; land them under their own {id_column}=N/"
        )
