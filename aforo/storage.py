"""Path utilities for the cluster's shared file system, and scratch tables that truncate lineage."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from aforo.errors import JobError
from aforo.session import is_local_mode

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["OwnFolder"]] = ContextVar("scoped_folders")


class Location:
    """A file or directory accessed through the same Hadoop connectors that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names matching a glob, or an empty list if the directory is missing."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise JobError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_file = Location(self.spark, f"{self}.{unique_name()}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnFolder(Location):
    """A new, randomly named directory managed by the library. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{unique_name()}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def resolve_task_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style path inside a Python task, where the JVM connectors are unavailable."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return arrow_fs.LocalFileSystem(), path
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")


def scratch_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate tables. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="aforo-")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space, for a job with no output location."""
    return str(OwnFolder(spark, scratch_root(spark), label))


def temporary_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a scratch directory, deleted when the enclosing :func:`scratch_scope` exits or else on application exit."""
    folder = OwnFolder(spark, scratch_root(spark), label)
    folder.make_folder()
    folder.remove_on_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary directories created in the block on exit. For jobs that store their result elsewhere."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary directory as Parquet and return the materialized copy.

    The copy survives executor loss, gives the optimizer accurate size statistics for join planning, and
    allows column pruning for each reader.
    """
    temp_dir = str(temporary_folder(rows.sparkSession, label))
    log.debug("Storing %s in %s", label, temp_dir)
    rows.write.parquet(temp_dir, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_dir)


def materialize_and_count(
    rows: DataFrame, label: str, only: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count all rows, or those matching ``only``, during the write."""
    observation = Observation()
    count_expr = count("*") if only is None else count_if(only)
    return (
        materialize(rows.observe(observation, count_expr.alias("count")), label),
        observation.get["count"],
    )
