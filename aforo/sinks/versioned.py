"""A Parquet table with atomic updates: readers never see a partial write.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses data. So
an update writes the affected partitions to a new folder, then commits by adding a small numbered
manifest that lists the current folder of every partition. Only one writer at a time is supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from aforo.operators.columns import create_empty_df
from aforo.sinks.formats import format_partition_value
from aforo.storage import Location, OwnFolder

SINGLE_PARTITION = "all"
_PART = "part"
_COMMITS_FOLDER = "commits"

# An appended fragment is listed as 'partition+version'. A partition is compacted once it has this many fragments.
MAX_PIECES = 16


class VersionedTable:
    """A versioned Parquet table. ``partition`` is a low-cardinality date, integer or single-word expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)
        self._partition = lit(SINGLE_PARTITION) if partition is None else partition
        self._is_partitioned = partition is not None
        self._own_folders: list[OwnFolder] = []
        self._known_commit = {"version": 0, "batch_id": -1, "partitions": {}}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        paths = [f"{self._root}/{path}" for path in self._pieces(partitions).values()]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._last_commit()["version"]

    def is_compact(self) -> bool:
        """Return whether every partition consists of a single fragment."""
        return len(self._pieces()) == len(self.partitions())

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(map(_parse_partition, self._pieces()))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch was already committed, meaning it is being replayed after a restart."""
        return batch_id <= self._last_commit()["batch_id"]

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Overwrite the partitions affected by ``updates`` with ``combine(existing, updates)``; return their names.

        For a partitioned table, ``updates`` is evaluated twice.
        """
        affected_partitions = self.partitions_of(updates)
        if affected_partitions and (batch_id is None or not self.has_batch(batch_id)):
            self.replace(
                combine(self.read(affected_partitions), updates),
                affected_partitions,
                batch_id,
            )
        return affected_partitions

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``. Partitions that reach ``MAX_PIECES`` fragments are compacted, with ``fold`` applied."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        self._commit(rows, (), batch_id, f"+{self.version + 1}")
        fragment_counts = Counter(map(_parse_partition, self._pieces()))
        if partitions_to_compact := [
            name for name, count in fragment_counts.items() if count >= MAX_PIECES
        ]:
            self.replace(fold(self.read(partitions_to_compact)), partitions_to_compact)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table with ``rows``, or only the given partitions, which must cover all of the rows."""
        self._commit(rows, partitions, batch_id)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        if not self._is_partitioned:
            return [SINGLE_PARTITION]
        return [
            format_partition_value(row[0])
            for row in rows.select(self._partition).distinct().collect()
        ]

    def superseded_folders(self) -> list[str]:
        """List data folders the table no longer references. Those from earlier runs are never deleted automatically."""
        in_use = _get_referenced_folders(self._last_commit())
        return [
            f"{self._root}/{name}"
            for name in self._root.names("data-*")
            if name not in in_use
        ]

    def _pieces(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        fragments = self._last_commit()["partitions"].items()
        return {
            name: path
            for name, path in fragments
            if partitions is None or _parse_partition(name) in partitions
        }

    def _commit(
        self,
        rows: DataFrame,
        to_replace: Collection[str] | None,
        batch_id: int | None,
        suffix: str = "",
    ) -> None:
        previous_commit = self._last_commit()
        folder = OwnFolder(self.spark, str(self._root), "data")
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        rows.select(*columns, self._partition.alias(_PART)).write.partitionBy(
            _PART
        ).parquet(str(folder))

        replaced = self._pieces(to_replace)
        fragments = {
            name: path
            for name, path in previous_commit["partitions"].items()
            if name not in replaced
        }
        for partition_dir in folder.names(f"{_PART}=*"):
            fragments[partition_dir.partition("=")[2] + suffix] = (
                f"{folder.name}/{partition_dir}"
            )
        commit = {
            "version": previous_commit["version"] + 1,
            "batch_id": previous_commit["batch_id"] if batch_id is None else batch_id,
            "schema": self.schema.toNullable().toDDL(),
            "partitions": fragments,
        }
        _commit_file(self._root, commit["version"]).create_text(json.dumps(commit))
        self._known_commit = commit
        self._own_folders.append(folder)
        self._remove_own_leftovers(
            _get_referenced_folders(previous_commit) | _get_referenced_folders(commit)
        )

    def _last_commit(self) -> dict:
        self._known_commit = (
            _find_latest_commit(self._root, self._known_commit["version"])
            or self._known_commit
        )
        return self._known_commit

    def _remove_own_leftovers(self, in_use: set[str]) -> None:
        """Delete superseded folders created by this writer, retaining the previous version for active readers."""
        for folder in self._own_folders:
            if folder.name not in in_use:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in in_use
        ]


def open_versioned_tables(
    spark: SparkSession, output_dir: str
) -> dict[str, VersionedTable]:
    """Open the versioned tables in ``output_dir`` for reading, keyed by name."""
    root = Location(spark, output_dir)
    commits = {name: _find_latest_commit(root / name) for name in root.names()}
    return {
        name: VersionedTable(spark, str(root / name), commit["schema"])
        for name, commit in commits.items()
        if commit
    }


def _commit_file(table: Location, version: int) -> Location:
    return table / f"{_COMMITS_FOLDER}/{version:012}.json"


def _find_latest_commit(table: Location, after_version: int = 0) -> dict | None:
    """Find the latest commit by exponential search instead of listing them all. Relies on contiguous versions."""
    latest, stride = after_version, 1
    while stride:
        if _commit_file(table, latest + stride).exists():
            latest, stride = latest + stride, stride * 2
        else:
            stride //= 2
    return (
        json.loads(_commit_file(table, latest).read_text())
        if latest > after_version
        else None
    )


def _parse_partition(piece: str) -> str:
    return piece.partition("+")[0]


def _get_referenced_folders(commit: dict) -> set[str]:
    return {path.partition("/")[0] for path in commit["partitions"].values()}
