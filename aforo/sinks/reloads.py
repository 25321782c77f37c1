"""Reload a folder of Parquet files through a staging folder, so the previous load is never at risk."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from aforo.storage import Location, OwnFolder, unique_name

_SUPERSEDED = "superseded"


@contextmanager
def reloading(spark: SparkSession, output_dir: str, name: str) -> Iterator[Location]:
    """Yield a staging folder to write and validate. On success, promote it to ``name`` inside ``output_dir``.

    If the block fails, the staged files are removed and the previous load is unchanged. Otherwise the previous load
    is archived under ``superseded``, so that a bad reload can be rolled back.
    """
    root = Location(spark, output_dir)
    staging = OwnFolder(spark, output_dir, f"incoming-{name}")
    try:
        yield staging
    except BaseException:
        staging.remove()
        raise
    current = resolve_load_folder(spark, output_dir, name)
    backup = _backup_folder(root, name)
    _archive_backup(backup, root, name)
    if current.exists():
        current.move_to(backup)
    staging.move_to(current)
    _archive_backup(backup, root, name)


def resolve_load_folder(spark: SparkSession, output_dir: str, name: str) -> Location:
    """Return a load's folder, restoring the backup if a reload was interrupted between its two renames."""
    root = Location(spark, output_dir)
    current = root / name
    backup = _backup_folder(root, name)
    if not current.exists() and backup.exists():
        backup.move_to(current)
    return current


def list_superseded_loads(spark: SparkSession, output_dir: str) -> list[str]:
    """List the folders of previous loads, which are never deleted automatically."""
    archive_folder = Location(spark, output_dir) / _SUPERSEDED
    return [f"{archive_folder}/{name}" for name in archive_folder.names()]


def _backup_folder(root: Location, name: str) -> Location:
    return root / f"outgoing-{name}"


def _archive_backup(backup: Location, root: Location, name: str) -> None:
    if backup.exists():
        (root / _SUPERSEDED).make_folder()
        backup.move_to(root / f"{_SUPERSEDED}/{name}-{unique_name()}")
