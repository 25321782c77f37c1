"""Run pipeline stages with checkpointing, so an interrupted run resumes after its last completed stage.

Each stage writes a Parquet table to a unique path, followed by a manifest that points to it. The manifest name includes
a hash of the stage's input, so a stage is only skipped if its output was fully written for that same input.
"""

import json
import logging
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from aforo.llm.frames import materialize_to
from aforo.llm.tables import DOCUMENTS
from aforo.sources.tables import read_parquet
from aforo.storage import Location, OwnFolder, scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageManifest(NamedTuple):
    """Metadata for a completed stage. ``table`` is its output path, relative to the run's output directory."""

    stage: str
    table: str
    rows_in: int
    rows_out: int
    seconds: float


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageManifest]:
    """Apply the named stages in order to the ``documents`` table in ``data_dir``, persisting each stage's output.

    Stages with a manifest in ``output_dir`` are skipped, and their tables only need to exist if the next stage has to
    run. If any ``documents`` file has changed, all stages rerun without overwriting earlier outputs. Changes to a
    stage's code or configuration are not detected, so rename the stage or use a new output directory.
    """
    root = Location(spark, output_dir)
    input_path = DOCUMENTS.path_in(data_dir)
    manifests = []
    input_key = _fingerprint_files(DOCUMENTS.read(spark, input_path))
    for name, stage in stages:
        manifest_file = (
            root
            / f"receipts/{name}-{xxhash.xxh3_64_hexdigest(input_key.encode())}.json"
        )
        if manifest_file.exists():
            log.info("The stage %s is done already", name)
        else:
            manifest = _run_stage(
                name, stage, read_parquet(spark, input_path), data_dir, root
            )
            manifest_file.create_text(json.dumps(manifest._asdict()))
        manifests.append(StageManifest(**json.loads(manifest_file.read_text())))
        input_key = manifests[-1].table
        input_path = str(root / input_key)
    return manifests


def _run_stage(
    name: str, stage: Stage, input_df: DataFrame, data_dir: str, root: Location
) -> StageManifest:
    start_time = time.monotonic()
    stage_dir = OwnFolder(root.spark, str(root), name)
    try:
        with scratch_scope():
            output_df = materialize_to(
                stage(root.spark, input_df, data_dir), str(stage_dir)
            )
    except Exception:
        stage_dir.remove()
        raise
    manifest = StageManifest(
        name,
        stage_dir.name,
        input_df.count(),
        output_df.count(),
        round(time.monotonic() - start_time, 1),
    )
    log.info("The stage %s wrote %s, from %d rows to %d in %.1f s", *manifest)
    return manifest


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the path, size and modification time of a table's files without reading any data columns."""
    fields = ["file_path", "file_size", "file_modification_time"]
    files = df.select(
        *(df.metadataColumn("_metadata")[field].alias(field) for field in fields)
    ).distinct()
    return str(files.agg(bit_xor(xxhash64(*fields))).first()[0])
