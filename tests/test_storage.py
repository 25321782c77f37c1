"""Tests for scratch storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from aforo.errors import JobError
from aforo.session import run_concurrently
from aforo.storage import Location, materialize, scratch_root, scratch_scope
from tests.support import SimulatedCrash, local, stop


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    checkpoint_dir = local(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3), "lasting")
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(outer_scope_df, "scoped"),
            lambda: materialize(outer_scope_df, "scoped"),
        )
        assert len(list(checkpoint_dir.glob("scoped-*"))) == 2
    assert not list(checkpoint_dir.glob("scoped-*"))
    assert outer_scope_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_create_text_fails_if_file_exists(spark, out):
    commit_file = Location(spark, out) / "1.json"
    commit_file.create_text("first")
    with pytest.raises(JobError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first"


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: 1) == [5, 1]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, spark.range(5).count, stop)
