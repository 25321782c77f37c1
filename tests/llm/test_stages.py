"""Tests for resuming pipeline stages after a failure and rerunning them when the input changes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from aforo.llm.stages import run_stages
from aforo.llm.tables import DOCUMENTS
from tests.llm.corpus import documents
from tests.support import values


@pytest.fixture
def corpus_dir(spark, tmp_path):
    documents(spark, [(n, f"text {n}") for n in range(6)]).write.parquet(
        DOCUMENTS.path_in(tmp_path)
    )
    return str(tmp_path)


def make_filter_stages(calls, **conditions):
    def make_stage(name):
        def apply_filter(spark, docs_df, data_dir):
            calls.append(name)
            return docs_df.filter(conditions[name])

        return apply_filter

    return [(name, make_stage(name)) for name in conditions]


def test_failed_run_leaves_no_partial_table_and_resumes_from_failed_stage(
    spark, corpus_dir, out
):
    calls = []
    failing_condition = assert_true(col("doc_id") < 4, "stopped").isNull()
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            make_filter_stages(
                calls, even="doc_id % 2 = 0", positive=failing_condition
            ),
            corpus_dir,
            out,
        )
    assert not list(Path(out).glob("positive-*"))

    stages = make_filter_stages(calls, even="doc_id % 2 = 0", positive="doc_id > 0")
    stage_results = run_stages(spark, stages, corpus_dir, out)
    assert [(result.rows_in, result.rows_out) for result in stage_results] == [
        (6, 3),
        (3, 2),
    ]
    assert values(spark.read.parquet(f"{out}/{stage_results[-1].table}"), "doc_id") == [
        2,
        4,
    ]
    assert run_stages(spark, stages, corpus_dir, out) == stage_results
    assert calls == ["even", "positive", "positive"]


def test_new_input_reruns_all_stages_and_preserves_previous_outputs(
    spark, corpus_dir, out
):
    stages = make_filter_stages([], late="doc_id > 5", positive="doc_id > 0")
    before = run_stages(spark, stages, corpus_dir, out)
    documents(spark, [(8, "a late text")]).write.parquet(
        DOCUMENTS.path_in(corpus_dir), mode="append"
    )
    after = run_stages(spark, stages, corpus_dir, out)
    assert [
        values(spark.read.parquet(f"{out}/{run[-1].table}"), "doc_id")
        for run in (before, after)
    ] == [[], [8]]
