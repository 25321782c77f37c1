"""Tests for the command-line entry points of the corpus jobs."""

from aforo.llm import cli, queries
from aforo.llm.token_files import read_token_files
from tests.support import stored, values


def test_job_writes_output_and_refuses_to_overwrite(spark, data_dir, out):
    assert cli.main(["repeated-passage-removal", data_dir, out], spark) == 0
    assert cli.main(["url-verdicts", data_dir, out], spark) == 1
    expected_df = queries.repeated_passage_removal(spark, data_dir)
    assert values(spark.read.parquet(out), *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_token_files_persist_after_job_finishes(spark, data_dir, out):
    assert cli.main(["write-token-files", data_dir, out], spark) == 0
    assert read_token_files(spark, out).count() == len(stored(data_dir, "documents"))


def test_reports_missing_input_table(spark, tmp_path, out, caplog):
    assert cli.main(["quality-scores", str(tmp_path), out], spark) == 1
    assert cli.stages_main([], [str(tmp_path), out], spark) == 1
    assert caplog.text.count("there is no Parquet table") == 2


def test_stages_print_row_counts_and_output_paths(spark, data_dir, out, capsys):
    assert (
        cli.stages_main(
            [("none", lambda spark, docs_df, data_dir: docs_df.limit(0))],
            [data_dir, out],
            spark,
        )
        == 0
    )
    counts, table_path = capsys.readouterr().out.strip().split(", in ")
    assert counts.endswith("rows to 0") and spark.read.parquet(table_path).count() == 0
