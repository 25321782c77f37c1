"""The command lines that run one corpus job, or a chain of stages, on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from aforo.errors import JobError
from aforo.llm import queries, token_files
from aforo.llm.stages import Stage, run_stages
from aforo.llm.tables import DOCUMENTS
from aforo.llm.tokens import resolve_tokenizer_path
from aforo.session import build_session
from aforo.storage import Location, scratch_scope

log = logging.getLogger(__name__)

_QUERIES = (
    queries.quality_scores,
    queries.source_mix,
    queries.document_languages,
    queries.nearest_neighbours,
    queries.packed_pieces,
    queries.repeated_passage_removal,
    queries.near_duplicate_components,
    queries.url_verdicts,
)
_DATA_DIR_HELP = "a folder that holds each input table as NAME.parquet"


def write_token_files(spark: SparkSession, data_dir: str, output: str) -> None:
    """Tokenise all documents into a folder of compressed blocks with an index."""
    vocabulary = resolve_tokenizer_path(queries.TOKENIZER)
    token_files.write_token_files(
        DOCUMENTS.load(spark, data_dir), output, vocabulary, queries.STORED_END_ID
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Write the result of one job to a new folder."""
    parser = argparse.ArgumentParser(
        "aforo.llm", description="Apply one corpus operator to its whole table."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*map(_into_parquet, _QUERIES), write_token_files):
        manual = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=manual.splitlines()[0],
            description=manual,
        )
        command.add_argument("data_dir", help=_DATA_DIR_HELP)
        command.add_argument(
            "output", help="the folder to write; it must not exist yet"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)

    @scratch_scope()
    def write(spark: SparkSession) -> None:
        if Location(spark, options.output).exists():
            raise JobError(f"{options.output} exists already")
        options.job(spark, options.data_dir, options.output)

    return _run_with_exit_code(write, spark)


def stages_main(
    stages: Sequence[tuple[str, Stage]],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> int:
    """Run or resume a chain of stages, and print each one's row counts and table."""
    parser = argparse.ArgumentParser(
        description=f"Run the stages {', '.join(name for name, _ in stages)}."
    )
    parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    parser.add_argument(
        "output_dir",
        help="the folder for the stages' tables; a rerun skips those that are done",
    )
    options = parser.parse_args(argv)

    def run(spark: SparkSession) -> None:
        for done in run_stages(spark, stages, options.data_dir, options.output_dir):
            print(
                f"{done.stage}: {done.rows_in:,} rows to {done.rows_out:,}, in {options.output_dir}/{done.table}"
            )

    return _run_with_exit_code(run, spark)


def _into_parquet(
    query: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str, str], None]:
    @wraps(query)
    def job(spark: SparkSession, data_dir: str, output: str) -> None:
        query(spark, data_dir).write.parquet(output)

    return job


def _run_with_exit_code(
    action: Callable[[SparkSession], None], spark: SparkSession | None
) -> int:
    """1 after logging a failure that the operator can act on, else 0."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aforo").setLevel(logging.INFO)
    try:
        action(spark or build_session())
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
