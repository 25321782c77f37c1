"""Command-line interface, ``python -m aforo JOB ...``, generated from the functions in :mod:`aforo.commands`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from aforo.commands import JOBS
from aforo.errors import JobError
from aforo.session import build_session

log = logging.getLogger(__name__)

_RAW_INPUT = "a folder of landed {}, or a table of them whose name ends in .parquet"
# Help text for arguments that the job docstrings do not cover.
_ARGUMENT_HELP = {
    "snapshots": _RAW_INPUT.format("XML snapshots"),
    "point_lists": _RAW_INPUT.format("CSV lists"),
    "archives": _RAW_INPUT.format("MM-YYYY.zip archives"),
    "downloads": _RAW_INPUT.format("CSV and ZIP files"),
    "source": "the landing folder or the folder of Parquet files to watch",
    "readings": "a Parquet table of readings",
    "points_table": "a Parquet table of measurement points",
    "data_dir": "a folder that holds each input table as NAME.parquet",
    "output_dir": "the folder to write inside; created if missing",
    "source_zone": "the time zone of the sensors' clocks; times are stored in UTC",
    "key_column": "the heading of the point's id, if it is neither id nor idelem",
    "current_only": "keep only each zone's latest list",
    "quarantine_dir": "also split the rows into accepted and quarantine inside this folder",
    "plain_text": "leave the CSV and JSON Lines files uncompressed",
    "catalog": "the portal's exported catalog, or a Parquet table of the catalog lines of many portals",
    "start_url": "where the crawl begins",
    "allowed_hosts": "comma-separated hosts whose catalog pages may be opened, besides that of the start URL",
    "portals": "a Parquet table with the settings of many portals",
    "pages": "the Parquet table of fetched pages",
    "max_pages": "the most URLs that one crawl visits",
    "overwrite": "write again what is done already",
    "detect_charset": "read text that is not Unicode in its likeliest character set instead of as Latin-1",
    "panels": "comma-separated panels",
    "now": "the moment at which the windows end, such as 2025-07-08T12:00; by default the latest fetch",
    "windows": "minutes to look back: one number for all panels, or comma-separated PANEL=MINUTES",
    "files_per_batch": "the most new files that one batch takes in",
    "explain": "print Spark's plan for the result",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 0 on success, or 1 after logging a ``JobError``."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    _configure_logging(options.pop("verbose"), options.pop("log_file"))
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark or build_session()
    try:
        result_df = job(**options)
    except JobError as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(truncate=60)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aforo", description="Traffic and open-data jobs on Spark."
    )
    parser.add_argument("--verbose", action="store_true", help="log every step")
    parser.add_argument(
        "--log-file", type=Path, help="also append the log to this file"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_cli_argument(subparser, parameter)
    return parser


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _ARGUMENT_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, metavar=parameter.name.upper(), help=help_text
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        value_type = (*get_args(parameter.annotation), parameter.annotation)[0]
        default_hint = (
            ""
            if parameter.default in (None, "")
            else f" (default: {parameter.default})"
        )
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help=help_text + default_hint,
        )


def _configure_logging(verbose: bool, log_file: Path | None) -> None:
    handlers = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("aforo").setLevel(logging.DEBUG if verbose else logging.INFO)
