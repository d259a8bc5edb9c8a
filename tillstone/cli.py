"""CLI that maps required job parameters to positional arguments and the rest to options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstone.catalog import all_queries
from tillstone.errors import JobError
from tillstone.jobs import JOBS, STREAMS
from tillstone.session import build_session
from tillstone.sources.published import Snapshot
from tillstone.sources.scratch import scratch_scope

log = logging.getLogger("tillstone")

_ROWS_SHOWN = 50


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if default is parameter.empty:
        choices = {"query": all_queries(), "stream": STREAMS}.get(name)
        parser.add_argument(
            name, metavar=name, choices=choices, help=", ".join(choices or ())
        )
    elif default is False:
        parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    else:
        arg_type = int if parameter.annotation.startswith("int") else str
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=default
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "tillstone", description="Payment analytics on Apache Spark."
    )
    parser.add_argument("--master", help="a Spark master such as local[4]")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.VAR_POSITIONAL:
                _add_parameter(subparser, parameter)
    return parser


def _print_result(result: DataFrame | Snapshot | list[str] | None) -> None:
    if isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN, truncate=80)
    elif isinstance(result, Snapshot):
        print(f"version {result.number} of {result.folder}")
        for table in sorted(result.tables):
            print(f"  {table}: {result.row_count(table):,} rows")
    elif result:
        print(*result, sep="\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on an input or data error."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("command")]
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master)
    try:
        with scratch_scope(spark):
            _print_result(job(spark, **options))
    except (JobError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
