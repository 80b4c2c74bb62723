"""Clean, rank and analyse trending-video exports on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from viewtally.catalog import JOBS, STREAMS
from viewtally.plans.exports.ingestion import ingest_files
from viewtally.plans.reports.chain import run_chain
from viewtally.plans.reports.normalize import merge_export, normalize_export
from viewtally.plans.reports.top_ten import write_channel_report, write_date_report
from viewtally.session import build_session

_log = logging.getLogger("viewtally")

_TEXT_COMMANDS = {
    "normalize": normalize_export,
    "top-channels": write_channel_report,
    "top-dates": write_date_report,
    "run-all": run_chain,
    "merge": merge_export,
    "ingest": ingest_files,
}

# Keyword arguments for add_argument, keyed by the type of the option's default value.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    tuple: {"type": int, "nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. The exit status is 0 on success, 1 on job failure or 2 on a usage error."""
    return run_command(_build_parser(), argv)


def add_job_commands(parser: argparse.ArgumentParser, jobs: Sequence[Callable]) -> None:
    """Add a subcommand named after each job function. Jobs take ``(spark, tables_dir)``."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_command(subparsers.add_parser, job.__name__, job, _run_job).add_argument(
            "--result-dir",
            help="write the result as Parquet instead of showing its first rows",
        )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the command selected by ``argv`` in a new Spark session and return the exit status."""
    arguments = vars(parser.parse_args(argv))
    runner = arguments.pop("run")
    function = arguments.pop("function")
    logging.basicConfig(format="%(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        runner(function, build_session(f"viewtally {function.__name__}"), **arguments)
    except Exception:
        _log.exception("%s failed", function.__name__)
        return 1
    return 0


def _run_text_command(command: Callable, spark: SparkSession, **arguments) -> None:
    command(spark, **arguments)


def _run_job(
    job: Callable, spark: SparkSession, result_dir: str | None, **arguments
) -> None:
    result_df = job(spark, **arguments)
    if result_dir is None:
        result_df.show()
    else:
        result_df.write.parquet(result_dir)


def _run_stream(start: Callable, spark: SparkSession, **arguments) -> None:
    start(spark, **arguments).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in _TEXT_COMMANDS.items():
        _add_command(subparsers.add_parser, name, command, _run_text_command)

    job_parser = subparsers.add_parser(
        "job", help="Run a job on a folder of Parquet tables."
    )
    add_job_commands(job_parser, JOBS)

    stream_parser = subparsers.add_parser(
        "stream", help="Run a stream on a landing folder."
    )
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="STREAM")
    for name, start in STREAMS.items():
        _add_command(stream_subparsers.add_parser, name, start, _run_stream)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable,
    runner: Callable,
) -> argparse.ArgumentParser:
    """Add a subcommand built from the function's docstring and its parameters after ``spark``."""
    description = inspect.getdoc(function)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(run=runner, function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_KWARGS_BY_TYPE.get(type(parameter.default), {}),
            )
    return subparser
