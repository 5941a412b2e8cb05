"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import NoneType
from typing import Annotated, get_args, get_origin

from pyspark.sql import DataFrame

from cauris.errors import DataError
from cauris.session import build_session
from cauris.sources.scratch import temporary_results

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "ingest", "quality", "fx", "flows", "estimation", "streaming")


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTION_TYPES = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "UTC_INSTANT"),
    timedelta: (_hours, "HOURS"),
}


def discover_jobs(packages: Sequence[str] = _PACKAGES) -> dict[str, Job]:
    """Return all jobs by name. A job takes a session and data directory and returns a DataFrame."""
    modules = (
        importlib.import_module(f"cauris.{package}.jobs") for package in packages
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI option. `Annotated[date, today]` defaults to `today()`."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation, default = parameter.annotation, parameter.default
    if get_origin(annotation) is Annotated:
        annotation, default_factory = get_args(annotation)
        default = default_factory()
    option_type = next(
        arg for arg in get_args(annotation) or (annotation,) if arg is not NoneType
    )
    if option_type is bool:
        # Flags default to False, so a scheduled run fails on bad data unless --report-only is set.
        subparser.add_argument(flag, action="store_true")
        return
    converter, metavar = _OPTION_TYPES.get(option_type, (option_type, None))
    help_text = None if default is None else f"default: {default}"
    subparser.add_argument(
        flag, type=converter, default=default, metavar=metavar, help=help_text
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cauris", description="Money transfer analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, each as NAME.parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


@temporary_results()
def main(
    arguments: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES
) -> int:
    """Run a job and show or write its result. Return exit code 1 if it raises `DataError`."""
    jobs = discover_jobs(packages)
    options = vars(_build_parser(jobs).parse_args(arguments))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cauris").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except DataError as error:
        print(f"cauris: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=False)
    return 0
