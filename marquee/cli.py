"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from marquee.jobs import JOBS
from marquee.session import build_session
from marquee.sources.database import DatabaseSource
from marquee.sources.tables import SourceLike
from marquee.storage.database import Database
from marquee.storage.database_warehouse import DatabaseWarehouse
from marquee.storage.warehouse import WarehouseLike


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = build_parser(jobs).parse_args(argv)
    job = jobs[options.job]
    spark = build_session(f"marquee {options.job}")
    job_kwargs = {
        p.name: _resolve_argument(spark, p, options) for p in _get_job_parameters(job)
    }
    result = job(spark, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=40)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using job docstrings as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_group = common_parser.add_argument_group("options of all jobs")
    common_group.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    common_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )
    common_group.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON object with user, password etc.",
    )
    common_group.add_argument(
        "--jdbc-connections",
        type=int,
        default=8,
        metavar="N",
        help="connections per table",
    )

    parser = argparse.ArgumentParser(
        "marquee", description="A cinema sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if default is parameter.empty:
        is_source = parameter.annotation == SourceLike
        parser.add_argument(
            parameter.name, help="a folder or a JDBC URL" if is_source else None
        )
        return
    if isinstance(default, bool):
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        option_kwargs = {"nargs": "*"}
    else:
        option_kwargs = {"type": str if default is None else type(default)}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **option_kwargs
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    """Return the option's value, converting a JDBC URL to the type the job expects."""
    value = getattr(options, parameter.name)
    if not (isinstance(value, str) and value.startswith("jdbc:")):
        return value
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    database = Database(spark, value, properties, options.jdbc_connections)
    if parameter.annotation == SourceLike:
        return DatabaseSource(database)
    if parameter.annotation == WarehouseLike:
        return DatabaseWarehouse(database)
    if parameter.annotation in (Database, Database | None):
        return database
    raise SystemExit(
        f"{parameter.name} of {options.job} must be a folder, not a database"
    )
