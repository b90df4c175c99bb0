"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subferry.defaults import PILOT_SERVERS, RUN_TIME
from subferry.jobs import JOBS
from subferry.session import get_session
from subferry.sources.csv_files import write_csv
from subferry.sources.database import Database
from subferry.sources.target import Target
from subferry.streaming.feed import FileStreamSource

_HELP = {
    "source": "the folder with the legacy extracts and the snapshot of the new system",
    "target": "the folder of published tables; without it, a job starts from the snapshot and keeps nothing",
    "files": "the folder with the files to ingest",
    "landing": "the source folder to write the tables to",
    "staging": "a file: folder that all executors have mounted, for files in HDFS or an object store",
    "names": "the database's own names where they differ, such as wide_server=server wide_server.username=user",
}


def _parse_rename(text: str) -> tuple[str, str]:
    logical_name, physical_name = text.split("=", 1)
    return logical_name, physical_name


def _get_job_parameters(job: Callable) -> list[tuple[inspect.Parameter, type]]:
    hints = get_type_hints(job)
    return [
        (parameter, hints[name])
        for name, parameter in inspect.signature(job).parameters.items()
    ]


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is FileStreamSource:
        subparser.add_argument(
            flag, required=True, help="the folder in which files arrive"
        )
        subparser.add_argument(
            "--interval",
            help="keep looking this often, such as '5 minutes', instead of ending",
        )
        subparser.add_argument("--files-per-batch", type=int)
    elif param_type is Target:
        subparser.add_argument(flag, required=True)
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder with the snapshot of the new system",
        )
    elif param_type is Database:
        subparser.add_argument(
            flag,
            required=True,
            help="the connection string; keep the password in a password file",
        )
        subparser.add_argument(
            "--module",
            default="psycopg2",
            help="the DB-API module (default: %(default)s)",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--names", nargs="*", default=[], type=_parse_rename, help=_HELP["names"]
        )
    elif parameter.default is PILOT_SERVERS:
        subparser.add_argument(
            flag, nargs="*", required=True, help="the locations to move; none means all"
        )
    elif parameter.default is RUN_TIME:
        subparser.add_argument(
            flag,
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="default: now",
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif get_origin(param_type) is Sequence:
        subparser.add_argument(
            flag, nargs="*", default=parameter.default, help="default: %(default)s"
        )
    elif param_type is not SparkSession:
        base_type = next(iter(get_args(param_type)), param_type)
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            type=datetime.fromisoformat if base_type is datetime else base_type,
            required=required,
            default=parameter.default,
            help=_HELP.get(
                parameter.name, None if required else "default: %(default)s"
            ),
        )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, name: str, param_type: type
) -> object:
    if param_type is SparkSession:
        return spark
    value = getattr(options, name)
    if param_type is FileStreamSource:
        return FileStreamSource(value, options.interval, options.files_per_batch)
    if param_type is Target:
        return Target(spark, value, options.source)
    if param_type is Database:
        return Database(
            options.module,
            value,
            connections=options.connections,
            names=dict(options.names),
        )
    return value


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="subferry", description="Migrate and check subscriber data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, param_type in _get_job_parameters(job):
            _add_options(subparser, parameter, param_type)
        if get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                help="write the result to this new folder instead of showing its top",
            )
            subparser.add_argument(
                "--format", choices=["parquet", "csv"], default="parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    job, spark = JOBS[options.job], get_session()
    result = job(
        *(
            _resolve_argument(spark, options, parameter.name, param_type)
            for parameter, param_type in _get_job_parameters(job)
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not options.output:
        result.show(truncate=40)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)
