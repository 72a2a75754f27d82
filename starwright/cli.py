"""Command-line interface: `python -m starwright JOB INPUT_DIR [options]`.

Each job is a subcommand, with its keyword arguments exposed as options.
"""

import argparse
import inspect
import json
import logging
import textwrap
import typing
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starwright.jobs import Job, discover_jobs
from starwright.movies.analyses import ANALYSES
from starwright.session import get_session
from starwright.sources.csv import write_csv
from starwright.sources.jdbc import Database
from starwright.streaming.running import Pace

_LIST_ANALYSES = "list_analyses"

# Help text for options shared by several jobs. Job-specific options are documented in the job's description.
_OPTION_HELP = {
    "database": "the name of the warehouse",
    "location": "the warehouse's folder, if it is not under Spark's warehouse folder",
    "output": "the folder to write to; earlier output there is replaced",
    "output_dir": "the folder under which the outputs are written",
    "dimensions": "what to group by; an unknown name lists the valid ones",
    "tasks": "numbers of stored analyses, or all",
    "quarantine": "the folder for what is set aside",
    "query": "the SQL text",
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == _LIST_ANALYSES:
        _list_analyses(args.verbose)
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    job = jobs[args.command]
    spark = get_session(args.master)
    try:
        result = job(spark, args.input_dir, **_resolve_job_arguments(job, args, spark))
        if args.save:
            write_csv(result, args.save)
        else:
            result.show(args.rows, truncate=False)
    except (AnalysisException, ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"{args.command}: {error}\n")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwright", description="Run a job of the movie warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    list_parser = subparsers.add_parser(
        _LIST_ANALYSES, help="List the stored analyses."
    )
    list_parser.add_argument(
        "--verbose", action="store_true", help="also show each query and chart"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if inspect.signature(job).parameters["input_dir"].annotation is str:
            job_parser.add_argument("input_dir", help="the input folder")
        else:
            job_parser.add_argument(
                "input_dir",
                nargs="?",
                help="the input folder, unless a database is read",
            )
        for parameter in _job_parameters(job):
            _add_option(job_parser, parameter)
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as CSV instead of showing it",
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
    elif annotation == Database | None:
        parser.add_argument(
            flag,
            metavar="FILE",
            help="a JSON file with the JDBC url, and options such as user",
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=annotation if annotation in (int, float) else str,
            nargs="*" if typing.get_origin(annotation) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=_OPTION_HELP.get(
                parameter.name, None if required else "default: %(default)s"
            ),
        )


def _resolve_job_arguments(
    job: Job, args: argparse.Namespace, spark: SparkSession
) -> dict:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Pace:
            return Pace(args.files_per_batch, args.interval)
        value = getattr(args, parameter.name)
        if parameter.annotation == Database | None and value is not None:
            return Database(spark, **json.loads(Path(value).read_text()))
        return value

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _job_parameters(job)
    }


def _list_analyses(verbose: bool) -> None:
    for number, analysis in ANALYSES.items():
        print(f"{number}. {analysis.question}")
        if verbose:
            details = (
                f"{textwrap.dedent(str(analysis.query)).strip()}\n{analysis.chart}\n"
            )
            print(textwrap.indent(details, "   "))
