"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from tallyhouse.errors import IntegrityError, SchemaError, TableExistsError
from tallyhouse.jobs import JOBS, Job
from tallyhouse.session import create_local_session
from tallyhouse.sources.tables import create_table_as

# Help text for options shared across jobs. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "target": "the folder to write to",
    "strict": "fail on flawed data instead of carrying on",
    "delivery": "the folder with the later exports (default: the source)",
    "files_per_batch": "the most files to read from each export per micro-batch (default: all)",
    "every": "keep watching for files at this interval, such as '5 minutes' (default: stop when there are no more)",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    # Without a target, a job's tables would be discarded when the command exits.
    is_required = parameter.name == "target"
    converter = date.fromisoformat if param_type is date else param_type
    parser.add_argument(
        flag,
        type=converter,
        default=parameter.default,
        required=is_required,
        help=help_text,
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("source", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the whole result as a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _get_spark_session() -> SparkSession:
    # Under spark-submit, the JVM is already running with its own configuration.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or create_local_session(os.cpu_count() or 1)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    try:
        result = job(_get_spark_session(), **options)
        (create_table_as(result, save_path) if save_path else result).show(
            num_rows, truncate=False
        )
    except (FileNotFoundError, IntegrityError, SchemaError, TableExistsError) as error:
        raise SystemExit(f"tallyhouse: {error}") from error
