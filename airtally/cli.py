"""Command-line interface: ``airtally JOB --input FOLDER [--output FOLDER]``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from airtally import catalog
from airtally.session import build_session
from airtally.sinks.parquet import store_table

# Job-specific CLI options, keyed by the job's parameter name.
_JOB_OPTIONS = {
    "run_date": {
        "type": datetime.date.fromisoformat,
        "help": "take the files landed by this date",
    },
    "target_date": {"type": datetime.date.fromisoformat, "help": "the date to predict"},
    "training_days": {
        "type": int,
        "help": "learn from this many days before the target date",
    },
    "delivery_number": {
        "type": int,
        "help": "the delivery's place, if not found by its content",
    },
    "event_files": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "read only these event files",
    },
    "program_file": {
        "metavar": "NAME",
        "help": "read this program file instead of the newest",
    },
    "from_output": {
        "action": "store_true",
        "help": "the input is an earlier run's output folder",
    },
    "resume": {
        "action": "store_true",
        "help": "keep what an interrupted run has completed",
    },
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the audience jobs."""
    parser = argparse.ArgumentParser(prog="airtally", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or catalog.get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(function=job)
        command.add_argument(
            "--input", required=True, help="folder of tables or landed files"
        )
        command.add_argument(
            "--output", help="folder for what the job writes or returns"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.keys() & _JOB_OPTIONS.keys():
            flag = "--" + parameter.replace("_", "-")
            command.add_argument(
                flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[parameter]
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job.

    If ``--output`` is set and the job does not write its own output, save the result as Parquet.
    """
    job = args.function
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, output_dir=args.output, **options)
    else:
        result_df = job(spark, args.input, **options)
        if args.output:
            result_df = store_table(result_df, f"{args.output}/{args.job}")
    if args.show > 0:
        result_df.show(args.show, truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run one job in its own Spark session."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    with build_session(f"airtally {args.job}") as spark:
        execute(spark, args)
