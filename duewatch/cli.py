"""Command-line interface to run a job by name, query a warehouse with SQL, or compact it."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.jobs import JOBS, Job
from duewatch.plans.dashboards.current import FOREST, LOGGED_SCORES
from duewatch.plans.operations.actions import Tariff
from duewatch.session import open_session
from duewatch.sources.tables import ALL_TABLES
from duewatch.sources.warehouse import Warehouse


def tariff(text: str) -> Tariff:
    """Parse a JSON object into a Tariff, using defaults for omitted fields."""
    return Tariff(**json.loads(text))


# argparse settings for each supported job parameter.
JOB_OPTIONS = {
    "model_dir": {"help": "folder of the saved models"},
    "run_id": {"help": "name of the run; give that of a broken run to resume it"},
    "stop_after": {"help": "task after which the rehearsal stops"},
    "batches": {"type": int, "help": "number of batches to merge the feed in"},
    "month": {"type": date.fromisoformat, "help": "any day of the month to rebuild"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day whose deliveries are left out",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day of the report"},
    "last_day": {"type": date.fromisoformat, "help": "last day of the report"},
    "year": {"type": int, "help": "year to replay"},
    "baseline_year": {"type": int, "help": "year to compare with"},
    "seed": {"type": int, "help": "seed of the random split"},
    "split_seed": {
        "type": int,
        "help": "hold out a random draw and not the standing fifth",
    },
    "decided_by": {
        "choices": (LOGGED_SCORES, FOREST),
        "help": "whose decisions to show",
    },
    "questions": {"nargs": "+", "help": "questions, each in quotes"},
    "tariff": {"type": tariff, "help": 'costs to change, such as {"late_fixed": 60}'},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="duewatch", description="Delivery-risk analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    sql_parser = subparsers.add_parser(
        "sql", help="Run a Spark SQL query on the warehouse's tables."
    )
    sql_parser.add_argument("query")
    _add_warehouse_options(sql_parser, required=True)
    _add_output_options(sql_parser)

    compact_parser = subparsers.add_parser(
        "compact", help="Fold merges, batches and small files."
    )
    _add_warehouse_options(compact_parser, required=True)

    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument("--data", required=True, help="folder of input tables")
        parameters = inspect.signature(job).parameters
        if "warehouse" in parameters:
            _add_warehouse_options(job_parser, required=False)
        for option in (option for option in JOB_OPTIONS if option in parameters):
            flag = f"--{option.replace('_', '-')}"
            default = parameters[option].default
            job_parser.add_argument(flag, default=default, **JOB_OPTIONS[option])
        _add_output_options(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)

    spark = open_session()
    if args.command == "compact":
        for table in ALL_TABLES:
            _build_warehouse(spark, args).compact(table)
    elif args.command == "sql":
        _output_result(_build_warehouse(spark, args).sql(args.query), args)
    else:
        _output_result(_run_job(spark, JOBS[args.command], args), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    if getattr(args, "warehouse", None):
        options["warehouse"] = _build_warehouse(spark, args)
    return job(spark, args.data, **options)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix, args.format)


def _add_warehouse_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="folder of the written tables"
    )
    parser.add_argument(
        "--schema-prefix",
        default=Warehouse.schema_prefix,
        help="start of the schemas' names",
    )
    parser.add_argument(
        "--format",
        default=Warehouse.file_format,
        choices=("parquet", "orc"),
        help="of the tables",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
