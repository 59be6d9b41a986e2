"""Build, test and query a marketplace's sales mart."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs import JOBS, JOBS_BY_SUBJECT
from salesmart.plans.kpis.charts import write_chart_data
from salesmart.plans.kpis.columns import NoUsableColumnError, summarize_revenue
from salesmart.plans.mart.facts import FACT
from salesmart.plans.mart.layout import ArrangedFact, benchmark_rollup
from salesmart.plans.mart.star import open_mart
from salesmart.plans.quality import mart_tests
from salesmart.plans.refresh import publish_views, refresh
from salesmart.session import build_session
from salesmart.sources.csv_records import ExportError
from salesmart.sources.scratch import scratch_scope
from salesmart.sources.warehouse import MissingTableError, Warehouse

# Exit codes. Python itself exits with 1 on a crash, which a scheduler may want to retry.
EXIT_BAD_INPUT = 2
EXIT_TESTS_FAILED = 3

# The kinds of job parameter that can be given on the command line, and how each is read.
_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


class ParameterError(ValueError):
    """A job was given a parameter that it does not take, or an unreadable value."""


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the CSV exports, build the star schema and test it."""
    warehouse = Warehouse(spark, args.warehouse, run_id=args.run_id)
    result = refresh(args.csv_dir, warehouse, file_names=dict(args.file))
    result.summary.orderBy("layer", "name").show(100, truncate=False)
    return 0 if result.passed else EXIT_TESTS_FAILED


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests on a stored mart, and exit with 3 if any fails."""
    warehouse = Warehouse(spark, args.warehouse)
    results = warehouse.write(
        mart_tests.TEST_RESULTS, mart_tests.run_tests(open_mart(warehouse))
    )
    mart_tests.build_test_report(results).orderBy("report_order").show(truncate=False)
    mart_tests.raise_on_failures(results)
    return 0


def _charts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the data of the three KPI charts from a stored mart."""
    warehouse = Warehouse(spark, args.warehouse)
    for dataset in write_chart_data(warehouse, warehouse).values():
        dataset.show(truncate=False)
    return 0


def _columns(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show which columns of a stored mart the charts would use, and the revenue they yield."""
    mart = open_mart(Warehouse(spark, args.warehouse), FACT, "dim_date", "dim_product")
    summarize_revenue(mart).show(truncate=False)
    return 0


def _arrange(spark: SparkSession, args: argparse.Namespace) -> int:
    """Arrange a stored mart's fact for selective reads, and time what that gains."""
    warehouse = Warehouse(spark, args.warehouse)
    fact = open_mart(warehouse, FACT)[FACT]
    benchmark_rollup(fact, ArrangedFact.write(fact, warehouse), args.year).show(
        truncate=False
    )
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one Spark SQL statement on a warehouse's tables and views."""
    warehouse = Warehouse(spark, args.warehouse)
    open_mart(warehouse)
    warehouse.register_stored()
    publish_views(warehouse)
    return _output_result(
        spark.sql(args.statement or args.from_file.read_text(encoding="utf-8")), args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the jobs that `list` names."""
    job = JOBS[args.job]
    return _output_result(
        job(spark, args.data_dir, **_parse_job_parameters(job, dict(args.set))), args
    )


def _parse_job_parameters(job: Callable, given: dict[str, str]) -> dict[str, object]:
    """Read each value as the type of the parameter's default."""
    parsers = {
        name: str if parameter.default is None else _PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is None or type(parameter.default) in _PARSERS
        if parameter.annotation != DataFrame | None
    }
    try:
        return {name: parsers[name](text) for name, text in given.items()}
    except (KeyError, ValueError) as error:
        complaint = f"{job.__name__} takes {list(parsers)}; cannot use {error}."
        raise ParameterError(complaint) from error


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.explain:
        result.explain("formatted")
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _format_job_list() -> str:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            subject,
            *(f"  {job.__name__:<28}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    assignments = {"action": "append", "default": [], "type": _assignment}

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(handler.__name__.lstrip("_"), help=handler.__doc__)
        added.set_defaults(handler=handler)
        for name in positionals:
            added.add_argument(name)
        return added

    rebuild = command(_refresh, "csv_dir", "warehouse")
    rebuild.add_argument(
        "--run-id", help="keep the tables that this run has already completed"
    )
    rebuild.add_argument(
        "--file", metavar="TABLE=NAME", help="if not TABLE.csv", **assignments
    )
    command(_test, "warehouse")
    command(_charts, "warehouse")
    command(_columns, "warehouse")
    command(_arrange, "warehouse").add_argument("--year", type=int, default=2018)

    sql = command(_sql, "warehouse")
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("statement", nargs="?")
    source.add_argument("--from-file", type=Path)

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set", metavar="NAME=VALUE", help="such as out_dir or year", **assignments
    )
    for with_result in (sql, run):
        with_result.add_argument(
            "--save", metavar="PATH", help="a new folder for the result"
        )
        with_result.add_argument(
            "--rows", type=int, default=40, help="rows to show otherwise"
        )
        with_result.add_argument(
            "--explain", action="store_true", help="show the result's plan"
        )

    commands.add_parser("list", help="Name every job.").set_defaults(handler=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 if the input is unusable and 3 if data tests fail."""
    args = _build_parser().parse_args(arguments)
    if args.handler is None:
        print(_format_job_list())
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = build_session()
    unusable = (FileNotFoundError, ExportError, MissingTableError, NoUsableColumnError)
    try:
        with scratch_scope(spark):
            return args.handler(spark, args)
    except mart_tests.QualityGateError as error:
        print(error, file=sys.stderr)
        return EXIT_TESTS_FAILED
    except (ParameterError, *unusable) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT
    except AnalysisException as error:
        # The first line names the mistake; the rest is the query plan.
        print(str(error).strip().splitlines()[0], file=sys.stderr)
        return EXIT_BAD_INPUT
