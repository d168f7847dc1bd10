"""Command-line interface: ``python -m flagfall <command>``. Each command runs as one Spark application."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.control.stages import STAGES
from flagfall.months import Month
from flagfall.plans import reconcile
from flagfall.plans.catch_up import catch_up
from flagfall.plans.lake import FORMATS, LAYERS, Lake
from flagfall.plans.recovery import resume
from flagfall.plans.refresh import refresh, revise_zones, run_month
from flagfall.plans.retention import find_expired_paths
from flagfall.plans.run import VERSION, DataQualityError, RunContext
from flagfall.plans.unify import unify
from flagfall.profiling import downloads, drift
from flagfall.profiling.volume import write_volume_report
from flagfall.queries.catalog import get_jobs
from flagfall.queries.control import START_YEAR
from flagfall.schemas import SERVICES
from flagfall.session import build_session
from flagfall.sources.files import normalize_root
from flagfall.sources.mirror import read_mirror
from flagfall.sources.zone_csv import scan_zone_csv

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Views for the audit command. Each takes the file profiles, source folder and service.
AUDIT_VIEWS = {
    "columns": lambda files, *_: downloads.schema_audit(files).orderBy(
        "column_name", "dataset"
    ),
    "types": drift.type_matrix,
    "presence": drift.presence_matrix,
    "drift": lambda files, *_: drift.type_drift(files).drop("lake_root"),
    "signatures": lambda files, *_: drift.schema_signatures(files, "file").drop(
        "lake_root"
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on a data quality failure, or 2 for invalid arguments or inputs."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
    except DataQualityError as failure:
        print(f"stopped: {failure}", file=sys.stderr)
        return 1
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build or rebuild a lake from all the files in a folder, and reconcile its tables."""
    publication = read_mirror(spark, args.source)
    scope = {
        "services": args.services,
        "months": args.months,
        "formats": dict(args.format),
    }
    return reconcile.table_totals(
        refresh(spark, args.lake, publication, **scope, **_settings(args))
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new months, and rebuild outdated, republished or unfinished ones. This is the command to schedule."""
    publication = read_mirror(spark, args.source)
    lake = Lake(spark, args.lake, formats=dict(args.format))
    scope = {
        "services": args.services or SERVICES,
        "start_year": args.start_year,
        "end": args.end,
    }
    return catch_up(lake, publication, **scope, **_settings(args)).drop("lake_root")


def _month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one month of one service or of both through all stages, or through some."""
    publication = read_mirror(spark, args.source) if args.source else None
    services = SERVICES if args.service == "both" else args.service
    scope = {
        "publication": publication,
        "stages": args.stages,
        "formats": dict(args.format),
    }
    run_month(
        spark, args.lake, services, args.year, args.month, **scope, **_settings(args)
    )


def _zones(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry a revised zone lookup into all of gold, and show what changed per pickup zone."""
    lookup = scan_zone_csv(spark, args.lookup, datetime.now(UTC))
    return revise_zones(RunContext(Lake(spark, args.lake), **_settings(args)), lookup)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the months that an interrupted run left behind."""
    context = RunContext(Lake(spark, args.lake), **_settings(args))
    resume(context)
    unify(context)


def _test(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the data tests over everything that a lake holds. With --warn, list them even if some fail."""
    results = reconcile.run_data_tests(
        RunContext(Lake(spark, args.lake), **_settings(args))
    )
    return results.orderBy("passed", "table_name", "test_name", "column_name")


def _violations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows or values that fail one data test."""
    return reconcile.violations(
        Lake(spark, args.lake), args.table, args.test, args.column
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over a lake's tables, such as trips, daily or silver_yellow."""
    Lake(spark, args.lake).register_views()
    return spark.sql(args.query)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths that retention no longer keeps, one per line. Nothing is deleted."""
    for path in find_expired_paths(Lake(spark, args.lake), datetime.now(UTC)):
        print(path)


def _schemas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the type of every column in each month that a lake has landed for a service."""
    lake = Lake(spark, args.lake)
    build_matrix = drift.presence_matrix if args.presence else drift.type_matrix
    return build_matrix(
        drift.file_schemas(lake.source_current.read()), lake.name, args.service
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Inspect a service's downloaded files for missing columns and type drift, without loading them."""
    files = downloads.profile_downloaded_files(spark, args.source).filter(
        f"service = '{args.service}'"
    )
    return AUDIT_VIEWS[args.view](files, normalize_root(args.source), args.service)


def _volume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the volume report of the files in a folder, and show its overview."""
    return write_volume_report(read_mirror(spark, args.source), args.report)[
        "overview"
    ].read()


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job over a folder of input tables."""
    return get_jobs()[args.name](spark, args.tables)


def _settings(args: argparse.Namespace) -> dict[str, object]:
    return {"version": args.version, "blocking": not args.warn}


def _build_parser() -> argparse.ArgumentParser:
    common, lake, source, run, layout = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    common.add_argument("--rows", type=int, default=100, help="how many rows to show")
    lake.add_argument("lake", help="root folder of the lake")
    source.add_argument(
        "source", help="folder of downloaded monthly files and the zone lookup"
    )
    run.add_argument(
        "--version", default=VERSION, help="transformation version to record"
    )
    run.add_argument(
        "--warn", action="store_true", help="report failed data tests and carry on"
    )
    format_help = f"store a new layer ({', '.join(LAYERS)}) as {' or '.join(FORMATS)}"
    layout.add_argument(
        "--format",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "FORMAT"),
        help=format_help,
    )

    parser = argparse.ArgumentParser(
        prog="flagfall", description="A Spark lakehouse for monthly taxi trip files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[*parents, common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("refresh", _refresh, lake, source, run, layout)
    subparser.add_argument("--services", nargs="+", choices=SERVICES)
    subparser.add_argument("--months", nargs="+", type=Month.parse, metavar="YYYY-MM")

    subparser = add_command("catch-up", _catch_up, lake, source, run, layout)
    subparser.add_argument("--services", nargs="+", choices=SERVICES)
    subparser.add_argument("--start-year", type=int, default=START_YEAR)
    subparser.add_argument(
        "--end",
        type=Month.parse,
        default=f"{datetime.now(UTC):%Y-%m}",
        metavar="YYYY-MM",
    )

    subparser = add_command("month", _month, lake, run, layout)
    subparser.add_argument("service", choices=(*SERVICES, "both"))
    subparser.add_argument("year", type=int)
    subparser.add_argument("month", type=int, choices=range(1, 13), metavar="month")
    subparser.add_argument(
        "--source", help="folder of downloaded files; ingestion needs it"
    )
    subparser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)

    add_command("zones", _zones, lake, run).add_argument(
        "lookup", help="the revised CSV file"
    )
    add_command("resume", _resume, lake, run)
    add_command("test", _test, lake, run)
    subparser = add_command("violations", _violations, lake)
    for name in ("table", "test", "column"):
        subparser.add_argument(name)
    add_command("sql", _sql, lake).add_argument("query")
    add_command("expired", _expired, lake)

    subparser = add_command("schemas", _schemas, lake)
    subparser.add_argument("service", choices=SERVICES)
    subparser.add_argument(
        "--presence",
        action="store_true",
        help="show true or false in place of the types",
    )
    subparser = add_command("audit", _audit, source)
    subparser.add_argument("service", choices=SERVICES)
    subparser.add_argument("--view", choices=AUDIT_VIEWS, default="columns")
    add_command("volume", _volume, source).add_argument(
        "report", help="folder for the report's tables"
    )

    subparser = add_command("job", _job)
    subparser.add_argument(
        "name", choices=sorted(get_jobs()), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("tables", help="folder of input tables")
    return parser
