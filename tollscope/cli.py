"""Command-line interface. Run ``python -m tollscope --help`` for usage."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tollscope import queries
from tollscope.operators.file_quality import file_status, profile_files
from tollscope.plans.briefing import FleetBriefing
from tollscope.plans.deliveries import clean_file
from tollscope.plans.phased_audit import PHASES, PhasedAudit
from tollscope.plans.report import build_headline_metrics, build_report_metrics
from tollscope.plans.rollups import ZoneDayTable
from tollscope.runtime import build_session, create_small_dataframe
from tollscope.schemas import FILE_KEY_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFolder
from tollscope.sources.trip_files import list_fleet_months
from tollscope.sources.trip_store import TripStore
from tollscope.streaming.cleaning import CleanAndAudit, DistinctTrips, GhostBursts
from tollscope.streaming.feeds import read_response_stream
from tollscope.streaming.intake import follow_landing
from tollscope.streaming.monitors import DailyDemand, HourlyCompliance, SlidingSpeed
from tollscope.streaming.weather import PrecipitationUpsert

# Maps each streaming job name to its class and the DataFolder attributes it takes as static inputs.
STREAM_JOBS = {
    "clean": (CleanAndAudit, ()),
    "distinct": (DistinctTrips, ()),
    "bursts": (GhostBursts, ()),
    "compliance": (HourlyCompliance, ("toll_zone",)),
    "speed": (SlidingSpeed, ("toll_zone",)),
    "demand": (DailyDemand, ("zones", "weather")),
    "weather": (PrecipitationUpsert, ()),
}

Command = Callable[[SparkSession, argparse.Namespace, Settings], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tollscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.command(
        spark, args, dataclasses.replace(DEFAULT_SETTINGS, **dict(args.set))
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def _run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run one of the queries that `list` shows."""
    query = discover_queries()[args.query]
    options = {"output_dir": args.output, "settings": settings, "rebuild": args.rebuild}
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        args.data,
        **{name: value for name, value in options.items() if name in query_params},
    )


def _audit(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Audit a year's clean trips, from raw files to executive summary."""
    audit_cls = FleetBriefing if args.briefing else PhasedAudit
    return audit_cls(DataFolder(spark, args.data), args.output, settings).run(
        args.phase
    )


def _clean_file(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Split one trip file into clean trips and a ghost trip audit log."""
    return clean_file(spark, args.input, args.output, args.fleet, args.month, settings)


def _report(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Show report metrics from a folder of published results."""
    results = ResultFolder(spark, args.results)
    return (
        build_report_metrics(results) if args.full else build_headline_metrics(results)
    )


def _profile(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Count a data folder's trip files and rows per fleet and year."""
    files = DataFolder(spark, args.data).trip_files.readable()
    return profile_files(files.months_table(), files.read()).orderBy(
        "taxi_type", "file_year"
    )


def _status(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Show which months of the audit year are missing, processed or pending in a trip store."""
    expected = list_fleet_months(*settings.published_months(settings.audit_year))
    trips = DataFolder(spark, args.data).trip_files.among(expected).readable().read()
    processed = TripStore(spark, args.store).finished_table()
    return file_status(
        create_small_dataframe(spark, expected, FILE_KEY_SCHEMA), trips, processed
    ).orderBy(*FILE_KEY_SCHEMA)


def _zone_days(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge new monthly files into a table of trips per zone and day."""
    data = DataFolder(spark, args.data)
    table = ZoneDayTable(spark, args.table)
    table.merge(data.trip_files, data.toll_zone)
    return table.read()


def _stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Start or resume a streaming job on a landing folder."""
    job_cls, input_names = STREAM_JOBS[args.job]
    if input_names and not args.data:
        raise SystemExit(f"The {args.job} job needs --data")
    static_inputs = [
        getattr(DataFolder(spark, args.data), name) for name in input_names
    ]
    job = job_cls(spark, args.output, *static_inputs, settings)
    if job_cls is PrecipitationUpsert:
        job.start(
            read_response_stream(spark, args.landing, args.files_per_batch), args.every
        ).awaitTermination()
    else:
        follow_landing(
            job,
            args.landing,
            args.fleet,
            args.every,
            args.files_per_batch,
            args.state_partitions,
        )
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tollscope", description="Audit a road toll from taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *positional: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(command), description=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(
                argument, choices=choices.get(argument), metavar=argument
            )
        subparser.add_argument(
            "--set", action="append", default=[], type=_setting, metavar="SETTING=VALUE"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    run_parser = add_command(
        "run", _run, "query", "data", query=list(discover_queries())
    )
    run_parser.add_argument(
        "--output", help="folder for the files and tables that the query stores"
    )
    run_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="rebuild the weather store even if it is sound",
    )

    audit_parser = add_command("audit", _audit, "data", "output")
    audit_parser.add_argument(
        "--phase",
        nargs="+",
        type=_phase,
        choices=PHASES,
        default=PHASES,
        help="or 1 to 5",
    )
    audit_parser.add_argument(
        "--briefing",
        action="store_true",
        help="ingest all years and brief on each fleet",
    )

    clean_parser = add_command("clean-file", _clean_file, "input", "output")
    clean_parser.add_argument("--fleet", required=True, choices=FLEETS)
    clean_parser.add_argument("--month", required=True, type=_month, metavar="YYYY-MM")

    report_parser = add_command("report", _report, "results")
    report_parser.add_argument(
        "--full", action="store_true", help="list every figure, not just the headlines"
    )

    add_command("profile", _profile, "data")
    add_command("status", _status, "data", "store")
    add_command("zone-days", _zone_days, "data", "table")

    stream_parser = add_command(
        "stream", _stream, "job", "landing", "output", job=list(STREAM_JOBS)
    )
    stream_parser.add_argument("--data", help="data folder with the zones and weather")
    stream_parser.add_argument("--fleet", nargs="+", choices=FLEETS, default=FLEETS)
    stream_parser.add_argument(
        "--every", help='keep running, with a batch at an interval such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed at a job's first start"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _phase(text: str) -> str:
    return {str(number): phase for number, phase in enumerate(PHASES, start=1)}.get(
        text, text
    )


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _setting(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    defaults = dataclasses.asdict(DEFAULT_SETTINGS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(
            f"unknown setting {name!r}; expected one of {', '.join(defaults)}"
        )
    default = defaults[name]
    if name == "weather_site":
        return name, int(raw_value)
    if isinstance(default, tuple):
        return name, tuple(map(type(default[0]), raw_value.split(",")))
    return name, (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )
