"""The command line: ``python -m meterlake <command>``, or ``__main__.py`` under ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.errors import MeterlakeError, MissingInputError
from meterlake.jobs import batch_run, maintenance, modelling, reporting
from meterlake.jobs.ingestion import ingest_csv_files, quarantine_rejects
from meterlake.models.fares import FareModel, compute_daily_error
from meterlake.models.segments import SegmentModel, build_segment_cohort
from meterlake.operators.cleaning import Bounds
from meterlake.operators.enrichment import prepare
from meterlake.operators.explore import query_trips
from meterlake.operators.quality import cleaning_funnel
from meterlake.operators.reports import REVENUE_BY_PAYMENT
from meterlake.plans import (
    batch,
    estimates,
    fares,
    ingestion,
    quality,
    reports,
    segments,
    streams,
    trends,
    zones,
)
from meterlake.session import build_session
from meterlake.sources.deliveries import load_delivery, read_parquet_trips
from meterlake.sources.files import encode_path_segment
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.store import ROWS_PER_FILE, TripStore
from meterlake.streaming import corrected_revenue, live_reports, loading, scoring
from meterlake.streaming.runner import (
    StreamJob,
    finish,
    read_message_stream,
    read_csv_line_stream,
)

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        batch,
        estimates,
        fares,
        ingestion,
        quality,
        reports,
        segments,
        streams,
        trends,
        zones,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# The streaming jobs, each with the further option that it needs.
STREAM_JOBS = {
    "store": "store",
    "corrections": "store",
    "csv-files": "store",
    "distinct-trips": None,
    "revenue": None,
    "corrected-revenue": None,
    "zone-demand": None,
    "borough-speed": "zones",
    "cleaning-monitor": None,
    "fare-scoring": "model",
    "segment-refresh": "model",
}


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a delivery, save the reports and train both models."""
    return batch_run.run_batch(
        spark, args.parquet, args.csv, args.output, _bounds_from_args(args)
    )


def update(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of messages into a finished run, and refresh its reports."""
    batch_run.update_run(
        read_parquet_trips(spark, args.messages), args.name, args.output
    )


def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain a run's fare model with later messages, and keep the better model in service."""
    trips, messages = (
        read_parquet_trips(spark, path) for path in (args.trips, args.messages)
    )
    return modelling.retrain_fare_model(trips, messages, args.cut_off, args.output)


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine the trips that cleaning would remove from a delivery, and count them by rule."""
    raw = load_delivery(spark, args.parquet, args.csv).trips
    quarantine_rejects(raw, args.quarantine, _bounds_from_args(args))
    return cleaning_funnel(raw, _bounds_from_args(args))


def append(spark: SparkSession, args: Arguments) -> None:
    """Add a delivery to the store, unless one of that name is already there."""
    TripStore(spark, args.store).append(
        prepare(_ingest_raw_trips(spark, args, args.name), _bounds_from_args(args)),
        args.name,
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge new, corrected and voided trips into the store."""
    messages = read_parquet_trips(spark, args.messages)
    maintenance.merge_corrections(
        TripStore(spark, args.store), messages, args.quarantine
    )


def reload(spark: SparkSession, args: Arguments) -> None:
    """Build a range of stored days anew from a delivery."""
    raw = _ingest_raw_trips(spark, args, f"reload-{args.first}-{args.last}")
    maintenance.reload_days(
        TripStore(spark, args.store),
        raw,
        args.first,
        args.last,
        _bounds_from_args(args),
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring each stored day to the fewest files."""
    return maintenance.compact_store(
        TripStore(spark, args.store, args.rows_per_file)
    ).sort("pickup_date")


def report(spark: SparkSession, args: Arguments) -> None:
    """Save the seven reports over the stored trips."""
    reporting.save_reports(
        _read_stored_trips(spark, args), ReportFolder(spark, args.output)
    )


def charts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reshape saved reports into the series that the charts plot."""
    folder = ReportFolder(spark, args.reports)
    return (
        modelling.segment_chart_data(folder)
        if args.segments
        else reporting.chart_data(folder)
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Track a saved fare model's daily error on a later delivery."""
    return compute_daily_error(
        FareModel.load(spark, args.model), _load_prepared_trips(spark, args)
    ).sort("pickup_date")


def segment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign a later delivery's trips to saved segments."""
    return SegmentModel.load(spark, args.model).assign(
        build_segment_cohort(_load_prepared_trips(spark, args), "trip_id")
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a statement in which taxi_trips stands for the stored trips."""
    return query_trips(_read_stored_trips(spark, args), args.statement)


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn CSV files into typed Parquet records and a quarantine of damaged lines."""
    return ingest_csv_files(spark, args.csv, args.output).groupBy("status").count()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    finish(*_start_stream(StreamJob(spark, args.output, args.interval), args))


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of tables."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Clean, store, report on and model taxi trips."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default what spark-submit sets"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str, **options) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **options
        )
        subparser.set_defaults(action=action)
        for name in paths:
            subparser.add_argument(f"--{name}", required=True, metavar="PATH")
        return subparser

    _add_input_args(command(run, "output"))
    command(update, "messages", "output").add_argument(
        "--name", required=True, help="identifies the delivery"
    )
    command(retrain, "trips", "messages", "output").add_argument(
        "--cut-off",
        required=True,
        type=datetime.fromisoformat,
        help="messages from then on are the test set",
    )
    _add_input_args(command(check, "quarantine"))
    _add_input_args(command(append, "store")).add_argument(
        "--name", required=True, help="identifies the delivery"
    )
    command(merge, "store", "messages", "quarantine")
    _add_date_range_args(_add_input_args(command(reload, "store")), required=True)
    command(compact, "store").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )
    _add_date_range_args(command(report, "store", "output"))
    command(charts, "reports").add_argument(
        "--segments", action="store_true", help="the segment chart instead"
    )
    _add_input_args(command(score, "model"))
    _add_input_args(command(segment, "model"))
    _add_date_range_args(command(sql, "store")).add_argument("statement")
    command(ingest, "csv", "output")

    streaming = command(stream, "source", "output")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what is there and end",
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        metavar="COUNT",
        help="by default, all that are waiting",
    )
    for name in ("store", "zones", "model"):
        users = ", ".join(job for job, needed in STREAM_JOBS.items() if needed == name)
        streaming.add_argument(f"--{name}", metavar="PATH", help=f"for {users}")

    listing = "\n".join(
        f"  {name:32}{function.__doc__}" for name, function in QUERIES.items()
    )
    named = command(
        query,
        "data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    named.add_argument("name", choices=QUERIES, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "first", None) and args.last and args.first > args.last:
        parser.error("--first must not lie after --last")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        result = args.action(build_session(args.master), args)
    except (MeterlakeError, AnalysisException) as error:
        print(f"meterlake: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _add_input_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--parquet", metavar="PATH", help="the delivery as Parquet")
    parser.add_argument(
        "--csv", metavar="PATH", help="the delivery as CSV, read if there is no Parquet"
    )
    parser.add_argument(
        "--max-distance", type=float, default=Bounds.max_distance, metavar="MILES"
    )
    parser.add_argument(
        "--max-amount", type=float, default=Bounds.max_amount, metavar="DOLLARS"
    )
    parser.add_argument(
        "--max-passengers", type=float, default=Bounds.max_passengers, metavar="COUNT"
    )
    return parser


def _add_date_range_args(
    parser: argparse.ArgumentParser, required: bool = False
) -> argparse.ArgumentParser:
    for name in ("first", "last"):
        parser.add_argument(
            f"--{name}",
            type=date.fromisoformat,
            required=required,
            help=f"the {name} pickup date",
        )
    return parser


def _bounds_from_args(args: Arguments) -> Bounds:
    return Bounds(args.max_distance, args.max_amount, args.max_passengers)


def _ingest_raw_trips(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    """The raw trips of a delivery to the store, inside which its damaged lines are set aside."""
    delivery = load_delivery(spark, args.parquet, args.csv)
    delivery.set_aside_damaged(
        f"{args.store}/_damaged_lines/{encode_path_segment(name)}"
    )
    return delivery.trips


def _load_prepared_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return prepare(
        load_delivery(spark, args.parquet, args.csv).trips, _bounds_from_args(args)
    )


def _read_stored_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return TripStore(spark, args.store).read_range(args.first, args.last)


def _start_stream(job: StreamJob, args: Arguments) -> list[StreamingQuery]:
    spark, needed = job.spark, STREAM_JOBS[args.job]
    if needed and not getattr(args, needed):
        raise MissingInputError(f"The job {args.job} needs --{needed}")
    if args.job == "csv-files":
        lines = read_csv_line_stream(spark, args.source, args.files_per_batch)
        return [
            loading.start_csv_ingestion_stream(lines, job, TripStore(spark, args.store))
        ]
    feed = read_message_stream(spark, args.source, files_per_batch=args.files_per_batch)
    starts = {
        "store": lambda: [
            loading.start_store_append_stream(feed, job, TripStore(spark, args.store))
        ],
        "corrections": lambda: [
            loading.start_store_merge_stream(feed, job, TripStore(spark, args.store))
        ],
        "distinct-trips": lambda: [loading.start_distinct_trips(feed, job)],
        "revenue": lambda: [live_reports.start_report(feed, job, REVENUE_BY_PAYMENT)],
        "corrected-revenue": lambda: [
            corrected_revenue.start_corrected_revenue(feed, job)
        ],
        "zone-demand": lambda: [
            live_reports.start_zone_demand(feed, job),
            live_reports.start_late_trips(feed, job),
        ],
        "borough-speed": lambda: [
            live_reports.start_borough_speed(feed, job, spark.read.parquet(args.zones))
        ],
        "cleaning-monitor": lambda: [live_reports.start_cleaning_monitor(feed, job)],
        "fare-scoring": lambda: [
            scoring.start_fare_scoring(feed, job, FareModel.load(spark, args.model))
        ],
        "segment-refresh": lambda: [
            scoring.start_segment_refresh(
                feed, job, SegmentModel.load(spark, args.model)
            )
        ],
    }
    return starts[args.job]()
