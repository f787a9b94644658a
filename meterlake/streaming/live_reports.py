"""Streaming reports, updated as trips arrive. Re-sent and corrected messages are counted without deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.times import ntz_to_utc
from meterlake.operators.cleaning import is_valid
from meterlake.operators.enrichment import PLAUSIBLE_SPEED, prepare
from meterlake.operators.frames import (
    aggregate,
    with_pushdown_barrier,
    project,
    with_columns,
)
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.quality import REMOVED_PCT
from meterlake.operators.reports import Report
from meterlake.operators.totals import (
    MEAN_DISTANCE,
    REVENUE,
    TOTAL_AGGREGATES,
    aggregate_trip_totals,
)
from meterlake.schema import PICKUP
from meterlake.sources.report_files import ReportFolder
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.sinks import (
    read_windows,
    create_report_sink,
    create_table_sink,
    create_window_sink,
)

ZONE_DEMAND = "zone_demand"
LATE_TRIPS = "late_trips"
BOROUGH_SPEED = "borough_speed"
CLEANING_MONITOR = "cleaning_monitor"

# A trip is on time if it is received within this many minutes after pickup. This depends only on
# the message itself, so it is unaffected by batch boundaries or other messages.
MAX_DELAY_MINUTES = 120
ON_TIME = (
    f"received_at BETWEEN {PICKUP} AND {PICKUP} + INTERVAL {MAX_DELAY_MINUTES} MINUTES"
)


def start_report(messages: DataFrame, job: StreamJob, report: Report) -> StreamingQuery:
    """Refresh and save a standard report after each micro-batch."""
    sink = create_report_sink(
        aggregate_trip_totals(prepare(messages), report.key),
        report,
        ReportFolder(job.spark, job.folder),
    )
    return job.start_aggregation(report.name, sink, busy_groups=7)


def read_current_report(job: StreamJob, report: Report) -> DataFrame:
    """Read the most recently saved version of a standard report."""
    return ReportFolder(job.spark, job.folder).read(report.name, report.schema)


def start_zone_demand(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Aggregate the count, revenue and mean distance of on-time trips per pickup zone and hourly window."""
    columns = ["pickup_datetime", "pulocationid", "total_amount", "trip_distance"]
    windowed = _assign_windows(
        prepare(messages.filter(ON_TIME)).select(columns), minutes=60, every=60
    )
    metrics = {
        "trip_count": "trip_count",
        "total_revenue": REVENUE,
        "avg_distance": MEAN_DISTANCE,
    }
    aggregator = _make_window_aggregator(
        "pulocationid", "trip_count", "amount_sum", "distance_sum"
    )
    return job.start(
        ZONE_DEMAND,
        create_window_sink(
            windowed, job.path(ZONE_DEMAND), aggregator, metrics, ["pulocationid"]
        ),
    )


def read_zone_demand(job: StreamJob) -> DataFrame:
    """Read the current demand per zone and hour, including the most recent hours."""
    schema = "pulocationid bigint, trip_count bigint, total_revenue double, avg_distance double"
    return read_windows(job, ZONE_DEMAND, schema)


def start_late_trips(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Write valid trips that are not on time, and so are excluded from windowed reports, to a separate table."""
    return job.start(
        LATE_TRIPS,
        create_table_sink(
            prepare(messages.filter(f"NOT {ON_TIME}")), job.path(LATE_TRIPS)
        ),
    )


def start_borough_speed(
    messages: DataFrame, job: StreamJob, zones: DataFrame
) -> StreamingQuery:
    """Average the plausible speeds of on-time trips per borough, in 30-minute windows sliding every 10 minutes."""
    boroughs = broadcast_if_small(project(zones, "borough", pulocationid="locationid"))
    speeds = project(
        prepare(messages.filter(ON_TIME)),
        "pickup_datetime",
        "pulocationid",
        "avg_speed_mph",
    )
    borough_speeds = (
        with_pushdown_barrier(speeds)
        .filter(PLAUSIBLE_SPEED)
        .join(boroughs, "pulocationid", "left")
    )
    windowed = _assign_windows(borough_speeds, minutes=30, every=10)
    metrics = {
        "trip_count": "speed_count",
        "avg_speed": "double(speed_sum) / speed_count",
    }
    aggregator = _make_window_aggregator("borough", "speed_count", "speed_sum")
    return job.start(
        BOROUGH_SPEED,
        create_window_sink(
            windowed, job.path(BOROUGH_SPEED), aggregator, metrics, ["borough"]
        ),
    )


def read_borough_speed(job: StreamJob) -> DataFrame:
    """Read the current mean speed per borough and window, including the most recent windows."""
    return read_windows(
        job, BOROUGH_SPEED, "borough string, trip_count bigint, avg_speed double"
    )


def start_cleaning_monitor(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Count the messages that pass and fail the cleaning rules per hour of receipt."""
    flagged = project(
        messages, received=ntz_to_utc("received_at"), valid=is_valid(messages)
    )
    windowed = project(
        flagged, "valid", window_start="window(received, '1 hour').start"
    )
    counts = {name: name for name in ("raw_count", "clean_count")}
    metrics = {
        **counts,
        "removed_count": "raw_count - clean_count",
        "removed_pct": REMOVED_PCT,
    }

    def count_messages(df: DataFrame) -> DataFrame:
        return aggregate(
            df, "window_start", raw_count="count(*)", clean_count="count_if(valid)"
        )

    return job.start(
        CLEANING_MONITOR,
        create_window_sink(
            windowed, job.path(CLEANING_MONITOR), count_messages, metrics
        ),
    )


def read_cleaning_monitor(job: StreamJob) -> DataFrame:
    """Read the current hourly cleaning counts."""
    schema = (
        "raw_count bigint, clean_count bigint, removed_count bigint, removed_pct double"
    )
    return read_windows(job, CLEANING_MONITOR, schema)


def _assign_windows(trips: DataFrame, minutes: int, every: int) -> DataFrame:
    """Return one row per trip for each window that contains its pickup time."""
    return with_columns(
        trips,
        window_start=f"window(pickup_datetime, '{minutes} minutes', '{every} minutes').start",
    )


def _make_window_aggregator(
    group_key: str, *agg_names: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda trips: aggregate(
        trips,
        "window_start",
        group_key,
        **{name: TOTAL_AGGREGATES[name] for name in agg_names},
    )
