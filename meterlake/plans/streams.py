"""Streaming jobs that run until the feed table is fully processed. Each function returns its job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.models.fares import FareModel, train_fare_model
from meterlake.models.segments import fit_segments
from meterlake.operators.frames import project
from meterlake.operators.reports import REVENUE_BY_PAYMENT
from meterlake.plans.definitions import (
    ENRICHED_FEED,
    IS_VALID,
    LATEST_MESSAGES,
    mean,
    ratio_sql,
    total,
    valid_trips_sql,
)
from meterlake.schema import DROPOFF, PICKUP
from meterlake.sources.store import TripStore
from meterlake.sources.tables import enriched_trips, read_table, table_path
from meterlake.streaming import corrected_revenue, live_reports, loading, scoring
from meterlake.streaming.runner import StreamJob, finish, read_message_stream
from meterlake.workspace import make_unique_path

_FILES_PER_BATCH = 1000

_STORED_COLUMNS = (
    "message_id",
    "trip_id",
    "pickup_date",
    "pickup_hour",
    "total_amount",
    "ratecodeid",
    "store_and_fwd_flag",
    "trip_duration_min",
    "fare_per_mile",
    "avg_speed_mph",
    "trip_type",
    "time_of_day",
    "day_type",
    "payment_description",
)
_RECORD_COLUMNS = (
    "trip_id",
    "vendorid",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "payment_type",
    "total_amount",
)
_ON_TIME = "epoch_us(received_at) - epoch_us(pickup_datetime) BETWEEN 0 AND 7200000000"


def stream_enriched_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming trips and append them to a trip store."""
    feed, job = _create_feed_and_job(spark, data_dir)
    store = TripStore(spark, job.path("trips"))
    finish(loading.start_store_append_stream(feed, job, store))
    return project(store.read(), *_STORED_COLUMNS)


STREAM_ENRICHED_STORE_SQL = f"SELECT {', '.join(_STORED_COLUMNS)} FROM {ENRICHED_FEED}"


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trip records so that re-sent records are stored only once."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(loading.start_distinct_trips(feed, job))
    return project(loading.read_distinct_trips(job), *_RECORD_COLUMNS)


STREAM_DISTINCT_TRIPS_SQL = f"""
SELECT {", ".join(_RECORD_COLUMNS)} FROM (SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM {valid_trips_sql("trip_feed")})
"""


def stream_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the report of revenue by payment method as trips arrive."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(live_reports.start_report(feed, job, REVENUE_BY_PAYMENT))
    return live_reports.read_current_report(job, REVENUE_BY_PAYMENT).drop(
        "sort_position"
    )


STREAM_REVENUE_BY_PAYMENT_SQL = f"""
SELECT payment_description, count(*) AS trip_count, {total("total_amount")} AS total_revenue,
       {mean("total_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance
FROM {ENRICHED_FEED} GROUP BY payment_description
"""


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per pickup zone in hourly tumbling windows and route late trips to a separate output."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(
        live_reports.start_zone_demand(feed, job),
        live_reports.start_late_trips(feed, job),
    )
    return live_reports.read_zone_demand(job)


STREAM_HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, pulocationid, count(*) AS trip_count,
       {total("total_amount")} AS total_revenue, {mean("trip_distance")} AS avg_distance
FROM {ENRICHED_FEED} WHERE {_ON_TIME} GROUP BY window_start, pulocationid
"""


def stream_borough_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed of incoming trips per borough in 30-minute sliding windows."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(
        live_reports.start_borough_speed(
            feed, job, read_table(spark, data_dir, "zones")
        )
    )
    return live_reports.read_borough_speed(job)


STREAM_BOROUGH_SPEED_SQL = f"""
SELECT window_start, borough, count(*) AS trip_count, avg(avg_speed_mph) AS avg_speed
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, pickup_datetime) - to_minutes(unnest([0, 10, 20])) AS window_start
      FROM {ENRICHED_FEED} LEFT JOIN zones ON pulocationid = locationid
      WHERE {_ON_TIME} AND avg_speed_mph > 0 AND avg_speed_mph < 100)
GROUP BY window_start, borough
"""


def stream_cleaning_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly percentage of incoming trips removed by cleaning."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(live_reports.start_cleaning_monitor(feed, job))
    return live_reports.read_cleaning_monitor(job)


STREAM_CLEANING_MONITOR_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS raw_count,
       count(*) FILTER ({IS_VALID}) AS clean_count, raw_count - clean_count AS removed_count,
       {ratio_sql("100 * removed_count", "raw_count", 1)} AS removed_pct
FROM trip_feed GROUP BY window_start
"""


def stream_corrected_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue as corrections replace, re-date or void previously counted trips."""
    feed, job = _create_feed_and_job(spark, data_dir)
    finish(corrected_revenue.start_corrected_revenue(feed, job))
    return corrected_revenue.read_corrected_revenue(job)


STREAM_CORRECTED_DAILY_REVENUE_SQL = f"""
SELECT {PICKUP}::DATE AS pickup_date, count(*) AS trip_count, count(*) FILTER (messages > 1) AS resent_trips,
       {total("total_amount")} AS daily_revenue
FROM {valid_trips_sql(LATEST_MESSAGES)} GROUP BY pickup_date
"""


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fare model, then load it to predict each incoming trip's total amount."""
    feed, job = _create_feed_and_job(spark, data_dir)
    train_fare_model(enriched_trips(spark, data_dir)).save(job.path("fare_model"))
    finish(
        scoring.start_fare_scoring(
            feed, job, FareModel.load(spark, job.path("fare_model"))
        )
    )
    return scoring.read_scored_trips(job)


def stream_segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments, then update their centroids from incoming trips, decaying the weight of older trips."""
    feed, job = _create_feed_and_job(spark, data_dir, ordered=True)
    finish(
        scoring.start_segment_refresh(
            feed, job, fit_segments(enriched_trips(spark, data_dir))
        )
    )
    return scoring.read_current_segments(job)


def _create_feed_and_job(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> tuple[DataFrame, StreamJob]:
    """Create the feed stream and a job with a unique working directory.

    The feed files are not sorted by arrival time, so jobs that depend on arrival order set
    ``ordered`` to read all files in a single micro-batch.
    """
    feed = read_message_stream(
        spark,
        table_path(data_dir, "trip_feed"),
        files_per_batch=None if ordered else _FILES_PER_BATCH,
    )
    return feed, StreamJob(spark, make_unique_path(spark, "stream"))
