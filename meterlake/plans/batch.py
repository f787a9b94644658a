"""Queries for the end-to-end batch job and the partitioned trip store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql_text import literal
from meterlake.jobs.batch_run import run_batch
from meterlake.jobs.maintenance import backfill, merge_corrections, reload_days
from meterlake.operators.cleaning import Bounds
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import project
from meterlake.operators.revenue import daily_revenue
from meterlake.plans.definitions import (
    ENRICHED_TRIPS,
    LATEST_MESSAGES,
    enriched_trips_sql,
    total,
)
from meterlake.plans.ingestion import ARCHIVE_IN_STANDARD_LAYOUT
from meterlake.sources.store import TripStore
from meterlake.sources.tables import enriched_trips, read_raw_trips, table_path
from meterlake.workspace import make_unique_path

FIRST_DAY = date(2023, 1, 9)
LAST_DAY = date(2023, 1, 15)


def trip_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips, save all reports, train both models, and list the saved tables."""
    return run_batch(
        spark,
        table_path(data_dir, "trips"),
        f"{data_dir}/trips.csv",
        make_unique_path(spark, "batch-run"),
    )


def enriched_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the trips, write them partitioned by pickup date, and read them back."""
    return _write_to_store(enriched_trips(spark, data_dir)).read()


ENRICHED_TRIP_STORE_SQL = f"SELECT * FROM {ENRICHED_TRIPS}"


def stored_date_range(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Store the trips, then read a date range using partition pruning."""
    trips = _write_to_store(enriched_trips(spark, data_dir)).read_range(first, last)
    return project(
        trips,
        "trip_id",
        "pickup_date",
        "pickup_datetime",
        "trip_distance",
        "total_amount",
        "payment_description",
    )


STORED_DATE_RANGE_SQL = f"""
SELECT trip_id, pickup_date, pickup_datetime, trip_distance, total_amount, payment_description
FROM {ENRICHED_TRIPS} WHERE pickup_date BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'
"""


def store_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips, upsert the feed's new and corrected trips, delete voided ones, and read the result."""
    store = _write_to_store(enriched_trips(spark, data_dir))
    merge_corrections(
        store,
        read_raw_trips(spark, data_dir, "trip_feed"),
        make_unique_path(spark, "messages-without-id"),
    )
    return project(
        store.read(),
        "trip_id",
        "message_id",
        "pickup_date",
        "passenger_count",
        "total_amount",
        "fare_per_mile",
        "payment_description",
    )


STORE_UPSERT_CORRECTIONS_SQL = f"""
SELECT trip_id, message_id, pickup_date, passenger_count, total_amount, fare_per_mile, payment_description
FROM (SELECT * FROM {ENRICHED_TRIPS} ANTI JOIN trip_feed USING (trip_id)
      UNION ALL BY NAME
      SELECT * FROM {enriched_trips_sql(LATEST_MESSAGES)})
"""


def store_backfill_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips, backfill the legacy-schema archive, and read both back with a unified schema."""
    store = _write_to_store(enriched_trips(spark, data_dir))
    backfill(store, read_raw_trips(spark, data_dir, "trips_archive"), "archive")
    return store.read()


STORE_BACKFILL_LAYOUT_SQL = f"SELECT * FROM {enriched_trips_sql(f'(FROM trips UNION ALL BY NAME {ARCHIVE_IN_STANDARD_LAYOUT})')}"


def store_reload_days(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    bounds: Bounds = Bounds(max_amount=100.0),
) -> DataFrame:
    """Store the trips, reprocess a date range with the given cleaning bounds, and summarise every stored day."""
    raw_trips = read_raw_trips(spark, data_dir)
    store = _write_to_store(prepare(raw_trips))
    reload_days(store, raw_trips, first, last, bounds)
    in_range = f"pickup_date BETWEEN {literal(first)} AND {literal(last)}"
    return daily_revenue(
        store.read(), reloaded=in_range, max_fare="max(total_amount)"
    ).select("pickup_date", "reloaded", "trip_count", "max_fare", "total_revenue")


STORE_RELOAD_DAYS_SQL = f"""
SELECT pickup_date, pickup_date BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}' AS reloaded, count(*) AS trip_count,
       max(total_amount) AS max_fare, {total("total_amount")} AS total_revenue
FROM {ENRICHED_TRIPS} WHERE NOT reloaded OR total_amount <= 100 GROUP BY pickup_date
"""


def _write_to_store(trips: DataFrame) -> TripStore:
    store = TripStore(
        trips.sparkSession, make_unique_path(trips.sparkSession, "trip-store")
    )
    store.replace(trips)
    return store
