"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import estimates
from meterlake.plans.definitions import VALID_TRIPS
from meterlake.sources.tables import enriched_trips


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of distance, duration, amount and speed by hour of day."""
    return estimates.estimate_hourly_quantiles(enriched_trips(spark, data_dir))


def approx_daily_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per day and over a trailing seven-day window."""
    return estimates.estimate_daily_distinct_routes(enriched_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of trips with a known route."""
    return estimates.frequent_routes(enriched_trips(spark, data_dir))


FREQUENT_ROUTES_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS est_trip_count, sum(count(*)) OVER ()::BIGINT AS routed_trips
FROM {VALID_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid QUALIFY 500 * count(*) >= routed_trips
"""


def sampled_trip_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trip type report from a 10% sample."""
    return estimates.estimate_trip_type_stats(enriched_trips(spark, data_dir))
