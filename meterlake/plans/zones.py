"""Metrics by pickup zone and route."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql_text import literal
from meterlake.models import demand
from meterlake.operators import zones
from meterlake.operators.cleaning import filter_valid_trips
from meterlake.plans.definitions import ENRICHED_TRIPS, VALID_TRIPS, mean, total
from meterlake.schema import PICKUP
from meterlake.sources.tables import enriched_trips, read_raw_trips, read_table
from meterlake.workspace import materialize

FORECAST_START = datetime(2023, 2, 1)


def zone_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue within each borough."""
    return zones.zone_revenue_share(
        enriched_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


ZONE_REVENUE_SHARE_SQL = f"""
SELECT *, total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY borough), 0) AS borough_share,
       rank() OVER (PARTITION BY borough ORDER BY total_revenue DESC)::INT AS borough_rank
FROM (SELECT pulocationid, borough, zone_name, count(*) AS trip_count, {total("total_amount")} AS total_revenue
      FROM {VALID_TRIPS} LEFT JOIN zones ON pulocationid = locationid GROUP BY ALL)
"""


def top_routes_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for the morning, afternoon, evening and night."""
    return zones.top_routes_by_time_of_day(
        enriched_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


TOP_ROUTES_BY_TIME_OF_DAY_SQL = f"""
SELECT time_of_day,
       row_number() OVER (PARTITION BY time_of_day ORDER BY count(*) DESC, pulocationid, dolocationid)::INT
           AS sort_position,
       pulocationid, dolocationid, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone, count(*) AS trip_count,
       {total("total_amount")} AS total_revenue, {mean("trip_distance")} AS avg_distance
FROM {ENRICHED_TRIPS} LEFT JOIN zones p ON pulocationid = p.locationid LEFT JOIN zones d ON dolocationid = d.locationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY time_of_day, pulocationid, dolocationid, pickup_zone, dropoff_zone QUALIFY sort_position <= 10
"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination borough, including the net flow for each pair."""
    return zones.borough_flows(
        enriched_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


BOROUGH_FLOWS_SQL = f"""
WITH flows AS (
    SELECT p.borough AS from_borough, d.borough AS to_borough, count(*) AS trip_count,
           {total("total_amount")} AS total_revenue, {mean("trip_duration_min")} AS avg_duration
    FROM {ENRICHED_TRIPS}
         LEFT JOIN zones p ON pulocationid = p.locationid LEFT JOIN zones d ON dolocationid = d.locationid
    GROUP BY from_borough, to_borough)
SELECT f.from_borough, f.to_borough, f.trip_count, f.trip_count - coalesce(back.trip_count, 0) AS surplus_trips,
       f.total_revenue, f.avg_duration
FROM flows f LEFT JOIN flows back
     ON f.from_borough IS NOT DISTINCT FROM back.to_borough AND f.to_borough IS NOT DISTINCT FROM back.from_borough
"""


def zone_rush_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average rush-hour and off-peak speeds for each pickup zone."""
    return zones.zone_rush_hour_slowdown(enriched_trips(spark, data_dir))


ZONE_RUSH_HOUR_SLOWDOWN_SQL = f"""
SELECT pulocationid, count(*) FILTER (rush) AS rush_trips, count(*) FILTER (NOT rush) AS offpeak_trips,
       avg(avg_speed_mph) FILTER (rush) AS rush_speed, avg(avg_speed_mph) FILTER (NOT rush) AS offpeak_speed,
       rush_speed / offpeak_speed AS speed_ratio
FROM (SELECT *, pickup_hour IN (7, 8, 9, 16, 17, 18) AS rush FROM {ENRICHED_TRIPS})
WHERE avg_speed_mph > 0 AND avg_speed_mph < 100 GROUP BY pulocationid
"""


def zone_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles for each pickup zone."""
    return zones.zone_fare_percentiles(enriched_trips(spark, data_dir))


ZONE_FARE_PERCENTILES_SQL = f"""
SELECT pulocationid, count(*) AS trip_count, quantile_cont(total_amount, 0.5) AS fare_p50,
       quantile_cont(total_amount, 0.9) AS fare_p90, quantile_cont(total_amount, 0.99) AS fare_p99
FROM {VALID_TRIPS} GROUP BY pulocationid
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose total amount exceeds twice the median for their route."""
    return zones.route_fare_outliers(enriched_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, pulocationid, dolocationid, total_amount, route_trips, route_median,
       total_amount / route_median AS fare_ratio
FROM {VALID_TRIPS}
     JOIN (SELECT pulocationid, dolocationid, count(*) AS route_trips,
                  list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS route_median
           FROM {VALID_TRIPS} GROUP BY pulocationid, dolocationid) USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND total_amount > 2 * route_median
"""


def zone_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each pickup zone and when it first occurred."""
    return zones.zone_peak_load(enriched_trips(spark, data_dir))


ZONE_PEAK_LOAD_SQL = f"""
WITH steps AS (SELECT pulocationid, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
                      unnest([1, -1]) AS step
               FROM {VALID_TRIPS}),
     loads AS (SELECT *, sum(step) OVER (PARTITION BY pulocationid ORDER BY moment)::BIGINT AS under_way FROM steps)
SELECT pulocationid, count(*) AS trip_count, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM loads WHERE step = 1 GROUP BY pulocationid
"""


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Materialize a one-week forecast of hourly pickups per zone and compare it with actuals from the feed."""
    historical_trips = filter_valid_trips(read_raw_trips(spark, data_dir)).filter(
        f"{PICKUP} < {literal(start)}"
    )
    history = materialize(
        demand.count_hourly_pickups(historical_trips), "hourly-pickups"
    )
    forecast = materialize(
        demand.forecast_demand(history, read_table(spark, data_dir, "zones"), start),
        "forecast",
    )
    actuals = demand.count_hourly_pickups(
        filter_valid_trips(read_raw_trips(spark, data_dir, "trip_feed"))
    )
    return demand.compare_forecast(forecast, history, actuals)
