"""Daily and hourly revenue and demand trends."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import demand, revenue
from meterlake.plans.definitions import ENRICHED_TRIPS, VALID_TRIPS, decimal_sql, total
from meterlake.sources.tables import enriched_trips, read_raw_trips


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with month-to-date and rolling 7-day totals, plus the revenue seven days earlier."""
    return revenue.daily_revenue_trend(enriched_trips(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
WITH days AS (SELECT pickup_date AS day, count(*) AS trip_count, sum({decimal_sql("total_amount")}) AS amount
              FROM {ENRICHED_TRIPS} GROUP BY day)
SELECT day AS pickup_date, trip_count, round(amount, 2)::DOUBLE AS daily_revenue,
       (SELECT round(sum(amount), 2)::DOUBLE FROM days WHERE day BETWEEN date_trunc('month', d.day) AND d.day)
           AS month_to_date_revenue,
       (SELECT round(sum(amount), 2)::DOUBLE FROM days WHERE day BETWEEN d.day - 6 AND d.day) AS revenue_7d,
       (SELECT round(sum(amount), 2)::DOUBLE FROM days WHERE day = d.day - 7) AS week_before_revenue
FROM days d
"""


def repeated_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts and revenue before and after removing exact duplicates."""
    return revenue.deduplicated_trip_revenue(read_raw_trips(spark, data_dir))


REPEATED_TRIP_REVENUE_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, sum(copies)::BIGINT AS trip_count, count(*) AS distinct_count,
       max(copies) AS max_copies, round(sum({decimal_sql("total_amount")} * copies), 2)::DOUBLE AS total_revenue,
       {total("total_amount")} AS distinct_revenue
FROM (SELECT *, count(*) AS copies FROM {VALID_TRIPS} GROUP BY ALL) GROUP BY pickup_date
"""


def reversed_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of reversed trips."""
    return revenue.reversed_trip_revenue(read_raw_trips(spark, data_dir))


_RIDE_KEY = "row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount))"
_NUMBERED_RIDES = (
    f"*, {_RIDE_KEY}::VARCHAR AS ride, row_number() OVER (PARTITION BY ride) AS nth"
)

REVERSED_TRIP_REVENUE_SQL = f"""
SELECT t.tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, count(r.total_amount) AS reversed_count,
       {total("t.total_amount")} AS gross_revenue,
       {total("if(r.total_amount IS NULL, t.total_amount, 0)")} AS net_revenue
FROM (SELECT {_NUMBERED_RIDES} FROM {VALID_TRIPS}) t
     LEFT JOIN (SELECT {_NUMBERED_RIDES} FROM trips WHERE total_amount < 0) r USING (ride, nth)
GROUP BY pickup_date
"""


def weekend_effect_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-day trip counts and revenue between weekends and weekdays."""
    return demand.weekend_effect_per_day(enriched_trips(spark, data_dir))


WEEKEND_EFFECT_PER_DAY_SQL = f"""
SELECT day_type, count(*) AS day_count, sum(n)::BIGINT AS trip_count, avg(n) AS trips_per_day,
       median(n) AS median_daily_trips, avg(amount) AS revenue_per_day, sum(amount) / sum(n) AS avg_fare
FROM (SELECT day_type, pickup_date, count(*) AS n, sum(total_amount) AS amount FROM {ENRICHED_TRIPS} GROUP BY ALL)
GROUP BY day_type
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and average fare for every day of week and hour, including those with no trips."""
    return demand.weekday_hour_demand(enriched_trips(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT pickup_weekday, pickup_hour, count(total_amount) AS trip_count, avg(total_amount) AS avg_fare,
       count(total_amount) / nullif(sum(count(total_amount)) OVER (PARTITION BY pickup_weekday), 0) AS share_of_weekday
FROM (SELECT weekday::INT AS pickup_weekday, unnest(range(24))::INT AS pickup_hour FROM range(1, 8) week(weekday))
     LEFT JOIN {ENRICHED_TRIPS} USING (pickup_weekday, pickup_hour)
GROUP BY pickup_weekday, pickup_hour
"""


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AM and PM peak hours for each day."""
    return demand.daily_peak_hours(enriched_trips(spark, data_dir))


DAILY_PEAK_HOURS_SQL = f"""
SELECT pickup_date, if(pickup_hour < 12, 'AM', 'PM') AS day_half, pickup_hour AS peak_hour, n AS peak_trips,
       sum(n) OVER (PARTITION BY pickup_date)::BIGINT AS day_trips, n / day_trips AS peak_share
FROM (SELECT pickup_date, pickup_hour, count(*) AS n FROM {ENRICHED_TRIPS} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY pickup_date, day_half ORDER BY n DESC, pickup_hour) = 1
"""
