"""Data quality queries for incoming trip data."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.ingestion import quarantine_rejects
from meterlake.operators import quality
from meterlake.operators.charges import CHARGES
from meterlake.operators.frames import project
from meterlake.plans.definitions import (
    ENRICHED_TRIPS,
    IS_VALID,
    charge,
    number,
    ratio_sql,
    total,
)
from meterlake.schema import DROPOFF, PICKUP
from meterlake.sources.tables import enriched_trips, read_raw_trips
from meterlake.workspace import make_unique_path


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips retained and removed by cleaning."""
    return quality.cleaning_summary(read_raw_trips(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
SELECT count(*) AS raw_count, count(*) FILTER ({IS_VALID}) AS clean_count, raw_count - clean_count AS removed_count,
       {ratio_sql("100 * removed_count", "raw_count", 1)} AS removed_pct
FROM trips
"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected trips with all their columns, and list the validation rules each one fails."""
    quarantined_trips = quarantine_rejects(
        read_raw_trips(spark, data_dir), make_unique_path(spark, "rejected-trips")
    )
    return project(
        quarantined_trips,
        "trip_id",
        PICKUP,
        DROPOFF,
        "trip_distance",
        "total_amount",
        "passenger_count",
        "failed_rules",
    )


REJECTED_TRIPS_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount, passenger_count,
       concat_ws(',',
           if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR miles IS NULL OR dollars IS NULL,
              'incomplete', NULL),
           if(miles <= 0 OR miles > 100, 'distance', NULL),
           if(dollars <= 0 OR dollars > 500, 'amount', NULL),
           if(riders > 0 AND riders <= 9, NULL, 'passengers'),
           if(tpep_pickup_datetime >= tpep_dropoff_datetime, 'time_order', NULL)) AS failed_rules
FROM (SELECT *, {number("trip_distance")} AS miles, {number("total_amount")} AS dollars,
             {number("passenger_count")} AS riders
      FROM trips)
WHERE failed_rules != ''
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips removed by each cleaning rule, applying the rules in order."""
    return quality.cleaning_funnel(read_raw_trips(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH steps(step_no, rule_name) AS (
         VALUES (1, 'incomplete'), (2, 'distance'), (3, 'amount'), (4, 'passengers'), (5, 'time_order')),
     removed AS (
         SELECT step_no, rule_name, count(failed_rules) AS rows_removed
         FROM steps LEFT JOIN ({REJECTED_TRIPS_SQL}) ON rule_name = split_part(failed_rules, ',', 1) GROUP BY ALL),
     remaining AS (
         SELECT *, ((SELECT count(*) FROM trips) - sum(rows_removed) OVER (ORDER BY step_no))::BIGINT AS rows_out
         FROM removed)
SELECT step_no, rule_name, rows_out + rows_removed AS rows_in, rows_removed, rows_out FROM remaining
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric columns: null counts, ranges, means and standard deviations."""
    return quality.column_profile(read_raw_trips(spark, data_dir))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (x IS NULL) AS null_count,
               count(*) FILTER (NOT isfinite(x)) AS nonfinite_count, count(finite) AS value_count,
               count(*) FILTER (finite <= 0) AS nonpositive_count, min(finite) AS min_value, max(finite) AS max_value,
               avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
        FROM (SELECT {name} AS x, if(isfinite(x), x, NULL) AS finite FROM trips)"""
    for name in quality.MEASURED_COLUMNS
)


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection rate and the number of default-filled values by vendor and day."""
    return quality.vendor_daily_quality(read_raw_trips(spark, data_dir))


VENDOR_DAILY_QUALITY_SQL = f"""
SELECT vendorid, pickup_date, count(*) AS raw_count, count(*) FILTER (kept) AS clean_count,
       {ratio_sql("100 * (raw_count - clean_count)", "raw_count", 1)} AS removed_pct,
       count(*) FILTER (kept AND isnan(ratecodeid) IS NOT FALSE) AS filled_ratecode,
       count(*) FILTER (kept AND store_and_fwd_flag IS NULL) AS filled_flag,
       count(*) FILTER (kept AND isnan(congestion_surcharge) IS NOT FALSE) AS filled_congestion,
       count(*) FILTER (kept AND isnan(airport_fee) IS NOT FALSE) AS filled_airport_fee
FROM (SELECT *, tpep_pickup_datetime::DATE AS pickup_date, {IS_VALID} AS kept FROM trips)
GROUP BY vendorid, pickup_date
"""


def suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous trips that pass validation, by vendor and anomaly type."""
    return quality.suspect_trips(enriched_trips(spark, data_dir))


SUSPECT_TRIPS_SQL = " UNION ALL ".join(
    f"""SELECT vendorid, '{anomaly_type}' AS suspicion, count(*) FILTER ({predicate}) AS trip_count,
               {ratio_sql("100 * trip_count", "count(*)")} AS percentage,
               {total(f"if({predicate}, total_amount, 0)")} AS total_revenue
        FROM {ENRICHED_TRIPS} GROUP BY vendorid"""
    for anomaly_type, predicate in [
        ("too_fast", "avg_speed_mph >= 100"),
        ("under_a_minute", "trip_duration_min < 1"),
        ("over_six_hours", "trip_duration_min > 6 * 60"),
        ("fractional_passengers", "passenger_count != passenger_count::INT"),
        ("unlisted_payment", "coalesce(payment_type, 0) NOT BETWEEN 1 AND 6"),
        (
            "charges_differ",
            f"abs(total_amount - {' - '.join(map(charge, CHARGES))}) > 0.009",
        ),
        (
            "absurd_charge",
            " OR ".join(f"abs({number(name)}) > 10000" for name in CHARGES),
        ),
    ]
)


def feed_receipt_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latency from pickup to feed receipt for each vendor."""
    return quality.receipt_delays(enriched_trips(spark, data_dir, "trip_feed"))


FEED_RECEIPT_DELAYS_SQL = f"""
SELECT vendorid, count(*) AS message_count, quantile_cont(delay, 0.5) AS delay_p50,
       quantile_cont(delay, 0.9) AS delay_p90, quantile_cont(delay, 0.99) AS delay_p99, max(delay) AS delay_max
FROM (SELECT vendorid, floor(epoch_us(received_at) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6) AS delay
      FROM trip_feed WHERE {IS_VALID})
GROUP BY vendorid
"""
