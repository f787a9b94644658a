"""Standard reports, chart data and ad hoc queries. The seven standard reports are also saved as CSV."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.reporting import chart_data, save_reports
from meterlake.operators import charges, explore, reports
from meterlake.operators.charts import CHARTED_REPORTS
from meterlake.plans.definitions import (
    ENRICHED_TRIPS,
    charge,
    decimal_sql,
    mean,
    ratio_sql,
    total,
)
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.tables import enriched_trips
from meterlake.workspace import make_unique_path


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, revenue, mean fare and mean distance by payment method."""
    return _build_and_save_report(spark, data_dir, reports.REVENUE_BY_PAYMENT)


REVENUE_BY_PAYMENT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, payment_description NULLS LAST)::INT AS sort_position
FROM (SELECT payment_description, count(*) AS trip_count, {total("total_amount")} AS total_revenue,
             {mean("total_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance
      FROM {ENRICHED_TRIPS} GROUP BY payment_description)
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and mean distance, fare and duration by pickup hour."""
    return _build_and_save_report(spark, data_dir, reports.HOURLY_DEMAND)


HOURLY_DEMAND_SQL = f"""
SELECT pickup_hour, count(*) AS trip_count, {mean("trip_distance")} AS avg_distance,
       {mean("total_amount")} AS avg_fare, {mean("trip_duration_min")} AS avg_duration_min,
       row_number() OVER (ORDER BY pickup_hour)::INT AS sort_position
FROM {ENRICHED_TRIPS} GROUP BY pickup_hour
"""


def trip_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of short, medium and long trips."""
    return _build_and_save_report(spark, data_dir, reports.TRIP_TYPE_DISTRIBUTION)


TRIP_TYPE_DISTRIBUTION_SQL = f"""
SELECT trip_type, count(*) AS trip_count, {ratio_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage,
       {mean("total_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance,
       row_number() OVER (ORDER BY count(*) DESC, trip_type)::INT AS sort_position
FROM {ENRICHED_TRIPS} GROUP BY trip_type
"""


def revenue_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, revenue, mean fare and mean duration for morning, afternoon, evening and night."""
    return _build_and_save_report(spark, data_dir, reports.REVENUE_BY_TIME_OF_DAY)


REVENUE_BY_TIME_OF_DAY_SQL = f"""
SELECT time_of_day, count(*) AS trip_count, {total("total_amount")} AS total_revenue,
       {mean("total_amount")} AS avg_fare, {mean("trip_duration_min")} AS avg_duration,
       row_number() OVER (ORDER BY list_position(['Morning', 'Afternoon', 'Evening', 'Night'], time_of_day))::INT
           AS sort_position
FROM {ENRICHED_TRIPS} GROUP BY time_of_day
"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten pickup dates by trip count."""
    return _build_and_save_report(spark, data_dir, reports.BUSIEST_DAYS)


BUSIEST_DAYS_SQL = f"""
SELECT pickup_date, count(*) AS trip_count, {total("total_amount")} AS daily_revenue,
       {mean("total_amount")} AS avg_fare, row_number() OVER (ORDER BY count(*) DESC, pickup_date)::INT AS sort_position
FROM {ENRICHED_TRIPS} GROUP BY pickup_date QUALIFY sort_position <= 10
"""


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean trip speed by pickup hour as a proxy for traffic congestion."""
    return _build_and_save_report(spark, data_dir, reports.SPEED_BY_HOUR)


SPEED_BY_HOUR_SQL = f"""
SELECT pickup_hour, {mean("avg_speed_mph")} AS avg_speed, count(*) AS trip_count,
       row_number() OVER (ORDER BY pickup_hour)::INT AS sort_position
FROM {ENRICHED_TRIPS} WHERE avg_speed_mph > 0 AND avg_speed_mph < 100 GROUP BY pickup_hour
"""


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count and mean fare, distance and duration between weekdays and weekends."""
    return _build_and_save_report(spark, data_dir, reports.WEEKDAY_VS_WEEKEND)


WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT day_type, count(*) AS trip_count, {mean("total_amount")} AS avg_fare,
       {mean("trip_distance")} AS avg_distance, {mean("trip_duration_min")} AS avg_duration,
       row_number() OVER (ORDER BY count(*) DESC, day_type)::INT AS sort_position
FROM {ENRICHED_TRIPS} GROUP BY day_type
"""


def rush_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean speed by pickup hour, labelling the morning and evening rush hours."""
    return reports.rush_hour_speeds(enriched_trips(spark, data_dir))


RUSH_HOUR_SPEEDS_SQL = f"""
SELECT pickup_hour, avg_speed, trip_count,
       CASE WHEN pickup_hour IN (7, 8, 9) THEN 'Morning Rush'
            WHEN pickup_hour IN (16, 17, 18) THEN 'Evening Rush' END AS rush_period
FROM ({SPEED_BY_HOUR_SQL})
"""


def payment_share_by_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method's share of trips within each trip type."""
    return reports.payment_share_by_trip_type(enriched_trips(spark, data_dir))


PAYMENT_SHARE_BY_TRIP_TYPE_SQL = f"""
SELECT trip_type, payment_description, count(*) AS trip_count,
       {ratio_sql("100 * count(*)", "sum(count(*)) OVER (PARTITION BY trip_type)")} AS percentage,
       {total("total_amount")} AS total_revenue, {mean("total_amount")} AS avg_fare
FROM {ENRICHED_TRIPS} GROUP BY trip_type, payment_description
"""


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each payment method's revenue into fares, tips, tolls, surcharges and an unexplained residual."""
    return charges.charge_breakdown(enriched_trips(spark, data_dir))


CHARGE_BREAKDOWN_SQL = f"""
SELECT payment_description, count(*) AS trip_count, {total("total_amount")} AS total_revenue,
       {", ".join(f"{total(charge(name))} AS {alias}" for name, alias in charges.CHARGES.items())},
       round(sum({" - ".join(decimal_sql(charge(name)) for name in ["total_amount", *charges.CHARGES])}), 2)::DOUBLE
           AS unexplained
FROM {ENRICHED_TRIPS} GROUP BY payment_description
"""


def card_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip frequency and amounts for card payments by trip type and time of day."""
    return charges.card_tips(enriched_trips(spark, data_dir))


CARD_TIPS_SQL = f"""
SELECT trip_type, time_of_day, count(*) AS card_trips, {ratio_sql("100 * count(tip)", "count(*)")} AS tipped_pct,
       coalesce({total("tip")}, 0) AS total_tips, {ratio_sql(f"sum({decimal_sql('tip')})", "count(tip)")} AS avg_tip
FROM (SELECT *, if({charge("tip_amount")} > 0, tip_amount, NULL) AS tip FROM {ENRICHED_TRIPS} WHERE payment_type = 1)
GROUP BY trip_type, time_of_day
"""


def trip_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of report metrics by payment method, trip type, time of day and day type, with all subtotals."""
    return reports.report_cube(enriched_trips(spark, data_dir))


TRIP_REPORT_CUBE_SQL = f"""
SELECT if(grouping(t.payment_description) = 1, 'ALL', t.payment_description) AS payment_description,
       coalesce(t.trip_type, 'ALL') AS trip_type, coalesce(t.time_of_day, 'ALL') AS time_of_day,
       coalesce(t.day_type, 'ALL') AS day_type, count(*) AS trip_count, {total("total_amount")} AS total_revenue,
       {mean("total_amount")} AS avg_fare, {mean("trip_distance")} AS avg_distance,
       {mean("trip_duration_min")} AS avg_duration
FROM {ENRICHED_TRIPS} t GROUP BY CUBE (t.payment_description, t.trip_type, t.time_of_day, t.day_type)
HAVING count(*) > 0
"""


def chart_data_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the charted reports, and reshape the saved files into data series for the seven charts."""
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    save_reports(enriched_trips(spark, data_dir), folder, CHARTED_REPORTS)
    return chart_data(folder)


CHART_DATA_FROM_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT {chart_no} AS chart_no, {category_col}::VARCHAR AS category, '{metric}' AS metric, {metric}::DOUBLE AS metric_value
        FROM ({report_sql})"""
    for chart_no, report_sql, category_col, metrics in [
        (1, REVENUE_BY_PAYMENT_SQL, "payment_description", ["total_revenue"]),
        (2, HOURLY_DEMAND_SQL, "pickup_hour", ["trip_count", "avg_fare"]),
        (3, TRIP_TYPE_DISTRIBUTION_SQL, "trip_type", ["trip_count"]),
        (4, REVENUE_BY_TIME_OF_DAY_SQL, "time_of_day", ["trip_count", "total_revenue"]),
        (5, SPEED_BY_HOUR_SQL, "pickup_hour", ["avg_speed"]),
        (6, REVENUE_BY_PAYMENT_SQL, "payment_description", ["avg_fare"]),
        (
            7,
            WEEKDAY_VS_WEEKEND_SQL,
            "day_type",
            ["trip_count", "avg_fare", "avg_distance", "avg_duration"],
        ),
    ]
    for metric in metrics
)


def adhoc_trip_sql(
    spark: SparkSession, data_dir: str, statement: str = explore.TARIFF_STATEMENT
) -> DataFrame:
    """Run an ad hoc SQL statement against the ``taxi_trips`` view.

    The default statement reports trip counts and revenue by rate code and store-and-forward flag.
    """
    return explore.query_trips(enriched_trips(spark, data_dir), statement)


TRIPS_BY_TARIFF_SQL = f"""
SELECT ratecodeid, store_and_fwd_flag, count(*) AS trip_count, count(*) FILTER (airport_fee > 0) AS airport_trips,
       count(*) FILTER (payment_type = 1) AS card_trips, {total("total_amount")} AS total_revenue
FROM {ENRICHED_TRIPS} GROUP BY ratecodeid, store_and_fwd_flag
"""


def trip_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` enriched trips as a preview of the dataset."""
    return explore.preview(enriched_trips(spark, data_dir), rows)


def _build_and_save_report(
    spark: SparkSession, data_dir: str, report: reports.Report
) -> DataFrame:
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    return folder.save(report.name, report.of_trips(enriched_trips(spark, data_dir)))
