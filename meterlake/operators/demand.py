"""Trip demand over time. All metrics are derived from trips pre-aggregated by hour or day."""

from pyspark.sql import DataFrame

from meterlake.operators.frames import aggregate, project, with_columns
from meterlake.operators.totals import aggregate_trip_totals


def weekend_effect_per_day(trips: DataFrame) -> DataFrame:
    """Compare daily trips and revenue between weekdays and weekends, counting only dates that have trips."""
    day_type_totals = aggregate(
        aggregate_trip_totals(trips, "pickup_date", "day_type"),
        "day_type",
        day_count="count(*)",
        trips="sum(trip_count)",
        median_trips="median(trip_count)",
        revenue="double(sum(amount_sum))",
    )
    return project(
        day_type_totals,
        "day_type",
        "day_count",
        trip_count="trips",
        trips_per_day="trips / day_count",
        median_daily_trips="median_trips",
        revenue_per_day="revenue / day_count",
        avg_fare="revenue / trips",
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Return trip count, average fare and share of the weekday for all 168 hours of the week, including empty ones."""
    join_keys = ["pickup_weekday", "pickup_hour"]
    hour_spine = project(
        trips.sparkSession.range(0, 7 * 24, numPartitions=1),
        pickup_weekday="int(id DIV 24) + 1",
        pickup_hour="int(pmod(id, 24))",
    )
    return project(
        hour_spine.join(
            aggregate_trip_totals(trips, *join_keys), join_keys, "left"
        ).fillna(0, ["trip_count"]),
        *join_keys,
        "trip_count",
        avg_fare="try_divide(double(amount_sum), trip_count)",
        share_of_weekday="try_divide(trip_count, sum(trip_count) OVER (PARTITION BY pickup_weekday))",
    )


def daily_peak_hours(trips: DataFrame) -> DataFrame:
    """Return the AM and PM peak hours for each date. Ties go to the earliest hour."""
    half_day_totals = aggregate(
        aggregate(trips, "pickup_date", "pickup_hour", trips="count(*)"),
        "pickup_date",
        "IF(pickup_hour < 12, 'AM', 'PM') AS day_half",
        peak_hour="max_by(pickup_hour, struct(trips, -pickup_hour))",
        peak_trips="max(trips)",
        half_trips="sum(trips)",
    )
    peaks = with_columns(
        half_day_totals, day_trips="sum(half_trips) OVER (PARTITION BY pickup_date)"
    )
    return with_columns(peaks.drop("half_trips"), peak_share="peak_trips / day_trips")
