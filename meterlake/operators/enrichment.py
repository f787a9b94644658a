"""Derive calendar, speed, fare and category columns for cleaned trips.

Every step is a projection, so enrichment needs no shuffle and also works on streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions import labels
from meterlake.functions.numbers import round_hundredths
from meterlake.functions.sql_text import literal
from meterlake.functions.times import whole_seconds
from meterlake.operators.cleaning import Bounds, clean, meter_time_exprs
from meterlake.operators.frames import create_inline_table, with_columns
from meterlake.operators.joins import broadcast_if_small

# At or below this distance in miles, the base charge dominates and fare per mile is not meaningful.
MIN_FARE_PER_MILE_DISTANCE = 0.1

# Speeds outside this range are caused by meter faults and do not reflect traffic.
PLAUSIBLE_SPEED = "avg_speed_mph > 0 AND avg_speed_mph < 100"


def calendar_parts(trips: DataFrame) -> DataFrame:
    """Add the pickup date, year, month, day, hour, minute and weekday (Sunday is 1)."""
    pickup, _ = meter_time_exprs(trips)
    return with_columns(
        with_columns(trips, pickup_date=f"date({pickup})"),
        pickup_year="year(pickup_date)",
        pickup_month="month(pickup_date)",
        pickup_day="day(pickup_date)",
        pickup_hour=f"hour({pickup})",
        pickup_minute=f"minute({pickup})",
        pickup_weekday="dayofweek(pickup_date)",
    )


def trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, rounded to two decimals, from timestamps truncated to seconds.

    A whole number of seconds never falls halfway between two hundredths of a minute, so ``rint``
    never has to break a tie.
    """
    start, end = map(whole_seconds, meter_time_exprs(trips))
    return with_columns(
        trips, trip_duration_min=f"rint(({end} - {start}) * 100 / 60) / 100"
    )


def fare_per_mile(
    trips: DataFrame, min_distance: float = MIN_FARE_PER_MILE_DISTANCE
) -> DataFrame:
    """Add ``fare_per_mile``, rounded to two decimals; 0 unless the distance exceeds ``min_distance``."""
    rate_expr = round_hundredths("total_amount / trip_distance")
    return with_columns(
        trips,
        fare_per_mile=f"IF(trip_distance > {literal(min_distance)}, {rate_expr}, 0D)",
    )


def average_speed(trips: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph`` to two decimals, using the rounded duration; 0 if the duration is 0."""
    speed_expr = round_hundredths("trip_distance / (trip_duration_min / 60)")
    return with_columns(
        trips, avg_speed_mph=f"IF(trip_duration_min > 0, {speed_expr}, 0D)"
    )


def classify(
    trips: DataFrame, type_miles: tuple[float, float] = labels.TRIP_TYPE_MILES
) -> DataFrame:
    """Add ``trip_type``, ``time_of_day`` and ``day_type``. Requires the ``calendar_parts`` columns."""
    return with_columns(
        trips,
        trip_type=labels.trip_type("trip_distance", type_miles),
        time_of_day=labels.time_of_day("pickup_hour"),
        day_type=labels.day_type("pickup_weekday"),
    )


def build_payment_dimension(spark: SparkSession) -> DataFrame:
    """Build a dimension table of the standard payment codes and their labels."""
    schema = "payment_type bigint, payment_description string"
    return create_inline_table(spark, labels.PAYMENT_LABELS.items(), schema)


def label_payment(trips: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Add ``payment_description``, which is null for unmapped codes.

    The standard labels need no join. For custom labels, pass a ``dimension`` with the same schema
    as the result of ``build_payment_dimension``.
    """
    if dimension is None:
        return with_columns(
            trips, payment_description=labels.payment_description("payment_type")
        )
    return trips.drop("payment_description").join(
        broadcast_if_small(dimension), "payment_type", "left"
    )


def enrich(trips: DataFrame) -> DataFrame:
    """Add all derived columns to cleaned trips."""
    for transform in (
        calendar_parts,
        trip_duration,
        fare_per_mile,
        average_speed,
        classify,
        label_payment,
    ):
        trips = transform(trips)
    return trips


def prepare(raw_trips: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Clean and enrich raw trips. Extra input columns are preserved."""
    return enrich(clean(raw_trips, bounds))
