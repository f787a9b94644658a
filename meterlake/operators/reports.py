"""The seven standard reports and their supplementary tables.

Each report function takes pre-aggregated totals with one row per grouping key value. A ``Report``
associates the function with its grouping key, output name and output schema.

Row numbers and percentages use unpartitioned windows. These run after aggregation, on at most
24 rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from meterlake.functions.labels import TIMES_OF_DAY, rush_period
from meterlake.functions.numbers import percentage
from meterlake.functions.sql_text import literal
from meterlake.operators.frames import project, with_columns
from meterlake.operators.totals import (
    MEAN_DISTANCE,
    MEAN_DURATION,
    MEAN_FARE,
    MEAN_SPEED,
    REVENUE,
    TOTAL_AGGREGATES,
    roll_up,
    aggregate_trip_totals,
)

CUBE_DIMENSIONS = ("payment_description", "trip_type", "time_of_day", "day_type")


def with_sort_position(report: DataFrame, order_by: str) -> DataFrame:
    """Sort a report by an ``ORDER BY`` expression list and add the row number as ``sort_position``."""
    return with_columns(
        report, sort_position=f"row_number() OVER (ORDER BY {order_by})"
    ).sort("sort_position")


def revenue_by_payment(totals: DataFrame) -> DataFrame:
    """Return trip count, revenue, mean fare and mean distance per payment method, highest revenue first."""
    report = project(
        totals,
        "payment_description",
        "trip_count",
        total_revenue=REVENUE,
        avg_fare=MEAN_FARE,
        avg_distance=MEAN_DISTANCE,
    )
    return with_sort_position(
        report, "total_revenue DESC, payment_description NULLS LAST"
    )


def hourly_demand(totals: DataFrame) -> DataFrame:
    """Return trip count and mean distance, fare and duration per pickup hour."""
    report = project(
        totals,
        "pickup_hour",
        "trip_count",
        avg_distance=MEAN_DISTANCE,
        avg_fare=MEAN_FARE,
        avg_duration_min=MEAN_DURATION,
    )
    return with_sort_position(report, "pickup_hour")


def trip_type_distribution(totals: DataFrame) -> DataFrame:
    """Return trip count, percentage, mean fare and mean distance per trip type, most common first."""
    report = project(
        with_columns(totals, all_trips="sum(trip_count) OVER ()"),
        "trip_type",
        "trip_count",
        percentage=percentage("trip_count", "all_trips"),
        avg_fare=MEAN_FARE,
        avg_distance=MEAN_DISTANCE,
    )
    return with_sort_position(report, "trip_count DESC, trip_type")


def revenue_by_time_of_day(totals: DataFrame) -> DataFrame:
    """Return trip count, revenue, mean fare and mean duration per time of day, ordered morning to night."""
    report = project(
        totals,
        "time_of_day",
        "trip_count",
        total_revenue=REVENUE,
        avg_fare=MEAN_FARE,
        avg_duration=MEAN_DURATION,
    )
    return with_sort_position(
        report,
        f"array_position(array({', '.join(map(literal, TIMES_OF_DAY))}), time_of_day)",
    )


def busiest_days(totals: DataFrame, days: int = 10) -> DataFrame:
    """Return the top pickup dates by trip count, breaking ties by earliest date."""
    top_days = totals.sort(desc("trip_count"), "pickup_date").limit(days)
    report = project(
        top_days, "pickup_date", "trip_count", daily_revenue=REVENUE, avg_fare=MEAN_FARE
    )
    return with_sort_position(report, "trip_count DESC, pickup_date")


def speed_by_hour(totals: DataFrame) -> DataFrame:
    """Return the unweighted mean of plausible trip speeds per pickup hour."""
    hours_with_speed = totals.filter("speed_count > 0")
    report = project(
        hours_with_speed, "pickup_hour", avg_speed=MEAN_SPEED, trip_count="speed_count"
    )
    return with_sort_position(report, "pickup_hour")


def weekday_vs_weekend(totals: DataFrame) -> DataFrame:
    """Return trip counts and averages for weekdays and weekends. Counts are totals, not daily rates."""
    report = project(
        totals,
        "day_type",
        "trip_count",
        avg_fare=MEAN_FARE,
        avg_distance=MEAN_DISTANCE,
        avg_duration=MEAN_DURATION,
    )
    return with_sort_position(report, "trip_count DESC, day_type")


@dataclass(frozen=True)
class Report:
    """A report definition: output directory name, grouping key, build function and output schema."""

    name: str
    key: str
    build: Callable[[DataFrame], DataFrame]
    schema: str

    def of_trips(self, trips: DataFrame) -> DataFrame:
        """Build the report from enriched trips."""
        return self.build(aggregate_trip_totals(trips, self.key))

    def of_totals(self, totals: DataFrame) -> DataFrame:
        """Build the report from totals whose grouping columns include its key."""
        return self.build(roll_up(totals, self.key))


REVENUE_BY_PAYMENT = Report(
    "revenue_by_payment",
    "payment_description",
    revenue_by_payment,
    "payment_description string, trip_count bigint, total_revenue double, avg_fare double,"
    " avg_distance double, sort_position int",
)
HOURLY_DEMAND = Report(
    "hourly_demand",
    "pickup_hour",
    hourly_demand,
    "pickup_hour int, trip_count bigint, avg_distance double, avg_fare double,"
    " avg_duration_min double, sort_position int",
)
TRIP_TYPE_DISTRIBUTION = Report(
    "trip_type_distribution",
    "trip_type",
    trip_type_distribution,
    "trip_type string, trip_count bigint, percentage double, avg_fare double,"
    " avg_distance double, sort_position int",
)
REVENUE_BY_TIME_OF_DAY = Report(
    "revenue_by_time_of_day",
    "time_of_day",
    revenue_by_time_of_day,
    "time_of_day string, trip_count bigint, total_revenue double, avg_fare double,"
    " avg_duration double, sort_position int",
)
BUSIEST_DAYS = Report(
    "busiest_days",
    "pickup_date",
    busiest_days,
    "pickup_date date, trip_count bigint, daily_revenue double, avg_fare double, sort_position int",
)
SPEED_BY_HOUR = Report(
    "avg_speed_by_hour",
    "pickup_hour",
    speed_by_hour,
    "pickup_hour int, avg_speed double, trip_count bigint, sort_position int",
)
WEEKDAY_VS_WEEKEND = Report(
    "weekday_vs_weekend",
    "day_type",
    weekday_vs_weekend,
    "day_type string, trip_count bigint, avg_fare double, avg_distance double,"
    " avg_duration double, sort_position int",
)

REPORTS = (
    REVENUE_BY_PAYMENT,
    HOURLY_DEMAND,
    TRIP_TYPE_DISTRIBUTION,
    REVENUE_BY_TIME_OF_DAY,
    BUSIEST_DAYS,
    SPEED_BY_HOUR,
    WEEKDAY_VS_WEEKEND,
)


def compute_shared_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips in one pass at a grain that supports all seven reports (at most 504 rows per date)."""
    return aggregate_trip_totals(
        trips, *dict.fromkeys(report.key for report in REPORTS)
    )


def rush_hour_speeds(trips: DataFrame) -> DataFrame:
    """Return the hourly speed report with labels for the morning and evening rush periods."""
    speeds = SPEED_BY_HOUR.of_trips(trips).drop("sort_position")
    return with_columns(speeds, rush_period=rush_period("pickup_hour"))


def payment_share_by_trip_type(trips: DataFrame) -> DataFrame:
    """Return each payment method's percentage of trips, revenue and mean fare within each trip type."""
    totals = aggregate_trip_totals(trips, "trip_type", "payment_description")
    return project(
        with_columns(
            totals, type_trips="sum(trip_count) OVER (PARTITION BY trip_type)"
        ),
        "trip_type",
        "payment_description",
        "trip_count",
        percentage=percentage("trip_count", "type_trips"),
        total_revenue=REVENUE,
        avg_fare=MEAN_FARE,
    )


def report_cube(trips: DataFrame) -> DataFrame:
    """Compute report metrics for every combination of the four dimensions; subtotals show ``ALL``.

    A cube expands each input row into 16, so it runs on pre-aggregated totals (at most 168 rows)
    rather than on individual trips.
    """
    cube = (
        aggregate_trip_totals(trips, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *(expr(f"grouping({name}) = 1 AS any_{name}") for name in CUBE_DIMENSIONS),
            *(expr(f"sum({name}) AS {name}") for name in TOTAL_AGGREGATES),
        )
    )
    return project(
        cube,
        **{name: f"IF(any_{name}, 'ALL', {name})" for name in CUBE_DIMENSIONS},
        trip_count="trip_count",
        total_revenue=REVENUE,
        avg_fare=MEAN_FARE,
        avg_distance=MEAN_DISTANCE,
        avg_duration=MEAN_DURATION,
    )
