"""Revenue trends and the impact of duplicate and reversed records."""

from pyspark.sql import DataFrame

from meterlake.functions.numbers import exact_sum, round_total, rounded_ratio
from meterlake.operators.cleaning import Bounds, is_valid, filter_valid_trips
from meterlake.operators.frames import aggregate, project, with_columns
from meterlake.operators.totals import (
    MEAN_DISTANCE,
    MEAN_DURATION,
    REVENUE,
    aggregate_trip_totals,
)
from meterlake.schema import DROPOFF, PICKUP, ROUTE_COLUMNS, TRIP_COLUMNS


def daily_revenue(trips: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return trip count, any ``extra_aggs`` and revenue per pickup date, in that column order."""
    totals = aggregate_trip_totals(trips, "pickup_date", **extra_aggs)
    return project(
        totals, "pickup_date", "trip_count", *extra_aggs, total_revenue=REVENUE
    )


def daily_totals_by_trip_type(trips: DataFrame) -> DataFrame:
    """Compute control totals per pickup date and trip type to reconcile stored trips with the source system."""
    return project(
        aggregate_trip_totals(trips, "pickup_date", "trip_type"),
        "pickup_date",
        "trip_type",
        "trip_count",
        total_revenue=REVENUE,
        avg_distance=MEAN_DISTANCE,
        avg_duration_min=MEAN_DURATION,
    )


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Return daily, month-to-date, trailing 7-day and same-day-last-week revenue for each date.

    The window frames span calendar days, so dates without trips still count toward the range.
    The windows run on daily aggregates rather than on individual trips.
    """
    trailing_window = "ORDER BY unix_date(pickup_date) RANGE BETWEEN {} PRECEDING AND {} PRECEDING".format
    month_window = "PARTITION BY trunc(pickup_date, 'month') ORDER BY pickup_date"
    return project(
        aggregate_trip_totals(trips, "pickup_date"),
        "pickup_date",
        "trip_count",
        daily_revenue=REVENUE,
        month_to_date_revenue=round_total(f"sum(amount_sum) OVER ({month_window})"),
        revenue_7d=round_total(f"sum(amount_sum) OVER ({trailing_window(6, 0)})"),
        week_before_revenue=round_total(
            f"sum(amount_sum) OVER ({trailing_window(7, 7)})"
        ),
    )


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and passengers per pickup month. Requires a ``source`` column identifying the batch."""
    month_keys = ("pickup_year", "pickup_month")
    source_totals = aggregate(
        trips,
        *month_keys,
        "source",
        trips="count(*)",
        surcharged="count_if(congestion_surcharge > 0)",
        amount=exact_sum("total_amount"),
        passengers=exact_sum("passenger_count"),
    )
    return aggregate(
        source_totals,
        *month_keys,
        trip_count="sum(trips)",
        source_count="int(count(*))",
        surcharged_trips="sum(surcharged)",
        total_revenue=round_total("sum(amount)"),
        avg_passengers=rounded_ratio("sum(passengers)", "sum(trips)"),
    )


def deduplicated_trip_revenue(
    raw_trips: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return daily valid trip counts and revenue before and after deduplication.

    Duplicates match on all raw columns before defaults are applied. Partial aggregation collapses
    them before the shuffle, so a heavily duplicated record does not cause skew.
    """
    record_counts = aggregate(
        filter_valid_trips(raw_trips, bounds), *TRIP_COLUMNS, copies="count(*)"
    )
    return aggregate(
        record_counts,
        f"date({PICKUP}) AS pickup_date",
        trip_count="sum(copies)",
        distinct_count="count(*)",
        max_copies="max(copies)",
        total_revenue=round_total(exact_sum("total_amount", times="copies")),
        distinct_revenue=round_total(exact_sum("total_amount")),
    )


def reversed_trip_revenue(raw_trips: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Return daily revenue gross and net of reversals. Cleaning drops reversals but keeps the original trips.

    A row with a negative total cancels one valid trip with the same vendor, timestamps and zones
    and the opposite total. Charges and reversals are counted per key, and the smaller count is
    the number cancelled, which avoids row-by-row matching.
    """
    transaction_counts = aggregate(
        raw_trips.filter(f"total_amount < 0 OR {is_valid(raw_trips, bounds)}"),
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE_COLUMNS,
        "abs(total_amount) AS amount",
        charges="count_if(total_amount > 0)",
        reversals="count_if(total_amount < 0)",
    )
    return aggregate(
        with_columns(
            transaction_counts.filter("charges > 0"),
            cancelled="least(charges, reversals)",
        ),
        f"date({PICKUP}) AS pickup_date",
        trip_count="sum(charges)",
        reversed_count="sum(cancelled)",
        gross_revenue=round_total(exact_sum("amount", times="charges")),
        net_revenue=round_total(exact_sum("amount", times="charges - cancelled")),
    )
