"""Forecast pickups per zone and hour from the weekly seasonality of historical trips.

A forecast is the product of three factors: typical pickups for that day of the week, the hour's share of
them, and the zone's share of that hour on weekdays or weekends. Where data is sparse, each factor is shrunk
towards a coarser estimate, so that forecasts for low-volume zones do not overfit to noise.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal
from meterlake.operators.frames import (
    aggregate,
    project,
    create_inline_table,
    with_columns,
)
from meterlake.schema import PICKUP

WEEK = timedelta(days=7)

# Prior strengths: the trip count at which a factor's own data and the coarser estimate have equal weight.
_HOUR_PRIOR = 200
_ZONE_PRIOR = 2000

_CALENDAR_FEATURES = {
    "weekday": "dayofweek(hour_start)",
    "hour": "hour(hour_start)",
    "weekend": "dayofweek(hour_start) IN (1, 7)",
}


def count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` of valid trips per ``locationid`` and hour. The rest of this module builds on these counts."""
    hour_start = (
        f"timestampadd(HOUR, hour({PICKUP}), CAST(date({PICKUP}) AS timestamp_ntz))"
    )
    return aggregate(
        trips,
        "pulocationid AS locationid",
        f"{hour_start} AS hour_start",
        pickups="count(*)",
    )


def forecast_demand(
    history: DataFrame, zones: DataFrame, start: datetime, hours: int = 168
) -> DataFrame:
    """Compute hourly ``forecast_trips`` per zone for ``hours`` hours from ``start``, using only earlier pickups."""
    train = with_columns(
        history.filter(f"hour_start < {literal(start)}"), **_CALENDAR_FEATURES
    )
    total_pickups = train.selectExpr("coalesce(sum(pickups), 1)").first()[0]
    slot_keys = ["weekend", "hour"]
    zone_shares = aggregate(
        train, "locationid", zone_share=f"sum(pickups) / {total_pickups}"
    )
    slot_totals = aggregate(train, *slot_keys, cell_pickups="sum(pickups)")
    zone_slot_totals = aggregate(
        train, "locationid", *slot_keys, zone_pickups="sum(pickups)"
    )

    offsets = zones.selectExpr(
        "locationid", f"explode(sequence(0, {hours - 1})) AS hours"
    )
    grid = project(
        offsets, "locationid", hour_start=f"timestampadd(HOUR, hours, {literal(start)})"
    )
    factors = (
        with_columns(grid, **_CALENDAR_FEATURES)
        .join(
            _estimate_citywide_demand(train, total_pickups), ["weekday", "hour"], "left"
        )
        .join(zone_shares, "locationid", "left")
        .join(slot_totals, slot_keys, "left")
        .join(zone_slot_totals, ["locationid", *slot_keys], "left")
        .fillna(0)
    )
    smoothed_share = (
        f"(zone_pickups + {_ZONE_PRIOR} * zone_share) / (cell_pickups + {_ZONE_PRIOR})"
    )
    return project(
        factors,
        "locationid",
        "hour_start",
        forecast_trips=f"city_pickups * {smoothed_share}",
    )


def compare_forecast(
    forecast: DataFrame, history: DataFrame, observed: DataFrame
) -> DataFrame:
    """Join a forecast with the previous week's pickups and the actual pickups."""
    week_later_expr = f"timestampadd(DAY, {WEEK.days}, hour_start)"
    previous_week = project(
        history, "locationid", hour_start=week_later_expr, week_before_trips="pickups"
    )
    actuals = observed.withColumnRenamed("pickups", "actual_trips")
    join_keys = ["locationid", "hour_start"]
    return (
        forecast.join(previous_week, join_keys, "left")
        .join(actuals, join_keys, "left")
        .fillna(0)
    )


def _estimate_citywide_demand(history: DataFrame, total_pickups: int) -> DataFrame:
    """Estimate citywide pickups per weekday and hour (at most 168 rows).

    Typical daily volume is the trip-weighted mean of the daily counts, so outlier dates from
    incorrect meter clocks, with only a trip or two each, have negligible weight.
    """
    daily_counts = aggregate(
        history, "date(hour_start)", "weekday", trips="double(sum(pickups))"
    )
    weighted_mean_expr = "sum(trips * trips) / sum(trips)"
    overall_mean = daily_counts.selectExpr(
        f"coalesce({weighted_mean_expr}, 0D)"
    ).first()[0]
    by_weekday = create_inline_table(
        history.sparkSession, [(weekday,) for weekday in range(1, 8)], "weekday int"
    ).join(
        aggregate(
            daily_counts,
            "weekday",
            typical=weighted_mean_expr,
            weekday_pickups="sum(trips)",
        ),
        "weekday",
        "left",
    )
    by_weekday_hour = (
        with_columns(
            by_weekday,
            typical=f"coalesce(typical, {literal(overall_mean)})",
            hour="explode(sequence(0, 23))",
        )
        .join(
            aggregate(history, "hour", hour_share=f"sum(pickups) / {total_pickups}"),
            "hour",
        )
        .join(
            aggregate(history, "weekday", "hour", pickups="sum(pickups)"),
            ["weekday", "hour"],
            "left",
        )
        .fillna(0)
    )
    smoothed_share = (
        f"(pickups + {_HOUR_PRIOR} * hour_share) / (weekday_pickups + {_HOUR_PRIOR})"
    )
    return project(
        by_weekday_hour, "weekday", "hour", city_pickups=f"typical * {smoothed_share}"
    )
