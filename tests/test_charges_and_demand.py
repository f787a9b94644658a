import math
from datetime import datetime, timedelta

import pytest

from meterlake import prepare
from meterlake.models import demand
from meterlake.operators.charges import card_tips, charge_breakdown
from meterlake.plans.zones import zone_demand_forecast
from meterlake.sources.tables import read_table
from tests.records import ZONE_COLUMNS, make_df, make_trip, values


def test_large_charges_sum_without_overflow(spark):
    trips = prepare(
        make_df(
            spark,
            [
                make_trip(tip_amount=1e300),
                make_trip(tip_amount=1e300),
                make_trip(),
                make_trip(),
            ],
        )
    )
    assert values(charge_breakdown(trips), "tips", "meter_fares") == [(2e300, 36.0)]
    assert values(card_tips(trips), "total_tips", "avg_tip") == [(2e300, 5e299)]


def test_forecast_follows_weekly_seasonality_despite_outlier_and_future_trips(spark):
    start = datetime(2023, 1, 30)
    mornings = [
        start - timedelta(days=days_back, hours=-8) for days_back in range(1, 29)
    ]
    past_trips = [
        make_trip(morning)
        for morning in mornings
        for _ in range(30 if morning.weekday() < 5 else 10)
    ]
    history = demand.count_hourly_pickups(
        make_df(
            spark,
            [
                *past_trips,
                make_trip("2009-01-05 08:00"),
                *[make_trip("2023-01-30 03:00")] * 99,
            ],
        )
    )
    zones = make_df(spark, [{"locationid": 10}, {"locationid": 11}], ZONE_COLUMNS)
    forecast = demand.forecast_demand(history, zones, start)
    assert forecast.count() == 2 * 168
    nonzero_rows = values(
        forecast.where("forecast_trips > 0"),
        "locationid",
        "hour_start",
        "forecast_trips",
    )
    assert [(zone, hour) for zone, hour, _ in nonzero_rows] == [
        (10, start + timedelta(days=day, hours=8)) for day in range(7)
    ]
    assert [trip_count for _, _, trip_count in nonzero_rows] == pytest.approx(
        [30] * 5 + [10] * 2, rel=0.02
    )


def test_forecast_outperforms_previous_week_baseline(spark, medium_tables):
    forecast_pdf = zone_demand_forecast(spark, medium_tables).toPandas()
    assert (
        len(forecast_pdf) == 168 * read_table(spark, medium_tables, "zones").count()
        and forecast_pdf.forecast_trips.min() >= 0
    )
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(
        forecast_pdf.actual_trips.sum(), rel=0.25
    )
    squared_errors = [
        ((forecast_pdf[name] - forecast_pdf.actual_trips) ** 2).sum()
        for name in ("forecast_trips", "week_before_trips")
    ]
    assert squared_errors[0] <= 0.9 * squared_errors[1]
    hourly = forecast_pdf.groupby("hour_start").sum()
    assert hourly.forecast_trips.corr(hourly.actual_trips) > 0.4
