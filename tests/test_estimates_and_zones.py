import math
import random
from datetime import timedelta

import numpy as np
import pytest

from meterlake.operators import estimates, zones
from meterlake.operators.frames import project, with_columns
from meterlake.operators.percentiles import exact_percentiles
from meterlake.plans import estimates as queries
from meterlake.schema import DROPOFF, PICKUP, ROUTE_COLUMNS
from meterlake.sources.tables import enriched_trips
from tests.comparison import assert_same_rows
from tests.records import make_df


def assert_quantiles_within_error_bounds(quantiles_df, trips):
    trips_by_hour = dict(
        iter(
            trips.select("pickup_hour", *estimates.QUANTILE_MEASURES)
            .toPandas()
            .groupby("pickup_hour")
        )
    )
    rows = quantiles_df.collect()
    assert len(rows) == len(trips_by_hour) * len(estimates.QUANTILE_MEASURES)
    for row in rows:
        sorted_values = np.sort(trips_by_hour[row.pickup_hour][row.measure])
        assert row.trip_count == len(sorted_values)
        for name, fraction in estimates.QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - fraction * len(sorted_values)).min()
                <= 0.001 * len(sorted_values) + 1
            )


def test_approx_quantiles_within_error_bounds_for_edge_case_trips(spark, odd_tables):
    trips = enriched_trips(spark, odd_tables)
    assert_quantiles_within_error_bounds(
        queries.approx_trip_quantiles(spark, odd_tables), trips
    )


def test_approx_quantiles_within_error_bounds_when_input_exceeds_sketch_size(spark):
    measures = {
        name: f"exp(randn({seed}))"
        for seed, name in enumerate(estimates.QUANTILE_MEASURES)
    }
    trips = project(
        spark.range(0, 200_000, numPartitions=8), pickup_hour="8", **measures
    )
    assert_quantiles_within_error_bounds(
        estimates.estimate_hourly_quantiles(trips), trips
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approx_distinct_route_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = (
        enriched_trips(spark, data_dir).select("pickup_date", *ROUTE_COLUMNS).toPandas()
    )
    daily_rows = queries.approx_daily_routes(spark, data_dir).collect()
    assert {
        row.pickup_date: row.trip_count for row in daily_rows
    } == trips.pickup_date.value_counts().to_dict()
    for row in daily_rows:
        for estimate, days_back in ((row.route_count, 0), (row.route_count_7d, 6)):
            window_trips = trips[
                trips.pickup_date.between(
                    row.pickup_date - timedelta(days_back), row.pickup_date
                )
            ]
            assert estimate == pytest.approx(
                len(window_trips[list(ROUTE_COLUMNS)].dropna().drop_duplicates()),
                rel=0.05,
                abs=2,
            )


def test_distinct_route_counts_ignore_duplicates_and_row_order(spark):
    ids_df = spark.range(0, 40_000, numPartitions=1)
    trips = project(
        ids_df,
        pickup_date="DATE '2023-01-10'",
        pulocationid="id DIV 200",
        dolocationid="pmod(id, 200)",
    )
    expected_df = with_columns(
        estimates.estimate_daily_distinct_routes(trips), trip_count="2 * trip_count"
    )
    assert_same_rows(
        estimates.estimate_daily_distinct_routes(trips.union(trips).repartition(5)),
        expected_df,
    )


def test_sampled_report_estimates_count_and_avg_fare_per_trip_type(
    spark, medium_tables
):
    trips = (
        enriched_trips(spark, medium_tables)
        .select("trip_type", "total_amount")
        .toPandas()
    )
    rows = queries.sampled_trip_type_report(spark, medium_tables).collect()
    assert len(rows) == 3
    for row in rows:
        amounts = trips[trips.trip_type == row.trip_type].total_amount
        assert row.est_trip_count == 10 * row.sample_count
        assert abs(row.sample_count - len(amounts) / 10) <= 1 + 1.5 * math.sqrt(
            len(amounts)
        )
        assert abs(row.est_avg_fare - amounts.mean()) <= 0.01 + 6 * amounts.std(
            ddof=0
        ) / math.sqrt(row.sample_count)


@pytest.mark.parametrize("band_width", [0.01, 1.0, 1e6])
def test_exact_percentiles_are_independent_of_band_width(spark, band_width):
    rng = random.Random(5)
    values_by_zone = {
        None: [rng.gauss(0, 9) for _ in range(300)] + [1.0] * 150,
        1: [7.0],
        2: [1.0, 2.0],
    }
    rows = [
        {"zone": zone, "x": x}
        for zone, zone_values in values_by_zone.items()
        for x in [*zone_values, None]
    ]
    fractions = {"least": 0, "third": 1 / 3, "median": 0.5, "high": 0.99, "most": 1}
    df = make_df(spark, rows, {"zone": "bigint", "x": "double"})
    actual = exact_percentiles(
        df, ["zone"], "x", fractions, band_width=band_width
    ).collect()
    expected = {
        zone: pytest.approx((len(x), *np.quantile(x, [*fractions.values()])))
        for zone, x in values_by_zone.items()
    }
    assert {row.zone: row[1:] for row in actual} == expected


@pytest.mark.parametrize("slice_seconds", [1, 3600])
def test_peak_load_matches_brute_force_concurrent_trip_count(
    spark, odd_tables, slice_seconds
):
    trips = enriched_trips(spark, odd_tables)
    trip_rows = trips.select("pulocationid", PICKUP, DROPOFF).collect()
    for zone, trip_count, peak_trips, peak_at in zones.zone_peak_load(
        trips, slice_seconds
    ).collect():
        intervals = [
            (start, end) for pickup_zone, start, end in trip_rows if pickup_zone == zone
        ]
        active_counts = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts, _ in sorted(intervals)
        }
        assert (trip_count, peak_trips, peak_at) == (
            len(intervals),
            max(active_counts.values()),
            max(active_counts, key=active_counts.get),
        )
