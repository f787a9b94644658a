"""Check that each query with a reference SQL statement returns exactly the same result as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.plans import (
    batch,
    estimates,
    fares,
    ingestion,
    quality,
    reports,
    segments,
    streams,
    trends,
    zones,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    batch.enriched_trip_store: batch.ENRICHED_TRIP_STORE_SQL,
    batch.stored_date_range: batch.STORED_DATE_RANGE_SQL,
    batch.store_upsert_corrections: batch.STORE_UPSERT_CORRECTIONS_SQL,
    batch.store_backfill_layout: batch.STORE_BACKFILL_LAYOUT_SQL,
    batch.store_reload_days: batch.STORE_RELOAD_DAYS_SQL,
    estimates.approx_frequent_routes: estimates.FREQUENT_ROUTES_SQL,
    fares.route_fare_baseline: fares.ROUTE_FARE_BASELINE_SQL,
    fares.fare_feature_correlations: fares.FARE_FEATURE_CORRELATIONS_SQL,
    fares.fare_feature_drift: fares.FARE_FEATURE_DRIFT_SQL,
    ingestion.csv_trip_ingest: ingestion.CSV_TRIP_INGEST_SQL,
    ingestion.csv_schema_inference: ingestion.CSV_SCHEMA_INFERENCE_SQL,
    ingestion.archive_trip_cleaning: ingestion.ARCHIVE_TRIP_CLEANING_SQL,
    ingestion.monthly_totals_all_layouts: ingestion.MONTHLY_TOTALS_ALL_LAYOUTS_SQL,
    quality.cleaning_summary: quality.CLEANING_SUMMARY_SQL,
    quality.rejected_trips: quality.REJECTED_TRIPS_SQL,
    quality.cleaning_funnel: quality.CLEANING_FUNNEL_SQL,
    quality.raw_column_profile: quality.RAW_COLUMN_PROFILE_SQL,
    quality.vendor_daily_quality: quality.VENDOR_DAILY_QUALITY_SQL,
    quality.suspect_trips: quality.SUSPECT_TRIPS_SQL,
    quality.feed_receipt_delays: quality.FEED_RECEIPT_DELAYS_SQL,
    reports.revenue_by_payment: reports.REVENUE_BY_PAYMENT_SQL,
    reports.hourly_demand: reports.HOURLY_DEMAND_SQL,
    reports.trip_type_distribution: reports.TRIP_TYPE_DISTRIBUTION_SQL,
    reports.revenue_by_time_of_day: reports.REVENUE_BY_TIME_OF_DAY_SQL,
    reports.busiest_days: reports.BUSIEST_DAYS_SQL,
    reports.speed_by_hour: reports.SPEED_BY_HOUR_SQL,
    reports.weekday_vs_weekend: reports.WEEKDAY_VS_WEEKEND_SQL,
    reports.rush_hour_speeds: reports.RUSH_HOUR_SPEEDS_SQL,
    reports.payment_share_by_trip_type: reports.PAYMENT_SHARE_BY_TRIP_TYPE_SQL,
    reports.trip_report_cube: reports.TRIP_REPORT_CUBE_SQL,
    reports.chart_data_from_reports: reports.CHART_DATA_FROM_REPORTS_SQL,
    reports.adhoc_trip_sql: reports.TRIPS_BY_TARIFF_SQL,
    reports.charge_breakdown: reports.CHARGE_BREAKDOWN_SQL,
    reports.card_tips: reports.CARD_TIPS_SQL,
    segments.segment_features: segments.SEGMENT_FEATURES_SQL,
    streams.stream_enriched_store: streams.STREAM_ENRICHED_STORE_SQL,
    streams.stream_distinct_trips: streams.STREAM_DISTINCT_TRIPS_SQL,
    streams.stream_revenue_by_payment: streams.STREAM_REVENUE_BY_PAYMENT_SQL,
    streams.stream_hourly_demand: streams.STREAM_HOURLY_DEMAND_SQL,
    streams.stream_borough_speed: streams.STREAM_BOROUGH_SPEED_SQL,
    streams.stream_cleaning_monitor: streams.STREAM_CLEANING_MONITOR_SQL,
    streams.stream_corrected_daily_revenue: streams.STREAM_CORRECTED_DAILY_REVENUE_SQL,
    trends.daily_revenue_trend: trends.DAILY_REVENUE_TREND_SQL,
    trends.repeated_trip_revenue: trends.REPEATED_TRIP_REVENUE_SQL,
    trends.reversed_trip_revenue: trends.REVERSED_TRIP_REVENUE_SQL,
    trends.weekend_effect_per_day: trends.WEEKEND_EFFECT_PER_DAY_SQL,
    trends.weekday_hour_demand: trends.WEEKDAY_HOUR_DEMAND_SQL,
    trends.daily_peak_hours: trends.DAILY_PEAK_HOURS_SQL,
    zones.zone_revenue_share: zones.ZONE_REVENUE_SHARE_SQL,
    zones.top_routes_by_time_of_day: zones.TOP_ROUTES_BY_TIME_OF_DAY_SQL,
    zones.zone_rush_hour_slowdown: zones.ZONE_RUSH_HOUR_SLOWDOWN_SQL,
    zones.zone_fare_percentiles: zones.ZONE_FARE_PERCENTILES_SQL,
    zones.route_fare_outliers: zones.ROUTE_FARE_OUTLIERS_SQL,
    zones.zone_peak_load: zones.ZONE_PEAK_LOAD_SQL,
    zones.borough_flows: zones.BOROUGH_FLOWS_SQL,
}


@pytest.fixture(scope="module", params=["small_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently in separate sessions, since each small query uses only one core."""

    def compare(query):
        assert_same_rows(
            query(spark.newSession(), data_dir),
            run_sql(REFERENCE_SQL_BY_QUERY[query], data_dir),
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_all_reference_sql_statements_are_covered():
    for module in {inspect.getmodule(query) for query in REFERENCE_SQL_BY_QUERY}:
        assert {
            sql for name, sql in vars(module).items() if name.endswith("_SQL")
        } <= set(REFERENCE_SQL_BY_QUERY.values())
