"""Approximate aggregations with known error bounds, using sketches and sampling."""

from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal
from meterlake.operators.frames import aggregate, project, with_columns
from meterlake.schema import HAS_ROUTE, ROUTE_COLUMNS

QUANTILE_MEASURES = (
    "trip_distance",
    "trip_duration_min",
    "total_amount",
    "avg_speed_mph",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCHES_PER_MERGE = 512


def estimate_hourly_quantiles(trips: DataFrame, sketch_size: int = 8000) -> DataFrame:
    """Estimate the p50, p90 and p99 of each trip measure per pickup hour using KLL sketches.

    Each estimate is an observed value. At the default sketch size, the rank error is below 0.04%
    with 99% confidence. With only 24 groups, a single-stage merge would be limited to 24 tasks,
    so sketches from adjacent partitions are merged first.
    """
    size_literal = literal(sketch_size)
    partial_sketches = aggregate(
        with_columns(
            trips, merge_group=f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"
        ),
        "pickup_hour",
        "merge_group",
        trips="count(*)",
        **{
            name: f"kll_sketch_agg_double({name}, {size_literal})"
            for name in QUANTILE_MEASURES
        },
    )
    merged_sketches = aggregate(
        partial_sketches,
        "pickup_hour",
        trip_count="sum(trips)",
        **{
            name: f"kll_merge_agg_double({name}, {size_literal})"
            for name in QUANTILE_MEASURES
        },
    )
    return project(
        merged_sketches.unpivot(
            ["pickup_hour", "trip_count"], list(QUANTILE_MEASURES), "measure", "sketch"
        ),
        "pickup_hour",
        "measure",
        "trip_count",
        **{
            name: f"kll_sketch_get_quantile_double(sketch, {literal(q)})"
            for name, q in QUANTILES.items()
        },
    )


def estimate_daily_distinct_routes(
    trips: DataFrame, lg_config_k: int = 15
) -> DataFrame:
    """Estimate distinct routes per pickup date and trailing 7-day window using HyperLogLog sketches.

    Weekly counts come from the union of the daily sketches, so the trips are scanned once. The
    default precision gives a standard error of 0.6%.
    """
    daily_sketches = aggregate(
        trips,
        "pickup_date",
        trip_count="count(*)",
        routes=f"hll_sketch_agg(IF({HAS_ROUTE}, xxhash64({', '.join(ROUTE_COLUMNS)}), NULL), {literal(lg_config_k)})",
    )
    rolling_sketches = aggregate(
        with_columns(daily_sketches, age="explode(sequence(0, 6))"),
        "date_add(pickup_date, age) AS pickup_date",
        trip_count="sum(trip_count) FILTER (WHERE age = 0)",
        day_routes="hll_union_agg(IF(age = 0, routes, NULL))",
        week_routes="hll_union_agg(routes)",
    )
    return project(
        rolling_sketches.filter("trip_count IS NOT NULL"),
        "pickup_date",
        "trip_count",
        route_count=_estimate_distinct_count("day_routes"),
        route_count_7d=_estimate_distinct_count("week_routes"),
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips with a route.

    Route cardinality is low enough that partial aggregation shuffles no more data than a
    frequent-items sketch would, so the counts are exact.
    """
    route_counts = aggregate(
        trips.filter(HAS_ROUTE), *ROUTE_COLUMNS, est_trip_count="count(*)"
    )
    total_trips = aggregate(route_counts, trips="sum(est_trip_count)").scalar()
    counts_with_total = route_counts.withColumn("routed_trips", total_trips)
    return counts_with_total.filter(
        f"est_trip_count / routed_trips >= {literal(min_share)}"
    )


def estimate_trip_type_stats(
    trips: DataFrame, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate the trip count and mean fare per trip type from a random sample."""
    return aggregate(
        trips.select("trip_type", "total_amount").sample(
            fraction=1 / downsample_factor, seed=seed
        ),
        "trip_type",
        sample_count="count(*)",
        est_trip_count=f"count(*) * {literal(downsample_factor)}",
        est_avg_fare="avg(total_amount)",
    )


def _estimate_distinct_count(sketch: str) -> str:
    """Return SQL for an HLL sketch's estimate. The self-union makes it independent of row order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
