"""Trip metrics by pickup zone and route.

Zones and routes can be heavily skewed, so these operators avoid shuffling individual trips by
zone or route. They aggregate first and join zone names afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.functions.labels import rush_period
from meterlake.functions.sql_text import literal
from meterlake.operators.enrichment import PLAUSIBLE_SPEED
from meterlake.operators.frames import aggregate, project, with_columns
from meterlake.operators.joins import LookupTable, broadcast_if_small
from meterlake.operators.percentiles import exact_percentiles
from meterlake.operators.totals import (
    MEAN_DISTANCE,
    MEAN_DURATION,
    REVENUE,
    roll_up,
    aggregate_trip_totals,
)
from meterlake.schema import DROPOFF, HAS_ROUTE, PICKUP, ROUTE_COLUMNS
from meterlake.workspace import materialize


def zone_revenue_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pickup zone's revenue, share and rank within its borough. Unmatched zones have a null borough."""
    revenue = project(
        aggregate_trip_totals(trips, "pulocationid"),
        "pulocationid",
        "trip_count",
        total_revenue=REVENUE,
    )
    zone_lookup = project(zones, "borough", "zone_name", pulocationid="locationid")
    return project(
        revenue.join(zone_lookup, "pulocationid", "left"),
        "pulocationid",
        "borough",
        "zone_name",
        "trip_count",
        "total_revenue",
        borough_share="try_divide(total_revenue, sum(total_revenue) OVER (PARTITION BY borough))",
        borough_rank="rank() OVER (PARTITION BY borough ORDER BY total_revenue DESC)",
    )


def top_routes_by_time_of_day(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` busiest routes per time of day with zone names, breaking ties by lowest zone IDs."""
    rank_window = (
        "PARTITION BY time_of_day ORDER BY trip_count DESC, pulocationid, dolocationid"
    )
    ranked = with_columns(
        aggregate_trip_totals(trips.filter(HAS_ROUTE), "time_of_day", *ROUTE_COLUMNS),
        sort_position=f"row_number() OVER ({rank_window})",
    )
    top_routes = (
        ranked.filter(f"sort_position <= {literal(top_n)}")
        .join(
            project(zones, pulocationid="locationid", pickup_zone="zone_name"),
            "pulocationid",
            "left",
        )
        .join(
            project(zones, dolocationid="locationid", dropoff_zone="zone_name"),
            "dolocationid",
            "left",
        )
    )
    return project(
        top_routes,
        "time_of_day",
        "sort_position",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        total_revenue=REVENUE,
        avg_distance=MEAN_DISTANCE,
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip totals per origin and destination borough, with the surplus over the reverse direction.

    A persistent surplus indicates cabs returning empty. Null and unmatched zones are grouped under
    a null borough.
    """
    route_totals = (
        aggregate_trip_totals(trips, *ROUTE_COLUMNS)
        .join(
            project(zones, pulocationid="locationid", from_borough="borough"),
            "pulocationid",
            "left",
        )
        .join(
            project(zones, dolocationid="locationid", to_borough="borough"),
            "dolocationid",
            "left",
        )
    )
    bidirectional_count = "sum(trip_count) OVER (PARTITION BY sort_array(array(from_borough, to_borough)))"
    return project(
        roll_up(route_totals, "from_borough", "to_borough"),
        "from_borough",
        "to_borough",
        "trip_count",
        surplus_trips=f"IF(from_borough <=> to_borough, 0, 2 * trip_count - {bidirectional_count})",
        total_revenue=REVENUE,
        avg_duration=MEAN_DURATION,
    )


def zone_rush_hour_slowdown(trips: DataFrame) -> DataFrame:
    """Return mean rush-hour and off-peak speeds and their ratio per pickup zone, ignoring implausible speeds."""
    speeds = project(
        trips,
        "pulocationid",
        speed=f"IF({PLAUSIBLE_SPEED}, avg_speed_mph, NULL)",
        in_rush=f"{rush_period('pickup_hour')} IS NOT NULL",
    )
    zone_stats = aggregate(
        speeds,
        "pulocationid",
        rush_trips="count(speed) FILTER (WHERE in_rush)",
        offpeak_trips="count(speed) FILTER (WHERE NOT in_rush)",
        rush_speed="avg(speed) FILTER (WHERE in_rush)",
        offpeak_speed="avg(speed) FILTER (WHERE NOT in_rush)",
    )
    zones_with_speed = zone_stats.filter("rush_trips + offpeak_trips > 0")
    return with_columns(zones_with_speed, speed_ratio="rush_speed / offpeak_speed")


def zone_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of ``total_amount`` per pickup zone."""
    quantiles = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
    percentiles = exact_percentiles(trips, ["pulocationid"], "total_amount", quantiles)
    return percentiles.withColumnRenamed("group_size", "trip_count")


def route_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_route_trips: int = 5
) -> DataFrame:
    """Return trips that cost more than ``factor`` times their route's median.

    Routes with fewer than ``min_route_trips`` trips are skipped. The median is exact and uses the
    lower of the two middle values when the trip count is even.
    """
    trips_with_route = trips.filter(HAS_ROUTE)
    medians = exact_percentiles(
        trips_with_route,
        ROUTE_COLUMNS,
        "total_amount",
        {"route_median": 0.5},
        interpolate=False,
    )
    eligible_medians = materialize(
        medians.filter(f"group_size >= {literal(min_route_trips)}"), "route-medians"
    )
    joined = LookupTable(eligible_medians, list(ROUTE_COLUMNS)).join(
        trips_with_route, trips_with_route[PICKUP], "inner"
    )
    return project(
        joined.filter(f"total_amount > {literal(factor)} * route_median"),
        "trip_id",
        PICKUP,
        *ROUTE_COLUMNS,
        "total_amount",
        route_trips="group_size",
        route_median="route_median",
        fare_ratio="total_amount / route_median",
    )


def zone_peak_load(trips: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Return the peak number of concurrent trips per pickup zone and when it first occurs.

    The load is a running sum of +1 per pickup and -1 per dropoff. Events at the same timestamp
    are netted, so a trip that ends as another starts does not overlap it. Sorting all of a zone's
    events would run in a single task, so the first pass aggregates them into time slices and the
    second computes the running load only for slices that could contain the peak.
    """
    events = with_columns(
        trips.selectExpr(
            "pulocationid", f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (moment, step)"
        ),
        slice=f"floor(unix_timestamp(moment) / {literal(slice_seconds)})",
    )
    candidate_slices = broadcast_if_small(
        materialize(_find_candidate_peak_slices(events), "peak-slices")
    )
    load_deltas = aggregate(
        events.join(
            candidate_slices, expr("pulocationid <=> peak_zone AND slice = peak_slice")
        ),
        "pulocationid",
        "trip_count",
        "slice",
        "opening_load",
        "moment",
        change="sum(step)",
    )
    cumulative_delta = (
        "sum(change) OVER (PARTITION BY pulocationid, slice ORDER BY moment)"
    )
    return aggregate(
        with_columns(load_deltas, under_way=f"opening_load + {cumulative_delta}"),
        "pulocationid",
        "trip_count",
        peak_trips="max(under_way)",
        peak_at="min_by(moment, struct(-under_way, moment))",
    )


def _find_candidate_peak_slices(events: DataFrame) -> DataFrame:
    """Return slices whose upper bound (opening load plus pickups) is at least the zone's maximum opening load."""
    slices = with_columns(
        aggregate(
            events,
            "pulocationid",
            "slice",
            pickups="count_if(step > 0)",
            change="sum(step)",
        ),
        opening_load="sum(change) OVER (PARTITION BY pulocationid ORDER BY slice) - change",
    )
    slices_with_zone_stats = with_columns(
        slices,
        trip_count="sum(pickups) OVER (PARTITION BY pulocationid)",
        highest_opening="max(opening_load) OVER (PARTITION BY pulocationid)",
    )
    candidates = slices_with_zone_stats.filter(
        "pickups > 0 AND opening_load + pickups >= highest_opening"
    )
    return project(
        candidates,
        "trip_count",
        "opening_load",
        peak_zone="pulocationid",
        peak_slice="slice",
    )
