"""Per-group counts and exact sums from which all report metrics are derived.

The totals are additive with no loss of precision, so one scan can feed many reports, subtotals
can be rolled up, and stored totals can be updated incrementally without rereading earlier batches.
Spark prunes unused aggregates and their source columns.
"""

from pyspark.sql import DataFrame

from meterlake.functions.numbers import exact_sum, round_total, rounded_ratio
from meterlake.operators.enrichment import PLAUSIBLE_SPEED
from meterlake.operators.frames import aggregate

TOTAL_AGGREGATES = {
    "trip_count": "count(*)",
    "amount_sum": exact_sum("total_amount"),
    "distance_sum": exact_sum("trip_distance"),
    "duration_sum": exact_sum("trip_duration_min"),
    "speed_count": f"count_if({PLAUSIBLE_SPEED})",
    "speed_sum": exact_sum(f"IF({PLAUSIBLE_SPEED}, avg_speed_mph, 0D)"),
}

REVENUE = round_total("amount_sum")
MEAN_FARE = rounded_ratio("amount_sum", "trip_count")
MEAN_DISTANCE = rounded_ratio("distance_sum", "trip_count")
MEAN_DURATION = rounded_ratio("duration_sum", "trip_count")
MEAN_SPEED = rounded_ratio("speed_sum", "speed_count")


def aggregate_trip_totals(trips: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Group enriched trips by ``keys`` and compute the standard totals plus any ``extra_aggs``."""
    return aggregate(trips, *keys, **TOTAL_AGGREGATES, **extra_aggs)


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return aggregate(
        totals,
        *keys,
        **{name: f"sum({name})" for name in TOTAL_AGGREGATES if name in totals.columns},
    )
