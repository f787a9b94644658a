"""Validate raw trips and fill missing values in the valid ones.

All functions accept any source schema variant: column names in any case, times as timestamps or strings,
counts as integers or doubles, and optional columns present or absent.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterlake.functions.numbers import is_missing
from meterlake.functions.sql_text import literal
from meterlake.functions.times import ntz_to_utc, cast_to_timestamp_ntz
from meterlake.operators.frames import with_columns
from meterlake.schema import DROPOFF, PICKUP, get_column_types, require_trip_columns

# Defaults for missing values in optional columns.
DEFAULTS = {
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}


@dataclass(frozen=True)
class Bounds:
    """Upper bounds on a valid trip's distance (miles), amount (dollars) and passengers. All three must exceed 0."""

    max_distance: float = 100.0
    max_amount: float = 500.0
    max_passengers: float = 9.0


def meter_time_exprs(raw: DataFrame) -> tuple[str, str]:
    """Return pickup and dropoff as TIMESTAMP_NTZ expressions, so string times are never compared lexicographically."""
    require_trip_columns(raw)
    column_types = get_column_types(raw)
    return cast_to_timestamp_ntz(PICKUP, column_types[PICKUP]), cast_to_timestamp_ntz(
        DROPOFF, column_types[DROPOFF]
    )


def is_valid(raw: DataFrame, bounds: Bounds = Bounds()) -> str:
    """Return a SQL predicate that is true for valid trips and false or null otherwise.

    Null and NaN already fail the range checks, so the predicate is a simple conjunction that
    Spark pushes down to the Parquet reader.
    """
    pickup, dropoff = meter_time_exprs(raw)
    return (
        f"({' AND '.join(_range_predicates(bounds).values())} AND {pickup} < {dropoff})"
    )


def rule_violation_predicates(
    raw: DataFrame, bounds: Bounds = Bounds()
) -> dict[str, str]:
    """Map each cleaning rule, in order, to a SQL predicate matching the trips that violate it."""
    pickup, dropoff = meter_time_exprs(raw)
    in_range = _range_predicates(bounds)
    distance_missing = is_missing("trip_distance")
    amount_missing = is_missing("total_amount")
    return {
        "incomplete": f"{pickup} IS NULL OR {dropoff} IS NULL OR {distance_missing} OR {amount_missing}",
        "distance": f"NOT {distance_missing} AND NOT {in_range['trip_distance']}",
        "amount": f"NOT {amount_missing} AND NOT {in_range['total_amount']}",
        "passengers": f"{in_range['passenger_count']} IS NOT TRUE",
        "time_order": f"{pickup} >= {dropoff}",
    }


def filter_valid_trips(raw: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Return the valid trips with their raw values, without deduplicating."""
    return raw.filter(is_valid(raw, bounds))


def apply_rules(raw: DataFrame, *rules: str, bounds: Bounds = Bounds()) -> DataFrame:
    """Drop trips that violate any of the named rules, for analyses that need only a subset of the rules."""
    violation_predicates = rule_violation_predicates(raw, bounds)
    for rule in rules:
        raw = raw.filter(f"({violation_predicates[rule]}) IS NOT TRUE")
    return raw


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime``, the meter times as UTC timestamps."""
    pickup, dropoff = meter_time_exprs(raw)
    return with_columns(
        raw, pickup_datetime=ntz_to_utc(pickup), dropoff_datetime=ntz_to_utc(dropoff)
    )


def fill_defaults(
    raw: DataFrame, defaults: Mapping[str, object] = DEFAULTS
) -> DataFrame:
    """Replace null and NaN with defaults in the optional columns present in the input."""
    column_types = get_column_types(raw)
    fill_values = {
        name: value for name, value in defaults.items() if name.lower() in column_types
    }
    return raw.fillna(fill_values) if fill_values else raw


def clean(raw: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Filter to valid trips, fill default values and add UTC timestamps."""
    return parse_timestamps(fill_defaults(filter_valid_trips(raw, bounds)))


def _range_predicates(bounds: Bounds) -> dict[str, str]:
    limits = {
        "trip_distance": bounds.max_distance,
        "total_amount": bounds.max_amount,
        "passenger_count": bounds.max_passengers,
    }
    return {
        name: f"({name} > 0 AND {name} <= {literal(limit)})"
        for name, limit in limits.items()
    }
