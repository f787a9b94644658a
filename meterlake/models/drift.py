"""Detect data drift between the fare model's training data and later trips."""

from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal
from meterlake.models.fares import build_fare_cohort
from meterlake.operators.frames import aggregate, union_all, with_columns

# Skewed variables use log-scale bins, each about 1.5x the previous one. Unknown payment codes share two bins.
_BIN_EXPRS = {
    "trip_distance": "floor(ln(trip_distance) / 0.4D)",
    "trip_duration_min": "floor(ln(trip_duration_min) / 0.4D)",
    "passenger_count": "ceil(passenger_count)",
    "pickup_hour": "pickup_hour",
    "pickup_weekday": "pickup_weekday",
    "payment_type": "greatest(0, least(payment_type, 7))",
    "total_amount": "floor(ln(total_amount) / 0.4D)",
}


def compute_feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each fare feature and the label between two sets of trips.

    A PSI below 0.1 is considered stable, and above 0.25 significant drift. A pseudocount of 0.5 is added
    to both sides of every observed bin, so that a bin missing from one side still has a finite term.
    """
    cohorts = union_all(
        with_columns(build_fare_cohort(trips), is_later=literal(is_later))
        for trips, is_later in ((reference, False), (current, True))
    )
    stack_args = ", ".join(
        f"{literal(name)}, bigint({expression})"
        for name, expression in _BIN_EXPRS.items()
    )
    bin_counts = aggregate(
        cohorts.selectExpr(
            "is_later", f"stack({len(_BIN_EXPRS)}, {stack_args}) AS (variable, bin)"
        ),
        "variable",
        "bin",
        earlier="count_if(NOT is_later)",
        later="count_if(is_later)",
    )
    share_expr = "({0} + 0.5D) / sum({0} + 0.5D) OVER (PARTITION BY variable)".format
    return aggregate(
        with_columns(
            bin_counts,
            earlier_share=share_expr("earlier"),
            later_share=share_expr("later"),
        ),
        "variable",
        earlier_rows="sum(earlier)",
        later_rows="sum(later)",
        stability_index="sum((later_share - earlier_share) * ln(later_share / earlier_share))",
    )
