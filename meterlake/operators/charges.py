"""Breakdown of the total amount into itemised charges."""

from pyspark.sql import DataFrame

from meterlake.functions.numbers import (
    EXACT_TYPE,
    exact_sum,
    percentage,
    round_total,
    rounded_ratio,
)
from meterlake.operators.frames import aggregate, with_pushdown_barrier, project

# Maps each itemised charge column to the output column for its sum.
CHARGES = {
    "fare_amount": "meter_fares",
    "extra": "extras",
    "mta_tax": "taxes",
    "tip_amount": "tips",
    "tolls_amount": "tolls",
    "improvement_surcharge": "improvement_surcharges",
    "congestion_surcharge": "congestion_surcharges",
    "airport_fee": "airport_fees",
}

# Cleaning does not validate charges. Null and non-finite values are treated as 0; all others are used as is.
_FINITE_CHARGE_EXPRS = {
    name: f"IF(abs({name}) < double('inf'), {name}, 0D)" for name in CHARGES
}

UNEXPLAINED_AMOUNT = f"(total_amount - ({' + '.join(_FINITE_CHARGE_EXPRS.values())}))"
LARGEST_CHARGE = f"greatest({', '.join(f'abs(nanvl({name}, 0D))' for name in CHARGES)})"


def charge_breakdown(trips: DataFrame) -> DataFrame:
    """Break down each payment method's revenue by charge type, including the unexplained residual."""
    amount_exprs = {
        "total_revenue": "total_amount",
        **{alias: _FINITE_CHARGE_EXPRS[name] for name, alias in CHARGES.items()},
    }
    totals_df = aggregate(
        with_pushdown_barrier(project(trips, "payment_description", **amount_exprs)),
        "payment_description",
        trip_count="count(*)",
        **{name: _overflow_safe_sum(name) for name in amount_exprs},
    )
    exact_residual, large_residual = (
        " - ".join(f"{name}.{part}" for name in amount_exprs)
        for part in ("exact", "vast")
    )
    return project(
        totals_df,
        "payment_description",
        "trip_count",
        **{
            name: _combine_as_dollars(f"{name}.exact", f"{name}.vast")
            for name in amount_exprs
        },
        unexplained=_combine_as_dollars(exact_residual, large_residual),
    )


def card_tips(trips: DataFrame) -> DataFrame:
    """Compute tip frequency and amounts by trip type and time of day.

    Only card payments are included, since meters do not record cash tips.
    """
    card_trips = project(
        trips.filter("payment_description = 'Credit Card'"),
        "trip_type",
        "time_of_day",
        tip=f"greatest({_FINITE_CHARGE_EXPRS['tip_amount']}, 0D)",
    )
    agg_exprs = {
        "card_trips": "count(*)",
        "tipped": "count_if(tip > 0)",
        "tips": _overflow_safe_sum("tip"),
    }
    totals_df = aggregate(card_trips, "trip_type", "time_of_day", **agg_exprs)
    avg_tip_expr = rounded_ratio(
        _combine_as_decimal("tips.exact", "tips.vast"), "tipped"
    )
    return project(
        totals_df,
        "trip_type",
        "time_of_day",
        "card_trips",
        tipped_pct=percentage("tipped", "card_trips"),
        total_tips=_combine_as_dollars("tips.exact", "tips.vast"),
        avg_tip=f"coalesce({avg_tip_expr}, try_divide(tips.exact + tips.vast, tipped))",
    )


def _overflow_safe_sum(value: str) -> str:
    """Build a struct aggregate: ``exact`` sums values of magnitude below 1e6; ``vast`` sums the rest as doubles."""
    is_large = f"abs({value}) >= 1e6"
    return f"struct({exact_sum(f'IF({is_large}, 0D, {value})')} AS exact, sum(IF({is_large}, {value}, 0D)) AS vast)"


def _combine_as_decimal(exact_part: str, large_part: str) -> str:
    return f"try_cast(({exact_part}) + try_cast({large_part} AS {EXACT_TYPE}) AS {EXACT_TYPE})"


def _combine_as_dollars(exact_part: str, large_part: str) -> str:
    """Add both partial sums and round to cents, unless the total is too large for a double to represent cents."""
    return f"coalesce({round_total(_combine_as_decimal(exact_part, large_part))}, ({exact_part}) + ({large_part}))"
