"""Decimal-exact rounding and sums of doubles.

Reports must match to the cent regardless of partitioning, which floating-point sums do not guarantee.
Spark's ``round`` and decimal casts would be exact, but they convert every double to a string
first, which triples scan time. These expressions use primitive arithmetic per row
and decimals only per group.
"""

from collections.abc import Iterable, Sequence

from meterlake.functions.sql_text import literal

EXACT_TYPE = "decimal(33,18)"


def is_missing(value: str) -> str:
    """Check whether a number is null or NaN."""
    return f"({value} IS NULL OR isnan({value}))"


def round_hundredths(value: str) -> str:
    """Round a non-negative double half up to two places by its decimal representation: 1.005 gives 1.01.

    The decimal representation is at least the midpoint between two hundredths if and only if
    the value is at least the double nearest to that midpoint.
    """
    floored = f"floor(({value}) * 100)"
    return f"(({floored} + int(({value}) >= ({floored} + 0.5D) / 100)) / 100)"


def exact_sum(value: str, times: str = "1") -> str:
    """Build an aggregate that sums doubles below one million as a decimal, using 18 decimal places per value.

    Hundredths, billionths and the remainder are summed as three integers. The remainder needs a string
    conversion only for the rare values with more than nine decimal places. ``times`` is the row's frequency weight.
    """
    hundredths = f"rint(({value}) * 100)"
    billionths = f"rint(({value}) * 1e9)"
    remainder = f"bigint((CAST({value} AS decimal(25,18)) * 1000000000 - bigint({billionths})) % 1 * 1000000000)"
    parts = {
        "0.01": f"bigint({hundredths})",
        "1e-9BD": f"bigint({billionths} - {hundredths} * 1e7)",
        "1e-18BD": f"IF({billionths} / 1e9 = ({value}), 0D, {remainder})",
    }
    sums = (
        f"CAST(sum({part} * ({times})) AS decimal(19,0)) * {unit}"
        for unit, part in parts.items()
    )
    return f"CAST({' + '.join(f'CAST({part} AS {EXACT_TYPE})' for part in sums)} AS {EXACT_TYPE})"


def round_total(total: str) -> str:
    """Round an exact sum half up to two places and cast it to double."""
    return f"double(round({total}, 2))"


def rounded_ratio(total: str, count: str, places: int = 2) -> str:
    """Divide a non-negative exact sum by a count and round half up. Return null if the count is 0."""
    scale = 10**places
    doubled_total = f"CAST({total} AS {EXACT_TYPE}) * {2 * scale}"
    return f"((({doubled_total} + ({count})) DIV (2 * nullif({count}, 0))) / {scale})"


def percentage(count: str, total: str, places: int = 2) -> str:
    """Compute ``count`` as a percentage of ``total``, rounded half up. Return null if the total is 0."""
    return rounded_ratio(f"100 * ({count})", total, places)


def linear_combination(
    columns: Iterable[str], weights: Iterable[float], intercept: float
) -> str:
    """Compute the weighted sum of ``columns`` plus an intercept."""
    return f"({literal(intercept)} + {dot(columns, map(literal, weights))})"


def dot(left: Iterable[str], right: Iterable[str]) -> str:
    """Compute the dot product of two equal-length vectors."""
    return f"({' + '.join(f'({a}) * ({b})' for a, b in zip(left, right, strict=True))})"


def squared_norm(values: Sequence[str]) -> str:
    """Compute the squared L2 norm of a vector."""
    return dot(values, values)
