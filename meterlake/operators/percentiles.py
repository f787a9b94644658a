"""Exact percentiles per group, for groups of any size.

Spark's ``percentile`` buffers a group's values in a single task's memory. This module instead
counts each distinct value, then aggregates the counts into narrow histogram bins (bands). The
cumulative count identifies the bands that contain a target rank, and only those are sorted. For
any group, a task processes at most one band or the list of bands.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal
from meterlake.operators.frames import aggregate, with_columns


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    band_width: float = 1.0,
) -> DataFrame:
    """Return ``group_size`` and one column per named quantile p for each group.

    The percentile is the value at zero-based rank p * (group_size - 1) in ascending order.
    Fractional ranks are linearly interpolated, or use the lower value if ``interpolate`` is false.
    Null keys form their own groups, null values are ignored, and all other values must be finite.
    """
    ranks = {
        name: f"{literal(float(quantile))} * (group_size - 1)"
        for name, quantile in quantiles.items()
    }
    bounding_ranks = [
        f"{round_fn}({rank})"
        for rank in ranks.values()
        for round_fn in ("floor", "ceil")
    ]
    measures = {"group_size": "max(group_size)"}
    for name, rank in ranks.items():
        lower = _value_at_rank(f"floor({rank})")
        upper = _value_at_rank(f"ceil({rank})")
        interpolated = f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
        measures[name] = interpolated if interpolate else lower
    return aggregate(
        _get_candidate_values(df, keys, column, bounding_ranks, band_width),
        *keys,
        **measures,
    )


def _get_candidate_values(
    df: DataFrame, keys: Sequence[str], column: str, ranks: list[str], band_width: float
) -> DataFrame:
    """Return the distinct values in bands containing a target rank, each with its lowest rank as ``first_place``."""
    value_counts = with_columns(
        aggregate(
            df.filter(f"{column} IS NOT NULL"),
            *keys,
            f"{column} AS value",
            copies="count(*)",
        ),
        band=f"floor(value / {literal(band_width)})",
    )
    group_cols = ", ".join(keys)
    bands = with_columns(
        aggregate(value_counts, *keys, "band", band_size="sum(copies)"),
        band_start=f"sum(band_size) OVER (PARTITION BY {group_cols} ORDER BY band) - band_size",
        group_size=f"sum(band_size) OVER (PARTITION BY {group_cols})",
    )
    target_bands = bands.filter(
        " OR ".join(
            f"{rank} - band_start BETWEEN 0 AND band_size - 1" for rank in ranks
        )
    )
    # Wrap the join keys in a struct to make the join null-safe.
    band_id = f"struct({group_cols}, band) AS band_id"
    candidates = value_counts.selectExpr("*", band_id).join(
        target_bands.selectExpr(band_id, "band_start", "group_size"), "band_id"
    )
    offset_in_band = "sum(copies) OVER (PARTITION BY band_id ORDER BY value) - copies"
    return with_columns(candidates, first_place=f"band_start + {offset_in_band}")


def _value_at_rank(rank: str) -> str:
    return f"max(IF(first_place <= {rank}, value, NULL))"
