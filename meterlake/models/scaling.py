"""Z-score standardisation of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations, computed over ``rows`` rows."""

    columns: list[str]
    rows: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the column statistics in a single pass.

        Constant columns are detected by min and max, since rounding error can make their standard deviation nonzero.
        """
        stddev_exprs = (
            f"IF(min({name}) < max({name}), stddev_samp({name}), 0D)"
            for name in columns
        )
        mean_exprs = (f"coalesce(avg({name}), 0D)" for name in columns)
        stats_df = df.selectExpr(
            "count(*)",
            f"array({', '.join(mean_exprs)})",
            f"array({', '.join(stddev_exprs)})",
        )
        return cls(list(columns), *stats_df.first())

    def expressions(self) -> list[str]:
        """Return a z-score SQL expression for each column. Constant columns scale to 0."""
        return [
            (
                f"coalesce(({name} - {literal(mean)}) / {literal(stddev)}, 0D)"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]

    def undo(self, point: np.ndarray) -> list[float]:
        """Inverse-transform a scaled point to the original units."""
        return (point * self.deviations + self.means).tolist()
