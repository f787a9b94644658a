"""Class separation metrics: centroids, within-class scatter and silhouette scores.

A label column assigns every point to one of a small number of classes. Multiple label
columns are evaluated in a single pass. All distances are squared Euclidean.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterlake.functions.numbers import linear_combination, squared_norm
from meterlake.functions.sql_text import literal
from meterlake.operators.frames import (
    aggregate,
    with_pushdown_barrier,
    project,
    with_columns,
)

# Mean distances below this are floating-point error and are treated as 0.
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClassStats:
    """Statistics for the non-empty classes of a label column. ``scatter`` is the sum of distances to the centroid."""

    labels: list
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


def compute_class_stats(
    points: DataFrame,
    feature_cols: Sequence[str],
    label_cols: Iterable[str],
    weight: str = "1D",
) -> dict[str, ClassStats]:
    """Compute class statistics per label column from sums grouped by all labels. Sizes are sums of ``weight``."""
    label_cols = list(label_cols)
    sums = ", ".join(
        f"sum({weight} * {term})"
        for term in ("1D", squared_norm(feature_cols), *feature_cols)
    )
    grouped_rows = aggregate(points, *label_cols, sums=f"array({sums})").collect()
    sums = np.array([row.sums for row in grouped_rows]).reshape(
        -1, 2 + len(feature_cols)
    )
    return {
        name: _build_class_stats([row[name] for row in grouped_rows], sums)
        for name in label_cols
    }


def compute_silhouette_scores(
    points: DataFrame,
    feature_cols: Sequence[str],
    class_stats: Mapping[str, ClassStats],
) -> dict[str, float | None]:
    """Compute the exact mean silhouette score per label column; None if it has fewer than two classes.

    A point's mean distance to the members of a class equals its distance to the centroid plus the
    class's mean scatter, so no pairwise distances are needed.
    """
    scorable = {
        name: stats for name, stats in class_stats.items() if len(stats.labels) > 1
    }
    if not scorable:
        return dict.fromkeys(class_stats)
    points = project(points, *feature_cols, *scorable)
    for name, stats in scorable.items():
        points = _with_silhouette_scores(
            with_pushdown_barrier(points), feature_cols, name, stats
        )
    return (
        dict.fromkeys(class_stats)
        | aggregate(points, **{name: f"avg({name})" for name in scorable})
        .first()
        .asDict()
    )


def _build_class_stats(row_labels: list, sums: np.ndarray) -> ClassStats:
    labels = sorted(set(row_labels))
    totals = np.zeros((len(labels), sums.shape[1]))
    for label, row in zip(row_labels, sums):
        totals[labels.index(label)] += row
    sizes, sum_squares = totals[:, 0], totals[:, 1]
    means = totals[:, 2:] / sizes[:, None]
    scatter = sum_squares - sizes * (means**2).sum(axis=1)
    return ClassStats(
        labels,
        sizes,
        means,
        np.where(scatter > _DISTANCE_TOLERANCE * sum_squares, scatter, 0.0),
    )


def _with_silhouette_scores(
    points: DataFrame, feature_cols: Sequence[str], label_col: str, stats: ClassStats
) -> DataFrame:
    """Replace each point's label with its silhouette score, which is 0 for a singleton class."""
    distance_exprs = {
        f"to_class_{i}": "norm + "
        + linear_combination(feature_cols, -2 * mean, mean @ mean + scatter / size)
        for i, (size, mean, scatter) in enumerate(
            zip(stats.sizes, stats.means, stats.scatter)
        )
    }
    intra_class_cases, nearest_class_cases = [], []
    for label, size, distance_col in zip(stats.labels, stats.sizes, distance_exprs):
        leave_one_out_factor = size / (size - 1) if size > 1 else None
        other_distance_cols = ", ".join(
            name for name in distance_exprs if name != distance_col
        )
        intra_class_cases.append(
            f"WHEN {literal(label)} THEN {distance_col} * {literal(leave_one_out_factor)}"
        )
        nearest_class_cases.append(
            f"WHEN {literal(label)} THEN least({other_distance_cols}, double('inf'))"
        )
    distances = project(
        with_columns(
            with_columns(points, norm=squared_norm(feature_cols)), **distance_exprs
        ),
        *points.columns,
        own=f"CASE {label_col} {' '.join(intra_class_cases)} END",
        other=f"CASE {label_col} {' '.join(nearest_class_cases)} END",
    )
    score_expr = f"IF(own + other > {literal(_DISTANCE_TOLERANCE)}, (other - own) / greatest(own, other), 0D)"
    return with_columns(distances, **{label_col: score_expr}).drop("own", "other")
