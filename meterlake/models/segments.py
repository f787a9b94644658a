"""Behavioural trip segmentation using k-means."""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MissingInputError
from meterlake.functions.labels import TRIP_TYPES
from meterlake.functions.numbers import squared_norm
from meterlake.functions.sql_text import case_when, literal, quoted
from meterlake.models.classes import (
    ClassStats,
    compute_silhouette_scores,
    compute_class_stats,
)
from meterlake.models.kmeans import (
    cache_if_small,
    fit_kmeans,
    run_lloyd_iterations,
    with_nearest_centroid,
)
from meterlake.models.scaling import Scaling
from meterlake.operators.frames import (
    with_pushdown_barrier,
    project,
    create_inline_table,
    with_columns,
)
from meterlake.sources.files import Location
from meterlake.workspace import cache_for_training

logger = logging.getLogger(__name__)

# K-means hyperparameters, including the values of k to sweep and the default k.
SEED = 42
MAX_ITERATIONS = 50
SEGMENT_COUNTS = range(2, 7)
DEFAULT_SEGMENT_COUNT = 3

# Behavioural features, and the matching column names for their scaled values and means.
FEATURES = (
    "trip_distance",
    "trip_duration_min",
    "total_amount",
    "fare_per_mile",
    "avg_speed_mph",
    "passenger_count",
)
SCALED_FEATURES = (
    "z_distance",
    "z_duration",
    "z_amount",
    "z_fare_per_mile",
    "z_speed",
    "z_passengers",
)
MEAN_COLUMNS = (
    "avg_distance_mi",
    "avg_duration_min",
    "avg_fare_usd",
    "avg_fare_per_mi",
    "avg_speed_mph",
    "avg_passengers",
)

MEANS_SCHEMA = ", ".join(f"{name} double" for name in MEAN_COLUMNS)


def build_segment_cohort(trips: DataFrame, *kept: str) -> DataFrame:
    """Select the ``kept`` columns and features of trips with a plausible duration, fare and speed."""
    features_df = with_pushdown_barrier(project(trips, *map(quoted, kept), *FEATURES))
    return features_df.filter(
        "trip_duration_min > 0 AND fare_per_mile > 0 AND avg_speed_mph BETWEEN 1 AND 80"
    )


def with_scaled_features(cohort: DataFrame, scaling: Scaling) -> DataFrame:
    """Add the standardised features."""
    return with_columns(cohort, **dict(zip(SCALED_FEATURES, scaling.expressions())))


def build_feature_table(trips: DataFrame, *kept: str) -> DataFrame:
    """Return the cohort with both unscaled features and features standardised over the whole cohort."""
    return with_scaled_features(
        build_segment_cohort(trips, *kept),
        Scaling.fit(build_segment_cohort(trips), FEATURES),
    )


@dataclass(frozen=True)
class SegmentModel:
    """The feature scaling, the centroids in scaled units, and the trip count per centroid."""

    scaling: Scaling
    centres: np.ndarray
    weights: np.ndarray

    def assign(self, cohort: DataFrame) -> DataFrame:
        """Add each trip's nearest ``cluster`` and its ``squared_distance`` to that centroid in scaled units."""
        distance_exprs = (
            squared_norm(
                [
                    f"{name} - {literal(value)}"
                    for name, value in zip(SCALED_FEATURES, centroid)
                ]
            )
            for centroid in self.centres
        )
        when_clauses = " ".join(
            f"WHEN {cluster} THEN {distance}"
            for cluster, distance in enumerate(distance_exprs)
        )
        labelled_df = with_nearest_centroid(
            with_scaled_features(cohort, self.scaling),
            SCALED_FEATURES,
            {"cluster": self.centres},
        )
        return with_columns(
            labelled_df, squared_distance=f"CASE cluster {when_clauses} END"
        ).drop(*SCALED_FEATURES)

    def to_dict(self) -> dict:
        return {
            "scaling": asdict(self.scaling),
            "centres": self.centres.tolist(),
            "weights": self.weights.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "SegmentModel":
        return cls(
            Scaling(**data["scaling"]),
            np.array(data["centres"]),
            np.array(data["weights"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        Location(spark, path).write_text(json.dumps(self.to_dict(), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        file = Location(spark, path)
        if not file.exists():
            raise MissingInputError(f"No segment model is saved at {path}")
        data = json.loads(file.read_text())
        if "withdrawn" in data:
            raise MissingInputError(
                f"The segment model at {path} is withdrawn: {data['withdrawn']}"
            )
        return cls.from_dict(data)

    @staticmethod
    def withdraw(spark: SparkSession, path: str, reason: str) -> None:
        """Overwrite any model at ``path`` with a tombstone, so ``load`` fails until a new one is saved."""
        if (file := Location(spark, path)).exists():
            file.write_text(json.dumps({"withdrawn": reason}))


@dataclass(frozen=True)
class Segmentation:
    """A fitted model and its metrics for one k. The silhouette is None if all trips fall into one segment."""

    k: int
    model: SegmentModel
    segments: ClassStats
    silhouette: float | None
    wssse: float


def fit_segments(
    trips: DataFrame, k: int = DEFAULT_SEGMENT_COUNT, seed: int = SEED
) -> SegmentModel:
    """Fit ``k`` segments to the whole cohort."""
    with _prepare_clustering_input(trips) as (points, scaling):
        fit = fit_kmeans(
            points, SCALED_FEATURES, [k], seed, MAX_ITERATIONS, scaling.rows
        )[k]
    return SegmentModel(scaling, fit.centres, fit.classes.sizes)


def sweep_segments(
    trips: DataFrame, segment_counts: Iterable[int] = SEGMENT_COUNTS, seed: int = SEED
) -> list[Segmentation]:
    """Fit and score a segmentation of the whole cohort for each segment count."""
    with _prepare_clustering_input(trips) as (points, scaling):
        fits = fit_kmeans(
            points, SCALED_FEATURES, segment_counts, seed, MAX_ITERATIONS, scaling.rows
        )
        labelled_df = with_nearest_centroid(
            points, SCALED_FEATURES, {f"k{k}": fit.centres for k, fit in fits.items()}
        )
        scores = compute_silhouette_scores(
            labelled_df,
            SCALED_FEATURES,
            {f"k{k}": fit.classes for k, fit in fits.items()},
        )
    sweep = [
        Segmentation(
            k,
            SegmentModel(scaling, fit.centres, fit.classes.sizes),
            fit.classes,
            scores[f"k{k}"],
            fit.cost,
        )
        for k, fit in fits.items()
    ]
    for fit in sweep:
        logger.info(
            "k=%d: silhouette %s, within-cluster sum of squares %.2f",
            fit.k,
            fit.silhouette,
            fit.wssse,
        )
    return sweep


def select_best_segmentation(sweep: Sequence[Segmentation]) -> Segmentation:
    """Return the fit with the highest silhouette score. Ties go to the smallest k."""
    return max(
        sweep,
        key=lambda fit: (-1.0 if fit.silhouette is None else fit.silhouette, -fit.k),
    )


def build_sweep_table(spark: SparkSession, sweep: Sequence[Segmentation]) -> DataFrame:
    """Return one row of metrics per k, flagging the best fit."""
    best = select_best_segmentation(sweep)
    rows = [
        (fit.k, fit.model.scaling.rows, fit.silhouette, fit.wssse, fit is best)
        for fit in sweep
    ]
    return create_inline_table(
        spark,
        rows,
        "k int, cohort_rows bigint, silhouette double, wssse double, chosen boolean",
    )


def build_profile_table(spark: SparkSession, fit: Segmentation) -> DataFrame:
    """Return each non-empty segment's size and unscaled feature means (to two decimals), in cluster order."""
    segments = fit.segments
    rows = [
        (cluster, size, *(round(value, 2) for value in fit.model.scaling.undo(mean)))
        for cluster, size, mean in zip(segments.labels, segments.sizes, segments.means)
    ]
    return create_inline_table(
        spark, rows, f"cluster int, size bigint, {MEANS_SCHEMA}"
    ).coalesce(1)


def refine_trip_types(
    trips: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means deterministically, using the trip type means as initial centroids.

    Returns one row per initial type: the segment's size, unscaled means and within-cluster sum of squares.
    """
    schema = f"start_type string, size bigint, {MEANS_SCHEMA}, wssse double"
    type_index_expr = case_when(
        {index: f"trip_type = {literal(name)}" for index, name in enumerate(TRIP_TYPES)}
    )
    with _prepare_scaled_cohort(
        with_columns(trips, type_no=type_index_expr), "type_no"
    ) as (points, scaling):
        if scaling.rows == 0:
            return create_inline_table(trips.sparkSession, [], schema)
        type_stats = compute_class_stats(points, SCALED_FEATURES, ["type_no"])[
            "type_no"
        ]
        segments = run_lloyd_iterations(
            points.drop("type_no"), SCALED_FEATURES, [type_stats.means], max_iterations
        )[0].classes
    metrics = {
        cluster: (size, *scaling.undo(mean), scatter)
        for cluster, size, mean, scatter in zip(
            segments.labels, segments.sizes, segments.means, segments.scatter
        )
    }
    empty_metrics = (0, *[None] * len(MEAN_COLUMNS), None)
    rows = [
        (TRIP_TYPES[index], *metrics.get(cluster, empty_metrics))
        for cluster, index in enumerate(type_stats.labels)
    ]
    return create_inline_table(trips.sparkSession, rows, schema)


def score_labellings(
    trips: DataFrame,
    label_columns: Sequence[str] = ("trip_type", "time_of_day", "day_type"),
) -> DataFrame:
    """Compute silhouette and within-class sum of squares for rule-based labels, as a baseline for learned segments."""
    points = build_feature_table(trips, *label_columns)
    class_stats = compute_class_stats(points, SCALED_FEATURES, label_columns)
    scores = compute_silhouette_scores(points, SCALED_FEATURES, class_stats)
    rows = [
        (name, len(stats.labels), scores[name], stats.scatter.sum())
        for name, stats in class_stats.items()
    ]
    return create_inline_table(
        trips.sparkSession,
        rows,
        "labelling string, class_count int, silhouette double, wssse double",
    )


@contextmanager
def _prepare_clustering_input(trips: DataFrame) -> Iterator[tuple[DataFrame, Scaling]]:
    cohort = build_segment_cohort(trips)
    scaling = Scaling.fit(cohort, FEATURES)
    with cache_if_small(cohort, scaling.rows) as training_df:
        yield with_scaled_features(training_df, scaling).drop(*FEATURES), scaling


@contextmanager
def _prepare_scaled_cohort(
    trips: DataFrame, *kept: str
) -> Iterator[tuple[DataFrame, Scaling]]:
    with cache_for_training(build_segment_cohort(trips, *kept)) as cohort:
        scaling = Scaling.fit(cohort, FEATURES)
        yield with_scaled_features(cohort, scaling).drop(*FEATURES), scaling
