import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from meterlake import prepare, workspace
from meterlake.errors import MissingInputError, NotEnoughTripsError
from meterlake.functions.labels import TRIP_TYPES
from meterlake.models import kmeans, segments
from meterlake.models.kmeans import fit_kmeans
from meterlake.models.segments import (
    FEATURES,
    MEAN_COLUMNS,
    SCALED_FEATURES,
    SegmentModel,
)
from meterlake.plans import segments as queries
from meterlake.sources.tables import enriched_trips
from meterlake.workspace import cache_for_training
from tests.records import make_df, make_trip, values


def standardise_features(rows, like=None):
    like = (rows if like is None else like)[list(FEATURES)]
    return ((rows[list(FEATURES)] - like.mean()) / like.std()).to_numpy()


def squared_distances(points, other_points):
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def pairwise_silhouette(points, labels):
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        other_member_count = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(other_member_count, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if other_member_count and max(a, b) else 0)
    return np.mean(scores)


@pytest.fixture(scope="module")
def three_kinds(spark):
    """Return synthetic trips that form three well-separated clusters."""
    rng = random.Random(1)
    trip_specs = (
        [(1, 600, 30, 1)] * 60 + [(20, 1800, 60, 1)] * 40 + [(8, 3600, 150, 6)] * 20
    )
    rows = [
        make_trip(
            seconds=seconds,
            trip_distance=miles * rng.uniform(1, 1.05),
            total_amount=amount,
            passenger_count=passengers,
        )
        for miles, seconds, amount, passengers in trip_specs
    ]
    return prepare(make_df(spark, rows))


def test_cohort_speed_bounds_are_inclusive(spark):
    rows = [
        make_trip(seconds=3600, trip_distance=miles)
        for miles in (0.99, 1.0, 80.0, 80.01)
    ]
    rows += [make_trip(seconds=60, trip_distance=0.1), make_trip(seconds=0.5)]
    assert values(
        segments.build_segment_cohort(prepare(make_df(spark, rows))), "avg_speed_mph"
    ) == [1.0, 80.0]


def test_sweep_recovers_synthetic_clusters(spark, three_kinds):
    sweep = segments.sweep_segments(three_kinds)
    assert values(segments.build_sweep_table(spark, sweep), "k", "chosen") == [
        (k, k == 3) for k in range(2, 7)
    ]
    profiles = segments.build_profile_table(
        spark, segments.select_best_segmentation(sweep)
    )
    assert values(profiles, "size", "avg_fare_usd") == [
        (20, 150.0),
        (40, 60.0),
        (60, 30.0),
    ]


def test_fit_quality_and_scores_match_mllib_on_full_cohort(spark, small_tables):
    trips = enriched_trips(spark, small_tables)
    assembler = VectorAssembler(inputCols=list(SCALED_FEATURES), outputCol="features")
    for fit in segments.sweep_segments(trips):
        assignments = fit.model.assign(segments.build_segment_cohort(trips))
        vectors = assembler.transform(
            segments.with_scaled_features(assignments, fit.model.scaling)
        )
        assert fit.silhouette == pytest.approx(
            ClusteringEvaluator(predictionCol="cluster").evaluate(vectors)
        )
        assert fit.wssse == pytest.approx(sum(values(assignments, "squared_distance")))
        # The same seed gives the same initial centroids only if the rows are partitioned identically.
        with cache_for_training(segments.build_segment_cohort(trips)) as cohort:
            points = assembler.transform(
                segments.with_scaled_features(cohort, fit.model.scaling)
            )
            assert (
                fit.wssse
                <= 1.000001
                * KMeans(k=fit.k, seed=42, maxIter=50).fit(points).summary.trainingCost
            )


def test_all_k_values_share_each_pass_and_match_mllib_centroids(spark, monkeypatch):
    points = spark.range(20_000).selectExpr("randn(1) AS x", "randn(2) AS y")
    original_map_batches = kmeans.map_batches
    calls = []
    monkeypatch.setattr(
        kmeans,
        "map_batches",
        lambda *args: calls.append(args) or original_map_batches(*args),
    )
    fits = fit_kmeans(points, ["x", "y"], [2, 3, 4], seed=42, max_iterations=5)
    assert len(calls) == 1 + 5
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    for k, fit in fits.items():
        np.testing.assert_allclose(
            fit.centres, KMeans(k=k, seed=42, maxIter=5).fit(vectors).clusterCenters()
        )


def test_large_cohort_initialises_centroids_without_copying_points_per_k(
    spark, three_kinds, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_UNPACKED_POINTS", 0)
    monkeypatch.setattr(
        KMeans, "_fit", lambda *_: pytest.fail("The points were copied for one k")
    )
    best = segments.select_best_segmentation(
        segments.sweep_segments(three_kinds, [2, 3, 4])
    )
    assert sorted(best.segments.sizes) == [20, 40, 60]
    identical_points_fit = fit_kmeans(
        spark.range(3).selectExpr("2D AS x"), ["x"], [3], seed=42, max_iterations=50
    )[3]
    assert identical_points_fit.centres.tolist() == [[2.0]]


def test_cache_for_training_caps_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_LEARNING_TASK", 100)
    row_count = 250 * spark.sparkContext.defaultParallelism
    with cache_for_training(spark.range(0, row_count, 1, 1)) as repartitioned_df:
        sizes = values(
            repartitioned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(sizes) == row_count and max(sizes) <= 100


def test_rare_outliers_do_not_form_cluster_in_large_dataset(spark):
    inliers = spark.range(2_000_000).selectExpr(
        "pmod(id, 2) * 2 - 1 + randn(1) / 5 AS x", "randn(2) / 5 AS y"
    )
    outliers = spark.range(3).selectExpr("0D AS x", "7D + id AS y")
    fit = fit_kmeans(
        inliers.union(outliers), ["x", "y"], [2], seed=42, max_iterations=50
    )[2]
    assert sorted(fit.centres[:, 0]) == pytest.approx([-1, 1], abs=0.01)


def test_identical_trips_form_single_segment(spark):
    best = segments.select_best_segmentation(
        segments.sweep_segments(prepare(make_df(spark, [make_trip()] * 7)), [2, 3])
    )
    assert (best.k, best.silhouette, best.wssse) == (2, None, 0.0)
    assert values(
        segments.build_profile_table(spark, best), "cluster", "size", "avg_fare_usd"
    ) == [(0, 7, 15.0)]


def test_empty_cohort_and_missing_model_file_raise_errors(spark, tmp_path):
    with pytest.raises(NotEnoughTripsError):
        segments.fit_segments(prepare(make_df(spark, [make_trip(seconds=0.5)])))
    with pytest.raises(MissingInputError):
        SegmentModel.load(spark, str(tmp_path / "absent.json"))


def test_new_trips_are_assigned_using_training_centroids_and_scaling(
    spark, small_tables
):
    train_trips = queries.trip_segment_assignments(spark, small_tables).toPandas()
    new_trips = queries.segment_new_trips(spark, small_tables).toPandas()
    points = standardise_features(train_trips)
    means = np.array(
        [points[train_trips.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        squared_distances(points, means).argmin(axis=1) == train_trips.cluster
    ).mean() >= 0.95

    centroids = segments.fit_segments(enriched_trips(spark, small_tables)).centres
    distances = squared_distances(
        standardise_features(new_trips, like=train_trips), centroids
    )
    assert new_trips.cluster.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(new_trips.squared_distance, distances.min(axis=1))


def test_chart_series_match_cohort_size_and_means(spark, small_tables):
    series = (
        queries.cluster_metrics(spark, small_tables)
        .toPandas()
        .replace("avg_fare_$", "avg_fare_usd")
    )
    cohort = segments.build_segment_cohort(
        enriched_trips(spark, small_tables)
    ).toPandas()
    for feature, metric in zip(FEATURES, MEAN_COLUMNS):
        rows = series[series.metric == metric]
        assert rows["size"].sum() == len(cohort)
        assert np.average(rows.metric_value, weights=rows["size"]) == pytest.approx(
            cohort[feature].mean(), abs=0.01
        )


@pytest.mark.parametrize(
    "tables, max_iterations",
    [("odd_tables", 50), ("small_tables", 50), ("small_tables", 3)],
)
def test_refinement_matches_reference_kmeans(spark, request, tables, max_iterations):
    trips = enriched_trips(spark, request.getfixturevalue(tables))
    cohort = segments.build_segment_cohort(trips, "trip_type").toPandas()
    points = standardise_features(cohort)
    centroids = np.array(
        [points[cohort.trip_type == name].mean(axis=0) for name in TRIP_TYPES]
    )
    for _ in range(max_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(3)]
        )

    for cluster, row in enumerate(
        segments.refine_trip_types(trips, max_iterations).collect()
    ):
        cluster_mask = labels == cluster
        cluster_sse = ((points[cluster_mask] - centroids[cluster]) ** 2).sum()
        assert tuple(row)[:2] == (TRIP_TYPES[cluster], cluster_mask.sum())
        assert tuple(row)[2:] == pytest.approx(
            (*cohort[cluster_mask][list(FEATURES)].mean(), cluster_sse), rel=1e-9
        )


def test_refinement_reports_empty_cluster(spark):
    cheap = {"seconds": 600, "total_amount": 10.0}
    expensive = {"seconds": 3000, "total_amount": 100.0}
    rows = [
        make_trip(trip_distance=miles, **overrides)
        for miles, overrides in [
            (2, cheap),
            (2.01, cheap),
            (10, expensive),
            (10.01, expensive),
        ]
    ]
    rows = [row | {"passenger_count": 1 + row["trip_distance"] // 5} for row in rows]
    refined = segments.refine_trip_types(prepare(make_df(spark, rows))).collect()
    assert [row.size for row in refined] == [2, 0, 2]
    assert tuple(refined[1]) == ("Medium", 0, *[None] * 7)


def test_class_silhouettes_match_pairwise_definition(spark, odd_tables):
    trips = enriched_trips(spark, odd_tables)
    cohort = segments.build_segment_cohort(
        trips, "trip_type", "time_of_day", "day_type"
    ).toPandas()
    points = standardise_features(cohort)
    for row in segments.score_labellings(trips).collect():
        labels = cohort[row.labelling].to_numpy()
        wssse = sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
        assert tuple(row)[1:] == pytest.approx(
            (len(set(labels)), pairwise_silhouette(points, labels), wssse)
        )


def test_singleton_and_coincident_classes_have_zero_silhouette(spark):
    rows = (
        [make_trip("2023-01-10 08:00")] * 2
        + [make_trip("2023-01-10 13:00")] * 2
        + [make_trip("2023-01-10 23:00", trip_distance=5)]
    )
    scores = segments.score_labellings(prepare(make_df(spark, rows))).collect()
    assert [tuple(row)[:3] for row in scores] == [
        ("trip_type", 2, pytest.approx(0.8)),
        ("time_of_day", 3, 0.0),
        ("day_type", 1, None),
    ]


def test_empty_input_returns_no_segments_and_null_scores(spark, empty_tables):
    assert queries.segment_refinement(spark, empty_tables).count() == 0
    assert (
        values(
            queries.trip_class_silhouette(spark, empty_tables),
            "class_count",
            "silhouette",
        )
        == [(0, None)] * 3
    )
