"""Tests for segmenting cohorts that are too large to cache on the executors as individual rows."""

import numpy as np
import pytest

from meterlake import workspace
from meterlake.models import kmeans, segments
from meterlake.plans import segments as queries
from meterlake.plans.fares import model_summary
from meterlake.plans.streams import stream_segment_refresh
from meterlake.session import session_settings
from meterlake.sources.tables import enriched_trips
from tests.records import values


@pytest.fixture(autouse=True)
def large(spark, monkeypatch):
    """Force the large-cohort code path and fail if the unpacked cohort is persisted."""
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist

    def persist_unless_cohort(df, *args):
        assert df.columns != list(
            segments.FEATURES
        ), "The cohort was kept beside its packed copy"
        return original_persist(df, *args)

    monkeypatch.setattr(kmeans, "MAX_UNPACKED_POINTS", 0)
    monkeypatch.setattr(dataframe_cls, "persist", persist_unless_cohort)


@pytest.fixture(scope="module")
def cohort(spark, small_tables):
    return segments.build_segment_cohort(enriched_trips(spark, small_tables)).toPandas()


def test_identical_blocks_sample_distinct_initial_centroids(spark):
    points = spark.range(0, 1200, 1, 12).selectExpr("double(id % 100) AS x")
    assert (
        len(kmeans.fit_kmeans(points, ["x"], [6], seed=42, max_iterations=2)[6].centres)
        == 6
    )


def test_sweep_scores_every_trip(spark, small_tables, cohort):
    for fit in segments.sweep_segments(enriched_trips(spark, small_tables)):
        points = ((cohort - cohort.mean()) / cohort.std()).to_numpy()
        distances = ((points[:, None] - fit.model.centres) ** 2).sum(axis=2)
        assert fit.wssse == pytest.approx(
            distances.min(axis=1).sum()
        ) and fit.segments.sizes.sum() == len(cohort)


def test_both_models_train_without_persisting_unpacked_cohort(spark, small_tables):
    summary = dict(values(model_summary(spark, small_tables), "model", "performance"))
    assert list(summary) == ["K-Means Clustering", "Random Forest Reg."]
    assert 0 < float(summary["K-Means Clustering"].removeprefix("Silhouette = ")) <= 1


def test_profiles_match_cohort_size_and_means(spark, small_tables, cohort):
    profiles = queries.trip_segment_profiles(spark, small_tables).toPandas()
    means = profiles["size"] @ profiles[list(segments.MEAN_COLUMNS)] / len(cohort)
    assert profiles["size"].sum() == len(cohort) and means.tolist() == pytest.approx(
        cohort.mean().tolist(), abs=0.01
    )


def test_each_chart_series_covers_full_cohort(spark, small_tables, cohort):
    series = queries.cluster_metrics(spark, small_tables).toPandas()
    assert series.groupby("metric")["size"].sum().tolist() == [len(cohort)] * len(
        segments.MEAN_COLUMNS
    )


def test_stream_segment_refresh_initialises_from_packed_cohort(spark, small_tables):
    refreshed_segments = stream_segment_refresh(spark, small_tables).where(
        "weight > 0 AND centre_shift >= 0"
    )
    assert values(refreshed_segments, "cluster") == [0, 1, 2]


def test_large_input_partition_is_split_into_bounded_partitions(spark, monkeypatch):
    rows_per_task = 20_000
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    original_converged = kmeans._converged
    task_bytes = []

    def record_partition_sizes(blocks, *args):
        sizes = blocks.selectExpr(
            "spark_partition_id() AS task", "length(points) AS size"
        ).toPandas()
        task_bytes.extend(sizes.groupby("task")["size"].sum())
        return original_converged(blocks, *args)

    monkeypatch.setattr(workspace, "ROWS_PER_LEARNING_TASK", rows_per_task)
    monkeypatch.setattr(kmeans, "_converged", record_partition_sizes)
    points = spark.range(0, rows_per_task * num_tasks, 1, 1).selectExpr(
        "double(id % 3) AS x"
    )
    fit = kmeans.fit_kmeans(points, ["x"], [3], seed=42, max_iterations=50)[3]
    assert (
        task_bytes == [8 * rows_per_task] * num_tasks
        and fit.classes.sizes.sum() == rows_per_task * num_tasks
    )


def test_packing_compresses_meter_readings_to_under_half_raw_size(spark):
    reading_exprs = (
        f"rint(exp(randn({seed})) * 100) / 100 AS x{seed}" for seed in range(6)
    )
    points = spark.range(1_500_000).selectExpr(*reading_exprs)
    packed_bytes = kmeans._pack_blocks(points, 1_500_000).toArrow().nbytes
    assert packed_bytes < 1_500_000 * 6 * 8 / 2


def test_dictionary_encoding_preserves_centroids(spark, monkeypatch):
    mixed_cardinality_exprs = (
        f"IF(id < 20000, round(randn({seed}), 1), randn({seed})) AS x{seed}"
        for seed in range(2)
    )
    points = spark.range(0, 40_001, 1, 4).selectExpr(*mixed_cardinality_exprs)
    unencoded_fits = kmeans.fit_kmeans(
        points, points.columns, [2, 5], seed=42, max_iterations=4
    )
    monkeypatch.setattr(kmeans, "MAX_UNCODED_VALUES", 0)
    assert {
        row.dictionary is None for row in kmeans._pack_blocks(points, 40_001).collect()
    } == {True, False}
    for k, fit in kmeans.fit_kmeans(
        points, points.columns, [2, 5], seed=42, max_iterations=4
    ).items():
        np.testing.assert_allclose(
            fit.centres, unencoded_fits[k].centres, rtol=0, atol=1e-12
        )
        assert fit.classes.sizes.tolist() == unencoded_fits[k].classes.sizes.tolist()


def test_dictionary_encoding_skips_high_cardinality_block():
    readings = np.arange(2**16 + 1, dtype=float).repeat(4)
    assert kmeans._dictionary_encode(readings) == (readings.tobytes(), None)


def test_equidistant_point_is_assigned_to_first_centroid_only(spark):
    blocks = kmeans._pack_blocks(spark.range(3).selectExpr("double(id) AS x"), 3)
    centroid_sets = [np.array([[0.0], [2.0]]), np.array([[1.0], [1.0], [1.0]])]
    assert [
        sums[:, -1].tolist() for sums in kmeans._sum_by_centroid(blocks, centroid_sets)
    ] == [[2, 1], [3, 0, 0]]


def test_dictionary_encoding_preserves_profiles(spark, small_tables, monkeypatch):
    unencoded_profiles = queries.trip_segment_profiles(spark, small_tables).collect()
    monkeypatch.setattr(kmeans, "MAX_UNCODED_VALUES", 0)
    assert (
        queries.trip_segment_profiles(spark, small_tables).collect()
        == unencoded_profiles
    )


def test_many_small_input_partitions_do_not_cause_skew(spark, monkeypatch):
    rows_per_task, row_count = 120, 24 * 240
    monkeypatch.setattr(workspace, "ROWS_PER_LEARNING_TASK", rows_per_task)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        blocks = kmeans._pack_blocks(
            spark.range(0, row_count, 1, 24).selectExpr("double(id) AS x"), row_count
        )
        sizes = blocks.selectExpr(
            "spark_partition_id() AS task", "length(points) / 8 AS size"
        ).toPandas()
    assert (
        sizes["size"].sum() == row_count
        and sizes.groupby("task")["size"].sum().max() <= 1.25 * rows_per_task
    )
