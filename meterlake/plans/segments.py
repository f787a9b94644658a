"""Queries that cluster trips into behavioural segments."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.modelling import save_profiles, segment_chart_data
from meterlake.models import segments
from meterlake.plans.definitions import ENRICHED_TRIPS
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.tables import enriched_trips
from meterlake.workspace import make_unique_path


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segmentation features, both unscaled and standardised."""
    return segments.build_feature_table(enriched_trips(spark, data_dir), "trip_id")


_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0) AS {scaled_name}"
    for name, scaled_name in zip(segments.FEATURES, segments.SCALED_FEATURES)
)

SEGMENT_FEATURES_SQL = f"""
SELECT trip_id, {", ".join(segments.FEATURES)}, {_Z_SCORES}
FROM {ENRICHED_TRIPS} WHERE trip_duration_min > 0 AND fare_per_mile > 0 AND avg_speed_mph BETWEEN 1 AND 80
"""


def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score and within-cluster sum of squares for k from 2 to 6."""
    return segments.build_sweep_table(
        spark, segments.sweep_segments(enriched_trips(spark, data_dir))
    )


def trip_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of segments by silhouette score, and save each segment's profile."""
    return _save_best_profiles(
        spark, data_dir, ReportFolder(spark, make_unique_path(spark, "reports"))
    )


def cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the segment profiles, and reshape the saved files into data series for the segment chart."""
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    _save_best_profiles(spark, data_dir, folder)
    return segment_chart_data(folder)


def trip_segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-segment model and assign each cohort trip to a segment."""
    trips = enriched_trips(spark, data_dir)
    return (
        segments.fit_segments(trips)
        .assign(segments.build_segment_cohort(trips, "trip_id"))
        .drop("squared_distance")
    )


def segment_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a three-segment model, then load it to assign feed trips to segments."""
    model_path = f"{make_unique_path(spark, 'segment-model')}/segments.json"
    segments.fit_segments(enriched_trips(spark, data_dir)).save(spark, model_path)
    feed_cohort = segments.build_segment_cohort(
        enriched_trips(spark, data_dir, "trip_feed"), "message_id"
    )
    return segments.SegmentModel.load(spark, model_path).assign(feed_cohort)


def segment_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reproducible segments by initialising k-means from the short, medium and long trip types."""
    return segments.refine_trip_types(enriched_trips(spark, data_dir))


def trip_class_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores using each of trip type, time of day and day type as the cluster label."""
    return segments.score_labellings(enriched_trips(spark, data_dir))


def _save_best_profiles(
    spark: SparkSession, data_dir: str, folder: ReportFolder
) -> DataFrame:
    sweep_results = segments.sweep_segments(enriched_trips(spark, data_dir))
    return save_profiles(
        spark, segments.select_best_segmentation(sweep_results), folder
    )
