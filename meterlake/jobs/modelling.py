"""Train the segment and fare models and save their results."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql_text import literal
from meterlake.models.fares import (
    Evaluation,
    FareModel,
    RegressionMetrics,
    evaluate_fare_model,
    build_fare_cohort,
    train_fare_model,
)
from meterlake.models.segments import (
    MEANS_SCHEMA,
    Segmentation,
    select_best_segmentation,
    build_profile_table,
    sweep_segments,
)
from meterlake.operators.charts import build_segment_series
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import create_inline_table, union_all
from meterlake.operators.joins import KeySet
from meterlake.session import run_concurrently
from meterlake.sources.report_files import ReportFolder
from meterlake.workspace import temporary_table

PROFILES = "cluster_profiles"
SUMMARY = "ml_summary"
COMPARISON = "fare_model_comparison"
SEGMENT_MODEL = "segments.json"
FARE_MODEL = "fare_model"

# The saved profiles use a dollar sign in the average fare column header.
_FARE_COLUMN = "avg_fare_usd"
_FARE_HEADING = "avg_fare_$"

PROFILES_SCHEMA = f"cluster int, size bigint, {MEANS_SCHEMA}".replace(
    _FARE_COLUMN, f"`{_FARE_HEADING}`"
)
SUMMARY_SCHEMA = "model string, config string, performance string"


class TrainedModels(NamedTuple):
    segmentation: Segmentation
    fares: Evaluation


def train_models(trips: DataFrame) -> TrainedModels:
    """Select the best segmentation while concurrently training and evaluating the fare model."""
    tasks = [
        lambda: select_best_segmentation(sweep_segments(trips)),
        lambda: evaluate_fare_model(trips),
    ]
    return TrainedModels(*run_concurrently(trips.sparkSession, tasks))


def save_profiles(
    spark: SparkSession, segmentation: Segmentation, folder: ReportFolder
) -> DataFrame:
    """Save the segment profiles in cluster order, and return them."""
    profiles = build_profile_table(spark, segmentation).withColumnRenamed(
        _FARE_COLUMN, _FARE_HEADING
    )
    return folder.save(PROFILES, profiles).withColumnRenamed(
        _FARE_HEADING, _FARE_COLUMN
    )


def segment_chart_data(folder: ReportFolder) -> DataFrame:
    """Build the segment chart series using only the saved profiles."""
    return build_segment_series(folder.read(PROFILES, PROFILES_SCHEMA))


def save_summary(
    spark: SparkSession,
    segmentation: Segmentation,
    metrics: RegressionMetrics,
    folder: ReportFolder,
) -> DataFrame:
    """Save one row per model with its configuration and metrics, and return the saved table."""
    fare_performance = f"RMSE=${_format_score(metrics.rmse, 2)}, MAE=${_format_score(metrics.mae, 2)}, R²={_format_score(metrics.r2, 4)}"
    rows = [
        (
            "K-Means Clustering",
            f"k={segmentation.k}",
            f"Silhouette = {_format_score(segmentation.silhouette, 4)}",
        ),
        ("Random Forest Reg.", "Fare Prediction", fare_performance),
    ]
    return folder.save(
        SUMMARY, create_inline_table(spark, rows, SUMMARY_SCHEMA).coalesce(1)
    )


def retrain_fare_model(
    trips: DataFrame, messages: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Train a challenger to the fare model in ``output``, which was fit on the raw ``trips``, and save the comparison.

    The challenger also trains on messages received before ``cutoff``. Both models are evaluated on the
    later messages, excluding trips in the training data to avoid leakage. The challenger is promoted only
    if its RMSE is lower, and an interruption at any point leaves one complete model active.
    """
    spark = trips.sparkSession
    model_path = f"{output}/{FARE_MODEL}"
    before_cutoff = f"received_at < {literal(cutoff)}"
    train_df = union_all([trips, messages.filter(before_cutoff)])
    current = FareModel.load(spark, model_path)
    retrained = train_fare_model(prepare(train_df))
    with (
        temporary_table(
            build_fare_cohort(
                prepare(messages.filter(f"NOT {before_cutoff}")), "trip_id"
            )
        ) as holdout_df,
        temporary_table(
            KeySet(holdout_df, "trip_id").members(train_df.select("trip_id")).distinct()
        ) as seen_ids,
    ):
        test_df = KeySet(seen_ids, "trip_id").others(holdout_df)
        test_rows = test_df.count()
        scores = [model.score(test_df) for model in (current, retrained)]
    should_promote = test_rows > 0 and scores[1].rmse < scores[0].rmse
    rows = [
        (
            name,
            build_fare_cohort(prepare(raw_df)).count(),
            test_rows,
            *metrics,
            in_service,
        )
        for name, raw_df, metrics, in_service in zip(
            ("current", "retrained"),
            (trips, train_df),
            scores,
            (not should_promote, should_promote),
        )
    ]
    schema = (
        "model_name string, cohort_rows bigint, test_rows bigint,"
        " rmse double, mae double, r2 double, in_service boolean"
    )
    comparison = ReportFolder(spark, output).save(
        COMPARISON, create_inline_table(spark, rows, schema).coalesce(1)
    )
    if should_promote:
        retrained.put_in_service(spark, model_path)
    return comparison


def _format_score(score: float | None, places: int) -> str:
    return "n/a" if score is None else f"{score:.{places}f}"
