"""Queries that train, evaluate and monitor the fare model and its baselines."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.modelling import (
    FARE_MODEL,
    retrain_fare_model,
    save_summary,
    train_models,
)
from meterlake.models import baselines, drift, fares
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import union_all
from meterlake.plans.definitions import (
    ENRICHED_FEED,
    ENRICHED_TRIPS,
    VALID_TRIPS,
    number,
)
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.tables import enriched_trips, read_raw_trips
from meterlake.workspace import make_unique_path

RETRAINING_CUT_OFF = datetime(2023, 2, 6)


def fare_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's feature table with an 80/20 train/test split."""
    return fares.split_cohort(enriched_trips(spark, data_dir), "trip_id").rows


def fare_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest fare model and evaluate it on the test set."""
    return fares.build_evaluation_table(
        spark, fares.evaluate_fare_model(enriched_trips(spark, data_dir))
    )


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows, with a fare prediction for each test row."""
    split = fares.split_cohort(enriched_trips(spark, data_dir), "trip_id")
    return union_all(
        [split.train, fares.fit_fare_model(split.train).predict(split.test)]
    )


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model and return its feature importances."""
    return fares.build_importance_table(
        spark, fares.train_fare_model(enriched_trips(spark, data_dir))
    )


def fare_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the fare model's tree depth with three-fold cross-validation."""
    return fares.tune_depth(enriched_trips(spark, data_dir))


def fare_model_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fare model, then load it and compute its daily prediction error on the feed."""
    model_path = make_unique_path(spark, "fare-model")
    fares.train_fare_model(enriched_trips(spark, data_dir)).save(model_path)
    return fares.compute_daily_error(
        fares.FareModel.load(spark, model_path),
        enriched_trips(spark, data_dir, "trip_feed"),
    )


def fare_model_retraining(
    spark: SparkSession, data_dir: str, cut_off: datetime = RETRAINING_CUT_OFF
) -> DataFrame:
    """Retrain the saved fare model with feed trips, and keep the model that scores better on the latest trips."""
    trips = read_raw_trips(spark, data_dir)
    output_dir = make_unique_path(spark, "retraining")
    fares.train_fare_model(prepare(trips)).save(f"{output_dir}/{FARE_MODEL}")
    return retrain_fare_model(
        trips, read_raw_trips(spark, data_dir, "trip_feed"), cut_off, output_dir
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the segmentation and fare models, and save a two-row summary of their parameters and metrics."""
    segmentation, evaluation = train_models(enriched_trips(spark, data_dir))
    return save_summary(
        spark,
        segmentation,
        evaluation.scores,
        ReportFolder(spark, make_unique_path(spark, "reports")),
    )


def linear_fare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline on the fare model's features and return its coefficients and error metrics."""
    return baselines.fit_linear_baseline(enriched_trips(spark, data_dir))


def route_fare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each route's historical mean fare as a baseline predictor for feed trips."""
    return baselines.evaluate_route_baseline(
        enriched_trips(spark, data_dir), enriched_trips(spark, data_dir, "trip_feed")
    )


ROUTE_FARE_BASELINE_SQL = f"""
WITH past AS (SELECT * FROM {VALID_TRIPS} WHERE total_amount BETWEEN 2 AND 200),
     routes AS (SELECT pulocationid, dolocationid, avg(total_amount) AS usual FROM past GROUP BY ALL),
     later AS (SELECT *, total_amount - coalesce(usual, (SELECT avg(total_amount) FROM past)) AS miss
               FROM {ENRICHED_FEED} LEFT JOIN routes USING (pulocationid, dolocationid)
               WHERE total_amount BETWEEN 2 AND 200)
SELECT trip_type, count(*) AS trip_count, count(*) - count(usual) AS fallback_count, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, 1 - avg(miss * miss) / nullif(var_pop(total_amount), 0) AS r2
FROM later GROUP BY trip_type
"""


def fare_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the fare features and the total amount."""
    return baselines.compute_feature_correlations(enriched_trips(spark, data_dir))


_COHORT_PREDICATE = "trip_duration_min > 0 AND total_amount BETWEEN 2 AND 200 AND payment_type IS NOT NULL"

FARE_FEATURE_CORRELATIONS_SQL = (
    f"WITH cohort AS (FROM {ENRICHED_TRIPS} WHERE {_COHORT_PREDICATE}) "
    + " UNION ALL ".join(
        f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS cohort_rows,
               {number(f"corr({a}, {b})")} AS correlation FROM cohort"""
        for a, b in combinations(baselines.VARIABLES, 2)
    )
)


def fare_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fare feature's drift from the training data to the feed as a population stability index."""
    return drift.compute_feature_drift(
        enriched_trips(spark, data_dir), enriched_trips(spark, data_dir, "trip_feed")
    )


FARE_FEATURE_DRIFT_SQL = f"""
WITH binned AS (
         SELECT message_id, floor(ln(COLUMNS(['trip_distance', 'trip_duration_min', 'total_amount'])) / 0.4),
                ceil(passenger_count) AS passenger_count, pickup_hour, pickup_weekday,
                least(greatest(payment_type, 0), 7) AS payment_type
         FROM (FROM {ENRICHED_TRIPS} UNION ALL BY NAME FROM {ENRICHED_FEED}) WHERE {_COHORT_PREDICATE}),
     shares AS (
         SELECT variable, count(*) - count(message_id) AS earlier, count(message_id) AS later,
                (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY variable) AS p,
                (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY variable) AS q
         FROM (UNPIVOT binned ON COLUMNS(* EXCLUDE (message_id)) INTO NAME variable VALUE bin) GROUP BY variable, bin)
SELECT variable, sum(earlier)::BIGINT AS earlier_rows, sum(later)::BIGINT AS later_rows,
       sum((q - p) * ln(q / p)) AS stability_index
FROM shares GROUP BY variable
"""
