"""End-to-end batch job: load, clean, enrich and store trips, save the reports and train both models.

Output directory layout::

    enriched_trips/    the trip store
    <report name>/     seven reports, cluster_profiles and ml_summary, as CSV with headers
    run_figures/       row counts, scores per k, fare model errors and feature importances, as CSV with headers
    quarantine/        malformed CSV lines, and update messages without a trip ID
    segments.json      the segment model
    fare_model/        the fare model

Each output is fully overwritten, so a rerun leaves no duplicate or stale data, even after an interruption.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql_text import literal
from meterlake.jobs import modelling
from meterlake.jobs.maintenance import merge_corrections
from meterlake.jobs.modelling import FARE_MODEL, SEGMENT_MODEL
from meterlake.jobs.reporting import refresh_reports, save_reports
from meterlake.models.fares import (
    FareModel,
    RegressionMetrics,
    evaluate_fare_model,
    build_evaluation_table,
    build_importance_table,
)
from meterlake.models.segments import (
    Segmentation,
    SegmentModel,
    select_best_segmentation,
    sweep_segments,
    build_sweep_table,
)
from meterlake.operators.cleaning import Bounds
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import (
    aggregate,
    project,
    create_inline_table,
    union_all,
)
from meterlake.operators.quality import cleaning_summary
from meterlake.operators.reports import REPORTS
from meterlake.session import run_concurrently
from meterlake.sources.deliveries import Delivery, load_delivery
from meterlake.sources.files import encode_path_segment
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.store import TripStore

logger = logging.getLogger(__name__)

STORE_DIR = "enriched_trips"
METRICS_DIR = "run_figures"
QUARANTINE_DIR = "quarantine"


def run_batch(
    spark: SparkSession,
    parquet_path: str | None,
    csv_path: str | None,
    output: str,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Run the job on the Parquet delivery, falling back to CSV, and return a summary of its outputs."""
    delivery = load_delivery(spark, parquet_path, csv_path)
    _remove_stale_models(spark, output)
    store_task = partial(store_delivery, delivery, f"{output}/{STORE_DIR}", bounds)
    store, _ = run_concurrently(
        spark, [store_task, partial(_audit_delivery, delivery, output, bounds)]
    )
    trips = store.read()
    folder = ReportFolder(spark, output)
    run_concurrently(
        spark,
        [lambda: _save_models(trips, output), lambda: save_reports(trips, folder)],
    )
    return list_outputs(spark, output)


def update_run(
    messages: DataFrame, delivery: str, output: str, bounds: Bounds = Bounds()
) -> list[str]:
    """Merge a named delivery of messages into a completed run, refresh its reports and return the reprocessed dates.

    The update is idempotent, and deliveries may arrive out of order. Retrying after an interruption
    restores consistency between the store and the reports.
    """
    store = TripStore(messages.sparkSession, f"{output}/{STORE_DIR}")
    merge_corrections(
        store,
        messages,
        f"{output}/{QUARANTINE_DIR}/without_id/delivery={encode_path_segment(delivery)}",
        bounds,
    )
    return refresh_reports(store, ReportFolder(store.spark, output))


def store_delivery(
    delivery: Delivery, path: str, bounds: Bounds = Bounds()
) -> TripStore:
    """Clean and enrich a delivery, then overwrite the dataset at ``path`` with it."""
    store = TripStore(delivery.trips.sparkSession, path)
    store.replace(prepare(delivery.trips, bounds))
    return store


def list_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Read back each saved table and return its row count and the number of trips it covers."""
    folder = ReportFolder(spark, output)
    tables = [
        (STORE_DIR, "parquet", TripStore(spark, f"{output}/{STORE_DIR}").read(), "1"),
        *(
            (report.name, "csv", folder.read(report.name, report.schema), "trip_count")
            for report in REPORTS
        ),
        (
            modelling.PROFILES,
            "csv",
            folder.read(modelling.PROFILES, modelling.PROFILES_SCHEMA),
            "size",
        ),
        (
            modelling.SUMMARY,
            "csv",
            folder.read(modelling.SUMMARY, modelling.SUMMARY_SCHEMA),
            None,
        ),
    ]
    count_dfs = [
        project(
            df,
            output_name=literal(name),
            file_format=literal(fmt),
            lines="1",
            trips=trips_expr or "NULL",
        )
        for name, fmt, df, trips_expr in tables
    ]
    # Add zero-count rows so that empty tables still appear in the result.
    zero_rows = [
        (name, fmt, 0, 0 if trips_expr else None) for name, fmt, _, trips_expr in tables
    ]
    count_dfs.append(
        create_inline_table(
            spark,
            zero_rows,
            "output_name string, file_format string, lines int, trips bigint",
        )
    )
    return aggregate(
        union_all(count_dfs),
        "output_name",
        "file_format",
        row_count="sum(lines)",
        trips_covered="sum(trips)",
    )


def _audit_delivery(delivery: Delivery, output: str, bounds: Bounds) -> None:
    spark = delivery.trips.sparkSession
    malformed_count = delivery.set_aside_damaged(
        f"{output}/{QUARANTINE_DIR}/damaged_lines"
    )
    counts = cleaning_summary(delivery.trips, bounds=bounds).first()
    logger.info(
        "The %s delivery has %d trips: kept %d, removed %d (%s%%)",
        delivery.file_format,
        *counts,
    )
    schema = "raw_count bigint, clean_count bigint, removed_count bigint, removed_pct double, damaged_lines bigint"
    _save_metrics(
        output,
        row_counts=create_inline_table(spark, [(*counts, malformed_count)], schema),
    )


def _remove_stale_models(spark: SparkSession, output: str) -> None:
    """Invalidate the previous run's models and metrics so they don't look current if this run fails or is stopped."""
    reason = "a later run has begun to replace its trips"
    FareModel.withdraw(spark, f"{output}/{FARE_MODEL}", reason)
    SegmentModel.withdraw(spark, f"{output}/{SEGMENT_MODEL}", reason)
    report_folder = ReportFolder(spark, output)
    metrics_folder = ReportFolder(spark, f"{output}/{METRICS_DIR}")
    for name in {modelling.PROFILES, modelling.SUMMARY}.intersection(
        report_folder.names()
    ):
        report_folder.clear(name)
    for name in metrics_folder.names():
        metrics_folder.clear(name)


def _save_models(trips: DataFrame, output: str) -> None:
    spark = trips.sparkSession
    folder = ReportFolder(spark, output)

    def train_and_save_segment_model() -> Segmentation:
        sweep = sweep_segments(trips)
        best = select_best_segmentation(sweep)
        best.model.save(spark, f"{output}/{SEGMENT_MODEL}")
        modelling.save_profiles(spark, best, folder)
        _save_metrics(output, segment_scores=build_sweep_table(spark, sweep))
        return best

    def train_and_save_fare_model() -> RegressionMetrics:
        evaluation = evaluate_fare_model(trips)
        evaluation.model.save(f"{output}/{FARE_MODEL}")
        importances = build_importance_table(spark, evaluation.model)
        _save_metrics(
            output,
            fare_errors=build_evaluation_table(spark, evaluation),
            fare_importances=importances,
        )
        return evaluation.scores

    modelling.save_summary(
        spark,
        *run_concurrently(
            spark, [train_and_save_segment_model, train_and_save_fare_model]
        ),
        folder,
    )


def _save_metrics(output: str, **tables: DataFrame) -> None:
    for name, table in tables.items():
        ReportFolder(table.sparkSession, f"{output}/{METRICS_DIR}").save(
            name, table.coalesce(1)
        )
