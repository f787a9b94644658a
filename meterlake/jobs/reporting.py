"""Full and incremental jobs that write the standard reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql_text import literal
from meterlake.operators.charts import build_report_series
from meterlake.operators.frames import project, union_all
from meterlake.operators.reports import REPORTS, Report, compute_shared_totals
from meterlake.operators.totals import aggregate_trip_totals
from meterlake.session import run_concurrently
from meterlake.sources.files import Ledger, Location, encode_path_segment
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.store import TripStore
from meterlake.workspace import temporary_table

_FIRST_COUNT = "all days"


def save_reports(
    trips: DataFrame, folder: ReportFolder, reports: Sequence[Report] = REPORTS
) -> None:
    """Compute and save multiple reports from a single scan of the enriched trips."""
    with temporary_table(compute_shared_totals(trips)) as totals:
        _save_from_totals(totals, folder, reports)


def refresh_reports(
    store: TripStore, folder: ReportFolder, reports: Sequence[Report] = REPORTS
) -> list[str]:
    """Refresh a store's reports, reading only the days changed since the last run, and return those days.

    Unrounded daily totals are persisted in the store, with markers for the changes already
    processed. The markers are written last, so the next run recovers from an interrupted refresh.
    """
    totals_dir = Location(store.spark, store.path) / "_daily_totals" / "days"
    processed_changes = Ledger(totals_dir / "_changes")
    pending = {_FIRST_COUNT, *store.changes()} - processed_changes.names()
    days = set(store.days())
    stale_days = (
        days
        if _FIRST_COUNT in pending
        else days & {day for change in pending for day in store.changed_days(change)}
    )

    new_totals = compute_shared_totals(store.read(stale_days))
    writer = new_totals.repartition("pickup_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(totals_dir.path, mode="overwrite", partitionBy="pickup_date")
    for change in pending:
        processed_changes.add(change)
    totals = store.spark.read.schema(new_totals.schema).parquet(totals_dir.path)
    _save_from_totals(
        totals.filter(
            f"string(pickup_date) IN ({', '.join(map(literal, ['', *days]))})"
        ),
        folder,
        reports,
    )
    return sorted(stale_days)


def chart_data(folder: ReportFolder) -> DataFrame:
    """Build the chart series using only the saved reports."""
    return build_report_series(lambda report: folder.read(report.name, report.schema))


def read_saved_metrics(folder: ReportFolder) -> DataFrame:
    """Return all saved report metrics, keyed by ``report_name``, ``category`` and ``metric``."""

    def read_metrics(report: Report) -> DataFrame:
        unpivoted = folder.read(report.name, report.schema).unpivot(
            report.key, None, "metric", "metric_value"
        )
        labels = {
            "report_name": literal(report.build.__name__),
            "category": f"string({report.key})",
        }
        return project(
            unpivoted, **labels, metric="metric", metric_value="metric_value"
        )

    return union_all(map(read_metrics, REPORTS))


class IncrementalReport:
    """A report that is updated one delivery at a time, without rereading earlier trips.

    Unrounded totals are stored per delivery name and summed to build the report. The result
    matches a full recompute over all trips, and adding a delivery is idempotent.
    """

    def __init__(self, spark: SparkSession, report: Report, path: str):
        self._report = report
        self._folder = ReportFolder(spark, path)
        self._totals = Location(spark, path) / f"{report.name}_totals"
        self._counted = Ledger(self._totals / "_deliveries")

    def add(self, trips: DataFrame, delivery: str) -> DataFrame:
        """Add enriched trips unless the delivery was already processed, then save and return the report."""
        new_totals = aggregate_trip_totals(trips, self._report.key)
        if delivery not in self._counted:
            new_totals.write.parquet(
                (self._totals / encode_path_segment(delivery)).path, mode="overwrite"
            )
            self._counted.add(delivery)
        totals = trips.sparkSession.read.schema(new_totals.schema).parquet(
            self._totals.path, recursiveFileLookup=True
        )
        return self._folder.save(self._report.name, self._report.of_totals(totals))


def _save_from_totals(
    totals: DataFrame, folder: ReportFolder, reports: Sequence[Report]
) -> None:
    def save_report(report: Report) -> None:
        folder.save(report.name, report.of_totals(totals))

    run_concurrently(
        totals.sparkSession, [partial(save_report, report) for report in reports]
    )
