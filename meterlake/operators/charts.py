"""Unpivot reports into long-format chart series, with one row per category and metric."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.operators import reports
from meterlake.operators.frames import project, union_all

# Maps each chart number to its source report and the metric columns it plots.
CHARTS = {
    1: (reports.REVENUE_BY_PAYMENT, ["total_revenue"]),
    2: (reports.HOURLY_DEMAND, ["trip_count", "avg_fare"]),
    3: (reports.TRIP_TYPE_DISTRIBUTION, ["trip_count"]),
    4: (reports.REVENUE_BY_TIME_OF_DAY, ["trip_count", "total_revenue"]),
    5: (reports.SPEED_BY_HOUR, ["avg_speed"]),
    6: (reports.REVENUE_BY_PAYMENT, ["avg_fare"]),
    7: (
        reports.WEEKDAY_VS_WEEKEND,
        ["trip_count", "avg_fare", "avg_distance", "avg_duration"],
    ),
}

CHARTED_REPORTS = tuple(dict.fromkeys(report for report, _ in CHARTS.values()))


def build_report_series(
    load_report: Callable[[reports.Report], DataFrame],
) -> DataFrame:
    """Build the series for all report charts. ``load_report`` loads a report, usually from its folder."""
    report_dfs = {report: load_report(report) for report in CHARTED_REPORTS}
    return union_all(
        project(
            report_dfs[report].unpivot(report.key, metrics, "metric", "value"),
            chart_no=str(chart_no),
            category=f"string({report.key})",
            metric="metric",
            metric_value="double(value)",
        )
        for chart_no, (report, metrics) in CHARTS.items()
    )


def build_segment_series(profiles: DataFrame) -> DataFrame:
    """Build the segment chart series: one row per segment and feature mean, with the segment's size."""
    unpivoted_df = profiles.unpivot(["cluster", "size"], None, "metric", "metric_value")
    return unpivoted_df.select("cluster", "metric", "metric_value", "size")
