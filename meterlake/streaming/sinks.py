"""Idempotent sinks that produce the same result when Spark replays a micro-batch after a restart."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.sql_text import literal
from meterlake.functions.times import utc_to_ntz
from meterlake.operators.frames import aggregate, project, union_all, with_columns
from meterlake.operators.reports import Report
from meterlake.sources.files import Location
from meterlake.sources.report_files import ReportFolder
from meterlake.streaming.runner import StreamJob
from meterlake.workspace import cached


def get_unique_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across restarts and unique across streams."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"


def get_batch_path(path: str, batch_id: int) -> str:
    """Return the path of a micro-batch's partition within a table."""
    return f"{path}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition, which is overwritten on replay."""
    df.write.parquet(get_batch_path(path, batch_id), mode="overwrite")


def read_output(job: StreamJob, name: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a job's Parquet table. The result is empty before the first micro-batch."""
    table_dir = Location(job.spark, job.path(name))
    reader = job.spark.read.schema(schema)
    empty_df = reader.parquet()
    return (
        reader.parquet(table_dir.path).selectExpr(*empty_df.columns)
        if table_dir.exists()
        else empty_df
    )


def create_table_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a sink that appends to a Parquet table. Spark's file manifest hides files from failed attempts."""
    return df.writeStream.format("parquet").option("path", path)


def create_report_sink(
    totals: DataFrame, report: Report, report_folder: ReportFolder
) -> DataStreamWriter:
    """Create a sink that overwrites a report after each micro-batch, using low-cardinality running totals."""

    def save_report(batch_df: DataFrame, _batch_id: int) -> None:
        report_folder.save(report.name, report.build(batch_df))

    return totals.writeStream.outputMode("complete").foreachBatch(save_report)


def create_window_sink(
    df: DataFrame,
    path: str,
    aggregator: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataStreamWriter:
    """Create a sink that maintains a Parquet table of ``metrics`` per ``keys`` and ``window_start``.

    ``aggregator`` reduces a micro-batch to counts and sums per window and keys. These are merged into
    the saved totals of the affected dates, so no watermark is needed, late messages are never dropped,
    and no other partitions are read. ``window_start`` is stored as ``timestamp_ntz``.
    """
    group_cols = ["window_date", "window_start", *keys]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ntz_totals = with_columns(
            aggregator(batch_df), window_start=utc_to_ntz("window_start")
        )
        with cached(
            with_columns(ntz_totals, window_date="date(window_start)")
        ) as batch_totals:
            if days := [
                row.day
                for row in project(batch_totals, day="string(window_date)")
                .distinct()
                .collect()
            ]:
                merged_totals = _merge_daily_totals(
                    f"{path}_totals", days, batch_totals, group_cols, batch_id
                )
                _overwrite_partitions(
                    project(merged_totals, *group_cols, **metrics), path, "window_date"
                )

    return df.writeStream.foreachBatch(merge_batch)


def read_windows(job: StreamJob, name: str, schema: str) -> DataFrame:
    """Read ``window_start`` and the ``schema`` columns from a table written by ``create_window_sink``."""
    return read_output(job, name, f"window_start timestamp_ntz, {schema}")


def _merge_daily_totals(
    path: str,
    days: list[str],
    batch_totals: DataFrame,
    group_cols: list[str],
    batch_id: int,
) -> DataFrame:
    """Merge a micro-batch's totals into the saved totals for ``days`` and return the updated totals.

    Writes for each date alternate between two slots (double buffering), so the previous totals are
    still available if the micro-batch is replayed.
    """
    spark = batch_totals.sparkSession
    schema = with_columns(batch_totals, batch="0L", slot="0").schema

    def read_partitions(partitions: list[str]) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **{"basePath": path} if partitions else {}
        )
        return reader.parquet(
            *(f"{path}/window_date={partition}" for partition in partitions)
        )

    saved_totals = read_partitions(
        [day for day in days if Location(spark, f"{path}/window_date={day}").exists()]
    )
    latest_slots = aggregate(
        saved_totals.filter(f"batch < {batch_id}"),
        "string(window_date)",
        slot="max_by(slot, batch)",
    )
    slot_by_day = dict(latest_slots.collect())
    combined = union_all(
        [
            batch_totals,
            read_partitions(
                [f"{day}/slot={slot}" for day, slot in slot_by_day.items()]
            ),
        ]
    )
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in batch_totals.dtypes
        if name not in group_cols
    }
    slot_zero_days = ", ".join(
        literal(day) for day in ["", *slot_by_day] if not slot_by_day.get(day)
    )
    version_cols = {
        "batch": f"{batch_id}L",
        "slot": f"int(string(window_date) IN ({slot_zero_days}))",
    }
    _overwrite_partitions(
        with_columns(aggregate(combined, *group_cols, **sum_exprs), **version_cols),
        path,
        "window_date",
        "slot",
    )
    return read_partitions(
        [f"{day}/slot={1 - slot_by_day.get(day, 1)}" for day in days]
    )


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    writer = df.repartition(*partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))
