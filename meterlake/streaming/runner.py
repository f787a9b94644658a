"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterlake.schema import FEED_COLUMNS, to_ddl_schema
from meterlake.session import session_settings
from meterlake.sources.csv_files import csv_lines
from meterlake.sources.deliveries import conform
from meterlake.sources.files import Location

_MIN_STATE_PARTITIONS = 8

# For state that grows with message volume: keep it on disk and checkpoint only the changes.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's directory for outputs and checkpoints, and its trigger interval.

    With an ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query from its checkpoint. Spark clones the session, so ``settings`` apply only to this query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, settings or {}):
            return (
                writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .trigger(**trigger)
                .start()
            )

    def start_aggregation(
        self, name: str, writer: DataStreamWriter, busy_groups: int
    ) -> StreamingQuery:
        """Start an aggregation query that updates about ``busy_groups`` groups per micro-batch.

        Every state partition writes files in every micro-batch, so the partition count is capped based
        on the number of active groups and the cluster's parallelism.
        """
        num_partitions = min(
            busy_groups,
            max(self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS),
        )
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        return self.start(name, writer, settings)


def read_message_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from a Parquet directory or single file, conformed to the standard schema.

    ``schema`` defaults to the merged schema of the existing files, or to the standard schema if there
    are none. Unless ``files_per_batch`` is set, all pending files are processed in one micro-batch.
    """
    source = Location(spark, path)
    if schema is None:
        is_empty_dir = source.is_folder() and not source.names()
        schema = (
            to_ddl_schema(FEED_COLUMNS)
            if is_empty_dir
            else spark.read.parquet(path, mergeSchema=True).schema
        )
    reader = _create_file_stream_reader(spark, files_per_batch).schema(schema)
    if not source.is_folder():
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return conform(reader.parquet(path))


def read_csv_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files in a directory."""
    return csv_lines(_create_file_stream_reader(spark, files_per_batch), path)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files whose modification time is more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
