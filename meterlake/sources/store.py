"""Enriched trip dataset, stored as Snappy-compressed Parquet partitioned by pickup date.

The dataset works with any Parquet reader. Metadata is kept in directories that readers ignore::

    pickup_date=2023-01-09/   trip data
    _columns/                 the schema, so that readers do not have to merge file footers
    _deliveries/              names of the deliveries already loaded
    _voids/                   tombstones: the latest message for each voided trip
    _pending/, _applied/      staged changes, and markers for those that are committed
    _changes/                 manifests listing the partitions affected by each change
    _replaced/                previous versions of rewritten partitions, kept until manually deleted

Each change is fully staged under ``_pending`` as its final files, then committed with renames that
are safe to retry. The next writer completes any interrupted commit. Concurrent writers are not
supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from meterlake.errors import SchemaError, MissingInputError
from meterlake.functions.sql_text import literal, quoted
from meterlake.operators.frames import aggregate, project, union_all, with_columns
from meterlake.operators.joins import broadcast_if_small
from meterlake.schema import DROPOFF, PICKUP
from meterlake.session import run_concurrently, session_settings
from meterlake.sources.files import Ledger, Location, StagingFolder
from meterlake.sources.parquet_files import group_files_by_schema
from meterlake.workspace import materialize, temporary_table

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
SMALL_FILE_BYTES = 2 * 1024 * 1024
VERSION_SCHEMA = "trip_id bigint, received_at timestamp_ntz, message_id bigint"

_PARTITION_PREFIX = "pickup_date="
_WRITERS_PER_PARTITION = 8

# These columns are nearly unique, so attempting dictionary encoding wastes time and space.
_PARQUET_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False
    for name in ("trip_id", PICKUP, DROPOFF, "pickup_datetime", "dropoff_datetime")
}

_WRITE_SETTINGS = {
    # The default timestamp type, INT96, has no statistics and takes twice as long to read.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # At the default of 4 MB, small input files take up most tasks, leaving few for the large files.
    "spark.sql.files.openCostInBytes": "512k",
    # Let a task write several date partitions concurrently. Sorting by date first would spill to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "18",
    # Keep the number of large files per task below the concurrent writer limit.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def collect_pickup_dates(trips: DataFrame) -> set[str]:
    """Collect the distinct pickup dates as ISO strings. The result is bounded by date range, not row count."""
    return {
        row.day
        for row in project(
            trips.select("pickup_date").distinct(), day="string(pickup_date)"
        ).collect()
    }


class TripStore:
    """Reads and writes the dataset at ``path``. Partitions are identified by ISO date strings."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self._root = Location(spark, path)
        self._deliveries = Ledger(self._root / "_deliveries")
        self._applied = Ledger(self._root / "_applied")

    @property
    def path(self) -> str:
        return self._root.path

    def days(self, first: date | None = None, last: date | None = None) -> list[str]:
        """List the partition dates, optionally limited to ``first`` through ``last``."""
        return [
            day
            for day in _list_partition_dates(self._root)
            if (first is None or day >= first.isoformat())
            and (last is None or day <= last.isoformat())
        ]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read all trips, or only those in ``days`` without listing the files of other partitions."""
        schema = self._schema()
        if schema is None:
            raise MissingInputError(f"No trips are stored at {self.path}")
        if days is None:
            paths = [self.path]
        else:
            paths = [
                self._day_folder(day).path
                for day in sorted(set(days).intersection(self.days()))
            ]
        trips = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return trips.selectExpr(*map(quoted, schema.names))

    def read_range(self, first: date | None, last: date | None) -> DataFrame:
        """Read trips picked up from ``first`` to ``last`` inclusive. None leaves that end unbounded."""
        return self.read(self.days(first, last))

    def read_by_file_size(self, days: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Read ``days`` as two DataFrames: trips in large files, and trips in small files worth compacting."""
        trips = self.read(days)
        is_small = f"_metadata.file_size < {SMALL_FILE_BYTES}"
        return trips.filter(f"NOT {is_small}"), trips.filter(is_small)

    def file_counts(self) -> DataFrame:
        """Count the ``files`` and ``trips`` per pickup date."""
        return aggregate(
            _count_rows_per_file(self.read()),
            "pickup_date",
            files="count(*)",
            trips="sum(_file_rows)",
        )

    def voids(self) -> DataFrame:
        """Read the tombstones: the trip ID, receipt time and message ID of each message that voided a trip."""
        voids_dir = self._root / "_voids"
        paths = [(voids_dir / name).path for name in voids_dir.names()]
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*paths)

    def changes(self) -> set[str]:
        """Return the names of the changes committed since the last full overwrite."""
        return self._applied.names()

    def changed_days(self, change: str) -> list[str]:
        """Return the partition dates in which a change added or removed trips."""
        return json.loads((self._root / "_changes" / f"{change}.json").read_text())[
            "changed"
        ]

    def check_layout(self) -> None:
        """Raise ``SchemaError`` if the Parquet footers conflict with each other or with the stored schema."""
        stored_types = dict(self.read().dtypes)
        for schema, files in group_files_by_schema(
            self.spark, self.read().inputFiles()
        ):
            if mismatches := [
                field.simpleString()
                for field in schema
                if stored_types.get(field.name) != _get_sql_type(field)
            ]:
                raise SchemaError(
                    f"Unlike the store, {files[0]} or a file after it holds {', '.join(mismatches)}"
                )

    def replace(
        self,
        trips: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the dataset with ``trips``, dropping all existing partitions and the delivery history.

        ``transform`` adds row-level derived columns after repartitioning by date, so they are not shuffled.
        """
        output_df = _by_day(trips) if transform is None else transform(_by_day(trips))
        self._write(output_df, self._root)
        self._record_columns(output_df.schema)

    def append(self, trips: DataFrame, delivery: str) -> bool:
        """Append a named delivery idempotently. Return False if it was already loaded."""
        self.recover()
        if delivery in self._deliveries:
            logger.info("Delivery %s is already in %s", delivery, self.path)
            return False
        self._change(_by_day(trips), delivery=delivery)
        return True

    def replace_range(self, trips: DataFrame, first: date, last: date) -> None:
        """Overwrite partitions ``first`` through ``last`` with the matching ``trips``, dropping any left empty."""
        self.recover()
        trips_in_range = trips.filter(
            f"pickup_date BETWEEN {literal(first)} AND {literal(last)}"
        )
        self._change(_by_day(trips_in_range), replaces=self.days(first, last))

    def rewrite_days(
        self,
        trips: DataFrame,
        days: Collection[str],
        voids: DataFrame | None = None,
        clustered_trips: DataFrame | None = None,
    ) -> None:
        """Overwrite ``days`` with ``trips`` and ``clustered_trips``, recording ``voids`` in the same commit.

        ``clustered_trips`` holds rows read directly from the store's large files. They are already clustered
        by date and skip the shuffle. All three inputs may derive from the store if read after ``recover``.
        """
        output_df = (
            _by_day(trips)
            if clustered_trips is None
            else union_all([clustered_trips, _by_day(trips)])
        )
        self._change(output_df, replaces=days, voids=voids)

    def compact(self) -> DataFrame:
        """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

        Skips partitions that already have that many files. Returns the file counts before compaction.
        """
        self.recover()
        counts_before = materialize(self.file_counts(), "file-counts")
        days = collect_pickup_dates(
            counts_before.filter(
                f"files != ceil(trips / {literal(self.rows_per_file)})"
            )
        )
        if days:
            with _repartition_into_full_files(
                self.read(days), self.rows_per_file
            ) as compacted_trips:
                self._change(compacted_trips, replaces=days, same_trips=True)
        return counts_before

    def recover(self) -> None:
        """Commit any change that an interrupted writer fully staged but did not finish committing."""
        for name in (self._root / "_pending").names():
            if (
                name not in self._applied
                and (self._root / "_changes" / f"{name}.json").exists()
            ):
                logger.warning("Finishing an interrupted change to %s", self.path)
                self._apply(name)

    def _change(
        self,
        trips: DataFrame,
        delivery: str | None = None,
        replaces: Collection[str] = (),
        voids: DataFrame | None = None,
        same_trips: bool = False,
    ) -> None:
        self._admit_columns(trips.schema)
        staging = StagingFolder(self._root / "_pending")
        self._write(trips, staging / "rows")
        if voids is not None:
            voids.hint("rebalance").write.parquet((staging / "voids").path)
        stored_days = set(self.days())
        staged_days = set(_list_partition_dates(staging / "rows"))
        if delivery is None and (
            conflicting_days := stored_days & staged_days - set(replaces)
        ):
            staging.remove()
            raise ValueError(
                f"The rows would also replace the day(s) {', '.join(sorted(conflicting_days))}"
            )
        replaced_days = stored_days.intersection(replaces)
        changed_days = set() if same_trips else staged_days | replaced_days
        manifest = {
            "delivery": delivery,
            "replaced": sorted(replaced_days),
            "changed": sorted(changed_days),
        }
        (self._root / "_changes" / f"{staging.name}.json").publish_text(
            json.dumps(manifest)
        )
        self._apply(staging.name)
        staging.remove()

    def _apply(self, name: str) -> None:
        staging = self._root / "_pending" / name
        backup_dir = self._root / "_replaced" / name
        manifest = json.loads((self._root / "_changes" / f"{name}.json").read_text())
        to_replace, staged = {
            f"{_PARTITION_PREFIX}{day}" for day in manifest["replaced"]
        }, set((staging / "rows").names())
        if to_replace:
            backup_dir.make_folder()
            to_replace -= set(backup_dir.names())

        def commit_partition(partition: str) -> None:
            if partition in to_replace:
                (self._root / partition).move_to(backup_dir / partition)
            if partition in staged:
                _commit_staged_partition(
                    staging / "rows" / partition, self._root / partition
                )

        run_concurrently(
            self.spark,
            [
                partial(commit_partition, partition)
                for partition in sorted(to_replace | staged)
            ],
        )
        if (staging / "voids").exists():
            (self._root / "_voids").make_folder()
            (staging / "voids").move_to(self._root / "_voids" / name)
        if manifest["delivery"] is not None:
            self._deliveries.add(manifest["delivery"])
        self._applied.add(name)

    def _write(self, trips: DataFrame, output_dir: Location) -> None:
        options = {
            "partitionOverwriteMode": "static",
            "maxRecordsPerFile": self.rows_per_file,
            **_PARQUET_ENCODING_OPTIONS,
        }
        writer = trips.write.options(**options)
        with session_settings(trips.sparkSession, _WRITE_SETTINGS):
            writer.parquet(
                output_dir.path,
                mode="overwrite",
                partitionBy="pickup_date",
                compression="snappy",
            )

    def _day_folder(self, day: str) -> Location:
        return self._root / f"{_PARTITION_PREFIX}{day}"

    def _schema(self) -> StructType | None:
        """Return the stored schema, falling back to the merged file schemas, or None if the store is empty."""
        schema_dir = self._root / "_columns"
        if versions := schema_dir.names():
            return StructType.fromJson(
                json.loads((schema_dir / versions[-1]).read_text())
            )
        return (
            self.spark.read.parquet(self.path, mergeSchema=True).schema
            if self.days()
            else None
        )

    def _record_columns(self, schema: StructType) -> None:
        """Save the schema. Columns are only ever added, so the column count serves as the version number."""
        schema_file = self._root / "_columns" / f"{len(schema):05}.json"
        if not schema_file.exists():
            schema_file.publish_text(schema.toNullable().json())

    def _admit_columns(self, incoming_schema: StructType) -> None:
        """Merge new columns into the stored schema. Raise ``SchemaError`` if an existing column's type differs."""
        fields = {field.name.lower(): field for field in self._schema() or []}
        for field in incoming_schema:
            stored_type = _get_sql_type(fields.setdefault(field.name.lower(), field))
            if stored_type != _get_sql_type(field):
                raise SchemaError(
                    f"{field.name} is stored as {stored_type}, not {_get_sql_type(field)}"
                )
        self._record_columns(StructType(list(fields.values())))


def _get_sql_type(field: StructField) -> str:
    return field.dataType.simpleString()


def _by_day(trips: DataFrame) -> DataFrame:
    """Cluster each date's trips into a few tasks, to avoid every task writing a small file for every date.

    Salting spreads a skewed date across tasks. Unlike a repartition, a rebalance also splits
    partitions that are still too large and coalesces small ones.
    """
    salted = with_columns(
        trips, _salt=f"pmod(spark_partition_id(), {_WRITERS_PER_PARTITION})"
    )
    return salted.hint("rebalance", "pickup_date", "_salt").drop("_salt")


@contextmanager
def _repartition_into_full_files(
    trips: DataFrame, rows_per_file: int
) -> Iterator[DataFrame]:
    """Repartition trips read directly from Parquet so that each date has at most one partially filled file.

    This needs a row number within each date. It is computed from the row's index in its file plus the
    row counts of the preceding files, so a large date is never sorted or written by a single task.
    """
    offset_expr = (
        "sum(_file_rows) OVER (PARTITION BY pickup_date ORDER BY _file) - _file_rows"
    )
    with temporary_table(
        project(_count_rows_per_file(trips), "_file", _start=offset_expr)
    ) as file_offsets:
        indexed = with_columns(
            trips, _file="_metadata.file_path", _row="_metadata.row_index"
        )
        with_file_id = with_columns(
            indexed.join(broadcast_if_small(file_offsets), "_file"),
            _new_file=f"(_start + _row) DIV {literal(rows_per_file)}",
        )
        yield with_file_id.repartition("pickup_date", "_new_file").selectExpr(
            *map(quoted, trips.columns)
        )


def _commit_staged_partition(staged_dir: Location, day: Location) -> None:
    """Move a new partition's directory, or move its files into an existing one. Spark file names are unique."""
    if not day.exists():
        staged_dir.move_to(day)
        return
    for file_name in staged_dir.names():
        (staged_dir / file_name).move_to(day / file_name)


def _list_partition_dates(table_dir: Location) -> list[str]:
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in table_dir.names()
        if name.startswith(_PARTITION_PREFIX)
    ]


def _count_rows_per_file(trips: DataFrame) -> DataFrame:
    files = project(trips, "pickup_date", _file="_metadata.file_path")
    return aggregate(files, "pickup_date", "_file", _file_rows="count(*)")
