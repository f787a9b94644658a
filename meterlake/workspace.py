"""Storage for intermediate tables and job outputs in a directory shared by all executors."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MeterlakeError
from meterlake.sources.files import Location, StagingFolder

# Small row groups limit reader memory usage for tables with large, highly compressed arrays.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

ROWS_PER_LEARNING_TASK = 2_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not,
    because its executors would each write to their own disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise MeterlakeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back, so it survives executor loss.

    The table is not cleaned up, since the caller's result may be evaluated at any later time.
    """
    return _write_and_reload(frame, make_unique_path(frame.sparkSession, label))


@contextmanager
def temporary_table(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block and delete the table on exit."""
    staging_dir = StagingFolder(
        Location(frame.sparkSession, get_shared_dir(frame.sparkSession))
    )
    try:
        yield _write_and_reload(frame, staging_dir.path, *partition_by)
    finally:
        staging_dir.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_training_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that caps rows per task, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / (cores * ROWS_PER_LEARNING_TASK)))


def cache_for_training(
    frame: DataFrame, rows: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Repartition ``frame`` evenly and cache it, since each training iteration waits for its slowest task.

    Partitions are sorted so that recomputation is deterministic and seeded sampling is reproducible.
    Pass the row count as ``rows``, if known, to avoid counting again.
    """
    rows = frame.count() if rows is None else rows
    n_partitions = max(
        frame.rdd.getNumPartitions(),
        get_training_partition_count(frame.sparkSession, rows),
    )
    return cached(frame.repartition(n_partitions).sortWithinPartitions(*frame.columns))


def _write_and_reload(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
