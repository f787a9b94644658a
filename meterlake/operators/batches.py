"""Helpers for applying NumPy and Arrow functions to the record batches or groups of a Spark task."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.session import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches, producing any number of rows matching ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        yield from (
            to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        release_free_memory()

    return rows.mapInArrow(_copy_function_name(compute, process_partition), schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group, producing any number of rows matching ``schema``.

    The caller is responsible for limiting group size.
    """
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        return pa.Table.from_batches([to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(
        _copy_function_name(compute, process_group), schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap the Arrow batch size, unless the session already sets it.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_free_memory() -> None:
    """Return unused Arrow and glibc memory to the OS.

    Spark reuses Python workers, so both allocators would otherwise retain their peak allocation across tasks.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, arrow_type):
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _copy_function_name(compute: Callable, wrapper: Callable) -> Callable:
    """Copy the wrapped function's name to ``wrapper`` so it appears in query plans."""
    wrapper.__name__ = getattr(compute, "func", compute).__name__
    return wrapper
