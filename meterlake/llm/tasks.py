"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.operators.batches import (
    Columns,
    map_batches,
    map_groups,
    prepare_workers,
    to_record_batch,
    release_free_memory,
)
from meterlake.operators.frames import fresh_name
from meterlake.workspace import temporary_table

__all__ = [
    "SLICE_BYTES",
    "Columns",
    "annotate",
    "map_batches",
    "map_groups",
    "scratch_tables",
    "shuffle_partitions",
    "spaced_words",
    "text_slices",
    "whole_text",
]

SLICE_BYTES = 1 << 20


def whole_text(name: str = "text") -> Column:
    """Normalise a text column to the form all operators expect: valid UTF-8, with nulls as empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def spaced_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Literal replacements are much faster than a regex."""
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    input_col: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_col`` (the text by default).

    Only the input column is serialised to Python, and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, length in _slice_ranges(values, slice_bytes):
                yield to_record_batch(
                    compute(values.slice(start, length)), arrow_schema
                ).to_struct_array()
        release_free_memory()

    # Mark the UDF nondeterministic so the optimiser does not inline it into a later filter and run it twice.
    udf = arrow_udf(compute_slices, spark_schema).asNondeterministic()
    result_col = fresh_name("result")
    result_df = df.withColumn(
        result_col, udf(whole_text() if input_col is None else input_col)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for start, length in _slice_ranges(batch[column], SLICE_BYTES):
            yield batch.slice(start, length)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame to shared storage until the ``with`` block exits.

    The temporary table truncates the lineage and survives executor loss.
    """
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary_table(df))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _slice_ranges(values: pa.Array, slice_bytes: int) -> Iterable[tuple[int, int]]:
    sizes = _byte_lengths(values)
    target_bytes = sizes.sum() // max(1, round(sizes.sum() / slice_bytes)) + 1
    _, starts, lengths = np.unique(
        np.cumsum(sizes) // target_bytes, return_index=True, return_counts=True
    )
    return zip(starts.tolist(), lengths.tolist())


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_byte_lengths, values.flatten()))
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
