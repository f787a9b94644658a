"""Load Parquet or CSV deliveries of raw trips and conform them to the standard schema."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MissingInputError
from meterlake.functions.csv_text import strip_zero_fraction
from meterlake.functions.sql_text import quoted
from meterlake.functions.times import cast_to_timestamp_ntz
from meterlake.operators.cleaning import DEFAULTS
from meterlake.operators.csv_lines import damaged_lines, good_records
from meterlake.operators.frames import create_inline_table, union_all, with_columns
from meterlake.schema import (
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    get_column_types,
    require_trip_columns,
)
from meterlake.sources.csv_files import csv_lines, parse_csv_files
from meterlake.sources.files import Location
from meterlake.sources.parquet_files import read_grouped_by_schema
from meterlake.workspace import temporary_table

logger = logging.getLogger(__name__)

# Columns that are validated or filled with defaults during cleaning.
CLEANED_COLUMNS = {
    name: dtype
    for name, dtype in TRIP_COLUMNS.items()
    if name in (*REQUIRED_COLUMNS, *DEFAULTS)
}


class Delivery(NamedTuple):
    """Conformed raw trips and their file format, plus malformed lines and inferred column names for CSV."""

    file_format: str
    trips: DataFrame
    damaged_lines: DataFrame | None = None
    inferred_columns: tuple[str, ...] = ()

    def set_aside_damaged(self, path: str) -> int:
        """Quarantine malformed lines and return their count.

        Overwrites the table at ``path`` with each line's file name, text and rejection reason.
        """
        spark = self.trips.sparkSession
        malformed_lines = self.damaged_lines
        if malformed_lines is None:
            if not Location(spark, path).exists():
                return 0
            malformed_lines = create_inline_table(
                spark, [], "file_name string, status string, line_text string"
            )
        malformed_lines.write.parquet(path, mode="overwrite")
        if count := spark.read.parquet(path).count():
            logger.warning("Set %d damaged lines aside in %s", count, path)
        return count


def load_delivery(
    spark: SparkSession, parquet_path: str | None, csv_path: str | None = None
) -> Delivery:
    """Read the Parquet delivery, or fall back to CSV if it is missing. Formats are never mixed. Paths may be globs."""
    if parquet_path and Location(spark, parquet_path).matches_any():
        return Delivery("parquet", read_parquet_trips(spark, parquet_path))
    if csv_path and Location(spark, csv_path).matches_any():
        return read_csv_delivery(spark, csv_path)
    raise MissingInputError(
        f"Found no trips, neither as Parquet at {parquet_path} nor as CSV at {csv_path}"
    )


def conform(raw: DataFrame, as_delivered: Collection[str] = ()) -> DataFrame:
    """Conform trips to the standard column names, types and order.

    Missing optional columns and values that fail to cast become null. Extra columns are
    appended unchanged. Columns listed in ``as_delivered`` keep their source types.
    """
    require_trip_columns(raw)
    source_types = get_column_types(raw)
    target_types = TRIP_COLUMNS | {
        name: source_types[name] for name in as_delivered if name in source_types
    }
    cast_exprs = [
        f"{_cast_expr(name, source_types.get(name), target_types[name])} AS {name}"
        for name in TRIP_COLUMNS
    ]
    return raw.selectExpr(
        *cast_exprs,
        *(quoted(name) for name in raw.columns if name.lower() not in TRIP_COLUMNS),
    )


def read_parquet_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read and conform raw trips from Parquet files whose schemas may differ."""
    return union_all(map(conform, read_grouped_by_schema(spark, path)))


def read_csv_delivery(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, str] = TRIP_COLUMNS,
    with_source: bool = False,
) -> Delivery:
    """Read trips and malformed lines from a CSV file or directory, parsing each file with its own header.

    ``declared`` maps lowercase column names to SQL types. Other columns' types are inferred from all
    their values, which requires an extra pass. ``with_source`` adds a ``source_file`` column.
    """
    return _build_csv_delivery(
        _parse_csv_lines(spark, path, declared, with_source), declared
    )


@contextmanager
def parsed_csv_delivery(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, str] = TRIP_COLUMNS,
    with_source: bool = False,
) -> Iterator[Delivery]:
    """Like ``read_csv_delivery``, but materialized for a ``with`` block so that repeated reads avoid reparsing."""
    with temporary_table(
        _parse_csv_lines(spark, path, declared, with_source)
    ) as parsed_lines:
        yield _build_csv_delivery(parsed_lines, declared)


def _parse_csv_lines(
    spark: SparkSession, path: str, declared: Mapping[str, str], with_source: bool
) -> DataFrame:
    lines = csv_lines(spark.read, path)
    return parse_csv_files(
        with_columns(lines, source_file="file") if with_source else lines, declared
    )


def _build_csv_delivery(
    parsed_lines: DataFrame, declared: Mapping[str, str]
) -> Delivery:
    records = good_records(parsed_lines).drop("file_name")
    inferred_cols = tuple(
        name for name in records.columns if name not in (*declared, "source_file")
    )
    # Cleaning needs numeric and timestamp types, so cast its columns even if a bad value made them infer as string.
    preserved_cols = [
        name
        for name, dtype in records.dtypes
        if dtype != "string" or name not in CLEANED_COLUMNS
    ]
    return Delivery(
        "csv",
        conform(records, as_delivered=preserved_cols),
        damaged_lines(parsed_lines),
        inferred_cols,
    )


def _cast_expr(column: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if target_type == "timestamp_ntz":
        return cast_to_timestamp_ntz(column, source_type)
    if (source_type, target_type) == ("string", "bigint"):
        return f"try_cast({strip_zero_fraction(column)} AS bigint)"
    return f"try_cast({column} AS {target_type})"
