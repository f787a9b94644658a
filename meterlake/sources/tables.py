"""Readers for the directory of ``<table>.parquet`` tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.enrichment import prepare
from meterlake.sources.deliveries import read_parquet_trips


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def read_raw_trips(
    spark: SparkSession, data_dir: str, table: str = "trips"
) -> DataFrame:
    """Read a table of raw trips and conform it to the standard schema."""
    return read_parquet_trips(spark, table_path(data_dir, table))


def enriched_trips(
    spark: SparkSession, data_dir: str, table: str = "trips"
) -> DataFrame:
    """Read, clean and enrich a table of raw trips."""
    return prepare(read_raw_trips(spark, data_dir, table))
