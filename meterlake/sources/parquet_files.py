"""Read Parquet files whose schemas may differ."""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_grouped_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read all files under ``path``, returning one DataFrame per group of files with compatible schemas.

    Within a group, a column that is missing from a file is null in that file's rows.
    """
    if (merged_df := _try_read_merged(spark, [path])) is not None:
        return [merged_df]
    schema_groups = group_files_by_schema(spark, spark.read.parquet(path).inputFiles())
    return [
        spark.read.schema(schema).parquet(*files) for schema, files in schema_groups
    ]


def group_files_by_schema(
    spark: SparkSession, files: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Group files, given as URIs from Spark's file listing, so that each group has one merged schema.

    Parquet footers are read on the executors. A batch that fails to merge is bisected, so the number
    of attempts depends on how often column types change between consecutive files.
    """
    schema_groups = {}
    pending_batches = [sorted(map(unquote, files))] if files else []
    while pending_batches:
        batch = pending_batches.pop()
        if (merged_df := _try_read_merged(spark, batch)) is None:
            pending_batches += [batch[len(batch) // 2 :], batch[: len(batch) // 2]]
        else:
            schema_groups.setdefault(
                merged_df.schema.simpleString(), (merged_df.schema, [])
            )[1].extend(batch)
    return list(schema_groups.values())


def _try_read_merged(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    try:
        return spark.read.parquet(*paths, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
