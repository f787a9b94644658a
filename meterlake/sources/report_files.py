"""Read and write reports as directories of CSV files with headers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.errors import MissingInputError
from meterlake.functions.sql_text import quoted
from meterlake.operators.frames import with_columns
from meterlake.sources.files import Location

# Use standard CSV quoting and disable whitespace trimming so that values round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The writer truncates to milliseconds by default. The reader parses these formats without being
# configured, and is faster that way.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, overwriting the directory at ``path``."""
    df.write.options(**_CSV_OPTIONS, **_TIME_FORMATS).csv(
        path, mode="overwrite", compression="none"
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, multiline: bool = True
) -> DataFrame:
    """Read a directory of CSV files written by ``write_csv``.

    Spark reads quoted empty fields as null by default, so ``nullValue`` is set to a random
    sentinel that does not occur in the data. Files are splittable only when ``multiline`` is
    false, which requires that no value contains a line break.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema=schema, multiLine=multiline, nullValue=uuid.uuid4().hex
    )


class ReportFolder:
    """A directory that stores each report in a subdirectory named after it."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def save(self, name: str, report: DataFrame) -> DataFrame:
        """Overwrite a report, preserving row order, and return it read back from storage."""
        format_exprs = {
            col: _format_plain_decimal(quoted(col))
            for col, dtype in report.dtypes
            if dtype == "double"
        }
        write_csv(with_columns(report, **format_exprs), (self._root / name).path)
        return self.read(name, report.schema)

    def names(self) -> list[str]:
        return self._root.names()

    def clear(self, name: str) -> None:
        """Truncate a saved report, keeping only its header."""
        folder = self._root / name
        if folder.names():
            write_csv(
                folder.spark.read.csv(folder.path, header=True).filter("false"),
                folder.path,
            )

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read all part files of a saved report with the given schema."""
        folder = self._root / name
        if not folder.names():
            raise MissingInputError(
                f"The report {name} has not been saved in {self._root.path} yet"
            )
        return read_csv(folder.spark, folder.path, schema)


def _format_plain_decimal(expr: str) -> str:
    """Build a SQL expression that formats a double as a string.

    Whole-cent amounts avoid scientific notation, which Spark otherwise uses for magnitudes of 1e7 and above.
    """
    decimal_expr = f"try_cast({expr} AS decimal(18,2))"
    return f"IF(abs({expr}) >= 1e7 AND double({decimal_expr}) = {expr}, string({decimal_expr}), string({expr}))"
