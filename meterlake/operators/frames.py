"""Helpers for applying named SQL expressions to DataFrames."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from meterlake.functions.sql_text import literal, quoted

_MAX_CONSTANT_COLUMNS = 50


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by one column per named expression."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Names match case-insensitively, and replaced columns keep their position."""
    existing = {name.lower(): quoted(name) for name in df.columns}
    updates = dict(zip(map(str.lower, expressions), _alias_expressions(expressions)))
    if existing.keys().isdisjoint(updates):
        return df.selectExpr("*", *updates.values())
    return df.selectExpr(*(existing | updates).values())


def aggregate(df: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, _alias_expressions(measures)))


def fresh_name(stem: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{stem}_{uuid.uuid4().hex}"


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that prevents column expressions from being inlined downstream.

    Spark pushes a filter below a projection by inlining each referenced column's expression, once
    per reference. Whole-stage codegen also fuses projections into one Java method, which the JVM
    will not JIT-compile beyond 8,000 bytes. A generator blocks both, so each row passes through
    one unchanged. It also blocks column pruning: select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def with_constants(
    df: DataFrame, values: Sequence[float]
) -> tuple[DataFrame, list[str]]:
    """Bind numeric constants for an iterative job; return the DataFrame and a SQL expression per value.

    Literals are embedded in the generated code, forcing recompilation and JIT warm-up on every
    iteration, so small sets of values are added as columns. Larger sets fall back to literals
    because the per-row overhead would outweigh the savings.
    """
    if len(values) > _MAX_CONSTANT_COLUMNS:
        return df, [literal(value) for value in values]
    columns = {
        f"constant_{index}": literal(value) for index, value in enumerate(values)
    }
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(columns))})))"
    ), list(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a SQL inline table, which can be read without a Python worker."""
    fields = StructType.fromDDL(schema).fields
    values = [f"({', '.join(map(literal, row))})" for row in rows]
    source = "VALUES " + ", ".join(values) if values else "range(0)"
    columns = ", ".join(
        f"CAST({f'col{index}' if values else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for index, field in enumerate(fields, 1)
    )
    return spark.sql(f"SELECT {columns} FROM {source}")


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
