"""Helpers for safely embedding identifiers and Python values in Spark SQL."""

import math
import re
from collections.abc import Mapping
from datetime import date, datetime
from numbers import Integral, Real


def quoted(column: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a value as a SQL literal. Floats keep full precision, and datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # An unescaped brace could start a ${variable}, which Spark substitutes even inside quotes.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first key whose condition is true, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
