"""SQL expressions and regex patterns for parsing and validating CSV lines.

The patterns use possessive quantifiers, so a line of any length is matched in a single pass.
"""

from collections.abc import Iterable, Mapping

from meterlake.functions.sql_text import literal

# Expected text format of each SQL type in a delivery.
TYPE_PATTERNS = {
    "bigint": r"-?\d++",
    "double": r"-?\d++(?:\.\d++)?+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Also accept formats from other CSV writers: integers like 2.0, scientific notation and ISO timestamps.
LENIENT_TYPE_PATTERNS = {
    "bigint": r"-?\d++(?:\.0*+)?+",
    "double": r"-?\d++(?:\.\d++)?+(?:[eE][-+]?\d++)?+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?+",
}

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_NEXT_FIELD = rf'\G"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'


def split_fields(line: str) -> str:
    """Split a CSV line into an array of fields, stripping enclosing quotes. Quoted commas are not delimiters."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_FIELD)}, 1)"
    )
    return f"IF(contains({line}, '\"'), {quote_aware_split}, split({line}, ','))"


def cast_field(field: str, sql_type: str) -> str:
    """Cast a field to ``sql_type``, returning null if invalid. Doubled quotes in strings are unescaped."""
    if sql_type == "string":
        return f"replace({field}, '\"\"', '\"')"
    return f"try_cast({field} AS {sql_type})"


def strip_zero_fraction(field: str) -> str:
    """Strip an all-zero fractional part from a field, so ``2.0`` becomes ``2``."""
    return f"IF(contains({field}, '.'), regexp_replace({field}, '[.]0*$', ''), {field})"


def line_pattern(
    sql_types: Iterable[str], type_patterns: Mapping[str, str] = TYPE_PATTERNS
) -> str:
    """Build a regex for a line with one field per type, each empty or well-formed and optionally quoted."""
    return ",".join(
        _field_pattern(type_patterns.get("bigint" if dtype == "int" else dtype))
        for dtype in sql_types
    )


def _field_pattern(value_pattern: str | None) -> str:
    if value_pattern is None:
        return f'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
    return f'(?:{value_pattern}|"(?:{value_pattern})?+")?+'
