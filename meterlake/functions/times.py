"""SQL expressions for parsing and converting meter timestamps.

Meters report wall-clock time (``timestamp_ntz``), which is treated as UTC where an instant
(``timestamp``) is needed. Casting between the two uses the session time zone and shifts values
around daylight-saving transitions. These expressions are independent of the session time zone.
"""

from meterlake.errors import SchemaError
from meterlake.functions.sql_text import matches

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r" *+\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(?:\.\d++)? *+"


def ntz_to_utc(clock: str) -> str:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return f"timestamp_micros(({clock} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND)"


def utc_to_ntz(timestamp: str) -> str:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"({_EPOCH} + INTERVAL 1 MICROSECOND * unix_micros({timestamp}))"


def parse_timestamp_ntz(text: str) -> str:
    """Parse a string with a full date and time as ``timestamp_ntz``. Return null for anything else.

    Leading zeros, fractional seconds, a ``T`` separator and surrounding spaces are optional. The pattern
    rejects partial values such as ``2018``, which a plain cast would parse as midnight.
    """
    return f"IF({matches(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def cast_to_timestamp_ntz(column: str, sql_type: str) -> str:
    """Normalize a timestamp or string column to ``timestamp_ntz``."""
    if sql_type == "timestamp_ntz":
        return column
    if sql_type == "timestamp":
        return utc_to_ntz(column)
    if sql_type == "string":
        return parse_timestamp_ntz(column)
    raise SchemaError(f"Column {column} must hold timestamps or text, not {sql_type}")


def whole_seconds(clock: str) -> str:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, rounding down.

    ``unix_timestamp`` is much cheaper, but it rounds fractional seconds up for values before 1970.
    """
    return f"IF({clock} >= {_EPOCH}, unix_timestamp({clock}), unix_seconds({ntz_to_utc(clock)}))"
