"""The standard schema for raw trip records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterlake.errors import SchemaError

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Column names and SQL types, in the column order of CSV deliveries.
TRIP_COLUMNS = {
    "trip_id": "bigint",
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Feed message schema: ingestion metadata followed by the trip columns.
FEED_COLUMNS = {"message_id": "bigint", "received_at": "timestamp_ntz", **TRIP_COLUMNS}

# Required for validation and reporting. All other columns are optional.
REQUIRED_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
)

ROUTE_COLUMNS = ("pulocationid", "dolocationid")
HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return SQL types keyed by lowercase column name, since casing varies between sources."""
    return {name.lower(): sql_type for name, sql_type in df.dtypes}


def require_trip_columns(trips: DataFrame) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from ``trips``."""
    column_types = get_column_types(trips)
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in column_types]
    if missing_columns:
        raise SchemaError(
            f"Trips lack the required column(s) {', '.join(missing_columns)}; found {', '.join(trips.columns)}"
        )
