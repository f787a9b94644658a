"""Business rules as DuckDB SQL fragments, shared by the queries' ``_SQL`` reference statements.

They are kept simple and implemented independently of the Spark expressions, so that a bug in
one is unlikely to be repeated in the other.
"""

IS_VALID = """(tpep_pickup_datetime < tpep_dropoff_datetime
    AND trip_distance > 0 AND trip_distance <= 100 AND NOT isnan(trip_distance)
    AND total_amount > 0 AND total_amount <= 500 AND NOT isnan(total_amount)
    AND passenger_count > 0 AND passenger_count <= 9 AND NOT isnan(passenger_count))"""


def number(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


def charge(column: str) -> str:
    """Return SQL for an itemised charge, defaulting to 0 if it is null or non-finite."""
    return f"if(isfinite({column}), {column}, 0)"


def decimal_sql(expr: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"({expr})::VARCHAR::DECIMAL(38, 20)"


def round_two_places_sql(expr: str) -> str:
    """Return SQL that rounds a double's decimal representation half up to two places."""
    return f"round({decimal_sql(expr)}, 2)::DOUBLE"


def total(expr: str) -> str:
    """Return a SQL aggregate for the exact sum, rounded half up to two decimal places."""
    return f"round(sum({decimal_sql(expr)}), 2)::DOUBLE"


def ratio_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for an exact quotient, rounded half up to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_quotient = f"floor(({numerator}) * {10 ** (scale + 1)})::HUGEINT // nullif({denominator}, 0)"
    return f"((({scaled_quotient}) + 5) // 10)::DOUBLE / {10**scale}"


def mean(expr: str) -> str:
    """Return a SQL aggregate for the exact mean, rounded half up to two decimal places."""
    return ratio_sql(f"sum({decimal_sql(expr)})", "count(*)")


def valid_trips_sql(source: str) -> str:
    """Return SQL that filters a table or subquery to valid trips."""
    return f"(SELECT * FROM {source} WHERE {IS_VALID})"


DURATION = round_two_places_sql(
    "(floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60"
)


def enriched_trips_sql(source: str) -> str:
    """Return SQL that selects valid trips from a table or subquery, fills defaults and adds derived columns."""
    return f"""(
    SELECT * REPLACE (
               coalesce({number("ratecodeid")}, 1) AS ratecodeid,
               coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
               coalesce({number("congestion_surcharge")}, 0) AS congestion_surcharge,
               coalesce({number("airport_fee")}, 0) AS airport_fee),
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           pickup_datetime::DATE AS pickup_date,
           year(pickup_datetime)::INT AS pickup_year,
           month(pickup_datetime)::INT AS pickup_month,
           day(pickup_datetime)::INT AS pickup_day,
           hour(pickup_datetime)::INT AS pickup_hour,
           minute(pickup_datetime)::INT AS pickup_minute,
           (dayofweek(pickup_datetime) + 1)::INT AS pickup_weekday,
           {DURATION} AS trip_duration_min,
           if(trip_distance > 0.1, {round_two_places_sql("total_amount / trip_distance")}, 0) AS fare_per_mile,
           if(trip_duration_min > 0, {round_two_places_sql("trip_distance / (trip_duration_min / 60)")}, 0) AS avg_speed_mph,
           CASE WHEN trip_distance > 10 THEN 'Long' WHEN trip_distance > 2 THEN 'Medium' ELSE 'Short' END AS trip_type,
           CASE WHEN pickup_hour < 6 OR pickup_hour > 21 THEN 'Night' WHEN pickup_hour < 12 THEN 'Morning'
                WHEN pickup_hour < 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
           if(isodow(pickup_datetime) > 5, 'Weekend', 'Weekday') AS day_type,
           ['Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip']
               [if(payment_type BETWEEN 1 AND 6, payment_type, NULL)] AS payment_description
    FROM {valid_trips_sql(source)})"""


VALID_TRIPS = valid_trips_sql("trips")
ENRICHED_TRIPS = enriched_trips_sql("trips")
ENRICHED_FEED = enriched_trips_sql("trip_feed")

LATEST_MESSAGES = """(
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS messages
    FROM trip_feed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, message_id DESC) = 1)"""


def csv_fields_sql(line_expr: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""[trim(field, '"') FOR field IN regexp_extract_all({line_expr} || ',', '("[^"]*"|[^,]*),', 1)]"""


INTEGER_PATTERN = "-?[0-9]+"
DOUBLE_PATTERN = "-?[0-9]+([.][0-9]+)?"
TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
