"""Ingestion queries for sources that are not typed Parquet in the standard schema."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.ingestion import compare_formats, ingest_csv_lines, unite_deliveries
from meterlake.operators.cleaning import clean
from meterlake.operators.csv_lines import (
    good_records,
    infer_column_types,
    parse_trip_lines,
)
from meterlake.operators.enrichment import prepare, trip_duration
from meterlake.operators.frames import project
from meterlake.operators.revenue import monthly_totals
from meterlake.plans.definitions import (
    DOUBLE_PATTERN,
    DURATION,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    csv_fields_sql,
    mean,
    total,
    valid_trips_sql,
)
from meterlake.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from meterlake.sources.store import TripStore
from meterlake.sources.tables import read_table
from meterlake.workspace import make_unique_path


def csv_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed trip records, and quarantine malformed lines with the failure reason."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return ingest_csv_lines(lines, make_unique_path(spark, "csv-ingest")).drop(
        "line_text"
    )


_PARSE_RULES_BY_TYPE = {
    "bigint": (INTEGER_PATTERN, "BIGINT"),
    "double": (DOUBLE_PATTERN, "DOUBLE"),
    "timestamp_ntz": (TIMESTAMP_PATTERN, "TIMESTAMP"),
    "string": (".+", "VARCHAR"),
}
_FIELD_CAST_EXPRS = ", ".join(
    "try_cast(if(regexp_full_match(f[{0}], '{2}'), f[{0}], NULL) AS {3}) AS {1}".format(
        position, name, *_PARSE_RULES_BY_TYPE[dtype]
    )
    for position, (name, dtype) in enumerate(TRIP_COLUMNS.items(), 1)
)
_ALL_FIELDS_PARSED = " AND ".join(
    f"(f[{position}] = '' OR {name} IS NOT NULL)"
    for position, name in enumerate(TRIP_COLUMNS, 1)
)

CSV_TRIP_INGEST_SQL = f"""
WITH split AS (SELECT file_name, line_no, {csv_fields_sql("line_text")} AS f
               FROM trip_csv_lines WHERE line_text != '' AND NOT starts_with(lower(line_text), 'trip_id,')),
     typed AS (SELECT *, {_FIELD_CAST_EXPRS},
                      CASE WHEN len(f) != 20 THEN 'field_count' WHEN {_ALL_FIELDS_PARSED} THEN 'ok'
                           ELSE 'bad_value' END AS status
               FROM split)
SELECT file_name, line_no, status, {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in TRIP_COLUMNS)}
FROM typed
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its values to detect schema mismatches between files."""
    return infer_column_types(read_table(spark, data_dir, "trip_csv_lines"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH split AS (SELECT *, {csv_fields_sql("line_text")} AS f FROM trip_csv_lines WHERE line_text != ''),
     headers AS (SELECT * FROM split WHERE line_no = 1),
     named AS (SELECT file_name, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS column_name FROM headers),
     cells AS (SELECT file_name, generate_subscripts(d.f, 1)::INT AS column_no, unnest(d.f) AS v
               FROM split d JOIN headers h USING (file_name) WHERE d.line_text != h.line_text AND len(d.f) = len(h.f)),
     tested AS (SELECT *, nullif(v, '') AS x, regexp_full_match(x, '{INTEGER_PATTERN}') AS whole FROM cells)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(whole AND try_cast(x AS INT) IS NOT NULL) FILTER (v != '') THEN 'int'
            WHEN bool_and(whole AND try_cast(x AS BIGINT) IS NOT NULL) FILTER (v != '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '{DOUBLE_PATTERN}')) THEN 'double'
            WHEN bool_and(regexp_full_match(x, '{TIMESTAMP_PATTERN}') AND try_cast(x AS TIMESTAMP) IS NOT NULL)
                 FILTER (v != '') THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(x) AS value_count, count(v) - count(x) AS empty_count
FROM named LEFT JOIN tested USING (file_name, column_no) GROUP BY file_name, column_no, column_name
"""


def archive_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive in its legacy schema: string timestamps, integer counts and no surcharge columns."""
    return project(
        trip_duration(clean(read_table(spark, data_dir, "trips_archive"))),
        "trip_id",
        PICKUP,
        DROPOFF,
        "pickup_datetime",
        "dropoff_datetime",
        "trip_duration_min",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "ratecodeid",
        "store_and_fwd_flag",
    )


_PARSE_TIMESTAMP_TEMPLATE = "try_strptime(replace(trim({}), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])"
_ARCHIVE_WITH_TIMESTAMPS = f"""(
    SELECT * REPLACE ({_PARSE_TIMESTAMP_TEMPLATE.format(PICKUP)} AS {PICKUP}, {_PARSE_TIMESTAMP_TEMPLATE.format(DROPOFF)} AS {DROPOFF}),
           {PICKUP} AS pickup_text, {DROPOFF} AS dropoff_text
    FROM trips_archive)"""
ARCHIVE_IN_STANDARD_LAYOUT = (
    f"(SELECT * EXCLUDE (pickup_text, dropoff_text) FROM {_ARCHIVE_WITH_TIMESTAMPS})"
)

ARCHIVE_TRIP_CLEANING_SQL = f"""
SELECT trip_id, pickup_text AS {PICKUP}, dropoff_text AS {DROPOFF}, {PICKUP} AS pickup_datetime,
       {DROPOFF} AS dropoff_datetime, {DURATION} AS trip_duration_min, passenger_count, trip_distance, total_amount,
       coalesce(ratecodeid, 1) AS ratecodeid, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag
FROM {valid_trips_sql(_ARCHIVE_WITH_TIMESTAMPS)}
"""


def monthly_totals_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the Parquet, CSV and archive sources into one trip store, and compute monthly totals from it."""
    lines = read_table(spark, data_dir, "trip_csv_lines").select("line_text")
    trips_by_source = {
        "parquet": read_table(spark, data_dir, "trips"),
        "csv": good_records(parse_trip_lines(lines)),
        "archive": read_table(spark, data_dir, "trips_archive"),
    }
    store = TripStore(spark, make_unique_path(spark, "trip-store"))
    store.replace(prepare(unite_deliveries(trips_by_source)))
    return monthly_totals(store.read())


_ALL_LAYOUTS = f"""(
    SELECT *, 1 AS source FROM trips
    UNION ALL BY NAME SELECT *, 2 AS source FROM ({CSV_TRIP_INGEST_SQL})
    UNION ALL BY NAME SELECT *, 3 AS source FROM {_ARCHIVE_WITH_TIMESTAMPS})"""

MONTHLY_TOTALS_ALL_LAYOUTS_SQL = f"""
SELECT year({PICKUP})::INT AS pickup_year, month({PICKUP})::INT AS pickup_month, count(*) AS trip_count,
       count(DISTINCT source)::INT AS source_count,
       count(*) FILTER (congestion_surcharge > 0 AND NOT isnan(congestion_surcharge)) AS surcharged_trips,
       {total("total_amount")} AS total_revenue, {mean("passenger_count")} AS avg_passengers
FROM {valid_trips_sql(_ALL_LAYOUTS)} GROUP BY pickup_year, pickup_month
"""


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw trips to CSV and to Snappy Parquet, verify both copies, and compare their sizes."""
    return compare_formats(
        read_table(spark, data_dir, "trips"), make_unique_path(spark, "copies")
    )
