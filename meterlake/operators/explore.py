"""Ad hoc queries and previews of enriched trips."""

from pyspark.sql import DataFrame

from meterlake.functions.numbers import exact_sum, round_total
from meterlake.operators.frames import project

VIEW_NAME = "taxi_trips"

TARIFF_STATEMENT = f"""
SELECT ratecodeid, store_and_fwd_flag,
       count(*) AS trip_count,
       count_if(airport_fee > 0) AS airport_trips,
       count_if(payment_description = 'Credit Card') AS card_trips,
       {round_total(exact_sum("total_amount"))} AS total_revenue
FROM {VIEW_NAME}
GROUP BY ratecodeid, store_and_fwd_flag
"""

PREVIEW_COLUMNS = (
    "pickup_datetime",
    "trip_distance",
    "total_amount",
    "trip_duration_min",
    "fare_per_mile",
    "avg_speed_mph",
    "trip_type",
    "time_of_day",
    "day_type",
    "payment_description",
)


def query_trips(trips: DataFrame, statement: str) -> DataFrame:
    """Register the enriched trips as the ``taxi_trips`` temp view and run a Spark SQL statement."""
    trips.createOrReplaceTempView(VIEW_NAME)
    return trips.sparkSession.sql(statement)


def preview(trips: DataFrame, rows: int = 10) -> DataFrame:
    """Return the preview columns for up to ``rows`` arbitrary trips. The scan stops at the limit."""
    return project(trips, *PREVIEW_COLUMNS).limit(rows)
