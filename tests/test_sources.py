"""Tests for reading and writing files. All CSV data is synthetic, and some is intentionally malformed."""

import math
from datetime import datetime

import pytest

from meterlake import load_delivery, prepare
from meterlake.errors import SchemaError, MissingInputError
from meterlake.schema import PICKUP
from meterlake.sources.deliveries import read_csv_delivery
from meterlake.sources.report_files import ReportFolder
from tests.comparison import assert_same_rows
from tests.records import (
    CSV_HEADER,
    LINE_COLUMNS,
    make_csv_line,
    make_df,
    make_numbered_lines,
    make_trip,
    values,
)


def make_lines_df(spark, lines):
    return make_df(spark, make_numbered_lines({"trips.csv": lines}), LINE_COLUMNS)


def test_load_prefers_parquet_and_falls_back_to_csv_with_same_schema(spark, tmp_path):
    parquet_path = tmp_path / "trips.parquet"
    csv_path = tmp_path / "trips.csv"
    with pytest.raises(MissingInputError, match="trips.parquet.*trips.csv"):
        load_delivery(spark, str(parquet_path), str(csv_path))

    csv_path.write_text(
        "\r\n".join(["\ufeff" + CSV_HEADER.upper(), make_csv_line(), "cut sho", ""])
    )
    from_csv = load_delivery(spark, str(parquet_path), str(csv_path))
    assert from_csv.file_format == "csv"
    assert_same_rows(from_csv.trips, make_df(spark, [make_trip()]))

    make_df(spark, [make_trip(trip_id=2)]).withColumnRenamed(
        "vendorid", "VendorID"
    ).write.parquet(str(parquet_path))
    from_parquet = load_delivery(spark, str(parquet_path), str(csv_path))
    assert from_parquet.file_format == "parquet"
    assert_same_rows(from_parquet.trips, make_df(spark, [make_trip(trip_id=2)]))


def test_nonstandard_csv_columns_are_resolved_from_header(spark, tmp_path):
    csv_path = tmp_path / "trips.csv"
    csv_path.write_text(
        "Total_Amount,cab,seats,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,payment_type\n"
        "15.5,K7,4,2023-01-10 08:00:00,2023-01-10 08:10:00,1,2,2.0\n"
        "15.5,K8,,2023-01-10 08:00:00,2023-01-10 08:10:00,one,2,2.0\n"
    )
    delivery = load_delivery(
        spark, str(tmp_path / "*.parquet"), str(tmp_path / "*.csv")
    )
    columns = (
        "trip_id",
        PICKUP,
        "passenger_count",
        "payment_type",
        "total_amount",
        "cab",
        "seats",
    )
    assert values(delivery.trips, *columns) == [
        (None, datetime(2023, 1, 10, 8), 1.0, 2, 15.5, "K7", 4)
    ]
    assert values(delivery.damaged_lines, "status") == ["bad_value"]

    inferred = read_csv_delivery(spark, str(csv_path), declared={})
    assert inferred.damaged_lines.isEmpty() and values(
        prepare(inferred.trips), "cab", "seats"
    ) == [("K7", 4)]

    csv_path.write_text("trip_id,total_amount\n1,15.5\n")
    with pytest.raises(SchemaError, match="trip_distance"):
        load_delivery(spark, None, str(csv_path))


@pytest.mark.parametrize("older_type", ["double", "int"])
def test_each_parquet_file_is_read_with_its_own_schema(spark, tmp_path, older_type):
    legacy_df = make_df(spark, [make_trip(trip_id=1)]).drop("congestion_surcharge")
    legacy_df = legacy_df.withColumn(
        "passenger_count", legacy_df.passenger_count.cast(older_type)
    )
    for df in (
        legacy_df,
        make_df(spark, [make_trip(trip_id=2, passenger_count=1.5)]),
        legacy_df,
    ):
        df.coalesce(1).write.parquet(str(tmp_path / "a delivery"), mode="append")
    trips = load_delivery(spark, str(tmp_path / "a delivery")).trips
    assert values(trips, "passenger_count", "congestion_surcharge") == [
        (1.0, None),
        (1.0, None),
        (1.5, 2.5),
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " N ",
    'a,"b"',
    '""',
    "back\\slash",
    "a\nb",
    "a\r\nb",
    "\0",
    "#1",
    "R²=$1",
    "x" * 9000,
]


def test_save_round_trips_values_and_overwrites_existing_report(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    report = make_df(
        spark,
        [{"text": text, "n": 0.1} for text in EDGE_CASE_TEXTS],
        {"text": "string", "n": "double"},
    )
    folder.save("labels", report)
    assert_same_rows(folder.save("labels", report.repartition(3)), report)
    with pytest.raises(MissingInputError, match="hourly_demand"):
        folder.read("hourly_demand", "n double")


def test_large_amounts_are_saved_without_scientific_notation(spark, tmp_path):
    amounts = [0.125, 60086414.36, 123456789.125, 1e300]
    report = make_df(
        spark, [{"revenue": amount} for amount in amounts], {"revenue": "double"}
    ).coalesce(1)
    assert (
        values(ReportFolder(spark, str(tmp_path)).save("revenue", report), "revenue")
        == amounts
    )
    assert "\n60086414.36\n" in next((tmp_path / "revenue").glob("*.csv")).read_text()
