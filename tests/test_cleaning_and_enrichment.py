import math

import pytest

from meterlake import Bounds, clean, prepare
from meterlake.errors import SchemaError
from meterlake.functions.times import ntz_to_utc
from meterlake.operators import explore, reports
from meterlake.operators.cleaning import apply_rules
from meterlake.operators.enrichment import label_payment, build_payment_dimension
from meterlake.operators.frames import with_columns
from meterlake.schema import DROPOFF, PICKUP
from tests.comparison import assert_same_rows
from tests.records import make_df, make_trip, values

INVALID_TRIP_CASES = [
    ({PICKUP: None}, "incomplete"),
    ({DROPOFF: None}, "incomplete"),
    ({"trip_distance": math.nan}, "incomplete"),
    ({"total_amount": None}, "incomplete"),
    ({"trip_distance": 0.0}, "distance"),
    ({"trip_distance": 100.01}, "distance"),
    ({"total_amount": math.inf}, "amount"),
    ({"total_amount": 500.01}, "amount"),
    ({"passenger_count": None}, "passengers"),
    ({"passenger_count": math.nan}, "passengers"),
    ({"passenger_count": 10.0}, "passengers"),
    ({"seconds": 0}, "time_order"),
    (
        {"seconds": -1, "total_amount": -5.0, "trip_distance": None},
        "incomplete,amount,time_order",
    ),
]


@pytest.mark.parametrize(
    "rules",
    [["incomplete"], ["distance", "amount", "passengers"], ["time_order"]],
    ids=str,
)
def test_cleaning_rules_apply_independently(spark, rules):
    raw_df = make_df(
        spark,
        [
            make_trip(trip_id=n, **overrides)
            for n, (overrides, _) in enumerate(INVALID_TRIP_CASES)
        ],
    )
    expected_ids = [
        n
        for n, (_, failed_rules) in enumerate(INVALID_TRIP_CASES)
        if set(rules).isdisjoint(failed_rules.split(","))
    ]
    assert values(apply_rules(raw_df, *rules), "trip_id") == expected_ids


def test_derived_columns_at_boundary_values(spark):
    records = [
        make_trip("2023-01-01 06:00:00", 600, trip_distance=2.0, total_amount=15.0),
        make_trip(
            "2023-01-02 05:59:59",
            60,
            trip_distance=0.1,
            total_amount=5.0,
            payment_type=2,
        ),
        make_trip(
            "2023-01-02 12:00:00",
            1800,
            trip_distance=10.0,
            total_amount=50.0,
            payment_type=5,
        ),
        make_trip(
            "2023-01-06 17:00:00",
            3600,
            trip_distance=100.0,
            total_amount=500.0,
            payment_type=4,
            passenger_count=9,
        ),
        make_trip(
            "2023-01-07 22:00:00",
            100,
            trip_distance=1.0,
            total_amount=8.0,
            payment_type=0,
        ),
        make_trip(
            "2023-01-06 23:59:59.9",
            0.2,
            trip_distance=10.01,
            total_amount=40.0,
            payment_type=3,
        ),
        make_trip(
            "2023-01-06 21:59:59.1",
            0.8,
            trip_distance=2.0,
            total_amount=2.01,
            payment_type=6,
        ),
    ]
    assert [tuple(row)[-7:] for row in prepare(make_df(spark, records)).collect()] == [
        (10.0, 7.5, 12.0, "Short", "Morning", "Weekend", "Credit Card"),
        (1.0, 0.0, 6.0, "Short", "Night", "Weekday", "Cash"),
        (30.0, 5.0, 20.0, "Medium", "Afternoon", "Weekday", "Unknown"),
        (60.0, 5.0, 100.0, "Long", "Evening", "Weekday", "Dispute"),
        (1.67, 8.0, 35.93, "Short", "Night", "Weekend", None),
        (0.02, 4.0, 30030.0, "Long", "Night", "Weekday", "No Charge"),
        (0.0, 1.01, 0.0, "Short", "Evening", "Weekday", "Voided Trip"),
    ]


def test_bounds_are_configurable(spark):
    raw_df = make_df(
        spark,
        [make_trip(total_amount=amount) for amount in (100.0, 100.01, 900.0, math.nan)],
    )
    assert values(clean(raw_df, Bounds(max_amount=100)), "total_amount") == [100.0]
    assert values(clean(raw_df, Bounds(max_amount=math.inf)), "total_amount") == [
        100.0,
        100.01,
        900.0,
    ]


def test_defaults_fill_only_null_and_nan(spark):
    missing_values_trip = make_trip(
        ratecodeid=math.nan,
        store_and_fwd_flag=None,
        congestion_surcharge=None,
        airport_fee=math.nan,
    )
    cleaned_df = clean(
        make_df(
            spark,
            [
                missing_values_trip,
                make_trip(ratecodeid=99.0, store_and_fwd_flag="", tip_amount=None),
            ],
        )
    )
    columns = (
        "ratecodeid",
        "store_and_fwd_flag",
        "congestion_surcharge",
        "airport_fee",
        "tip_amount",
    )
    assert values(cleaned_df, *columns) == [
        (1.0, "N", 0.0, 0.0, 2.0),
        (99.0, "", 2.5, 0.0, None),
    ]


def test_prepare_accepts_schema_variations_and_preserves_extra_columns(spark):
    raw_df = make_df(spark, [make_trip("2023-03-12 02:30:00", airport_fee=None)]).drop(
        "ratecodeid"
    )
    raw_df = with_columns(
        raw_df,
        **{PICKUP: ntz_to_utc(PICKUP), DROPOFF: f"string({DROPOFF})", "cab.no": "7"},
    )
    row = prepare(raw_df.withColumnRenamed("airport_fee", "Airport_Fee")).first()
    assert (row.pickup_hour, row.trip_duration_min, row.Airport_Fee, row["cab.no"]) == (
        2,
        10.0,
        0.0,
        7,
    )


def test_schema_error_lists_all_missing_required_columns(spark):
    with pytest.raises(SchemaError, match="trip_distance, payment_type"):
        clean(make_df(spark, []).drop("trip_distance", "payment_type"))


def test_prepare_is_idempotent(spark):
    trips = prepare(make_df(spark, [make_trip()]))
    assert_same_rows(prepare(trips), trips)


def test_payment_dimension_labels_match_default_labels(spark):
    raw_df = make_df(
        spark, [make_trip(payment_type=code) for code in (None, *range(8))]
    )
    expected_df = label_payment(raw_df)
    assert_same_rows(
        label_payment(raw_df, build_payment_dimension(spark)).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_busiest_days_breaks_ties_by_earliest_date(spark):
    records = [make_trip(f"2023-01-{day:02} 08:00:00") for day in (*range(1, 13), 12)]
    report = reports.BUSIEST_DAYS.of_trips(prepare(make_df(spark, records)))
    assert [row.pickup_date.day for row in report.collect()] == [12, *range(1, 10)]


def test_preview_returns_valid_trips_up_to_row_limit(spark):
    raw_df = make_df(
        spark, [make_trip(total_amount=float(amount)) for amount in range(-20, 13)]
    )
    preview_amounts = values(explore.preview(prepare(raw_df)), "total_amount")
    assert len(set(preview_amounts)) == 10 and min(preview_amounts) > 0
    assert explore.preview(prepare(raw_df), rows=50).count() == 12


def test_query_trips_runs_sql_verbatim(spark):
    trips = prepare(make_df(spark, [make_trip(), make_trip(trip_distance=30.0)]))
    assert explore.query_trips(
        trips, "SELECT max(avg_speed_mph), '{}' FROM taxi_trips"
    ).first() == (180.0, "{}")
