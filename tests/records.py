"""Synthetic trip records for tests, including deliberately invalid ones."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import (
    DROPOFF,
    FEED_COLUMNS,
    PICKUP,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
    to_ddl_schema,
)

LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
ARCHIVE_COLUMNS = {
    **dict(list(TRIP_COLUMNS.items())[:18]),
    **dict.fromkeys([PICKUP, DROPOFF], "string"),
    **dict.fromkeys(["passenger_count", "ratecodeid", "payment_type"], "int"),
}
CSV_HEADER = ",".join(TRIP_COLUMNS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    pickup: str | datetime = "2023-01-10 08:00:00", seconds: float = 600, **overrides
) -> dict:
    """Build a valid trip record, then apply any column overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = start + timedelta(seconds=seconds)
    defaults = [
        1,
        1,
        start,
        end,
        1.0,
        2.0,
        1.0,
        "N",
        10,
        20,
        1,
        9.0,
        0.0,
        0.5,
        2.0,
        0.0,
        1.0,
        15.0,
        2.5,
        0.0,
    ]
    return dict(zip(TRIP_COLUMNS, defaults, strict=True)) | overrides


def make_message(message_id: int, received_at: str, **overrides) -> dict:
    """Build a feed message for a valid trip, with optional column overrides."""
    return {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
        **make_trip(**overrides),
    }


def make_csv_line(**overrides) -> str:
    return ",".join(
        "" if value is None else str(value) for value in make_trip(**overrides).values()
    )


def make_arrow_table(
    rows: Iterable[dict], columns: Mapping[str, str] = TRIP_COLUMNS
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, columns), to_ddl_schema(columns)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as a sorted list of values, or several as sorted tuples. Nulls sort first."""
    rows = df.select(*columns).sort(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_numbered_lines(files: Mapping[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all five tables as Parquet. Tables that are not provided are written empty."""
    schemas = {
        "trips": TRIP_COLUMNS,
        "trip_feed": FEED_COLUMNS,
        "trip_csv_lines": LINE_COLUMNS,
        "trips_archive": ARCHIVE_COLUMNS,
        "zones": ZONE_COLUMNS,
    }
    for table, columns in schemas.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, []), columns),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


LAYOUT_TRIPS = [(None, 2.0, 15.0), (1, 2.0, 15.0), (2, 2.0, 15.0), (3, 2.0, 15.0)]


def write_csv_layouts(data_dir: Path) -> str:
    """Write four single-trip CSV files with different column layouts. ``short.csv`` also has a truncated line."""
    names = list(TRIP_COLUMNS)
    swap = {"trip_distance": "total_amount", "total_amount": "trip_distance"}
    layouts = {
        "no_id": names[1:],
        "plain": names,
        "short": names[:18],
        "swapped": [swap.get(n, n) for n in names],
    }
    for trip_id, (name, columns) in enumerate(layouts.items()):
        lines = [
            ",".join(columns).upper(),
            ",".join(str(make_trip(trip_id=trip_id)[column]) for column in columns),
        ]
        (data_dir / f"{name}.csv").write_text(
            "\n".join(lines + ["cut sho"] * (name == "short"))
        )
    return str(data_dir)


def generate_realistic_trip(
    rng: random.Random, trip_id: int, start_date: str, days: int
) -> dict:
    """Generate a trip with a distance-based fare, weighted toward peak hours. A small fraction have meter faults."""
    hour = rng.choice([*range(24), *[8, 9, 17, 18] * 4]) + rng.random()
    pickup = datetime.fromisoformat(start_date) + timedelta(
        days=rng.randrange(days), seconds=int(3600 * hour)
    )
    miles = round(
        rng.uniform(14, 20) if rng.random() < 0.1 else rng.lognormvariate(0.5, 0.5), 2
    )
    seconds = int(miles / rng.uniform(9, 13) / (1 + miles / 15) * 3600)
    fare = 4 + 2.5 * miles + seconds / 150
    tip_rate = rng.uniform(0, 0.3)
    toll = 6.55 * (rng.random() < 0.2)
    amount = round(fare * (1 + tip_rate) + toll, 2) * (rng.random() > 0.04)
    seconds += 80_000 * (rng.random() < 0.005)
    choices = {
        "payment_type": [1, 1, 1, 2],
        "passenger_count": [1.0, 1.0, 2.0],
        **dict.fromkeys(ROUTE_COLUMNS, range(1, 9)),
    }
    overrides = {name: rng.choice(options) for name, options in choices.items()}
    return make_trip(
        pickup,
        seconds,
        trip_id=trip_id,
        trip_distance=miles,
        total_amount=amount,
        **overrides,
    )


def write_realistic_tables(data_dir: Path, count: int) -> str:
    """Write ``count`` realistic trips along with the feed, CSV line, archive and zone tables."""
    rng = random.Random(count)

    def generate_trips(
        num_trips: int, first_id: int, start_date: str, days: int
    ) -> list[dict]:
        return [
            generate_realistic_trip(rng, first_id + n, start_date, days)
            for n in range(num_trips)
        ]

    feed_trips = generate_trips(count * 7 // 31, count - 20, "2023-02-01", 7)
    feed = [
        {"message_id": n, "received_at": trip[DROPOFF], **trip}
        for n, trip in enumerate(feed_trips)
    ]
    lines = make_numbered_lines(
        {
            "december.csv": [
                CSV_HEADER,
                *(
                    make_csv_line(**trip)
                    for trip in generate_trips(200, 0, "2022-12-01", 31)
                ),
            ]
        }
    )
    archive = [
        trip
        | {
            PICKUP: str(trip[PICKUP]),
            DROPOFF: str(trip[DROPOFF]),
            "passenger_count": 1,
            "ratecodeid": 1,
        }
        for trip in generate_trips(200, 0, "2018-06-01", 30)
    ]
    zones = [
        {"locationid": n, "borough": "NS"[n % 2], "zone_name": f"Zone {n}"}
        for n in range(1, 41)
    ]
    trips = generate_trips(count, 0, "2023-01-01", 31)
    return write_tables(
        data_dir,
        trips=trips,
        trip_feed=feed,
        trip_csv_lines=lines,
        trips_archive=archive,
        zones=zones,
    )


def generate_edge_case_trip(rng: random.Random) -> dict:
    """Generate a trip from a small pool of values covering ties, boundaries, missing data and DST transitions."""
    day = rng.choice(
        [
            "2023-01-08",
            "2023-01-09",
            "2023-01-15",
            "2023-01-16",
            "2023-03-12",
            "1969-12-31",
        ]
    )
    time_of_day = rng.choice(
        [
            "00:00:00",
            "02:30:00",
            "05:59:59.9",
            "06:00:00",
            "06:10:00",
            "09:59:59",
            "17:00",
            "23:59:59",
        ]
    )
    choices = {
        "trip_id": [None, *range(60)],
        "vendorid": [None, 1, 2],
        "passenger_count": [None, math.nan, 0.0, 9.5, *[1.0, 1.5, 9.0] * 9],
        "trip_distance": [
            None,
            math.nan,
            0.0,
            100.01,
            math.inf,
            *[0.1, 0.125, 2.0, 2.01, 10.0, 100.0] * 6,
        ],
        "total_amount": [
            None,
            math.nan,
            0.0,
            -8.0,
            500.01,
            *[1.005, 2.0, 2.01, 8.0, 8.0, 100.0, 200.0, 500.0] * 4,
        ],
        "ratecodeid": [None, math.nan, 1.0, 99.0],
        "store_and_fwd_flag": [None, "", "N", "n", " Y "],
        "pulocationid": [None, 1, 2, 3, 999],
        "dolocationid": [None, 1, 999],
        "payment_type": [None, 0, 1, 1, 2, 5, 6, 9],
        "congestion_surcharge": [None, math.nan, 0.0, 2.5],
        "airport_fee": [None, math.nan, 1.25],
    }
    seconds = rng.choice([-60, 0, *[0.05, 0.2, 100, 600, 600, 3600, 90000] * 3])
    record = make_trip(
        f"{day} {time_of_day}",
        seconds,
        **{name: rng.choice(options) for name, options in choices.items()},
    )
    return record | {name: None for name in (PICKUP, DROPOFF) if rng.random() < 0.02}


def generate_edge_case_messages(rng: random.Random, count: int = 200) -> list[dict]:
    """Generate edge-case messages in arrival order, including duplicate, early, on-time, borderline and late ones."""
    records = [generate_edge_case_trip(rng) for _ in range(count)]
    records += rng.choices(records, k=count // 5)
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-86400 * 400, -1, 0, 900, 900, 7200, 7200.5, 86400 * 3)
    ]
    messages = [
        {
            "message_id": message_id,
            "received_at": (record[PICKUP] or datetime(2023, 1, 9))
            + rng.choice(delays),
            **record,
        }
        for message_id, record in enumerate(records)
    ]
    return sorted(messages, key=lambda message: message["received_at"])


def write_edge_case_tables(data_dir: Path) -> str:
    """Write edge-case tables, skewed so that one duplicated record makes up a third of the trips."""
    rng = random.Random(7)
    trips = [generate_edge_case_trip(rng) for _ in range(400)]
    reversals = [
        record | {"total_amount": -(record["total_amount"] or 0)}
        for record in rng.choices(trips, k=60)
    ]
    trips += (
        rng.choices(trips, k=40)
        + reversals
        + [make_trip()] * 250
        + [make_trip(total_amount=-15.0)] * 3
    )

    # Synthetic CSV lines, each deliberately malformed in a different way.
    malformed_lines = [
        make_csv_line(total_amount="$15"),
        make_csv_line(extra='"1,5"'),
        make_csv_line() + ",0",
        "garbled ü",
        make_csv_line()[:30],
    ]
    files = {
        "a b+c%20.csv": [
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(),
            "",
            *malformed_lines,
            CSV_HEADER.upper(),
            make_csv_line(trip_distance=0),
        ],
        "quoted.csv": [
            CSV_HEADER,
            make_csv_line(
                store_and_fwd_flag='"y, n"',
                extra='""',
                passenger_count=2,
                trip_id=2**40,
            ),
        ],
        "bad_date.csv": [CSV_HEADER, make_csv_line(**{PICKUP: "2023-02-30 08:00:00"})],
        "header_only.csv": [CSV_HEADER],
        "headless.csv": ["", make_csv_line(pickup="2022-12-31 23:59:00")],
    }
    raw_timestamps = [
        "2018-6-3 9:58:01",
        "2018-06-03T10:02:00.25",
        " 2018-06-10 00:00:00  ",
        "2018-06-31 10:00:00",
        "",
        "N/A",
    ]
    archive = [
        make_trip(passenger_count=2, ratecodeid=None, store_and_fwd_flag=None)
        | {PICKUP: start, DROPOFF: end}
        for start in raw_timestamps
        for end in raw_timestamps
    ]
    zones = [
        {"locationid": 1, "borough": "North", "zone_name": 'Quay, "old"'},
        {"locationid": 2, "borough": "North", "zone_name": None},
        {"locationid": 3, "borough": None, "zone_name": "Fields"},
        {"locationid": 10, "borough": "north", "zone_name": "Fields"},
    ]
    feed = generate_edge_case_messages(rng)
    lines = make_numbered_lines(files)
    return write_tables(
        data_dir,
        trips=trips,
        trip_feed=feed,
        trip_csv_lines=lines,
        trips_archive=archive,
        zones=zones,
    )
