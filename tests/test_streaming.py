"""Test the streaming jobs across multiple micro-batches, including restarts and micro-batch replay."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterlake import TripStore, clean
from meterlake.models.scaling import Scaling
from meterlake.models.segments import FEATURES, SegmentModel
from meterlake.operators.reports import REVENUE_BY_PAYMENT
from meterlake.plans import batch, streams
from meterlake.schema import FEED_COLUMNS
from meterlake.session import session_settings
from meterlake.sources.tables import enriched_trips, read_table, table_path
from meterlake.streaming import corrected_revenue, live_reports, loading, scoring
from meterlake.streaming.runner import (
    StreamJob,
    finish,
    read_message_stream,
    read_csv_line_stream,
)
from tests.comparison import assert_same_rows, run_sql
from tests.records import (
    CSV_HEADER,
    LAYOUT_TRIPS,
    make_arrow_table,
    make_csv_line,
    make_message,
    values,
    write_csv_layouts,
)


@pytest.fixture
def job(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return StreamJob(spark, str(tmp_path))


@pytest.fixture
def in_order(odd_tables):
    return split_into_thirds(
        pq.read_table(table_path(odd_tables, "trip_feed")).to_pylist()
    )


@pytest.fixture
def shuffled(in_order):
    messages = sum(in_order, [])
    return split_into_thirds(random.Random(3).sample(messages, len(messages)))


def split_into_thirds(rows):
    size = len(rows) // 3
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def delete_last_commit(job):
    """Delete each checkpoint's latest commit to simulate a failure after the sink writes but before Spark commits."""
    for commits_dir in Path(job.path("checkpoints")).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def run_batches_with_replay(job, batches, *start_fns):
    """Write each batch to a landing file and run the job on it. The second micro-batch is replayed on the next run."""
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, FEED_COLUMNS),
            job.path(f"landing/{batch_index}.parquet"),
        )
        finish(
            *(
                start_fn(read_message_stream(job.spark, job.path("landing")), job)
                for start_fn in start_fns
            )
        )
        if batch_index == 1:
            delete_last_commit(job)


def assert_matches_sql(actual_df, sql, tables_dir):
    expected = run_sql(sql, tables_dir)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_store_append_stream(spark, job, shuffled, odd_tables):
    store = TripStore(spark, job.path("trips"))
    run_batches_with_replay(
        job,
        shuffled,
        lambda stream_df, job: loading.start_store_append_stream(stream_df, job, store),
    )
    assert_matches_sql(store.read(), streams.STREAM_ENRICHED_STORE_SQL, odd_tables)


def test_store_merge_stream(spark, job, shuffled, odd_tables):
    store = TripStore(spark, job.path("trips"))
    store.replace(enriched_trips(spark, odd_tables))
    run_batches_with_replay(
        job,
        shuffled,
        lambda stream_df, job: loading.start_store_merge_stream(stream_df, job, store),
    )
    assert_matches_sql(store.read(), batch.STORE_UPSERT_CORRECTIONS_SQL, odd_tables)


def test_batch_ids_do_not_collide_across_streams(spark, job):
    store = TripStore(spark, job.path("trips"))
    pq.write_table(
        make_arrow_table([make_message(1, "2023-02-01")], FEED_COLUMNS),
        job.path("landing/0.parquet"),
    )
    for job_name in ("one", "other"):
        stream_df = read_message_stream(spark, job.path("landing"))
        finish(
            loading.start_store_append_stream(
                stream_df, StreamJob(spark, job.path(job_name)), store
            )
        )
    assert store.read().count() == 2


def test_distinct_trips(job, shuffled, odd_tables):
    run_batches_with_replay(job, shuffled, loading.start_distinct_trips)
    assert_matches_sql(
        loading.read_distinct_trips(job), streams.STREAM_DISTINCT_TRIPS_SQL, odd_tables
    )


def test_deduplication_ignores_sign_of_zero_and_nan(job):
    original = make_message(1, "2023-02-01", extra=0.0, mta_tax=np.nan)
    duplicate = make_message(2, "2023-02-09", extra=-0.0, mta_tax=-np.nan)
    run_batches_with_replay(
        job, [[original], [duplicate]], loading.start_distinct_trips
    )
    assert loading.read_distinct_trips(job).count() == 1


def test_revenue_report(job, shuffled, odd_tables):
    run_batches_with_replay(
        job,
        shuffled,
        lambda stream_df, job: live_reports.start_report(
            stream_df, job, REVENUE_BY_PAYMENT
        ),
    )
    report_df = live_reports.read_current_report(job, REVENUE_BY_PAYMENT)
    assert_matches_sql(report_df, streams.STREAM_REVENUE_BY_PAYMENT_SQL, odd_tables)


def test_stream_starts_on_empty_directory_and_processes_new_files(spark, job):
    interval_job = StreamJob(spark, job.folder, interval="100 milliseconds")
    query = live_reports.start_report(
        read_message_stream(spark, job.path("landing")),
        interval_job,
        REVENUE_BY_PAYMENT,
    )
    try:
        for count in (1, 2):
            pq.write_table(
                make_arrow_table([make_message(count, "2023-02-01")], FEED_COLUMNS),
                job.path("upload"),
            )
            os.rename(job.path("upload"), job.path(f"landing/{count}.parquet"))
            # The first call may return after a directory listing that started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(
                live_reports.read_current_report(job, REVENUE_BY_PAYMENT), "trip_count"
            ) == [count]
    finally:
        query.stop()


def test_valid_trips_are_counted_in_hourly_window_or_recorded_as_late(
    spark, job, shuffled, odd_tables
):
    run_batches_with_replay(
        job, shuffled, live_reports.start_zone_demand, live_reports.start_late_trips
    )
    demand_df = live_reports.read_zone_demand(job)
    assert_matches_sql(demand_df, streams.STREAM_HOURLY_DEMAND_SQL, odd_tables)
    late_count = spark.read.parquet(job.path(live_reports.LATE_TRIPS)).count()
    assert (
        0
        < late_count
        == clean(read_table(spark, odd_tables, "trip_feed")).count()
        - sum(values(demand_df, "trip_count"))
    )


def write_feed_files(job, batches):
    """Write all batches to landing files and return a stream that reads one file per micro-batch."""
    for batch_number, rows in enumerate(batches, 1):
        pq.write_table(
            make_arrow_table(rows, FEED_COLUMNS),
            job.path(f"landing/{batch_number}.parquet"),
        )
        os.utime(
            job.path(f"landing/{batch_number}.parquet"), (batch_number, batch_number)
        )
    return read_message_stream(job.spark, job.path("landing"), files_per_batch=1)


def test_zone_demand_handles_out_of_order_files_without_data_loss_or_unbounded_state(
    job,
):
    days = [5, 6, 1, 5, 5, 5]
    batches = [
        [make_message(n, f"2023-02-0{day} 08:30", pickup=f"2023-02-0{day} 08:00")]
        for n, day in enumerate(days)
    ]
    query = live_reports.start_zone_demand(write_feed_files(job, batches), job)
    finish(query)
    window_counts = values(
        live_reports.read_zone_demand(job), "window_start", "trip_count"
    )
    assert [
        (window_start.day, trip_count) for window_start, trip_count in window_counts
    ] == [(1, 1), (5, 4), (6, 1)]
    assert not query.lastProgress.stateOperators
    assert (
        len(
            list(
                Path(job.path("zone_demand_totals")).glob(
                    "window_date=2023-02-05/*/*.parquet"
                )
            )
        )
        == 2
    )


def test_borough_speed(spark, job, shuffled, odd_tables):
    zones_df = read_table(spark, odd_tables, "zones")
    run_batches_with_replay(
        job,
        shuffled,
        lambda stream_df, job: live_reports.start_borough_speed(
            stream_df, job, zones_df
        ),
    )
    assert_matches_sql(
        live_reports.read_borough_speed(job),
        streams.STREAM_BOROUGH_SPEED_SQL,
        odd_tables,
    )


def test_cleaning_monitor(job, shuffled, odd_tables):
    run_batches_with_replay(job, shuffled, live_reports.start_cleaning_monitor)
    assert_matches_sql(
        live_reports.read_cleaning_monitor(job),
        streams.STREAM_CLEANING_MONITOR_SQL,
        odd_tables,
    )


def test_corrected_revenue(job, shuffled, odd_tables):
    run_batches_with_replay(job, shuffled, corrected_revenue.start_corrected_revenue)
    assert_matches_sql(
        corrected_revenue.read_corrected_revenue(job),
        streams.STREAM_CORRECTED_DAILY_REVENUE_SQL,
        odd_tables,
    )


def test_corrected_revenue_state_updates_per_batch_stay_constant_as_history_grows(
    spark, job
):
    def make_batch(batch_number):
        base_id = batch_number << corrected_revenue.ID_RANGE_BITS
        new_trip_messages = [
            make_message(base_id + n, "2023-02-01", trip_id=base_id + n)
            for n in range(1, 11)
        ]
        return [
            *new_trip_messages,
            make_message(
                base_id, "2023-02-01", trip_id=0, total_amount=float(batch_number)
            ),
        ]

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = corrected_revenue.start_corrected_revenue(
            write_feed_files(job, map(make_batch, range(1, 21))), job
        )
    finish(query)
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [2] * 20
    report_df = corrected_revenue.read_corrected_revenue(job)
    assert values(report_df, "trip_count", "resent_trips", "daily_revenue") == [
        (201, 1, 200 * 15.0 + 20)
    ]


def test_csv_stream_parses_each_file_using_its_own_header(spark, job):
    store = TripStore(spark, job.path("trips"))
    write_csv_layouts(Path(job.path("landing")))
    finish(
        loading.start_csv_ingestion_stream(
            read_csv_line_stream(spark, job.path("landing")), job, store
        )
    )
    assert (
        values(store.read(), "trip_id", "trip_distance", "total_amount") == LAYOUT_TRIPS
    )


def test_csv_stream_ingests_each_file_exactly_once_regardless_of_age(spark, job):
    store = TripStore(spark, job.path("trips"))
    # Synthetic test data; the second file contains a truncated line.
    lines_by_file = {
        "a.csv": [make_csv_line(), make_csv_line()],
        "b +.csv": [make_csv_line(seconds=0), "cut sho"],
        "c.csv": [make_csv_line()],
    }
    for years_old, (file_name, lines) in enumerate(lines_by_file.items()):
        Path(job.path(f"landing/{file_name}")).write_text(
            "\n".join([CSV_HEADER, *lines])
        )
        os.utime(
            job.path(f"landing/{file_name}"),
            (0, datetime(2023 - years_old, 1, 1).timestamp()),
        )
        finish(
            loading.start_csv_ingestion_stream(
                read_csv_line_stream(spark, job.path("landing")), job, store
            )
        )
        delete_last_commit(job)
    report_df = loading.read_file_load_stats(job)
    expected = [
        ("a.csv", 0, 0, 2, 30.0),
        ("b +.csv", 1, 1, 0, 0.0),
        ("c.csv", 0, 0, 1, 15.0),
    ]
    assert values(report_df, *report_df.columns) == expected
    assert store.read().count() == 3
    assert values(spark.read.parquet(job.path(loading.QUARANTINE)), "line_text") == [
        "cut sho"
    ]


@pytest.mark.parametrize("as_backlog", [False, True])
def test_segment_refresh_updates_centroids_with_exponential_decay(job, as_backlog):
    identity_scaling = Scaling(list(FEATURES), 8, [0.0] * 6, [1.0] * 6)
    centroids = np.array([[2, 10, 10, 5, 12, 1], [20, 60, 300, 15, 20, 1]], dtype=float)
    model = SegmentModel(identity_scaling, centroids, weights=np.array([4.0, 4.0]))
    daily_batches = [
        [make_message(day, f"2023-02-0{day}", total_amount=20.0 * day)]
        for day in (1, 2, 3)
    ]
    batches = [sum(daily_batches, [])] if as_backlog else daily_batches
    run_batches_with_replay(
        job,
        batches,
        lambda stream_df, job: scoring.start_segment_refresh(
            stream_df, job, model, timedelta(days=1)
        ),
    )

    near_segment, far_segment = scoring.read_current_segments(job).collect()
    decayed_weights = [4 / 4, 1 / 4, 1 / 2, 1]
    assert near_segment.weight == pytest.approx(sum(decayed_weights))
    assert near_segment.avg_fare_usd == pytest.approx(
        np.average([10, 20, 40, 60], weights=decayed_weights)
    )
    assert (far_segment.weight, far_segment.avg_fare_usd, far_segment.centre_shift) == (
        1.0,
        300.0,
        0.0,
    )
