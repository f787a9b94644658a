from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake import Bounds, TripStore, prepare
from meterlake.errors import SchemaError, MissingInputError
from meterlake.jobs import maintenance
from meterlake.jobs.batch_run import update_run
from meterlake.jobs.maintenance import (
    compact_store,
    merge_corrections,
    rebuild_store,
    reload_days,
)
from meterlake.jobs.reporting import IncrementalReport, refresh_reports
from meterlake.operators.frames import with_columns
from meterlake.operators.joins import MAX_BROADCAST_BYTES, KeySet
from meterlake.operators.reports import HOURLY_DEMAND, REPORTS
from meterlake.schema import FEED_COLUMNS
from meterlake.sources import store as stores
from meterlake.sources.files import Ledger, Location
from meterlake.sources.report_files import ReportFolder
from tests.comparison import assert_same_rows
from tests.records import make_df, make_message, make_trip, values


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "trip store"))


def make_trip_on_day(day, **overrides):
    return make_trip(f"2023-01-{day:02} 08:00:00", **overrides)


def make_enriched_df(spark, *rows):
    return prepare(make_df(spark, rows))


def read_stored_values(store, *columns):
    return values(store.read(), "pickup_day", *columns)


def list_data_files(store, day="*"):
    return set(Path(store.path).glob(f"pickup_date={day}/*.parquet"))


@contextmanager
def stopping_at(owner, method, call=1):
    """Raise SimulatedFailure in place of the nth call to a method and assert that it aborts the block."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def test_replace_clears_stale_partitions_and_batch_ids(spark, store):
    with pytest.raises(MissingInputError):
        store.read()
    store.append(
        make_enriched_df(spark, make_trip_on_day(1), make_trip_on_day(2)), "first"
    )
    store.replace(make_enriched_df(spark, make_trip_on_day(2), make_trip_on_day(3)))
    assert store.days() == ["2023-01-02", "2023-01-03"]
    assert_same_rows(
        store.read(), make_enriched_df(spark, make_trip_on_day(2), make_trip_on_day(3))
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(store)
    } == {"SNAPPY"}
    assert store.append(make_enriched_df(spark, make_trip_on_day(1)), "first")


def test_read_range_prunes_partitions(spark, store):
    store.replace(
        make_enriched_df(
            spark,
            make_trip_on_day(1),
            make_trip_on_day(2),
            make_trip_on_day(3),
            make_trip_on_day(4),
        )
    )
    trips_df = store.read_range(date(2023, 1, 2), date(2023, 1, 3))
    assert values(trips_df, "pickup_day") == [2, 3] and len(trips_df.inputFiles()) == 2
    assert store.read_range(date(2024, 1, 1), None).count() == 0


def test_append_to_external_dataset_allows_new_columns_and_rejects_type_changes(
    spark, store
):
    make_enriched_df(spark, make_trip_on_day(1)).write.parquet(
        store.path, partitionBy="pickup_date"
    )
    store.append(
        with_columns(make_enriched_df(spark, make_trip_on_day(2)), cab="'K7'"),
        "with a new column",
    )
    assert read_stored_values(store, "cab") == [(1, None), (2, "K7")]
    with pytest.raises(SchemaError, match="cab"):
        store.append(
            with_columns(make_enriched_df(spark, make_trip_on_day(3)), cab="7"),
            "with another type",
        )


def test_append_is_idempotent_per_batch_id(spark, store):
    late_df = make_enriched_df(
        spark, make_trip_on_day(1), make_trip_on_day(1), make_trip_on_day(5)
    )
    assert [
        store.append(late_df, batch_id) for batch_id in ("../a:b", "../a:b", "c")
    ] == [True, False, True]
    assert read_stored_values(store) == [1, 1, 1, 1, 5, 5]
    assert spark.read.parquet(store.path).count() == 6


@pytest.mark.parametrize(
    "owner, method, call",
    [
        (Location, "move_to", 1),
        (Location, "move_to", 3),
        (Ledger, "add", 1),
        (Ledger, "add", 2),
    ],
)
def test_interrupted_append_recovers_without_duplicates(
    spark, store, owner, method, call
):
    store.replace(make_enriched_df(spark, make_trip_on_day(1)))
    batch_df = make_enriched_df(
        spark, make_trip_on_day(1), make_trip_on_day(2), make_trip_on_day(3)
    )
    with stopping_at(owner, method, call):
        store.append(batch_df, "next")
    TripStore(spark, store.path).append(batch_df, "next")
    assert read_stored_values(store) == [1, 1, 2, 3]


def test_rewrite_days_rejects_rows_outside_target_partitions(spark, store):
    store.replace(
        make_enriched_df(
            spark, make_trip_on_day(1), make_trip_on_day(2), make_trip_on_day(2)
        )
    )
    with pytest.raises(ValueError, match="2023-01-02"):
        store.rewrite_days(
            make_enriched_df(spark, make_trip_on_day(1), make_trip_on_day(2)),
            ["2023-01-01"],
        )
    assert read_stored_values(store) == [1, 2, 2]


STORED_TRIPS = [
    make_trip_on_day(1, trip_id=1),
    make_trip_on_day(2, trip_id=1),
    make_trip_on_day(2, trip_id=None),
    make_trip_on_day(3, trip_id=3),
    make_trip_on_day(9, trip_id=9),
]
FIRST_MESSAGES = [
    make_message(
        20, "2023-02-01", pickup="2023-01-02 08:00", trip_id=1, total_amount=30.0
    ),
    make_message(
        21, "2023-02-01", pickup="2023-01-04 08:00", trip_id=1, total_amount=40.0
    ),
    make_message(
        22, "2023-02-01", pickup="2023-01-03 08:00", trip_id=3, total_amount=50.0
    ),
]
LATER_MESSAGES = [
    make_message(10, "2023-02-02", trip_id=3, total_amount=0.0),
    make_message(11, "2023-02-02", pickup="2023-01-02 08:00", trip_id=5),
    make_message(12, "2023-02-02", trip_id=None),
]
EXPECTED_MERGED_ROWS = [(2, None, None), (2, 5, 11), (4, 1, 21), (9, 9, None)]


@pytest.mark.parametrize(
    "batches",
    [
        [FIRST_MESSAGES, LATER_MESSAGES],
        [FIRST_MESSAGES + LATER_MESSAGES] * 2,
        [LATER_MESSAGES, FIRST_MESSAGES[1:], [FIRST_MESSAGES[0], LATER_MESSAGES[2]]],
    ],
    ids=["day by day", "twice", "newest first"],
)
def test_merge_updates_moves_deletes_and_inserts_trips(spark, store, tmp_path, batches):
    store.replace(make_enriched_df(spark, *STORED_TRIPS))
    unaffected_files = list_data_files(store, "2023-01-09")
    for batch in batches:
        merge_corrections(
            store, make_df(spark, batch, FEED_COLUMNS), str(tmp_path / "quarantine")
        )
    assert read_stored_values(store, "trip_id", "message_id") == EXPECTED_MERGED_ROWS
    assert list_data_files(store, "2023-01-09") == unaffected_files
    assert store.days() == ["2023-01-02", "2023-01-04", "2023-01-09"]
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "message_id") == [
        12
    ]


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["few ids", "many ids"]
)
def test_merge_repartitions_only_corrections_and_rows_from_small_files(
    spark, store, tmp_path, monkeypatch, max_bytes
):
    large_partition_rows = [
        make_trip_on_day(2, trip_id=n) for n in [None, 1, *range(500)]
    ]
    store.replace(
        make_enriched_df(
            spark,
            *large_partition_rows,
            make_trip_on_day(3, trip_id=2),
            make_trip_on_day(3, trip_id=600),
        )
    )
    original_by_day, shuffled_ids = stores._by_day, []
    large_file_bytes = min(
        file.stat().st_size for file in list_data_files(store, "2023-01-02")
    )
    monkeypatch.setattr(stores, "SMALL_FILE_BYTES", large_file_bytes)
    monkeypatch.setattr(
        stores,
        "_by_day",
        lambda df: shuffled_ids.extend(values(df, "trip_id")) or original_by_day(df),
    )
    monkeypatch.setattr(maintenance, "KeySet", partial(KeySet, max_bytes=max_bytes))
    messages = [
        make_message(n, "2023-02-01", pickup="2023-01-02 08:00", trip_id=n)
        for n in (1, 2)
    ]
    merge_corrections(
        store, make_df(spark, messages, FEED_COLUMNS), str(tmp_path / "quarantine")
    )
    assert shuffled_ids == [1, 2, 600]
    expected = [(2, n, n if n in (1, 2) else None) for n in [None, *range(500)]] + [
        (3, 600, None)
    ]
    assert read_stored_values(store, "trip_id", "message_id") == expected


@pytest.mark.parametrize("move", [2, 3, 5, 8])
def test_merge_recovers_from_failed_file_move_and_preserves_deletes(
    spark, store, tmp_path, move
):
    store.replace(make_enriched_df(spark, *STORED_TRIPS))
    messages_df = make_df(spark, FIRST_MESSAGES + LATER_MESSAGES, FEED_COLUMNS)
    with stopping_at(Location, "move_to", move):
        merge_corrections(store, messages_df, str(tmp_path / "quarantine"))
    for replay_df in (messages_df, make_df(spark, FIRST_MESSAGES, FEED_COLUMNS))[
        move > 2 :
    ]:
        merge_corrections(
            TripStore(spark, store.path), replay_df, str(tmp_path / "quarantine")
        )
    assert read_stored_values(store, "trip_id", "message_id") == EXPECTED_MERGED_ROWS


def test_only_newer_message_restores_voided_trip(spark, store, tmp_path):
    store.replace(make_enriched_df(spark, make_trip_on_day(1)))
    for day, amount, expected in [(2, 0.0, []), (1, 30.0, []), (3, 40.0, [40.0])]:
        messages_df = make_df(
            spark,
            [make_message(day, f"2023-02-0{day}", total_amount=amount)],
            FEED_COLUMNS,
        )
        merge_corrections(
            TripStore(spark, store.path), messages_df, str(tmp_path / "quarantine")
        )
        assert values(store.read(), "total_amount") == expected


def test_update_run_reads_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    store = TripStore(spark, str(tmp_path / "enriched_trips"))
    report_folder = ReportFolder(spark, str(tmp_path))
    store.replace(make_enriched_df(spark, *STORED_TRIPS))
    assert refresh_reports(store, report_folder) == store.days()
    messages_df = make_df(spark, FIRST_MESSAGES + LATER_MESSAGES, FEED_COLUMNS)
    with stopping_at(TripStore, "changed_days"):
        update_run(messages_df, "february", str(tmp_path))
    assert update_run(messages_df, "february", str(tmp_path)) == [
        "2023-01-02",
        "2023-01-04",
    ]
    assert update_run(messages_df, "february", str(tmp_path)) == []
    for report in REPORTS:
        assert_same_rows(
            report_folder.read(report.name, report.schema),
            report.of_trips(store.read()),
        )


def test_check_layout_detects_file_schema_mismatch(spark, store):
    store.replace(make_enriched_df(spark, make_trip_on_day(1), make_trip_on_day(2)))
    store.check_layout()
    mismatched_df = with_columns(
        make_enriched_df(spark, make_trip_on_day(3)),
        passenger_count="int(passenger_count)",
    )
    mismatched_df.write.parquet(store.path, mode="append", partitionBy="pickup_date")
    with pytest.raises(SchemaError, match="2023-01-03.*passenger_count:int"):
        store.check_layout()


def test_reload_rewrites_only_date_range_and_drops_empty_partitions(spark, store):
    raw_df = make_df(
        spark,
        [make_trip_on_day(day, total_amount=200.0) for day in (1, 2, 3, 4)]
        + [make_trip_on_day(3, total_amount=100.0)],
    )
    store.replace(prepare(raw_df))
    out_of_range_files = list_data_files(store, "2023-01-0[14]")
    for _ in range(2):
        reload_days(
            store, raw_df, date(2023, 1, 2), date(2023, 1, 3), Bounds(max_amount=100)
        )
        assert read_stored_values(store, "total_amount") == [
            (1, 200.0),
            (3, 100.0),
            (4, 200.0),
        ]
    assert list_data_files(store, "2023-01-0[14]") == out_of_range_files
    assert store.days() == ["2023-01-01", "2023-01-03", "2023-01-04"]


def test_rebuild_matches_prepare_and_shuffles_only_raw_columns_and_partition_key(
    spark, store, monkeypatch
):
    original_by_day, shuffled_dfs = stores._by_day, []
    monkeypatch.setattr(
        stores, "_by_day", lambda df: shuffled_dfs.append(df) or original_by_day(df)
    )
    raw_df = make_df(
        spark,
        [
            make_trip_on_day(1),
            make_trip_on_day(1),
            make_trip_on_day(2, trip_id=None, ratecodeid=None),
            make_trip_on_day(3, total_amount=200.0),
        ],
    )
    rebuild_store(store, raw_df, Bounds(max_amount=100))
    assert [(df.columns, df.count()) for df in shuffled_dfs] == [
        ([*raw_df.columns, "pickup_date"], 3)
    ]
    assert store.read().dtypes == prepare(raw_df).dtypes
    assert_same_rows(store.read(), prepare(raw_df, Bounds(max_amount=100)))


def test_compaction_minimizes_file_count_and_preserves_rows(spark, tmp_path):
    store = TripStore(spark, str(tmp_path / "trip store"), rows_per_file=10)
    store.replace(make_enriched_df(spark, make_trip_on_day(3)))
    for batch_id in "abc":
        store.append(
            make_enriched_df(
                spark,
                *[make_trip_on_day(1)] * 11,
                *[make_trip_on_day(2, trip_id=n) for n in range(10)],
            ),
            batch_id,
        )
    rows_before = store.read().toArrow()
    already_compact_files = list_data_files(store, "2023-01-03")
    file_counts_before = [len(list_data_files(store, day)) for day in store.days()]

    report = compact_store(store).sort("pickup_date").collect()
    assert [(row.files_after, row.trip_count, row.total_revenue) for row in report] == [
        (4, 33, 495.0),
        (3, 30, 450.0),
        (1, 1, 15.0),
    ]
    assert [row.files_before for row in report] == file_counts_before
    assert sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(store)
    ) == [1, 3, *[10] * 6]
    assert list_data_files(store, "2023-01-03") == already_compact_files
    assert_same_rows(store.read(), rows_before)


@pytest.mark.parametrize("owner, method", [(Location, "publish_text"), (Ledger, "add")])
def test_interrupted_compaction_does_not_lose_later_appends(
    spark, store, owner, method
):
    for batch_id in "ab":
        store.append(make_enriched_df(spark, make_trip_on_day(1)), batch_id)
    with stopping_at(owner, method):
        store.compact()
    store.append(make_enriched_df(spark, make_trip_on_day(1)), "c")
    store.compact()
    assert read_stored_values(store) == [1, 1, 1] and len(list_data_files(store)) == 1


def test_incremental_report_matches_full_recompute(spark, tmp_path):
    first_batch = [make_trip(total_amount=10.004)] * 2
    second_batch = [make_trip(total_amount=10.007), make_trip("2023-01-10 09:00:00")]
    IncrementalReport(spark, HOURLY_DEMAND, str(tmp_path)).add(
        make_enriched_df(spark, *first_batch), "first"
    )
    with stopping_at(Ledger, "add"):
        IncrementalReport(spark, HOURLY_DEMAND, str(tmp_path)).add(
            make_enriched_df(spark, *second_batch), "second"
        )
    for _ in range(2):
        report_df = IncrementalReport(spark, HOURLY_DEMAND, str(tmp_path)).add(
            make_enriched_df(spark, *second_batch), "second"
        )
    assert_same_rows(
        report_df,
        HOURLY_DEMAND.of_trips(make_enriched_df(spark, *first_batch, *second_batch)),
    )
