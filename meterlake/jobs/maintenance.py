"""Trip store maintenance: rebuilds, merges, backfills, reloads and compaction."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from meterlake.functions.sql_text import literal
from meterlake.operators.cleaning import (
    Bounds,
    is_valid,
    filter_valid_trips,
    meter_time_exprs,
)
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import aggregate, project, union_all, with_columns
from meterlake.operators.joins import KeySet
from meterlake.operators.revenue import daily_revenue
from meterlake.operators.versions import get_latest_versions
from meterlake.sources.deliveries import conform
from meterlake.sources.store import TripStore, collect_pickup_dates
from meterlake.workspace import temporary_table

_VERSION = "struct(received_at, message_id)"


def rebuild_store(
    store: TripStore, raw_df: DataFrame, bounds: Bounds = Bounds()
) -> None:
    """Clean and enrich raw trips and overwrite the store with them. Only the raw columns are shuffled."""
    pickup_expr, _ = meter_time_exprs(raw_df)
    valid_df = with_columns(
        filter_valid_trips(raw_df, bounds), pickup_date=f"date({pickup_expr})"
    )
    store.replace(
        valid_df,
        lambda partitioned_df: prepare(partitioned_df.drop("pickup_date"), bounds),
    )


def merge_corrections(
    store: TripStore,
    messages: DataFrame,
    quarantine_path: str,
    bounds: Bounds = Bounds(),
) -> None:
    """Upsert or void stored trips using the latest message for each trip ID.

    All stored rows for the ID are deleted, and its latest message is inserted if it is a valid trip. Only
    affected date partitions are rewritten. Messages without a trip ID overwrite the table at
    ``quarantine_path``. A message applies only if it is newer than every version already merged for its
    trip, including tombstones, so the merge is idempotent and batches may arrive out of order.
    """
    store.recover()
    messages.filter("trip_id IS NULL").write.parquet(quarantine_path, mode="overwrite")
    with (
        temporary_table(get_latest_versions(messages)) as latest_df,
        temporary_table(
            get_stored_versions(store, KeySet(latest_df, "trip_id"))
        ) as stored_versions,
        temporary_table(_find_stale_ids(latest_df, stored_versions)) as stale_ids,
    ):
        stale_keys = KeySet(stale_ids, "trip_id")
        changes_df = stale_keys.others(latest_df)
        superseded_df = stale_keys.others(stored_versions.dropna(subset="pickup_date"))
        upserts_df = prepare(changes_df, bounds)
        tombstones_df = changes_df.filter(
            f"{is_valid(changes_df, bounds)} IS NOT TRUE"
        ).to(store.voids().schema)
        affected_dates = collect_pickup_dates(union_all([superseded_df, upserts_df]))
        delete_keys, (large_files_df, small_files_df) = KeySet(
            superseded_df, "trip_id"
        ), store.read_by_file_size(affected_dates)
        partitioned_df, shuffled_df = delete_keys.others_in_parts(large_files_df)
        store.rewrite_days(
            union_all([delete_keys.others(small_files_df), shuffled_df, upserts_df]),
            affected_dates,
            tombstones_df,
            partitioned_df,
        )


def get_stored_versions(store: TripStore, ids: KeySet) -> DataFrame:
    """Return the stored row count (``copies``) and latest ``version`` per ID and date. Tombstones have a null date.

    Most messages are inserts. Looking up the few existing trips on just four columns keeps the join
    small and avoids shuffling the full stored rows by ID.
    """
    versions = project(
        union_all([store.read(), store.voids()]),
        "trip_id",
        "pickup_date",
        version=_VERSION,
    )
    return aggregate(
        ids.members(versions),
        "trip_id",
        "pickup_date",
        copies="count(*)",
        version="max(version)",
    )


def backfill(
    store: TripStore, raw_df: DataFrame, delivery: str, bounds: Bounds = Bounds()
) -> None:
    """Conform a delivery's schema, append it idempotently and verify that old and new files share one schema."""
    store.append(prepare(conform(raw_df), bounds), delivery)
    store.check_layout()


def reload_days(
    store: TripStore,
    raw_df: DataFrame,
    first: date,
    last: date,
    bounds: Bounds = Bounds(),
) -> None:
    """Rebuild the date partitions ``first`` through ``last`` from raw trips. Partitions left empty are dropped.

    The range filter uses the raw pickup column so that Parquet predicate pushdown can skip other dates.
    """
    pickup_expr, _ = meter_time_exprs(raw_df)
    start = datetime.combine(first, time.min)
    end = datetime.combine(last, time.max)
    in_range_df = raw_df.filter(
        f"{pickup_expr} BETWEEN {literal(start)} AND {literal(end)}"
    )
    store.replace_range(prepare(in_range_df, bounds), first, last)


def compact_store(store: TripStore) -> DataFrame:
    """Compact the store and return, per date, the file counts before and after and the resulting trips and revenue."""
    before_df = project(store.compact(), "pickup_date", files_before="files")
    after_df = project(store.file_counts(), "pickup_date", files_after="files")
    return before_df.join(after_df, "pickup_date").join(
        daily_revenue(store.read()), "pickup_date"
    )


def _find_stale_ids(latest_df: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return IDs whose latest message is older than the stored version, or equal to it with no stored duplicates."""
    latest_stored_df = aggregate(
        stored_versions,
        "trip_id",
        known_version="max(version)",
        stored_rows="sum(IF(pickup_date IS NULL, 0, copies))",
    )
    joined_df = project(latest_df, "trip_id", version=_VERSION).join(
        latest_stored_df, "trip_id"
    )
    return joined_df.filter(
        "version < known_version OR version = known_version AND stored_rows <= 1"
    ).select("trip_id")
