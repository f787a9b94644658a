"""Daily revenue computed from only the latest version of each trip.

Retracting a superseded version requires its values, which a streaming aggregation does not
expose. The job therefore keeps each trip's current version in Spark's state store, packed into one
row per range of consecutive trip IDs. A micro-batch reads only the ranges it touches, regardless of
how long the stream has run, and emits retractions and additions in one pass. These deltas are added
to the daily totals, which are saved per micro-batch so that a batch can be safely replayed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from meterlake.functions.numbers import EXACT_TYPE, exact_sum, round_total
from meterlake.functions.times import ntz_to_utc
from meterlake.operators.cleaning import is_valid
from meterlake.operators.frames import aggregate, project, union_all
from meterlake.schema import PICKUP
from meterlake.session import ship_package
from meterlake.sources.report_files import ReportFolder
from meterlake.streaming.runner import LARGE_STATE_CONFIG, StreamJob
from meterlake.streaming.sinks import get_batch_path, read_output, write_batch

REPORT_NAME = "corrected_daily_revenue"
ID_RANGE_BITS = 9

_TOTALS_NAME = "daily_totals"
_TOTALS_SCHEMA = (
    f"pickup_date date, trip_count bigint, resent_trips bigint, amount_sum {EXACT_TYPE}"
)

# Per-trip state record. The first three fields form the sort key for versions.
_VERSION_DTYPE = np.dtype(
    [(name, "<i8") for name in ("trip_id", "received", "message_id")]
    + [("day", "<i4"), ("amount", "<f8"), ("valid", "?"), ("resent", "?")]
)


def start_corrected_revenue(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain daily totals as later messages update, re-date or void trips. Messages may arrive out of order."""
    ship_package(job.spark)
    versions = project(
        messages.where("trip_id IS NOT NULL"),
        "trip_id",
        "message_id",
        id_range=f"shiftright(trip_id, {ID_RANGE_BITS})",
        received=f"unix_micros({ntz_to_utc('received_at')})",
        day=f"coalesce(unix_date(date({PICKUP})), 0)",
        amount="total_amount",
        valid=f"{is_valid(messages)} IS TRUE",
        resent="false",
    )
    by_range = versions.mapInPandas(
        _deduplicate_partition, versions.schema.toNullable()
    ).groupBy("id_range")
    schema = "day int, amount double, resent int, sign int"
    changes = by_range.applyInPandasWithState(
        _update_version_state, schema, "versions binary", "append", "NoTimeout"
    )
    sink = changes.writeStream.foreachBatch(
        lambda batch_df, batch_id: _update_daily_totals(job, batch_df, batch_id)
    )
    return job.start(REPORT_NAME, sink, LARGE_STATE_CONFIG)


def read_corrected_revenue(job: StreamJob) -> DataFrame:
    """Read the most recently saved daily totals."""
    schema = (
        "pickup_date date, trip_count bigint, resent_trips bigint, daily_revenue double"
    )
    return ReportFolder(job.spark, job.folder).read(REPORT_NAME, schema)


def _deduplicate_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each pandas batch by trip before the shuffle, to avoid skew from trips with many messages."""
    for pdf in frames:
        latest = pd.DataFrame(_select_latest_versions(_to_version_records(pdf)))
        yield latest.assign(id_range=latest.trip_id.to_numpy() >> ID_RANGE_BITS)


def _update_version_state(
    _id_range: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one ID range's state, yielding retractions (sign -1) and additions (sign 1) of valid versions."""
    current = np.frombuffer(state.get[0] if state.exists else b"", _VERSION_DTYPE)
    for pdf in frames:
        incoming, previous = _to_version_records(pdf), current
        current = _select_latest_versions(np.concatenate([previous, incoming]))
        incoming_ids = incoming["trip_id"]
        retractions, additions = (
            records[records["valid"] & np.isin(records["trip_id"], incoming_ids)]
            for records in (previous, current)
        )
        changes = np.concatenate([retractions, additions])
        signs = np.repeat(np.int32([-1, 1]), [len(retractions), len(additions)])
        yield pd.DataFrame(changes[["day", "amount"]]).assign(
            resent=signs * changes["resent"], sign=signs
        )
    state.update((current.tobytes(),))


def _to_version_records(pdf: pd.DataFrame) -> np.ndarray:
    records = np.empty(len(pdf), _VERSION_DTYPE)
    for name in _VERSION_DTYPE.names:
        records[name] = pdf[name].to_numpy()
    return records


def _select_latest_versions(versions: np.ndarray) -> np.ndarray:
    """Return the latest version of each trip, flagged as ``resent`` if the trip has multiple versions."""
    ordered = versions[
        np.lexsort([versions[name] for name in reversed(_VERSION_DTYPE.names[:3])])
    ]
    is_same_trip = ordered["trip_id"][1:] == ordered["trip_id"][:-1]
    ordered["resent"][1:] |= is_same_trip
    return np.delete(ordered, np.flatnonzero(is_same_trip))


def _update_daily_totals(job: StreamJob, changes: DataFrame, batch_id: int) -> None:
    deltas = aggregate(
        changes,
        "date_from_unix_date(day) AS pickup_date",
        trip_count="sum(sign)",
        resent_trips="sum(resent)",
        amount_sum=exact_sum("amount", times="sign"),
    )
    totals = aggregate(
        union_all(
            [
                deltas,
                read_output(
                    job, get_batch_path(_TOTALS_NAME, batch_id - 1), _TOTALS_SCHEMA
                ),
            ]
        ),
        "pickup_date",
        trip_count="sum(trip_count)",
        resent_trips="sum(resent_trips)",
        amount_sum=f"CAST(sum(amount_sum) AS {EXACT_TYPE})",
    )
    write_batch(
        totals.where("trip_count > 0").coalesce(1), job.path(_TOTALS_NAME), batch_id
    )
    saved_totals = read_output(
        job, get_batch_path(_TOTALS_NAME, batch_id), _TOTALS_SCHEMA
    )
    report = project(
        saved_totals,
        "pickup_date",
        "trip_count",
        "resent_trips",
        daily_revenue=round_total("amount_sum"),
    )
    ReportFolder(job.spark, job.folder).save(REPORT_NAME, report)
