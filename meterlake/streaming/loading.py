"""Streaming ingestion of trips."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.numbers import EXACT_TYPE, exact_sum, round_total
from meterlake.jobs.maintenance import merge_corrections
from meterlake.operators.cleaning import is_valid
from meterlake.operators.csv_lines import IS_OK, damaged_lines, good_records
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import aggregate
from meterlake.operators.versions import deduplicate_records
from meterlake.schema import TRIP_COLUMNS, to_ddl_schema
from meterlake.sources.csv_files import parse_csv_files
from meterlake.sources.store import TripStore
from meterlake.streaming.runner import LARGE_STATE_CONFIG, StreamJob
from meterlake.streaming.sinks import (
    get_batch_path,
    get_unique_batch_name,
    read_output,
    create_table_sink,
    write_batch,
)
from meterlake.workspace import cached

QUARANTINE = "damaged_lines"
WITHOUT_ID = "messages_without_id"
FILE_TOTALS = "file_totals"
DISTINCT_TRIPS = "distinct_trips"

_LINE_COUNTS = ("damaged_lines", "rejected_trips", "stored_trips")


def start_store_append_stream(
    messages: DataFrame, job: StreamJob, store: TripStore
) -> StreamingQuery:
    """Clean and enrich messages and append them to their pickup date partitions, however late they arrive.

    Each micro-batch is committed as one delivery, so the store still supports batch appends and compaction.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(batch_df, get_unique_batch_name(batch_df, batch_id))

    return job.start(
        "store_loader", prepare(messages).writeStream.foreachBatch(append_batch)
    )


def start_store_merge_stream(
    messages: DataFrame, job: StreamJob, store: TripStore
) -> StreamingQuery:
    """Merge new, corrected and voided trips into an existing store, regardless of arrival order.

    Each micro-batch rewrites the partitions it touches, so this suits a long trigger interval such as one hour.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_corrections(
            store, batch_df, get_batch_path(job.path(WITHOUT_ID), batch_id)
        )

    return job.start("store_merger", messages.writeStream.foreachBatch(merge_batch))


def start_csv_ingestion_stream(
    lines: DataFrame, job: StreamJob, store: TripStore
) -> StreamingQuery:
    """Load new CSV files into the store using their headers, quarantine malformed lines and record per-file stats.

    Unknown columns remain strings, since a type inferred from early files may not fit later ones.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_csv_files(batch_df, infer=False)) as parsed:
            write_batch(_aggregate_file_stats(parsed), job.path(FILE_TOTALS), batch_id)
            write_batch(damaged_lines(parsed), job.path(QUARANTINE), batch_id)
            store.append(
                prepare(good_records(parsed).drop("file_name")),
                get_unique_batch_name(batch_df, batch_id),
            )

    return job.start("csv_loader", lines.writeStream.foreachBatch(ingest_batch))


def read_file_load_stats(job: StreamJob) -> DataFrame:
    """Read each CSV file's counts of malformed lines, rejected trips and stored trips, plus stored-trip revenue."""
    counts_schema = ", ".join(f"{name} bigint" for name in _LINE_COUNTS)
    return aggregate(
        read_output(
            job,
            FILE_TOTALS,
            f"file_name string, {counts_schema}, amount_sum {EXACT_TYPE}",
        ),
        "file_name",
        **{name: f"sum({name})" for name in _LINE_COUNTS},
        total_revenue=round_total("sum(amount_sum)"),
    )


def start_distinct_trips(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Deduplicate and append valid trip records, regardless of how late or how often duplicates arrive.

    Bounding the state with a watermark would let late duplicates through, so the state is kept on disk,
    at 32 bytes per record.
    """
    records = deduplicate_records(messages.filter(is_valid(messages)))
    return job.start(
        DISTINCT_TRIPS,
        create_table_sink(records, job.path(DISTINCT_TRIPS)),
        LARGE_STATE_CONFIG,
    )


def read_distinct_trips(job: StreamJob) -> DataFrame:
    """Read the deduplicated records written so far."""
    return read_output(job, DISTINCT_TRIPS, to_ddl_schema(TRIP_COLUMNS))


def _aggregate_file_stats(parsed: DataFrame) -> DataFrame:
    valid_expr = is_valid(parsed)
    return aggregate(
        parsed,
        "file_name",
        damaged_lines=f"count_if(NOT {IS_OK})",
        rejected_trips=f"count_if({IS_OK} AND {valid_expr} IS NOT TRUE)",
        stored_trips=f"count_if({valid_expr})",
        amount_sum=exact_sum(f"IF({valid_expr}, total_amount, 0D)"),
    )
