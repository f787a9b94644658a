"""Version resolution and deduplication for trip feed messages."""

from pyspark.sql import DataFrame

from meterlake.operators.frames import project, with_columns
from meterlake.schema import TRIP_COLUMNS


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the most recently received message per ``trip_id``, breaking ties by highest ``message_id``.

    Messages with a null ``trip_id`` are dropped. Spark keeps only the top-ranked row per ID in
    each partition before the shuffle, so an ID with many messages does not cause skew.
    """
    recency_window = "PARTITION BY trip_id ORDER BY received_at DESC, message_id DESC"
    ranked = with_columns(
        messages.filter("trip_id IS NOT NULL"),
        recency=f"row_number() OVER ({recency_window})",
    )
    return ranked.filter("recency = 1").drop("recency")


def deduplicate_records(messages: DataFrame) -> DataFrame:
    """Deduplicate messages on all trip columns.

    Records are compared by the SHA-256 digest of their JSON, so streaming state only needs to store
    the digest. Signed zeros and NaN representations are normalized before hashing.
    """
    normalized_exprs = {
        name: f"nanvl({name} + 0D, double('nan'))" if sql_type == "double" else name
        for name, sql_type in TRIP_COLUMNS.items()
    }
    json_expr = (
        "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    )
    records = with_columns(
        project(messages, **normalized_exprs), digest=f"unhex(sha2({json_expr}, 256))"
    )
    return records.dropDuplicates(["digest"]).drop("digest")
