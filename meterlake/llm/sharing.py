"""An approximate prefilter for finding entries with duplicate hashed keys at scale.

Nearly all shingles and suffixes in a corpus are unique, so this filter removes most of the work from
the exact matching stages. Entries are shuffled as packed binary records rather than rows. The filter
has no false negatives and a false positive rate of about 1 in 2,000.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    shuffle_partitions,
    text_slices,
)
from meterlake.llm.words import to_binary_array, mix64, run_starts, text_bytes

Extractor = Callable[[pa.RecordBatch], tuple[np.ndarray, Columns]]

ENTRIES_PER_BUFFER = 1_500_000
ENTRIES_PER_BUCKET = 1_000_000

_NUMPY_TYPES = {"int": "<i4", "long": "<i8"}
_CONFIRMED_SHARED = np.uint32(1)


def shared_entries(
    docs: DataFrame,
    extract: Extractor,
    payload_types: dict[str, str],
    expected_entries: int,
) -> DataFrame:
    """Return the payloads of entries whose key also occurs with a different payload.

    ``extract`` turns a slice of ``docs`` into 64-bit keys and payload columns. ``payload_types`` maps
    those column names to ``int`` or ``long``. Each task resolves duplicate keys within its buffer
    locally and sends only one entry per key to that key's bucket, so hot keys cannot cause skew. A
    retried task must see its rows in the same order, as it does when reading files.
    """
    buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(expected_entries / ENTRIES_PER_BUCKET),
    )
    record = np.dtype(
        [
            ("mark", "<u4"),
            *(
                (name, _NUMPY_TYPES[sql_type])
                for name, sql_type in payload_types.items()
            ),
        ]
    )
    pack = partial(pack_entries, extract=extract, record=record, buckets=buckets)
    blocks = map_batches(docs, pack, "bucket long, records binary")
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in payload_types.items())
    return map_groups(blocks, ["bucket"], partial(keep_shared, record=record), schema)


def pack_entries(
    batches: Iterable[pa.RecordBatch],
    extract: Extractor,
    record: np.dtype,
    buckets: int,
):
    for keys, records in _buffer_entries(map(extract, text_slices(batches)), record):
        order = np.argsort(keys)
        is_first, is_shared = np.empty((2, len(keys)), bool)
        is_first[order] = is_run_start = run_starts(keys[order])
        is_shared[order] = _in_marked_run(
            is_run_start, _flag_payload_changes(records, order, is_run_start)
        )

        # Once a key is confirmed as shared, only its first entry must reach its bucket, so salt the rest.
        salted_indices = np.flatnonzero(is_shared & ~is_first)
        keys[salted_indices] = mix64(
            keys[salted_indices] + salted_indices.view(np.uint64)
        )
        records["mark"] = keys.astype(np.uint32) & ~_CONFIRMED_SHARED | is_shared
        output_indices = np.flatnonzero(is_first | is_shared)
        bucket_ids = (
            (keys[output_indices] >> np.uint64(32)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[bucket_order]
        offsets = np.flatnonzero(run_starts(bucket_ids))
        blocks = to_binary_array(
            records.take(output_indices[bucket_order]),
            np.append(offsets, len(output_indices)) * record.itemsize,
        )
        yield {"bucket": bucket_ids[offsets].astype(np.int64), "records": blocks}


def keep_shared(bucket: pa.Table, record: np.dtype) -> Columns:
    records = text_bytes(bucket["records"].combine_chunks())[0].view(record)
    order = np.argsort(records["mark"])
    marks = records["mark"][order]
    is_run_start = run_starts(marks >> np.uint32(1))
    shared_indices = order[
        _in_marked_run(
            is_run_start,
            _flag_payload_changes(records, order, is_run_start)
            | (marks & _CONFIRMED_SHARED > 0),
        )
    ]
    return {name: records[name][shared_indices] for name in record.names[1:]}


def _buffer_entries(
    chunks: Iterable[tuple[np.ndarray, Columns]], record: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, records = [], []

    def flush():
        concatenated = np.concatenate(keys), np.concatenate(records)
        keys.clear(), records.clear()
        return concatenated

    for chunk_keys, columns in chunks:
        keys.append(chunk_keys)
        records.append(np.empty(len(chunk_keys), record))
        for name, values in columns.items():
            records[-1][name] = values
        if sum(map(len, keys)) >= ENTRIES_PER_BUFFER:
            yield flush()
    if sum(map(len, keys)):
        yield flush()


def _flag_payload_changes(
    records: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Return a mask, in key order, of entries with the same key as the previous entry but a different payload."""
    duplicate_indices = np.flatnonzero(~is_run_start)
    changed = np.zeros(len(order), bool)
    for name in records.dtype.names[1:]:
        changed[duplicate_indices] |= (
            records[name][order[duplicate_indices]]
            != records[name][order[duplicate_indices - 1]]
        )
    return changed


def _in_marked_run(is_run_start: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    run_ids = np.cumsum(is_run_start, dtype=np.int32)
    has_mark = np.zeros(len(is_run_start) + 1, bool)
    has_mark[run_ids[is_marked]] = True
    return has_mark[run_ids]
