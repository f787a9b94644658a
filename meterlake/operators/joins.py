"""Skew-aware joins between large DataFrames and lookup tables of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterlake.functions.sql_text import quoted
from meterlake.operators.frames import fresh_name

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 50_000

_ROWS_PER_SALT_BUCKET = 256
_MAX_SALT_BUCKETS = 4096
_HASH_ENTRY_BYTES = 32
_BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is at most ``max_bytes``.

    Broadcasting avoids shuffling the trips. Larger tables use a shuffle join, where adaptive query
    execution handles skew. Estimating the size scans ``lookup``, so pass a materialized table.
    Nested values are sized by their JSON length.
    """
    fixed_bytes = _HASH_ENTRY_BYTES + 8 * len(lookup.columns)
    variable_size_exprs = [
        f"coalesce(octet_length({f'to_json({quoted(name)})' if '<' in sql_type else quoted(name)}), 0)"
        for name, sql_type in lookup.dtypes
        if sql_type in ("string", "binary") or "<" in sql_type
    ]
    row_size_expr = " + ".join([f"{fixed_bytes}L", *variable_size_exprs])
    estimated_bytes = lookup.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    return broadcast(lookup) if estimated_bytes <= max_bytes else lookup


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    salt_source: Column,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key, salting hot keys to reduce skew.

    The salt is a hash of ``salt_source``, so it is deterministic across task retries. Lookup rows
    are replicated once per salt bucket. Bucket counts are broadcast only for the ``MAX_HOT_KEYS``
    most frequent keys; any other key has at most ``1 / MAX_HOT_KEYS`` of the rows and needs no
    salting. Pass ``counts`` (the join keys and a ``count`` column) to reuse precomputed counts.
    """
    keys = [on] if isinstance(on, str) else on
    buckets_col, salt_col = map(fresh_name, ("lanes", "lane"))
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = broadcast(
        counts.filter(col("count") > _ROWS_PER_SALT_BUCKET)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(
                ceil(col("count") / _ROWS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
            ).alias(buckets_col),
        )
    )
    num_buckets = coalesce(col(buckets_col), lit(1))
    # Null keys never match, so they can go to any salt bucket.
    has_null_key = expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
    salt = pmod(
        xxhash64(salt_source),
        when(has_null_key, _MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    salted = (
        rows.join(hot_keys, keys, "left").withColumn(salt_col, salt).drop(buckets_col)
    )
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1)))
        .drop(buckets_col)
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


class LookupTable:
    """A materialized lookup table that uses a broadcast join if small enough, otherwise ``salted_join``."""

    def __init__(
        self,
        table: DataFrame,
        on: str | list[str],
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._table = table
        self._hinted = broadcast_if_small(table, max_bytes)
        self._on = on

    def join(
        self, rows: DataFrame, salt_source: Column, how: str = "left"
    ) -> DataFrame:
        if self._hinted is self._table:
            return salted_join(rows, self._table, self._on, salt_source, how)
        return rows.join(self._hinted, self._on, how)


class KeySet:
    """Keys from one column of a materialized table, used to semi-join or anti-join a much larger table.

    If the keys are too large to broadcast, rows are prefiltered with a fixed-size Bloom filter.
    Only rows that pass the filter are shuffled; rows with a null key never are.
    """

    def __init__(
        self, table: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._key = key
        self._keys = table.select(key).dropna()
        self._hinted = broadcast_if_small(self._keys, max_bytes)

    def members(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the set."""
        if self._hinted is self._keys:
            rows = self._screened(rows, passing=True)
        return self._joined(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is null or not in the set."""
        unshuffled, shuffled = self.others_in_parts(rows)
        return unshuffled.union(shuffled) if self._hinted is self._keys else unshuffled

    def others_in_parts(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return unmatched rows as two DataFrames: those found without a shuffle, and those requiring one."""
        if self._hinted is not self._keys:
            return self._joined(rows, "left_anti"), rows.limit(0)
        return self._screened(rows, passing=False), self._joined(
            self._screened(rows, passing=True), "left_anti"
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows without a shuffle. May include false positives, which an exact join can remove."""
        return (
            self._screened(rows, passing=True)
            if self._hinted is self._keys
            else self._joined(rows, "left_semi")
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._hinted, self._key, how).select(
            *map(quoted, rows.columns)
        )

    def _screened(self, rows: DataFrame, passing: bool) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(*self._keys.dtypes[0])
        index_col, bits_col = map(fresh_name, ("_word", "_bits"))
        bloom = broadcast(
            self._keys.groupBy(word_index.alias(index_col)).agg(
                bit_or(mask).alias(bits_col)
            )
        )
        may_match = col(self._key).isNotNull() & mask.bitwiseAND(
            col(bits_col)
        ).eqNullSafe(mask)
        return (
            rows.join(bloom, word_index == col(index_col), "left")
            .filter(may_match == passing)
            .drop(index_col, bits_col)
        )


def _bloom_word_and_mask(key: str, sql_type: str) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and the mask of its three bit positions."""
    hash_expr = f"xxhash64(try_cast({quoted(key)} AS {sql_type}))"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    return expr(f"pmod({hash_expr}, {_BLOOM_FILTER_WORDS})"), expr(mask_expr)
