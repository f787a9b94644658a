"""Remove repeated passages from a corpus using a prefix-partitioned suffix tree.

The tree is word-level and sparse: among the first suffixes of each window, it indexes only the
minimizer, the suffix whose *core* (its leading n-gram) has the smallest hash. Identical windows select
the same minimizer, so no repeat is missed.

1. Drop suffixes with a unique core before fetching their words: they are leaves too shallow to matter.
2. Partition the remaining suffixes by prefix. Oversized prefixes are extended iteratively, and the
   resulting variable-length prefixes are assigned to groups that fit in memory (Mansour et al. 2011).
3. Fetch the words of each group's suffixes and build its subtrees. The deep internal nodes,
   extended to the left, are the repeats. Words are compared exactly, not by hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from meterlake.llm.sharing import shared_entries
from meterlake.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    scratch_tables,
    shuffle_partitions,
    text_slices,
    whole_text,
)
from meterlake.llm.words import WHITESPACE, Words, ngram_hashes, mix64, run_starts
from meterlake.operators.joins import LookupTable
from meterlake.workspace import materialize

WINDOW_WORDS = 35
GROUP_SUFFIXES = 40_000

# A suffix's path packs one hash byte per leading word, followed by the top bits of its core hash.
_PATH_WORDS = 5
_CORE_HASH_BITS = 22
_PATH_BITS = 8 * _PATH_WORDS + _CORE_HASH_BITS
_PREFIX_BITS = (*range(8, 8 * _PATH_WORDS + 1, 8), _PATH_BITS)
_BYTES_PER_WORD = 5
_FRAGMENT_CACHE_SIZE = 100_000
_DOCUMENT_KEYS = ["doc_key", "version"]
_SPAN_SCHEMA = "doc_key long, version int, start int, end int"


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` and ``kept_text`` for each row.

    Text is split on ASCII whitespace and compared without normalisation. A word is removed if it is in
    a window of ``window_words`` words that also occurs elsewhere, including in the same document. All
    occurrences are removed, even the first. Repeats are zero-based, end-exclusive word ranges. The kept
    text retains its original whitespace. Null or empty text has no words. Rows with the same id and text
    count as one document rather than as repeats, and all get the same result; other rows are distinct
    documents, even if their ids are equal or null. ``group_suffixes`` affects only partitioning.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    shape = _WindowConfig(window_words, reach=window_words * 2 // 3 + 1)
    doc_id = col("doc_id").cast("long")
    texts_df = docs.select(doc_id, whole_text()).withColumns(
        {"doc_key": coalesce(doc_id, xxhash64("text")), "version": F.hash("text")}
    )
    with scratch_tables() as checkpoint:
        n_words = (
            texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _BYTES_PER_WORD
        payload = {
            "path": "long",
            "doc_key": "long",
            "version": "int",
            "position": "int",
        }
        suffixes_df = checkpoint(
            shared_entries(
                texts_df,
                shape.suffix_entries,
                payload,
                2 * n_words // (shape.reach + 1),
            )
        )
        n_suffixes = suffixes_df.count()
        n_groups = max(
            2 * shuffle_partitions(docs.sparkSession),
            math.ceil(n_suffixes / group_suffixes),
        )
        prefixed_df = _with_prefixes(
            suffixes_df, max(n_suffixes // n_groups, group_suffixes // 100), checkpoint
        )
        suffix_set = collect_set(struct("position", "prefix")).alias("suffixes")
        by_doc_df = materialize(
            _aggregate_by_document(prefixed_df, suffix_set), "suffixes"
        )

    joined_df = texts_df.join(
        by_doc_df.hint("shuffle_hash"), _DOCUMENT_KEYS
    ).sortWithinPartitions(*_DOCUMENT_KEYS)
    fetch = partial(fetch_fragments, shape=shape, n_groups=n_groups)
    fragments_df = map_batches(
        joined_df, fetch, f"group long, {_SPAN_SCHEMA}, position int, words string"
    )
    spans_df = map_groups(
        fragments_df, ["group"], partial(repeats_of_subtrees, shape=shape), _SPAN_SCHEMA
    )
    spans_df = _aggregate_by_document(
        spans_df, collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"
    return map_batches(
        texts_df.join(spans_df.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"),
        cut_repeats,
        schema,
    )


class _WindowConfig(NamedTuple):
    """Minimizer settings: each window of ``window`` words selects one of its first ``reach`` suffixes."""

    window: int
    reach: int

    @property
    def core(self) -> int:
        return self.window - self.reach + 1

    def choose(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's position, core hash, and the start and end of the windows that select it."""
        core_hashes = ngram_hashes(words.hashes, self.core)
        indices = np.arange(len(words))
        minima = core_hashes >> np.uint64(32) << np.uint64(32) | indices.view(np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = np.flatnonzero(
            indices + self.window <= np.repeat(words.bounds[1:], words.counts)
        )
        minimizers = minima[starts].astype(np.uint32)
        is_first = run_starts(minimizers)
        positions = minimizers[is_first].astype(np.int64)
        return (
            positions,
            mix64(core_hashes[positions]),
            starts[is_first],
            starts[np.roll(is_first, -1)] + self.window,
        )

    def suffix_entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        words = Words(batch["text"], WHITESPACE)
        positions, core_hashes, _, _ = self.choose(words)
        paths = np.zeros(len(positions), np.uint64)
        for depth in range(_PATH_WORDS):
            paths = paths << np.uint64(8) | words.hashes[
                positions + min(depth, self.core - 1)
            ] >> np.uint64(56)
        paths = paths << np.uint64(_CORE_HASH_BITS) | core_hashes >> np.uint64(
            64 - _CORE_HASH_BITS
        )
        rows = words.owners[positions]
        doc_keys = {name: batch[name].to_numpy()[rows] for name in _DOCUMENT_KEYS}
        return core_hashes, {
            "path": paths.view(np.int64),
            "position": positions - words.bounds[rows],
            **doc_keys,
        }


def _aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate after the shuffle: a document's rows are spread across tasks, so a map-side combine would not help."""
    return df.repartition(*_DOCUMENT_KEYS).groupBy(*_DOCUMENT_KEYS).agg(agg_expr)


def _with_prefixes(
    suffixes_df: DataFrame, limit: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each suffix's shortest ``prefix`` shared by at most ``limit`` suffixes, or -1 if there is none."""
    nodes = [
        shiftright("path", _PATH_BITS - bits).bitwiseOR(lit(1 << bits))
        for bits in _PREFIX_BITS
    ]
    counts_df = (
        suffixes_df.select(explode(array(*nodes)).alias("node")).groupBy("node").count()
    )
    hot_prefixes = LookupTable(
        checkpoint(counts_df.filter(col("count") > limit)), "node"
    )
    df = suffixes_df.withColumn("prefix", lit(None).cast("long"))
    for node in nodes:
        df = hot_prefixes.join(
            df.withColumn("node", node), xxhash64("doc_key", "position")
        )
        df = df.withColumn(
            "prefix", expr("coalesce(prefix, if(count IS NULL, node, NULL))")
        ).drop("count")
    return df.fillna({"prefix": -1})


def fetch_fragments(
    batches: Iterable[pa.RecordBatch], shape: _WindowConfig, n_groups: int
) -> Iterator[Columns]:
    """Emit each suffix with its group and the text of the windows that selected it.

    If even the full core is too frequent for one group, its windows are emitted individually and
    partitioned by their full text. A fragment this task has already emitted is a known repeat, so
    only its spans are emitted.
    """
    seen, previous_key = {}, None
    for batch in text_slices(batches):
        words, rows = Words(batch["text"], WHITESPACE), []
        positions, _, starts, ends = shape.choose(words)

        def emit_fragment(doc_key, offset, start, end, position, prefix):
            fragment = words.data[words.starts[start] : words.ends[end - 1]]
            span = (*doc_key, start - offset, end - offset)
            if fragment in seen:
                rows.extend(
                    (hash(match) % n_groups, *match, None, None)
                    for match in (span, seen[fragment])
                    if match
                )
                seen[fragment] = None
            elif prefix < 0 and end - start > shape.window:
                for window_start in range(start, end - shape.window + 1):
                    emit_fragment(
                        doc_key,
                        offset,
                        window_start,
                        window_start + shape.window,
                        position,
                        prefix,
                    )
                seen[fragment] = span
            else:
                key = fragment.split() if prefix < 0 else [prefix.to_bytes(8)]
                rows.append(
                    (
                        xxhash.xxh3_64_intdigest(b" ".join(key)) % n_groups,
                        *span,
                        position - offset,
                        fragment,
                    )
                )
                seen[fragment] = span

        doc_keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEYS))
        for doc_key, offset, doc_suffixes in zip(
            doc_keys, words.bounds.tolist(), batch["suffixes"]
        ):
            if doc_key != previous_key:
                doc_positions, prefixes = (
                    column.to_numpy() for column in doc_suffixes.values.flatten()
                )
                order = np.argsort(doc_positions)
                idx = np.searchsorted(positions, doc_positions[order] + offset)
                for suffix in np.stack(
                    [starts[idx], ends[idx], positions[idx], prefixes[order]], axis=1
                ).tolist():
                    emit_fragment(doc_key, offset, *suffix)
            previous_key = doc_key
        yield dict(
            zip(
                ("group", *_DOCUMENT_KEYS, "start", "end", "position", "words"),
                zip(*rows) if rows else [()] * 7,
            )
        )
        if len(seen) > _FRAGMENT_CACHE_SIZE:
            seen.clear()


def repeats_of_subtrees(group: pa.Table, shape: _WindowConfig) -> Columns:
    """Return the repeated word ranges found in one group of suffixes."""
    confirmed = group.filter(pc.field("words").is_null())
    candidates = group.filter(pc.field("words").is_valid())
    spans = [confirmed.select([*_DOCUMENT_KEYS, "start", "end"])]
    if len(candidates) > 1:
        positions = candidates["position"].to_numpy()
        left, right = _suffix_contexts(
            candidates["words"].combine_chunks(),
            positions - candidates["start"].to_numpy(),
            shape,
        )
        is_repeated = SuffixSubtrees(right).repeated_windows(left)
        suffix_indices = np.flatnonzero(is_repeated.any(axis=1))
        is_repeated = is_repeated[suffix_indices]
        positions = positions[suffix_indices]
        starts = positions - (shape.reach - 1 - is_repeated[:, ::-1].argmax(axis=1))
        ends = positions - is_repeated.argmax(axis=1) + shape.window
        doc_keys = candidates.select(_DOCUMENT_KEYS).take(suffix_indices).columns
        spans.append(
            pa.table(
                [*doc_keys, starts.astype(np.int32), ends.astype(np.int32)],
                schema=spans[0].schema,
            )
        )
    table = pa.concat_tables(spans)
    return {name: table[name].combine_chunks() for name in table.column_names}


class SuffixSubtrees:
    """A compressed trie of suffixes, each given as a row of token ids.

    Stored as a suffix array (``leaves``) and a longest common prefix (LCP) array (``branch_depths``).
    An internal node is a run of leaves whose common prefix is at least as long as the node's depth.
    """

    def __init__(self, suffixes: np.ndarray):
        self._height = suffixes.shape[1]
        self.leaves = np.argsort(
            np.ascontiguousarray(suffixes).view(f"V{suffixes[0].nbytes}").ravel()
        )
        differs = np.diff(suffixes[self.leaves], axis=0) != 0
        self.branch_depths = np.concatenate(
            [[0], np.where(differs.any(axis=1), differs.argmax(axis=1), self._height)]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each sorted leaf's shallowest ancestor at ``depth`` or deeper."""
        return np.cumsum(self.branch_depths < depth)

    def repeated_windows(self, left_context: np.ndarray) -> np.ndarray:
        """Return a ``[suffix, shift]`` mask of repeated windows, each starting ``shift`` tokens before its suffix.

        A window is repeated if another leaf under the node at the remaining depth has the same preceding
        tokens. ``left_context`` holds the tokens before each suffix, nearest first.
        """
        left_context = left_context[self.leaves]
        is_repeated = np.empty((len(left_context), left_context.shape[1] + 1), bool)
        context_ids = np.zeros(len(left_context), np.int64)
        for shift in range(left_context.shape[1] + 1):
            if shift:
                _, context_ids = np.unique(
                    (context_ids << 32) + left_context[:, shift - 1],
                    return_inverse=True,
                )
            window_ids = self.nodes_at(self._height - shift) << 32 | context_ids
            _, window_ids, occurrences = np.unique(
                window_ids, return_inverse=True, return_counts=True
            )
            is_repeated[self.leaves, shift] = occurrences[window_ids] > 1
        return is_repeated


def _suffix_contexts(
    fragments: pa.Array, positions: np.ndarray, shape: _WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids before and starting at each suffix, padded with a sentinel unique to its fragment."""
    tokens = pc.ascii_split_whitespace(fragments)
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    idx = (offsets[:-1] + positions)[:, None] + np.arange(
        1 - shape.reach, shape.window, dtype=np.int32
    )
    in_bounds = (idx >= offsets[:-1, None]) & (idx < offsets[1:, None])
    matrix = np.where(
        in_bounds,
        token_ids.take(idx, mode="clip"),
        ~np.arange(len(positions), dtype=np.int32)[:, None],
    )
    return matrix[:, : shape.reach - 1][:, ::-1], matrix[:, shape.reach - 1 :]


def cut_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in text_slices(batches):
        texts = batch["text"]
        words = Words(batch["text"], WHITESPACE)
        has_spans = batch["spans"].is_valid()
        repeats = [[]] * len(batch)
        n_removed = np.zeros(len(batch), np.int64)
        deduplicated = []
        for row in pc.indices_nonzero(has_spans).to_pylist():
            starts, ends = _merge_ranges(
                *(column.to_numpy() for column in batch["spans"][row].values.flatten())
            )
            repeats[row], n_removed[row] = (
                list(zip(starts.tolist(), ends.tolist())),
                (ends - starts).sum(),
            )
            raw = texts[row].as_buffer().to_pybytes()
            word_starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.text_starts[row]
            )
            offsets = np.append(word_starts, len(raw))
            deduplicated.append(
                b"".join(
                    raw[a:b]
                    for a, b in zip([0, *offsets[ends]], [*offsets[starts], len(raw)])
                )
            )
        cleaned = pc.replace_with_mask(
            pa.concat_arrays([texts]), has_spans, pa.array(deduplicated, texts.type)
        )
        yield dict(
            doc_id=batch["doc_id"],
            n_words=words.counts,
            n_removed=n_removed,
            repeats=repeats,
            kept_text=cleaned,
        )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]
