"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with identical shingle sets form an equivalence class, represented by the lowest ``doc_id``.
2. Classes with too many unique shingles to reach the similarity threshold are pruned.
3. The remaining classes are partitioned into groups of similar sets, and each group stores the union of
   its tokens (Li, Yu and Koudas 2021).
4. The token-group matrix yields candidate pairs: groups that share one of their members' rarest tokens.
5. A set's overlap with a group's union is an upper bound on its overlap with any member. Exact overlaps
   are computed only if that bound reaches the threshold.

Group size is bounded, and comparing two groups emits one row per member rather than one per pair.
When only components are needed, groups already known to be connected are not compared.
Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.components import connected_components
from meterlake.llm.sharing import shared_entries
from meterlake.llm.tasks import (
    Columns,
    annotate,
    map_batches,
    scratch_tables,
    whole_text,
)
from meterlake.llm.words import (
    WHITESPACE_LOWER,
    Words,
    ngram_hashes,
    counts_to_offsets,
    run_starts,
)
from meterlake.operators.joins import (
    KeySet,
    LookupTable,
    broadcast_if_small,
    salted_join,
)
from meterlake.workspace import materialize

Materializer = Callable[[DataFrame], DataFrame]

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
MAX_GROUP_MEMBERS = 512
MAX_GROUP_TOKENS = 200_000

# The prefilter sampling rate, as a multiple of the fraction of a set that a matching set may lack.
_PREFILTER_OVERSAMPLING = 1.5
_MAX_MATRIX_CELLS = 2_000_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    group_members: int = MAX_GROUP_MEMBERS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and ``component_id`` (the lowest id in its connected component) per ``doc_id``.

    Text is split on ASCII whitespace, and A-Z is lowercased. Two documents are linked by an edge if the
    Jaccard similarity of their shingle sets is at least ``min_percent``. Text shorter than a shingle
    counts as one shingle. Null or empty text has no shingles and no edges. Rows with a null id are
    dropped. Rows with the same id count as one document; if their texts differ, one is chosen
    deterministically. ``group_members`` affects only how the work is partitioned.

    Counting edges is quadratic in the size of a family of near-duplicates. With ``count_links=False``,
    ``n_links`` is omitted, the components are the same, and such a family is processed in linear time.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must lie above 0 and at most at 100 percent"
        )
    texts = docs.select(col("doc_id").cast("long"), whole_text()).filter(
        "doc_id IS NOT NULL"
    )
    shingler = _Shingler(
        shingle_words,
        min(1.0, _PREFILTER_OVERSAMPLING * (100 - min_percent) / 100 + 0.001),
    )
    with scratch_tables() as store:
        profiled = annotate(
            texts,
            shingler.profile,
            "digest binary, owner long, n_shingles long, n_screened long",
        )
        profile = F.min(struct("digest", "owner", "n_shingles", "n_screened")).alias(
            "profile"
        )
        profiles = store(
            profiled.groupBy("doc_id").agg(profile).select("doc_id", "profile.*")
        )
        classes = store(
            profiles.filter("n_shingles > 0")
            .groupBy("digest", "owner", "n_shingles", "n_screened")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        shingle_sets = _prefilter_sets(texts, classes, shingler, min_percent, store)
        groups = _build_token_groups(
            _build_members(shingle_sets, min_percent, store), group_members, store
        )
        if count_links:
            edges = store(
                _compare(
                    groups, _find_candidate_group_pairs(groups, store), min_percent
                )
            )
        else:
            edges = _find_spanning_edges(groups, min_percent, group_members, store)
        roots = connected_components(edges.filter("parent < node"), store)

        class_components = (
            classes.select("digest", "copies", col("doc_id").alias("node"))
            .join(roots, "node", "left")
            .join(
                edges.groupBy("node").agg(F.sum("n_links").alias("others")),
                "node",
                "left",
            )
            .selectExpr(
                "digest",
                "coalesce(parent, node) AS root",
                "copies - 1 + coalesce(others, 0) AS links",
            )
            .filter("links > 0")
        )
        digest_counts = classes.select("digest", col("copies").alias("count"))
        result = salted_join(
            profiles, class_components, "digest", col("doc_id"), counts=digest_counts
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return materialize(
            result if count_links else result.drop("n_links"), "jaccard-components"
        )


def deduplicate_by_component(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the row with the lowest ``doc_id`` in each connected component, unchanged.

    Rows with the same id are deduplicated. Rows with a null id and documents without words are all kept.
    """
    components = jaccard_components(docs, shingle_words, min_percent, count_links=False)
    repeated_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    ids_to_deduplicate = materialize(
        components.filter("component_id < doc_id")
        .join(repeated_ids, "doc_id", "full")
        .selectExpr("doc_id", "component_id IS NULL AS stays"),
        "near-copies",
    )
    unique_docs = KeySet(ids_to_deduplicate, "doc_id").others(docs)
    repeated_representatives = KeySet(
        ids_to_deduplicate.filter("stays"), "doc_id"
    ).members(docs)
    return unique_docs.union(repeated_representatives.dropDuplicates(["doc_id"]))


class _Shingler(NamedTuple):
    """Builds shingle sets from text. The prefilter samples the lowest ``screened`` fraction of the hash range."""

    size: int
    screened: float

    def profile(self, texts: pa.Array) -> Columns:
        tokens, offsets, digests = self._sets(texts)
        n_sampled = np.diff(np.searchsorted(self._screened_places(tokens), offsets))
        return {
            "digest": digests,
            "owner": _digests_to_ids(digests),
            "n_shingles": np.diff(offsets),
            "n_screened": n_sampled,
        }

    def screen_entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        tokens, offsets, digests = self._sets(batch["text"])
        sampled_indices = self._screened_places(tokens)
        return tokens[sampled_indices], {
            "owner": np.repeat(
                _digests_to_ids(digests),
                np.diff(np.searchsorted(sampled_indices, offsets)),
            )
        }

    def token_lists(self, texts: pa.Array) -> Columns:
        tokens, offsets, digests = self._sets(texts)
        return {
            "own_digest": digests,
            "tokens": pa.ListArray.from_arrays(offsets, tokens.view(np.int64)),
        }

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return a flat array of each text's sorted distinct shingles, the set offsets, and a digest per set."""
        words = Words(texts, WHITESPACE_LOWER)
        ngrams = ngram_hashes(words.hashes, self.size)
        for length in range(1, self.size):
            starts = words.bounds[:-1][words.counts == length]
            ngrams[starts] = ngram_hashes(
                words.hashes[(starts[:, None] + np.arange(length)).ravel()], length
            )[::length]
        counts = np.maximum(words.counts - self.size + 1, words.counts > 0)
        ranges = zip(words.bounds.tolist(), counts.tolist())
        tokens = np.concatenate(
            [np.sort(ngrams[start : start + count]) for start, count in ranges]
        )
        raw_offsets = counts_to_offsets(counts)
        is_first_occurrence = run_starts(tokens)
        is_first_occurrence[raw_offsets[:-1][counts > 0]] = True
        offsets = raw_offsets - np.searchsorted(
            np.flatnonzero(~is_first_occurrence), raw_offsets
        )
        tokens, offset_list = tokens[is_first_occurrence], offsets.tolist()
        return (
            tokens,
            offsets,
            [
                xxhash.xxh3_128_digest(tokens[start:end])
                for start, end in zip(offset_list, offset_list[1:])
            ],
        )

    def _screened_places(self, tokens: np.ndarray) -> np.ndarray:
        return np.flatnonzero(tokens <= np.uint64(int(self.screened * 2**64) - 1))


def _digests_to_ids(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64)[::2]


def _min_overlap(min_percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the similarity threshold."""
    return expr(f"(n_shingles * {min_percent} + 99) DIV 100")


def _prefilter_sets(
    texts: DataFrame,
    classes: DataFrame,
    shingler: _Shingler,
    min_percent: int,
    store: Materializer,
):
    """Prune classes proven to have too many unique shingles to match, and return the tokens of the rest."""
    n_entries = classes.agg(F.sum("n_screened")).first()[0] or 0
    shared_counts = (
        shared_entries(texts, shingler.screen_entries, {"owner": "long"}, n_entries)
        .groupBy("owner")
        .count()
    )
    n_unique = col("n_screened") - coalesce("count", lit(0))
    eligible_classes = classes.join(shared_counts, "owner", "left").filter(
        col("n_shingles") - n_unique >= _min_overlap(min_percent)
    )
    candidates = store(
        eligible_classes.select("doc_id", "digest", "n_shingles", "copies")
    )
    candidate_texts = (
        KeySet(candidates, "doc_id")
        .candidates(texts)
        .join(broadcast_if_small(candidates), "doc_id")
    )
    shingle_sets = annotate(
        candidate_texts, shingler.token_lists, "own_digest binary, tokens array<long>"
    )
    shingle_sets = store(
        shingle_sets.filter("own_digest = digest").select(
            "doc_id", "n_shingles", "copies", "tokens"
        )
    )
    return (
        shingle_sets
        if shingle_sets.count() == candidates.count()
        else store(shingle_sets.dropDuplicates(["doc_id"]))
    )


def _build_members(
    shingle_sets: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """Return each set's shared ``tokens`` (rarest first), prefix length (``probes``) and grouping key (``family``).

    Two matching sets always share a token in their prefixes. The family is the smallest token about as
    frequent as the last prefix token. Near-duplicates usually get the same family, because boilerplate
    is far too frequent and typos are far too rare to affect it.
    """
    tokens = shingle_sets.select("doc_id", explode("tokens").alias("token"))
    token_counts = store(tokens.groupBy("token").count().filter("count > 1"))
    shared_tokens = (
        salted_join(tokens, token_counts, "token", col("doc_id"), "inner", token_counts)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list("token").alias("tokens"), collect_list("count").alias("counts")
        )
        .join(shingle_sets.drop("tokens"), "doc_id")
        .withColumn("probes", F.size("tokens") - _min_overlap(min_percent) + 1)
        .filter("probes > 0")
    )
    schema = "doc_id long, n_shingles long, copies long, probes int, family long, tokens array<long>"
    return store(map_batches(shared_tokens, rank_tokens, schema)).withColumn(
        "connected", lit(False)
    )


def rank_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sorted_tokens, families = [], []
        for tokens, counts, prefix_length in zip(
            batch["tokens"], batch["counts"], batch["probes"].to_pylist()
        ):
            tokens = tokens.values.to_numpy()
            counts = counts.values.to_numpy()
            order = np.lexsort((tokens, counts))
            pivot_count = counts[order[prefix_length - 1]]
            sorted_tokens.append(tokens[order])
            families.append(
                tokens[(2 * counts >= pivot_count) & (counts <= 2 * pivot_count)].min()
            )
        yield dict(zip(batch.column_names, batch.columns)) | {
            "tokens": sorted_tokens,
            "family": families,
        }


def _build_token_groups(
    members: DataFrame, group_members: int, store: Materializer
) -> DataFrame:
    """Return one row per group with its members, the union of their tokens and the union of their prefixes.

    ``split`` flags a family too large for one group. ``connected`` flags one known to lie in a single component.
    """
    bucket = pmod(xxhash64("doc_id"), col("parts")).alias("part")
    member = struct("doc_id", "n_shingles", "copies", "probes", "tokens")
    groups = _with_group_count(members, "family", group_members, store).groupBy(
        "family", "connected", bucket
    )
    return store(
        groups.agg(collect_list(member).alias("members")).selectExpr(
            "array_min(members.doc_id) AS group",
            "family",
            "connected",
            "part IS NOT NULL AS split",
            "members",
            "sort_array(array_distinct(flatten(members.tokens))) AS token_union",
            "array_distinct(flatten(transform(members, member -> slice(member.tokens, 1, member.probes)))) AS probes",
        )
    )


def _with_group_count(
    members: DataFrame, key: str, group_members: int, store: Materializer
) -> DataFrame:
    """Add ``parts``, the number of groups needed for the members of each ``key``, or null if they fit in one."""
    n_groups = ceil(
        greatest(F.count("*") / group_members, F.sum("n_shingles") / MAX_GROUP_TOKENS)
    )
    oversized_keys = store(
        members.groupBy(key).agg(n_groups.alias("parts")).filter("parts > 1")
    )
    return LookupTable(oversized_keys, key).join(members, col("doc_id"))


def _find_spanning_edges(
    groups: DataFrame, min_percent: int, group_members: int, store: Materializer
) -> DataFrame:
    """Return enough edges to produce the same connected components as the full similarity graph.

    Each group in a split family is first paired only with that family's lowest-id group. Every large
    component found this way becomes a connected family, whose groups need no comparison with each other.
    They can still be paired with all other groups, so no edge that would merge two components is missed.
    """
    split_groups = groups.filter("split")
    if split_groups.isEmpty():
        return store(
            _compare(groups, _find_candidate_group_pairs(groups, store), min_percent)
        )
    representatives = LookupTable(
        store(split_groups.groupBy("family").agg(F.min("group").alias("asker"))),
        "family",
    )
    star_pairs = store(
        representatives.join(split_groups, col("group"))
        .filter("asker < group")
        .select("asker", "group")
    )
    initial_edges = store(_compare(split_groups, star_pairs, min_percent))
    roots = connected_components(
        initial_edges.filter("parent < node"), store
    ).withColumnRenamed("node", "doc_id")

    members = split_groups.select("family", inline("members")).join(
        broadcast_if_small(roots), "doc_id", "left"
    )
    members_with_counts = _with_group_count(
        members.withColumn("root", coalesce("parent", "doc_id")),
        "root",
        group_members,
        store,
    )
    is_large = col("parts").isNotNull()
    reassigned_members = members_with_counts.withColumns(
        {
            "connected": is_large,
            "family": coalesce(when(is_large, col("root")), "family"),
        }
    )
    groups = groups.filter("NOT split").union(
        _build_token_groups(reassigned_members.drop("parts"), group_members, store)
    )
    return initial_edges.union(
        store(_compare(groups, _find_candidate_group_pairs(groups, store), min_percent))
    )


def _find_candidate_group_pairs(groups: DataFrame, store: Materializer) -> DataFrame:
    """Return pairs of query (``asker``) and target (``group``) groups that share a prefix token.

    A connected family is joined as a single ``unit``, so pairs within it are never generated.
    """
    unit = expr("struct(connected, if(connected, family, group) AS id)").alias("unit")
    matrix = groups.select("group", unit, explode("probes").alias("token"))
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("count"), expr("min(unit.id) < max(unit.id) AS met")
    )
    token_counts = store(token_stats.filter("met").drop("met"))
    matrix = matrix.join(
        broadcast_if_small(token_counts.select("token")), "token", "left_semi"
    )
    query_units = matrix.select("token", col("unit").alias("asking")).distinct()
    candidate_pairs = salted_join(
        matrix, query_units, "token", col("group"), "inner", token_counts
    )
    candidate_pairs = store(
        candidate_pairs.filter("asking < unit").select("asking.*", "group").distinct()
    )

    group_pairs = candidate_pairs.filter("NOT connected").selectExpr(
        "id AS asker", "group"
    )
    connected_groups = groups.filter("connected").selectExpr(
        "family AS id", "group AS asker"
    )
    family_pairs = salted_join(
        candidate_pairs.filter("connected"),
        connected_groups,
        "id",
        col("group"),
        "inner",
    )
    return (
        group_pairs
        if connected_groups.isEmpty()
        else group_pairs.union(store(family_pairs.select("asker", "group")))
    )


def _compare(groups: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Compare members across each (``asker``, ``group``) pair and within each group not yet marked as connected."""

    def select_paired_groups(id_col):
        return groups.withColumnRenamed("group", id_col).join(
            broadcast_if_small(pairs.select(id_col)), id_col, "left_semi"
        )

    columns = ["members", "token_union"]
    queries = select_paired_groups("asker").select(
        "asker", col("members").alias("queries")
    )
    pairs_with_queries = salted_join(pairs, queries, "asker", col("group"), "inner")
    targets = select_paired_groups("group").select("group", *columns)
    inter_group = salted_join(
        pairs_with_queries,
        targets,
        "group",
        col("asker"),
        "inner",
        pairs.groupBy("group").count(),
    )
    intra_group = groups.filter("NOT connected").select(*columns)
    comparisons = inter_group.select(*columns, "queries").unionByName(
        intra_group, allowMissingColumns=True
    )
    return map_batches(
        comparisons,
        partial(open_groups, min_percent=min_percent),
        "node long, parent long, n_links long",
    )


class _Sets(NamedTuple):
    """A group's shingle sets in columnar form. ``rows[i]`` is the index of the member containing ``tokens[i]``."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Sets":
        ids, sizes, copies, _, tokens = members.flatten()
        rows = np.repeat(np.arange(len(ids)), tokens.value_lengths().to_numpy())
        return cls(
            ids.to_numpy(),
            sizes.to_numpy(),
            copies.to_numpy(),
            rows,
            tokens.flatten().to_numpy(),
        )


def open_groups(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[Columns]:
    """Verify each pair of groups, yielding the edge count and lowest reachable id for every set with a match."""
    for batch in batches:
        edges = [
            _compute_group_edges(
                _Sets.of(members.values),
                token_union.values.to_numpy(),
                queries.values,
                min_percent,
            )
            for members, token_union, queries in zip(
                batch["members"], batch["token_union"], batch["queries"]
            )
        ]
        yield dict(
            zip(
                ("node", "parent", "n_links"),
                np.concatenate([np.empty((3, 0), np.int64), *edges], axis=1),
            )
        )


def _compute_group_edges(
    group: _Sets,
    token_union: np.ndarray,
    query_members: pa.StructArray | None,
    min_percent: int,
) -> np.ndarray:
    queries = group if query_members is None else _Sets.of(query_members)
    columns = np.searchsorted(token_union, queries.tokens).clip(
        max=len(token_union) - 1
    )
    in_union = token_union[columns] == queries.tokens
    upper_bounds = np.bincount(queries.rows[in_union], minlength=len(queries.ids))
    candidate_mask = (
        in_union
        & (
            100 * upper_bounds
            >= min_percent * np.maximum(queries.sizes, group.sizes.min())
        )[queries.rows]
    )
    if not candidate_mask.any():
        return np.empty((3, 0), np.int64)

    cells = (queries.rows[candidate_mask], columns[candidate_mask]), (
        group.rows,
        np.searchsorted(token_union, group.tokens),
    )
    overlaps = _count_overlaps(
        cells, (len(queries.ids), len(group.ids)), len(token_union)
    )
    adjacency = 100 * overlaps >= min_percent * (
        queries.sizes[:, None] + group.sizes - overlaps
    )
    if query_members is None:
        np.fill_diagonal(adjacency, False)
        ids, n_links = group.ids, adjacency @ group.copies
    else:
        ids = np.concatenate([queries.ids, group.ids])
        n_links = np.concatenate([adjacency @ group.copies, queries.copies @ adjacency])
    left, right = np.nonzero(adjacency)
    return np.stack(
        [ids, _min_reachable_ids(ids, left, right + len(ids) - len(group.ids)), n_links]
    )[:, n_links > 0]


def _count_overlaps(
    cells: tuple, row_counts: tuple[int, int], width: int
) -> np.ndarray:
    """Count pairwise overlaps by multiplying two incidence matrices, in column chunks to bound memory use."""
    overlaps = np.zeros(row_counts, np.int64)
    chunk_width = min(width, max(1, _MAX_MATRIX_CELLS // max(row_counts)))
    for start in range(0, width, chunk_width):
        left, right = (
            np.zeros((n_rows, chunk_width), np.float32) for n_rows in row_counts
        )
        for matrix, (rows, columns) in zip((left, right), cells):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    order = np.argsort(ids)
    labels = np.argsort(order)
    while (labels_differ := labels[left] != labels[right]).any():
        for nodes, neighbors in (
            (left[labels_differ], right[labels_differ]),
            (right[labels_differ], left[labels_differ]),
        ):
            np.minimum.at(labels, nodes, labels[neighbors])
        labels = labels[order[labels]]
    return ids[order[labels]]
