"""Latent semantic analysis of passages: hashed TF-IDF vectors reduced with a distributed randomised SVD."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlake.llm.tasks import Columns, map_batches, map_groups, text_slices
from meterlake.llm.words import (
    ALPHANUMERIC,
    Words,
    counts_to_offsets,
    segment_positions,
)

# A float16 matrix with one row per term, split into row blocks (strips).
Strips = list[np.ndarray]

NUM_TERMS = 1 << 15
PAD_TERM = NUM_TERMS
PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

_OVERSAMPLING = 12
_POWER_ITERATIONS = 2
_QUERY_MASS = 3.0
_TOTAL_MASS = 1024.0
_PASSAGES_PER_TASK = 400_000
_PARTS_PER_SUM = 32
_ROWS_PER_SUM = 8
_BLOCKS_PER_STEP = 256
_NUM_STRIPS = 12
_STRIP_SCHEMA = "strip int, part int, scale double, values binary"


class Passages(NamedTuple):
    """Term ids per passage, padded with ``PAD_TERM``. Passage ``i`` starts at word ``starts[i]`` of text ``rows[i]``."""

    terms: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


class LatentSpace(NamedTuple):
    """Per-term IDF weights and the IDF-weighted right singular vectors.

    The size depends only on ``NUM_TERMS`` and the rank. The vectors are serialised as float16.
    """

    idf: np.ndarray
    term_vectors: np.ndarray

    def widened(self) -> "LatentSpace":
        """Return a copy with float32 vectors, which makes projection much faster."""
        return self._replace(term_vectors=self.term_vectors.astype(np.float32))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of term ids into the latent space."""
        return _sum_rows(self.term_vectors, terms)

    def energy(self, terms: np.ndarray) -> np.ndarray:
        """Return the sum of squared IDF weights for each row of term ids."""
        return np.square(self.idf).take(terms).sum(axis=1)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase the texts (Unicode-aware) and split them into words, dropping ASCII punctuation."""
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def split_into_blocks(words: Words) -> tuple[Passages, np.ndarray]:
    """Return each text's half-passage blocks and the indices of those that form a passage with the next block."""
    counts = np.where(words.counts > 0, np.maximum(-(-words.counts // STRIDE), 2), 0)
    offsets = counts_to_offsets(counts)
    terms = np.full(offsets[-1] * STRIDE, PAD_TERM)
    terms[
        np.arange(len(words))
        + np.repeat(offsets[:-1] * STRIDE - words.bounds[:-1], words.counts)
    ] = _term_ids(words)
    rows = np.repeat(np.arange(len(counts)), counts)
    return Passages(
        terms.reshape(-1, STRIDE), rows, segment_positions(counts) * STRIDE
    ), np.flatnonzero(np.diff(rows) == 0)


def split_into_passages(words: Words) -> Passages:
    """Split each text into the minimum number of evenly sized, non-overlapping passages."""
    counts = -(-words.counts // PASSAGE_WORDS)
    rows = np.repeat(np.arange(len(counts)), counts)
    positions = segment_positions(counts)
    starts, ends = (
        boundary * words.counts[rows] // counts[rows]
        for boundary in (positions, positions + 1)
    )
    terms = np.full((len(rows), PASSAGE_WORDS), PAD_TERM)
    terms[np.arange(PASSAGE_WORDS) < (ends - starts)[:, None]] = _term_ids(words)
    return Passages(terms, rows, starts)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int, *, seed: int = 42
) -> LatentSpace:
    """Fit a latent space for matching the ``text`` column of ``queries`` against that of ``docs``.

    IDF weights are computed over all document passages, and the SVD uses all passages from both
    DataFrames. Queries get most of the weight so that the space discriminates between them, while
    the corpus contributes the components of general text.
    """
    frequencies = _count_frequencies(docs)
    n_doc_passages = frequencies[PAD_TERM].item()
    n_query_passages = _count_frequencies(queries)[PAD_TERM].item()
    idf = np.log((1 + n_doc_passages) / (1 + frequencies)).astype(np.float32) + 1
    idf[PAD_TERM] = 0

    query_weight = max(1.0, _QUERY_MASS * n_doc_passages / max(n_query_passages, 1))
    # Normalise the weights so that sums stay within float16 range regardless of row count.
    scale = _TOTAL_MASS / max(n_doc_passages + query_weight * n_query_passages, 1)
    rows = docs.select("text", lit(scale).alias("mass")).union(
        queries.select("text", lit(scale * query_weight))
    )
    # Limit the task count: each task returns a full-size matrix, however few passages it reads.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = parallelism * max(
        1,
        math.ceil(
            (n_doc_passages + n_query_passages) / (parallelism * _PASSAGES_PER_TASK)
        ),
    )
    basis = _randomised_svd(rows, n_tasks, idf, rank, seed)
    return LatentSpace(idf, np.multiply(basis, idf[:, None], out=basis))


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the passages in a partition that contain each term. The ``PAD_TERM`` entry holds the passage total."""
    counts = np.zeros(NUM_TERMS + 1, np.int64)
    for batch in text_slices(batches):
        terms = np.sort(
            split_into_passages(tokenize_normalized(batch["text"])).terms.astype(
                np.int32
            ),
            axis=1,
        )
        counts[:NUM_TERMS] += np.bincount(
            terms[np.diff(terms, axis=1, prepend=-1) != 0], minlength=NUM_TERMS
        )[:NUM_TERMS]
        counts[PAD_TERM] += len(terms)
    seen_terms = np.flatnonzero(counts)
    yield {"term": seen_terms, "passages": counts[seen_terms]}


def gram_product(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray, basis: Broadcast
) -> Iterator[Columns]:
    """Compute one partition's contribution to ``A.T @ A @ basis``.

    Each row of A is a passage's TF-IDF vector, scaled so its squared norm equals its text's ``mass``.
    """
    weighted_basis = np.concatenate(basis.value) * idf[:, None]
    product = np.zeros(weighted_basis.shape, np.float32)
    for batch in text_slices(batches):
        passages = split_into_passages(tokenize_normalized(batch["text"]))
        if len(passages.terms):
            terms = np.sort(passages.terms.astype(np.int32), axis=1)
            projected = _sum_rows(weighted_basis, terms)
            projected *= (
                batch["mass"].to_numpy()[passages.rows]
                / _squared_tfidf_norms(terms, idf)
            )[:, None]
            _add_by_term(product, terms, projected)
    product *= idf[:, None]
    for strip_id, strip in enumerate(np.array_split(product, _NUM_STRIPS)):
        yield _pack_strip(strip_id, TaskContext.get().partitionId(), strip)


def sum_strips(parts: pa.Table) -> Columns:
    total = sum(
        _unpack_strip(scale.as_py(), part.as_buffer())
        for scale, part in zip(parts["scale"], parts["values"])
    )
    return _pack_strip(parts["strip"][0].as_py(), parts["part"][0].as_py(), total)


def _pack_strip(strip: int, part: int, values: np.ndarray) -> Columns:
    """Serialise a strip as float16 with max-abs scaling, keyed by its group in the next aggregation level."""
    scale = float(np.abs(values).max(initial=0)) or 1.0
    packed = (values / scale).astype(np.float16).tobytes()
    return {
        "strip": [strip],
        "part": [part // _PARTS_PER_SUM],
        "scale": [scale],
        "values": [packed],
    }


def _unpack_strip(scale: float, packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float16).astype(np.float32) * scale


def _count_frequencies(df: DataFrame) -> np.ndarray:
    counts_df = (
        map_batches(df.select("text"), count_terms, "term int, passages long")
        .groupBy("term")
        .sum("passages")
    )
    counts_table = counts_df.toArrow()
    frequencies = np.zeros(NUM_TERMS + 1)
    frequencies[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return frequencies


def _squared_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared TF-IDF norm of each row of term ids. Each row must be sorted.

    Successive occurrences of a term add 1, 3, 5, ... times its squared IDF, summing to ``(tf * idf) ** 2``.
    """
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    run_starts = np.maximum.accumulate(
        (np.diff(terms, axis=1, prepend=-1) != 0) * positions, axis=1
    )
    return (np.square(idf).take(terms) * (2 * (positions - run_starts) + 1)).sum(axis=1)


def _add_by_term(sums: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each passage's vector into ``sums`` at each of its terms, using a tree reduction per term."""
    rows = np.argsort(terms.ravel().astype(np.uint16), kind="stable") // PASSAGE_WORDS
    counts = np.bincount(terms.ravel())[:NUM_TERMS]
    active_terms = np.flatnonzero(counts)
    rows = rows[: counts.sum()]
    counts = counts[active_terms]
    while len(active_terms):
        n_groups = -(-counts // _ROWS_PER_SUM)
        offsets = counts_to_offsets(n_groups)
        done = n_groups == 1
        padded = np.full(offsets[-1] * _ROWS_PER_SUM, len(vectors))
        padded[
            np.repeat(offsets[:-1] * _ROWS_PER_SUM, counts) + segment_positions(counts)
        ] = rows
        vectors = _sum_rows(
            np.pad(vectors, ((0, 1), (0, 0))), padded.reshape(-1, _ROWS_PER_SUM)
        )
        sums[active_terms[done]] += vectors[offsets[:-1][done]]
        rows = np.flatnonzero(np.repeat(~done, n_groups))
        active_terms = active_terms[~done]
        counts = n_groups[~done]


def _term_ids(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(NUM_TERMS)).view(np.int64)


def _sum_rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` indexed by each row of ``terms``, in chunks that fit the CPU cache."""
    sums = np.zeros((len(terms), matrix.shape[1]), np.float32)
    for start in range(0, len(terms), _BLOCKS_PER_STEP):
        chunk = sums[start : start + _BLOCKS_PER_STEP]
        for column in terms[start : start + _BLOCKS_PER_STEP].T:
            chunk += matrix.take(column, axis=0)
    return sums


def _randomised_svd(
    rows: DataFrame, n_tasks: int, idf: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Compute the top right singular vectors of the weighted TF-IDF matrix A (Halko, Martinsson and Tropp 2011).

    The rows stay on the executors, which multiply a thin basis by ``A.T @ A`` and tree-aggregate the
    partial products per strip. Only the total is collected, and its size does not depend on the data.
    """
    sc = rows.sparkSession.sparkContext
    width = rank + _OVERSAMPLING

    def multiply_by_gram(basis: Strips) -> Strips:
        basis_bc = sc.broadcast(basis)
        try:
            sums = map_batches(
                rows.coalesce(n_tasks),
                partial(gram_product, idf=idf, basis=basis_bc),
                _STRIP_SCHEMA,
            )
            n_parts, keys = n_tasks, ["strip", "part"]
            while n_parts > 1:
                n_parts = math.ceil(n_parts / _PARTS_PER_SUM)
                sums = map_groups(
                    sums.repartition(_NUM_STRIPS * n_parts, *keys),
                    keys,
                    sum_strips,
                    _STRIP_SCHEMA,
                )
            return [
                _unpack_strip(scale, packed)
                .astype(np.float16)
                .reshape(basis[strip_id].shape)
                for strip_id, _, scale, packed in sorted(sums.collect())
            ]
        finally:
            basis_bc.destroy()

    rng = np.random.default_rng(seed)
    basis = [
        rng.normal(size=(len(strip), width)).astype(np.float16)
        for strip in np.array_split(idf, _NUM_STRIPS)
    ]
    for _ in range(_POWER_ITERATIONS):
        basis = multiply_by_gram(basis)
        eigenvalues, eigenvectors = _leading_eigenpairs(
            _inner_products(basis, basis), width
        )
        basis = _multiply_strips(basis, eigenvectors / np.sqrt(eigenvalues))
    # The columns are the last product's singular vectors in descending order, so truncating needs no extra pass.
    return np.concatenate([strip[:, :rank] for strip in basis])


def _inner_products(left: Strips, right: Strips) -> np.ndarray:
    return sum(
        a.astype(np.float32).T @ b.astype(np.float32) for a, b in zip(left, right)
    )


def _multiply_strips(strips: Strips, weights: np.ndarray) -> Strips:
    return [(strip.astype(np.float32) @ weights).astype(np.float16) for strip in strips]


def _leading_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenpairs, dropping those whose eigenvalues are only rounding noise."""
    values, vectors = np.linalg.eigh(symmetric_matrix.astype(np.float64))
    top_indices = np.flatnonzero(values > 1e-5 * values.max(initial=0))[::-1][:k]
    return values[top_indices].astype(np.float32), vectors[:, top_indices].astype(
        np.float32
    )
