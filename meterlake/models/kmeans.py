"""K-means on the full dataset, fitting several values of k in shared passes."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from meterlake.errors import NotEnoughTripsError
from meterlake.functions.numbers import dot
from meterlake.functions.sql_text import case_when, quoted
from meterlake.models.classes import ClassStats, compute_class_stats
from meterlake.operators.batches import Columns, map_batches
from meterlake.operators.frames import project, with_columns, with_constants
from meterlake.session import run_concurrently
from meterlake.workspace import cached, cache_for_training, get_training_partition_count

# MLlib's initialisation caches one object per point for each k, which causes memory pressure above this many points.
MAX_UNPACKED_POINTS = 3_000_000
# Above this many values (64 MB), dictionary-encoding once is cheaper than sending raw values to Python on every pass.
MAX_UNCODED_VALUES = 8_000_000

# At this relative cost reduction, centroid shifts are only floating-point noise, so no assignment changes.
_EXACT_CONVERGENCE_TOLERANCE = 1e-26
# As in MLlib, a fit has converged once no centroid moves further than this.
_TOLERANCE = 1e-4
_POINTS_PER_STEP = 5000
_INIT_STEPS = 2
_CANDIDATE_ITERATIONS = 30
# The fractional parts of its multiples form a low-discrepancy sequence: evenly spread over [0, 1) at any length.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


@dataclass(frozen=True)
class Clustering:
    """Centroids and the cluster statistics from assigning each point to its nearest centroid."""

    centres: np.ndarray
    classes: ClassStats

    def without_empty(self) -> "Clustering":
        """Drop empty clusters and renumber the rest from 0."""
        non_empty = self.classes.labels
        return Clustering(
            self.centres[non_empty],
            replace(self.classes, labels=list(range(len(non_empty)))),
        )

    @property
    def moved_centres(self) -> np.ndarray:
        """The centroids updated to their cluster means. Centroids of empty clusters are unchanged."""
        updated = self.centres.copy()
        updated[self.classes.labels] = self.classes.means
        return updated

    @property
    def gain_from_moving(self) -> float:
        shifts = self.classes.means - self.centres[self.classes.labels]
        return float(self.classes.sizes @ (shifts**2).sum(axis=1))

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its centroid."""
        return float(self.classes.scatter.sum()) + self.gain_from_moving


def with_nearest_centroid(
    points: DataFrame, columns: Sequence[str], centres: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add a column with the nearest centroid's index for each named centroid set. Ties go to the lowest index.

    A point's squared norm is the same in its distance to every centroid, so only the linear terms are compared.
    """
    score_columns = {
        name: [f"{name}_score_{index}" for index in range(len(centres[name]))]
        for name in centres
    }
    stacked = np.vstack(list(centres.values()))
    weights = np.column_stack([(stacked**2).sum(axis=1), -2 * stacked])
    weighted_df, weight_exprs = with_constants(points, weights.ravel())
    score_exprs = [
        dot(row, ["1D", *columns]) for row in batched(weight_exprs, weights.shape[1])
    ]
    scored_df = with_columns(
        weighted_df, **dict(zip(chain(*score_columns.values()), score_exprs))
    )
    return project(
        scored_df,
        *map(quoted, points.columns),
        **{name: _argmin_expr(score_columns[name]) for name in score_columns},
    )


def cache_if_small(rows: DataFrame, size: int) -> AbstractContextManager[DataFrame]:
    """Cache small inputs, which MLlib rereads for each k. For large ones, ``fit_kmeans`` needs only its packed copy."""
    return (
        nullcontext(rows)
        if size > MAX_UNPACKED_POINTS
        else cache_for_training(rows, size)
    )


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    cluster_counts: Iterable[int],
    seed: int,
    max_iterations: int,
    size: int | None = None,
) -> dict[int, Clustering]:
    """Cluster standardised points for each k. Data with few distinct points may yield fewer than k clusters.

    Each k is initialised with k-means|| on the full dataset. All values of k share one packed copy of the
    points, every iteration over it, and the pass that computes cluster statistics. Pass ``size`` if the
    row count is already known.
    """
    size = points.count() if size is None else size
    if not size:
        raise NotEnoughTripsError("No trip qualifies for the model to learn from")
    counts = list(cluster_counts)
    features_df = points.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    with cached(_pack_blocks(features_df, size)) as blocks:
        if size > MAX_UNPACKED_POINTS:
            initial_centroids = _init_centroids_shared(
                blocks, len(columns), counts, seed
            )
        else:
            initial_centroids = _init_centroids_per_k(features_df, counts, seed)
        centroids = _converged(blocks, initial_centroids, max_iterations)
    return {
        k: fit.without_empty()
        for k, fit in zip(
            counts, run_lloyd_iterations(points, columns, centroids, max_iterations=1)
        )
    }


def run_lloyd_iterations(
    points: DataFrame,
    columns: Sequence[str],
    starts: Sequence[np.ndarray],
    max_iterations: int,
) -> list[Clustering]:
    """Run k-means from each set of initial centroids until assignments are stable; return each run's last fit."""
    active_runs = {f"run_{index}": centroids for index, centroids in enumerate(starts)}
    fits = {}
    for _ in range(max_iterations):
        class_stats = compute_class_stats(
            with_nearest_centroid(points, columns, active_runs), columns, active_runs
        )
        fits |= {
            run: Clustering(centroids, class_stats[run])
            for run, centroids in active_runs.items()
        }
        active_runs = {
            run: fit.moved_centres
            for run, fit in fits.items()
            if fit.gain_from_moving > _EXACT_CONVERGENCE_TOLERANCE * fit.cost
        }
        if not active_runs:
            break
    return list(fits.values())


def pack_points(
    batches: Iterable[pa.RecordBatch], coded: bool = False
) -> Iterator[Columns]:
    """Pack each batch into one column-major binary block, which later passes read with no per-row overhead."""
    for batch_index, batch in enumerate(batches):
        values = np.concatenate([column.to_numpy() for column in batch.columns])
        points, dictionary = (
            _dictionary_encode(values) if coded else (values.tobytes(), None)
        )
        block_id = {"task": [TaskContext.get().partitionId()], "number": [batch_index]}
        yield {**block_id, "points": [points], "dictionary": [dictionary]}


def sum_nearest(
    batches: Iterable[pa.RecordBatch], runs: Sequence[np.ndarray]
) -> Iterator[Columns]:
    """For each centroid of each run, yield the coordinate sums and count of the partition's points nearest to it."""
    centroids = np.vstack(runs)
    run_offsets = np.cumsum([len(run) for run in runs])[:-1]
    weights = np.column_stack([-2 * centroids, (centroids**2).sum(axis=1)])
    sums = np.zeros(weights.shape)
    # Reuse the same two buffers for every chunk so they stay in the CPU cache.
    point_buffer = np.ones((weights.shape[1], _POINTS_PER_STEP))
    score_buffer = np.empty((len(centroids), _POINTS_PER_STEP))
    for _, block in _read_blocks(batches, centroids.shape[1]):
        for offset in range(0, block.shape[1], _POINTS_PER_STEP):
            chunk = block[:, offset : offset + _POINTS_PER_STEP]
            points = point_buffer[:, : chunk.shape[1]]
            scores = score_buffer[:, : chunk.shape[1]]
            points[:-1] = chunk
            np.matmul(weights, points, out=scores)
            for run_scores in np.split(scores, run_offsets):
                _one_hot_argmin(run_scores)
            sums += scores @ points.T
    yield {"sums": [sums.tobytes()]}


def draw_points(
    batches: Iterable[pa.RecordBatch],
    runs: Sequence[np.ndarray],
    wanted: Sequence[int],
    seeds: Sequence[int],
) -> Iterator[Columns]:
    """Sample a partition's points per run, weighted by squared distance to the nearest centroid.

    Keeps the smallest random keys. Keys are seeded by block ID, so they do not depend on block order.
    """
    reservoirs = [[] for _ in runs]
    for block_id, block in _read_blocks(batches, runs[0].shape[1]):
        rng = np.random.default_rng([*seeds, *block_id])
        points = block.T
        for centroids, sample_size, reservoir in zip(runs, wanted, reservoirs):
            sampling_weights = (
                _squared_distances(centroids, points).min(axis=0)
                if len(centroids)
                else 1
            )
            keys = rng.exponential(size=len(points)) / sampling_weights
            indices = keys.argpartition(min(sample_size, len(keys)) - 1)[:sample_size]
            reservoir[:] = sorted(
                [*reservoir, *zip(keys[indices].tolist(), points[indices].tolist())]
            )[:sample_size]
    for run_index, reservoir in enumerate(reservoirs):
        yield {
            "run": [run_index] * len(reservoir),
            "key": [key for key, _ in reservoir],
            "point": [point for _, point in reservoir],
        }


def _pack_blocks(points: DataFrame, size: int) -> DataFrame:
    """Pack points into blocks. Large inputs are repartitioned by block, which is far cheaper than shuffling rows.

    Round-robin offsets are staggered, or tasks with fewer blocks than partitions would all fill the same ones.
    """
    pack = partial(pack_points, coded=size * len(points.columns) > MAX_UNCODED_VALUES)
    blocks = map_batches(
        points, pack, "task int, number int, points binary, dictionary binary"
    )
    if size <= MAX_UNPACKED_POINTS:
        return blocks
    num_partitions = get_training_partition_count(points.sparkSession, size)
    start_partition = (blocks.task * _GOLDEN_RATIO % 1 * num_partitions).cast("int")
    return blocks.repartitionById(num_partitions, start_partition + blocks.number)


def _dictionary_encode(values: np.ndarray) -> tuple[bytes, bytes | None]:
    """Losslessly encode values as uint16 codes and a dictionary; return raw values if cardinality is too high."""
    encoded = pa.array(values.view(np.int64)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.uint16)
    dictionary = encoded.dictionary.to_numpy()
    if len(dictionary) > 2**16 or codes.nbytes + dictionary.nbytes >= values.nbytes:
        return values.tobytes(), None
    return codes.tobytes(), dictionary.tobytes()


def _read_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each block's ID and its decoded points, with one row per feature."""
    for partition_id, batch_index, points, dictionary in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        if dictionary.is_valid:
            values = np.frombuffer(dictionary.as_buffer()).take(
                np.frombuffer(points.as_buffer(), np.uint16)
            )
        else:
            values = np.frombuffer(points.as_buffer())
        yield [partition_id.as_py(), batch_index.as_py()], values.reshape(width, -1)


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per centroid. Rounding error near 0 is clamped to a tiny positive value."""
    norms = (centres**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
    return np.maximum(norms - 2 * centres @ points.T, _EXACT_CONVERGENCE_TOLERANCE)


def _one_hot_argmin(scores: np.ndarray) -> None:
    """One-hot encode each column's argmin in place. Ties go to the first row."""
    is_min = scores == scores.min(axis=0)
    if np.count_nonzero(is_min) > scores.shape[1]:
        is_min &= is_min.cumsum(axis=0) == 1
    scores[:] = is_min


def _sum_by_centroid(blocks: DataFrame, runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    partial_sums = map_batches(
        blocks, partial(sum_nearest, runs=runs), "sums binary"
    ).collect()
    totals = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        -1, runs[0].shape[1] + 1
    )
    return np.split(totals, np.cumsum([len(run) for run in runs])[:-1])


def _init_centroids_per_k(
    points: DataFrame, counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    vectors = (
        VectorAssembler(inputCols=points.columns, outputCol="features")
        .transform(points)
        .select("features")
    )
    init_jobs = [
        partial(KMeans(k=k, seed=seed, maxIter=0).fit, vectors) for k in counts
    ]
    return [
        np.array(model.clusterCenters())
        for model in run_concurrently(points.sparkSession, init_jobs)
    ]


def _init_centroids_shared(
    blocks: DataFrame, width: int, counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Run k-means|| (Bahmani et al. 2012): sample one point uniformly, then 2k per step by squared distance."""
    runs, seed = [np.empty((0, width)) for _ in counts], seed % 2**64
    for step in range(1 + _INIT_STEPS):
        sample_sizes = [2 * k if step else 1 for k in counts]
        sampler = partial(
            draw_points, runs=runs, wanted=sample_sizes, seeds=[seed, 1 + step]
        )
        samples = sorted(
            map_batches(
                blocks, sampler, "run int, key double, point array<double>"
            ).collect()
        )
        new_candidates = [
            [row.point for row in samples if row.run == run_index][:count]
            for run_index, count in enumerate(sample_sizes)
        ]
        runs = [
            np.unique(np.vstack(pair), axis=0) for pair in zip(runs, new_candidates)
        ]
    weights = [sums[:, -1] for sums in _sum_by_centroid(blocks, runs)]
    return [
        _weighted_kmeans_plus_plus(*run, np.random.default_rng(seed))
        for run in zip(runs, weights, counts)
    ]


def _weighted_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce a small set of weighted candidates to at most ``k`` centroids using k-means++."""
    candidates = candidates[weights > 0]
    weights = weights[weights > 0]
    if len(candidates) <= k:
        return candidates
    centroids = candidates[:0]
    sampling_weights = weights
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                rng.choice(candidates, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * _squared_distances(centroids, candidates).min(
            axis=0
        )
    for _ in range(_CANDIDATE_ITERATIONS):
        assignments = _squared_distances(centroids, candidates).argmin(axis=0)
        for cluster in np.unique(assignments):
            centroids[cluster] = np.average(
                candidates, axis=0, weights=weights * (assignments == cluster)
            )
    return centroids


def _converged(
    blocks: DataFrame, starts: Sequence[np.ndarray], max_iterations: int
) -> list[np.ndarray]:
    """Update each centroid set to its cluster means until convergence. Centroids of empty clusters are unchanged."""
    centroids = list(starts)
    active_runs = list(range(len(starts)))
    for _ in range(max_iterations):
        runs = [centroids[run_index] for run_index in active_runs]
        for run_index, previous, sums in zip(
            list(active_runs), runs, _sum_by_centroid(blocks, runs)
        ):
            centroids[run_index] = np.divide(
                sums[:, :-1], sums[:, -1:], out=previous.copy(), where=sums[:, -1:] > 0
            )
            if (
                np.linalg.norm(centroids[run_index] - previous, axis=1).max()
                <= _TOLERANCE
            ):
                active_runs.remove(run_index)
        if not active_runs:
            break
    return centroids


def _argmin_expr(values: list[str]) -> str:
    conditions = {
        index: " AND ".join(f"{value} <= {other}" for other in values[index + 1 :])
        for index, value in enumerate(values[:-1])
    }
    return case_when(conditions, otherwise=len(values) - 1)
