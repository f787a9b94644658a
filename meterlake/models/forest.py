"""Random forest regression for datasets too large for MLlib to cache on the executors.

The algorithm follows MLlib: 32 bins per feature, a row-level Poisson bootstrap for each tree, a third of the
features sampled at each node, and the split that most reduces squared error. No split can separate rows whose
features fall in the same bins, so their bootstrap statistics are pre-aggregated once per bin combination (a
*cell*), and each tree level scans the cells instead of the rows. The result is a standard MLlib model.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from meterlake.models.trees import Tree, to_mllib_model
from meterlake.operators.batches import Columns, map_batches, map_groups
from meterlake.operators.frames import aggregate
from meterlake.workspace import cached, get_training_partition_count

MAX_BINS = 32

_CELLS_PER_BLOCK = 4096
_DENSE_FRACTION = 0.01
# A split gain below this fraction of the node's sum of squared labels is only floating-point error.
_GAIN_TOLERANCE = 1e-12
_SPLIT_SCHEMA = "tree int, node int, feature int, last_bin int, sides binary"


def train_forests(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    depths: Sequence[int],
    trees: int,
    seed: int,
) -> list[RandomForestRegressionModel]:
    """Train one forest per depth on all rows. Trees grow top-down, so each forest is a truncation of the deepest."""
    numeric_rows = rows.selectExpr(
        *(f"double({name}) AS {name}" for name in (*features, label))
    )
    count, thresholds = _compute_bin_thresholds(numeric_rows, features)
    binned = map_batches(
        numeric_rows,
        partial(find_cells, thresholds=thresholds),
        "cell long, lane int, label double",
    )
    partitioned = binned.repartition(
        get_training_partition_count(rows.sparkSession, count), "cell", "lane"
    ).drop("lane")
    ordered = partitioned.sortWithinPartitions("cell", "label")
    with cached(
        map_batches(
            ordered,
            partial(sum_draws, trees=trees, seed=seed),
            "cells binary, sums binary",
        )
    ) as cells:
        forest = _grown(cells, len(features), max(depths), trees, seed)
    return [
        to_mllib_model(rows.sparkSession, forest, thresholds, depth) for depth in depths
    ]


def find_cells(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[Columns]:
    """Yield each row's cell ID and label. Hot cells are salted with the partition ID (``lane``) to avoid skew."""
    for batch in batches:
        *values, labels = (column.to_numpy() for column in batch.columns)
        cell_ids = np.ravel_multi_index(
            list(map(np.searchsorted, thresholds, values)), [MAX_BINS] * len(values)
        )
        _, inverse, counts = np.unique(
            cell_ids, return_inverse=True, return_counts=True
        )
        is_hot = counts[inverse] > _DENSE_FRACTION * len(cell_ids)
        yield {
            "cell": cell_ids,
            "lane": is_hot * TaskContext.get().partitionId(),
            "label": labels,
        }


def sum_draws(
    batches: Iterable[pa.RecordBatch], trees: int, seed: int
) -> Iterator[Columns]:
    """Yield the bootstrap-weighted count, label sum and sum of squares per tree and cell, in blocks of cells."""
    rng = np.random.default_rng([seed % 2**64, 1 + TaskContext.get().partitionId()])
    cells, sums = [], []

    def encode_block() -> Columns:
        return {
            "cells": [np.concatenate(cells).tobytes()],
            "sums": [np.concatenate(sums, axis=2).tobytes()],
        }

    for batch in batches:
        cell_ids, labels = batch["cell"].to_numpy(), batch["label"].to_numpy()
        starts, weights = np.flatnonzero(np.diff(cell_ids, prepend=-1)), rng.poisson(
            1, (trees, len(cell_ids))
        )
        cells.append(cell_ids[starts])
        sums.append(
            np.stack(
                [
                    np.add.reduceat(weights * labels**power, starts, axis=1)
                    for power in range(3)
                ],
                axis=1,
            )
        )
        if sum(map(len, cells)) >= _CELLS_PER_BLOCK:
            yield encode_block()
            cells, sums = [], []
    if cells:
        yield encode_block()


def sum_bins(
    batches: Iterable[pa.RecordBatch],
    forest: Sequence[Tree],
    tried: dict[int, np.ndarray],
    width: int,
) -> Iterator[Columns]:
    """Yield partial histograms per tree, frontier node and candidate feature. Frontier nodes come last in a tree."""
    histograms = {
        tree_id: np.zeros((*features.shape, MAX_BINS, 3))
        for tree_id, features in tried.items()
    }
    for batch in batches:
        for cells, sums in zip(batch["cells"], batch["sums"]):
            bins = np.stack(
                np.unravel_index(
                    np.frombuffer(cells.as_buffer(), np.int64), [MAX_BINS] * width
                ),
                axis=1,
            )
            sums = np.frombuffer(sums.as_buffer()).reshape(len(forest), 3, -1)
            for tree_id, features in tried.items():
                nodes = forest[tree_id].leaves(bins) - (
                    len(forest[tree_id]) - len(features)
                )
                active_idx = np.flatnonzero(nodes >= 0)
                nodes = nodes[active_idx]
                weights = sums[tree_id].take(active_idx, axis=1)
                for candidate_idx, feature in enumerate(features.T):
                    histogram_idx = nodes * MAX_BINS + bins.take(
                        active_idx * width + feature[nodes]
                    )
                    for power, values in enumerate(weights):
                        bin_sums = np.bincount(
                            histogram_idx, values, len(features) * MAX_BINS
                        )
                        histograms[tree_id][
                            :, candidate_idx, :, power
                        ] += bin_sums.reshape(-1, MAX_BINS)
    for tree_id, histogram in histograms.items():
        yield {"tree": [tree_id], "sums": [histogram.tobytes()]}


def best_splits(parts: pa.Table, tried: dict[int, np.ndarray]) -> Columns:
    """Return the best split and child statistics per frontier node of one tree. Feature -1 means no useful split."""
    tree_id = parts["tree"][0].as_py()
    features = tried[tree_id]
    nodes = np.arange(len(tried[tree_id]))
    histogram = sum(np.frombuffer(part.as_buffer()) for part in parts["sums"])
    left_stats = histogram.reshape(*features.shape, MAX_BINS, 3).cumsum(axis=2)
    child_stats = np.stack(
        [left_stats, left_stats[:, :, -1:] - left_stats], axis=3
    ).reshape(len(nodes), -1, 2, 3)
    counts = child_stats[..., 0]
    means = child_stats[..., 1] / np.maximum(counts, 1)
    gains = (
        counts.prod(axis=2)
        / np.maximum(counts.sum(axis=2), 1)
        * (means[..., 0] - means[..., 1]) ** 2
    )
    # Compare in single precision so that summation order does not break ties between equal splits.
    best_idx = gains.astype(np.float32).argmax(axis=1)
    best_stats = child_stats[nodes, best_idx]
    has_gain = gains[nodes, best_idx] > _GAIN_TOLERANCE * best_stats[..., 2].sum(axis=1)
    return {
        "tree": np.full(len(nodes), tree_id),
        "node": nodes,
        "feature": np.where(has_gain, features[nodes, best_idx // MAX_BINS], -1),
        "last_bin": best_idx % MAX_BINS,
        "sides": [pair.tobytes() for pair in best_stats],
    }


def _grown(
    cells: DataFrame, width: int, depth: int, trees: int, seed: int
) -> list[Tree]:
    rng = np.random.default_rng(seed % 2**64)
    features_per_node = math.ceil(width / 3) if trees > 1 else width
    forest = [Tree() for _ in range(trees)]
    frontier_sizes = dict.fromkeys(range(trees), 1)
    for _ in range(max(depth, 1)):
        candidates = {
            tree_id: rng.random((count, width)).argsort(axis=1)[:, :features_per_node]
            for tree_id, count in frontier_sizes.items()
            if count
        }
        if not candidates:
            break
        histograms = map_batches(
            cells,
            partial(sum_bins, forest=forest, tried=candidates, width=width),
            "tree int, sums binary",
        )
        level_splits = (
            map_groups(
                histograms,
                ["tree"],
                partial(best_splits, tried=candidates),
                _SPLIT_SCHEMA,
            )
            .toArrow()
            .to_pandas()
        )
        for tree_id, splits in level_splits.sort_values("node").groupby("tree"):
            child_stats = np.frombuffer(b"".join(splits.sides)).reshape(-1, 2, 3)
            frontier_sizes[tree_id] = forest[tree_id].split_last(
                splits.feature.to_numpy(), splits.last_bin.to_numpy(), child_stats
            )
    return forest


def _compute_bin_thresholds(
    rows: DataFrame, features: Sequence[str]
) -> tuple[int, list[np.ndarray]]:
    """Return the row count and each feature's thresholds for at most ``MAX_BINS`` roughly equal-frequency bins.

    All rows are counted into buckets 0.001 wide on an asinh scale, so the bucket count does not grow with the rows.
    """
    values = rows.selectExpr(
        f"posexplode(array({', '.join(features)})) AS (feature, value)"
    )
    bucket_stats = aggregate(
        aggregate(values, "feature", "value", copies="count(*)"),
        "feature",
        "floor(asinh(value) * 1000)",
        least="min(value)",
        greatest="max(value)",
        copies="sum(copies)",
    )
    histogram = bucket_stats.toArrow().to_pandas()
    thresholds = []
    if histogram.empty or not np.isfinite(histogram[["least", "greatest"]]).all(
        axis=None
    ):
        raise ValueError(
            "A forest needs rows, and a finite number for each of their features"
        )
    for _, buckets in histogram.sort_values("least").groupby("feature"):
        midpoints = (
            buckets.greatest.to_numpy()[:-1] + buckets.least.to_numpy()[1:]
        ) / 2
        if len(midpoints) >= MAX_BINS:
            cdf = buckets.copies.to_numpy().cumsum()[:-1] / buckets.copies.sum()
            midpoints = midpoints[
                np.unique(
                    [np.abs(cdf - i / MAX_BINS).argmin() for i in range(1, MAX_BINS)]
                )
            ]
        thresholds.append(midpoints)
    return int(histogram.copies.sum()) // len(features), thresholds
