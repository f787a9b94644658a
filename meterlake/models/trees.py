"""Regression trees over binned features, with conversion to MLlib for inference and persistence."""

import json
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.operators.frames import create_inline_table
from meterlake.sources.files import Location, StagingFolder
from meterlake.workspace import get_shared_dir

_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_LEAF_BIN_SENTINEL = np.iinfo(np.int64).max


class Tree:
    """A regression tree stored as arrays of nodes in level order.

    Rows whose ``feature`` bin exceeds ``last_bin`` go to the right child, ``left + 1``. A leaf points to itself.
    ``sums`` holds each node's row count, label sum and sum of squared labels.
    """

    def __init__(self):
        self.feature = np.array([0])
        self.last_bin = np.array([_LEAF_BIN_SENTINEL])
        self.left = np.array([0])
        self.sums, self.depth = np.zeros((1, 3)), 0

    def __len__(self) -> int:
        return len(self.left)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of binned features."""
        nodes = np.zeros(len(bins), np.int64)
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                bins.take(row_offsets + self.feature[nodes]) > self.last_bin[nodes]
            )
        return nodes

    def split_last(
        self, features: np.ndarray, last_bins: np.ndarray, child_sums: np.ndarray
    ) -> int:
        """Split the deepest level's nodes, skipping those with feature -1, and return the number of new nodes."""
        num_nodes = len(self)
        level_start = len(self) - len(features)
        split_indices = np.flatnonzero(features >= 0)
        self.sums[level_start:] = child_sums.sum(axis=1)
        (
            self.feature[level_start + split_indices],
            self.last_bin[level_start + split_indices],
        ) = (features[split_indices], last_bins[split_indices])
        children = np.arange(num_nodes, num_nodes + 2 * len(split_indices))
        self.left[level_start + split_indices] = children[::2]
        self.feature = np.append(self.feature, np.zeros_like(children))
        self.last_bin = np.append(
            self.last_bin, np.full_like(children, _LEAF_BIN_SENTINEL)
        )
        self.left = np.append(self.left, children)
        self.sums = np.vstack([self.sums, child_sums[split_indices].reshape(-1, 3)])
        self.depth += 1
        return len(children)


def to_mllib_model(
    spark: SparkSession,
    forest: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    max_depth: int,
) -> RandomForestRegressionModel:
    """Convert the trees to an MLlib random forest, truncated at ``max_depth``.

    MLlib can only load such a model from its saved format, so it is written to a staging folder first.
    """
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(forest)
        for node in _serialize_nodes(tree, thresholds, max_depth)
    ]

    def build_metadata(
        class_name: str, extra_params: dict, **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {
            "paramMap": {"impurity": "variance", "maxDepth": max_depth, **extra_params},
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                **header,
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                **params,
                **extra_metadata,
            }
        )

    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for tree_id in range(len(forest))
    ]
    forest_params = {"numTrees": len(forest)}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=len(thresholds),
        **forest_params,
    )
    tables = {
        "data": spark.createDataFrame(
            pa.Table.from_pylist(
                nodes, to_arrow_schema(StructType.fromDDL(_NODE_DATA_SCHEMA))
            )
        ),
        "treesMetadata": create_inline_table(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ).coalesce(1),
    }
    staging_dir = StagingFolder(Location(spark, get_shared_dir(spark)))
    try:
        create_inline_table(spark, [(forest_metadata,)], "value string").write.text(
            (staging_dir / "metadata").path
        )
        for name, table in tables.items():
            table.write.parquet((staging_dir / name).path)
        return RandomForestRegressionModel.load(staging_dir.path)
    finally:
        staging_dir.remove()


def _serialize_nodes(
    tree: Tree, thresholds: Sequence[np.ndarray], max_depth: int
) -> list[dict]:
    """Return MLlib node records down to ``max_depth``, with IDs assigned in pre-order."""
    counts = np.maximum(tree.sums[:, 0], 1)
    means = tree.sums[:, 1] / counts
    variances = np.maximum(tree.sums[:, 2] / counts - means**2, 0)
    records = []

    def visit(node: int, level: int) -> int:
        left = tree.left[node]
        feature = tree.feature[node]
        record = {
            "id": len(records),
            "prediction": means[node],
            "impurity": variances[node],
            "impurityStats": tree.sums[node].tolist(),
            "rawCount": int(tree.sums[node, 0]),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": {
                "featureIndex": -1,
                "leftCategoriesOrThreshold": [],
                "numCategories": -1,
            },
        }
        records.append(record)
        if level < max_depth and left != node:
            threshold = thresholds[feature][tree.last_bin[node]]
            record["split"] |= {
                "featureIndex": int(feature),
                "leftCategoriesOrThreshold": [threshold],
            }
            record["gain"] = (
                counts[left]
                * counts[left + 1]
                * ((means[left] - means[left + 1]) / counts[node]) ** 2
            )
            record["leftChild"], record["rightChild"] = visit(left, level + 1), visit(
                left + 1, level + 1
            )
        return record["id"]

    visit(0, 0)
    return records
