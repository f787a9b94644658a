"""Document quality scoring using ordinal regression with a cumulative logit link.

All grades share one weight per hashed text feature, and differ only in their ordered thresholds:
P(grade > k) = sigmoid(dot(features, weights) - threshold k). The features are words, word shapes
and shape bigrams, each weighted by the square root of its relative frequency in the text.
"""

import json
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from meterlake.llm.tasks import Columns, annotate, scratch_tables
from meterlake.llm.training import labelled_sample
from meterlake.llm.words import WHITESPACE, Words, mix64, run_starts
from meterlake.operators.frames import fresh_name
from meterlake.sources.files import Location

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 8000
MAX_TRAINING_ENTRIES = 6_000_000

_MAX_SHAPE_LENGTH = 12


def _byte_class(byte: int) -> int:
    char = chr(byte)
    return ord(
        "a"
        if byte >= 0x80 or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )


_BYTE_CLASSES = np.array(list(map(_byte_class, range(256))), np.uint64)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` and must not be empty."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.bounds)) * self.values,
            1 << FEATURE_BITS,
        )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with ascending ``grades``, ascending ``thresholds`` between them, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, min_grade: int) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

        Both depend only on the text. Null text is scored as empty text, using only its length feature (0 words).
        """
        return self._scored(docs, min_grade, "expected_grade", "tail_probability")

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows whose tail probability is at least ``min_probability``, with their original columns."""
        expected_col, tail_col = map(fresh_name, ("expected", "tail"))
        return (
            self._scored(docs, min_grade, expected_col, tail_col)
            .filter(col(tail_col) >= min_probability)
            .drop(expected_col, tail_col)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        return np.diff(
            _cumulative_probabilities(
                self.thresholds, hashed_features(texts).times(self.weights)
            ),
            axis=1,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        Location(spark, path).write_text(
            json.dumps({name: values.tolist() for name, values in vars(self).items()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(
            **{
                name: np.array(values)
                for name, values in json.loads(
                    Location(spark, path).read_text()
                ).items()
            }
        )

    def _scored(
        self, docs: DataFrame, min_grade: int, expected_col: str, tail_col: str
    ) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts):
            probs = broadcast_model.value.probabilities(texts)
            grades = broadcast_model.value.grades
            tail_probs = probs[:, grades >= min_grade].sum(axis=1)
            return {
                expected_col: (probs * grades).sum(axis=1),
                tail_col: tail_probs.clip(0, 1),
            }

        return annotate(docs, score_batch, f"{expected_col} double, {tail_col} double")


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_entries: int = MAX_TRAINING_ENTRIES,
    penalty: float = 0.01,
    iterations: int = 60,
) -> QualityModel:
    """Fit a quality model to ``ratings`` (``doc_id``, an integer ``grade``; higher is better).

    Executors hash the features of at most ``max_training_rows`` sampled, rated documents. The weights
    are fitted on the driver, so the sample is reduced further if it has more than
    ``max_training_entries`` non-zero features in total. Null grades are ignored. With only one distinct
    grade the model always predicts that grade, and with none it predicts grade 0.
    """
    sample = labelled_sample(docs, ratings, "grade", max_training_rows).withColumn(
        "rank", xxhash64("text")
    )
    with scratch_tables() as store:
        hashed = store(
            annotate(
                sample, _feature_lists, "columns array<int>, values array<float>"
            ).drop("text")
        )
        sizes = (
            hashed.groupBy("rank").agg(F.sum(size("columns"))).toArrow().sort_by("rank")
        )
        excess_ranks = sizes["rank"].filter(
            np.cumsum(sizes[1].to_numpy()) > max_training_entries
        )
        table = hashed.filter(
            col("rank") < excess_ranks[0].as_py() if len(excess_ranks) else lit(True)
        ).toArrow()
    table = table.sort_by([("rank", "ascending"), ("label", "ascending")])
    grades, grade_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            np.array([grades.sum()]), np.empty(0), np.zeros(1 << FEATURE_BITS)
        )

    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    features = SparseRows(
        columns.offsets.to_numpy(),
        columns.flatten().to_numpy().astype(int),
        values.flatten().to_numpy(),
    )
    initial_params = np.zeros((1 << FEATURE_BITS) + len(grades) - 1)
    fitted = _minimise(
        lambda params: ordinal_loss(params, features, grade_indices, penalty),
        initial_params,
        iterations,
    )
    return QualityModel(
        grades,
        _decode_thresholds(fitted[1 << FEATURE_BITS :]),
        fitted[: 1 << FEATURE_BITS],
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Build a sparse matrix of hashed features with one row per text.

    A word's shape encodes its length, the classes of its first and last bytes, and whether it repeats
    the previous word.
    """
    words = Words(texts, WHITESPACE)
    data = np.frombuffer(words.data, np.uint8)
    first_word_indices = words.bounds[:-1][words.counts > 0]
    is_repeat = ~run_starts(words.hashes)
    is_repeat[first_word_indices] = False
    shapes = (
        np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64)
        << np.uint64(17)
        | is_repeat
    )
    shapes |= _BYTE_CLASSES[data[words.starts]] << np.uint64(9) | _BYTE_CLASSES[
        data[words.ends - 1]
    ] << np.uint64(1)
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[first_word_indices] = 1
    length_hashes = mix64(~np.log2(words.counts + 1).astype(np.uint64))

    hashes = np.concatenate(
        [
            words.hashes,
            mix64(shapes),
            mix64(prev_shapes << np.uint64(32) | shapes),
            length_hashes,
        ]
    )
    text_indices = np.concatenate([words.owners] * 3 + [np.arange(len(texts))])
    flat_indices = np.sort(
        text_indices << FEATURE_BITS
        | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    )
    starts = np.flatnonzero(run_starts(flat_indices))
    rows = flat_indices[starts] >> FEATURE_BITS
    columns = flat_indices[starts] & (1 << FEATURE_BITS) - 1
    frequencies = np.diff(starts, append=len(flat_indices)) / (words.counts + 1)[rows]
    return SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)), columns, np.sqrt(frequencies)
    )


def ordinal_loss(
    params: np.ndarray, features: SparseRows, grade_indices: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold, and the logarithms of the gaps between
    consecutive thresholds. This parameterisation keeps the thresholds ordered.
    """
    weights, threshold_params = np.split(params, [1 << FEATURE_BITS])
    cdf = _cumulative_probabilities(
        _decode_thresholds(threshold_params), features.times(weights)
    )
    rows = np.arange(len(grade_indices))
    cdf_lower = cdf[rows, grade_indices]
    cdf_upper = cdf[rows, grade_indices + 1]
    likelihood = np.maximum(cdf_upper - cdf_lower, 1e-15)
    grad_lower = cdf_lower * (1 - cdf_lower) / likelihood
    grad_upper = -cdf_upper * (1 - cdf_upper) / likelihood

    n_grades = len(threshold_params) + 1
    grad_thresholds = (
        np.bincount(grade_indices, grad_lower, n_grades)[1:]
        + np.bincount(grade_indices, grad_upper, n_grades)[:-1]
    )
    grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1], np.exp(threshold_params[1:])]
    )
    grad_weights = penalty * weights - features.transposed_times(
        grad_lower + grad_upper
    )
    return penalty / 2 * _dot(weights, weights) - np.log(
        likelihood
    ).sum(), np.concatenate([grad_weights, grad_threshold_params])


def _feature_lists(texts: pa.Array) -> Columns:
    features = hashed_features(texts)
    lists = (
        pa.ListArray.from_arrays(features.bounds, array)
        for array in (features.columns, features.values.astype(np.float32))
    )
    return dict(zip(("columns", "values"), lists))


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _cumulative_probabilities(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return one CDF row per score: 0, then P(grade <= k) for each grade except the highest, then 1."""
    return 0.5 + 0.5 * np.tanh(
        (np.concatenate([[-np.inf], thresholds, [np.inf]]) - scores[:, None]) / 2
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("i,i", left, right)


def _minimise(objective: Callable, params: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= history[-1][2] / _dot(history[-1][1], history[-1][1])
        else:
            direction /= max(np.sqrt(_dot(gradient, gradient)), 1)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step

        for _ in range(20):
            new_loss, new_gradient = objective(params + direction)
            if new_loss < loss + 1e-4 * _dot(gradient, direction):
                break
            direction /= 2
        else:
            return params
        if (curvature := _dot(direction, new_gradient - gradient)) > 1e-12:
            history.append((direction, new_gradient - gradient, curvature))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
