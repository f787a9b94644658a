"""Predict a trip's total amount with a random forest fitted on the full training set."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MissingInputError, NotEnoughTripsError
from meterlake.functions.sql_text import case_when, literal, quoted
from meterlake.models.forest import train_forests
from meterlake.operators.frames import (
    aggregate,
    project,
    create_inline_table,
    with_columns,
)
from meterlake.session import run_concurrently
from meterlake.sources.files import Location
from meterlake.workspace import cache_for_training, materialize, temporary_table

logger = logging.getLogger(__name__)

# Random forest hyperparameters and train/test split settings.
SEED = 42
NUM_TREES = 30
MAX_DEPTH = 8
TRAIN_FRACTION = 0.8

# MLlib keeps one object per trip and scans them all for each tree level. Above this row count,
# enough trips share the same feature bins that pre-aggregating them is faster.
MAX_UNSUMMED_TRIPS = 500_000

# Feature columns, all treated as numeric, and the label column.
FEATURES = (
    "trip_distance",
    "trip_duration_min",
    "passenger_count",
    "pickup_hour",
    "pickup_weekday",
    "payment_type",
)
LABEL = "total_amount"

FARE_IN_RANGE = f"{LABEL} BETWEEN 2 AND 200"

# Aggregate expressions over the label and prediction columns. R squared is null if the label is constant.
METRIC_EXPRS = {
    "rmse": f"sqrt(avg(pow({LABEL} - prediction, 2)))",
    "mae": f"avg(abs({LABEL} - prediction))",
    "r2": f"IF(min({LABEL}) < max({LABEL}), 1 - avg(pow({LABEL} - prediction, 2)) / var_pop({LABEL}), NULL)",
}

# Markers stored alongside a saved model: the reason it was withdrawn, and pointers to its promoted versions.
_WITHDRAWN_MARKER = "_withdrawn"
_IN_SERVICE_MARKER = "_in_service"


class RegressionMetrics(NamedTuple):
    """Root mean squared error, mean absolute error and R squared; None where undefined."""

    rmse: float | None
    mae: float | None
    r2: float | None


class SplitSizes(NamedTuple):
    """Train and test row counts, plus the otherwise eligible trips skipped for a null payment code."""

    train: int = 0
    test: int = 0
    skipped: int = 0


@dataclass(frozen=True)
class FareSplit:
    """The cohort with a ``split_name`` column."""

    rows: DataFrame
    sizes: SplitSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'")


@dataclass(frozen=True)
class FareModel:
    """A fitted pipeline that assembles features, applies a random forest and clips its predictions."""

    fitted: PipelineModel

    def predict(self, cohort: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming cohort DataFrame."""
        return self.fitted.transform(cohort)

    def score(self, cohort: DataFrame) -> RegressionMetrics:
        """Compute RMSE, MAE and R squared in a single pass."""
        return RegressionMetrics(
            *aggregate(self.predict(cohort), **METRIC_EXPRS).first()
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared error reduction across tree splits."""
        assembler, forest, *_ = self.fitted.stages
        return dict(
            zip(assembler.getInputCols(), forest.featureImportances.toArray().tolist())
        )

    def save(self, path: str) -> None:
        """Save the model, overwriting anything at ``path``."""
        self.fitted.write().overwrite().save(path)

    def put_in_service(self, spark: SparkSession, path: str) -> None:
        """Atomically promote this model to the version ``load`` returns for ``path``, retaining earlier versions."""
        model_dir = Location(spark, path)
        version = f"version-{uuid.uuid4().hex}"
        self.save((model_dir / version).path)
        (
            model_dir
            / _IN_SERVICE_MARKER
            / f"{len((model_dir / _IN_SERVICE_MARKER).names()):06}"
        ).publish_text(version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        model_dir = Location(spark, path)
        if not model_dir.exists():
            raise MissingInputError(f"No fare model is saved at {path}")
        if (model_dir / _WITHDRAWN_MARKER).exists():
            raise MissingInputError(
                f"The fare model at {path} is withdrawn: {(model_dir / _WITHDRAWN_MARKER).read_text()}"
            )
        if version_pointers := (model_dir / _IN_SERVICE_MARKER).names():
            model_dir /= (
                model_dir / _IN_SERVICE_MARKER / version_pointers[-1]
            ).read_text()
        return cls(PipelineModel.load(model_dir.path))

    @staticmethod
    def withdraw(spark: SparkSession, path: str, reason: str) -> None:
        """Mark the model at ``path`` as withdrawn, so that ``load`` fails until another is saved there."""
        if (model_dir := Location(spark, path)).exists():
            (model_dir / _WITHDRAWN_MARKER).write_text(reason)


class Evaluation(NamedTuple):
    """A trained model with its split sizes and test set metrics."""

    sizes: SplitSizes
    model: FareModel
    scores: RegressionMetrics


def build_fare_cohort(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, features and label for trips with an in-range fare, positive duration and payment code."""
    return _select_candidate_trips(trips, *extra_cols).filter(
        "payment_type IS NOT NULL"
    )


def split_cohort(
    trips: DataFrame,
    *extra_cols: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    by: str | None = None,
) -> FareSplit:
    """Randomly split the cohort into training and test sets.

    If ``by`` names one of ``extra_cols``, the split uses a hash of that column instead. Rows with the same
    value then land in the same set, and assignments are stable when trips are added or reordered.

    The split is materialized to a table. If it were recomputed on each use, a lost executor or a
    different input partitioning could put a trip in both sets.
    """
    return _build_fare_split(
        materialize(
            _assign_splits(trips, extra_cols, train_fraction, seed, by), "fare-split"
        )
    )


def fit_fare_model(
    train: DataFrame,
    max_depth: int = MAX_DEPTH,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> FareModel:
    """Train a random forest on all the given cohort rows."""
    return _fit_forests(train, [max_depth], trees, seed)[0]


def train_fare_model(trips: DataFrame) -> FareModel:
    """Train on the same training split as ``evaluate_fare_model``, without scoring the test set."""
    return fit_fare_model(_assign_splits(trips).filter("split_name = 'train'"))


def evaluate_fare_model(trips: DataFrame) -> Evaluation:
    """Split the cohort, fit on the training set and evaluate on the test set."""
    with temporary_table(_assign_splits(trips)) as assignments:
        split = _build_fare_split(assignments)
        model = fit_fare_model(split.train)
        metrics = model.score(split.test)
    logger.info("Fare model: %s, feature importances %s", metrics, model.importances())
    return Evaluation(split.sizes, model, metrics)


def build_evaluation_table(spark: SparkSession, evaluation: Evaluation) -> DataFrame:
    """Return one row with the cohort size, split sizes and test set metrics."""
    sizes, _, metrics = evaluation
    schema = (
        "cohort_rows bigint, skipped_rows bigint, train_rows bigint, test_rows bigint,"
        " rmse double, mae double, r2 double"
    )
    return create_inline_table(
        spark,
        [(sizes.train + sizes.test, sizes.skipped, sizes.train, sizes.test, *metrics)],
        schema,
    )


def build_importance_table(spark: SparkSession, model: FareModel) -> DataFrame:
    """Return one row per feature with its importance, in model input order."""
    rows = [
        (feature, i, importance)
        for i, (feature, importance) in enumerate(model.importances().items(), 1)
    ]
    return create_inline_table(
        spark, rows, "feature string, feature_no int, importance double"
    )


def compute_daily_error(model: FareModel, trips: DataFrame) -> DataFrame:
    """Compute error metrics on new trips per pickup date. Rising errors indicate that the model needs retraining."""
    return aggregate(
        model.predict(build_fare_cohort(trips, "pickup_date")),
        "pickup_date",
        trip_count="count(*)",
        avg_fare=f"avg({LABEL})",
        avg_prediction="avg(prediction)",
        rmse=METRIC_EXPRS["rmse"],
        mae=METRIC_EXPRS["mae"],
    )


def tune_depth(
    trips: DataFrame,
    depths: Sequence[int] = (4, 8, 10),
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate each tree depth on the same folds and flag the one with the lowest mean RMSE."""
    spark = trips.sparkSession
    fold_expr = f"int(rand({literal(seed)}) * {literal(folds)})"
    with temporary_table(
        with_columns(build_fare_cohort(trips), fold=fold_expr)
    ) as cohort:
        fold_sizes = dict(cohort.groupBy("fold").count().collect())
        if len(fold_sizes) < folds:
            raise NotEnoughTripsError(f"Too few trips to fill {folds} folds")
        rmse_by_fold = run_concurrently(
            spark,
            [
                partial(_compute_fold_rmse, cohort, fold, depths, seed)
                for fold in range(folds)
            ],
        )
    rmse_by_depth = dict(zip(depths, zip(*rmse_by_fold)))
    best_depth = min(depths, key=lambda depth: (fmean(rmse_by_depth[depth]), depth))
    rows = [
        (
            depth,
            sum(fold_sizes.values()),
            fmean(rmse),
            min(rmse),
            max(rmse),
            depth == best_depth,
        )
        for depth, rmse in rmse_by_depth.items()
    ]
    schema = "max_depth int, cohort_rows bigint, mean_rmse double, min_rmse double, max_rmse double, chosen boolean"
    return create_inline_table(spark, rows, schema)


def _select_candidate_trips(trips: DataFrame, *extra_cols: str) -> DataFrame:
    return project(
        trips.filter(f"{FARE_IN_RANGE} AND trip_duration_min > 0"),
        *map(quoted, extra_cols),
        *FEATURES,
        LABEL,
    )


def _assign_splits(
    trips: DataFrame,
    extra_cols: Sequence[str] = (),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    by: str | None = None,
) -> DataFrame:
    uniform_expr = (
        f"xxhash64({literal(seed)}, {quoted(by)}) / pow(2, 64) + 0.5D"
        if by
        else f"rand({literal(seed)})"
    )
    conditions = {
        "skipped": "payment_type IS NULL",
        "train": f"{uniform_expr} < {literal(train_fraction)}",
    }
    return with_columns(
        _select_candidate_trips(trips, *extra_cols),
        split_name=case_when(conditions, otherwise="test"),
    )


def _build_fare_split(assignments: DataFrame) -> FareSplit:
    sizes = SplitSizes(**dict(assignments.groupBy("split_name").count().collect()))
    logger.info(
        "Fare cohort: %d training trips, %d test trips, %d skipped for lack of a payment code",
        *sizes,
    )
    return FareSplit(assignments.filter("split_name != 'skipped'"), sizes)


def _compute_fold_rmse(
    cohort: DataFrame, fold: int, depths: Sequence[int], seed: int
) -> list[float]:
    models = _fit_forests(cohort.filter(f"fold != {fold}"), depths, NUM_TREES, seed)
    return [model.score(cohort.filter(f"fold = {fold}")).rmse for model in models]


def _fit_forests(
    train: DataFrame, depths: Sequence[int], trees: int, seed: int
) -> list[FareModel]:
    trips = train.select(*FEATURES, LABEL)
    count, min_fare, max_fare = aggregate(
        trips, trips="count(*)", least=f"min({LABEL})", greatest=f"max({LABEL})"
    ).first()
    if min_fare is None:
        raise NotEnoughTripsError("No trip qualifies for the model to learn from")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if count > MAX_UNSUMMED_TRIPS:
        forests = train_forests(trips, FEATURES, LABEL, depths, trees, seed)
    else:
        make_regressor = partial(
            RandomForestRegressor, labelCol=LABEL, numTrees=trees, seed=seed
        )
        with cache_for_training(trips) as cached_trips:
            tasks = [
                partial(
                    make_regressor(maxDepth=depth).fit,
                    assembler.transform(cached_trips),
                )
                for depth in depths
            ]
            forests = run_concurrently(train.sparkSession, tasks)
    # Clip to the training fare range: with very few trips, a tree may get an empty bootstrap sample and predict 0.
    clip_expr = f"least(greatest(vote, {literal(min_fare)}), {literal(max_fare)})"
    clipper = SQLTransformer(
        statement=f"SELECT * EXCEPT (features, vote), {clip_expr} AS prediction FROM __THIS__"
    )
    return [
        FareModel(PipelineModel([assembler, forest.setPredictionCol("vote"), clipper]))
        for forest in forests
    ]
