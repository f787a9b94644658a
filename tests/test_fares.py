import math
from datetime import datetime
from functools import partial

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from meterlake import prepare
from meterlake.errors import MissingInputError, NotEnoughTripsError
from meterlake.jobs.modelling import retrain_fare_model
from meterlake.models import baselines, fares
from meterlake.models.fares import FEATURES, LABEL, FareModel
from meterlake.plans import fares as queries
from meterlake.schema import FEED_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.tables import enriched_trips, table_path
from meterlake.streaming import scoring
from meterlake.streaming.runner import StreamJob, finish, read_message_stream
from tests.comparison import assert_same_rows
from tests.records import make_df, make_message, make_trip, values


@pytest.fixture(scope="module")
def evaluation(spark, medium_tables):
    return fares.evaluate_fare_model(enriched_trips(spark, medium_tables))


@pytest.fixture(scope="module")
def split(spark, medium_tables):
    return fares.split_cohort(enriched_trips(spark, medium_tables))


def test_split_preserves_cohort_rows_and_train_ratio_with_many_duplicates(spark):
    eligible = [
        make_trip(trip_id=n, total_amount=amount)
        for n, amount in enumerate([2.0, 200.0] * 200)
    ] + [make_trip()] * 600
    excluded = [
        make_trip(total_amount=1.99),
        make_trip(total_amount=200.01),
        make_trip(seconds=0.5, payment_type=None),
    ]
    split = fares.split_cohort(
        prepare(make_df(spark, [*eligible, *excluded, make_trip(payment_type=None)])),
        "trip_id",
    )
    assert_same_rows(
        split.rows.drop("split_name"),
        fares.build_fare_cohort(prepare(make_df(spark, eligible)), "trip_id"),
    )
    assert split.sizes == (split.train.count(), split.test.count(), 1)
    assert abs(split.sizes.train - 800) <= 2 * math.sqrt(1000)


def test_split_by_key_keeps_duplicates_together_regardless_of_row_order(spark):
    trips = prepare(make_df(spark, [make_trip(trip_id=n) for n in range(1000)]))
    original_split = fares.split_cohort(trips, "trip_id", by="trip_id")
    duplicated_split = fares.split_cohort(
        trips.union(trips).repartition(3), "trip_id", by="trip_id"
    )
    assert_same_rows(
        duplicated_split.rows, original_split.rows.union(original_split.rows)
    )
    assert abs(original_split.sizes.train - 800) <= 2 * math.sqrt(1000)


def test_forest_holdout_rmse_is_comparable_to_mllib(spark, evaluation, split):
    """Compare mean RMSE over several seeds, since each forest's RMSE varies by about 5% between seeds."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(split.train)
    test = assembler.transform(split.test)

    def compute_rmse_pair(seed):
        mllib_model = RandomForestRegressor(
            labelCol=LABEL, numTrees=30, maxDepth=8, seed=seed
        ).fit(train)
        mllib_rmse = RegressionEvaluator(labelCol=LABEL).evaluate(
            mllib_model.transform(test)
        )
        return (
            fares.fit_fare_model(split.train, seed=seed).score(split.test).rmse,
            mllib_rmse,
        )

    rmse, mllib_rmse = np.mean(
        run_concurrently(
            spark, [partial(compute_rmse_pair, seed) for seed in range(42, 47)]
        ),
        axis=0,
    )
    assert evaluation.scores.r2 >= 0.85 and rmse <= 1.03 * mllib_rmse


def fit_and_predict(spark, train_rows, test_rows=None):
    model = fares.fit_fare_model(
        fares.build_fare_cohort(prepare(make_df(spark, train_rows)))
    )
    cohort = fares.build_fare_cohort(prepare(make_df(spark, test_rows or train_rows)))
    return [row.prediction for row in model.predict(cohort).collect()]


@pytest.mark.parametrize("copies", [1, 500])
def test_predictions_stay_within_label_range_with_few_distinct_trips(spark, copies):
    predictions = fit_and_predict(
        spark, [make_trip(), make_trip(trip_distance=2.5, total_amount=16.0)] * copies
    )
    assert 15 <= min(predictions) <= max(predictions) <= 16
    assert copies == 1 or predictions[:2] == pytest.approx([15, 16], abs=0.5)


def test_stream_scoring_predicts_constant_fare_exactly(spark, tmp_path):
    model = fares.train_fare_model(
        prepare(make_df(spark, [make_trip(total_amount=2.5)] * 1000))
    )
    job = StreamJob(spark, str(tmp_path))
    make_df(spark, [make_message(1, "2023-02-01")], FEED_COLUMNS).write.parquet(
        job.path("landing")
    )
    finish(
        scoring.start_fare_scoring(
            read_message_stream(spark, job.path("landing")), job, model
        )
    )
    assert values(scoring.read_scored_trips(job), "prediction") == [2.5]


def test_predictions_increase_with_distance_for_long_trips(spark):
    def make_trip_with_distance(miles):
        return make_trip(
            seconds=60 * miles, trip_distance=float(miles), total_amount=2.0 * miles
        )

    predictions = fit_and_predict(
        spark,
        [make_trip_with_distance(miles) for miles in range(60, 101)] * 25,
        [
            make_trip_with_distance(62),
            make_trip_with_distance(80),
            make_trip_with_distance(98),
        ],
    )
    assert predictions[0] + 10 < predictions[1] < predictions[2] - 10


@pytest.mark.parametrize(
    "later_amount, winner", [(25.0, "retrained"), (15.0, "current")]
)
def test_retrained_model_is_promoted_only_if_better_on_holdout(
    spark, tmp_path, later_amount, winner
):
    trips = make_df(spark, [make_trip(trip_id=n) for n in range(200)])
    model_path = str(tmp_path / "fare_model")
    fares.train_fare_model(prepare(trips)).save(model_path)
    train_messages = [
        make_message(n, "2023-02-01", trip_id=n, total_amount=25.0)
        for n in range(200, 400)
    ]
    holdout_messages = [
        make_message(0, "2023-02-06", trip_id=n, total_amount=later_amount)
        for n in (None, 7, 207, 500, 500)
    ]
    messages = make_df(spark, train_messages + holdout_messages, FEED_COLUMNS)
    comparison = retrain_fare_model(
        trips, messages, datetime(2023, 2, 6), str(tmp_path)
    )
    assert values(comparison, "model_name", "cohort_rows", "test_rows") == [
        ("current", 200, 3),
        ("retrained", 400, 3),
    ]
    serving_models = comparison.where("in_service").collect()
    assert [model.model_name for model in serving_models] == [winner]
    holdout_cohort = fares.build_fare_cohort(
        prepare(make_df(spark, holdout_messages, FEED_COLUMNS))
    )
    assert FareModel.load(spark, model_path).score(
        holdout_cohort
    ).rmse == pytest.approx(serving_models[0].rmse)


def test_scores_match_mllib_evaluator(evaluation, split):
    predictions = evaluation.model.predict(split.test)
    for name, score in evaluation.scores._asdict().items():
        assert score == pytest.approx(
            RegressionEvaluator(labelCol=LABEL, metricName=name).evaluate(predictions)
        )


def test_standalone_training_reproduces_evaluated_model(
    spark, evaluation, medium_tables
):
    model = fares.train_fare_model(enriched_trips(spark, medium_tables))
    assert model.importances() == pytest.approx(evaluation.model.importances())


def test_saved_model_stream_predictions_match_batch(
    spark, evaluation, small_tables, tmp_path
):
    job = StreamJob(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        FareModel.load(spark, job.path("model"))
    evaluation.model.save(job.path("model"))
    model = FareModel.load(spark, job.path("model"))
    for _ in range(2):
        finish(
            scoring.start_fare_scoring(
                read_message_stream(spark, table_path(small_tables, "trip_feed")),
                job,
                model,
            )
        )
    feed_cohort = fares.build_fare_cohort(
        enriched_trips(spark, small_tables, "trip_feed"), "message_id"
    )
    assert_same_rows(
        scoring.read_scored_trips(job), evaluation.model.predict(feed_cohort)
    )


def test_daily_error_metrics_match_pandas(spark, evaluation, odd_tables):
    feed_trips = enriched_trips(spark, odd_tables, "trip_feed")
    scored = evaluation.model.predict(
        fares.build_fare_cohort(feed_trips, "pickup_date")
    ).toPandas()
    daily_errors = fares.compute_daily_error(evaluation.model, feed_trips).collect()
    assert {day.pickup_date for day in daily_errors} == set(scored.pickup_date)
    for day in daily_errors:
        rows = scored[scored.pickup_date == day.pickup_date]
        errors = rows.prediction - rows[LABEL]
        expected = (
            len(rows),
            rows[LABEL].mean(),
            rows.prediction.mean(),
            (errors**2).mean() ** 0.5,
            errors.abs().mean(),
        )
        assert tuple(day)[1:] == pytest.approx(expected)


def test_only_holdout_trips_have_predictions(spark, odd_tables):
    rows = queries.fare_predictions(spark, odd_tables).toPandas()
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    assert train.prediction.isna().all() and len(train) + len(test) == len(rows)
    assert test.prediction.between(train[LABEL].min(), train[LABEL].max()).all()
    assert test.groupby(list(FEATURES)).prediction.nunique().max() == 1


def test_distance_and_duration_dominate_feature_importance(spark, small_tables):
    rows = queries.fare_feature_importance(spark, small_tables).collect()
    assert [(row.feature_no, row.feature) for row in rows] == list(
        enumerate(FEATURES, 1)
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows[0].importance + rows[1].importance >= 0.8


def test_tuning_selects_depth_with_lowest_rmse(spark, small_tables):
    shallow, deep = fares.tune_depth(
        enriched_trips(spark, small_tables), depths=(1, 6)
    ).collect()
    assert (shallow.chosen, deep.chosen) == (False, True)
    assert (
        deep.min_rmse <= deep.mean_rmse <= deep.max_rmse
        and deep.mean_rmse < shallow.mean_rmse
    )
    with pytest.raises(NotEnoughTripsError):
        fares.tune_depth(prepare(make_df(spark, [make_trip()] * 2)))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_linear_baseline_matches_least_squares_fit(spark, request, tables):
    trips = enriched_trips(spark, request.getfixturevalue(tables))
    cohort = fares.build_fare_cohort(trips).toPandas()
    design_matrix = np.column_stack([np.ones(len(cohort)), cohort[list(FEATURES)]])
    coefficients = np.linalg.lstsq(design_matrix, cohort[LABEL])[0]
    residuals = cohort[LABEL] - design_matrix @ coefficients
    metrics = (
        (residuals**2).mean() ** 0.5,
        residuals.abs().mean(),
        1 - (residuals**2).mean() / cohort[LABEL].var(ddof=0),
    )
    assert tuple(baselines.fit_linear_baseline(trips).first()) == pytest.approx(
        (len(cohort), *coefficients, *metrics), rel=1e-8
    )


def test_linear_baseline_handles_collinear_constant_and_empty_data(spark):
    def fit_baseline(rows):
        return baselines.fit_linear_baseline(prepare(make_df(spark, rows))).first()

    collinear = fit_baseline(
        make_trip(seconds=300 * n, trip_distance=n, total_amount=3 + 4.0 * n)
        for n in range(1, 9)
    )
    assert (collinear.rmse, collinear.r2, collinear.coef_hour) == pytest.approx(
        (0, 1, 0), abs=1e-9
    )
    constant = fit_baseline(
        make_trip(trip_distance=n, total_amount=10.1) for n in range(1, 8)
    )
    assert (constant.intercept, constant.r2) == (pytest.approx(10.1), None)
    assert tuple(fit_baseline([])) == (0, *[None] * 10)
