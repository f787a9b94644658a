"""Tests for the random forest trained on per-cell aggregates, which is used for large cohorts."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from meterlake import prepare
from meterlake.models import fares, forest
from meterlake.sources.tables import enriched_trips
from tests.comparison import assert_same_rows
from tests.records import make_df, make_trip, values


@pytest.fixture
def summed(monkeypatch):
    """Force aggregated training for every cohort and fail if a row-level MLlib forest is fitted."""
    monkeypatch.setattr(fares, "MAX_UNSUMMED_TRIPS", 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("The trips were not summed"),
    )


def test_tuning_trains_one_forest_per_fold(spark, small_tables, summed, monkeypatch):
    original_grow, depths = forest._grown, []
    monkeypatch.setattr(
        forest, "_grown", lambda *args: depths.append(args[2]) or original_grow(*args)
    )
    shallow, deep = fares.tune_depth(
        enriched_trips(spark, small_tables), depths=(1, 3)
    ).collect()
    assert depths == [3, 3, 3] and deep.chosen and deep.max_rmse < shallow.min_rmse


def test_trees_sample_from_all_rows_and_shallow_forest_is_truncated_deep_forest(spark):
    df = spark.range(40_000).selectExpr(
        "id % 4 AS x", "id % 5 AS y", "10 * (id % 4) + id % 5 AS label"
    )
    shallow, deep = forest.train_forests(
        df, ["x", "y"], "label", [1, 5], trees=1, seed=1
    )
    (standalone,) = forest.train_forests(df, ["x", "y"], "label", [1], trees=1, seed=1)
    assert (
        shallow.toDebugString.splitlines()[1:]
        == standalone.toDebugString.splitlines()[1:]
    )
    predictions = deep.transform(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
            df.distinct()
        )
    )
    np.testing.assert_allclose(
        *zip(*values(predictions, "prediction", "label")), atol=1e-9
    )
    assert deep.featureImportances.toArray() == pytest.approx(
        [125 / 127, 2 / 127], abs=0.002
    )


def test_aggregated_forest_is_comparable_to_row_level_forest(
    spark, medium_tables, monkeypatch, tmp_path
):
    split = fares.split_cohort(enriched_trips(spark, medium_tables))
    row_level_model = fares.fit_fare_model(split.train, trees=150)
    monkeypatch.setattr(fares, "MAX_UNSUMMED_TRIPS", 0)
    aggregated_model = fares.fit_fare_model(split.train, trees=150)
    assert aggregated_model.score(split.test) == pytest.approx(
        row_level_model.score(split.test), rel=0.1
    )
    assert aggregated_model.importances() == pytest.approx(
        row_level_model.importances(), abs=0.1
    )
    aggregated_model.save(str(tmp_path / "model"))
    loaded_model = fares.FareModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        loaded_model.predict(split.test), aggregated_model.predict(split.test)
    )


def test_duplicate_trips_are_distributed_across_tasks_and_predicted_exactly(
    spark, summed
):
    duplicates = spark.range(0, 4000, 1, 4).selectExpr("1D AS x", "2D AS label")
    cells = forest.map_batches(
        duplicates,
        lambda batch: forest.find_cells(batch, [np.array([])]),
        "cell long, lane int",
    )
    assert values(cells.distinct(), "cell", "lane") == [(0, lane) for lane in range(4)]
    cohort = fares.build_fare_cohort(
        prepare(make_df(spark, [make_trip(total_amount=2.5)] * 3))
    )
    assert (
        values(fares.fit_fare_model(cohort).predict(cohort), "prediction") == [2.5] * 3
    )
