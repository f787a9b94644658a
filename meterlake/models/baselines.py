"""Simple, reproducible fare baselines for benchmarking the random forest."""

from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from meterlake.functions.numbers import linear_combination
from meterlake.functions.sql_text import literal
from meterlake.models.fares import (
    METRIC_EXPRS,
    FEATURES,
    LABEL,
    FARE_IN_RANGE,
    build_fare_cohort,
)
from meterlake.models.scaling import Scaling
from meterlake.operators.frames import (
    aggregate,
    project,
    create_inline_table,
    with_columns,
)
from meterlake.operators.joins import LookupTable
from meterlake.schema import ROUTE_COLUMNS
from meterlake.workspace import materialize

VARIABLES = (*FEATURES, LABEL)
COEFFICIENT_COLUMNS = (
    "coef_distance",
    "coef_duration",
    "coef_passengers",
    "coef_hour",
    "coef_weekday",
    "coef_payment",
)

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def compute_feature_correlations(trips: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the fare features and label; null if either variable is constant."""
    scaling, corr = _compute_correlation_matrix(build_fare_cohort(trips))
    rows = [
        (
            VARIABLES[a],
            VARIABLES[b],
            scaling.rows,
            corr[a, b] if corr[a, a] and corr[b, b] else None,
        )
        for a, b in combinations(range(len(VARIABLES)), 2)
    ]
    schema = (
        "variable_a string, variable_b string, cohort_rows bigint, correlation double"
    )
    return create_inline_table(trips.sparkSession, rows, schema)


def fit_linear_baseline(trips: DataFrame) -> DataFrame:
    """Fit a least-squares fare model on the whole cohort and return its coefficients and error metrics.

    The normal equations are solved in standardised units, where they reduce to the correlation matrix.
    Collinear features get the minimum-norm solution, and a constant feature gets coefficient 0.
    """
    cohort = build_fare_cohort(trips)
    scaling, corr = _compute_correlation_matrix(cohort)
    standardised_coefs = np.linalg.lstsq(
        corr[:-1, :-1], corr[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
    )[0]
    *feature_means, label_mean = scaling.means
    *feature_stds, label_std = scaling.deviations
    coefs = [
        coef * label_std / std if std else 0.0
        for coef, std in zip(standardised_coefs, feature_stds)
    ]
    intercept = label_mean - np.dot(coefs, feature_means)
    model_params = {"intercept": intercept, **dict(zip(COEFFICIENT_COLUMNS, coefs))}
    predictions = with_columns(
        cohort, prediction=linear_combination(FEATURES, coefs, intercept)
    )
    return aggregate(
        predictions,
        cohort_rows="count(*)",
        **{
            name: f"IF(count(*) > 0, {literal(value)}, NULL)"
            for name, value in model_params.items()
        },
        **METRIC_EXPRS,
    )


def evaluate_route_baseline(history: DataFrame, test_trips: DataFrame) -> DataFrame:
    """Predict in-range test fares with their route's mean in ``history`` and return error metrics per trip type.

    Trips with a missing or unseen route fall back to the overall mean.
    """
    stats = aggregate(
        history.filter(FARE_IN_RANGE),
        *ROUTE_COLUMNS,
        route_trips="count(*)",
        route_mean=f"avg({LABEL})",
    )
    route_fares = materialize(stats, "route-fares")
    overall_mean = route_fares.selectExpr(
        "sum(route_mean * route_trips) / sum(route_trips)"
    ).first()[0]
    trips = project(
        test_trips.filter(FARE_IN_RANGE),
        *ROUTE_COLUMNS,
        "trip_type",
        "pickup_datetime",
        LABEL,
    )
    joined = LookupTable(route_fares, list(ROUTE_COLUMNS)).join(
        trips, trips.pickup_datetime
    )
    return aggregate(
        with_columns(
            joined, prediction=f"coalesce(route_mean, {literal(overall_mean)})"
        ),
        "trip_type",
        trip_count="count(*)",
        fallback_count="count_if(route_mean IS NULL)",
        **METRIC_EXPRS,
    )


def _compute_correlation_matrix(cohort: DataFrame) -> tuple[Scaling, np.ndarray]:
    """Compute scaling statistics and correlations in one pass; a constant variable's row and column are 0.

    Values are shifted by the first row. This avoids catastrophic cancellation in the sums of products
    and makes those sums exactly 0 for a constant variable.
    """
    shift = cohort.first() or dict.fromkeys(VARIABLES, 0)
    terms = {
        "one": "1D",
        **{name: f"{name} - {literal(float(shift[name]))}" for name in VARIABLES},
    }
    pairs = combinations_with_replacement(terms, 2)
    sums = (
        project(cohort, **terms)
        .selectExpr(*(f"coalesce(sum({a} * {b}), 0D)" for a, b in pairs))
        .first()
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[np.triu_indices(len(terms))] = sums
    gram += np.triu(gram, 1).T

    row_count = int(gram[0, 0])
    shifted_means = gram[0, 1:] / max(row_count, 1)
    covariances = (
        gram[1:, 1:] - row_count * np.outer(shifted_means, shifted_means)
    ) / max(row_count - 1, 1)
    stds = np.sqrt(np.diag(covariances))
    divisors = np.where(stds > 0, stds, 1)
    means = [
        shift[name] + shifted_mean
        for name, shifted_mean in zip(VARIABLES, shifted_means)
    ]
    scaling = Scaling(list(VARIABLES), row_count, means, stds.tolist())
    return scaling, np.clip(covariances / np.outer(divisors, divisors), -1, 1)
