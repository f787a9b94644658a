import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meterlake.functions.csv_text import split_fields
from meterlake.functions.numbers import (
    exact_sum,
    percentage,
    round_hundredths,
    round_total,
    rounded_ratio,
)
from meterlake.functions.sql_text import literal
from meterlake.functions.times import (
    ntz_to_utc,
    parse_timestamp_ntz,
    utc_to_ntz,
    whole_seconds,
)
from tests.records import make_df


def evaluate(spark, expression, inputs, sql_type):
    df = make_df(spark, ({"x": value} for value in inputs), {"x": sql_type})
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_rounding_matches_decimal_half_up_at_and_near_ties(spark):
    ties = [
        thousandths / 1000
        for start in (5, 499_005, 98_765_432_005)
        for thousandths in range(start, start + 9000, 10)
    ]
    numbers = [
        0.0,
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (0, math.inf)
        ),
    ]
    numbers += [cents / 100 for cents in range(3000)] + [
        cents / 7 for cents in range(3000)
    ]
    expected = [
        float(Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in numbers
    ]
    assert evaluate(spark, round_hundredths("x"), numbers, "double") == expected


@pytest.mark.parametrize("places", [2, 3, 12, 17])
def test_exact_sum_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    numbers = [round(rng.uniform(-500, 500), places) for _ in range(5000)]
    assert evaluate(spark, exact_sum("x"), [*numbers, None], "double") == [
        sum(Decimal(repr(x)) for x in numbers)
    ]


def test_sums_and_means_round_half_up(spark):
    assert evaluate(spark, round_total(exact_sum("x")), [1.0, 0.005], "double") == [
        1.01
    ]
    assert evaluate(
        spark, rounded_ratio(exact_sum("x"), "count(*)"), [1.0, 1.01], "double"
    ) == [1.01]


def test_sum_just_below_tie_rounds_down(spark):
    assert evaluate(
        spark, round_total(exact_sum("x")), [10.004999999999999], "double"
    ) == [10.0]


def test_mean_just_below_tie_rounds_down_for_large_counts(spark):
    assert evaluate(
        spark, rounded_ratio("4019999999999.99", "x"), [4 * 10**12], "bigint"
    ) == [1.0]


def test_percentage(spark):
    assert evaluate(spark, percentage("1", "x", places=1), [16, 3, 1, 0], "bigint") == [
        6.3,
        33.3,
        100.0,
        None,
    ]


def test_timestamp_ntz_conversions_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 58, 100000),
    ]
    epoch_seconds = [
        math.floor((timestamp - datetime(1970, 1, 1)).total_seconds())
        for timestamp in timestamps
    ]
    assert (
        evaluate(spark, f"unix_seconds({ntz_to_utc('x')})", timestamps, "timestamp_ntz")
        == epoch_seconds
    )
    assert (
        evaluate(spark, whole_seconds("x"), timestamps, "timestamp_ntz")
        == epoch_seconds
    )
    assert (
        evaluate(spark, utc_to_ntz(ntz_to_utc("x")), timestamps, "timestamp_ntz")
        == timestamps
    )


def test_parses_all_supported_timestamp_formats(spark):
    texts = [
        "2018-06-03 09:05:01",
        "2018-6-3T9:5:1",
        "  2018-06-03 09:05:01 ",
        "2018-06-03 09:05:01.000000009",
    ]
    assert set(evaluate(spark, parse_timestamp_ntz("x"), texts, "string")) == {
        datetime(2018, 6, 3, 9, 5, 1)
    }


def test_incomplete_or_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "2018",
        "2018-06-03",
        "now",
        "2018-06-31 09:00:00",
        "2018-06-03 25:00:00",
        "0000-00-00 00:00:00",
    ]
    assert set(evaluate(spark, parse_timestamp_ntz("x"), texts, "string")) == {None}


def test_fields_split_at_unquoted_commas_only(spark):
    long_text = "x," * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c,': ["a,b", "", "c", ""],
        ',"say ""hi"", go"': ["", 'say ""hi"", go'],
        '"open,b': ['"open', "b"],
        f'"{long_text}",y': [long_text, "y"],
    }
    assert evaluate(spark, split_fields("x"), cases, "string") == list(cases.values())


def test_sql_literals_round_trip(spark):
    constants = [
        None,
        True,
        -3,
        0.1,
        -1e-300,
        math.inf,
        "it's \\ R² $1 ${spark.master}",
    ]
    constants += [date(2023, 1, 9), datetime(2023, 3, 12, 2, 30)]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
