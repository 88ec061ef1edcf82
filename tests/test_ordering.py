import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from sirengrid.operators.ordering import (
    histogram,
    quantile,
    with_running_totals,
    with_row_number,
)
from sirengrid.runtime import RANGE_LIMIT, create_small_dataframe
from tests.support import assert_same_rows, settings


@pytest.fixture(params=[2**30, 1000], ids=["one range", "many ranges"], autouse=True)
def range_size(request, spark):
    with settings(spark, {RANGE_LIMIT.setting: request.param}):
        yield


def test_running_totals_with_skewed_groups(spark):
    rng = random.Random(1)
    groups = {
        key: rng.choices(range(-5, 6), k=size) for key, size in enumerate([1, 400, 9])
    }
    expected = [
        (key, i, amount, running_total, sum(amounts))
        for key, amounts in groups.items()
        for i, (amount, running_total) in enumerate(
            zip(amounts, accumulate(amounts), strict=True)
        )
    ]
    rows = [row[:3] for row in rng.sample(expected, len(expected))]
    totals = with_running_totals(
        create_small_dataframe(spark, rows, "g int, at int, x int"),
        ["x"],
        ["at"],
        ["g"],
    )
    assert_same_rows(totals.select("g", "at", "x", "running_x", "total_x"), expected)


def test_row_numbers_follow_code_point_order(spark):
    words = [
        f"{prefix}{n}" for prefix in ("a", "Z", " ", "é", "￿", "📱") for n in range(40)
    ]
    df = create_small_dataframe(spark, [(word,) for word in words], "word string")
    expected = [(word, n) for n, word in enumerate(sorted(words, reverse=True))]
    assert_same_rows(with_row_number(df, "n", [desc("word")], first=0), expected)


def test_quantiles_are_not_interpolated(spark):
    groups = {
        "even": [1, 2, 3, 4],
        "one": [7],
        "ten": list(range(1, 11)),
        "hot": [5] * 500 + [9],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = histogram(
        create_small_dataframe(spark, rows, "g string, x int"), "x", ["g"]
    )
    actual = counts.groupBy("g").agg(
        *(quantile("x", percent) for percent in (50, 90, 100))
    )
    expected = [
        ("even", 2, 4, 4),
        ("one", 7, 7, 7),
        ("ten", 5, 9, 10),
        ("hot", 5, 5, 9),
    ]
    assert_same_rows(actual, expected)
