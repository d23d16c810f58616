"""Exact quantiles found by counting."""

import math

import numpy as np
import pytest

from panelcast.operators.panel import exact_quantiles, values_at

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("name", ["spread", "ties", "outliers", "one"])
def test_quantiles_equal_those_of_sorted_values(spark, name):
    rng = np.random.default_rng(3)
    values = {
        "spread": rng.lognormal(0, 4, 3001) * rng.choice([-1, 1], 3001),
        "ties": np.concatenate([np.full(2000, 7.5), rng.integers(0, 9, 1500)]),
        "outliers": np.concatenate([rng.normal(0, 1e-9, 500), [1e300, -1e300, 5e-324]]),
        "one": np.array([-0.25]),
    }[name]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 3, "y double").repartition(5)
    assert exact_quantiles(df, "y", SHARES) == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12)


def test_coarse_guesses_still_end_at_the_exact_values(spark):
    # far more rows than the summaries can tell apart, so the ranges must be narrowed several times
    df = spark.range(100_000).selectExpr("double((id * 7919) % 100000) AS value")
    ranks = {0, 1, 24_999, 50_000, 99_999}
    assert values_at(df, ranks, 100_000, accuracy=20) == {r: float(r) for r in ranks}


def test_nulls_nan_and_no_rows(spark):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "y double")
    assert exact_quantiles(rows(), "y", [0.5]) == exact_quantiles(rows(None, None), "y", [0.5]) == [None]
    low, high = exact_quantiles(rows(1.0, math.nan, 2.0, None), "y", [0.5, 1.0])
    assert low == 2.0 and math.isnan(high)
