"""Differences of known loads are turned back into the loads, also far beyond the difference itself."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from panelcast.operators.forecast import undifference


@pytest.mark.parametrize("differences", [24, (24,), (24, 168), (3, 2)])
def test_a_week_of_differences_gives_back_the_loads(spark, differences):
    steps = (differences,) if isinstance(differences, int) else differences
    y = np.random.default_rng(7).normal(size=(2, 600)).cumsum(axis=1)
    start, rows, ahead = datetime(2024, 1, 1), [], []
    for name, load in zip("ab", y):
        z = load.copy()
        for d in steps:
            z = np.concatenate([np.full(d, np.nan), z[d:] - z[:-d]])
        rows += [(name, start + timedelta(hours=i), float(v)) for i, v in enumerate(load[:432])]
        ahead += [(name, start + timedelta(hours=431 + h), h, float(z[431 + h])) for h in range(1, 169)]
    ahead[5] = (*ahead[5][:3], None)
    found = {(r["unique_id"], r["horizon_index"]): r["y_hat"] for r in undifference(
        spark.createDataFrame(ahead, "unique_id string, ds timestamp, horizon_index int, zhat double"),
        spark.createDataFrame(rows, "unique_id string, ds timestamp, y double"), differences).collect()}
    assert len(found) == 2 * 168
    assert [found["b", h] for h in range(1, 169)] == pytest.approx(y[1, 432:].tolist())
    assert found["a", 6] is None and found["a", 6 + steps[0]] is None
    assert [found["a", h] for h in range(1, 6)] == pytest.approx(y[0, 432:437].tolist())
