"""Forecasts of a table with its own columns, comparison of differencings, and curves of a backtest fold."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import models as md
from panelcast.operators import panel as pn
from panelcast.plans import models, training


def _week_by_hand(totals: dict[str, np.ndarray], first: dt.date) -> dict[str, list[float]]:
    """Least squares on all series with one row per day, then seven days one after the other."""
    weekday = lambda i: (first + dt.timedelta(days=i)).weekday()
    inputs = lambda z, i: [1.0, z[i - 1], z[i - 7], z[i - 28], weekday(i)]
    change = {name: np.append(np.full(7, np.nan), y[7:] - y[:-7]) for name, y in totals.items()}
    rows = [(inputs(z, i), z[i]) for z in change.values() for i in range(35, len(z))]
    weights = np.linalg.lstsq(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), rcond=None)[0]
    out = {}
    for name, y in totals.items():
        y, z = list(y), list(change[name])
        for i in range(len(y), len(y) + 7):
            z.append(float(np.dot(weights, inputs(z, i))))
            y.append(z[i] + y[i - 7])
        out[name] = y[-7:]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_week_of_order_value(spark, data_root, folder):
    rows = duckdb.sql(f"""
        select o_orderpriority, o_orderdate::date, sum(o_totalprice) from '{data_root}/{folder}/orders.parquet'
        where o_orderpriority is not null and o_orderdate is not null and not isnan(o_totalprice) group by all""").fetchall()
    first, last = min(r[1] for r in rows), max(r[1] for r in rows)
    totals = {name: np.zeros((last - first).days + 1) for name in {r[0] for r in rows}}
    for name, day, value in rows:
        totals[name][(day - first).days] = value
    expected = _week_by_hand(totals, first)
    got = models.forecast_own_table(spark, f"{data_root}/{folder}").collect()
    assert len(got) == 7 * len(expected)
    for r in got:
        assert r["ds"].date() == last + dt.timedelta(days=r["horizon_index"])
        assert r["y_pred"] == pytest.approx(expected[r["unique_id"]][r["horizon_index"] - 1], rel=1e-6)


def test_daily_totals_fill_days_and_leave_out_odd_rows(spark):
    day = lambda d: dt.datetime(2024, 1, d, 5, tzinfo=dt.timezone.utc)
    rows = [("a", day(1), 1.0), ("a", day(1), 2.0), ("b", day(3), 4.0), (None, day(9), 1.0), ("a", None, 1.0), ("a", day(9), float("nan"))]
    panel = pn.daily_panel(spark.createDataFrame(rows, "who string, at timestamp, worth double"), pn.DailyTotals("who", "at", "worth"))
    assert sorted((r["unique_id"], r["ds"].day, r["y"]) for r in panel.collect()) == [
        ("a", 1, 3.0), ("a", 2, 0.0), ("a", 3, 0.0), ("b", 1, 0.0), ("b", 2, 0.0), ("b", 3, 4.0)]


def test_differencings_share_their_test_rows(spark, data_root):
    rows = {r["differences"]: r for r in models.compare_differencing(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"none", "24", "168", "24+168"}
    assert len({r["n"] for r in rows.values()}) == 1
    assert all(0 < r["mae"] <= r["rmse"] for r in rows.values())


def test_curves_carry_the_errors_of_the_newest_fold(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    linear = [c for c in training.load_candidates(spark, data_dir) if c.family == "linear"]
    small = md.Candidate("small", "lightgbm", {"n_estimators": 2, "num_leaves": 4, "learning_rate": 0.5}, 9)
    monkeypatch.setattr(training, "load_candidates", lambda *_: [*linear, small])
    curves = models.latest_fold_curves(spark, data_dir).persist()
    history = curves.where("curve = 'history'").groupBy("unique_id").agg(F.count("y").alias("n"), F.count("y_pred").alias("p")).collect()
    assert history and all((r["n"], r["p"]) == (168, 0) for r in history)
    errors = curves.where("curve != 'history'").groupBy("curve").agg(
        F.count("*").alias("n"), F.sqrt(F.avg((F.col("y_pred") - F.col("y")) ** 2)).alias("rmse")).collect()
    by_fold = {r["alias"]: r for r in models.backtest_all_candidates_by_fold(spark, data_dir).where("fold = 3").collect()}
    assert len(errors) == len(linear) + 1
    for r in errors:
        # trees share their bins with the other fits of a call, so only their rows must agree
        exact = pytest.approx(by_fold[r["curve"]]["rmse"], rel=0.2 if r["curve"] == "small" else 1e-6)
        assert (r["n"], r["rmse"]) == (by_fold[r["curve"]]["n"], exact)
    curves.unpersist()


def test_differencings_are_compared_on_one_stored_panel(spark, data_root, monkeypatch):
    """Each setting reads the panel several times, which must not de-duplicate the history again."""
    written = []
    monkeypatch.setattr(models.tr, "written", lambda df, kind, write=models.tr.written: written.append(kind) or write(df, kind))
    rows = models.compare_differencing(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 4 and written == ["compared_panels"]
