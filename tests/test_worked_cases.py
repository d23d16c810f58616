"""Small hand-worked cases for the operators, built inline."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.time import utc_micros
from panelcast.operators import cohort, evaluate, features, forecast, grid, panel, resample
from panelcast.operators.features import FeatureSpec
from panelcast.operators.models import FittedModel
from panelcast.operators.ranking import positions

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hours(i):
    return T0 + dt.timedelta(hours=i)


def series(spark, values, uid="a", step_hours=1):
    rows = [(uid, hours(i * step_hours), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unique_id string, ds timestamp, y double")


def col(df, name, order="ds"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_seasonal_fill_one_pass(spark):
    vals = [None, 2, 3, 4, None, None, None, None, 9, None]
    g = spark.createDataFrame(
        [("m", T0 + dt.timedelta(minutes=30 * i), None if v is None else float(v)) for i, v in enumerate(vals)],
        "meter_id string, ts timestamp, value double",
    )
    out = grid.seasonal_fill(g, period=3)
    assert col(out, "value", "ts") == [None, 2, 3, 4, 2, 3, 4, None, 9, None]


def test_impute_series_chain(spark):
    vals = [None, 2, 3, 4, None, None, None, None, 9, None]
    g = spark.createDataFrame(
        [("m", T0 + dt.timedelta(minutes=30 * i), None if v is None else float(v)) for i, v in enumerate(vals)],
        "meter_id string, ts timestamp, value double",
    )
    out = grid.impute_series(g, period=3)
    assert col(out, "value", "ts") == [2, 2, 3, 4, 2, 3, 4, 6.5, 9, 9]
    assert col(out, "imputed", "ts") == [v is None for v in vals]


def test_difference_lags_means(spark):
    df = series(spark, [1, 2, 4, 7, 11, 16, 22, 29])
    z = features.difference(df, (2,))
    assert col(z, "z") == [None, None, 3, 5, 7, 9, 11, 13]
    assert col(features.lag_features(z, (1,)), "lag1") == [None, None, None, 3, 5, 7, 9, 11]
    assert col(features.expanding_mean(z, 1), "expanding_mean_lag1") == [None, None, None, 3, 4, 5, 6, 7]
    assert col(features.rolling_mean(z, 2, 2), "rolling_mean_lag2_window2") == [
        None, None, None, None, None, 4, 6, 8]


def test_recursive_forecast_and_undifference(spark):
    df = series(spark, [1, 2, 4, 7, 11, 16, 22, 29])
    spec = FeatureSpec(lags=(1,), differences=(2,), expanding_lags=(), rolling=(), date_features=(),
                       dynamic=(), h=3)
    states = forecast.build_states(df, spec)
    model = FittedModel("linear", ["lag1"], intercept=1.0, coefficients=[0.5])
    out = forecast.recursive_forecast(states, model, spec, 3)
    assert np.allclose(col(out, "z_hat"), [7.5, 4.75, 3.375])
    assert np.allclose(col(out, "y_pred"), [29.5, 33.75, 32.875])


def test_best_coverage_window_three_days(spark):
    days = {"A": [1, 2, 3, 4, 5], "B": [2, 3, 4], "C": [1, 2, 4, 5, 6]}
    rows = [(m, dt.date(2024, 1, d), 1) for m, ds in days.items() for d in ds]
    presence = spark.createDataFrame(rows, "meter_id string, day date, n_readings long")
    out = cohort.best_coverage_window(presence, 3).orderBy("meter_id").collect()
    assert [r["meter_id"] for r in out] == ["A", "B"]
    assert out[0]["window_start"] == dt.date(2024, 1, 2)
    assert out[0]["window_end"] == dt.date(2024, 1, 4)


def test_best_coverage_window_fails_without_members(spark):
    presence = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1)], "meter_id string, day date, n_readings long")
    with pytest.raises(ValueError):
        cohort.best_coverage_window(presence, 3)


def test_group_series_blocks(spark):
    hourly = spark.createDataFrame(
        [("a", T0, 1.0, 1), ("b", T0, 2.0, 1), ("c", T0, 4.0, 1)],
        "meter_id string, hour timestamp, y double, n_readings long",
    )
    out = {r["unique_id"]: r["y"] for r in resample.group_series(hourly, 2).collect()}
    assert out == {"group_1": 3.0, "group_2": 4.0}


def test_positions_are_global(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(500)], "meter_id string").repartition(7)
    ranks = {r["meter_id"]: r["rank"] for r in positions(ids.distinct(), ["meter_id"], "rank").collect()}
    assert [ranks[k] for k in sorted(ranks)] == list(range(500))


def test_gap_classes(spark):
    minutes = [0, 65, 131, 131 + 24 * 60, 131 + 24 * 60 + 25 * 60]
    df = spark.createDataFrame(
        [("a", T0 + dt.timedelta(minutes=m), 1.0) for m in minutes], "unique_id string, ds timestamp, y double"
    )
    gaps = panel.consecutive_gaps(df).orderBy("ds").collect()
    assert [g["is_gap"] for g in gaps] == [False, True, True, True]
    rep = panel.gap_report(df).collect()[0]
    assert rep["n_gaps"] == 3 and rep["fails"]


def test_backtest_fold_cutoffs(spark):
    df = series(spark, list(range(720)))
    folds = panel.backtest_folds(df, 4, 24)
    cut = {r["fold"]: r["cutoff"] for r in folds.select("fold", "cutoff").distinct().collect()}
    expected = {i: hours(p) for i, p in enumerate([623, 647, 671, 695])}
    assert {k: v.replace(tzinfo=None) for k, v in cut.items()} == {
        k: v.replace(tzinfo=None) for k, v in expected.items()}
    assert folds.count() == 96
    n0 = folds.where("fold = 0").select("n_train").distinct().collect()
    assert [r[0] for r in n0] == [624]


def test_error_metrics(spark):
    rows = [("m", "a", T0, 10.0, 8.0), ("m", "a", T0, 0.0, 0.0), ("m", "a", T0, 5.0, 10.0)]
    df = spark.createDataFrame(rows, "model_alias string, unique_id string, forecast_origin_ts timestamp, y double, y_pred double")
    df = df.withColumn("error", F.col("y_pred") - F.col("y"))
    pooled = evaluate.pooled_errors(df).collect()[0]
    assert pooled["mae"] == pytest.approx(2.3333, abs=1e-4)
    assert pooled["rmse"] == pytest.approx(3.1091, abs=1e-4)
    scores = evaluate.backtest_scores(df).collect()[0]
    assert scores["mape"] == pytest.approx(0.6)
    assert scores["smape"] == pytest.approx(0.1481, abs=1e-4)


def test_challenger_rule():
    assert evaluate.challenger_wins(None, 2.5)
    assert evaluate.challenger_wins(3.0, 2.5)
    assert not evaluate.challenger_wins(2.5, 2.5)
    assert not evaluate.challenger_wins(3.0, float("nan"))


def test_label_horizon_counts_from_one(spark):
    fc = spark.createDataFrame(
        [("a", hours(i), float(i)) for i in range(1, 30)], "unique_id string, ds timestamp, y_pred double"
    )
    out = panel.label_horizon(fc, utc_micros("2024-01-01 00:00"), 24)
    assert out.count() == 24
    assert sorted(r[0] for r in out.select("horizon_index").collect()) == list(range(1, 25))


def test_interpolation_keeps_observed_values(spark):
    vals = [1.0, None, None, 4.0, None, 10.0, None]
    g = spark.createDataFrame(
        [("m", T0 + dt.timedelta(minutes=30 * i), v) for i, v in enumerate(vals)],
        "meter_id string, ts timestamp, value double",
    )
    out = col(grid.interpolate_time(g), "value", "ts")
    assert out == [1.0, 2.0, 3.0, 4.0, 7.0, 10.0, 10.0]


def test_expand_covariates_gives_every_series_every_hour(spark):
    from panelcast.operators import covariates

    ids = spark.createDataFrame([("a",), ("b",), ("a",)], "unique_id string")
    future = spark.createDataFrame([(hours(i), 0, 1.5) for i in range(3)], "ds timestamp, is_holiday int, temperature double")
    out = covariates.expand_covariates(ids, future)
    assert out.count() == 6 and out.columns == ["unique_id", "ds", "is_holiday", "temperature"]


def test_sample_series_takes_all_when_fewer(spark):
    df = series(spark, [1, 2, 3], "a").unionByName(series(spark, [4, 5], "b"))
    out = panel.sample_series(df, 4, seed=1)
    assert out.count() == 5


def test_positions_hold_without_shuffle_reuse(spark, data_root):
    from panelcast.sources.tables import load

    stored = load(spark, f"{data_root}/sf0.1", "panel_history")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = panel.order_panel(stored)
        row = found.agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert row[0] == row[1] == row[2] + 1


def test_a_series_that_ended_early_is_forecast_after_the_common_origin(spark):
    spec = FeatureSpec(dynamic=["temperature"])
    # predicts a difference of 0, so every day repeats the one before
    model = FittedModel("linear", list(spec.feature_names), 0.0, [0.0] * len(spec.feature_names))
    rows = [(name, hours(i), float(i % 24), 1.0) for name, n in (("a", 240), ("b", 235)) for i in range(n)]
    df = spark.createDataFrame(rows, "unique_id string, ds timestamp, y double, temperature double")
    micros_at = lambda i: int(hours(i).timestamp()) * 1_000_000
    origin = micros_at(239)
    future = {micros_at(i): [1.0] for i in range(235, 264)}
    out = forecast.recursive_forecast(forecast.build_states(df, spec), model, spec, 24, ("unique_id",), future, origin).collect()
    assert len(out) == 48 and all(r["y_pred"] == r["ds"].hour for r in out)
    assert sorted(r["step"] for r in out if r["unique_id"] == "b") == list(range(1, 25))
    assert min(r["ds"] for r in out).replace(tzinfo=dt.timezone.utc) == hours(240)


def test_a_missing_covariate_hour_takes_its_neighbour(spark):
    spec = FeatureSpec(dynamic=["temperature"])
    model = FittedModel("linear", list(spec.feature_names), 0.0, [0.0] * len(spec.feature_names))
    df = spark.createDataFrame([("a", hours(i), 1.0, 1.0) for i in range(240)], "unique_id string, ds timestamp, y double, temperature double")
    future = spark.createDataFrame([("a", hours(i), None if i == 242 else 1.0) for i in range(240, 264) if i != 245], "unique_id string, ds timestamp, temperature double")
    out = forecast.recursive_forecast(forecast.build_states(df, spec, future=future), model, spec, 24).collect()
    assert [r["y_pred"] for r in out] == [1.0] * 24
