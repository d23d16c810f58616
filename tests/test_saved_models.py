"""Forecasts, replays and scores of saved models, and the backtest by fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.time import MICROS_PER_HOUR, micros, ts_lit
from panelcast.operators import forecast
from panelcast.operators import models as md
from panelcast.operators.panel import store_rows
from panelcast.plans import jobs, models, panel, training
from panelcast.sources.tables import load


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r["y_pred"] for r in df.collect()}


def test_week_ahead_starts_with_the_day_ahead(spark, folder):
    day = keyed(jobs.forecast_job_from_saved_model(spark, folder), "unique_id", "horizon_index")
    week = keyed(jobs.forecast_week_ahead(spark, folder), "unique_id", "horizon_index")
    assert len(week) == 7 * len(day) and None not in week.values()
    assert [week[k] for k in day] == pytest.approx(list(day.values()))


@pytest.mark.parametrize("history_hours", [8760, 400])
def test_states_at_origins_equal_those_of_the_cut_panel(spark, folder, history_hours):
    rows = store_rows(load(spark, folder, "panel_history"))
    last = rows.agg(F.max(micros("ds"))).first()[0]
    origins = [last - hours * MICROS_PER_HOUR for hours in (0, 31, 300)]
    cuts = rows.select("unique_id").distinct().withColumn("origin", F.explode(F.lit(origins)))
    found = {(r["unique_id"], r["origin"]): r
             for r in forecast.states_at_origins(rows, cuts, training.SPEC, history_hours).collect()}
    for origin in origins:
        cut = rows.where((F.col("ds") <= ts_lit(origin)) & (F.col("ds") >= ts_lit(origin - history_hours * MICROS_PER_HOUR)))
        for state in forecast.build_states(cut, training.SPEC).collect():
            other = found.pop((state["unique_id"], origin))
            assert (other["last_ds"], other["z_count"]) == (state["last_ds"], state["z_count"])
            assert other["z_sum"] == pytest.approx(state["z_sum"], abs=1e-6)
            assert other["_lv0"] == state["_lv0"] and other["_lv1"] == pytest.approx(state["_lv1"])
    assert not found


def test_replay_covers_every_series_and_origin(spark, folder):
    replay = jobs.backfill_forecasts(spark, folder)
    per_run = replay.where("y_pred is not null and horizon_index between 1 and 24").groupBy("unique_id", "forecast_origin_ts").agg(
        F.countDistinct("ds").alias("n")).collect()
    n_series = load(spark, folder, "panel_history").select("unique_id").distinct().count()
    n_runs = load(spark, folder, "forecast_store").select("forecast_origin_ts").distinct().count()
    assert len(per_run) == n_series * n_runs and {r["n"] for r in per_run} == {24}


def test_the_first_model_of_lowest_error_is_champion(spark, folder):
    scores = jobs.rescore_saved_models(spark, folder).orderBy("model_id").collect()
    best = min(scores, key=lambda r: (r["rmse"], r["model_id"]))
    assert [r["model_id"] for r in scores if r["is_champion"]] == [best["model_id"]]
    holdout = panel.time_split(spark, folder).where("split = 'test'").count()
    assert {r["n"] for r in scores} == {holdout} and all(r["mae"] <= r["rmse"] for r in scores)


def test_backtest_by_fold_scores_every_test_row(spark, folder, monkeypatch):
    every = training.load_candidates
    monkeypatch.setattr(training, "load_candidates", lambda *a: [c for c in every(*a) if c.family == "linear"])
    rows = models.backtest_all_candidates_by_fold(spark, folder).collect()
    sizes = {r["fold"]: r["count"] for r in panel.backtest_folds(spark, folder).groupBy("fold").count().collect()}
    assert len(rows) == len(sizes) * len(training.load_candidates(spark, folder))
    assert all(r["n"] == sizes[r["fold"]] and r["mae"] <= r["rmse"] for r in rows)


def test_without_intercept_a_constant_input_keeps_its_coefficient(spark):
    x = np.random.default_rng(1).normal(size=200)
    df = spark.createDataFrame([(float(v), 2.0, 0.0, float(3 * v + 5)) for v in x], "x double, two double, zero double, z double")
    fitted = md.fit_linear(df, ["x", "two", "zero"], "z", fit_intercept=False)
    assert fitted.intercept == 0 and fitted.coefficients == pytest.approx([3, 2.5, 0])
