"""The published champion, CSV snapshots, and the cycle of training, publishing and forecasting."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelcast.operators.models import Candidate, FittedModel
from panelcast.plans import jobs, training
from panelcast.sources import store
from panelcast.sources.tables import load


def test_csv_snapshot_is_exact(spark, tmp_path):
    own_zone = spark.conf.get("spark.sql.session.timeZone")
    texts = [None, "", " padded ", 'quotes " and , commas', "line\nbreak\r\n", "back\\slash\\", "\\N", '""', "é", "null", "#x"]
    numbers = [None, 0.1 + 0.2, 1e-320, -0.0, float("inf"), float("-inf"), float("nan"), 1e300, 2.0, 3.0, 4.0]
    times = [None, *[datetime(1969 + 3 * i, 3, 26, 2, 30, 1, 123456 + i) for i in range(10)]]
    df = spark.createDataFrame(list(zip(texts, numbers, times, range(11))), "a string, b double, c timestamp, d int")
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        back = store.snapshot_csv({"t": df}, f"{tmp_path}/{zone}")["t"]
        assert back.schema == df.schema
        assert back.exceptAll(df).collect() == df.exceptAll(back).collect() == []
    spark.conf.set("spark.sql.session.timeZone", own_zone)


@pytest.mark.parametrize("beaten", [True, False])
def test_the_cycle_forecasts_with_the_published_model(spark, data_root, monkeypatch, beaten):
    folder = f"{data_root}/sf0.001"
    names = list(training.SPEC.feature_names)
    # a champion that always forecasts a far too high load, or the candidate's own fit, which can only be equalled
    panel = load(spark, folder, "panel_history")
    prep = training.prepare(jobs.pn.store_rows(panel).select("unique_id", "ds", "y", *training.SPEC.dynamic))
    candidate = Candidate("linear", "linear", {})
    champion = FittedModel("linear", names, 1e6, [0.0] * len(names), alias="old") if beaten else training.fit_on_train(prep, candidate)
    prep.release()
    champion.alias = "old"
    monkeypatch.setattr(jobs, "saved_models", lambda *a: {1: champion})
    monkeypatch.setattr(training, "load_candidates", lambda *a: [candidate])
    rows = jobs.train_publish_forecast(spark, folder).collect()
    assert len(rows) == 24 * panel.select("unique_id").distinct().count() and all(r["y_pred"] is not None for r in rows)
    [(promoted, alias, rmse, before)] = {(r["promoted"], r["model_alias"], r["rmse"], r["rmse_before"]) for r in rows}
    if beaten:
        assert promoted and alias == "linear" and rmse < before
    else:
        assert alias == ("linear" if promoted else "old") and rmse == pytest.approx(before)
        assert promoted or rmse == before


def test_archive_panel_covers_the_full_window(spark, data_root):
    panel = jobs.prepare_archive_panel(spark, f"{data_root}/sf0.01")
    spans = panel.groupBy("unique_id").agg(F.count("*").alias("n"), F.min("ds").alias("a"), F.max("ds").alias("b")).collect()
    assert {r["n"] for r in spans} == {400 * 24 + 1} and {(r["b"] - r["a"]).days for r in spans} == {400}
