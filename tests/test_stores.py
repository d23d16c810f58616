"""Writes, read-backs and idempotent merges of the stored tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.sources import store

T0 = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
COLS = "unique_id string, ds timestamp, forecast_origin_ts timestamp, y_pred double, horizon_index int, model_alias string, written_at timestamp, id long"


def batch(spark, steps, value, written, first_id):
    rows = [("a", T0 + dt.timedelta(hours=s), T0, value + s, s, "m",
             T0 + dt.timedelta(hours=written), first_id + s) for s in steps]
    return spark.createDataFrame(rows, COLS)


def test_upsert_keeps_untouched_rows_and_is_idempotent(spark):
    target = tempfile.mkdtemp(prefix="store-test-")
    first = batch(spark, [1, 2, 3], 10.0, 1, 0)
    second = batch(spark, [1, 2], 20.0, 2, 10)
    store.upsert_forecasts(first, target)
    store.upsert_forecasts(second, target)
    after = {r["horizon_index"]: r["y_pred"] for r in store.read_forecasts(spark, target).collect()}
    assert after == {1: 21.0, 2: 22.0, 3: 13.0}
    # replaying an older batch changes nothing
    store.upsert_forecasts(first, target)
    again = {r["horizon_index"]: r["y_pred"] for r in store.read_forecasts(spark, target).collect()}
    assert again == after


def test_other_origins_are_kept(spark):
    target = tempfile.mkdtemp(prefix="store-test-")
    store.upsert_forecasts(batch(spark, [1, 2], 1.0, 1, 0), target)
    other = batch(spark, [1], 5.0, 3, 50).withColumn(
        "forecast_origin_ts", F.lit(T0 + dt.timedelta(hours=6))
    )
    store.upsert_forecasts(other, target)
    assert store.read_forecasts(spark, target).count() == 3


def test_replace_table_publishes_new_versions(spark):
    target = tempfile.mkdtemp(prefix="table-test-")
    store.replace_table(spark.range(5), target)
    assert store.read_current(spark, target).count() == 5
    store.replace_table(spark.range(3), target)
    assert store.read_current(spark, target).count() == 3


def test_snapshot_reads_back_the_same_rows(spark):
    run = tempfile.mkdtemp(prefix="snap-test-") + "/run"
    df = spark.createDataFrame([("a", T0, 1.0)], "unique_id string, ds timestamp, y double")
    back = store.snapshot_tables({"train": df}, run)["train"]
    assert back.schema == df.schema and back.collect() == df.collect()


def test_a_merge_that_died_is_finished_by_the_next(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="store-test-")
    store.upsert_forecasts(batch(spark, [1, 2, 3], 10.0, 1, 0), target)
    touch = store._touch
    replaced = []

    def die(session, path):
        # stands for a job that is lost after its partitions were deleted and before it ended
        replaced.append(path)
        raise RuntimeError("lost")

    monkeypatch.setattr(store, "_touch", die)
    with pytest.raises(RuntimeError):
        store.upsert_forecasts(batch(spark, [1], 20.0, 2, 10), target)
    data = f"{target}/data"
    for folder, _, names in os.walk(data):
        for name in names:
            os.remove(f"{folder}/{name}")
    monkeypatch.setattr(store, "_touch", touch)
    store.upsert_forecasts(batch(spark, [2], 30.0, 3, 20), target)
    after = {r["horizon_index"]: r["y_pred"] for r in store.read_forecasts(spark, target).collect()}
    assert replaced and after == {1: 21.0, 2: 32.0, 3: 13.0}
