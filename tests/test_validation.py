"""The training job's validation cases, restated on inline panels."""

import datetime as dt

import pytest

from panelcast.operators import panel

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id long, unique_id string, ds timestamp, y double"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def hourly(uid, n, start=0, first_id=0, y=None):
    return [(first_id + i, uid, T0 + dt.timedelta(hours=start + i), float(i if y is None else y))
            for i in range(n)]


def report(spark, rows):
    return panel.validation_report(frame(spark, rows)).collect()[0]


def test_valid_series_passes(spark):
    r = report(spark, hourly("a", 24))
    assert r["passed"] and r["n_rows"] == 24 and r["n_gaps"] == 0


def test_long_gap_is_rejected(spark):
    rows = hourly("a", 10) + hourly("a", 10, start=48, first_id=10)
    r = report(spark, rows)
    assert not r["passed"] and r["n_long_gap_series"] == 1
    assert r["max_gap_hours"] == pytest.approx(39.0)


def test_duplicates_keep_the_last_insert(spark):
    rows = [(0, "a", T0, 1.0), (1, "a", T0 + dt.timedelta(hours=1), 2.0),
            (2, "a", T0 + dt.timedelta(hours=2), 3.0), (3, "a", T0, 999.0),
            (4, "a", T0 + dt.timedelta(hours=1), 888.0)]
    stored = panel.latest_by(frame(spark, rows), panel.KEY, "id").orderBy("ds").collect()
    assert len(stored) == 3 and stored[0]["y"] == 999.0
    assert report(spark, rows)["n_dup_keys"] == 2


def test_absent_column_is_rejected(spark):
    df = spark.createDataFrame([(0, "a", T0)], "id long, unique_id string, ds timestamp")
    with pytest.raises(ValueError):
        panel.validation_report(df)


def test_null_target_is_rejected(spark):
    rows = hourly("a", 10)
    rows[2] = (2, "a", rows[2][2], None)
    r = report(spark, rows)
    assert r["n_null"] == 1 and not r["passed"]


def test_empty_panel_is_rejected(spark):
    r = report(spark, [])
    assert r["n_rows"] == 0 and not r["passed"]


def test_two_series_pass(spark):
    r = report(spark, hourly("a", 24) + hourly("b", 24, first_id=100))
    assert r["passed"] and r["n_series"] == 2


def test_time_split_24_24(spark):
    df = frame(spark, hourly("a", 48)).select("unique_id", "ds", "y")
    split = panel.time_split(df, 24)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 24, "test": 24}
    last_train = split.where("split = 'train'").agg({"ds": "max"}).collect()[0][0]
    first_test = split.where("split = 'test'").agg({"ds": "min"}).collect()[0][0]
    assert last_train < first_test


def test_select_features_requires_columns(spark):
    df = frame(spark, hourly("a", 3))
    with pytest.raises(ValueError):
        panel.select_features(df, ["is_holiday"])
