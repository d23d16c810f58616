"""File readers: reading blocks, holiday and weather CSVs (files made up for the test)."""

import datetime as dt

from panelcast.operators import panel, readings
from panelcast.sources import files


def test_reading_blocks_are_tagged_and_parsed(spark, tmp_path):
    (tmp_path / "block_1.csv").write_text(
        "LCLid,tstp,energy(kWh/hh)\nMAC1,2013-01-01 00:00:00,0.5\nMAC1,2013-01-01 00:30:00,Null\n"
    )
    (tmp_path / "block_0.csv").write_text(
        "LCLid,tstp,energy(kWh/hh)\nMAC2,2013-01-01 00:00:00, 1.25 \nMAC2,not a time,0.1\n"
    )
    raw = files.read_readings(spark, str(tmp_path), n_files=None)
    assert raw.count() == 4
    assert {r[0] for r in raw.select("file_name").distinct().collect()} == {"block_0", "block_1"}
    good = readings.clean_readings(raw).collect()
    assert sorted((r["meter_id"], r["value"]) for r in good) == [("MAC1", 0.5), ("MAC2", 1.25)]
    first_only = files.read_readings(spark, str(tmp_path), n_files=1)
    assert {r[0] for r in first_only.select("file_name").distinct().collect()} == {"block_0"}


def test_holiday_and_weather_csvs(spark, tmp_path):
    (tmp_path / "hol.csv").write_text("Bank holidays,Type\n2013-01-01,New Year\n2013-01-01,Repeat\n2013-12-25,Xmas\n")
    cal = files.read_holidays_csv(spark, str(tmp_path / "hol.csv")).orderBy("date").collect()
    assert [r["date"] for r in cal] == [dt.date(2013, 1, 1), dt.date(2013, 12, 25)]
    (tmp_path / "wx.csv").write_text("time,temperature,summary,windBearing\n2013-01-01 00:00:00,3.5,Clear,200\n")
    wx = files.read_covariates_csv(spark, str(tmp_path / "wx.csv"))
    assert wx.columns == ["ds", "temperature", "windBearing"]


def test_canonical_columns(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc), 1.0)],
                               "series string, timestamp timestamp, load double")
    out = panel.canonical_columns(df, {"series": "unique_id", "load": "y"})
    assert out.columns == ["unique_id", "ds", "y", "hour"]
    assert out.collect()[0]["hour"] == 5


def test_naive_times_are_utc_in_any_session_zone(spark, tmp_path):
    (tmp_path / "block_0.csv").write_text("LCLid,tstp,energy(kWh/hh)\nMAC1,2013-06-01 00:30:00,0.5\n")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = files.read_readings(spark, str(tmp_path), n_files=None).selectExpr("unix_micros(ts) AS us").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = dt.datetime(2013, 6, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert row["us"] == int(expected)


def test_later_files_load_later_and_own_zones_are_kept(spark, tmp_path):
    from panelcast.sources import files

    for name, rows in (("block_0", 50), ("block_1", 400), ("block_2", 3)):
        lines = [f"M{i},2024-01-01 00:00:00{'+02:00' if i == 0 else ''},{i}" for i in range(rows)]
        (tmp_path / f"{name}.csv").write_text("\n".join(["LCLid,tstp,energy(kWh/hh)", *lines]) + "\n")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = files.read_readings(spark, str(tmp_path)).selectExpr("file_name", "energy_raw", "load_seq", "unix_seconds(ts) as s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ordered = sorted(out, key=lambda r: r["load_seq"])
    assert [(r["file_name"], int(r["energy_raw"])) for r in ordered] == [(f"block_{f}", i) for f, n in enumerate((50, 400, 3)) for i in range(n)]
    assert {r["s"] for r in out if r["energy_raw"] == "0"} == {1704060000} and {r["s"] for r in out if r["energy_raw"] != "0"} == {1704067200}


def test_reading_files_that_give_no_row_are_named(spark, tmp_path):
    head = "LCLid,tstp,energy(kWh/hh)\n"
    (tmp_path / "block_0.csv").write_text(head + "MAC1,2013-01-01 00:00:00,0.5\n")
    (tmp_path / "block_1.csv").write_text(head)
    (tmp_path / "block_2.csv").write_text("")
    assert files.files_without_rows(spark, str(tmp_path)) == ["block_1", "block_2"]
