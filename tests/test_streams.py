"""Streaming jobs: restarts resume without loss or repeats, late and repeated rows."""

import datetime as dt
import tempfile

from panelcast.operators import panel as pn
from panelcast.operators import readings, resample
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming import jobs as sj

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _history(spark):
    rows = [(i, "a", T0 + dt.timedelta(hours=i), float(i), 0, 1.0, 0.5) for i in range(6)]
    return spark.createDataFrame(rows, SCHEMAS["panel_history"])


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["panel_arrivals"])


def test_panel_merge_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="merge-")
    late = T0 + dt.timedelta(days=3)
    first = [(1, "a", T0 + dt.timedelta(hours=6), 60.0, 0, 1.0, 0.5, late),
             (2, "a", T0 + dt.timedelta(hours=1), 10.0, 0, 1.0, 0.5, late)]
    second = [(3, "a", T0 + dt.timedelta(hours=1), 11.0, 0, 1.0, 0.5, late),
              (2, "a", T0 + dt.timedelta(hours=1), 10.0, 0, 1.0, 0.5, late),  # repeated delivery
              (4, "a", T0 + dt.timedelta(hours=2), None, 0, 1.0, 0.5, late)]   # null target: ignored
    _arrivals(spark, first).write.parquet(f"{folder}/part1")
    history = _history(spark)
    stream = lambda: sj.file_stream(spark, f"{folder}/*", "panel_arrivals")
    sj.stream_merge_panel(history, stream(), f"{base}/panel", f"{base}/ckpt")
    _arrivals(spark, second).write.parquet(f"{folder}/part2")
    out = sj.stream_merge_panel(history, stream(), f"{base}/panel", f"{base}/ckpt", seed=False)
    got = {r["ds"].hour: (r["y"], r["source"]) for r in out.collect()}
    expected_batch = pn.merge_arrivals(history, _arrivals(spark, first + second))
    want = {r["ds"].hour: (r["y"], r["source"]) for r in expected_batch.collect()}
    assert got == want
    assert got[1] == (11.0, "arrival") and got[2] == (2.0, "history") and got[6][1] == "arrival"


def test_meter_hourly_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="readings-")
    base = tempfile.mkdtemp(prefix="hourly-")
    schema = SCHEMAS["meter_readings"]
    a = [("m1", T0, "0.5", "block_0", 1), ("m1", T0 + dt.timedelta(minutes=30), "1.0", "block_0", 2),
         ("m1 ", T0 + dt.timedelta(minutes=30), "Null", "block_0", 3),  # made-up bad row
         ("m2", T0, "#VALUE!", "block_0", 4)]
    b = [("m1", T0 + dt.timedelta(minutes=30), "2.0", "block_0", 5),      # correction
         ("m1", T0, "0.5", "block_0", 1),                                  # exact re-delivery
         ("m2", T0 + dt.timedelta(minutes=59, seconds=59), "3e-1", "block_0", 6)]
    spark.createDataFrame(a, schema).write.parquet(f"{folder}/f1")
    stream = lambda: sj.file_stream(spark, f"{folder}/*", "meter_readings")
    sj.stream_meter_hourly(stream(), base, f"{base}/ckpt", buckets=3)
    spark.createDataFrame(b, schema).write.parquet(f"{folder}/f2")
    out = sj.stream_meter_hourly(stream(), base, f"{base}/ckpt")
    batch = resample.resample_hourly(readings.dedupe_readings(
        readings.clean_readings(spark.createDataFrame(a + b, schema))))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    assert sj.read_quarantine(spark, base).count() == 2
    # the second run asked for the default, but the table keeps the layout it was created with
    assert sj.meter_buckets(spark, base) == 3
    assert {r[0] for r in spark.read.parquet(f"{base}/hourly/data").select("bucket").distinct().collect()} <= {0, 1, 2}


def test_standing_stream_applies_batches(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="merge-")
    late = T0 + dt.timedelta(days=3)
    _arrivals(spark, [(1, "a", T0 + dt.timedelta(hours=1), 42.0, 0, 1.0, 0.5, late)]).write.parquet(f"{folder}/p1")
    sj.seed_panel(_history(spark), f"{base}/panel")
    query = sj.start_stream(
        sj.file_stream(spark, f"{folder}/*", "panel_arrivals"),
        lambda df, _bid: sj.merge_arrival_batch(df, f"{base}/panel"),
        f"{base}/ckpt", every="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["ds"].hour: r["y"] for r in sj.read_panel(spark, f"{base}/panel").collect()}
    assert got[1] == 42.0 and len(got) == 6


def test_a_table_of_part_files_streams_like_a_single_file(spark, data_root):
    from panelcast.plans import streams
    from panelcast.sources.tables import load

    single = f"{data_root}/sf0.001"
    parts = tempfile.mkdtemp(prefix="parts-")
    for table in ("panel_history", "panel_arrivals", "meter_readings"):
        load(spark, single, table).repartition(3).write.parquet(f"{parts}/{table}.parquet")
    for query in (streams.stream_merge_panel, streams.arrival_lateness, streams.stream_meter_hourly):
        left, right = (sorted(map(str, query(spark, d).drop("y").collect())) for d in (single, parts))
        assert left == right and left


def test_alerts_follow_corrections_over_a_restart(spark):
    folder, base = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="alerts-")
    at = [T0 + dt.timedelta(hours=i) for i in range(5)]
    ranges = spark.createDataFrame([("a", t, 10.0, 20.0) for t in at[:4]] + [("a", at[4], None, None)],
                                   "unique_id string, ds timestamp, lower double, upper double")
    row = lambda seq, hour, y: (seq, "a", at[hour], y, 0, 1.0, 0.5, T0 + dt.timedelta(days=3))
    stream = lambda: sj.file_stream(spark, f"{folder}/*", "panel_arrivals")
    _arrivals(spark, [row(1, 0, 25.0), row(2, 1, 20.0), row(3, 4, 99.0), row(6, 3, 5.0)]).write.parquet(f"{folder}/part1")
    first = sj.stream_load_alerts(stream(), ranges, f"{base}/table", f"{base}/ckpt")
    assert {r["ds"].hour: r["alert"] for r in first.collect()} == {0: "high", 1: "none", 3: "low"}
    _arrivals(spark, [row(4, 0, 15.0), row(5, 1, 9.0), row(7, 1, None), row(2, 1, 20.0), row(5, 3, 12.0)]).write.parquet(f"{folder}/part2")
    second = sj.stream_load_alerts(stream(), ranges.limit(0), f"{base}/table", f"{base}/ckpt")
    assert {r["ds"].hour: (r["y"], r["alert"]) for r in second.collect()} == {0: (15.0, "none"), 1: (9.0, "low"), 3: (5.0, "low")}
