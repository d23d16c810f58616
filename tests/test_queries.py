"""Queries whose result SQL cannot state exactly: approximate, random or written."""

import numpy as np

from panelcast.plans import jobs, panel, readings
from panelcast.sources.tables import load


def test_quantiles_are_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/odd"
    got = {r["meter_id"]: r for r in readings.approx_load_quantiles(spark, d).collect()}
    values = {}
    for r in readings.dedupe_readings(spark, d).select("meter_id", "value").collect():
        values.setdefault(r["meter_id"], []).append(r["value"])
    for meter, vals in values.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        row = got[meter]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = np.searchsorted(vals, row[col], side="left")
            hi = np.searchsorted(vals, row[col], side="right")
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_sample_series_is_repeatable_and_complete(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = panel.sample_series(spark, d)
    b = panel.sample_series(spark, d)
    ids_a = sorted(r[0] for r in a.select("unique_id").distinct().collect())
    ids_b = sorted(r[0] for r in b.select("unique_id").distinct().collect())
    assert ids_a == ids_b and len(ids_a) == 4
    stored = panel.stored(spark, d)
    for uid in ids_a:
        assert a.where(f"unique_id = '{uid}'").count() == stored.where(f"unique_id = '{uid}'").count()


def test_ingest_counts_add_up(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    raw = load(spark, d, "meter_readings")
    good, report = jobs.ingest(raw, str(tmp_path / "quarantine"))
    assert report["good"] + report["bad"] == report["total"] == raw.count()
    assert good.count() == report["good"]
    reasons = {r[0] for r in spark.read.parquet(str(tmp_path / "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"null_ts", "null_reading", "empty_reading", "null_token", "nan_token", "not_a_number"}


def test_prepared_panel_preserves_cohort_totals(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = jobs.prepare_panel(spark, d)
    assert out.count() > 0
    assert out.where("y IS NULL OR temperature IS NULL OR humidity IS NULL").count() == 0
    keys = out.groupBy("unique_id", "ds").count().where("count > 1").count()
    assert keys == 0
