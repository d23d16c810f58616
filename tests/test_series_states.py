"""Forecast states kept by a stream equal those built from the whole panel."""

import datetime as dt
import tempfile

import numpy as np
import pandas as pd

from panelcast.operators import panel as pn
from panelcast.operators.features import FeatureSpec
from panelcast.operators.forecast import build_states
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming import jobs as sj
from panelcast.streaming import series_state as ss

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SPEC = FeatureSpec(lags=(1, 3), differences=(4, 2), rolling=((1, 2),), dynamic=())


def _same(left, right):
    found, expected = ({r["unique_id"]: r for r in df.collect()} for df in (left, right))
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        for column in ("last_ds", "z_count", "z_sum", *ss.level_names(SPEC)):
            values = [np.array(r[column], dtype=float) for r in (found[name], row)]
            np.testing.assert_allclose(*values, atol=1e-9, err_msg=f"{name} {column}")


def test_streamed_states_equal_a_rebuild_after_late_rows_and_a_restart(spark):
    folder, base = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="states-")
    rng = np.random.default_rng(5)
    at = lambda hour: T0 + dt.timedelta(hours=hour)
    old = [(i, name, at(i), float(rng.integers(100)), 0, 1.0, 0.5)
           for name, hours in (("a", range(60)), ("b", range(0, 60, 2)), ("untouched", range(30))) for i in hours]
    history = spark.createDataFrame(old, SCHEMAS["panel_history"])
    row = lambda seq, name, hour, y: (seq, name, at(hour), y, 0, 1.0, 0.5, at(500))
    parts = [
        [row(1, "a", 60, 5.0), row(2, "a", 61, 7.0), row(3, "b", 59, 1.0), row(4, "new", 3, 2.0)],
        [row(9, "a", 30, 50.0), row(5, "a", 62, None), row(6, "b", 80, 4.0), row(7, "new", 1, 8.0)],  # a correction, a gap, a late hour
        [row(8, "a", 30, -1.0), row(1, "a", 60, 5.0), row(10, "b", 81, 3.0), row(11, "b", 82, 6.0)],  # an outdated value, a repeat
    ]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS["panel_arrivals"]).write.parquet(f"{folder}/part{i}")
        stream = sj.file_stream(spark, f"{folder}/*", "panel_arrivals")
        ss.stream_states(stream, pn.store_rows(history), SPEC, f"{base}/states", f"{base}/checkpoint")
        arrived = spark.createDataFrame(sum(parts[: i + 1], []), SCHEMAS["panel_arrivals"])
        _same(ss.read_states(spark, f"{base}/states"), build_states(pn.merge_arrivals(history, arrived), SPEC))


def test_refreshed_forecasts_equal_those_from_the_merged_panel(spark, data_root):
    from panelcast.plans import models, streams

    data_dir = f"{data_root}/sf0.001"
    refreshed = {(r["unique_id"], r["ds"]): r["y_pred"] for r in streams.refresh_forecasts_stream(spark, data_dir).collect()}
    whole = {(r["unique_id"], r["ds"]): r["y_pred"] for r in models.forecast_from_history(spark, data_dir).collect()}
    assert refreshed.keys() == whole.keys() and refreshed
    np.testing.assert_allclose([refreshed[k] for k in whole], list(whole.values()), rtol=1e-9)


def test_a_new_series_is_stored_without_looking_up_its_days():
    """Every look at the stored days is a call out of the task, and a history has many days."""
    calls = []

    class Days(dict):
        def containsKey(self, key):
            calls.append("containsKey")
            return key in self

        def getValue(self, key):
            return self[key]

        def updateValue(self, key, value):
            self[key] = value

        def values(self):
            calls.append("values")
            return super().values()

    class Value:
        held = None
        exists = lambda self: self.held is not None
        get = lambda self: self.held

        def update(self, value):
            self.held = value

    class Handle:
        getMapState = lambda self, *_: Days()
        getValueState = lambda self, *_: Value()

    hour = 3_600_000_000
    rows = pd.DataFrame({"t": [h * hour for h in range(100)], "y": np.arange(100.0) ** 2, "seq": ss.FROM_HISTORY})
    series = ss.SeriesStates(SPEC)
    series.init(Handle())
    series.handleInitialState(("a",), pd.concat([rows[50:], rows[:50], rows[:10]]), None)
    assert not calls and series.state.get() == ss.state_of(rows["t"].to_numpy(), rows["y"].to_numpy(), SPEC)
    assert [len(t) for t, _, _ in series.days.values()] == [24, 24, 24, 24, 4]
    # a correction and a load that is no newer than the one known
    late = pd.DataFrame({"t": [30 * hour, 98 * hour], "y": [1.0, 2.0], "seq": [5, ss.FROM_HISTORY]})
    [out] = series.handleInputRows(("a",), iter([late]), None)
    rows.loc[30, "y"] = 1.0
    assert tuple(out.iloc[0])[1:] == ss.state_of(rows["t"].to_numpy(), rows["y"].to_numpy(), SPEC)
    assert list(series.handleInputRows(("a",), iter([late]), None)) == []
