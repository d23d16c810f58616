"""Forecast states that follow a stream of loads, series by series.

The stream keeps the loads of every series, a day at a time, and beside them
its forecast state: the last values of each differencing level and the running
sum of the differenced load. Hours that continue a series extend its state from
the tail alone. A correction or a late hour moves later positions, so the state
of that one series is built anew from its own loads. Series that a batch does
not bring are not read.

The states go to a table with one row per series, from which forecasts start
without a look at the panel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from panelcast.functions.time import MICROS_PER_DAY, micros
from panelcast.operators.features import FeatureSpec
from panelcast.operators.forecast import build_states, tail_length
from panelcast.session import ship_package
from panelcast.sources import store

FROM_HISTORY = -(2**63)  # the sequence number of stored loads, which any arrival replaces
STATE_BUCKETS = 8
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def level_names(spec: FeatureSpec) -> list[str]:
    return [f"_lv{k}" for k in range(len(spec.differences) + 1)]


def state_schema(spec: FeatureSpec) -> str:
    return f"last_ds long, {', '.join(f'{c} array<double>' for c in level_names(spec))}, z_sum double, z_count long"


def state_of(t: np.ndarray, y: np.ndarray, spec: FeatureSpec) -> tuple:
    """The forecast state of a whole series from its loads in time order."""
    levels = [pd.Series(y)]
    for d in spec.differences:
        levels.append(levels[-1] - levels[-1].shift(d))
    n_tail = tail_length(spec)
    return int(t[-1]), *[v.to_list()[-n_tail:] for v in levels], float(levels[-1].sum()), int(levels[-1].count())


def extended(state: tuple, t: np.ndarray, y: np.ndarray, spec: FeatureSpec) -> tuple:
    """The state after loads that all follow its last hour."""
    levels = [list(v) for v in state[1:-2]]
    z_sum, z_count, n_tail = state[-2], state[-1], tail_length(spec)
    for value in y:
        for level, d in zip(levels, (*spec.differences, None)):
            before = level[-d] if d and len(level) >= d else np.nan
            level.append(float(value))
            if d:
                value = value - before
        if not np.isnan(value):
            z_sum, z_count = z_sum + float(value), z_count + 1
    return int(t[-1]), *[v[-n_tail:] for v in levels], z_sum, z_count


class SeriesStates(StatefulProcessor):
    """Takes the loads of one series and hands on its forecast state if they changed it."""

    def __init__(self, spec: FeatureSpec):
        self.spec = spec

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day int", "t array<long>, y array<double>, seq array<long>")
        self.state = handle.getValueState("state", state_schema(self.spec))

    def put(self, rows: pd.DataFrame, new: bool) -> tuple[np.ndarray, np.ndarray]:
        """Stores each load that is newer than the one known for its hour; returns their hours and loads in time order.

        A ``new`` series has no stored days to look up. A whole history comes this way, so rows are handled by day, not singly.
        """
        rows = rows.dropna(subset=["t"]).sort_values(["t", "seq"]).drop_duplicates("t", keep="last")
        t, y, seq = rows["t"].to_numpy("int64"), rows["y"].to_numpy(float), rows["seq"].astype("int64").to_numpy()
        newer = np.ones(len(t), bool)
        day = t // MICROS_PER_DAY
        starts = np.flatnonzero(np.diff(day, prepend=day[:1] - 1))
        for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(t)]):
            key, own = (int(day[first]),), slice(first, end)
            hours = t[own].tolist(), y[own].tolist(), seq[own].tolist()
            if not new and self.days.containsKey(key):
                known = {hour: (load, number) for hour, load, number in zip(*self.days.getValue(key))}
                newer[own] = [hour not in known or number > known[hour][1] for hour, _, number in zip(*hours)]
                if not newer[own].any():
                    continue
                known |= {hour: (load, number) for hour, load, number, is_newer in zip(*hours, newer[own]) if is_newer}
                hours = sorted(known), [known[h][0] for h in sorted(known)], [known[h][1] for h in sorted(known)]
            self.days.updateValue(key, hours)
        return t[newer], y[newer]

    def take(self, rows: pd.DataFrame) -> tuple | None:
        """Stores loads and returns the state that follows from them, if they changed it."""
        old = tuple(self.state.get()) if self.state.exists() else None
        t, y = self.put(rows, new=old is None)
        if not len(t):
            return None
        if old is None:
            new = state_of(t, y, self.spec)
        elif t[0] > old[0]:
            new = extended(old, t, y, self.spec)
        else:
            days = sorted((tuple(v) for v in self.days.values()), key=lambda v: v[0][0])
            new = state_of(np.concatenate([v[0] for v in days]), np.concatenate([v[1] for v in days]).astype(float), self.spec)
        self.state.update(new)
        return new

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.take(initialState)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.take(pd.concat(rows))
        if state:
            names = ["last_ds", *level_names(self.spec), "z_sum", "z_count"]
            yield pd.DataFrame([(key[0], *state)], columns=["unique_id", *names])


def merge_states(states: DataFrame, version: int, target: str) -> None:
    """Puts the states of some series into the table of all; the highest version of a series counts."""
    bucket = F.pmod(F.xxhash64("unique_id"), F.lit(STATE_BUCKETS)).cast("int")
    rows = states.withColumns({"version": F.lit(version).cast("long"), "bucket": bucket}).persist()
    try:
        if rows.limit(1).count():
            store.merge_partitions(rows, target, ["unique_id"], "version", ["bucket"])
    finally:
        rows.unpersist()


def read_states(spark: SparkSession, target: str) -> DataFrame:
    return store.read_merged(spark, target).drop("version", "bucket")


def stream_states(arrivals: DataFrame, history: DataFrame, spec: FeatureSpec, target: str, checkpoint: str,
                  after_batch=None) -> None:
    """Keeps the table of forecast states up to date with a stream of arrivals, to the end of what has arrived.

    ``history`` has one row per series and hour. It counts at the first start only; a restart goes on from the
    checkpoint. Arrivals without a load are ignored, and the largest ``arrival_id`` of an hour wins. ``after_batch``
    is called without arguments once the states of a batch are in the table.
    """
    from panelcast.streaming.jobs import run_to_end

    if spec.static:
        raise ValueError("states of a stream can't hold static features")
    spark = arrivals.sparkSession
    ship_package(spark)
    loads = lambda rows, seq: rows.select("unique_id", micros("ds").alias("t"), F.col("y").cast("double").alias("y"), seq.alias("seq"))
    if not store.is_folder(spark, target):
        merge_states(build_states(history, spec), -1, target)
    states = loads(arrivals.where("y is not null"), F.col("arrival_id")).groupBy("unique_id").transformWithStateInPandas(
        SeriesStates(spec), f"unique_id string, {state_schema(spec)}", "Update", "None",
        loads(history, F.lit(FROM_HISTORY)).groupBy("unique_id"),
    )

    def take(batch: DataFrame, batch_id: int) -> None:
        merge_states(batch, batch_id, target)
        if after_batch:
            after_batch()

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # keyed state of this kind needs it; a query keeps the provider it started with
    try:
        run_to_end(states, take, checkpoint, output_mode="update")
    finally:
        spark.conf.set(PROVIDER, before)
