"""Recursive multi-step forecasting from per-series state.

Lag 1 at step 2 is the forecast of step 1, so no window function can express
the recursion. Each series (or series and backtest fold) is reduced to one
state row: the last values of the differenced target and of every
differencing level, the running sum and count of the differenced target, the
last time, and optionally its future covariates. ``mapInPandas`` then steps
through the horizon for a whole Arrow batch of series at once with NumPy;
the model is only its fitted parameters, shipped in the closure.

Building the state is one hash exchange by series: levels, running sums and
the ranking that keeps the tail share one window partitioning, and the tail
kept per series is bounded by the longest lag, not by the series length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros
from panelcast.operators.features import FeatureSpec
from panelcast.operators.models import FittedModel
from panelcast.session import ship_package


def tail_length(spec: FeatureSpec) -> int:
    return max(spec.history_needed, max(spec.differences, default=0), 1)


def build_states(panel: DataFrame, spec: FeatureSpec, group_cols: tuple[str, ...] = ("unique_id",),
                 future: DataFrame | None = None) -> DataFrame:
    """One state row per group from the group's rows (in ``ds`` order).

    ``future`` optionally holds per-group covariate rows after the state
    (group columns, ``ds`` and the dynamic covariates); they are packed into
    arrays of at most the horizon length.
    """
    groups = list(group_cols)
    n_tail = tail_length(spec)
    w = Window.partitionBy(*groups).orderBy("ds")
    levels = ["_lv0"]
    df = panel.select(*groups, "ds", F.col(spec.target).cast("double").alias("_lv0"),
                      *[F.col(c) for c in spec.static])
    for k, d in enumerate(spec.differences, start=1):
        df = df.withColumn(f"_lv{k}", F.col(f"_lv{k - 1}") - F.lag(f"_lv{k - 1}", d).over(w))
        levels.append(f"_lv{k}")
    z = levels[-1]
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns(
        {
            "_zsum": F.sum(z).over(run),
            "_zcnt": F.count(z).over(run),
            "_rn": F.row_number().over(Window.partitionBy(*groups).orderBy(F.col("ds").desc())),
        }
    ).where(F.col("_rn") <= n_tail)
    packed = F.struct(micros("ds").alias("t"), *[F.col(c).alias(c) for c in levels])
    states = df.groupBy(*groups).agg(
        F.sort_array(F.collect_list(packed)).alias("_tail"),
        F.max_by("_zsum", "ds").alias("z_sum"),
        F.max_by("_zcnt", "ds").alias("z_count"),
        *[F.max_by(c, "ds").alias(c) for c in spec.static],
    )
    out = states.select(
        *groups,
        F.element_at(F.col("_tail.t"), -1).alias("last_ds"),
        *[F.col(f"_tail.{c}").alias(c) for c in levels],
        F.coalesce("z_sum", F.lit(0.0)).alias("z_sum"),
        F.col("z_count").cast("long").alias("z_count"),
        *spec.static,
    )
    if future is not None and spec.dynamic:
        fut = future.select(
            *groups,
            F.struct(micros("ds").alias("t"),
                     *[F.col(c).cast("double").alias(c) for c in spec.dynamic]).alias("_f"),
        ).groupBy(*groups).agg(F.sort_array(F.collect_list("_f")).alias("_fut"))
        out = out.join(fut, groups, "left").select(
            *out.columns,
            F.col("_fut.t").alias("fut_ds"),
            *[F.col(f"_fut.{c}").alias(f"fut_{c}") for c in spec.dynamic],
        )
    return out


def _date_part(name: str, t: np.ndarray) -> np.ndarray:
    days = np.floor_divide(t, MICROS_PER_DAY)
    if name == "hour":
        return np.mod(np.floor_divide(t, MICROS_PER_HOUR), 24).astype(float)
    if name in ("dayofweek", "weekday"):
        return np.mod(days + 3, 7).astype(float)
    dates = pd.to_datetime(days, unit="D")
    parts = {
        "day": dates.day, "month": dates.month, "quarter": dates.quarter,
        "year": dates.year, "dayofyear": dates.dayofyear,
    }
    return np.asarray(parts[name], dtype=float)


def _matrix(col: pd.Series, width: int) -> np.ndarray:
    """Right-aligned 2-D float array from a column of lists, NaN padded on the left."""
    out = np.full((len(col), width), np.nan)
    for i, values in enumerate(col):
        if values is None:
            continue
        arr = np.asarray([np.nan if v is None else v for v in values], dtype=float)[-width:]
        if len(arr):
            out[i, width - len(arr):] = arr
    return out


def _filled(values: np.ndarray) -> np.ndarray:
    """Closes holes along each row with the value before, then with the value after."""
    return pd.DataFrame(values).ffill(axis=1).bfill(axis=1).to_numpy()


def step_through(batch: pd.DataFrame, model: FittedModel, spec: FeatureSpec, h: int,
                 group_cols: list[str], shared_future: dict | None,
                 origin: int | np.ndarray | None = None) -> pd.DataFrame:
    """The recursion for one Arrow batch of state rows.

    With an ``origin`` (epoch microseconds, one for all or one per row), a series that ended
    before it is stepped up to it first, and only the ``h`` steps after the origin are returned.
    """
    n = len(batch)
    step_micros = spec.freq_hours * MICROS_PER_HOUR
    last = batch["last_ds"].to_numpy(dtype=np.int64)
    if origin is not None:
        wanted = h
        h += max(0, int((origin - last).max() // step_micros))
    n_tail = tail_length(spec)
    width = n_tail + h
    n_levels = len(spec.differences) + 1
    lv = [np.full((n, width), np.nan) for _ in range(n_levels)]
    for k in range(n_levels):
        lv[k][:, :n_tail] = _matrix(batch[f"_lv{k}"], n_tail)
    zsum = batch["z_sum"].to_numpy(dtype=float).copy()
    zcnt = batch["z_count"].to_numpy(dtype=float).copy()
    # per-step running (sum, count) for expanding means of lag > 1
    sums_hist = [zsum.copy()]
    cnts_hist = [zcnt.copy()]
    z = lv[-1]
    zt = z[:, :n_tail]
    for j in range(1, max(spec.expanding_lags, default=1)):
        # totals up to j rows before the end of the tail
        tail_part = zt[:, n_tail - j:]
        sums_hist.insert(0, zsum - np.nansum(tail_part, axis=1))
        cnts_hist.insert(0, zcnt - np.sum(~np.isnan(tail_part), axis=1))
    fut = {}
    if spec.dynamic:
        if "fut_ds" in batch.columns:
            for c in spec.dynamic:
                fut[c] = np.full((n, h), np.nan)
            for i in range(n):
                ts = batch["fut_ds"].iat[i]
                if ts is None:
                    continue
                for c in spec.dynamic:
                    vals = batch[f"fut_{c}"].iat[i]
                    for t, v in zip(ts, vals):
                        s = (int(t) - int(last[i])) // step_micros
                        if 1 <= s <= h and v is not None:
                            fut[c][i, s - 1] = v
            fut = {c: _filled(values) for c, values in fut.items()}
        else:
            table = pd.DataFrame.from_dict(shared_future or {}, orient="index", columns=list(spec.dynamic), dtype=float)
            row = table.index.get_indexer((last[:, None] + np.arange(1, h + 1) * step_micros).ravel())
            # row -1, an hour without covariates, finds the row of nulls at the end
            values = np.vstack([table.to_numpy(), np.full(len(spec.dynamic), np.nan)])[row]
            fut = {c: values[:, i].reshape(n, h) for i, c in enumerate(spec.dynamic)}
    statics = {c: batch[c].to_numpy(dtype=float) for c in spec.static}
    out_ds, out_step, out_z, out_y = [], [], [], []
    for s in range(1, h + 1):
        pos = n_tail + s - 1  # column of the value being predicted
        t = last + s * step_micros
        cols = []
        for k in spec.lags:
            cols.append(z[:, pos - k])
        for k in spec.expanding_lags:
            sm, ct = sums_hist[-k], cnts_hist[-k]
            with np.errstate(invalid="ignore", divide="ignore"):
                cols.append(np.where(ct > 0, sm / np.where(ct > 0, ct, 1), np.nan))
        for lag, size in spec.rolling:
            # a missing value anywhere in the window makes the mean missing
            cols.append(z[:, pos - lag - size + 1: pos - lag + 1].mean(axis=1))
        for name in spec.date_features:
            cols.append(_date_part(name, t))
        for c in spec.dynamic:
            cols.append(fut[c][:, s - 1])
        for c in spec.static:
            cols.append(statics[c])
        x = np.column_stack(cols) if cols else np.zeros((n, 0))
        bad = np.isnan(x).any(axis=1)
        zhat = model.predict(np.where(np.isnan(x), 0.0, x))
        zhat = np.where(bad, np.nan, zhat)
        z[:, pos] = zhat
        # undo the differences from the last level back to the target
        for k in range(n_levels - 1, 0, -1):
            d = spec.differences[k - 1]
            lv[k - 1][:, pos] = lv[k][:, pos] + lv[k - 1][:, pos - d]
        new_sum = sums_hist[-1] + np.where(np.isnan(zhat), 0.0, zhat)
        new_cnt = cnts_hist[-1] + (~np.isnan(zhat)).astype(float)
        sums_hist.append(new_sum)
        cnts_hist.append(new_cnt)
        out_ds.append(t)
        out_step.append(np.full(n, s))
        out_z.append(zhat)
        out_y.append(lv[0][:, pos].copy())
    result = {c: np.tile(batch[c].to_numpy(), h) for c in group_cols}
    result["step"] = np.concatenate(out_step).astype(np.int32)
    result["ds_micros"] = np.concatenate(out_ds).astype(np.int64)
    result["z_hat"] = np.concatenate(out_z)
    result["y_pred"] = np.concatenate(out_y)
    out = pd.DataFrame(result)
    if origin is not None:
        start = np.tile(np.broadcast_to(origin, n), h)
        out["step"] = ((out["ds_micros"] - start) // step_micros).astype(np.int32)
        out = out[(out["step"] >= 1) & (out["step"] <= wanted)]
    return out


def recursive_forecast(states: DataFrame, model: FittedModel, spec: FeatureSpec, h: int | None = None,
                       group_cols: tuple[str, ...] = ("unique_id",),
                       shared_future: dict | None = None,
                       origin_micros: int | str | None = None) -> DataFrame:
    """Forecasts ``h`` steps for every state row: predict the differenced target,
    feed it back into the lags and means, undo the differencing.

    The steps follow each state's own last hour, or ``origin_micros`` if given: then every
    series gets the ``h`` hours after that origin, however early its rows end. It is one time
    for all, or the name of the column of ``states`` that holds the time of each.

    ``shared_future`` maps epoch microseconds to the dynamic covariate values
    when the covariates are the same for every series.
    """
    return forecast_by_model(states, {0: model}, spec, h, group_cols, shared_future, origin_micros).drop("model_id")


def forecast_by_model(states: DataFrame, models: dict[int, FittedModel], spec: FeatureSpec, h: int | None = None,
                      group_cols: tuple[str, ...] = ("unique_id",), shared_future: dict | None = None,
                      origin_micros: int | str | None = None) -> DataFrame:
    """``recursive_forecast`` with each of several models in one pass over the states, told apart by ``model_id``."""
    h = h or spec.h
    if h < 1:
        raise ValueError("h must be at least 1")
    groups = list(group_cols)
    fields = [states.schema[c] for c in groups]
    schema = T.StructType(
        [T.StructField("model_id", T.LongType()),
         *fields,
         T.StructField("step", T.IntegerType()),
         T.StructField("ds_micros", T.LongType()),
         T.StructField("z_hat", T.DoubleType()),
         T.StructField("y_pred", T.DoubleType())]
    )

    # the fitted parameters (a tree ensemble can hold many nodes) and the shared
    # covariates travel once per executor as a broadcast, not with every task
    spark = states.sparkSession
    shared = spark.sparkContext.broadcast((models, shared_future))

    def run(batches):
        fitted, future = shared.value
        for batch in batches:
            if not len(batch):
                continue
            origin = batch[origin_micros].to_numpy() if isinstance(origin_micros, str) else origin_micros
            for model_id, model in fitted.items():
                out = step_through(batch, model, spec, h, groups, future, origin)
                out.insert(0, "model_id", model_id)
                yield out

    ship_package(spark)
    out = states.mapInPandas(run, schema)
    return out.select("model_id", *groups, "step", F.timestamp_micros("ds_micros").alias("ds"), "z_hat", "y_pred")


def states_at_origins(panel: DataFrame, origins: DataFrame, spec: FeatureSpec, history_hours: int = 8760) -> DataFrame:
    """The state of every series at each of its origins, from one pass over the panel.

    ``origins`` has ``unique_id`` and ``origin`` (epoch microseconds). A state is that of ``build_states`` over the
    rows from ``history_hours`` before the origin up to the origin, so nothing later has a part in it. The rows of a
    series, one per hour, meet its origins in one group; running sums serve all origins, and no history is copied. An
    origin before the first row of a series has no state; one with too short a history fails.
    """
    n_tail, warm_up = tail_length(spec), sum(spec.differences)
    needed = warm_up + max(spec.lags, default=0)
    levels = [f"_lv{k}" for k in range(len(spec.differences) + 1)]
    static = "".join(f", {c} double" for c in spec.static)
    schema = (f"unique_id string, origin long, last_ds long, {', '.join(f'{c} array<double>' for c in levels)}, "
              f"z_sum double, z_count long{static}")

    def states_of(rows: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("t")
        t, origin = rows["t"].to_numpy(), cuts["origin"].to_numpy()
        end = np.searchsorted(t, origin, "right")
        start = np.searchsorted(t, origin - history_hours * MICROS_PER_HOUR, "left")
        known = end > start
        origin, start, end = origin[known], start[known], end[known]
        if (end - start < needed).any():
            raise ValueError(f"under {needed} hours of history: {rows['unique_id'].iat[0]}")
        values = [rows["y"].astype(float)]
        for d in spec.differences:
            values.append(values[-1] - values[-1].shift(d))
        sums = np.append(0.0, values[-1].fillna(0.0).cumsum())
        counts = np.append(0, values[-1].notna().cumsum())
        first = start + warm_up  # the rows before have no difference within the history
        out = {"unique_id": cuts["series"].to_numpy()[known], "origin": origin, "last_ds": t[end - 1]}
        for name, level in zip(levels, values):
            level = level.to_numpy()
            out[name] = [level[max(a, b - n_tail):b] for a, b in zip(start, end)]
        out |= {"z_sum": sums[end] - sums[first], "z_count": counts[end] - counts[first]}
        return pd.DataFrame(out | {c: rows[c].to_numpy(dtype=float)[end - 1] for c in spec.static})

    ship_package(panel.sparkSession)
    rows = panel.select("unique_id", micros("ds").alias("t"), F.col(spec.target).alias("y"), *spec.static)
    # under a name of its own, the key stays distinct when the origins derive from the panel
    cuts = origins.select(F.col("unique_id").alias("series"), "origin")
    return rows.groupBy("unique_id").cogroup(cuts.groupBy("series")).applyInPandas(states_of, schema)


def undifference(zhat: DataFrame, history: DataFrame, d: int | tuple[int, ...] = 24) -> DataFrame:
    """Levels from predicted differences, for any number of steps and several differences.

    ``d`` lists the differences in the order in which they were taken; they are undone from the last to the first. The
    level of step h is the predicted differences of steps h, h - d, h - 2d and so on, plus the last history value of the
    same place in the cycle. It is null when one of these is missing.

    Only the longest difference's number of last rows is kept of each series, then joined on (series, place).
    """
    differences = (d,) if isinstance(d, int) else tuple(d)
    by_time = Window.partitionBy("unique_id").orderBy("ds")
    rows = history.select("unique_id", "ds", F.col("y").alias("_lv0"))
    for k, size in enumerate(differences[:-1], start=1):
        rows = rows.withColumn(f"_lv{k}", F.col(f"_lv{k - 1}") - F.lag(f"_lv{k - 1}", size).over(by_time))
    newest_first = Window.partitionBy("unique_id").orderBy(F.col("ds").desc())
    tail = rows.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= max(differences))
    out = zhat.select("unique_id", "ds", "horizon_index", F.col("zhat").alias("_value"))
    for k, size in reversed(list(enumerate(differences))):
        place = F.pmod(F.col("horizon_index") - 1, F.lit(size))
        chain = Window.partitionBy("unique_id", "_back").orderBy("horizon_index").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        steps = F.floor((F.col("horizon_index") - 1) / size) + 1
        summed = F.when(F.count("_value").over(chain) == steps, F.sum("_value").over(chain))
        base = tail.select("unique_id", "_back", F.col(f"_lv{k}").alias("_base"))
        out = out.withColumn("_back", F.lit(size) - place).withColumn("_value", summed).join(
            base, ["unique_id", "_back"], "left").select("unique_id", "ds", "horizon_index", (F.col("_value") + F.col("_base")).alias("_value"))
    return out.withColumnRenamed("_value", "y_hat")


def build_fold_states(panel: DataFrame, spec: FeatureSpec, cut_micros: int,
                      n_windows: int = 4) -> tuple[DataFrame, DataFrame]:
    """Backtest states of every series and fold from one pass over the panel.

    For a series whose last training hour is L, fold i has cutoff
    L - (n - i) * h hours. One window pass computes the differencing levels,
    running sums of the differenced target, each row's position and, per
    fold, how many rows lie at or before its cutoff. A row then belongs to
    fold i's tail when it is among the last ``tail_length`` rows at or before
    that cutoff, and to fold i's test window when it lies in
    (cutoff, cutoff + h]. Only those rows (at most n_windows copies of the
    last few hundred rows of a series) are grouped; the history is never
    copied per fold.

    Returns ``(states, test_rows)``: states keyed by (unique_id, fold) with the
    fold's future covariates, and the test rows (unique_id, fold, cutoff_micros,
    ds, y).
    """
    n_tail = tail_length(spec)
    step = spec.h * spec.freq_hours * MICROS_PER_HOUR
    part = Window.partitionBy("unique_id")
    w = part.orderBy("ds")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = micros("ds")
    df = panel.select("unique_id", "ds", F.col(spec.target).cast("double").alias("_lv0"),
                      *[F.col(c).cast("double").alias(c) for c in spec.dynamic],
                      *[F.col(c) for c in spec.static])
    levels = ["_lv0"]
    for k, d in enumerate(spec.differences, start=1):
        df = df.withColumn(f"_lv{k}", F.col(f"_lv{k - 1}") - F.lag(f"_lv{k - 1}", d).over(w))
        levels.append(f"_lv{k}")
    z = levels[-1]
    last_train = F.max(F.when(t <= F.lit(cut_micros), t)).over(part)
    df = df.withColumns({
        "_zsum": F.sum(z).over(run),
        "_zcnt": F.count(z).over(run),
        "_pos": F.row_number().over(w),
        "_L": last_train,
    })
    cut = [F.col("_L") - F.lit((n_windows - i) * step) for i in range(n_windows)]
    df = df.withColumns({f"_n{i}": F.count_if(t <= cut[i]).over(part) for i in range(n_windows)})
    tail_folds = F.filter(
        F.array(*[F.when((F.col("_pos") <= F.col(f"_n{i}"))
                         & (F.col("_pos") > F.col(f"_n{i}") - F.lit(n_tail)), F.lit(i))
                  for i in range(n_windows)]),
        lambda x: x.isNotNull(),
    )
    back = F.col("_L") - t
    test_fold = F.lit(n_windows - 1) - F.floor(back / F.lit(step))
    in_test = (t <= F.col("_L")) & (test_fold >= 0) & (test_fold < n_windows)
    df = df.withColumns({"_tail_folds": tail_folds,
                         "_test_fold": F.when(in_test, test_fold.cast("int"))})
    df = df.where((F.size("_tail_folds") > 0) | F.col("_test_fold").isNotNull())

    packed = F.struct(t.alias("t"), *[F.col(c).alias(c) for c in levels])
    tails = df.select("*", F.explode("_tail_folds").alias("fold")).groupBy("unique_id", "fold").agg(
        F.sort_array(F.collect_list(packed)).alias("_tail"),
        F.max_by("_zsum", "ds").alias("z_sum"),
        F.max_by("_zcnt", "ds").alias("z_count"),
        F.max("_L").alias("_L"),
        *[F.max_by(c, "ds").alias(c) for c in spec.static],
    )
    states = tails.select(
        "unique_id", F.col("fold").cast("int").alias("fold"),
        (F.col("_L") - (F.lit(n_windows) - F.col("fold")).cast("long") * F.lit(step)).alias("cutoff_micros"),
        F.element_at(F.col("_tail.t"), -1).alias("last_ds"),
        *[F.col(f"_tail.{c}").alias(c) for c in levels],
        F.coalesce("z_sum", F.lit(0.0)).alias("z_sum"),
        F.col("z_count").cast("long").alias("z_count"),
        *spec.static,
    )
    test_rows = df.where(F.col("_test_fold").isNotNull()).select(
        "unique_id", F.col("_test_fold").alias("fold"),
        (F.col("_L") - (F.lit(n_windows) - F.col("_test_fold")).cast("long") * F.lit(step)).alias("cutoff_micros"),
        "ds", F.col("_lv0").alias("y"), *spec.dynamic,
    )
    if spec.dynamic:
        fut = test_rows.select(
            "unique_id", "fold",
            F.struct(micros("ds").alias("t"), *[F.col(c).alias(c) for c in spec.dynamic]).alias("_f"),
        ).groupBy("unique_id", "fold").agg(F.sort_array(F.collect_list("_f")).alias("_fut"))
        states = states.join(fut, ["unique_id", "fold"], "left").select(
            *states.columns,
            F.col("_fut.t").alias("fut_ds"),
            *[F.col(f"_fut.{c}").alias(f"fut_{c}") for c in spec.dynamic],
        )
    return states, test_rows.select("unique_id", "fold", "cutoff_micros", "ds", "y")
