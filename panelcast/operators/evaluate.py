"""Scoring forecasts against actuals and deciding promotions.

Errors are always ``y_pred - y``. Pooled scores aggregate all rows of a model
together; per-group scores first aggregate each (series, origin) and then take
the unweighted mean of the groups. Both are two partial aggregations with no
data collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import hours_between


def align_actuals(forecasts: DataFrame, actuals: DataFrame,
                  keys: tuple[str, ...] = ("unique_id", "ds")) -> DataFrame:
    """Inner join of forecasts (non-null ``y_pred``) with actual ``y`` on (series, hour).

    Both sides are hash partitioned on the same key; forecasts of one hour
    repeat once per origin, which the horizon bounds.
    """
    fc = forecasts.where(F.col("y_pred").isNotNull())
    act = actuals.select(*keys, "y")
    return fc.join(act, list(keys), "inner").withColumn("error", F.col("y_pred") - F.col("y"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fails when ``df`` has no row (one ``limit(1)`` probe)."""
    if not df.limit(1).collect():
        raise ValueError(f"{what}: no rows")
    return df


def rmse(err: Column) -> Column:
    return F.sqrt(F.avg(err * err))


def mae(err: Column) -> Column:
    return F.avg(F.abs(err))


def pooled_errors(aligned: DataFrame, by: tuple[str, ...] = ("model_alias",)) -> DataFrame:
    """Row count, RMSE and MAE over all rows of each group together."""
    e = F.col("error")
    return aligned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), rmse(e).alias("rmse"), mae(e).alias("mae")
    )


def backtest_scores(aligned: DataFrame, model_col: str = "model_alias",
                    group_cols: tuple[str, ...] = ("unique_id", "forecast_origin_ts")) -> DataFrame:
    """MAE, RMSE, MAPE and SMAPE per (model, series, origin), then their plain mean per model.

    MAPE skips rows with y = 0 (null for a group without any); a 0/0 SMAPE term
    counts 0. Neither is scaled by 2 or 100.
    """
    e, y, yp = F.col("error"), F.col("y"), F.col("y_pred")
    ape = F.when(y != 0, F.abs(e) / F.abs(y))
    denom = F.abs(y) + F.abs(yp)
    sape = F.when(denom == 0, F.lit(0.0)).otherwise(F.abs(e) / denom)
    per_group = aligned.groupBy(model_col, *group_cols).agg(
        mae(e).alias("mae"), rmse(e).alias("rmse"), F.avg(ape).alias("mape"), F.avg(sape).alias("smape")
    )
    return per_group.groupBy(model_col).agg(
        *[F.avg(c).alias(c) for c in ("mae", "rmse", "mape", "smape")]
    )


def accuracy_by_horizon(aligned: DataFrame, model_col: str = "model_alias") -> DataFrame:
    """Per model and horizon step: rows, MAE, RMSE and mean error (bias)."""
    e = F.col("error")
    return aligned.groupBy(model_col, "horizon_index").agg(
        F.count(F.lit(1)).alias("n"), mae(e).alias("mae"), rmse(e).alias("rmse"), F.avg(e).alias("bias")
    )


def run_score(runs: DataFrame) -> DataFrame:
    """Adds ``score`` (holdout RMSE when present, else backtest RMSE) and its source."""
    return runs.withColumns(
        {
            "score": F.coalesce("test_rmse", "cv_rmse"),
            "score_source": F.when(F.col("test_rmse").isNotNull(), "test")
            .when(F.col("cv_rmse").isNotNull(), "cv"),
        }
    )


def champion_history(runs: DataFrame) -> DataFrame:
    """Replays successful runs by finish time (then id) and marks promotions.

    A run is promoted when there is no champion yet or its score is strictly
    lower than the champion's. The champion's score is therefore the running
    minimum of earlier scores, and the champion the earliest run reaching it,
    so one running ``min`` of (score, order, run_id) replaces the sequential
    replay. The window is global because promotion is a total order over runs;
    its input is one row per training run.
    """
    ok = run_score(runs.where(F.col("status") == "ok"))
    order = Window.orderBy(
        F.col("finished_at").asc_nulls_last(), F.col("run_id")
    ).rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.min(
        F.when(F.col("score").isNotNull() & ~F.isnan("score"),
               F.struct(F.col("score").alias("s"), F.col("finished_at").alias("f"),
                        F.col("run_id").alias("r")))
    ).over(order)
    any_before = F.count(F.lit(1)).over(order)
    out = ok.withColumns({"_best": best_before, "_any": any_before})
    promoted = (F.col("_any") == 0) | (
        F.col("_best").isNotNull() & F.col("score").isNotNull() & (F.col("score") < F.col("_best.s"))
    )
    return out.select(
        "run_id", "score", "score_source",
        F.col("_best.r").alias("champion_before"),
        promoted.alias("promoted"),
    )


def challenger_wins(champion_score, challenger_score) -> bool:
    """The challenger wins without a champion score or with a strictly lower one.

    A missing or NaN challenger score never wins against a champion score.
    """
    def _ok(x):
        return x is not None and x == x

    if not _ok(champion_score):
        return True
    if not _ok(challenger_score):
        return False
    return challenger_score < champion_score


def audit_forecasts(forecasts: DataFrame, series: DataFrame, h: int = 24) -> DataFrame:
    """Completeness of every forecast run.

    A run should have ``h`` hours for each of ``series``. A row is misplaced if its series is unknown, its step is
    outside 1 to ``h``, or its hour is not that many hours after the origin.
    """
    known = series.select("unique_id").distinct().withColumn("_known", F.lit(True))
    expected = known.agg((F.count(F.lit(1)) * h).alias("n_expected"))
    step = (F.unix_micros("ds") - F.unix_micros("forecast_origin_ts")) == F.col("horizon_index") * F.lit(3_600_000_000)
    placed = F.coalesce(F.col("_known") & F.col("horizon_index").between(1, h) & step, F.lit(False))
    counts = forecasts.join(known, "unique_id", "left").groupBy("forecast_origin_ts").agg(
        F.count_if(placed & F.col("y_pred").isNotNull()).alias("n_ok"),
        F.count_if(placed & F.col("y_pred").isNull()).alias("n_null"),
        F.count_if(~placed).alias("n_misplaced"),
    )
    # one row with the expected count joins one row per run
    return counts.crossJoin(expected).select(
        "forecast_origin_ts", "n_expected", "n_ok", "n_null",
        (F.col("n_expected") - F.col("n_ok") - F.col("n_null")).alias("n_missing"), "n_misplaced",
        ((F.col("n_ok") == F.col("n_expected")) & (F.col("n_misplaced") == 0)).alias("complete"),
    )


def forecast_skill(aligned: DataFrame, actuals: DataFrame) -> DataFrame:
    """One minus the ratio of the model's mean error to that of the load 24 hours earlier.

    Forecasts without an actual that far back are left out of all figures.
    """
    day_before = actuals.select(
        "unique_id", F.timestamp_micros(F.unix_micros("ds") + F.lit(86_400_000_000)).alias("ds"), F.col("y").alias("_naive")
    )
    errors = aligned.join(day_before.where("_naive is not null"), ["unique_id", "ds"])
    out = errors.groupBy("model_alias").agg(
        F.count(F.lit(1)).alias("n"), mae(F.col("y_pred") - F.col("y")).alias("mae"), mae(F.col("_naive") - F.col("y")).alias("mae_naive")
    )
    return out.withColumn("skill", 1 - F.try_divide("mae", "mae_naive"))


def forecast_ranges(forecasts: DataFrame, actuals: DataFrame, origin_micros: int, percent: int = 90) -> DataFrame:
    """A range around each forecast made at ``origin_micros``, from how far earlier forecasts were off.

    Past errors are those of all forecasts for hours up to the origin. A forecast uses those of its own series, model
    and step; the margin is the smallest of them that at least ``percent`` % don't exceed. Without past errors, or
    without a forecast, the bounds are null. The errors of one group, one for each forecast run, fit in one row.
    """
    group = ["unique_id", "model_alias", "horizon_index"]
    past = align_actuals(forecasts.where(F.unix_micros("ds") <= F.lit(origin_micros)), actuals).where("error is not null")
    errors = past.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(F.abs("error"))).alias("_errors")
    )
    # counted in whole numbers, so that rounding can't move the place
    place = F.expr(f"cast((_n * {int(percent)} + 99) div 100 as int)")
    margins = errors.withColumn("_margin", F.element_at("_errors", place)).drop("_errors")
    newest = forecasts.where(F.unix_micros("forecast_origin_ts") == F.lit(origin_micros))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return newest.join(margins, same, "left").select(
        "unique_id", "ds", "horizon_index", "model_alias", "y_pred", F.coalesce("_n", F.lit(0)).cast("long").alias("n_past"),
        (F.col("y_pred") - F.col("_margin")).alias("lower"), (F.col("y_pred") + F.col("_margin")).alias("upper"),
    )


def peak_check(aligned: DataFrame, h: int = 24) -> DataFrame:
    """Per forecast run, hour and height of the largest total load, as it was and as it was forecast.

    Only series with a row for each of the ``h`` steps count, so that every total covers the same series; a run without
    such a series is left out. The earliest hour wins ties.
    """
    series = Window.partitionBy("forecast_origin_ts", "unique_id")
    steps = F.size(F.collect_set(F.when(F.col("horizon_index").between(1, h), F.col("horizon_index"))).over(series))
    whole = aligned.withColumns({"_steps": steps, "_first": F.min("ds").over(series)}).where(F.col("_steps") == h)
    totals = whole.groupBy("forecast_origin_ts", "ds").agg(
        F.sum("y").alias("y"), F.sum("y_pred").alias("y_pred"), F.count_if(F.col("ds") == F.col("_first")).alias("_series")
    )

    def peak(total: str) -> Column:
        return F.max(F.struct(F.col(total).alias("load"), (-F.unix_micros("ds")).alias("_early"), F.col("ds").alias("ds")))

    runs = totals.groupBy("forecast_origin_ts").agg(
        F.sum("_series").alias("n_series"), peak("y").alias("_peak"), peak("y_pred").alias("_forecast")
    )
    return runs.select(
        "forecast_origin_ts", "n_series", F.col("_peak.ds").alias("peak_ds"), F.col("_peak.load").alias("peak_load"),
        F.col("_forecast.ds").alias("forecast_peak_ds"), F.col("_forecast.load").alias("forecast_peak_load"),
        hours_between("_forecast.ds", "_peak.ds").cast("int").alias("hours_off"),
    )
