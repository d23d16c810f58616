"""Queries that fit, forecast with and score models on the stored panel."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.time import MICROS_PER_HOUR, max_micros, micros, ts_lit
from panelcast.operators import evaluate as ev
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import models as md
from panelcast.operators import panel as pn
from panelcast.operators.features import FeatureSpec
from panelcast.plans import training as tr
from panelcast.plans.panel import stored
from panelcast.session import new_run_folder, ship_package
from panelcast.sources.model_store import load_forecaster, save_forecaster
from panelcast.sources.tables import load

SPEC = tr.SPEC
DEFAULT_LINEAR = md.Candidate("linear", "linear", {"fit_intercept": True})
GRADIENT_BOOSTING = md.Candidate("gbr", "gbr", {"n_estimators": 100, "max_depth": 3,
                                                "learning_rate": 0.1})
# the forest settings the training configuration lists for this optional family
RANDOM_FOREST = md.Candidate("rf", "rf", {"n_estimators": 200, "max_depth": 10,
                                          "min_samples_leaf": 1})

WEEK, YEAR, HISTORY_SHOWN = 168, 8760, 168  # hours
DIFFERENCINGS = ((), (24,), (168,), (24, 168))
ORDER_VALUE = pn.DailyTotals("o_orderpriority", "o_orderdate", "o_totalprice")
DAILY = FeatureSpec(lags=(1, 7, 28), differences=(7,), expanding_lags=(), rolling=(), date_features=("dayofweek",),
                    dynamic=(), h=7, freq_hours=24)


def _prepared(spark: SparkSession, data_dir: str) -> tr.Prepared:
    """Stored panel, persisted design matrix and train/test cut."""
    return tr.prepare(stored(spark, data_dir))


def model_summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A summary frame of fitted candidates and their holdout scores."""
    return spark.createDataFrame(
        rows,
        "model string, family string, n_trees int, n_nodes long, n_rows long, "
        "holdout_n long, holdout_rmse double, holdout_mae double",
    )


def _fit_and_score(spark: SparkSession, data_dir: str, prep: tr.Prepared,
                   candidates: list[md.Candidate]) -> DataFrame:
    """Fits each candidate on the training split (concurrently), forecasts the holdout
    recursively and scores it."""
    ship_package(spark)
    tr.fit_together(prep, [(c, tr.Rows(until_micros=prep.cut_micros)) for c in candidates])

    def run(c: md.Candidate):
        fitted = tr.fit_on_train(prep, c)
        score = tr.score_row(tr.forecast_holdout(spark, data_dir, prep, fitted))
        n_nodes = sum(len(t["value"]) for t in fitted.trees)
        return (c.alias, c.family, len(fitted.trees), n_nodes, fitted.n_rows,
                score["n"], score["rmse"], score["mae"])

    with ThreadPoolExecutor(max_workers=max(1, len(candidates))) as pool:
        rows = list(pool.map(run, candidates))
    prep.release()
    return model_summary(spark, rows)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients on the training split: one row per term."""
    prep = _prepared(spark, data_dir)
    fitted = tr.fit_on_train(prep, DEFAULT_LINEAR)
    prep.release()
    rows = [(name, float(c), fitted.n_rows) for name, c in zip(fitted.features, fitted.coefficients)]
    rows.append(("intercept", float(fitted.intercept), fitted.n_rows))
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows long")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured boosted-tree candidates, fitted and scored on the holdout."""
    cands = [c for c in tr.load_candidates(spark, data_dir) if c.family == "lightgbm"]
    return _fit_and_score(spark, data_dir, _prepared(spark, data_dir), cands)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bagged-tree candidate fitted on the training split and scored on the holdout."""
    return _fit_and_score(spark, data_dir, _prepared(spark, data_dir), [RANDOM_FOREST])


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-wise boosting candidate fitted on the training split and scored on the holdout."""
    return _fit_and_score(spark, data_dir, _prepared(spark, data_dir), [GRADIENT_BOOSTING])


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 hourly forecasts per series from the end of the training split."""
    prep = _prepared(spark, data_dir)
    fitted = tr.fit_on_train(prep, DEFAULT_LINEAR)
    prep.release()
    states = tr.states_at(prep.panel, prep.cut_micros)
    first = states.agg(F.min("last_ds")).first()[0]
    future = tr.covariates_after(spark, data_dir, int(first), SPEC, prep.cut_micros)
    return tr.forecast(states, fitted, future, SPEC, prep.cut_micros).select(
        "unique_id", F.col("step").alias("horizon_index"), "ds", "z_hat", "y_pred"
    )


def _first_linear(spark: SparkSession, data_dir: str) -> md.Candidate:
    """The first configured linear candidate."""
    return next(c for c in tr.load_candidates(spark, data_dir) if c.family == "linear")


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four refits and 24-hour forecasts of the first linear candidate."""
    prep = _prepared(spark, data_dir)
    result = tr.backtest(prep, _first_linear(spark, data_dir))
    prep.release()
    return result


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of every configured candidate by pooled backtest RMSE."""
    prep = _prepared(spark, data_dir)
    board = tr.select_model(prep, tr.load_candidates(spark, data_dir))
    prep.release()
    return board


def backtest_all_candidates_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled errors of every configured candidate in each backtest fold, to see whether the winner is stable."""
    prep = _prepared(spark, data_dir)
    results = tr.backtest_all(prep, tr.load_candidates(spark, data_dir),
                              shared_future=tr.calendar_covariates(spark, data_dir))
    prep.release()
    rows = reduce(DataFrame.unionByName, results.values())
    return ev.pooled_errors(rows.withColumn("error", F.col("y_pred") - F.col("y")), ("model", "fold")).withColumnRenamed(
        "model", "alias")


def fitted_forecaster(spark: SparkSession, data_dir: str, candidate: md.Candidate | None = None):
    """A candidate fitted on the training split with each series' state at the split."""
    prep = _prepared(spark, data_dir)
    cand = candidate or _first_linear(spark, data_dir)
    fitted = tr.fit_on_train(prep, cand)
    prep.release()
    states = tr.states_at(prep.panel, prep.cut_micros)
    return prep, fitted, states


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refits the candidate that wins the backtest on the whole training split; returns each series' captured state."""
    prep, candidates = _prepared(spark, data_dir), tr.load_candidates(spark, data_dir)
    tr.fit_together(prep, tr.every_fold(candidates) + [(c, tr.Rows(until_micros=prep.cut_micros)) for c in candidates])
    best = tr.select_model(prep, candidates).where("winner").first()
    if best is None:
        raise ValueError("no candidate produced a finite backtest score")
    fitted = tr.fit_on_train(prep, next(c for c in candidates if c.alias == best["model"]))
    prep.release()
    states = tr.states_at(prep.panel, prep.cut_micros)
    return states.select(
        F.lit(fitted.alias).alias("model"), "unique_id",
        F.timestamp_micros("last_ds").alias("last_ds"),
        F.size("_lv0").alias("n_tail"), "z_sum", "z_count",
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout forecast joined with actuals, with the pooled RMSE and MAE on every row."""
    prep = _prepared(spark, data_dir)
    fitted = tr.fit_on_train(prep, DEFAULT_LINEAR)
    prep.release()
    joined = tr.forecast_holdout(spark, data_dir, prep, fitted)
    score = tr.score_row(joined)
    return joined.select(
        "unique_id", "ds", F.col("step").alias("horizon_index"), "y", "y_pred", "error",
        F.lit(score["rmse"]).alias("rmse_test"), F.lit(score["mae"]).alias("mae_test"),
    )


def compare_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion and challenger scored on the same holdout, and which of them wins."""
    prep = _prepared(spark, data_dir)
    fitted = tr.fit_on_train(prep, DEFAULT_LINEAR)
    challenger = tr.score_row(tr.forecast_holdout(spark, data_dir, prep, fitted))
    champion, score = tr.champion_on_holdout(spark, data_dir, prep)
    prep.release()
    return spark.createDataFrame(
        [(
            champion and int(champion["run_id"]), champion and champion["model_alias"], score,
            fitted.alias, float(challenger["rmse"]), float(challenger["mae"]),
            ev.challenger_wins(score, challenger["rmse"]),
        )],
        "champion_run_id long, champion string, champion_rmse_test double, "
        "challenger string, challenger_rmse_test double, challenger_mae_test double, "
        "challenger_wins boolean",
    )


def save_load_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves a fitted forecaster, loads it back and forecasts with the stored spec."""
    prep, fitted, states = fitted_forecaster(spark, data_dir)
    path = new_run_folder(spark, "forecasters")
    save_forecaster(path, fitted, SPEC, states, {"cut_micros": prep.cut_micros})
    saved = load_forecaster(spark, path)
    first = saved.state.agg(F.min("last_ds")).first()[0]
    future = tr.covariates_after(spark, data_dir, int(first), saved.spec, prep.cut_micros)
    return tr.forecast(saved.state, saved.model, future, saved.spec, prep.cut_micros)


def forecast_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved model forecasts from new history (stored panel plus arrivals) without refit."""
    from panelcast.plans.panel import merged

    prep, fitted, states = fitted_forecaster(spark, data_dir)
    path = new_run_folder(spark, "forecasters")
    save_forecaster(path, fitted, SPEC, None, {})
    saved = load_forecaster(spark, path, with_state=False)
    new_history = merged(spark, data_dir).select("unique_id", "ds", "y", *saved.spec.dynamic)
    new_states = fc.build_states(new_history, saved.spec)
    lo, hi = new_states.agg(F.min("last_ds"), F.max("last_ds")).collect()[0]
    future = tr.covariates_after(spark, data_dir, int(lo), saved.spec, int(hi))
    return tr.forecast(new_states, saved.model, future, saved.spec, int(hi))


def latest_fold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest backtest fold laid out for plotting: a week of history per series, then load and forecast per candidate."""
    prep, fold = _prepared(spark, data_dir), tr.N_WINDOWS - 1
    results = tr.backtest_all(prep, tr.load_candidates(spark, data_dir), only_fold=fold,
                              shared_future=tr.calendar_covariates(spark, data_dir))
    prep.release()
    cutoffs = tr.fold_cutoffs(prep.panel, prep.cut_micros).where(F.col("fold") == fold)
    newest_first = Window.partitionBy("unique_id").orderBy(F.col("ds").desc())
    history = (
        prep.panel.join(cutoffs, "unique_id").where(micros("ds") <= F.col("cutoff_micros"))
        .withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= HISTORY_SHOWN)
        .select("unique_id", "ds", F.lit("history").alias("curve"), "y", F.lit(None).cast("double").alias("y_pred"))
    )
    curves = [r.select("unique_id", "ds", F.col("model").alias("curve"), "y", "y_pred") for r in results.values()]
    return reduce(DataFrame.unionByName, curves, history)


def compare_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which differencing of the load forecasts a whole week best: a linear fit for each, scored on the last week.

    Neither the fits nor the forecasts see a load of that week. Every setting reads the panel several times, so it is
    written once; a fit takes two passes over its design matrix.
    """
    panel = tr.written(stored(spark, data_dir), "compared_panels")
    origin = max_micros(panel, "ds") - WEEK * MICROS_PER_HOUR
    known = panel.where(F.col("ds") <= ts_lit(origin))
    actual = panel.where(F.col("ds") > ts_lit(origin)).select("unique_id", "ds", "y")
    recent = known.where(F.col("ds") >= ts_lit(origin - YEAR * MICROS_PER_HOUR))
    future = tr.calendar_covariates(spark, data_dir)
    hours = range(origin + MICROS_PER_HOUR, origin + (WEEK + 1) * MICROS_PER_HOUR, MICROS_PER_HOUR)
    missing = [t for t in hours if t not in future]
    if missing:
        raise ValueError(f"hours without covariates: {', '.join(f'{datetime.fromtimestamp(t / 1e6, UTC):%Y-%m-%d %H:%M}' for t in missing)}")

    def score(differences: tuple[int, ...]) -> tuple:
        spec = replace(SPEC, differences=differences, h=WEEK)
        [fitted] = md.fit_linear_together(feat.design_matrix(known, spec), spec.feature_names, [(DEFAULT_LINEAR, F.lit(True))])
        preds = tr.forecast(fc.build_states(recent, spec), fitted, future, spec, origin)
        errors = actual.join(preds, ["unique_id", "ds"], "left").withColumn("error", F.col("y_pred") - F.col("y"))
        result = tr.score_row(errors)
        return "+".join(map(str, differences)) or "none", result["n"], result["rmse"], result["mae"]

    with ThreadPoolExecutor(max_workers=len(DIFFERENCINGS)) as pool:
        rows = list(pool.map(score, DIFFERENCINGS))
    return spark.createDataFrame(rows, "differences string, n long, rmse double, mae double")


def forecast_table(table: DataFrame, columns: pn.DailyTotals, spec: FeatureSpec) -> DataFrame:
    """Forecasts the next ``spec.h`` days of a table's daily totals with a linear model of all its series together."""
    panel = tr.written(pn.daily_panel(table, columns), "daily_panels")
    report = pn.validation_report(panel, max_gap_hours=spec.freq_hours, step_hours=spec.freq_hours).first()
    if not report["passed"]:
        raise ValueError(f"panel failed validation: {report.asDict()}")
    fitted = md.fit_linear(feat.design_matrix(panel, spec), spec.feature_names)
    preds = fc.recursive_forecast(fc.build_states(panel, spec), fitted, spec)
    return pn.label_horizon(preds, max_micros(panel, "ds"), spec.h)


def forecast_own_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week of daily order value per priority, as an example of a table with other columns, frequency and features."""
    return forecast_table(load(spark, data_dir, "orders"), ORDER_VALUE, DAILY)
