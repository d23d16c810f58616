"""Model queries: fits, recursive forecasts, backtests, selection and holdout scores.

The design matrix is computed once from the stored panel and persisted; folds
and splits are filters on it, because every feature looks only backwards.
Fits of linear and leaf-wise boosted candidates on all folds and splits share
their jobs. Those of other families run concurrently from a thread pool, as
MLlib's own tuning does, so small fits do not leave the cluster idle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from panelcast.functions.time import MICROS_PER_HOUR, max_micros, micros, ts_lit
from panelcast.operators import covariates as cov
from panelcast.operators import evaluate as ev
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import models as md
from panelcast.operators.features import FeatureSpec
from panelcast.session import new_run_folder, ship_package, work_dir
from panelcast.sources.tables import load

SPEC = feat.FeatureSpec()
N_WINDOWS = 4
PARALLEL_FITS = 4


@dataclass(frozen=True)
class Rows:
    """Which design rows a model learns from: those of a backtest fold, or those up to a time."""

    fold: int | None = None
    until_micros: int | None = None


@dataclass
class Prepared:
    """The stored panel, its design matrix and the train/test cut."""

    panel: DataFrame
    design: DataFrame
    cut_micros: int  # last train hour: ds <= cut is train
    last_micros: int
    fitted: dict[tuple[str, Rows], md.FittedModel] = field(default_factory=dict)  # by alias and rows

    def release(self) -> None:
        """Gives up the persisted design matrix, once the fits that read it have ended."""
        self.design.unpersist()


def prepare(panel: DataFrame, spec: FeatureSpec = SPEC, test_hours: int | None = None) -> Prepared:
    """Design matrix of the whole panel (persisted) and the table-wide time cut."""
    test_hours = spec.h if test_hours is None else test_hours
    last = max_micros(panel, spec.time_col)
    design = feat.design_matrix(panel, spec).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(panel, design, last - test_hours * MICROS_PER_HOUR, last)


def load_candidates(spark: SparkSession, data_dir: str) -> list[md.Candidate]:
    """Configured candidate models in position order."""
    rows = load(spark, data_dir, "model_candidates").collect()
    return md.candidates_from_rows(rows)


def fit_together(prep: Prepared, fits: list[tuple[md.Candidate, Rows]], spec: FeatureSpec = SPEC,
                 n_windows: int = N_WINDOWS) -> None:
    """Fits every candidate on its rows, as far as that is still to do, and keeps the models with ``prep``.

    A family's fits share their jobs. Families that can't do so are left out.
    """
    cutoffs = fold_cutoffs(prep.panel, prep.cut_micros, n_windows, spec.h)
    by_series = cutoffs.groupBy("unique_id").agg(F.map_from_entries(F.collect_list(F.struct("fold", "cutoff_micros"))).alias("_cutoffs"))
    hour = micros(spec.time_col)
    for family, fit in md.TOGETHER.items():
        todo = list({(c.alias, r): (c, r) for c, r in fits if c.family == family and (c.alias, r) not in prep.fitted}.values())
        if not todo:
            continue
        in_folds = any(r.fold is not None for _, r in todo)
        # one row per series, so the measured size decides whether it is broadcast
        rows = prep.design.join(by_series, "unique_id") if in_folds else prep.design
        models = fit(rows, spec.feature_names, [
            (c, hour <= (F.lit(r.until_micros) if r.fold is None else F.col("_cutoffs")[r.fold])) for c, r in todo], "z")
        prep.fitted |= {(c.alias, r): model for (c, r), model in zip(todo, models)}


def every_fold(candidates: list[md.Candidate], n_windows: int = N_WINDOWS) -> list[tuple[md.Candidate, Rows]]:
    return [(c, Rows(fold=i)) for c in candidates for i in range(n_windows)]


def fit_on_train(prep: Prepared, candidate: md.Candidate, spec: FeatureSpec = SPEC) -> md.FittedModel:
    """Fits a candidate on the design rows of the training split."""
    known = prep.fitted.get((candidate.alias, Rows(until_micros=prep.cut_micros)))
    if known:
        return known
    train = prep.design.where(F.col(spec.time_col) <= ts_lit(prep.cut_micros))
    return md.fit_candidate(train, spec.feature_names, candidate,
                            work_dir(prep.design.sparkSession), "z")


def fold_cutoffs(panel: DataFrame, cut_micros: int, n_windows: int = N_WINDOWS,
                 h: int = 24) -> DataFrame:
    """Per series and fold: cutoff = last train hour - (n - i) * h hours."""
    last = panel.where(F.col("ds") <= ts_lit(cut_micros)).groupBy("unique_id").agg(
        micros(F.max("ds")).alias("_L")
    )
    return last.select(
        "unique_id", F.explode(F.sequence(F.lit(0), F.lit(n_windows - 1))).alias("fold"), "_L"
    ).select(
        "unique_id", F.col("fold").cast("int").alias("fold"),
        (F.col("_L") - (F.lit(n_windows) - F.col("fold")).cast("long")
         * F.lit(h * MICROS_PER_HOUR)).alias("cutoff_micros"),
    )


def written(df: DataFrame, kind: str) -> DataFrame:
    """The rows of ``df``, written to the shared work folder once and read from there."""
    path = new_run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_inputs(prep: Prepared, spec: FeatureSpec = SPEC, n_windows: int = N_WINDOWS) -> tuple[DataFrame, DataFrame]:
    """States and test rows of all folds, written once for every candidate to read."""
    states, test_rows = fc.build_fold_states(prep.panel, spec, prep.cut_micros, n_windows)
    return written(states, "fold_states"), written(test_rows, "fold_tests")


def backtest(prep: Prepared, candidate: md.Candidate, spec: FeatureSpec = SPEC,
             n_windows: int = N_WINDOWS, parallelism: int = PARALLEL_FITS,
             folds: tuple[DataFrame, DataFrame] | None = None, shared_future: dict | None = None,
             only_fold: int | None = None) -> DataFrame:
    """Refits ``candidate`` on each fold's training rows, or on those of one, and forecasts its next ``h`` hours.

    Covariates of the test hours are those observed in the panel (a perfect weather
    forecast), or ``shared_future`` if given. Output: model, unique_id, fold, cutoff, ds, y, y_pred.
    """
    spark = prep.design.sparkSession
    cutoffs = fold_cutoffs(prep.panel, prep.cut_micros, n_windows, spec.h)
    # Each series' cutoff is its own last train hour minus whole windows; a fold
    # fits the pooled design rows up to each series' cutoff, filtered from the
    # persisted design matrix (no copy per fold). The cutoff table has one row
    # per series and fold, so AQE decides from its measured size whether to
    # broadcast it.
    cutoffs = cutoffs.persist(StorageLevel.MEMORY_AND_DISK)
    wanted = [i for i in range(n_windows) if only_fold in (None, i)]
    fit_together(prep, [(candidate, Rows(fold=i)) for i in wanted], spec, n_windows)

    def fit(i: int) -> md.FittedModel:
        known = prep.fitted.get((candidate.alias, Rows(fold=i)))
        if known:
            return known
        rows = prep.design.join(cutoffs.where(F.col("fold") == i), "unique_id").where(
            micros(spec.time_col) <= F.col("cutoff_micros")
        )
        return md.fit_candidate(rows, spec.feature_names, candidate, work_dir(spark), "z")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit, wanted))
    cutoffs.unpersist()
    states, test_rows = folds or fold_inputs(prep, spec, n_windows)
    if shared_future is not None:
        states = states.drop("fut_ds", *[f"fut_{c}" for c in spec.dynamic])
    parts = []
    for i, model in zip(wanted, fitted):
        parts.append(
            fc.recursive_forecast(states.where(F.col("fold") == i), model, spec, spec.h,
                                  ("unique_id", "fold"), shared_future, "cutoff_micros")
        )
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    # a series without rows before a cutoff has no forecast, which must show
    out = test_rows.where(F.col("fold").isin(wanted)).join(preds, ["unique_id", "fold", "ds"], "left").select(
        F.lit(candidate.alias).alias("model"), "unique_id", "fold",
        F.timestamp_micros("cutoff_micros").alias("cutoff"), "ds", "y", "y_pred",
    )
    return out


def leaderboard(results: dict[str, DataFrame], candidates: list[md.Candidate]) -> DataFrame:
    """Pooled RMSE and MAE per candidate; rank 1 is the lowest RMSE, earlier position
    on ties, and a missing or NaN score never ranks first."""
    spark = next(iter(results.values())).sparkSession
    pos = spark.createDataFrame(
        [(c.alias, c.family, c.position) for c in candidates], "model string, family string, position int"
    )
    scored = None
    for alias, df in results.items():
        s = df.withColumn("error", F.col("y_pred") - F.col("y")).groupBy("model").agg(
            F.count("error").alias("n"),
            ev.rmse(F.col("error")).alias("rmse"),
            ev.mae(F.col("error")).alias("mae"),
        )
        scored = s if scored is None else scored.unionByName(s)
    board = pos.join(scored, "model", "left")
    bad = F.col("rmse").isNull() | F.isnan("rmse")
    from pyspark.sql import Window

    w = Window.orderBy(bad.asc(), F.col("rmse").asc(), F.col("position").asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "winner", (F.col("rank") == 1) & ~bad
    )


def select_model(prep: Prepared, candidates: list[md.Candidate], spec: FeatureSpec = SPEC,
                 parallelism: int = PARALLEL_FITS) -> DataFrame:
    """Backtests every candidate and ranks them."""
    return leaderboard(backtest_all(prep, candidates, spec, parallelism), candidates)


def backtest_all(prep: Prepared, candidates: list[md.Candidate], spec: FeatureSpec = SPEC,
                 parallelism: int = PARALLEL_FITS, shared_future: dict | None = None,
                 only_fold: int | None = None) -> dict[str, DataFrame]:
    """The backtest of every candidate by alias, each written; candidates run concurrently."""
    ship_package(prep.design.sparkSession)
    folds = fold_inputs(prep, spec)
    fit_together(prep, [f for f in every_fold(candidates) if only_fold in (None, f[1].fold)], spec)

    def run(c: md.Candidate):
        result = written(backtest(prep, c, spec, N_WINDOWS, parallelism, folds, shared_future, only_fold), "backtests")
        missing = result.where("y_pred is null").select("unique_id").distinct().limit(10).collect()
        if missing:
            raise ValueError(f"test hours without a forecast: {', '.join(sorted(r['unique_id'] for r in missing))}")
        return c.alias, result

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(run, candidates))


def states_at(panel: DataFrame, until_micros: int, spec: FeatureSpec = SPEC) -> DataFrame:
    """Per-series forecast state from rows up to a time."""
    return fc.build_states(panel.where(F.col("ds") <= ts_lit(until_micros)), spec)


def covariates_after(spark: SparkSession, data_dir: str, origin_micros: int,
                     spec: FeatureSpec = SPEC, last_origin_micros: int | None = None,
                     hours: int | None = None) -> dict:
    """Covariates ``{epoch micros: [values]}`` of every hour after ``origin`` up to ``hours``
    (default: the model's horizon) after ``last_origin``, from the gap-free weather and the
    holidays. Hours that the weather does not reach fail the forecast by name."""
    if not spec.dynamic:
        return {}
    last = origin_micros if last_origin_micros is None else last_origin_micros
    span_hours = (last - origin_micros) // MICROS_PER_HOUR + (hours or spec.h)
    weather_cols = [c for c in spec.dynamic if c != "is_holiday"]
    weather = cov.fill_weather_edges(load(spark, data_dir, "weather_hourly"), weather_cols)
    fut = cov.future_covariates(
        weather, load(spark, data_dir, "bank_holidays"), origin_micros, span_hours, tuple(weather_cols),
    )
    found = {int(r["t"]): [None if r[c] is None else float(r[c]) for c in spec.dynamic]
             for r in fut.select(micros("ds").alias("t"), *spec.dynamic).collect()}
    missing = [t for t in range(origin_micros + MICROS_PER_HOUR, origin_micros + (span_hours + 1) * MICROS_PER_HOUR,
                                MICROS_PER_HOUR) if None in found.get(t, [None])]
    if missing:
        named = ", ".join(f"{datetime.fromtimestamp(t / 1e6, UTC):%Y-%m-%d %H:%M}" for t in missing[:24])
        raise ValueError(f"{len(missing)} forecast hours lack a covariate: {named}")
    return found


def calendar_covariates(spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC) -> dict:
    """Covariates ``{epoch micros: [values]}`` of every hour of the covariate calendar, for forecasts of past hours."""
    weather_cols = tuple(c for c in spec.dynamic if c != "is_holiday")
    calendar = cov.covariate_calendar(load(spark, data_dir, "panel_history"), load(spark, data_dir, "bank_holidays"),
                                      load(spark, data_dir, "weather_hourly"), weather_cols)
    return {int(r["t"]): [float(r[c]) for c in spec.dynamic]
            for r in calendar.select(micros("ds").alias("t"), *spec.dynamic).collect()}


def forecast(states: DataFrame, model: md.FittedModel, shared_future: dict,
             spec: FeatureSpec = SPEC, origin_micros: int | None = None) -> DataFrame:
    """Recursive forecast of every state with covariates shared by all series."""
    return fc.recursive_forecast(states, model, spec, spec.h, ("unique_id",), shared_future, origin_micros)


def forecast_holdout(spark: SparkSession, data_dir: str, prep: Prepared, fitted: md.FittedModel,
                     spec: FeatureSpec = SPEC) -> DataFrame:
    """Forecast of the hours after the train/test cut for every series, joined with their actuals."""
    states = states_at(prep.panel, prep.cut_micros, spec)
    first = states.agg(F.min("last_ds")).first()[0]
    future = covariates_after(spark, data_dir, int(first), spec, prep.cut_micros)
    return holdout_scores(forecast(states, fitted, future, spec, prep.cut_micros), prep)


def champion_run(spark: SparkSession, data_dir: str, prep: Prepared) -> tuple[dict | None, md.Candidate | None, int]:
    """The champion's run, its candidate, and the last training hour it could see.

    There is no candidate if it is no longer configured or saw none of the rows.
    """
    runs = load(spark, data_dir, "training_runs")
    promoted = ev.champion_history(runs).where("promoted").select("run_id", "score", "score_source")
    top = promoted.join(runs.dropDuplicates(["run_id"]), "run_id").orderBy(F.desc("finished_at"), F.desc("run_id")).first()
    if top is None:
        return None, None, prep.cut_micros
    candidate = next((c for c in load_candidates(spark, data_dir) if c.alias == top["model_alias"]), None)
    started = runs.where(F.col("run_id") == top["run_id"]).select(micros("started_at")).first()[0]
    cut = min(prep.cut_micros, started)
    seen = prep.design.where(F.col("ds") <= ts_lit(cut)).limit(1).count()
    return top.asDict(), candidate if seen else None, cut


def champion_on_holdout(spark: SparkSession, data_dir: str, prep: Prepared) -> tuple[dict | None, float | None]:
    """The champion's run and its error on the current holdout.

    The run's candidate is fitted again on the training rows up to the time the run started. There is no
    score without a champion, or if its candidate is no longer configured or saw none of these rows.
    """
    top, candidate, cut = champion_run(spark, data_dir, prep)
    if candidate is None:
        return top, None
    fitted = fit_on_train(Prepared(prep.panel, prep.design, cut, prep.last_micros, prep.fitted), candidate)
    return top, score_row(forecast_holdout(spark, data_dir, prep, fitted))["rmse"]


def holdout_scores(pred: DataFrame, prep: Prepared) -> DataFrame:
    """Forecast of the holdout joined with its actuals, scored by RMSE and MAE."""
    test = prep.panel.where(F.col("ds") > ts_lit(prep.cut_micros)).select("unique_id", "ds", "y")
    joined = pred.join(test, ["unique_id", "ds"], "inner")
    return joined.withColumn("error", F.col("y_pred") - F.col("y"))


def score_row(joined: DataFrame) -> dict:
    """Row count, RMSE and MAE of joined forecasts and actuals; fails without overlap."""
    row = joined.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("error").isNull()).alias("n_null"),
        ev.rmse(F.col("error")).alias("rmse"), ev.mae(F.col("error")).alias("mae"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("forecast and holdout actuals do not overlap")
    if row["n_null"]:
        raise ValueError(f"{row['n_null']} of {row['n']} holdout hours have no forecast")
    return row.asDict()
