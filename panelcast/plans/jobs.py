"""End-to-end jobs: prepare the panel, ingest files, store tables, train, forecast.

Jobs write their tables under the session's shared work folder (see
``panelcast.session.work_dir``), each run in a folder of its own, and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.parse import strip_ws
from panelcast.functions.time import HALF_HOUR_MICROS, MICROS_PER_DAY, MICROS_PER_HOUR, date_start, max_micros, micros, ts_lit
from panelcast.operators import cohort, grid, readings, resample
from panelcast.operators import covariates as cov
from panelcast.operators import evaluate as ev
from panelcast.operators import forecast as fc
from panelcast.operators import panel as pn
from panelcast.operators.features import FeatureSpec
from panelcast.operators.models import FittedModel
from panelcast.plans import training as tr
from panelcast.session import new_run_folder
from panelcast.sources import files, store
from panelcast.sources.model_store import (
    SavedForecaster,
    load_forecaster,
    publish_champion,
    read_champion,
    save_forecaster,
)
from panelcast.sources.tables import SCHEMAS, load

SPEC = tr.SPEC
SLOTS_PER_DAY = MICROS_PER_DAY // HALF_HOUR_MICROS


# ---------------------------------------------------------------- preparation

def clean_deduped(raw: DataFrame) -> DataFrame:
    """Good readings, one per meter and time (the last delivered)."""
    return readings.dedupe_readings(readings.clean_readings(raw), raw.count()).select("meter_id", "ts", "value")


def prepare_panel_table(clean: DataFrame, holidays: DataFrame, weather: DataFrame,
                        days: int = 401, max_missing: float = 0.01, period: int = 336,
                        block_size: int = 20) -> DataFrame:
    """Clean, de-duplicated readings to the hourly grouped panel with covariates.

    Order: choose the cohort window, restrict to it, keep meters missing at
    most ``max_missing`` of the window's slots, impute each meter's window grid,
    resample hourly, group into blocks of sorted ids, attach holidays and
    weather.
    """
    presence = cohort.daily_presence(clean)
    start = cohort.best_start(presence, days)
    members = cohort.members_of(presence, start, days)
    restricted = cohort.restrict_to_cohort(clean, members, cohort.window_bounds(start, days))
    ratio = cohort.missing_ratio(restricted, members)
    kept = ratio.where(F.col("missing_share") <= F.lit(max_missing)).select("meter_id")
    n_kept = kept.count()
    if not n_kept:
        raise ValueError(
            f"no cohort meter misses at most {max_missing:.2%} of its window's slots; "
            "raise max_missing or choose a shorter window"
        )
    spans = members.join(kept, "meter_id", "left_semi").select(
        "meter_id",
        micros(date_start("window_start")).alias("_lo"),
        micros(date_start("window_end")).alias("_hi"),
    )
    n_slots = n_kept * (days - 1) * SLOTS_PER_DAY
    window_grid = grid.dealt(grid.grid_over_spans(restricted, spans, n_slots=n_slots), n_slots, "meter_id")
    imputed = grid.impute_series(window_grid, period).select("meter_id", "ts", "value")
    hourly = resample.resample_hourly(imputed)
    grouped = resample.group_series(hourly, block_size).select("unique_id", "ds", "y")
    with_hol = cov.attach_holidays(grouped, cov.holiday_calendar(holidays))
    wx = cov.weather_by_hour(weather, ["temperature", "humidity"])
    return cov.attach_weather(with_hol, wx, ["temperature", "humidity"]).select(
        "unique_id", "ds", "y", "is_holiday", "temperature", "humidity"
    )


def prepare_and_store(spark: SparkSession, data_dir: str, table: str, days: int) -> DataFrame:
    """The preparation job over a table of raw readings: a stored hourly grouped panel with
    holiday and weather covariates, plus the covariate calendar.

    The clean, de-duplicated readings are written once as a table in the run
    folder; the cohort search and the rest of the chain read that table, so
    the raw readings are parsed once and the lineage is cut. The calendar is
    built from the stored panel.
    """
    base = new_run_folder(spark, "prepared")
    clean_deduped(load(spark, data_dir, table)).write.parquet(f"{base}/readings")
    clean = spark.read.parquet(f"{base}/readings")
    holidays, weather = load(spark, data_dir, "bank_holidays"), load(spark, data_dir, "weather_hourly")
    panel = prepare_panel_table(clean, holidays, weather, days=days)
    store.replace_table(panel, f"{base}/panel")
    stored_panel = store.read_current(spark, f"{base}/panel")
    calendar = cov.covariate_calendar(stored_panel, holidays, weather, ("temperature", "humidity"), 7)
    store.replace_table(calendar, f"{base}/calendar")
    return stored_panel


def prepare_panel(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """The preparation job over the readings of one year.

    Ninety days leave a panel long enough for the model features, which need eight days of history, and for a backtest.
    """
    return prepare_and_store(spark, data_dir, "meter_readings", days)


def prepare_archive_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preparation job over the reading archive, with its full window of 401 days. A null in the panel fails it."""
    panel = prepare_and_store(spark, data_dir, "meter_archive", 401)
    nulls = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in panel.columns]).first().asDict()
    if any(nulls.values()):
        raise ValueError(f"the prepared panel has nulls: {nulls}")
    return panel


def build_covariate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the hourly covariate calendar for the stored panel and replaces the table."""
    calendar = cov.covariate_calendar(
        load(spark, data_dir, "panel_history"), load(spark, data_dir, "bank_holidays"),
        load(spark, data_dir, "weather_hourly"), ("temperature", "humidity"), 7,
    )
    target = new_run_folder(spark, "calendar")
    store.replace_table(calendar, target)
    return store.read_current(spark, target)


# ------------------------------------------------------------------ ingestion

def ingest(raw: DataFrame, quarantine_dir: str) -> tuple[DataFrame, dict]:
    """Splits raw reading rows into good rows and a quarantine table with reasons.

    Returns the good rows and the counts; good + bad always equals the input.
    """
    readings.quarantine(raw).write.mode("errorifexists").parquet(quarantine_dir)
    counts = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ts").isNotNull()
                   & readings.parse_decimal("energy_raw").isNotNull()).alias("good"),
    ).collect()[0]
    n_bad = raw.sparkSession.read.parquet(quarantine_dir).count()
    report = {"total": counts["total"], "good": counts["good"], "bad": n_bad}
    if report["good"] + report["bad"] != report["total"]:
        raise RuntimeError(f"ingest counts do not add up: {report}")
    good = readings.clean_readings(raw, keep_file_name=True).select(
        "meter_id", "ts", "value", "file_name", "load_seq"
    )
    return good, report


def ingest_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the raw reading files with their declared schema and quarantines bad rows."""
    raw = spark.read.schema(SCHEMAS["meter_readings"]).parquet(f"{data_dir}/meter_readings.parquet")
    good, _report = ingest(raw, new_run_folder(spark, "quarantine"))
    return good


def import_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Imports a folder of reading files and reports on every file.

    Good readings of all files go to one table and bad rows, with their file and reason, to another. A file that can't
    be read to its end is named in the report, and none of its rows is kept. Without any readable file the job fails.
    """
    names, unreadable = files.delivered_files(spark, folder)
    readable = {path: name for path, name in names.items() if path not in unreadable}
    if not readable:
        raise ValueError(f"no readable file in {folder}")
    base = new_run_folder(spark, "imported")
    rows = readings.with_parsed(files.read_delivery(spark, list(readable)))
    rows.select(strip_ws("meter_id").alias("meter_id"), "ts", "energy_raw", "value", "file_name", "reason").write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    good = F.col("reason").isNull()
    rows.where(good).drop("reason", "energy_raw").write.parquet(f"{base}/readings")
    rows.where(~good).drop("value").write.parquet(f"{base}/quarantine")
    report = rows.groupBy("file_name").agg(
        F.count_if(good).alias("n_good"), F.count_if(~good).alias("n_bad"),
        F.countDistinct(F.when(good, F.col("meter_id"))).alias("n_meters"),
        F.min(F.when(good, F.col("ts"))).alias("first_ts"), F.max(F.when(good, F.col("ts"))).alias("last_ts"),
        F.sum(F.when(good, F.col("value"))).alias("total"))
    delivered = spark.createDataFrame([(name, path in readable) for path, name in names.items()], "file_name string, readable boolean")
    return delivered.join(report, "file_name", "left").fillna(0, ["n_good", "n_bad", "n_meters"]).select(
        "file_name", "readable", "n_good", "n_bad", "n_meters", "first_ts", "last_ts", "total")


def store_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the stored panel with one row per series and hour (latest insert)."""
    target = new_run_folder(spark, "panel")
    store.replace_table(pn.store_rows(load(spark, data_dir, "panel_history")), target)
    return store.read_current(spark, target)


def snapshot_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the run's train and test tables to a new run folder and reads them back."""
    from panelcast.plans.panel import time_split

    split = time_split(spark, data_dir)
    run_dir = new_run_folder(spark, "runs")
    back = store.snapshot_tables(
        {"train": split.where(F.col("split") == "train"),
         "test": split.where(F.col("split") == "test")},
        run_dir,
    )
    return back["train"].unionByName(back["test"])


# ------------------------------------------------------------------- training

def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: recent history, validation, split, backtest of every
    candidate, refit of the winner, holdout score, champion comparison, save.

    Returns the leaderboard with the winner's holdout score and the decision.
    """
    history = pn.recent_history(load(spark, data_dir, "panel_history"), 8760)
    report = pn.validation_report(history).collect()[0]
    if not report["passed"]:
        raise ValueError(f"panel failed validation: {report.asDict()}")
    panel = pn.store_rows(history).select("unique_id", "ds", "y", *SPEC.dynamic)
    prep = tr.prepare(panel)
    candidates = tr.load_candidates(spark, data_dir)
    # the folds, the refit of whichever wins and the champion's refit grow together
    _run, champion, champion_cut = tr.champion_run(spark, data_dir, prep)
    tr.fit_together(prep, tr.every_fold(candidates) + [(c, tr.Rows(until_micros=prep.cut_micros)) for c in candidates]
                    + ([(champion, tr.Rows(until_micros=champion_cut))] if champion else []))
    board = tr.select_model(prep, candidates)
    winner_rows = board.where("winner").collect()
    if not winner_rows:
        raise ValueError("no candidate produced a finite backtest score")
    winner = next(c for c in candidates if c.alias == winner_rows[0]["model"])
    fitted = tr.fit_on_train(prep, winner)
    states = tr.states_at(prep.panel, prep.cut_micros)
    score = tr.score_row(tr.forecast_holdout(spark, data_dir, prep, fitted))
    _champion, champ_value = tr.champion_on_holdout(spark, data_dir, prep)
    prep.release()
    promoted = ev.challenger_wins(champ_value, score["rmse"])
    path = new_run_folder(spark, "forecasters")
    save_forecaster(path, fitted, SPEC, states,
                    {"cv": winner_rows[0]["rmse"], "rmse_test": score["rmse"],
                     "mae_test": score["mae"], "promoted": promoted})
    is_winner = F.col("model") == F.lit(winner.alias)
    return board.select(
        "model", "family", "position", "n", "rmse", "mae", "rank", "winner",
        F.when(is_winner, F.lit(score["rmse"])).alias("rmse_test"),
        F.when(is_winner, F.lit(score["mae"])).alias("mae_test"),
        F.lit(champ_value).cast("double").alias("champion_score"),
        (is_winner & F.lit(promoted)).alias("promoted"),
        F.when(is_winner, F.lit(path)).alias("saved_to"),
    )


# ------------------------------------------------------------------ forecasts

def states_and_covariates(spark: SparkSession, data_dir: str, panel: DataFrame, spec: FeatureSpec, origin: int,
                          n_future: int) -> tuple[DataFrame, dict]:
    """What a forecast of the ``n_future`` hours after ``origin`` starts from: the state of every series at its last
    row, and the covariates of all hours from there on. Too short a series or a missing covariate fails."""
    needed = sum(spec.differences) + max(spec.lags, default=0)
    short = panel.groupBy("unique_id").count().where(F.col("count") < needed).limit(10).collect()
    if short:
        raise ValueError(f"under {needed} hours of history: {', '.join(r['unique_id'] for r in short)}")
    states = fc.build_states(panel, spec)
    first = states.agg(F.min("last_ds")).first()[0]
    return states, tr.covariates_after(spark, data_dir, int(first), spec, origin, n_future)


def forecast_after(spark: SparkSession, data_dir: str, panel: DataFrame, saved: SavedForecaster,
                   n_future: int = 24) -> tuple[DataFrame, int]:
    """``n_future`` hourly forecasts of every series after the panel's last hour, and that hour.

    A series that ended earlier is stepped through to it. Too short a series fails the forecast.
    """
    origin = max_micros(panel, "ds")
    states, future = states_and_covariates(spark, data_dir, panel, saved.spec, origin, n_future)
    return fc.recursive_forecast(states, saved.model, saved.spec, n_future, ("unique_id",), future, origin), origin


def forecast_job(spark: SparkSession, data_dir: str, model_path: str, n_future: int = 24,
                 store_dir: str | None = None) -> DataFrame:
    """The forecast job: saved model + latest history + future covariates give
    ``n_future`` hourly forecasts per series, labelled with the common origin and
    optionally upserted into a forecast store."""
    saved = load_forecaster(spark, model_path, with_state=False)
    spec = saved.spec
    history = pn.recent_history(load(spark, data_dir, "panel_history"), 8760)
    panel = pn.store_rows(history).select("unique_id", "ds", "y", *spec.dynamic)
    preds, origin = forecast_after(spark, data_dir, panel, saved, n_future)
    # the forecast is used for the emptiness check, the upsert and the result;
    # it is written once rather than computed for each
    labelled = tr.written(pn.label_horizon(preds, origin, n_future), "forecasts")
    if not labelled.limit(1).collect():
        raise ValueError("the forecast produced no rows")
    if store_dir is not None:
        written_at = F.current_timestamp()
        batch = labelled.select(
            "unique_id", "ds", "forecast_origin_ts", "y_pred", "horizon_index",
            F.lit(saved.model.alias or saved.model.family).alias("model_alias"),
            written_at.alias("written_at"),
            F.xxhash64("unique_id", "ds", "forecast_origin_ts").alias("id"),
        )
        store.upsert_forecasts(batch, store_dir)
    return labelled


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves a forecaster on the stored panel, then runs the forecast job
    from the common origin and upserts into a copy of the forecast store."""
    from panelcast.plans.models import fitted_forecaster

    _prep, fitted, _states = fitted_forecaster(spark, data_dir)
    path = new_run_folder(spark, "forecasters")
    save_forecaster(path, fitted, SPEC, None, {})
    store_dir = new_run_folder(spark, "forecast_tables")
    store.upsert_forecasts(load(spark, data_dir, "forecast_store"), store_dir)
    return forecast_job(spark, data_dir, path, 24, store_dir)


def saved_models(spark: SparkSession, data_dir: str) -> dict[int, FittedModel]:
    """The models that training runs saved, by id in ascending order."""
    names = list(SPEC.feature_names)
    rows = load(spark, data_dir, "saved_models").orderBy("model_id").collect()
    if not rows:
        raise ValueError("no saved model")
    return {r["model_id"]: FittedModel("linear", names, float(r["intercept"]), [float(r[n]) for n in names],
                                       alias=r["model_alias"]) for r in rows}


def newest_forecaster(spark: SparkSession, data_dir: str) -> str:
    """The folder of the newest saved model, stored there with its list of inputs."""
    model_id, model = list(saved_models(spark, data_dir).items())[-1]
    return save_forecaster(new_run_folder(spark, "forecasters"), model, SPEC, None, {"model_id": model_id})


def forecast_job_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with the newest model that an earlier training run saved, without a fit."""
    store_dir = new_run_folder(spark, "forecast_tables")
    store.upsert_forecasts(load(spark, data_dir, "forecast_store"), store_dir)
    return forecast_job(spark, data_dir, newest_forecaster(spark, data_dir), 24, store_dir)


def forecast_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts the next 168 hours of every series with the newest saved model, for planning a week.

    From the second day on, the forecast builds on the load forecast for the day before.
    """
    return forecast_job(spark, data_dir, newest_forecaster(spark, data_dir), 168)


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest saved model would have forecast at every origin in the forecast store.

    Its errors can then be compared with those of the models in use at the time. Every series is forecast from every
    origin by definition, so these are the product of both.
    """
    model = list(saved_models(spark, data_dir).values())[-1]
    panel = pn.store_rows(load(spark, data_dir, "panel_history"))
    runs = load(spark, data_dir, "forecast_store").select(micros("forecast_origin_ts").alias("origin")).distinct()
    origins = panel.select("unique_id").distinct().crossJoin(runs)
    states = fc.states_at_origins(panel, origins, SPEC)
    future = tr.calendar_covariates(spark, data_dir)
    return fc.recursive_forecast(states, model, SPEC, 24, ("unique_id", "origin"), future, "origin").select(
        "unique_id", "ds", "y_pred", F.col("step").alias("horizon_index"),
        F.timestamp_micros("origin").alias("forecast_origin_ts"),
    )


def holdout_forecasts(spark: SparkSession, data_dir: str, panel: DataFrame, models: dict[int, FittedModel]) -> DataFrame:
    """Every model's forecast of the panel's last 24 hours beside the loads, in one pass over the series."""
    origin = max_micros(panel, "ds") - 24 * MICROS_PER_HOUR
    hour = micros("ds")
    history = panel.where((hour <= F.lit(origin)) & (hour >= F.lit(origin - 8760 * MICROS_PER_HOUR)))
    states, future = states_and_covariates(spark, data_dir, history, SPEC, origin, 24)
    forecasts = fc.forecast_by_model(states, models, SPEC, 24, ("unique_id",), future, origin)
    return ev.align_actuals(forecasts, panel.where(hour > F.lit(origin)).select("unique_id", "ds", "y"))


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every saved model on the current holdout, the last 24 hours, and names the champion.

    Scores that were recorded on older holdouts do not compare. In order of their ids, a model takes over only with a
    strictly lower RMSE. The holdout with all forecasts and the scores are stored in the run's folder.
    """
    models = saved_models(spark, data_dir)
    panel = pn.store_rows(load(spark, data_dir, "panel_history"))
    base = new_run_folder(spark, "rescored")
    holdout_forecasts(spark, data_dir, panel, models).write.parquet(f"{base}/holdout")
    scores = ev.pooled_errors(spark.read.parquet(f"{base}/holdout"), ("model_id",))
    aliases = spark.createDataFrame([(i, m.alias) for i, m in models.items()], "model_id long, model_alias string")
    # one row per saved model; the lowest error wins, the earliest model on ties
    best = F.min(F.struct("rmse", "model_id")).over(Window.partitionBy())
    ev.require_rows(scores, "holdout of the saved models").join(aliases, "model_id").select(
        "model_id", "model_alias", "n", "rmse", "mae", (best["model_id"] == F.col("model_id")).alias("is_champion"),
    ).write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def publish_saved_champion(spark: SparkSession, data_dir: str, registry: str) -> None:
    """Publishes the best of the models that earlier runs saved, if there is any, as the first champion of a registry."""
    if load(spark, data_dir, "saved_models").limit(1).count():
        best = rescore_saved_models(spark, data_dir).where("is_champion").first()
        model = saved_models(spark, data_dir)[best["model_id"]]
        path = save_forecaster(new_run_folder(spark, "forecasters"), model, SPEC, None, {"rmse": best["rmse"]})
        publish_champion(spark, registry, path, read_champion(spark, registry))


def train_and_publish(spark: SparkSession, data_dir: str, registry: str) -> tuple[float | None, bool]:
    """Trains every candidate and publishes the winner of the backtest if it beats the registry's champion.

    Both are scored on the panel's last 24 hours, which neither was trained on. Returns the champion's RMSE there, None
    without a champion, and whether the winner was published. The run's train, test and holdout tables are stored as
    CSV, and the backtest scores of all candidates as a table. Fails if the panel doesn't pass validation.
    """
    history = pn.recent_history(load(spark, data_dir, "panel_history"), 8760)
    report = pn.validation_report(history).first()
    if not report["passed"]:
        raise ValueError(f"panel failed validation: {report.asDict()}")
    seen = read_champion(spark, registry)
    panel = tr.written(pn.store_rows(history).select("unique_id", "ds", "y", *SPEC.dynamic), "run_panels")
    prep, candidates = tr.prepare(panel), tr.load_candidates(spark, data_dir)
    tr.fit_together(prep, tr.every_fold(candidates) + [(c, tr.Rows(until_micros=prep.cut_micros)) for c in candidates])
    results = tr.backtest_all(prep, candidates, shared_future=tr.calendar_covariates(spark, data_dir))
    board = tr.written(tr.leaderboard(results, candidates), "backtest_scores")
    best = board.where("winner").first()
    if best is None:
        raise ValueError("no candidate produced a finite backtest score")
    challenger = tr.fit_on_train(prep, next(c for c in candidates if c.alias == best["model"]))
    prep.release()

    models = {1: challenger} | ({0: load_forecaster(spark, seen.path, with_state=False).model} if seen.path else {})
    in_train = F.col("ds") <= ts_lit(prep.cut_micros)
    tables = store.snapshot_csv(
        {"train": panel.where(in_train), "test": panel.where(~in_train),
         "holdout": holdout_forecasts(spark, data_dir, panel, models)}, new_run_folder(spark, "runs"))
    scores = {r["model_id"]: r for r in ev.pooled_errors(tables["holdout"], ("model_id",)).collect()}
    before = scores[0]["rmse"] if 0 in scores else None
    if not ev.challenger_wins(before, scores[1]["rmse"]):
        return before, False
    path = save_forecaster(new_run_folder(spark, "forecasters"), challenger, SPEC, None,
                           {"rmse": scores[1]["rmse"], "mae": scores[1]["mae"], "cv": best["rmse"]})
    if not publish_champion(spark, registry, path, seen):
        raise RuntimeError("another run published a model meanwhile; this one was compared with the champion before")
    return before, True


def train_publish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cycle: train, publish the winner if it beats the champion, and forecast a day with the published model.

    The best model that earlier runs saved is the champion to beat. The forecasts also go to the forecast store.
    """
    registry, store_dir = new_run_folder(spark, "registries"), new_run_folder(spark, "forecast_tables")
    publish_saved_champion(spark, data_dir, registry)
    before, promoted = train_and_publish(spark, data_dir, registry)
    published = read_champion(spark, registry).path
    saved = load_forecaster(spark, published, with_state=False)
    store.upsert_forecasts(load(spark, data_dir, "forecast_store"), store_dir)
    return forecast_job(spark, data_dir, published, 24, store_dir).select(
        "unique_id", "ds", "y_pred", "horizon_index", "forecast_origin_ts", F.lit(saved.model.alias).alias("model_alias"),
        F.lit(saved.meta["rmse"]).alias("rmse"), F.lit(before).cast("double").alias("rmse_before"), F.lit(promoted).alias("promoted"))
