"""Streaming queries over a table folder: arriving files are read as streams.

Each run keeps its checkpoint and its output tables in a new folder under the
session's shared work folder, so a restart of the same run resumes where it
stopped and a new run starts clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import max_micros, ts_lit
from panelcast.operators import forecast as fc
from panelcast.operators import panel as pn
from panelcast.plans import training as tr
from panelcast.plans.forecasts import forecast_ranges
from panelcast.session import new_run_folder
from panelcast.sources import store
from panelcast.sources.model_store import SavedForecaster, load_forecaster, save_forecaster
from panelcast.sources.tables import load
from panelcast.streaming import jobs as sj
from panelcast.streaming.series_state import read_states, stream_states


def arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel arrivals read as a stream of files."""
    return sj.table_stream(spark, data_dir, "panel_arrivals")


def readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meter readings read as a stream of files."""
    return sj.table_stream(spark, data_dir, "meter_readings")


def stream_merge_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel after streaming every arrival into it."""
    run = new_run_folder(spark, "panel_merge")
    return sj.stream_merge_panel(
        load(spark, data_dir, "panel_history"), arrivals_stream(spark, data_dir),
        f"{run}/panel", f"{run}/checkpoint",
    )


def stream_meter_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per meter maintained from a stream of reading files."""
    run = new_run_folder(spark, "meter_hourly")
    return sj.stream_meter_hourly(readings_stream(spark, data_dir), run, f"{run}/checkpoint")


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, arrivals, late arrivals and the longest delay, from the stream."""
    run = new_run_folder(spark, "arrival_lateness")
    return sj.stream_arrival_lateness(arrivals_stream(spark, data_dir), f"{run}/table",
                                      f"{run}/checkpoint")


def forecast_from_states(spark: SparkSession, data_dir: str, states: DataFrame, saved: SavedForecaster,
                         n_future: int = 24) -> DataFrame:
    """``n_future`` hourly forecasts of every series after the latest hour of all, from their states alone.

    A series that ended earlier is stepped through to it. Too short a series fails the forecast.
    """
    needed = max(saved.spec.lags, default=0)
    short = states.where(F.col("z_count") < needed).limit(10).collect()
    if short:
        raise ValueError(f"under {needed} differenced hours: {', '.join(r['unique_id'] for r in short)}")
    first, origin = states.agg(F.min("last_ds"), F.max("last_ds")).first()
    future = tr.covariates_after(spark, data_dir, first, saved.spec, origin, n_future)
    preds = fc.recursive_forecast(states, saved.model, saved.spec, n_future, ("unique_id",), future, origin)
    return pn.label_horizon(preds, origin, n_future)


def refresh_from_states(spark: SparkSession, data_dir: str, states_dir: str, store_dir: str, model_path: str) -> None:
    """Forecasts from the current states with the saved model (no refit) and upserts the forecasts."""
    saved = load_forecaster(spark, model_path, with_state=False)
    labelled = tr.written(forecast_from_states(spark, data_dir, read_states(spark, states_dir), saved), "forecasts")
    store.upsert_forecasts(
        labelled.select(
            "unique_id", "ds", "forecast_origin_ts", "y_pred", "horizon_index",
            F.lit(saved.model.alias or saved.model.family).alias("model_alias"),
            F.current_timestamp().alias("written_at"),
            F.xxhash64("unique_id", "ds", "forecast_origin_ts").alias("id"),
        ),
        store_dir,
    )


def refresh_forecasts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams arrivals into the panel and refreshes the forecasts after every batch.

    One stream merges the arrivals into the stored panel. The other keeps the forecast state of each series, so that a
    refresh reads one row per series and not the panel. Returns the forecast store, restricted to the newest origin.
    """
    from panelcast.plans.models import fitted_forecaster

    run = new_run_folder(spark, "refresh")
    _prep, fitted, _states = fitted_forecaster(spark, data_dir)
    model_path = f"{run}/model"
    save_forecaster(model_path, fitted, tr.SPEC, None, {})
    history = load(spark, data_dir, "panel_history")
    sj.stream_merge_panel(history, arrivals_stream(spark, data_dir), f"{run}/panel", f"{run}/panel_checkpoint")
    store_dir, states_dir = f"{run}/forecasts", f"{run}/states"
    store.upsert_forecasts(load(spark, data_dir, "forecast_store"), store_dir)
    stream_states(
        arrivals_stream(spark, data_dir), pn.store_rows(history), tr.SPEC, states_dir, f"{run}/states_checkpoint",
        lambda: refresh_from_states(spark, data_dir, states_dir, store_dir, model_path),
    )
    out = store.read_forecasts(spark, store_dir)
    newest = max_micros(out, "forecast_origin_ts")
    return out.where(F.col("forecast_origin_ts") == ts_lit(newest)).select(
        "unique_id", "ds", "forecast_origin_ts", "y_pred", "horizon_index", "model_alias"
    )


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving loads held against the range that the newest forecast allows for their hour."""
    run = new_run_folder(spark, "load_alerts")
    return sj.stream_load_alerts(arrivals_stream(spark, data_dir), forecast_ranges(spark, data_dir),
                                 f"{run}/table", f"{run}/checkpoint")
