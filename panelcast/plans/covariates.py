"""Queries that read or build covariates: holidays, weather, calendars, future rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.time import max_micros
from panelcast.operators import covariates as cov
from panelcast.operators import panel as pn
from panelcast.plans.panel import SPEC, history, stored
from panelcast.sources.tables import load

PANEL_WEATHER = ["temperature", "humidity"]


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday source table."""
    return load(spark, data_dir, "bank_holidays")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather source table."""
    return load(spark, data_dir, "weather_hourly")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holiday dates flagged with is_holiday = 1."""
    return cov.holiday_calendar(holidays(spark, data_dir))


def read_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather time as ds plus every numeric weather column; text columns are dropped."""
    return cov.numeric_covariates(weather(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column of the weather source, with the row count."""
    return pn.null_profile(weather(spark, data_dir))


def attach_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel rows with a 0/1 flag for holidays on their UTC date."""
    panel = stored(spark, data_dir).select("unique_id", "ds", "y")
    return cov.attach_holidays(panel, read_holidays(spark, data_dir))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel rows with hourly temperature and humidity, holes filled within each series."""
    panel = stored(spark, data_dir).select("unique_id", "ds", "y")
    hourly = cov.weather_by_hour(weather(spark, data_dir), PANEL_WEATHER)
    return cov.attach_weather(panel, hourly, PANEL_WEATHER).select(
        "unique_id", "ds", "y", *PANEL_WEATHER
    )


def fill_weather_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather on a gap-free hourly spine, each column forward then backward filled."""
    return cov.fill_weather_edges(weather(spark, data_dir))


def covariate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly covariate calendar from the panel's first hour to seven days past its last."""
    return cov.covariate_calendar(
        history(spark, data_dir), holidays(spark, data_dir), weather(spark, data_dir),
        tuple(PANEL_WEATHER), 7,
    )


def origin(spark: SparkSession, data_dir: str) -> int:
    """The common forecast origin: the table-wide last hour of the stored panel."""
    return max_micros(history(spark, data_dir), "ds")


def future_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag and temperature for the weather hours in the 24 hours after the common origin."""
    out = cov.future_covariates(
        weather(spark, data_dir), holidays(spark, data_dir), origin(spark, data_dir), SPEC.h
    )
    if not out.limit(1).collect():
        raise ValueError("no future covariate rows after the forecast origin")
    return out


def expand_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The future covariate rows copied to every series of the panel."""
    ids = history(spark, data_dir).select("unique_id")
    return cov.expand_covariates(ids, future_covariates(spark, data_dir))


def covariate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future series hours without any temperature; empty when a forecast can run."""
    frame = pn.future_frame(history(spark, data_dir), SPEC.h)
    hourly = cov.weather_by_hour(weather(spark, data_dir), ["temperature"])
    return cov.covariate_coverage(frame, hourly, "temperature")


def next_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 24 weather hours after the panel's last hour, counted by rows."""
    hourly = cov.weather_by_hour(weather(spark, data_dir), ["temperature"], "time", "time")
    return cov.next_rows(hourly, origin(spark, data_dir), 24)


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, mean hourly load on holidays against other days, and their ratio."""
    return cov.holiday_load_effect(stored(spark, data_dir), read_holidays(spark, data_dir))
