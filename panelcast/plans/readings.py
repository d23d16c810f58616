"""Queries over the raw meter readings of a table folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; only the
small choices a query needs (the best cohort start) run an action first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cohort, grid, readings, resample
from panelcast.session import new_run_folder
from panelcast.sources.tables import load

COHORT_DAYS = 7
MAX_MISSING_SHARE = 0.01
SEASON_SLOTS = 336  # one week of half-hour slots
BLOCK_SIZE = 20


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw meter reading table."""
    return load(spark, data_dir, "meter_readings")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows: trimmed meter id, time, parsed value, arrival order."""
    return readings.clean_readings(raw(spark, data_dir))


def deduped(spark: SparkSession, data_dir: str, by_day: bool = False) -> DataFrame:
    """One reading per meter and time, the last to arrive."""
    return readings.dedupe_readings(clean(spark, data_dir), raw(spark, data_dir).count(), by_day)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a time and a finite numeric value, parsed."""
    return clean(spark, data_dir)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per meter and time, the last delivered."""
    return deduped(spark, data_dir)


def null_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, rows with a missing or unusable reading and whether it would be dropped."""
    return readings.null_series_report(raw(spark, data_dir))


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored meter id, rows kept and rows dropped for a missing time."""
    return readings.drop_bad_timestamps(raw(spark, data_dir))


def series_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters and rows per source file."""
    return readings.series_per_file(raw(spark, data_dir))


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their UTC date and hour."""
    return readings.to_utc(raw(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each meter's readings."""
    return readings.load_quantiles(deduped(spark, data_dir))


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters reporting on each UTC day, with their reading counts."""
    return cohort.daily_presence(deduped(spark, data_dir))


def _written(df: DataFrame, kind: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder, for queries that read them several times."""
    path = new_run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cohort_members(spark: SparkSession, data_dir: str, days: int = COHORT_DAYS) -> DataFrame:
    """Members of the best run of consecutive fully reported days."""
    presence = _written(cohort.daily_presence(deduped(spark, data_dir)), "presence")
    return cohort.best_coverage_window(presence, days)


def best_coverage_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort: meters present on every day of the best 7-day run."""
    return cohort_members(spark, data_dir)


def _restricted(spark: SparkSession, data_dir: str, days: int = COHORT_DAYS):
    """Cohort readings inside the window, and the cohort itself."""
    clean = _written(deduped(spark, data_dir), "readings")
    presence = _written(cohort.daily_presence(clean), "presence")
    start = cohort.best_start(presence, days)
    members = cohort.members_of(presence, start, days)
    bounds = cohort.window_bounds(start, days)
    return cohort.restrict_to_cohort(clean, members, bounds), members


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort readings from the window's first midnight to its last midnight."""
    return _restricted(spark, data_dir)[0]


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort meter, empty half-hour slots of the window and their share."""
    restricted, members = _restricted(spark, data_dir)
    return cohort.missing_ratio(restricted, members)


def filter_by_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort readings of meters missing at most 1% of their slots."""
    restricted, members = _restricted(spark, data_dir)
    ratio = cohort.missing_ratio(restricted, members)
    return cohort.filter_by_completeness(restricted, ratio, MAX_MISSING_SHARE)


def meter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter on its half-hourly grid over its own life."""
    return grid.regularize_grid(deduped(spark, data_dir).select("meter_id", "ts", "value"))


def regularize_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter on a half-hourly grid over its own life, empty slots null."""
    return meter_grid(spark, data_dir)


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour slots of each meter's life without a reading."""
    return grid.missing_slots(meter_grid(spark, data_dir))


def seasonal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slots filled from the same slot a week earlier (one pass)."""
    return grid.seasonal_fill(meter_grid(spark, data_dir), SEASON_SLOTS)


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slots filled linearly in time between neighbouring readings."""
    return grid.interpolate_time(meter_grid(spark, data_dir))


def impute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slots filled by weekly fill, interpolation and edge fills."""
    return grid.impute_series(meter_grid(spark, data_dir), SEASON_SLOTS)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of readings per meter and hour."""
    return resample.resample_hourly(deduped(spark, data_dir))


def group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals of blocks of 20 meters by sorted id."""
    return resample.group_series(resample_hourly(spark, data_dir), BLOCK_SIZE)


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad raw rows with the reason each was set aside."""
    return readings.quarantine(raw(spark, data_dir))


def good_rows_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings keeping their source file."""
    return readings.clean_readings(raw(spark, data_dir), keep_file_name=True)


def meter_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, reading volume per day and off-grid share of the de-duplicated readings."""
    return readings.meter_cadence(deduped(spark, data_dir, by_day=True))
