"""Queries over the stored hourly panel, its arrivals and its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import utc_micros
from panelcast.operators import features as feat
from panelcast.operators import panel as pn
from panelcast.sources.tables import load

SPEC = feat.FeatureSpec()
CONFIGURED_COVARIATES = ["is_holiday", "temperature"]
TAIL_CUTOFF = "2024-01-20 12:00"
SLICE_IDS = ["group_1", "group_2"]
SLICE_DAY = "2024-01-01"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel insert log."""
    return load(spark, data_dir, "panel_history")


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows that arrived after the stored panel."""
    return load(spark, data_dir, "panel_arrivals")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel: one row per series and hour, the latest insert."""
    return pn.store_rows(history(spark, data_dir))


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel after all arrivals (latest value per series and hour)."""
    return pn.merge_arrivals(history(spark, data_dir), arrivals(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel table as declared, every row."""
    return history(spark, data_dir)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows within 8760 hours of the table's latest hour."""
    return pn.recent_history(history(spark, data_dir), 8760)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, time, target and the configured covariates."""
    return pn.select_features(history(spark, data_dir), CONFIGURED_COVARIATES)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored panel rows labelled train or test (the last 24 hours)."""
    split = pn.time_split(stored(spark, data_dir).select("unique_id", "ds", "y"), SPEC.h)
    pn.check_both_sides(split)
    return split


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, series, time span, target range and repeated keys of the panel."""
    return pn.panel_summary(history(spark, data_dir))


def describe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the stored target."""
    return pn.describe_column(stored(spark, data_dir), "y")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive hours per series and whether any exceeds a day."""
    return pn.gap_report(stored(spark, data_dir))


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the training job's validation verdict."""
    return pn.validation_report(history(spark, data_dir))


def order_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-major position of every stored panel row."""
    return pn.order_panel(stored(spark, data_dir))


def tail_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 168 rows of each series at or before 2024-01-20 12:00 UTC."""
    return pn.tail_per_series(stored(spark, data_dir), utc_micros(TAIL_CUTOFF), 168)


def slice_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of two chosen series on one UTC day."""
    return pn.slice_panel(stored(spark, data_dir), SLICE_IDS, SLICE_DAY)


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of four series drawn with a fixed seed."""
    return pn.sample_series(stored(spark, data_dir), 4, seed=0)


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and arrived panel rows stacked by column name."""
    cols = [*pn.PANEL_COLUMNS, "id", "arrival_id"]
    h = history(spark, data_dir)
    a = arrivals(spark, data_dir).drop("arrived_at")
    return pn.union_panels(h, a).select(*cols)


def reconcile_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of changed, dropped, added and unchanged keys between the stored and merged panels."""
    return pn.reconcile_panels(
        stored(spark, data_dir), merged(spark, data_dir),
        ["y", "is_holiday", "temperature", "humidity"],
    )


def stream_merge_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming panel merge (what the stream converges to)."""
    return merged(spark, data_dir)


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hours after each series' own last hour."""
    return pn.future_frame(history(spark, data_dir), SPEC.h)


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four 24-hour backtest windows of each series' training rows."""
    split = time_split(spark, data_dir)
    return pn.backtest_folds(split.where(F.col("split") == "train"), 4, SPEC.h)


def difference_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-row seasonal difference of the stored target."""
    return feat.difference(stored(spark, data_dir).select("unique_id", "ds", "y"), SPEC.differences)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1, 24 and 168 of the differenced target."""
    return feat.lag_features(difference_target(spark, data_dir), SPEC.lags).select(
        "unique_id", "ds", *SPEC.lag_names
    )


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all earlier differenced values per series."""
    return feat.expanding_mean(difference_target(spark, data_dir), 1).select(
        "unique_id", "ds", "expanding_mean_lag1"
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 48 differenced values ending 24 rows back, when complete."""
    return feat.rolling_mean(difference_target(spark, data_dir), 24, 48).select(
        "unique_id", "ds", "rolling_mean_lag24_window48"
    )


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and day of week (Monday 0) of each panel hour."""
    return feat.date_features(stored(spark, data_dir).select("unique_id", "ds"), SPEC.date_features)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs per series and hour without warm-up rows."""
    return feat.design_matrix(stored(spark, data_dir), SPEC)
