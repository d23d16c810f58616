"""Declared schemas of the stored tables and a reader that enforces them.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table. Every
read passes the declared ``StructType`` so no job depends on inference, and a
projection or filter applied afterwards reaches the Parquet scan (column
pruning and predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, TS, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": _schema(
        ("meter_id", S), ("ts", TS), ("energy_raw", S), ("file_name", S), ("load_seq", L)
    ),
    "meter_archive": _schema(
        ("meter_id", S), ("ts", TS), ("energy_raw", S), ("file_name", S), ("load_seq", L)
    ),
    "weather_hourly": _schema(
        ("time", TS),
        ("temperature", D),
        ("apparent_temperature", D),
        ("humidity", D),
        ("visibility", D),
        ("wind_bearing", L),
        ("pressure", D),
        ("summary", S),
        ("precip_type", S),
    ),
    "bank_holidays": _schema(("holiday_date", DT), ("title", S)),
    "panel_history": _schema(
        ("id", L), ("unique_id", S), ("ds", TS), ("y", D),
        ("is_holiday", I), ("temperature", D), ("humidity", D),
    ),
    "panel_arrivals": _schema(
        ("arrival_id", L), ("unique_id", S), ("ds", TS), ("y", D),
        ("is_holiday", I), ("temperature", D), ("humidity", D), ("arrived_at", TS),
    ),
    "forecast_store": _schema(
        ("id", L), ("unique_id", S), ("ds", TS), ("y_pred", D),
        ("forecast_origin_ts", TS), ("horizon_index", I), ("model_alias", S), ("written_at", TS),
    ),
    "model_candidates": _schema(("alias", S), ("family", S), ("position", I), ("params_json", S)),
    "training_runs": _schema(
        ("run_id", L), ("model_alias", S), ("started_at", TS), ("finished_at", TS), ("status", S),
        ("cv_rmse", D), ("cv_mae", D), ("test_rmse", D), ("test_mae", D), ("n_train_rows", L),
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D), ("o_orderdate", TS), ("o_orderpriority", S),
    ),
    "saved_models": _schema(
        ("model_id", L), ("model_alias", S), ("saved_at", TS), ("intercept", D), ("lag1", D), ("lag24", D), ("lag168", D),
        ("expanding_mean_lag1", D), ("rolling_mean_lag24_window48", D), ("hour", D), ("dayofweek", D),
        ("is_holiday", D), ("temperature", D),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail before any job runs when a needed column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; has {df.columns}")
