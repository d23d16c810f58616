"""Hourly totals per meter and fixed blocks of meters summed into grouped series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.time import floor_hour
from panelcast.operators.ranking import positions
from panelcast.session import new_run_folder


def resample_hourly(readings: DataFrame, key: str = "meter_id") -> DataFrame:
    """Sum and count of readings per key and left-closed, left-labelled UTC hour.

    The shuffle key is (meter, hour) and partial sums are combined map-side,
    so a meter that sends sub-second readings is spread over its hours.
    """
    return (
        readings.select(key, floor_hour("ts").alias("hour"), "value")
        .groupBy(key, "hour")
        .agg(F.sum("value").alias("y"), F.count(F.lit(1)).alias("n_readings"))
    )


def block_labels(ids: DataFrame, col: str = "meter_id", block_size: int = 20,
                 prefix: str = "group_") -> DataFrame:
    """Maps each distinct id to the label of its block of ``block_size`` sorted ids."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    # Written once, so that the ranking doesn't compute the readings behind the ids again.
    path = new_run_folder(ids.sparkSession, "distinct_ids")
    ids.select(col).distinct().write.parquet(path)
    ranked = positions(ids.sparkSession.read.parquet(path), [col], "rank")
    return ranked.select(
        col,
        F.concat(
            F.lit(prefix), (F.floor(F.col("rank") / F.lit(block_size)) + 1).cast("string")
        ).alias("unique_id"),
    )


def group_series(hourly: DataFrame, block_size: int = 20, key: str = "meter_id") -> DataFrame:
    """Sums hourly meter totals into blocks of ``block_size`` meters by sorted id.

    One row per block and hour in which any member has a row: unique_id, ds,
    y (sum of members), n_meters (members with a row). The id-to-block map has
    one row per meter; the join is left to AQE, which broadcasts it only when
    its measured size is under the broadcast threshold.
    """
    labels = block_labels(hourly.select(key), key, block_size)
    return (
        hourly.join(labels, key, "inner")
        .groupBy("unique_id", F.col("hour").alias("ds"))
        .agg(F.sum("y").alias("y"), F.count(F.lit(1)).alias("n_meters"))
    )
