"""Choosing a well-covered cohort of meters and a window of days.

The search for the best run of ``days`` consecutive days works on daily
presence, whose size is bounded by meters x days no matter how many readings
each meter sends. A start day qualifies for a meter when the meter's
(days-1)-th next present day is exactly days-1 days later, which one ``lead``
over the meter's sorted days answers, instead of rescanning every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import HALF_HOUR_MICROS, MICROS_PER_DAY, date_start, micros, on_grid, utc_date


def daily_presence(readings: DataFrame) -> DataFrame:
    """One row per meter and UTC date with at least one reading, and the count."""
    return (
        readings.select("meter_id", utc_date("ts").alias("day"))
        .groupBy("meter_id", "day")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def qualifying_starts(presence: DataFrame, days: int) -> DataFrame:
    """(meter_id, start) for every start day on which the meter is present for
    ``days`` consecutive days."""
    if days < 1:
        raise ValueError("days must be at least 1")
    w = Window.partitionBy("meter_id").orderBy("day")
    ahead = F.lead("day", days - 1).over(w) if days > 1 else F.col("day")
    return (
        presence.select("meter_id", "day")
        .withColumn("ahead", ahead)
        .where(F.datediff("ahead", "day") == days - 1)
        .select("meter_id", F.col("day").alias("start"))
    )


def best_start(presence: DataFrame, days: int):
    """The start day with the most qualifying meters, the earliest on ties.

    Returns the start date, or raises when no start has any member. The
    aggregate has one row per start day, so only one small row reaches the
    driver.
    """
    top = (
        qualifying_starts(presence, days)
        .groupBy("start")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy(F.desc("members"), F.asc("start"))
        .limit(1)
        .collect()
    )
    if not top:
        raise ValueError(f"no run of {days} consecutive days has any meter present on every day")
    return top[0]["start"]


def best_coverage_window(presence: DataFrame, days: int = 7) -> DataFrame:
    """Members of the best run of ``days`` days: meter_id, window_start, window_end."""
    return members_of(presence, best_start(presence, days), days)


def members_of(presence: DataFrame, start, days: int) -> DataFrame:
    """Meters present on every day of the run of ``days`` days from ``start``."""
    return (
        qualifying_starts(presence, days)
        .where(F.col("start") == F.lit(start))
        .select(
            "meter_id",
            F.col("start").alias("window_start"),
            F.date_add(F.col("start"), days - 1).alias("window_end"),
        )
    )


def window_bounds(start, days: int) -> tuple[int, int]:
    """Epoch microseconds of window_start 00:00 and window_end 00:00 for a start date."""
    import datetime as dt

    first = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    last = first + dt.timedelta(days=days - 1)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (first - epoch) // dt.timedelta(microseconds=1), (last - epoch) // dt.timedelta(microseconds=1)


def restrict_to_cohort(readings: DataFrame, cohort: DataFrame,
                       bounds: tuple[int, int] | None = None) -> DataFrame:
    """Readings of cohort meters from window_start 00:00 to window_end 00:00, inclusive.

    The window ends at midnight of its last day on purpose, so the final day
    contributes only its first reading slot. The overall bounds of the cohort's
    windows (given, or resolved by one small aggregate) are applied as a literal
    time range, which Catalyst pushes below the de-duplication to the scan;
    only readings inside the window reach the join with the members.
    """
    spans = cohort.select(
        "meter_id",
        micros(date_start("window_start")).alias("_lo"),
        micros(date_start("window_end")).alias("_hi"),
    )
    lo, hi = bounds if bounds is not None else spans.agg(F.min("_lo"), F.max("_hi")).collect()[0]
    if lo is None:
        raise ValueError("the cohort is empty")
    inside = readings.where(
        (F.col("ts") >= F.timestamp_micros(F.lit(lo))) & (F.col("ts") <= F.timestamp_micros(F.lit(hi)))
    )
    return (
        inside.join(spans, "meter_id", "inner")
        .where(micros("ts").between(F.col("_lo"), F.col("_hi")))
        .select("meter_id", "ts", "value")
    )


def missing_ratio(restricted: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort meter: slots of the half-hourly window grid without a reading at
    exactly that time, and their share of all slots (both ends included).

    The slots seen on a day are the bits of one number, so a task holds a group for each day, not for each reading.
    """
    slots = (
        (micros(date_start("window_end")) - micros(date_start("window_start")))
        / F.lit(HALF_HOUR_MICROS)
        + 1
    ).cast("long")
    slot = F.pmod(F.floor(micros("ts") / F.lit(HALF_HOUR_MICROS)), F.lit(MICROS_PER_DAY // HALF_HOUR_MICROS)).cast("int")
    observed = (
        restricted.where(on_grid("ts"))
        .groupBy("meter_id", utc_date("ts").alias("_day"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot)).alias("_slots"))
        .groupBy("meter_id")
        .agg(F.sum(F.bit_count("_slots")).alias("_seen"))
    )
    return (
        cohort.select("meter_id", slots.alias("n_slots"))
        .join(observed, "meter_id", "left")
        .select(
            "meter_id",
            "n_slots",
            (F.col("n_slots") - F.coalesce("_seen", F.lit(0))).alias("n_missing"),
        )
        .withColumn("missing_share", F.col("n_missing") / F.col("n_slots"))
    )


def filter_by_completeness(
    restricted: DataFrame, ratio: DataFrame, max_missing: float = 0.01
) -> DataFrame:
    """Restricted readings of meters whose missing share is at most ``max_missing``."""
    keep = ratio.where(F.col("missing_share") <= F.lit(max_missing)).select("meter_id")
    return restricted.join(keep, "meter_id", "left_semi").select("meter_id", "ts", "value")
