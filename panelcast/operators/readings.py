"""Raw meter readings: parsing, quarantine, de-duplication and per-meter reports.

Raw rows carry the reading as text (``energy_raw``) with tokens such as ``Null``
and ``NaN``, junk, padded numbers and null times. Parsing is one native
expression, so cleaning is a single narrow stage that pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parse import DECIMAL_PATTERN, bad_reason, finite, parse_decimal, strip_ws
from panelcast.functions.time import utc_date, utc_hour

ROWS_PER_TASK = 1_000_000


def with_parsed(raw: DataFrame) -> DataFrame:
    """Adds ``value`` (parsed double or null) and ``reason`` (null for good rows)."""
    return raw.withColumns(
        {
            "value": parse_decimal("energy_raw"),
            "reason": bad_reason("energy_raw", "ts"),
        }
    )


def clean_readings(raw: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Good rows only: trimmed meter id, time, parsed value and arrival order.

    A row is kept when its time is present and its text is a finite decimal
    number in plain or scientific notation. Repeated rows are kept. The text
    is trimmed once and tested by the pattern in the scan's filter; only rows
    that pass are cast.
    """
    extra = ["file_name"] if keep_file_name else []
    text = raw.select(
        "meter_id", "ts", strip_ws("energy_raw").alias("_text"), *extra, "load_seq"
    ).where(F.col("ts").isNotNull() & F.col("_text").rlike(DECIMAL_PATTERN))
    parsed = text.select(
        strip_ws("meter_id").alias("meter_id"),
        "ts",
        F.col("_text").try_cast("double").alias("value"),
        *extra,
        "load_seq",
    )
    return parsed.where(finite(F.col("value")).isNotNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """Bad rows with the reason they were set aside."""
    return with_parsed(raw).where(F.col("reason").isNotNull()).select(
        "meter_id", "ts", "energy_raw", "file_name", "load_seq", "reason"
    )


def dedupe_readings(clean: DataFrame, n_rows: int = 0, by_day: bool = False) -> DataFrame:
    """One reading per (meter_id, ts): the one with the largest ``load_seq``.

    Written as an aggregate rather than a ranking window; the shuffle key is
    the pair (meter, time), so a meter holding a large share of all rows still
    spreads over every partition.

    Nearly every row is a group of its own, and a task holds its groups in
    memory. Above ``ROWS_PER_TASK``, ``n_rows``, about the number of rows,
    therefore sets the number of partitions, and rows are dealt to them before
    they are grouped: combined where they are scanned, a task would hold as
    many groups as its part of a file has rows.

    With ``by_day``, the result also has the UTC ``day``, and all readings of a
    meter's day are in one partition, ready to be counted there.
    """
    n_parts = -(-n_rows // ROWS_PER_TASK)
    if by_day:
        clean = clean.withColumn("day", utc_date("ts"))
    if n_parts > 1:
        cores = clean.sparkSession.sparkContext.defaultParallelism
        clean = clean.repartition(max(n_parts, cores), "meter_id", "day" if by_day else "ts")
    return clean.groupBy("meter_id", *["day"] * by_day, "ts").agg(
        F.max_by("value", "load_seq").alias("value"),
        F.max("load_seq").alias("load_seq"),
    )


def null_series_report(raw: DataFrame) -> DataFrame:
    """Per trimmed meter id: rows, rows with a missing or unparseable reading or time,
    and whether the meter would be dropped from a null-free panel."""
    bad = F.col("ts").isNull() | parse_decimal("energy_raw").isNull()
    return (
        raw.select(strip_ws("meter_id").alias("meter_id"), bad.alias("bad"))
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("bad").alias("n_bad"))
        .withColumn("dropped", F.col("n_bad") > 0)
    )


def drop_series_with_bad_rows(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Removes every meter with any bad row from the clean readings (anti join)."""
    flagged = null_series_report(raw).where("dropped").select("meter_id")
    return clean.join(flagged, "meter_id", "left_anti")


def drop_bad_timestamps(raw: DataFrame) -> DataFrame:
    """Per stored meter id: rows kept (time present) and rows dropped (time null)."""
    return raw.groupBy("meter_id").agg(
        F.count_if(F.col("ts").isNotNull()).alias("n_kept"),
        F.count_if(F.col("ts").isNull()).alias("n_dropped"),
    )


def series_per_file(raw: DataFrame) -> DataFrame:
    """Per source file: distinct trimmed meter ids and rows, bad rows included."""
    return (
        raw.select("file_name", strip_ws("meter_id").alias("meter_id"))
        .groupBy("file_name")
        .agg(F.countDistinct("meter_id").alias("n_meters"), F.count(F.lit(1)).alias("n_rows"))
    )


def to_utc(raw: DataFrame) -> DataFrame:
    """Rows with a time, with the UTC calendar date and hour of each reading."""
    return raw.where(F.col("ts").isNotNull()).select(
        "meter_id",
        "ts",
        utc_date("ts").alias("utc_date"),
        utc_hour("ts").alias("utc_hour"),
    )


def load_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per meter: exact count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so a meter with
    a huge share of the rows is combined from partial sketches instead of
    being collected into one task. The rank error is at most ``n / accuracy``.
    """
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("q"),
    ).select("meter_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def meter_cadence(readings: DataFrame) -> DataFrame:
    """Per meter: readings, UTC days with readings, readings per such day and the
    share of readings off the half-hour grid. Sub-second feeders stand out with
    many readings per day, all off the grid; they are the hot keys of the input.

    Readings are counted by day first. If they have their ``day`` and are dealt
    by it, that takes no shuffle, and only a few counts per meter move on."""
    from panelcast.functions.time import on_grid

    day = F.col("day") if "day" in readings.columns else utc_date("ts").alias("day")
    return (
        readings.select("meter_id", day, on_grid("ts").alias("on_grid"))
        .groupBy("meter_id", "day")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("on_grid")).alias("_off"))
        .groupBy("meter_id")
        .agg(
            F.sum("_n").alias("n_readings"),
            F.count("day").alias("n_days"),
            F.sum("_off").alias("_off"),
        )
        .select(
            "meter_id", "n_readings", "n_days",
            (F.col("n_readings") / F.col("n_days")).alias("readings_per_day"),
            (F.col("_off") / F.col("n_readings")).alias("off_grid_share"),
        )
    )
