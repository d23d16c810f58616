"""Holiday and weather covariates, calendars and future covariate rows.

Lookup sides here are calendars: one row per date or per hour. Their size is
bounded by the calendar span, not by the number of series or readings, which
is what makes broadcasting them safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import MICROS_PER_HOUR, micros, ts_lit, utc_date
from panelcast.operators.grid import fill_edges_cols

WEATHER_COLUMNS = ["temperature", "humidity", "visibility", "pressure"]


def holiday_calendar(holidays: DataFrame, date_col: str = "holiday_date") -> DataFrame:
    """Distinct holiday dates: (date, is_holiday = 1)."""
    return (
        holidays.select(F.col(date_col).cast("date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .withColumn("is_holiday", F.lit(1).cast("int"))
    )


def numeric_covariates(weather: DataFrame, time_col: str = "time") -> DataFrame:
    """Time renamed ``ds`` and every integer or floating column; text is dropped."""
    keep = [
        f.name
        for f in weather.schema.fields
        if f.name != time_col and isinstance(f.dataType, (T.IntegralType, T.FractionalType))
    ]
    return weather.select(F.col(time_col).alias("ds"), *keep)


def weather_by_hour(weather: DataFrame, cols: list[str], time_col: str = "time",
                    out_time: str = "ds") -> DataFrame:
    """One row per weather time: each column is the mean of its non-null values."""
    return weather.groupBy(F.col(time_col).alias(out_time)).agg(
        *[F.avg(c).alias(c) for c in cols]
    )


def attach_holidays(panel: DataFrame, calendar: DataFrame, time_col: str = "ds") -> DataFrame:
    """Adds ``is_holiday`` (1 or 0) by the UTC date of each row; never adds rows."""
    cal = calendar.select(F.col("date").alias("_date"), F.col("is_holiday").alias("_hol"))
    return (
        panel.withColumn("_date", utc_date(time_col))
        .join(F.broadcast(cal), "_date", "left")
        .withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(0)).cast("int"))
        .drop("_date", "_hol")
    )


def attach_weather(panel: DataFrame, hourly_weather: DataFrame, cols: list[str],
                   id_col: str = "unique_id", time_col: str = "ds") -> DataFrame:
    """Adds the weather of the hour equal to each row's time, then fills holes
    forward and backward within each series. A series left with a null fails."""
    base = panel.drop(*[c for c in cols if c in panel.columns])
    joined = base.join(F.broadcast(hourly_weather.select(time_col, *cols)), time_col, "left")
    filled = fill_edges_cols(joined, cols, id_col, time_col)
    checks = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"series without any {c} value")))
        .otherwise(F.col(c))
        for c in cols
    }
    return filled.withColumns(checks)


def hourly_spine(spark, lo_micros: int, hi_micros: int, time_col: str = "ds") -> DataFrame:
    """Every hour from ``lo`` to ``hi`` (epoch microseconds) inclusive, one column.

    ``spark.range`` generates the hours in parallel over the default number
    of partitions; nothing is materialised on the driver.
    """
    return spark.range(lo_micros, hi_micros + 1, MICROS_PER_HOUR).select(
        F.timestamp_micros("id").alias(time_col)
    )


def fill_weather_edges(weather: DataFrame, cols: list[str] = WEATHER_COLUMNS,
                       time_col: str = "time") -> DataFrame:
    """Weather on a gap-free hourly spine, repeated hours combined by the mean, each
    column forward then backward filled along the spine."""
    hourly = weather_by_hour(weather, cols, time_col, time_col)
    bounds = hourly.agg(F.min(micros(time_col)), F.max(micros(time_col))).collect()[0]
    if bounds[0] is None:
        raise ValueError("the weather source is empty")
    spine = hourly_spine(weather.sparkSession, bounds[0], bounds[1], time_col)
    joined = spine.join(hourly, time_col, "left")
    return fill_edges_cols(joined, cols, None, time_col)


def covariate_calendar(panel: DataFrame, holidays: DataFrame, weather: DataFrame,
                       cols: tuple[str, ...] = ("temperature", "humidity"),
                       extra_days: int = 7) -> DataFrame:
    """Hourly calendar from the panel's first hour to ``extra_days`` past its last,
    with the holiday flag and filled weather. Any null left fails the job."""
    bounds = panel.agg(F.min(micros("ds")), F.max(micros("ds"))).collect()[0]
    if bounds[0] is None:
        raise ValueError("the panel is empty")
    spine = hourly_spine(panel.sparkSession, bounds[0],
                         bounds[1] + extra_days * 24 * MICROS_PER_HOUR, "ds")
    cal = attach_holidays(spine, holiday_calendar(holidays), "ds")
    wx = weather_by_hour(weather, list(cols), "time", "ds")
    joined = cal.join(F.broadcast(wx), "ds", "left")
    filled = fill_edges_cols(joined, list(cols), None, "ds")
    checks = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"calendar has a null {c}")))
        .otherwise(F.col(c))
        for c in cols
    }
    return filled.withColumns(checks).select("ds", "is_holiday", *cols)


def future_covariates(weather: DataFrame, holidays: DataFrame, origin_micros: int, h: int = 24,
                      cols: tuple[str, ...] = ("temperature",)) -> DataFrame:
    """Covariate rows for each distinct weather hour in ``(origin, origin + h hours]``.

    Hours missing from the weather source are absent. The range predicate is
    on literals, so it reaches the scan.
    """
    lo = ts_lit(origin_micros)
    hi = ts_lit(origin_micros + h * MICROS_PER_HOUR)
    window = weather.where((F.col("time") > lo) & (F.col("time") <= hi))
    hourly = weather_by_hour(window, list(cols), "time", "ds")
    return attach_holidays(hourly, holiday_calendar(holidays), "ds").select(
        "ds", "is_holiday", *cols
    )


def expand_covariates(ids: DataFrame, future: DataFrame, id_col: str = "unique_id") -> DataFrame:
    """Copies the id-less future covariate rows to every series.

    The result has every series with every hour by definition, so this is the product of both.
    """
    return ids.select(id_col).distinct().crossJoin(future)


def covariate_coverage(frame: DataFrame, hourly_weather: DataFrame, col: str = "temperature") -> DataFrame:
    """Future rows whose hour has no weather row or only null values of ``col``."""
    wx = hourly_weather.select("ds", col).where(F.col(col).isNotNull())
    return frame.join(F.broadcast(wx), "ds", "left_anti").select("unique_id", "step", "ds")


def next_rows(hourly_weather: DataFrame, after_micros: int, n: int = 24, col: str = "temperature",
              time_col: str = "time") -> DataFrame:
    """The ``n`` earliest rows after a time, counted by rows, ranked from 1."""
    top = hourly_weather.where(F.col(time_col) > ts_lit(after_micros)).orderBy(time_col).limit(n)
    w = Window.orderBy(time_col)
    return top.select(time_col, col, F.row_number().over(w).cast("int").alias("rank"))


def holiday_load_effect(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series: mean hourly load on holiday dates and on all other dates, the
    hours behind each mean, and their ratio (null when the other mean is 0)."""
    flagged = attach_holidays(panel.select("unique_id", "ds", "y"), calendar)
    hol = F.col("is_holiday") == 1
    out = flagged.groupBy("unique_id").agg(
        F.avg(F.when(hol, F.col("y"))).alias("holiday_mean"),
        F.avg(F.when(~hol, F.col("y"))).alias("other_mean"),
        F.count_if(hol).alias("n_holiday_hours"),
        F.count_if(~hol).alias("n_other_hours"),
    )
    return out.withColumn("ratio", F.try_divide("holiday_mean", "other_mean"))
