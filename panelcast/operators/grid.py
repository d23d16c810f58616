"""Regular grids and imputation of missing slots.

A meter's grid runs from its first to its last on-grid reading, one row per
slot. Its length is bounded by the meter's life span, not by how many raw
rows it sends, so the per-meter windows below stay bounded even when one meter
floods the input with off-grid readings (those never reach the grid).

All fills run as windows over ``partitionBy(meter).orderBy(ts)``. Spark plans
them on one hash exchange; the backward-looking passes use descending running
frames, because a frame ending at ``unboundedFollowing`` is recomputed for
every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import HALF_HOUR_MICROS, micros, on_grid

SLOTS_PER_TASK = 1_000_000


def dealt(rows: DataFrame, n_slots: int, *keys: str) -> DataFrame:
    """The rows of a grid dealt by ``keys``, about ``SLOTS_PER_TASK`` to a partition; those of a small grid stay as they are.

    Joins and fills sort their partition in memory, so its size must not follow that of the grid.
    """
    n_parts = -(-n_slots // SLOTS_PER_TASK)
    if n_parts < 2:
        return rows
    return rows.repartition(max(n_parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def grid_over_spans(readings: DataFrame, spans: DataFrame, key: str = "meter_id",
                    time_col: str = "ts", value_col: str = "value",
                    step_micros: int = HALF_HOUR_MICROS, n_slots: int = 0) -> DataFrame:
    """One row per key and slot from ``_lo`` to ``_hi`` (epoch microseconds, both
    included); ``value`` is the on-grid reading at that slot, else null.

    Each key's slots come from one ``sequence``, so the grid is generated where
    the key's span row lives; the join with the readings is keyed by (key, slot).
    ``n_slots``, about the number of slots, spreads a large grid over more tasks.
    """
    observed = readings.where(on_grid(time_col, step_micros)).select(key, time_col, value_col)
    slots = spans.select(
        key,
        F.explode(F.sequence("_lo", "_hi", F.lit(step_micros).cast("long"))).alias("_m"),
    ).select(key, F.timestamp_micros("_m").alias(time_col))
    return dealt(slots, n_slots, key, time_col).join(dealt(observed, n_slots, key, time_col), [key, time_col], "left")


def regularize_grid(
    readings: DataFrame,
    key: str = "meter_id",
    time_col: str = "ts",
    value_col: str = "value",
    step_micros: int = HALF_HOUR_MICROS,
) -> DataFrame:
    """One row per key and grid slot between its first and last on-grid reading.

    ``value`` is the reading at exactly that slot, else null. Off-grid
    readings never appear; keys with no on-grid reading are absent. The input
    must hold one row per (key, time).
    """
    observed = readings.where(on_grid(time_col, step_micros))
    spans = observed.groupBy(key).agg(
        micros(F.min(time_col)).alias("_lo"), micros(F.max(time_col)).alias("_hi")
    )
    return grid_over_spans(readings, spans, key, time_col, value_col, step_micros)


def missing_slots(grid: DataFrame, key: str = "meter_id", time_col: str = "ts") -> DataFrame:
    """Grid slots with no reading: the expected slots minus the observed ones."""
    return grid.where(F.col("value").isNull()).select(key, time_col)


def _w(key: str, time_col: str, descending: bool = False):
    order = F.col(time_col).desc() if descending else F.col(time_col).asc()
    return Window.partitionBy(key).orderBy(order)


def seasonal_fill_col(value: Column, key: str, time_col: str, period: int) -> Column:
    """``value``, else the value ``period`` rows earlier in the same key (one pass)."""
    return F.coalesce(value, F.lag(value, period).over(_w(key, time_col)))


def seasonal_fill(
    grid: DataFrame, period: int = 336, key: str = "meter_id", time_col: str = "ts"
) -> DataFrame:
    """Fills a null with the grid value ``period`` slots earlier; filled values are
    never used as sources. ``filled`` marks replaced nulls."""
    filled = seasonal_fill_col(F.col("value"), key, time_col, period)
    return grid.select(
        key,
        time_col,
        filled.alias("value"),
        (F.col("value").isNull() & filled.isNotNull()).alias("filled"),
    )


def _interpolated(df: DataFrame, value_col: str, key: str, time_col: str,
                  keep_next: bool = False) -> DataFrame:
    """Adds ``_interp``: linear in elapsed time between the nearest non-null
    neighbours; trailing nulls take the last value; leading nulls stay null."""
    run_back = _w(key, time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_fwd = _w(key, time_col, descending=True).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    point = F.when(
        F.col(value_col).isNotNull(),
        F.struct(micros(time_col).alias("t"), F.col(value_col).alias("v")),
    )
    with_prev = df.withColumn("_prev", F.last(point, ignorenulls=True).over(run_back))
    with_both = with_prev.withColumn("_next", F.last(point, ignorenulls=True).over(run_fwd))
    t = micros(time_col)
    t0, v0 = F.col("_prev.t"), F.col("_prev.v")
    t1, v1 = F.col("_next.t"), F.col("_next.v")
    interp = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col))
        .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
              v0 + (v1 - v0) * (t - t0).cast("double") / (t1 - t0).cast("double"))
        .when(F.col("_prev").isNotNull(), v0)
    )
    out = with_both.withColumn("_interp", interp).drop("_prev")
    return out if keep_next else out.drop("_next")


def interpolate_time(grid: DataFrame, key: str = "meter_id", time_col: str = "ts") -> DataFrame:
    """Linear interpolation in time of the grid's nulls (see ``_interpolated``)."""
    out = _interpolated(grid, "value", key, time_col)
    return out.select(key, time_col, F.col("_interp").alias("value"))


def fill_edges_cols(df: DataFrame, cols: list[str], key: str | None, time_col: str) -> DataFrame:
    """Forward fill, then backward fill, each column within ``key`` (or the whole
    frame when ``key`` is None) in time order."""
    if key is None:
        fwd = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        back = Window.orderBy(F.col(time_col).desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    else:
        fwd = _w(key, time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        back = _w(key, time_col, True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumns({c: F.last(c, ignorenulls=True).over(fwd) for c in cols})
    return out.withColumns({c: F.last(c, ignorenulls=True).over(back) for c in cols})


def impute_series(
    grid: DataFrame, period: int = 336, key: str = "meter_id", time_col: str = "ts"
) -> DataFrame:
    """Seasonal fill, then time interpolation, then forward and backward fill.

    Observed values are unchanged; ``imputed`` marks slots that were null on
    the grid. A null left after all passes fails the job at run time.

    After interpolation the only nulls left precede a key's first value
    (trailing ones took the last value), so the forward fill changes nothing
    and the backward fill is the next value the interpolation pass already
    found. The chain therefore needs one ascending and one descending sort.
    """
    step1 = grid.withColumn("_v1", seasonal_fill_col(F.col("value"), key, time_col, period))
    step2 = _interpolated(step1, "_v1", key, time_col, keep_next=True)
    value = F.coalesce(F.col("_interp"), F.col("_next.v"))
    return step2.select(
        key,
        time_col,
        F.when(value.isNull(), F.raise_error(F.lit("imputation left a null value")))
        .otherwise(value)
        .cast("double")
        .alias("value"),
        F.col("value").isNull().alias("imputed"),
    )
