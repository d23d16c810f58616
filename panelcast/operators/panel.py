"""Operators on the hourly panel ``(unique_id, ds, y, covariates...)``.

Series-level windows partition by ``unique_id``; a series holds at most one row
per hour, so a partition is bounded by the series' span. Table-wide bounds such
as the latest hour are resolved to a literal by one small aggregate first, so
the later filter is a plain predicate that reaches the Parquet scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.time import (
    MICROS_PER_HOUR,
    add_hours,
    date_start,
    hours_between,
    max_micros,
    micros,
    ts_lit,
    utc_date,
)
from panelcast.operators.ranking import positions
from panelcast.sources.tables import require_columns

KEY = ["unique_id", "ds"]
PANEL_COLUMNS = ["unique_id", "ds", "y", "is_holiday", "temperature", "humidity"]


def latest_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (keep-last).

    An aggregate rather than a ranking window, so partial results combine
    before the shuffle. With a plain (numeric or time) order column each
    column is taken by its own ``max_by``, which keeps the aggregation
    hash-based; the order must then be unique within a key, as an insert
    serial is. A struct order (several tie-breakers) takes the whole row as
    one struct.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    if isinstance(df.schema[order_col].dataType, T.StructType):
        packed = F.max_by(F.struct(*[F.col(c) for c in [*others, order_col]]), order_col)
        return df.groupBy(*keys).agg(packed.alias("_row")).select(*keys, "_row.*")
    return df.groupBy(*keys).agg(
        *[F.max_by(c, order_col).alias(c) for c in others], F.max(order_col).alias(order_col)
    )


def store_rows(history: DataFrame) -> DataFrame:
    """The stored panel: one row per (unique_id, ds), the latest insert (largest id).

    The rows are first hash partitioned by series. That partitioning also
    satisfies the (series, hour) grouping and every later per-series window,
    so the panel's features, gaps and states need no further exchange.
    """
    by_series = history.select("id", *PANEL_COLUMNS).repartition("unique_id")
    return latest_by(by_series, KEY, "id").select(*PANEL_COLUMNS)


def recent_history(history: DataFrame, hours: int = 8760) -> DataFrame:
    """Rows with ``ds >= max(ds) - hours`` (inclusive), all columns, repeats kept."""
    latest = max_micros(history, "ds")
    return history.where(F.col("ds") >= ts_lit(latest - hours * MICROS_PER_HOUR))


def select_features(df: DataFrame, features: list[str] | None = None,
                    id_col: str = "unique_id", time_col: str = "ds", target: str = "y") -> DataFrame:
    """Keeps id, time, target and the listed features; an absent column is an error."""
    if features is None:
        return df
    cols = [id_col, time_col, target, *features]
    require_columns(df, cols, "panel")
    return df.select(*cols)


def time_split(panel: DataFrame, test_hours: int = 24) -> DataFrame:
    """Labels each row 'test' when ``ds > max(ds) - test_hours`` (table-wide), else 'train'."""
    latest = max_micros(panel, "ds")
    cut = ts_lit(latest - test_hours * MICROS_PER_HOUR)
    return panel.withColumn("split", F.when(F.col("ds") > cut, "test").otherwise("train"))


def check_both_sides(split: DataFrame) -> None:
    sides = {r["split"] for r in split.select("split").distinct().collect()}
    for side in ("train", "test"):
        if side not in sides:
            raise ValueError(f"time split left the {side} side empty")


def panel_summary(panel: DataFrame) -> DataFrame:
    """Rows, series, time range, target range and keys occurring more than once.

    Two chained aggregations: per (series, hour) key, then over the keys.
    """
    per_key = panel.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_c"), F.min("y").alias("_lo"), F.max("y").alias("_hi")
    )
    return per_key.agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.countDistinct("unique_id").alias("n_series"),
        F.min("ds").alias("min_ds"),
        F.max("ds").alias("max_ds"),
        F.min("_lo").alias("min_y"),
        F.max("_hi").alias("max_y"),
        F.count_if(F.col("_c") > 1).alias("n_dup_keys"),
    )


def values_at(rows: DataFrame, ranks: set[int], total: int, accuracy: int = 10_000) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the column ``value``, ``total`` numbers without null or NaN, found without a sort.

    Approximate quantiles give guesses on both sides of each rank, and a second scan counts the rows below and up to each
    guess. The next guesses come only from between the nearest two, so every pair of scans leaves about one row in two
    thousand. A value that occurs many times is found as soon as it is guessed. Only summaries are shuffled.
    """
    value = F.col("value")
    counts: dict[float, tuple[int, int]] = {}  # rows below and rows up to each guess
    found: dict[int, float] = {}
    while len(found) < len(ranks):
        guesses = []
        for rank in ranks - found.keys():
            low = max((g for g, (_, up_to) in counts.items() if up_to <= rank), default=None)
            high = min((g for g, (below, _) in counts.items() if below > rank), default=None)
            first = 0 if low is None else counts[low][1]
            end = total if high is None else counts[high][0]
            place = (rank - first + 0.5) / (end - first)
            inside = (F.lit(True) if low is None else value > low) & (F.lit(True) if high is None else value < high)
            around = [max(place - 2 / accuracy, 0.0), place, min(place + 2 / accuracy, 1.0)]
            guesses.append(F.percentile_approx(F.when(inside, value), around, accuracy))
        new = sorted({g for three in rows.agg(F.array(*guesses)).first()[0] for g in three})
        sizes = rows.agg(F.array(*[F.array(F.count_if(value < g), F.count_if(value <= g)) for g in new])).first()[0]
        counts |= {g: tuple(size) for g, size in zip(new, sizes)}
        found = {rank: g for rank in ranks for g, (below, up_to) in counts.items() if below <= rank < up_to}
    return found


def exact_quantiles(df: DataFrame, col: str, shares: list[float]) -> list[float | None]:
    """Quantiles with linear interpolation, exact at any size. Nulls are left out; NaN is above all numbers.

    ``df`` is scanned a few times, so it should be a stored table or cheap to compute.
    """
    rows = df.select(F.col(col).cast("double").alias("value")).where(F.col("value").isNotNull())
    total, numbers = rows.agg(F.count("value"), F.count_if(~F.isnan("value"))).first()
    if not total:
        return [None] * len(shares)
    places = [(total - 1) * share for share in shares]
    wanted = {f(place) for place in places for f in (math.floor, math.ceil)}
    value = dict.fromkeys(wanted, math.nan) | values_at(rows.where(~F.isnan("value")), {r for r in wanted if r < numbers}, numbers)

    def between(place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        return value[low] if low == high else (high - place) * value[low] + (place - low) * value[high]

    return [between(place) for place in places]


def describe_column(df: DataFrame, col: str = "y") -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max."""
    c = F.col(col)
    quartiles = [F.lit(q).cast("double") for q in exact_quantiles(df, col, [0.25, 0.5, 0.75])]
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    ).select("count", "mean", "std", "min", *[q.alias(n) for q, n in zip(quartiles, ("p25", "p50", "p75"))], "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN is not null) and the row count, one row per column."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    return counts.unpivot(["__n_rows"], df.columns, "column_name", "n_null").select(
        "column_name", "n_null", F.col("__n_rows").alias("n_rows")
    )


def consecutive_gaps(panel: DataFrame, step_minutes: int = 60, tolerance_minutes: int = 5) -> DataFrame:
    """Per row after a series' first: the difference to the previous row in hours and
    whether it is a gap (greater than step + tolerance)."""
    w = Window.partitionBy("unique_id").orderBy("ds")
    diff = hours_between(F.col("ds"), F.lag("ds").over(w))
    limit = (step_minutes + tolerance_minutes) / 60.0
    return (
        panel.select("unique_id", "ds")
        .withColumn("diff_hours", diff)
        .where(F.col("diff_hours").isNotNull())
        .withColumn("is_gap", F.col("diff_hours") > F.lit(limit))
    )


def gap_report(panel: DataFrame, step_minutes: int = 60, tolerance_minutes: int = 5,
               max_gap_hours: float = 24.0) -> DataFrame:
    """Per series with two or more rows: gaps, the longest difference, and failure."""
    return (
        consecutive_gaps(panel, step_minutes, tolerance_minutes)
        .groupBy("unique_id")
        .agg(F.count_if("is_gap").alias("n_gaps"), F.max("diff_hours").alias("max_gap_hours"))
        .withColumn("fails", F.col("max_gap_hours") > F.lit(float(max_gap_hours)))
    )


def validation_report(history: DataFrame, max_gap_hours: float = 24.0, step_hours: float = 1.0) -> DataFrame:
    """One row with the counts behind the training job's validation verdict.

    Rows of a series are ``step_hours`` apart; five minutes more make a gap.

    Checks: rows present, no null key or target, and on the de-duplicated panel
    (one row per key) the gaps between consecutive hours of each series. Every
    count comes from one per-key aggregation, a window over the keys and two
    small aggregations on top.
    """
    require_columns(history, ["unique_id", "ds", "y"], "panel")
    any_null = F.col("unique_id").isNull() | F.col("ds").isNull() | F.col("y").isNull()
    per_key = history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(any_null).alias("_nulls")
    )
    w = Window.partitionBy("unique_id").orderBy("ds")
    valid_key = F.col("unique_id").isNotNull() & F.col("ds").isNotNull()
    diff = F.when(valid_key, hours_between(F.col("ds"), F.lag("ds").over(w)))
    limit = step_hours + 5 / 60.0
    per_key = per_key.withColumn("_diff", diff)
    per_series = per_key.groupBy("unique_id").agg(
        F.sum("_c").alias("_c"),
        F.sum("_nulls").alias("_nulls"),
        F.count_if(F.col("_c") > 1).alias("_dups"),
        F.count_if(F.col("_diff") > F.lit(limit)).alias("_gaps"),
        F.max(F.when(F.col("_diff") > F.lit(limit), F.col("_diff"))).alias("_max_gap"),
        F.max("_diff").alias("_max_diff"),
    )
    return per_series.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
        F.count("unique_id").alias("n_series"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum("_dups"), F.lit(0)).cast("long").alias("n_dup_keys"),
        F.coalesce(F.sum("_gaps"), F.lit(0)).cast("long").alias("n_gaps"),
        F.coalesce(F.max("_max_gap"), F.lit(0.0)).alias("max_gap_hours"),
        F.count_if(F.col("_max_diff") > F.lit(float(max_gap_hours))).alias("n_long_gap_series"),
    ).withColumn(
        "passed",
        (F.col("n_rows") > 0) & (F.col("n_null") == 0) & (F.col("n_long_gap_series") == 0),
    )


def order_panel(panel: DataFrame) -> DataFrame:
    """Series-major order (ids as text by code point, then ds) as a 0-based position."""
    return positions(panel.select("unique_id", "ds"), ["unique_id", "ds"])


def tail_per_series(panel: DataFrame, cutoff_micros: int, n: int = 168) -> DataFrame:
    """The ``n`` latest rows of each series at or before ``cutoff``, ranked from the end.

    ``row_number() <= n`` over a descending order is planned as a per-partition
    group limit, so each series keeps only ``n`` rows before the final sort.
    """
    w = Window.partitionBy("unique_id").orderBy(F.col("ds").desc())
    return (
        panel.where(F.col("ds") <= ts_lit(cutoff_micros))
        .select("unique_id", "ds", "y")
        .withColumn("rank_from_end", F.row_number().over(w))
        .where(F.col("rank_from_end") <= n)
    )


def slice_panel(panel: DataFrame, ids: list[str], day=None) -> DataFrame:
    """Rows of the listed series, optionally on one UTC calendar date."""
    out = panel.where(F.col("unique_id").isin(list(ids)))
    if day is not None:
        out = out.where(utc_date("ds") == F.lit(day).cast("date"))
    return out.select("unique_id", "ds", "y")


def sample_series(panel: DataFrame, n: int = 4, seed: int = 0) -> DataFrame:
    """All rows of ``min(n, series)`` series drawn without replacement, repeatable
    for a fixed seed. The draw orders distinct ids by a seeded hash."""
    ids = panel.select("unique_id").distinct()
    drawn = ids.orderBy(F.xxhash64(F.lit(seed), "unique_id"), "unique_id").limit(n)
    return panel.join(F.broadcast(drawn), "unique_id", "left_semi").select("unique_id", "ds", "y")


def union_panels(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; a column missing on one side is null there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def reconcile_panels(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Keys in both with any shared column different (two nulls equal), keys only in
    ``a``, keys only in ``b``, and identical keys: one full outer join."""
    left = a.select(*KEY, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    right = b.select(*KEY, *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    joined = left.join(right, KEY, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}"))
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return joined.agg(
        F.count_if(both & ~same).alias("n_changed"),
        F.count_if(F.col("_in_b").isNull()).alias("n_only_a"),
        F.count_if(F.col("_in_a").isNull()).alias("n_only_b"),
        F.count_if(both & same).alias("n_same"),
    )


def future_frame(panel: DataFrame, h: int = 24, freq_hours: int = 1) -> DataFrame:
    """The next ``h`` timestamps after each series' own last time: unique_id, step, ds."""
    if h < 1:
        raise ValueError("h must be at least 1")
    last = panel.groupBy("unique_id").agg(F.max("ds").alias("_last"))
    return last.select(
        "unique_id", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "_last"
    ).select(
        "unique_id",
        F.col("step").cast("int").alias("step"),
        add_hours("_last", F.col("step") * F.lit(freq_hours)).alias("ds"),
    )


def label_horizon(forecast: DataFrame, origin_micros: int, n: int = 24) -> DataFrame:
    """Numbers each series' forecast rows from 1 in ds order, keeps the first ``n``
    and stamps the common origin on every row."""
    w = Window.partitionBy("unique_id").orderBy("ds")
    return (
        forecast.withColumn("horizon_index", F.row_number().over(w).cast("int"))
        .where(F.col("horizon_index") <= n)
        .select(
            "unique_id", "ds", "y_pred", "horizon_index",
            ts_lit(origin_micros).alias("forecast_origin_ts"),
        )
    )


def hour_index(col: Column | str) -> Column:
    """Whole hours since the epoch, for range predicates on hourly data."""
    return F.floor(micros(col) / F.lit(MICROS_PER_HOUR))


def merge_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The panel after applying arrivals: one row per (unique_id, ds) in either input.

    A key with a non-null arrival takes the arrival with the largest
    ``arrival_id``; otherwise the history row with the largest ``id``. Arrivals
    with a null target are ignored. ``source`` tells which side won. One
    partial aggregation keyed by (series, hour) does the whole merge.
    """
    hist = history.select(
        *PANEL_COLUMNS, F.lit("history").alias("source"),
        F.struct(F.lit(0).alias("side"), F.col("id").alias("seq")).alias("_rank"),
    )
    arr = arrivals.where(F.col("y").isNotNull()).select(
        *PANEL_COLUMNS, F.lit("arrival").alias("source"),
        F.struct(F.lit(1).alias("side"), F.col("arrival_id").alias("seq")).alias("_rank"),
    )
    merged = latest_by(hist.unionByName(arr), KEY, "_rank")
    return merged.select(*PANEL_COLUMNS, "source")


def backtest_folds(train: DataFrame, n_windows: int = 4, h: int = 24) -> DataFrame:
    """Assigns each series' rows to its ``n_windows`` backtest windows of ``h`` hours.

    For a series whose last hour is L, fold i has cutoff L - (n - i) * h hours;
    its test rows satisfy cutoff < ds <= cutoff + h hours and ``n_train``
    counts the series' rows at or before the cutoff. The windows do not
    overlap, so a row's fold follows from arithmetic on ``L - ds`` and no row
    is duplicated. All per-series values come from one window pass.
    """
    w = Window.partitionBy("unique_id")
    last = F.max(micros("ds")).over(w)
    step = h * MICROS_PER_HOUR
    with_last = train.select("unique_id", "ds", "y").withColumn("_L", last)
    n_train = {
        f"_n{i}": F.count_if(micros("ds") <= F.col("_L") - F.lit((n_windows - i) * step)).over(w)
        for i in range(n_windows)
    }
    with_counts = with_last.withColumns(n_train)
    back = F.col("_L") - micros("ds")
    fold = F.lit(n_windows - 1) - F.floor(back / F.lit(step))
    out = with_counts.withColumn("fold", fold.cast("int")).where(
        (F.col("fold") >= 0) & (F.col("fold") < n_windows)
    )
    cutoff = F.col("_L") - (F.lit(n_windows) - F.col("fold")).cast("long") * F.lit(step)
    counts = F.array(*[F.col(f"_n{i}") for i in range(n_windows)])
    return out.select(
        "unique_id",
        "fold",
        F.timestamp_micros(cutoff).alias("cutoff"),
        "ds",
        "y",
        F.element_at(counts, F.col("fold") + 1).alias("n_train"),
    )


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Renames columns to the panel's names (``mapping`` old -> new).

    A time column named ``ts`` or ``timestamp`` becomes ``ds``; when the input
    has ``timestamp`` but no ``hour``, the UTC hour of day is added.
    """
    from panelcast.functions.time import utc_hour

    out = df.withColumnsRenamed(mapping or {})
    if "timestamp" in out.columns and "hour" not in out.columns:
        out = out.withColumn("hour", utc_hour("timestamp"))
    for name in ("ts", "timestamp"):
        if name in out.columns and "ds" not in out.columns:
            out = out.withColumnRenamed(name, "ds")
    return out


@dataclass(frozen=True)
class DailyTotals:
    """Which columns of a table name the series, the time and the amount to add up per day."""

    series: str
    time: str
    amount: str


def daily_panel(table: DataFrame, columns: DailyTotals) -> DataFrame:
    """A panel (unique_id, ds, y) of daily totals from any table of events.

    Rows with a null, or an amount that is not a number, are left out. Every series has each day from the first to the
    last of the whole table; days without events have the total 0. Totals combine before the shuffle, so one busy series
    costs one row a day.
    """
    named = canonical_columns(table, {columns.series: "unique_id", columns.time: "ds", columns.amount: "y"})
    events = named.select("unique_id", utc_date("ds").alias("day"), F.col("y").cast("double").alias("y")).where(
        F.col("unique_id").isNotNull() & F.col("day").isNotNull() & F.col("y").isNotNull() & ~F.isnan("y"))
    totals = events.groupBy("unique_id", "day").agg(F.sum("y").alias("y"))
    first, last = totals.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    grid = totals.select("unique_id").distinct().select("unique_id", days)
    return grid.join(totals, ["unique_id", "day"], "left").select(
        "unique_id", date_start("day").alias("ds"), F.coalesce("y", F.lit(0.0)).alias("y"))
