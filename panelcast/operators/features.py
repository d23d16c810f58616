"""Model inputs: differencing, lags, lag means, calendar parts and covariates.

All features are positional: lag k means k rows earlier in the same series in
``ds`` order, as a gap-free hourly grid would give. They look only backwards,
so the design matrix is computed once and folds of a backtest are plain
filters on it. Every window here shares the partitioning ``unique_id`` and
order ``ds``, so Spark runs them on one exchange and one sort.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.time import utc_date, utc_hour, utc_weekday


@dataclass(frozen=True)
class FeatureSpec:
    """What the model sees: lags and differences of the target, lag means,
    calendar parts and covariates. An empty tuple switches a family off."""

    lags: tuple[int, ...] = (1, 24, 168)
    differences: tuple[int, ...] = (24,)
    expanding_lags: tuple[int, ...] = (1,)
    rolling: tuple[tuple[int, int], ...] = ((24, 48),)  # (lag, window size)
    date_features: tuple[str, ...] = ("hour", "dayofweek")
    dynamic: tuple[str, ...] = ("is_holiday", "temperature")
    static: tuple[str, ...] = ()
    h: int = 24
    freq_hours: int = 1
    id_col: str = "unique_id"
    time_col: str = "ds"
    target: str = "y"

    @property
    def lag_names(self) -> list[str]:
        return [f"lag{k}" for k in self.lags]

    @property
    def expanding_names(self) -> list[str]:
        return [f"expanding_mean_lag{k}" for k in self.expanding_lags]

    @property
    def rolling_names(self) -> list[str]:
        return [f"rolling_mean_lag{lag}_window{size}" for lag, size in self.rolling]

    @property
    def feature_names(self) -> list[str]:
        """Model features in their fixed order."""
        return [
            *self.lag_names,
            *self.expanding_names,
            *self.rolling_names,
            *self.date_features,
            *self.dynamic,
            *self.static,
        ]

    @property
    def history_needed(self) -> int:
        """Rows of the differenced target a forecast state must carry."""
        need = max(self.lags, default=0)
        for lag, size in self.rolling:
            need = max(need, lag + size - 1)
        return max(need, 1)

    def to_dict(self) -> dict:
        return dataclasses.asdict(self)

    @staticmethod
    def from_dict(d: dict) -> "FeatureSpec":
        d = dict(d)
        d["rolling"] = tuple(tuple(x) for x in d.get("rolling", ()))
        for k in ("lags", "differences", "expanding_lags", "date_features", "dynamic", "static"):
            if k in d:
                d[k] = tuple(d[k])
        return FeatureSpec(**d)


def series_window(spec: FeatureSpec | None = None, id_col: str = "unique_id", time_col: str = "ds"):
    if spec is not None:
        id_col, time_col = spec.id_col, spec.time_col
    return Window.partitionBy(id_col).orderBy(time_col)


def difference(df: DataFrame, periods: tuple[int, ...] = (24,), target: str = "y",
               out: str = "z", id_col: str = "unique_id", time_col: str = "ds") -> DataFrame:
    """``z[t] = y[t] - y[t-d]`` applied for each d in turn (positions, not clock time)."""
    w = series_window(None, id_col, time_col)
    current = F.col(target)
    df = df.withColumn(out, current)
    for d in periods:
        df = df.withColumn(out, F.col(out) - F.lag(out, d).over(w))
    return df


def lag_features(df: DataFrame, lags: tuple[int, ...] = (1, 24, 168), col: str = "z",
                 id_col: str = "unique_id", time_col: str = "ds") -> DataFrame:
    """``lag{k} = z`` k rows earlier in the same series."""
    w = series_window(None, id_col, time_col)
    return df.withColumns({f"lag{k}": F.lag(col, k).over(w) for k in lags})


def expanding_mean(df: DataFrame, lag: int = 1, col: str = "z",
                   id_col: str = "unique_id", time_col: str = "ds") -> DataFrame:
    """Mean of all non-null values up to ``lag`` rows back; null if there is none."""
    w = series_window(None, id_col, time_col).rowsBetween(Window.unboundedPreceding, -lag)
    return df.withColumn(f"expanding_mean_lag{lag}", F.avg(col).over(w))


def rolling_mean(df: DataFrame, lag: int = 24, size: int = 48, col: str = "z",
                 id_col: str = "unique_id", time_col: str = "ds") -> DataFrame:
    """Mean of the ``size`` values ending ``lag`` rows back, null unless all exist."""
    w = series_window(None, id_col, time_col).rowsBetween(-(lag + size - 1), -lag)
    full = F.count(col).over(w) == size
    return df.withColumn(
        f"rolling_mean_lag{lag}_window{size}", F.when(full, F.avg(col).over(w))
    )


def date_part(col: Column | str, name: str) -> Column:
    """Calendar part of a UTC instant as a number, Monday = 0 for the weekday."""
    day = utc_date(col)
    parts = {
        "hour": lambda: utc_hour(col),
        "dayofweek": lambda: utc_weekday(col),
        "weekday": lambda: utc_weekday(col),
        "day": lambda: F.dayofmonth(day),
        "month": lambda: F.month(day),
        "quarter": lambda: F.quarter(day),
        "year": lambda: F.year(day),
        "dayofyear": lambda: F.dayofyear(day),
    }
    if name not in parts:
        raise ValueError(f"unknown date feature {name!r}; choose from {sorted(parts)}")
    return parts[name]().cast("int")


def date_features(df: DataFrame, names: tuple[str, ...] = ("hour", "dayofweek"),
                  time_col: str = "ds") -> DataFrame:
    return df.withColumns({n: date_part(time_col, n) for n in names})


def add_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Differenced target and every feature of ``spec`` (warm-up rows kept)."""
    id_col, time_col = spec.id_col, spec.time_col
    out = difference(df, spec.differences, spec.target, "z", id_col, time_col)
    out = lag_features(out, spec.lags, "z", id_col, time_col)
    for k in spec.expanding_lags:
        out = expanding_mean(out, k, "z", id_col, time_col)
    for lag, size in spec.rolling:
        out = rolling_mean(out, lag, size, "z", id_col, time_col)
    return date_features(out, spec.date_features, time_col)


def design_matrix(panel: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows where the differenced target and every feature are present.

    Drops at least the warm-up of each series (24 + 168 rows by default).
    """
    feats = add_features(panel, spec)
    cols = [spec.id_col, spec.time_col, spec.target, "z", *spec.feature_names]
    out = feats.select(*cols)
    return out.dropna(subset=["z", *spec.feature_names])
