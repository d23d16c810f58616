"""Fits against NumPy, exported trees against MLlib's own scoring, and the
recursion's first step against the design matrix."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import features, forecast, models
from panelcast.operators.features import FeatureSpec

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def design(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    const = np.ones(n)
    z = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(c), float(t)) for a, b, c, t in zip(x1, x2, const, z)]
    return spark.createDataFrame(rows, "x1 double, x2 double, c double, z double"), x1, x2, z


def test_linear_matches_lstsq_and_drops_constant_columns(spark):
    df, x1, x2, z = design(spark)
    fitted = models.fit_linear(df, ["x1", "x2", "c"], "z", True)
    X = np.column_stack([np.ones_like(x1), x1, x2])
    beta = np.linalg.lstsq(X, z, rcond=None)[0]
    assert fitted.coefficients[2] == 0.0
    assert fitted.intercept == pytest.approx(beta[0], abs=1e-8)
    assert fitted.coefficients[:2] == pytest.approx(list(beta[1:]), abs=1e-8)


def test_exported_trees_score_like_mllib(spark):
    rng = np.random.default_rng(3)
    n = 600
    x = rng.uniform(-3, 3, size=(n, 2))
    z = np.sin(x[:, 0]) * 3 + (x[:, 1] > 0) * 2
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, z)],
                               "a double, b double, z double")
    for cand in [models.Candidate("g", "gbr", {"n_estimators": 5, "max_depth": 3}),
                 models.Candidate("r", "rf", {"n_estimators": 4, "max_depth": 4})]:
        est = models.tree_estimator(cand).setFeaturesCol("features").setLabelCol("z")
        mllib = est.fit(models.assemble(df, ["a", "b"]))
        trees, weights = models.export_trees(mllib, spark, tempfile.mkdtemp(prefix="trees-"))
        fitted = models.FittedModel(cand.family, ["a", "b"], trees=trees, tree_weights=weights,
                                    combine="mean" if cand.family == "rf" else "sum")
        theirs = np.array([r["prediction"] for r in
                           mllib.transform(models.assemble(df, ["a", "b"])).select("prediction").collect()])
        ours = fitted.predict(x)
        assert np.allclose(ours, theirs, atol=1e-9)
        # trees beat a constant forecast on this non-linear target
        assert np.mean((ours - z) ** 2) < np.var(z)


def test_first_recursive_step_uses_design_matrix_features(spark):
    n = 400
    rows = [("s", T0 + dt.timedelta(hours=i), float(10 + 5 * np.sin(i / 3.0) + i % 7), 0, 20.0)
            for i in range(n)]
    panel = spark.createDataFrame(rows, "unique_id string, ds timestamp, y double, is_holiday int, temperature double")
    spec = FeatureSpec(h=1)
    dm = features.design_matrix(panel, spec)
    coef = [0.1 * (i + 1) for i in range(len(spec.feature_names))]
    model = models.FittedModel("linear", spec.feature_names, intercept=0.3, coefficients=coef)
    cut = T0 + dt.timedelta(hours=n - 2)
    states = forecast.build_states(panel.where(F.col("ds") <= F.lit(cut)), spec,
                                   future=panel.where(F.col("ds") > F.lit(cut)))
    pred = forecast.recursive_forecast(states, model, spec, 1).collect()[0]
    row = dm.where(F.col("ds") == F.lit(T0 + dt.timedelta(hours=n - 1))).collect()[0]
    x = np.array([float(row[c]) for c in spec.feature_names])
    assert pred["z_hat"] == pytest.approx(float(x @ np.array(coef) + 0.3), rel=1e-9)
    assert pred["y_pred"] == pytest.approx(row["y"] - row["z"] + pred["z_hat"], rel=1e-9)


def test_future_values_do_not_leak_into_a_forecast(spark):
    n = 300
    base = [("s", T0 + dt.timedelta(hours=i), float(i % 24), 0, 20.0) for i in range(n)]
    changed = base[:250] + [(u, t, y + 100.0, h, c) for (u, t, y, h, c) in base[250:]]
    schema = "unique_id string, ds timestamp, y double, is_holiday int, temperature double"
    spec = FeatureSpec(dynamic=(), h=24)
    model = models.FittedModel("linear", spec.feature_names, intercept=0.1,
                               coefficients=[0.2] * len(spec.feature_names))
    cut = T0 + dt.timedelta(hours=249)
    preds = []
    for rows in (base, changed):
        p = spark.createDataFrame(rows, schema).where(F.col("ds") <= F.lit(cut))
        out = forecast.recursive_forecast(forecast.build_states(p, spec), model, spec, 24)
        preds.append([r["y_pred"] for r in out.orderBy("step").collect()])
    assert preds[0] == preds[1]


def test_backtest_covers_exactly_the_fold_windows(spark, data_root):
    from panelcast.plans import models as model_plans
    from panelcast.plans import panel as panel_plans

    d = f"{data_root}/sf0.001"
    bt = model_plans.backtest(spark, d).select("unique_id", "fold", "cutoff", "ds", "y")
    folds = panel_plans.backtest_folds(spark, d).select("unique_id", "fold", "cutoff", "ds", "y")
    assert bt.count() == folds.count()
    assert bt.exceptAll(folds).count() == 0 and folds.exceptAll(bt).count() == 0
