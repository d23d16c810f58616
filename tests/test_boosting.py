"""Boosted trees that grow together, against a slow version that grows one tree after the other, one split at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import boosting, models

FEATURES = ["a", "b", "c"]


def slow_boost(x, y, cuts, n_trees, rate, num_leaves, min_rows, max_depth):
    """Predictions for ``x`` after every tree, by best-first growth over all cuts."""
    predicted = np.full(len(y), y.mean())
    for _ in range(n_trees):
        residual = y - predicted
        leaves = [(np.arange(len(y)), 0)]

        def best(leaf):
            rows, depth = leaf
            found = (0.0, None)
            if max_depth > 0 and depth == max_depth:
                return found
            r = residual[rows]
            for f, edges in enumerate(cuts):
                for e in edges:
                    left = x[rows, f] <= e
                    n = left.sum()
                    if n >= min_rows and len(rows) - n >= min_rows:
                        gain = r[left].sum() ** 2 / n + r[~left].sum() ** 2 / (len(rows) - n) - r.sum() ** 2 / len(rows)
                        if gain > found[0] + 1e-9:
                            found = gain, left
            return found

        splits = [best(leaves[0])]
        while len(leaves) < num_leaves and max(g for g, _ in splits) > 1e-9:
            at = max(range(len(leaves)), key=lambda i: splits[i][0])
            (rows, depth), (_, left) = leaves.pop(at), splits.pop(at)
            for part in (rows[left], rows[~left]):
                leaves.append((part, depth + 1))
                splits.append(best(leaves[-1]))
        for rows, _ in leaves:
            predicted[rows] += rate * residual[rows].mean()
    return predicted, len(leaves)


def score(x, start, trees):
    from panelcast.operators.models import FittedModel

    return FittedModel("lightgbm", FEATURES, start, trees=trees, tree_weights=[1.0] * len(trees)).predict(x)


@pytest.mark.parametrize("small", [10_000, 120, 0])
def test_equals_the_slow_version(spark, monkeypatch, small):
    monkeypatch.setattr(boosting, "SMALL_NODE_ROWS", small)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    dice = np.random.default_rng(3)
    x = np.column_stack([dice.normal(size=600), dice.integers(0, 5, 600), dice.normal(size=600).round(1)])
    y = np.sin(3 * x[:, 0]) + (x[:, 1] == 2) * x[:, 2] + dice.normal(scale=0.1, size=600)
    rows = spark.createDataFrame([(*r, float(t), i) for i, (r, t) in enumerate(zip(x.tolist(), y))],
                                 "a double, b double, c double, z double, i long").repartition(3)
    members = [F.col("i") < 400, F.col("i") >= 0]
    shapes = [boosting.TreeShape(12, 10), boosting.TreeShape(20, 15, 4)]
    fits = boosting.fit_together(rows, FEATURES, "z", members, shapes, [0.3, 0.5], [5, 3])
    cuts = boosting.bin_edges(rows.where(members[0]), FEATURES)
    for (start, trees, n_rows), size, shape, rate, n_trees in zip(fits, [400, 600], shapes, [0.3, 0.5], [5, 3]):
        expected, n_leaves = slow_boost(x[:size], y[:size], cuts, n_trees, rate, shape.num_leaves, shape.min_rows, shape.max_depth)
        assert n_rows == size and len(trees) == n_trees
        assert sum(f < 0 for f in trees[-1]["feature"]) == n_leaves <= shape.num_leaves
        np.testing.assert_allclose(score(x[:size], start, trees), expected, atol=1e-9)


def test_rows_that_cannot_be_split(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0, float(i)) for i in range(50)], "a double, b double, c double, z double")
    [(start, trees, _)] = boosting.fit_together(rows, FEATURES, "z", [F.lit(True)], [boosting.TreeShape()], [0.1], [2])
    assert score(np.ones((1, 3)), start, trees).tolist() == [24.5]
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit_together(rows, FEATURES, "z", [F.lit(False)], [boosting.TreeShape()], [0.1], [2])


def test_a_wrong_guess_of_the_least_gain_changes_no_tree(spark, monkeypatch):
    dice = np.random.default_rng(5)
    x = dice.normal(size=(900, 3))
    rows = spark.createDataFrame([(*r, float(r[0] * r[1])) for r in x.tolist()], "a double, b double, c double, z double")
    found = []
    for kept in (0.0, 0.6, 1e6):
        monkeypatch.setattr(boosting, "GAIN_KEPT", kept)
        found.append(boosting.fit_together(rows, FEATURES, "z", [F.lit(True)], [boosting.TreeShape(8, 10)], [0.3], [3])[0])
    assert len(found[0][1]) == 3
    for start, trees, _ in found[1:]:
        np.testing.assert_allclose(score(x, start, trees), score(x, *found[0][:2]), atol=1e-9)


def test_jobs_per_tree_do_not_follow_its_depth(spark):
    """Trees of many levels over more rows than the smallest tables have: jobs, not rows, would take most of the time."""
    rows = spark.range(40_000).select(*[F.rand(i).alias(c) for i, c in enumerate(FEATURES)]).withColumn("z", F.sin(F.col("a") * 9) * F.col("b"))
    context, n_trees = spark.sparkContext, 4
    context.setJobGroup("trees", "")
    boosting.fit_together(rows, FEATURES, "z", [F.lit(True)], [boosting.TreeShape(100)], [0.1], [n_trees])
    jobs = len(context.statusTracker().getJobIdsForGroup("trees"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 8 + n_trees


def test_large_fits_that_balance_over_the_cores_take_one_job_a_tree(spark):
    rows = spark.range(200_000).select(*[F.rand(i).alias(c) for i, c in enumerate(FEATURES)]).withColumn("z", F.sin(F.col("a") * 9) * F.col("b"))
    context, n_trees = spark.sparkContext, 4
    context.setJobGroup("large fits", "")
    boosting.fit_together(rows, FEATURES, "z", [F.lit(True), F.col("a") < 0.9], [boosting.TreeShape(100)] * 2, [0.1] * 2, [n_trees] * 2)
    jobs = len(context.statusTracker().getJobIdsForGroup("large fits"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 10 + n_trees


def steps(spark):
    """Features with few values, which every way of binning tells apart."""
    dice = np.random.default_rng(8)
    x = dice.integers(0, 20, (3000, 3)).astype(float)
    z = 5 + np.sin(x[:, 0]) * 3 + (x[:, 1] > 7) * x[:, 2] + dice.normal(scale=0.1, size=3000)
    return x, z, spark.createDataFrame([(*r, float(t)) for r, t in zip(x.tolist(), z)], "a double, b double, c double, z double")


@pytest.mark.parametrize("few", [50_000, 100])
def test_depth_wise_boosting_gives_the_trees_of_mllib_in_few_jobs(spark, monkeypatch, few):
    monkeypatch.setattr(boosting, "FEW_ROWS", few)
    x, z, rows = steps(spark)
    candidate = models.Candidate("g", "gbr", {"n_estimators": 6, "max_depth": 3})
    theirs = models.tree_estimator(candidate).setFeaturesCol("features").setLabelCol("z").fit(models.assemble(rows, FEATURES))
    expected = [r[0] for r in theirs.transform(models.assemble(rows, FEATURES)).select("prediction").collect()]
    context = spark.sparkContext
    context.setJobGroup(f"depth-wise {few}", "")
    fitted = models.fit_candidate(rows, FEATURES, candidate, "")
    jobs = len(context.statusTracker().getJobIdsForGroup(f"depth-wise {few}"))
    context.setLocalProperty("spark.jobGroup.id", None)
    np.testing.assert_allclose(fitted.predict(x), expected, atol=1e-6)
    assert jobs <= 10 + 6 * (1 if few > len(x) else 3)


@pytest.mark.parametrize("small", [4_000_000, 0])
def test_bagged_trees_learn_from_different_draws_in_few_jobs(spark, monkeypatch, small):
    monkeypatch.setattr(boosting, "SMALL_NODE_ROWS", small)
    x, z, rows = steps(spark)
    candidate = models.Candidate("r", "rf", {"n_estimators": 30, "max_depth": 6})
    context = spark.sparkContext
    context.setJobGroup(f"bagged {small}", "")
    fitted = models.fit_candidate(rows, FEATURES, candidate, "")
    jobs = len(context.statusTracker().getJobIdsForGroup(f"bagged {small}"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 16 and fitted.n_rows == 3000 and len({str(t) for t in fitted.trees}) == 30
    assert all(t["depth"] == 6 for t in fitted.trees)
    single = models.FittedModel("rf", FEATURES, trees=fitted.trees[:1], tree_weights=[1.0], combine="mean")
    assert np.mean((fitted.predict(x) - z) ** 2) < np.mean((single.predict(x) - z) ** 2) < 0.2 * np.var(z)
