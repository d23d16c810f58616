"""Global regression models fitted on the pooled design matrix.

One model is fitted on the rows of all series together; what comes back to the driver is only the fitted parameters
(coefficients, or the node arrays of a tree ensemble), which do not grow with
the data. Those parameters drive the vectorised recursive forecast.

Candidate families and their parameters:

``linear``     ordinary least squares; ``fit_intercept`` (default true)
``lightgbm``   squared-loss boosted trees that grow leaf by leaf (see
               ``operators.boosting``): ``num_leaves`` (31), ``n_estimators``
               (100), ``learning_rate`` (0.1), ``min_child_samples`` (20),
               ``max_depth`` (none); ``verbosity`` and ``n_jobs`` are ignored
``gbr``        depth-wise boosting: ``n_estimators`` (100), ``max_depth`` (3),
               ``learning_rate`` (0.1), ``min_samples_leaf`` (1)
``rf``         bagged trees using every feature at each split:
               ``n_estimators`` (100), ``max_depth`` (5), ``min_samples_leaf`` (1)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.boosting import TreeShape, fit_bagged, fit_together

IGNORED_PARAMS = {"verbosity", "n_jobs", "random_state", "seed"}
KNOWN_PARAMS = {
    "linear": {"fit_intercept"},
    "lightgbm": {"num_leaves", "learning_rate", "n_estimators", "min_child_samples", "max_depth"},
    "gbr": {"n_estimators", "max_depth", "learning_rate", "min_samples_leaf"},
    "rf": {"n_estimators", "max_depth", "min_samples_leaf"},
}


@dataclass(frozen=True)
class Candidate:
    """A model family with its parameters, named ``alias`` in leaderboards."""

    alias: str
    family: str
    params: dict = field(default_factory=dict)
    position: int = 0

    def __post_init__(self):
        if self.family not in KNOWN_PARAMS:
            raise ValueError(f"unknown model family {self.family!r}")
        unknown = set(self.params) - KNOWN_PARAMS[self.family] - IGNORED_PARAMS
        if unknown:
            raise ValueError(f"{self.alias}: unknown parameter(s) {sorted(unknown)}")


def candidates_from_rows(rows) -> list[Candidate]:
    """Candidates from ``(alias, family, position, params_json)`` rows, in position order."""
    out = [
        Candidate(r["alias"], r["family"], json.loads(r["params_json"] or "{}"), int(r["position"]))
        for r in rows
    ]
    return sorted(out, key=lambda c: c.position)


@dataclass
class FittedModel:
    """Fitted parameters of a global model, enough to score without Spark."""

    family: str
    features: list[str]
    intercept: float = 0.0
    coefficients: list[float] = field(default_factory=list)
    trees: list[dict] = field(default_factory=list)  # node arrays per tree
    tree_weights: list[float] = field(default_factory=list)
    combine: str = "sum"  # "sum" (boosting) or "mean" (forest)
    n_rows: int = 0
    alias: str = ""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for a 2-D array whose columns follow ``features``."""
        if self.family == "linear":
            return x @ np.asarray(self.coefficients, dtype=float) + self.intercept
        total = np.full(x.shape[0], float(self.intercept))
        for tree, weight in zip(self.trees, self.tree_weights):
            total += weight * _score_tree(tree, x)
        if self.combine == "mean":
            total /= max(len(self.trees), 1)
        return total

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "FittedModel":
        return FittedModel(**json.loads(text))


def _score_tree(tree: dict, x: np.ndarray) -> np.ndarray:
    """Walks all rows down one tree at once; a row goes left when x <= threshold."""
    feature = np.asarray(tree["feature"])
    threshold = np.asarray(tree["threshold"], dtype=float)
    left = np.asarray(tree["left"])
    right = np.asarray(tree["right"])
    value = np.asarray(tree["value"], dtype=float)
    node = np.zeros(x.shape[0], dtype=np.int64)
    rows = np.arange(x.shape[0])
    for _ in range(int(tree["depth"]) + 1):
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            break
        xv = x[rows, np.where(internal, f, 0)]
        go_left = xv <= threshold[node]
        node = np.where(internal, np.where(go_left, left[node], right[node]), node)
    return value[node]


def constant_columns(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Columns whose value is the same on every row, with that value (one aggregate)."""
    if not cols:
        return {}
    row = df.agg(*[F.when(F.min(c) == F.max(c), F.max(c)).cast("double").alias(c) for c in cols],
                 *[F.count(c).alias(f"n_{c}") for c in cols]).first()
    return {c: row[c] or 0.0 for c in cols if row[c] is not None or not row[f"n_{c}"]}


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(cast)


def fit_linear(dm: DataFrame, features: list[str], target: str = "z",
               fit_intercept: bool = True) -> FittedModel:
    """Least squares with no regularisation, pooled over all series.

    A feature constant over the rows gets coefficient 0 and is left out, so a
    rank-deficient design (a holiday flag that never changes in a fold) still
    has a unique solution. Without an intercept, the first such feature that is
    not 0 stands in for it. MLlib's normal-equation solver gives the exact
    least-squares answer.
    """
    constant = constant_columns(dm, features)
    used = [c for c in features if c not in constant]
    stand_in = None if fit_intercept else next((c for c, value in constant.items() if value), None)
    level = fit_intercept or stand_in is not None
    n_rows = dm.count()
    if n_rows == 0:
        raise ValueError("no rows to fit")
    coef = dict.fromkeys(features, 0.0)
    intercept = 0.0
    if used:
        lr = LinearRegression(
            featuresCol="features", labelCol=target, regParam=0.0, elasticNetParam=0.0,
            solver="normal", standardization=False, fitIntercept=level,
        )
        data = assemble(dm, used).select("features", F.col(target).cast("double"))
        model = lr.fit(data)
        for name, value in zip(used, model.coefficients.toArray().tolist()):
            coef[name] = float(value)
        intercept = float(model.intercept)
    elif level:
        intercept = float(dm.agg(F.avg(target)).collect()[0][0])
    if stand_in:
        coef[stand_in], intercept = intercept / constant[stand_in], 0.0
    return FittedModel("linear", list(features), intercept, [coef[c] for c in features],
                       n_rows=n_rows)


def fit_linear_together(dm: DataFrame, features: list[str], fits: list[tuple[Candidate, Column]],
                        target: str = "z") -> list[FittedModel]:
    """Several least-squares fits from one aggregation, each over the rows its condition holds for.

    Rows that belong to the same fits share one set of sums of products, so overlapping fits, such as backtest folds,
    cost no more than one. The sums add up to each fit's normal equations. Results are those of ``fit_linear``.
    """
    names = [*features, target]
    means = dm.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names]).first()
    centre = np.array([float(means[c]) for c in names])
    member = F.concat(*[F.when(condition, "1").otherwise("0") for _, condition in fits])
    centred = [(F.col(c).cast("double") - F.lit(m)).alias(f"x{i}") for i, (c, m) in enumerate(zip(names, centre.tolist()))]
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = dm.select(member.alias("member"), *centred).groupBy("member").agg(
        F.count(F.lit(1)).alias("n"),
        *[f(f"x{i}").alias(f"{f.__name__}{i}") for i in range(size) for f in (F.sum, F.min, F.max)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs]).collect()

    def solve(candidate: Candidate, own: list) -> FittedModel:
        n = sum(r["n"] for r in own)
        if not n:
            raise ValueError("no rows to fit")
        product = np.zeros((size, size))
        for i, j in pairs:
            product[i, j] = product[j, i] = sum(r[f"p{i}_{j}"] for r in own)
        total = np.array([sum(r[f"sum{i}"] for r in own) for i in range(size)])
        low = np.array([min(r[f"min{i}"] for r in own) for i in range(size)])
        high = np.array([max(r[f"max{i}"] for r in own) for i in range(size)])
        constant = low == high
        level = candidate.params.get("fit_intercept", True)
        # without an intercept, the first constant input that is not 0 stands in for it
        stand_in = None if level else next((i for i in range(size - 1) if constant[i] and low[i] + centre[i]), None)
        used = np.flatnonzero(~constant[:-1])
        coefficients, intercept = np.zeros(size - 1), 0.0
        if level or stand_in is not None:
            around_mean = product - np.outer(total, total) / n
            mean = total / n + centre
        else:
            around_mean = product + np.outer(total, centre) + np.outer(centre, total) + n * np.outer(centre, centre)
            mean = np.zeros(size)
        if len(used):
            scale = np.sqrt(np.diag(around_mean)[used])
            matrix = around_mean[np.ix_(used, used)] / np.outer(scale, scale)
            coefficients[used] = np.linalg.lstsq(matrix, around_mean[used, -1] / scale, rcond=None)[0] / scale
        intercept = float(mean[-1] - coefficients @ mean[:-1])
        if stand_in is not None:
            coefficients[stand_in], intercept = intercept / (low[stand_in] + centre[stand_in]), 0.0
        return FittedModel("linear", list(features), intercept, coefficients.tolist(), n_rows=n, alias=candidate.alias)

    return [solve(c, [r for r in sums if r["member"][i] == "1"]) for i, (c, _) in enumerate(fits)]


def fit_leafwise_together(dm: DataFrame, features: list[str], fits: list[tuple[Candidate, Column]],
                          target: str = "z") -> list[FittedModel]:
    """Several boosted candidates whose trees grow in the same jobs, each over the rows its condition holds for."""
    params = [c.params for c, _ in fits]
    shapes = [TreeShape(int(p.get("num_leaves", 31)), int(p.get("min_child_samples", 20)), int(p.get("max_depth") or -1))
              for p in params]
    grown = fit_together(dm, features, target, [condition for _, condition in fits], shapes,
                         [float(p.get("learning_rate", 0.1)) for p in params], [int(p.get("n_estimators", 100)) for p in params])
    return [FittedModel("lightgbm", list(features), mean, trees=trees, tree_weights=[1.0] * len(trees), n_rows=n, alias=c.alias)
            for (c, _), (mean, trees, n) in zip(fits, grown)]


# families whose fits over overlapping rows share their jobs
TOGETHER = {"linear": fit_linear_together, "lightgbm": fit_leafwise_together}


def tree_estimator(candidate: Candidate, seed: int = 0):
    p = candidate.params
    if candidate.family == "gbr":
        return GBTRegressor(
            maxIter=int(p.get("n_estimators", 100)), maxDepth=int(p.get("max_depth", 3)),
            stepSize=float(p.get("learning_rate", 0.1)) / 2,
            minInstancesPerNode=int(p.get("min_samples_leaf", 1)),
            lossType="squared", seed=seed, maxBins=64,
        )
    if candidate.family == "rf":
        return RandomForestRegressor(
            numTrees=int(p.get("n_estimators", 100)), maxDepth=int(p.get("max_depth", 5)),
            minInstancesPerNode=int(p.get("min_samples_leaf", 1)),
            featureSubsetStrategy="all", seed=seed, maxBins=64,
        )
    raise ValueError(f"{candidate.family} is not a tree family")


def _depth(left: list[int], right: list[int]) -> int:
    depth, frontier = 0, [0]
    while True:
        nxt = [c for i in frontier if left[i] != i for c in (left[i], right[i])]
        if not nxt:
            return depth
        depth, frontier = depth + 1, nxt


def export_trees(model, spark, work_dir: str) -> tuple[list[dict], list[float]]:
    """Node arrays of a fitted MLlib tree ensemble, read from its saved form.

    The saved ensemble is Parquet with one row per node (``treeID``,
    ``nodeData``); the rows number trees x nodes, a model size that does not
    depend on the data.
    """
    path = f"{work_dir}/tree-export-{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    ).collect()
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(int(r["treeID"]), []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = by_tree[tid]
        n = max(int(r["id"]) for r in rows) + 1
        feature = [-1] * n
        threshold = [0.0] * n
        left = [0] * n
        right = [0] * n
        value = [0.0] * n
        for r in rows:
            i = int(r["id"])
            value[i] = float(r["prediction"])
            if int(r["left"]) >= 0:
                feature[i] = int(r["feature"])
                threshold[i] = float(r["thr"][0])
                left[i] = int(r["left"])
                right[i] = int(r["right"])
            else:
                left[i] = right[i] = i
        trees.append({
            "feature": feature, "threshold": threshold, "left": left, "right": right,
            "value": value, "depth": _depth(left, right),
        })
    weights = [float(w) for w in model.treeWeights]
    return trees, weights


def fit_trees(dm: DataFrame, features: list[str], candidate: Candidate, target: str = "z") -> FittedModel:
    """Fits a bagged or depth-wise boosted ensemble.

    A tree with room for every leaf of its depth has the same splits in whichever order it grows. Boosting takes its first
    tree in full and a share of the others.
    """
    p = candidate.params
    depth = int(p.get("max_depth", 5 if candidate.family == "rf" else 3))
    shape, n_trees = TreeShape(2**depth, int(p.get("min_samples_leaf", 1)), depth), int(p.get("n_estimators", 100))
    if candidate.family == "rf":
        (trees, n_rows), mean, combine = fit_bagged(dm, features, target, shape, n_trees), 0.0, "mean"
    else:
        [(mean, trees, n_rows)] = fit_together(dm, features, target, [F.lit(True)], [shape], [float(p.get("learning_rate", 0.1))],
                                               [n_trees], first_rate=1.0)
        combine = "sum"
    return FittedModel(candidate.family, list(features), mean, trees=trees, tree_weights=[1.0] * len(trees),
                       combine=combine, n_rows=n_rows, alias=candidate.alias)


def fit_candidate(dm: DataFrame, features: list[str], candidate: Candidate, work_dir: str,
                  target: str = "z") -> FittedModel:
    if candidate.family == "linear":
        fitted = fit_linear(dm, features, target, bool(candidate.params.get("fit_intercept", True)))
    elif candidate.family == "lightgbm":
        fitted = fit_leafwise_together(dm, features, [(candidate, F.lit(True))], target)[0]
    else:
        fitted = fit_trees(dm, features, candidate, target)
    fitted.alias = candidate.alias
    return fitted
