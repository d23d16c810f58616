"""The training job and the champion's comparison, with the configured linear candidates and a small boosted one."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from panelcast import session
from panelcast.functions.time import micros
from panelcast.operators import models as md
from panelcast.plans import jobs, models, training
from panelcast.plans import panel as panel_plans


@pytest.fixture(autouse=True)
def linear_candidates(monkeypatch):
    every = training.load_candidates
    monkeypatch.setattr(training, "load_candidates", lambda spark, folder: [c for c in every(spark, folder) if c.family == "linear"])


def test_package_is_shipped_once_by_many_threads(spark, monkeypatch):
    shipped = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _context, path: shipped.append(path))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: session.ship_package(spark), range(8)))
    assert len(shipped) == 1


def test_training_job_scores_and_saves_the_winner(spark, data_root):
    board = jobs.train_forecaster(spark, f"{data_root}/sf0.001").collect()
    winner = [r for r in board if r["winner"]]
    assert len(winner) == 1 and winner[0]["rank"] == 1 and winner[0]["rmse_test"] > 0 and winner[0]["saved_to"]
    assert winner[0]["rmse"] == min(r["rmse"] for r in board)


def test_forecaster_is_fitted_from_the_winner(spark, data_root):
    folder = f"{data_root}/sf0.001"
    best = models.select_model(spark, folder).where("winner").first()["model"]
    assert {r["model"] for r in models.fit_forecaster(spark, folder).select("model").distinct().collect()} == {best}


@pytest.mark.parametrize("promoted", [True, False])
def test_champion_is_scored_on_the_same_holdout(spark, data_root, monkeypatch, promoted):
    folder = f"{data_root}/sf0.001"
    candidate = training.load_candidates(spark, folder)[0]
    stored = training.load

    def runs_of_the_candidate(session_, data_dir, table):
        rows = stored(session_, data_dir, table)
        if table != "training_runs":
            return rows
        rows = rows.withColumn("model_alias", F.lit(candidate.alias)).withColumn("started_at", F.lit("2024-02-01").cast("timestamp"))
        return rows if promoted else rows.limit(0)

    monkeypatch.setattr(training, "load", runs_of_the_candidate)
    row = models.compare_champion(spark, folder).first()
    assert (row["champion_rmse_test"] is not None) == promoted
    assert row["challenger_wins"] == (not promoted or row["challenger_rmse_test"] < row["champion_rmse_test"])


def test_boosted_candidate_wins_or_loses_on_its_own_backtest(spark, data_root, monkeypatch):
    every = training.load_candidates
    small = md.Candidate("trees", "lightgbm", {"num_leaves": 6, "n_estimators": 4, "learning_rate": 0.3}, 9)
    monkeypatch.setattr(training, "load_candidates", lambda *a: [*every(*a), small])
    board = {r["model"]: r for r in jobs.train_forecaster(spark, f"{data_root}/sf0.001").collect()}
    assert board["trees"]["rmse"] > 0 and board["trees"]["n"] == board["lin_reg_0"]["n"]
    assert sum(r["winner"] for r in board.values()) == 1


def test_fits_together_equal_fits_alone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    prep = training.prepare(panel_plans.stored(spark, folder))
    names = training.SPEC.feature_names
    for intercept in (True, False):
        candidate = md.Candidate(f"linear_{intercept}", "linear", {"fit_intercept": intercept})
        training.fit_together(prep, training.every_fold([candidate]))
        cutoffs = training.fold_cutoffs(prep.panel, prep.cut_micros)
        for fold in (0, 3):
            rows = prep.design.join(cutoffs.where(F.col("fold") == fold), "unique_id").where(micros("ds") <= F.col("cutoff_micros"))
            alone = md.fit_linear(rows, names, "z", intercept)
            found = prep.fitted[candidate.alias, training.Rows(fold=fold)]
            assert found.n_rows == alone.n_rows
            assert [*found.coefficients, found.intercept] == pytest.approx([*alone.coefficients, alone.intercept], abs=1e-8)
    prep.release()
