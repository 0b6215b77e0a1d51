"""The whole model run on the small tables: four models, one winner, a saved
bundle that reloads and predicts the same, and scoring of raw reports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sevlab.operators import models as Mo
from sevlab.plans import modelling as MP
from sevlab.session import checkpoint_base


@pytest.fixture(scope="module")
def run(spark, small):
    path = f"{spark.conf.get('sevlab.model.dir')}/end-to-end"
    board = MP.best_model_run(spark, small, path).collect()
    return path, board


def test_four_models_one_winner(run):
    _, board = run
    assert [r.model_name for r in board] == ["logistic_regression", "decision_tree", "random_forest", "bagged_trees"]
    assert sum(r.is_best for r in board) == 1
    best = max(board, key=lambda r: r.precision)
    assert [r for r in board if r.is_best][0].precision == best.precision
    for r in board:
        assert r.recall == pytest.approx(r.accuracy)
        assert all(0.0 <= r[k] <= 1.0 for k in ("accuracy", "precision", "recall", "f1"))


def test_models_beat_majority_class(spark, small, run):
    _, board = run
    prep = MP.prepare(spark, small)
    test = prep.test
    majority = test.groupBy("Severity").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert max(r.accuracy for r in board) >= majority


def test_saved_model_reloads_and_predicts_the_same(spark, small, run):
    path, board = run
    pipeline = MP.load_model(spark, path)
    model = pipeline.stages[-1]
    winner = [r for r in board if r.is_best][0]
    assert model.kind == winner.model_name
    prep = MP.prepare(spark, small)
    metrics = Mo.test_metrics(model, prep.test)
    assert metrics["precision"] == pytest.approx(winner.precision)
    assert metrics["accuracy"] == pytest.approx(winner.accuracy)
    raw = spark.read.parquet(f"{small}/accident_reports.parquet")
    scored = MP.score_reports(pipeline, raw)
    assert scored.count() == scored.select("ID").distinct().count()
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= set(model.label_levels)


def test_importance_of_logistic_model_fails(spark, small):
    prep = MP.prepare(spark, small)
    model = MP.fit(prep, "logistic_regression", {"max_iter": 50})
    with pytest.raises(ValueError):
        model.feature_importance()


def test_grid_search_marks_one_consistent_winner(spark, small):
    rows = MP.grid_search(spark, small).collect()
    assert len(rows) == 150 and [r.candidate_no for r in rows] == list(range(150))
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    top = max(r.mean_score for r in rows)
    assert best[0].mean_score == top
    assert best[0].candidate_no == min(r.candidate_no for r in rows if r.mean_score == top)
    assert all(0.0 <= r.mean_score <= 1.0 for r in rows)


@pytest.fixture()
def short_grids(monkeypatch):
    grids = {"logistic_regression": {"max_iter": [20]}, "bagged_trees": {"max_depth": [4], "min_samples_leaf": [10]}}
    searched = {"max_depth": [2, 4], "min_samples_leaf": [10]}
    monkeypatch.setattr(MP, "tuning_grid", lambda spark, folder, kind: grids.get(kind, searched))


def test_importances_of_all_tree_models(spark, small, short_grids):
    rows = MP.compare_feature_importance(spark, small).collect()
    features = set(MP.prepare(spark, small).feature_cols)
    for kind in ("decision_tree", "random_forest", "bagged_trees"):
        mine = sorted((r for r in rows if r.model_name == kind), key=lambda r: r["rank"])
        assert {r.feature for r in mine} == features and len(mine) == len(features)
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert sum(r.importance for r in mine) == pytest.approx(1.0)
        assert [(-r.importance, r.feature) for r in mine] == sorted((-r.importance, r.feature) for r in mine)


def test_compared_runs_mark_the_leader_of_each_metric(spark, small, short_grids):
    rows = MP.compare_model_runs(spark, small, ({"sample_size": 300}, {"test_size": 0.5, "seed": 7, "stratify": False})).collect()
    assert [(r.run_no, r.model_name) for r in rows] == [(n, m) for n in (1, 2) for m in MP.presets.MODEL_ORDER]
    assert {(r.train_rows, r.test_rows) for r in rows if r.run_no == 1} == {(240, 60)}
    for n in (1, 2):
        run = [r for r in rows if r.run_no == n]
        for metric in ("accuracy", "balanced_accuracy", "f1", "precision", "recall"):
            leader = max(run, key=lambda r: r[metric])
            assert [r.model_name for r in run if metric in r.best_by] == [leader.model_name]


def test_model_runs_leave_no_intermediate_tables(spark, small):
    scratch = Path(checkpoint_base(spark)) / "sevlab-scratch"
    before = set(scratch.iterdir()) if scratch.exists() else set()
    MP.train_logistic_regression(spark, small).collect()
    assert set(scratch.iterdir()) <= before
