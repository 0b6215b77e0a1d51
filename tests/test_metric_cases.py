"""Hand-worked metric case and the relations between the metrics."""

import pytest

from sevlab.operators import metrics as M

PAIRS = [(1, 2), (2, 2), (2, 2), (2, 2), (2, 3), (3, 3), (3, 2), (4, 2)]


def test_hand_worked_metrics(spark):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(PAIRS)], "id int, Severity int, prediction int")
    row = M.evaluate(df).first()
    assert row.rows == 8
    assert row.accuracy == pytest.approx(0.5)
    assert row.precision == pytest.approx(0.375)
    assert row.recall == pytest.approx(0.5)
    assert row.f1 == pytest.approx(0.425)
    assert row.balanced_accuracy == pytest.approx(0.3125)


def test_classes_seen_only_as_predictions(spark):
    df = spark.createDataFrame([(1, 1), (1, 5)], "Severity int, prediction int")
    stats = {r.Severity: (r.support, r.predicted, r.correct) for r in M.class_stats(M.confusion_counts(df, ()), ()).collect()}
    assert stats == {1: (2, 1, 1), 5: (0, 1, 0)}
    row = M.evaluate(df).first()
    assert row.balanced_accuracy == pytest.approx(0.5)
    assert row.recall == pytest.approx(row.accuracy)


def test_leaderboard_missing_and_ties(spark):
    scores = spark.createDataFrame(
        [(1, "logistic_regression", 0.7), (1, "decision_tree", 0.8), (1, "random_forest", 0.8), (1, "other", 0.99)],
        "run_id long, model_name string, precision double",
    )
    board = {r.model_name: (r.rank, r.present, r.precision) for r in M.leaderboard(scores).collect()}
    assert board == {
        "decision_tree": (1, True, 0.8),
        "random_forest": (2, True, 0.8),
        "logistic_regression": (3, True, 0.7),
        "bagged_trees": (4, False, 0.0),
    }
