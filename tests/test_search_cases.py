"""Searches over any classifier and score, bagging options, and class weights."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sevlab import session
from sevlab.operators import models as Mo
from sevlab.operators.sampling import stratified_folds
from sevlab.operators.search import DistanceEvaluator, SummaryEvaluator, cross_validate
from sevlab.plans import modelling as MP
from sevlab.session import spread

COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    """Severity 4 is rare and overlaps with the others."""
    pick = random.Random(2)
    made = []
    for _ in range(900):
        severity = pick.choices([2, 3, 4], [60, 34, 6])[0]
        made.append((severity, *[severity * (k < 2) + pick.gauss(0, 1.2) for k in range(4)]))
    return spark.createDataFrame(made, "Severity int, " + ", ".join(f"{c} double" for c in COLUMNS)).repartition(4).cache()


def test_any_estimator_and_evaluator(spark, rows):
    folded = stratified_folds(rows, "Severity", 3, 1)
    data = VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(folded.withColumn("label", F.col("Severity").cast("double"))).cache()
    estimators = [LogisticRegression(regParam=c, maxIter=20) for c in (0.0, 0.1, 50.0)]
    scores = cross_validate(data, [lambda rows, e=e: [e.fit(rows)] for e in estimators], [SummaryEvaluator("accuracy"), DistanceEvaluator()])
    for estimator, found in zip(estimators, scores, strict=True):
        direct = []
        for fold in range(3):
            held = estimator.fit(data.where(F.col("fold") != fold)).transform(data.where(F.col("fold") == fold))
            right, far = held.select(F.avg((F.col("prediction") == F.col("label")).cast("int")), F.avg(F.abs(F.col("prediction") - F.col("label")))).first()
            direct.append((right, -far))
        assert found == pytest.approx([sum(x) / 3 for x in zip(*direct)])
    assert scores[0][0] > scores[2][0]


def test_fits_beside_others_get_a_task_for_so_many_rows(spark, rows, monkeypatch):
    folded, fitted = stratified_folds(rows, "Severity", 3, 1).cache(), []

    def fit(others):
        fitted.append(spread(others).rdd.getNumPartitions())
        return []

    cross_validate(folded, [fit], [])
    assert fitted == [1, 1, 1]
    monkeypatch.setattr(session, "FIT_ROWS", 400)
    fitted.clear()
    cross_validate(folded, [fit], [])
    assert fitted == [min(2, spark.sparkContext.defaultParallelism)] * 3
    assert spread(rows).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism  # a fit on its own


def test_bags_average_their_trees(spark, rows):
    few, many = Mo.fit_bags(rows, COLUMNS, [2, 3, 4], [2, 5], max_depth=4, min_samples_leaf=5, max_samples=0.5, max_features=0.5, parallelism=4)
    trees = many.model.trees
    assert (len(few.model.trees), len(trees)) == (2, 5)
    nodes = lambda tree: tree.toDebugString.split("\n")[1:]
    assert [nodes(t) for t in few.model.trees] == [nodes(t) for t in trees[:2]]
    assert all(0 < len(t.featureImportances.indices) <= 2 for t in trees)
    data = many.assemble(rows.limit(50)).cache()
    parts = [[r[0] for r in t.transform(data).select(vector_to_array("probability")).collect()] for t in trees]
    whole = [r[0] for r in many.model.transform(data).select(vector_to_array("probability")).collect()]
    for n, found in enumerate(whole):
        assert found == pytest.approx([sum(p[n][k] for p in parts) / 5 for k in range(3)])


def test_balanced_weights_find_more_of_the_rarest_class(spark, rows):
    weights = Mo.balanced_weights({r.Severity: r["count"] for r in rows.groupBy("Severity").count().collect()})
    recall = lambda model: model.predict(rows).where("Severity = 4").agg(F.avg((F.col("prediction") == 4).cast("int"))).first()[0]
    for kind, settings in (("logistic_regression", {"max_iter": 50}), ("decision_tree", {"max_depth": 3, "min_samples_leaf": 10}), ("bagged_trees", {"max_depth": 3, "min_samples_leaf": 10})):
        plain, balanced = (MP.fit_rows(rows, COLUMNS, [2, 3, 4], kind, settings, w) for w in (None, weights))
        assert recall(balanced) > recall(plain) + 0.2


def test_forest_scores_equal_direct_fits(spark, rows):
    candidates = [{"max_depth": depth, "min_samples_split": split, "min_samples_leaf": 5} for depth in (2, 4) for split in (10, 120)]
    scores = Mo.grid_search_forest(rows, COLUMNS, [2, 3, 4], candidates, n_trees=5, k=2, fold_seed=1)
    assert len(set(scores)) > 1
    folded = stratified_folds(rows, "Severity", 2, 1).cache()
    for candidate, score in zip(candidates, scores, strict=True):
        direct = []
        for fold in range(2):
            model = Mo.fit_forest("random_forest", folded.where(F.col("fold") != fold), COLUMNS, [2, 3, 4], 5, *Mo.tree_settings(candidate), True, "2")
            direct.append(Mo.test_metrics(model, folded.where(F.col("fold") == fold))["balanced_accuracy"])
        assert score == pytest.approx(sum(direct) / 2, abs=0.08)  # samples are drawn by partition


def test_every_value_of_a_list_is_searched(spark, rows):
    prep = MP.Prepared(rows.withColumn("split", F.lit("train")), COLUMNS, [2, 3, 4], {}, rows)
    tuned = MP.tune(prep, "logistic_regression", {"C": [0.0001, 1.0, 10.0], "max_iter": [30]})
    assert len(tuned.scores) == 3 and tuned.settings["C"] > 0.0001
