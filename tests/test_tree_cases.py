"""Tree cuts: the node-table rewrite, split limits in fitted models, and
scoring cut candidates from leaf counts."""

from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.sql import functions as F

from sevlab.operators import models as Mo
from sevlab.operators import trees as T
from sevlab.operators.metrics import evaluate, score_counts


def _node(i, stats, left=-1, right=-1, feature=-1, threshold=None):
    pred = float(max(range(len(stats)), key=lambda k: stats[k]))
    split = (feature, [threshold] if threshold is not None else [], -1)
    return T.Node(i, pred, 0.1, stats, int(sum(stats)), 0.5 if left >= 0 else -1.0, left, right, split)


# A hand-made tree: root(0) -> 1 (leaf), 2 -> 3 (leaf), 4 (leaf).
NODES = [
    _node(0, [10.0, 10.0], 1, 2, 0, 0.5),
    _node(1, [8.0, 2.0]),
    _node(2, [2.0, 8.0], 3, 4, 1, 0.5),
    _node(3, [2.0, 1.0]),
    _node(4, [0.0, 7.0]),
]


def test_cut_by_split_limit_renumbers_preorder():
    out = T.cut(NODES, min_split=11)
    assert [(n.id, n.leftChild, n.rightChild) for n in out] == [(0, 1, 2), (1, -1, -1), (2, -1, -1)]
    assert out[2].prediction == 1.0 and out[2].gain == -1.0


def test_cut_by_depth():
    assert len(T.cut(NODES, max_depth=0)) == 1
    assert len(T.cut(NODES, max_depth=5)) == 5


def test_candidate_scores_from_leaf_counts():
    paths = T.leaf_paths(NODES)
    # held-out rows per (leaf index, label): leaf 0 -> node 1, leaf 1 -> node 3, leaf 2 -> node 4
    counts = [(0, 0.0, 5), (1, 0.0, 3), (1, 1.0, 1), (2, 1.0, 4)]
    full = T.score_leaves(counts, T.cut_predictions(paths, None, None))
    assert full == (5 + 3) / 8 * 0.5 + 4 / 5 * 0.5
    shallow = T.score_leaves(counts, T.cut_predictions(paths, 1, None))
    assert shallow == 5 / 8 * 0.5 + 5 / 5 * 0.5


def _data(spark, n=600):
    df = spark.range(n).select(
        (F.col("id") % 7).cast("double").alias("a"),
        ((F.col("id") * 13) % 11).cast("double").alias("b"),
    )
    return df.withColumn("Severity", F.when(F.col("a") + F.col("b") > 9, 2).otherwise(1))


def test_split_limit_holds_in_fitted_tree(spark):
    df = _data(spark)
    model = Mo.fit_decision_tree(df, ["a", "b"], [1, 2], max_depth=8, min_samples_split=200, min_samples_leaf=5)
    path = f"{spark.conf.get('sevlab.model.dir')}/cut-check"
    model.model.write().overwrite().save(path)
    nodes = T.read_trees(spark, path)[0]
    assert all(n.is_leaf or n.rawCount >= 200 for n in nodes)
    assert all(n.rawCount >= 5 for n in nodes if n.is_leaf)
    reloaded = DecisionTreeClassificationModel.load(path)
    assert reloaded.depth <= 8
    imp = model.feature_importance()
    assert abs(sum(v for _, v in imp) - 1.0) < 1e-9


def test_bagged_trees_keep_limits(spark):
    df = _data(spark)
    model = Mo.fit_forest("bagged_trees", df, ["a", "b"], [1, 2], 3, 6, 120, 10, True, "all")
    path = f"{spark.conf.get('sevlab.model.dir')}/bag-check"
    model.model.write().overwrite().save(path)
    for nodes in T.read_trees(spark, path).values():
        assert all(n.is_leaf or n.rawCount >= 120 for n in nodes)
    pred = model.predict(df.select("Severity", "a", "b"))
    assert pred.where(F.col("prediction").isNull()).count() == 0


def test_leaf_limit_binds(spark):
    df = _data(spark)
    model = Mo.fit_decision_tree(df, ["a", "b"], [1, 2], max_depth=8, min_samples_split=None, min_samples_leaf=90)
    path = f"{spark.conf.get('sevlab.model.dir')}/leaf-check"
    model.model.write().overwrite().save(path)
    leaves = [n.rawCount for n in T.read_trees(spark, path)[0] if n.is_leaf]
    assert len(leaves) > 1 and min(leaves) >= 90


def test_cut_tree_scores_equal_direct_fits(spark):
    df = _data(spark).select("Severity", "a", "b")  # folds depend on the order of columns
    folded = Mo.stratified_folds(df, "Severity", 3, 1).cache()
    candidates = [{"max_depth": d, "min_samples_split": s, "min_samples_leaf": 5} for d in (2, 4) for s in (20, 200)]
    scores = Mo.grid_search_tree(df, ["a", "b"], [1, 2], candidates, k=3, fold_seed=1)
    for candidate, score in zip(candidates, scores, strict=True):
        direct = []
        for fold in range(3):
            model = Mo.fit_decision_tree(folded.where(F.col("fold") != fold), ["a", "b"], [1, 2], *Mo.tree_settings(candidate))
            direct.append(Mo.test_metrics(model, folded.where(F.col("fold") == fold))["balanced_accuracy"])
        assert abs(score - sum(direct) / 3) < 1e-9


def test_cut_forest_predicts_like_the_model_written_back(spark):
    df = _data(spark)
    shell = Mo.fit_forest("random_forest", df, ["a", "b"], [1, 2], 7, 6, None, 5, True, "1")
    path = f"{spark.conf.get('sevlab.model.dir')}/forest-cut"
    shell.model.write().overwrite().save(path)
    data = Mo.with_label(shell.assemble(df), [1, 2]).select("label", "features")
    nodes = T.read_forest(spark, path)
    cuts = [(None, None), (2, None), (None, 150), (3, 60), (0, None)]
    leaves = shell.model.setLeafCol("leaf") if hasattr(shell.model, "setLeafCol") else shell.model.copy({shell.model.leafCol: "leaf"})
    counts = T.count_cut_predictions(leaves.transform(data).select("label", "leaf"), [T.cut_leaf_shares(nodes, *c) for c in cuts])
    for n, (depth, split) in enumerate(cuts):
        trees = {t: T.cut(x, depth, split) for t, x in T.read_trees(spark, path).items()}
        model = T.write_cut_model(spark, path, f"{path}-{n}", trees, RandomForestClassificationModel)
        direct = model.transform(data).groupBy("label", "prediction").count().collect()
        assert sorted(counts[n]) == sorted(tuple(r) for r in direct)


def test_split_limit_on_a_table_of_nodes_equals_the_cut_of_each_tree(spark):
    df = _data(spark)
    for kind in ("decision_tree", "bagged_trees"):
        single = kind == "decision_tree"
        shell = Mo.fit_decision_tree(df, ["a", "b"], [1, 2], 6, None, 5) if single else Mo.fit_forest(kind, df, ["a", "b"], [1, 2], 7, 6, None, 5, True, "1")
        model_class = DecisionTreeClassificationModel if single else RandomForestClassificationModel
        path = f"{spark.conf.get('sevlab.model.dir')}/nodes-{kind}"
        shell.model.write().overwrite().save(path)
        for limit in (None, 60, 150, 10_000):
            T.write_nodes(spark, path, f"{path}-{limit}", T.limit_splits(T.read_nodes(spark, path), limit), model_class)
            expected = {t: T.cut(nodes, min_split=limit) for t, nodes in T.read_trees(spark, path).items()}
            assert T.read_trees(spark, f"{path}-{limit}") == expected


def test_trees_grown_on_some_features_name_them_by_their_place_among_all(spark):
    df = _data(spark)
    shell = Mo.fit_decision_tree(df, ["a", "b"], [1, 2], 4, None, 5)
    path = f"{spark.conf.get('sevlab.model.dir')}/placed"
    shell.model.write().overwrite().save(path)
    nodes = T.read_nodes(spark, path)
    before, after = (table["split"].to_pylist() for table in (nodes, T.place_features(nodes, [3, 7])))
    assert {split["featureIndex"] for split in after} == {-1, 3, 7}
    assert after == [{**split, "featureIndex": {-1: -1, 0: 3, 1: 7}[split["featureIndex"]]} for split in before]


def test_score_counts_equals_the_distributed_metrics(spark):
    counts = [(1, 1, 5), (1, 2, 2), (2, 2, 4), (3, 1, 1), (2, 4, 3)]
    rows = spark.createDataFrame([(a, b) for a, b, n in counts for _ in range(n)], "Severity int, prediction int")
    expected = evaluate(rows).first()
    for metric in ("accuracy", "precision", "recall", "f1", "balanced_accuracy"):
        assert abs(score_counts(counts, metric) - expected[metric]) < 1e-12


def test_grid_expansion_order():
    grid = {"min_samples_split": [15, 30], "max_depth": [11, 13]}
    cands = Mo.expand_grid(grid)
    assert cands == [
        {"max_depth": 11, "min_samples_split": 15},
        {"max_depth": 11, "min_samples_split": 30},
        {"max_depth": 13, "min_samples_split": 15},
        {"max_depth": 13, "min_samples_split": 30},
    ]
    assert Mo.expand_grid({}) == [{}]
    assert Mo.best_candidate([0.5, 0.7, 0.7]) == 1
