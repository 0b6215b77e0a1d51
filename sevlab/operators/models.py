"""Severity classifiers on MLlib: logistic regression, a tuned decision tree,
a tuned random forest and bagged trees, plus their saved form.

Training data is the engineered feature table with ``Severity`` and a
``split`` column.  Labels are indexed 0..k-1 in ascending order for MLlib and
mapped back on prediction.  Each fit is a distributed MLlib job; grid
searches submit independent fits from a small thread pool so they overlap.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.operators import trees as T
from sevlab.operators.encoding import apply_ranges, fit_ranges, label_from_index, label_index
from sevlab.operators.metrics import evaluate, score_counts
from sevlab.operators.sampling import stratified_folds
from sevlab.session import cut_lineage, ensure_checkpoint_dir, run_beside_others, scratch_path, spread

# Threshold bins per feature for tree splits; more bins come closer to exact splits.
MAX_BINS = 64
# Depth used for an unlimited ``max_depth`` (MLlib's largest).
UNLIMITED_DEPTH = 30
# Independent fits submitted at once during a grid search, or one per core if there are more.
GRID_PARALLELISM = 8
# Forests: memory for split statistics per growing pass (more memory, fewer
# passes over the data), and node ids cached between passes instead of
# re-walking every tree for every row.
NODE_MEMORY_MB = 1024

METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


@dataclass(eq=False)
class SeverityModel(Transformer, MLWritable, MLReadable):
    """A fitted classifier with everything needed to score engineered rows.

    A stage of an MLlib pipeline like any other.  ``scaler`` is a fitted MLlib
    transformer of the feature vector, such as a StandardScalerModel; it is applied as
    it is and saved with the classifier."""

    kind: str
    model: object
    feature_cols: list[str]
    label_levels: list
    settings: dict = field(default_factory=dict)
    ranges: dict | None = None
    scaler: Transformer | None = None

    def __post_init__(self) -> None:
        super().__init__()

    def assemble(self, df: DataFrame) -> DataFrame:
        """Adds the scaled feature vector as ``features``."""
        if self.ranges:
            df = apply_ranges(df, self.ranges)
        if self.scaler is None:
            return VectorAssembler(inputCols=self.feature_cols, outputCol="features").transform(df)
        vector, scaled = self.scaler.getInputCol(), self.scaler.getOutputCol()
        return self.scaler.transform(VectorAssembler(inputCols=self.feature_cols, outputCol=vector).transform(df)).select(
            *[F.col(f"`{c}`") for c in df.columns], F.col(scaled).alias("features")
        )

    def predict(self, df: DataFrame, out: str = "prediction", probability: str | None = None) -> DataFrame:
        """Add ``out``: the predicted label (not its index), and its probability under the name given."""
        scored = self.model.transform(self.assemble(df).drop(out))
        scored = scored.withColumn(out, label_from_index(F.col("prediction"), self.label_levels))
        if probability:
            scored = scored.withColumn("probability", F.array_max(vector_to_array("probability"))).withColumnRenamed("probability", probability)
        return scored.drop("features", "rawPrediction", *([] if probability else ["probability"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset)

    def feature_importance(self) -> list[tuple[str, float]]:
        if not hasattr(self.model, "featureImportances"):
            raise ValueError(f"a {self.kind} model has no feature importances")
        values = self.model.featureImportances.toArray()
        return list(zip(self.feature_cols, (float(v) for v in values)))

    def write(self) -> MLWriter:
        return _SeverityModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SeverityModelReader()


SAVED_FIELDS = ("kind", "feature_cols", "label_levels", "settings", "ranges")
CLASSIFIERS = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "bagged_trees": RandomForestClassificationModel,
}


class _SeverityModelWriter(MLWriter):
    def __init__(self, instance: SeverityModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        model = self.instance
        about = {name: getattr(model, name) for name in SAVED_FIELDS}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, {"about": about, "scaled": model.scaler is not None})
        model.model.write().save(f"{path}/classifier")
        if model.scaler is not None:
            PipelineModel([model.scaler]).write().save(f"{path}/scaler")


class _SeverityModelReader(MLReader):
    def load(self, path: str) -> SeverityModel:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        about = saved["about"]
        if about["ranges"]:
            about["ranges"] = {c: tuple(r) for c, r in about["ranges"].items()}
        scaler = PipelineModel.load(f"{path}/scaler").stages[0] if saved["scaled"] else None
        return SeverityModel(model=CLASSIFIERS[about["kind"]].load(f"{path}/classifier"), scaler=scaler, **about)


def with_label(df: DataFrame, label_levels: Sequence, weights: Mapping | None = None) -> DataFrame:
    """Adds the label's index and its rows' weight, 1 unless ``weights`` has the label."""
    weight = F.lit(1.0)
    for label, value in (weights or {}).items():
        weight = F.when(F.col(presets.TARGET) == label, F.lit(float(value))).otherwise(weight)
    return df.withColumns({"label": label_index(presets.TARGET, label_levels).cast("double"), "weight": weight})


def balanced_weights(counts: Mapping[object, int]) -> dict:
    """A weight for each class that gives all classes the same total: n / (k n_c)."""
    return {label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()}


def weighted(estimator, weights: Mapping | None):
    return estimator.setWeightCol("weight") if weights else estimator


def test_metrics(model: SeverityModel, test: DataFrame | None) -> dict | None:
    """Accuracy, weighted precision / recall / F1 and balanced accuracy on ``test``; None without it."""
    if test is None:
        return None
    pred = model.predict(test.select(presets.TARGET, *model.feature_cols), out="__pred")
    rows = evaluate(pred, (), presets.TARGET, "__pred").collect()
    if not rows or not rows[0]["rows"]:
        return None
    return {k: rows[0][k] for k in (*METRIC_NAMES, "balanced_accuracy")}


# Logistic regression


def train_logistic_regression(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    c: float = 1.0,
    max_iter: int = 500,
    ranges: Mapping | None = None,
    weights: Mapping | None = None,
    scaler: Transformer | None = None,
) -> SeverityModel:
    """Scale by the fitted ``scaler`` if given, else to the range of each feature (from train
    unless given), then a multinomial logistic regression with an L2 penalty of strength
    ``c`` on the weights.

    The C-parameterised objective ``C * sum(loss) + |w|^2 / 2`` divided by
    ``C * n`` is MLlib's ``mean(loss) + regParam * |w|^2 / 2`` with
    ``regParam = 1 / (C * n)``; intercepts are not penalised in either.
    """
    n = train.count()
    if scaler is None:
        ranges = dict(ranges) if ranges is not None else fit_ranges(train, list(feature_cols))
    shell = SeverityModel("logistic_regression", None, list(feature_cols), list(label_levels), ranges=ranges, scaler=scaler)
    data = spread(with_label(shell.assemble(train), label_levels, weights))
    lr = LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-6,
    )
    shell.model = weighted(lr, weights).fit(data)
    shell.settings = {"C": c, "max_iter": max_iter}
    return shell


# Trees


def _tree(max_depth: int | None, min_leaf: int, seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        maxDepth=UNLIMITED_DEPTH if max_depth is None else int(max_depth),
        minInstancesPerNode=int(min_leaf),
        impurity="gini",
        maxBins=MAX_BINS,
        seed=seed,
    )


def _forest(
    n_trees: int, max_depth: int | None, min_leaf: int, bootstrap: bool, subset: str, seed: int, share: float = 1.0
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=UNLIMITED_DEPTH if max_depth is None else int(max_depth),
        minInstancesPerNode=int(min_leaf),
        bootstrap=bootstrap,
        subsamplingRate=share,
        featureSubsetStrategy=subset,
        impurity="gini",
        maxBins=MAX_BINS,
        maxMemoryInMB=NODE_MEMORY_MB,
        cacheNodeIds=True,
        seed=seed,
    )


def apply_split_limit(spark: SparkSession, fitted, min_split: int | None, min_leaf: int, model_class):
    """Enforce ``min_split`` on a fitted tree or forest by cutting its nodes."""
    if not T.needs_split_cut(min_split, min_leaf):
        return fitted
    src = scratch_path(spark, "fit")
    fitted.write().save(src)
    return T.write_nodes(spark, src, scratch_path(spark, "cut"), T.limit_splits(T.read_nodes(spark, src), min_split), model_class)


def fit_decision_tree(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    max_depth: int | None,
    min_samples_split: int | None,
    min_samples_leaf: int,
    seed: int = presets.SEED_MODEL,
    weights: Mapping | None = None,
) -> SeverityModel:
    shell = SeverityModel("decision_tree", None, list(feature_cols), list(label_levels))
    data = spread(with_label(shell.assemble(train), label_levels, weights))
    fitted = weighted(_tree(max_depth, min_samples_leaf, seed), weights).fit(data)
    shell.model = apply_split_limit(
        train.sparkSession, fitted, min_samples_split, min_samples_leaf, DecisionTreeClassificationModel
    )
    shell.settings = {"max_depth": max_depth, "min_samples_split": min_samples_split, "min_samples_leaf": min_samples_leaf}
    return shell


def fit_forest(
    kind: str,
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    n_trees: int,
    max_depth: int | None,
    min_samples_split: int | None,
    min_samples_leaf: int,
    bootstrap: bool,
    subset: str,
    seed: int = presets.SEED_MODEL,
    weights: Mapping | None = None,
    share: float = 1.0,
) -> SeverityModel:
    """``share``: size of each tree's sample as a share of the rows."""
    shell = SeverityModel(kind, None, list(feature_cols), list(label_levels))
    data = spread(with_label(shell.assemble(train), label_levels, weights))
    # Cached node ids are checkpointed every few passes, into the shared folder.
    ensure_checkpoint_dir(train.sparkSession)
    fitted = weighted(_forest(n_trees, max_depth, min_samples_leaf, bootstrap, subset, seed, share), weights).fit(data)
    shell.model = apply_split_limit(
        train.sparkSession, fitted, min_samples_split, min_samples_leaf, RandomForestClassificationModel
    )
    shell.settings = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "min_samples_split": min_samples_split,
        "min_samples_leaf": min_samples_leaf,
        "bootstrap": bootstrap,
        "feature_subset": subset,
    }
    return shell


def fit_bags(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    n_trees: Sequence[int],
    max_depth: int | None = None,
    min_samples_split: int | None = None,
    min_samples_leaf: int = 1,
    max_samples: float = 1.0,
    max_features: float = 1.0,
    seed: int = presets.SEED_MODEL,
    parallelism: int = 4,
) -> list[SeverityModel]:
    """Bagged trees for each of the sizes ``n_trees``; the smaller ones are the first trees of the largest.

    Every tree is grown on a bootstrap sample of ``max_samples`` of the rows and may split on its own
    draw of ``max_features`` of the features.  It grows on vectors of these alone; then its splits get the features'
    places among all, so all trees together form an ordinary MLlib forest, which averages their probabilities."""
    spark = train.sparkSession
    shell = SeverityModel("bagged_trees", None, list(feature_cols), list(label_levels))
    data = cut_lineage(with_label(shell.assemble(train), label_levels).select("label", "features"), "bag-rows")
    ensure_checkpoint_dir(spark)
    width = len(feature_cols)

    def grow(number: int) -> pa.Table:
        drawn = sorted(random.Random(f"{seed}:{number}").sample(range(width), max(1, int(max_features * width))))
        # One tree finds its rows' nodes faster by walking than from stored node ids.
        forest = _forest(1, max_depth, min_samples_leaf, True, "all", seed + number, max_samples).setFeaturesCol("drawn").setCacheNodeIds(False)
        path = scratch_path(spark, "bag")
        forest.fit(VectorSlicer(inputCol="features", outputCol="drawn", indices=drawn).transform(spread(data))).write().save(path)
        nodes = T.place_features(T.limit_splits(T.read_nodes(spark, path), min_samples_split), drawn)
        return nodes.set_column(0, "treeID", pa.array([number] * len(nodes), nodes.schema.field(0).type))

    with ThreadPoolExecutor(parallelism) as pool:
        running = [pool.submit(copy_context().run, run_beside_others, grow, number) for number in range(max(n_trees))]
        trees = [task.result() for task in running]
    models = []
    for size in n_trees:
        # The frame of a forest of this size, into which the trees are put.
        frame = scratch_path(spark, "frame")
        _forest(size, 1, min_samples_leaf, True, "all", seed).fit(data).write().save(frame)
        fitted = T.write_nodes(spark, frame, scratch_path(spark, "bags"), pa.concat_tables(trees[:size]), RandomForestClassificationModel)
        settings = {"n_trees": size, "max_samples": max_samples, "max_features": max_features}
        models.append(replace(shell, model=fitted, settings=settings))
    return models


def sqrt_features(p: int) -> str:
    """floor(sqrt(p)) features per split, as MLlib's count form (its "sqrt" rounds up)."""
    return str(max(1, math.isqrt(p)))


# Grids


def expand_grid(grid: Mapping[str, Sequence]) -> list[dict]:
    """All combinations, parameter names ascending, the last varying fastest;
    an empty grid is one candidate with default settings."""
    names = sorted(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def tree_settings(cand: Mapping) -> tuple[int | None, int | None, int]:
    depth = cand.get("max_depth")
    split = cand.get("min_samples_split")
    leaf = cand.get("min_samples_leaf", 1)
    return (None if depth is None else int(depth)), (None if split is None else int(split)), int(leaf)


def _fit_folds(
    train: DataFrame, feature_cols: Sequence[str], label_levels: Sequence, k: int, fold_seed: int,
    kinds: Sequence, fit: Callable[[object, DataFrame, DataFrame], object],
) -> dict[object, list]:
    """``fit(kind, train rows, held-out rows)`` for each of ``kinds`` and ``k`` stratified folds,
    several at once; the results per kind."""
    folded = stratified_folds(train.select(presets.TARGET, *feature_cols), presets.TARGET, k, fold_seed)
    shell = SeverityModel("", None, list(feature_cols), list(label_levels))
    data = cut_lineage(with_label(shell.assemble(folded), label_levels).select("label", "features", "fold"), "folds")

    def one_fit(kind: object, fold: int) -> object:
        return fit(kind, spread(data.where(F.col("fold") != fold)), data.where(F.col("fold") == fold))

    with ThreadPoolExecutor(max(GRID_PARALLELISM, train.sparkSession.sparkContext.defaultParallelism)) as pool:
        running = {kind: [pool.submit(copy_context().run, run_beside_others, one_fit, kind, fold) for fold in range(k)] for kind in kinds}
        return {kind: [f.result() for f in fits] for kind, fits in running.items()}


def _deepest(candidates: Sequence[tuple]) -> int:
    return max(UNLIMITED_DEPTH if c[0] is None else c[0] for c in candidates)


def grid_search_tree(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    candidates: Sequence[Mapping],
    metric: str = "balanced_accuracy",
    k: int = presets.CV_FOLDS,
    seed: int = presets.SEED_MODEL,
    fold_seed: int = presets.SEED_SAMPLE,
) -> list[float]:
    """Mean held-out ``metric`` of each decision-tree candidate over ``k`` stratified folds.

    One deep tree is fitted per (leaf limit, fold); every depth and split
    limit of that leaf limit is scored by cutting it, from per-(leaf, label)
    counts of the held-out fold.
    """
    spark = train.sparkSession
    cands = [tree_settings(c) for c in candidates] or [(None, None, 1)]

    def fit(leaf: int, rows: DataFrame, held: DataFrame) -> tuple[list, list]:
        fitted = _tree(_deepest(cands), leaf, seed).setLeafCol("__leaf").fit(rows)
        path = scratch_path(spark, "cv-tree")
        fitted.write().save(path)
        counts = fitted.transform(held).groupBy("__leaf", "label").count().collect()
        return T.leaf_paths(T.read_trees(spark, path)[0]), [tuple(r) for r in counts]

    fits = _fit_folds(train, feature_cols, label_levels, k, fold_seed, sorted({c[2] for c in cands}), fit)
    return [
        sum(T.score_leaves(counts, T.cut_predictions(paths, depth, split), metric) for paths, counts in fits[leaf]) / k
        for depth, split, leaf in cands
    ]


def grid_search_forest(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_levels: Sequence,
    candidates: Sequence[Mapping],
    metric: str = "balanced_accuracy",
    n_trees: int = 100,
    k: int = presets.CV_FOLDS,
    seed: int = presets.SEED_MODEL,
    fold_seed: int = presets.SEED_SAMPLE,
) -> list[float]:
    """Mean held-out ``metric`` of each forest candidate over ``k`` stratified folds.

    One forest is fitted per (depth, leaf limit, bootstrap choice, fold) and cut for
    every split limit."""
    spark = train.sparkSession
    cands = [(*tree_settings(c), bool(c.get("bootstrap", 1))) for c in candidates] or [(None, None, 1, True)]
    cuts = sorted({c[1] for c in cands}, key=str)
    subset = sqrt_features(len(feature_cols))
    ensure_checkpoint_dir(spark)

    def fit(kind: tuple[int | None, int, bool], rows: DataFrame, held: DataFrame) -> dict[int | None, float]:
        depth, leaf, bootstrap = kind
        fitted = _forest(n_trees, depth, leaf, bootstrap, subset, seed).setLeafCol("leaf").fit(rows)
        path = scratch_path(spark, "cv-forest")
        fitted.write().save(path)
        nodes = T.read_forest(spark, path)
        counts = T.count_cut_predictions(fitted.transform(held).select("label", "leaf"), [T.cut_leaf_shares(nodes, None, split) for split in cuts])
        return {c: score_counts(n, metric) for c, n in zip(cuts, counts, strict=True)}

    kinds = {(depth, leaf, bootstrap) for depth, _, leaf, bootstrap in cands}
    fits = _fit_folds(train, feature_cols, label_levels, k, fold_seed, sorted(kinds, key=str), fit)
    return [sum(scores[split] for scores in fits[depth, leaf, bootstrap]) / k for depth, split, leaf, bootstrap in cands]


def best_candidate(scores: Sequence[float]) -> int:
    """Index of the highest score, ties to the earliest."""
    return max(range(len(scores)), key=lambda i: (scores[i], -i))
