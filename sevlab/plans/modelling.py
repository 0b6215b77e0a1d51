"""Model jobs: prepare one split, train and tune the four classifiers, rank
them by weighted test precision, save the winner with its preprocessing, and
use the saved model to score or re-evaluate.

Preparation (clean, sample, split, engineer) runs once per job and is
written to the shared checkpoint folder, so all four models read the same
prepared table and a lost executor never forces a re-clean.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab import __version__, presets
from sevlab.operators import models as Mo
from sevlab.operators.cleaning import clean_with_statistics
from sevlab.operators.encoding import engineer_features, feature_columns, fit_label_levels
from sevlab.operators.preparation import ReportPreparation
from sevlab.operators.sampling import sample_rows
from sevlab.operators.sampling import stratified_folds as assign_folds
from sevlab.operators.search import SummaryEvaluator, cross_validate
from sevlab.plans.features import engineer_train_test_split
from sevlab.plans.splits import sample_and_split_cleaned
from sevlab.session import cut_lineage, lasting_path, latest_version, location_tag, passing_tables, publish_version, side_by_side
from sevlab.sources.tables import read_table

# Session setting naming the folder where saved models live.
MODEL_DIR_CONF = "sevlab.model.dir"


@dataclass
class Prepared:
    """One engineered split, shared by every model of a run."""

    features: DataFrame
    feature_cols: list[str]
    label_levels: list
    levels: dict
    fill_stats: DataFrame
    forest_cap: int | None = presets.FOREST_ROW_CAP

    @property
    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame | None:
        return self.features.where(F.col("split") == "test")

    @cached_property
    def forest_train(self) -> DataFrame:
        """The first ``forest_cap`` training rows in a seeded order of their own (all if fewer)."""
        return cut_lineage(sample_rows(self.train, self.forest_cap, presets.SEED_SAMPLE, salt="cap"), "capped")

    def rows_for(self, kind: str) -> DataFrame:
        """What a kind of classifier is tuned and fitted on."""
        return self.forest_train if kind == "random_forest" else self.train


def prepare_cleaned(
    cleaned: DataFrame,
    fill_stats: DataFrame,
    sample_size: int | None = presets.SAMPLE_SIZE,
    test_size: float = presets.TEST_SIZE,
    seed: int = presets.SEED_SAMPLE,
    stratify: bool = True,
) -> Prepared:
    """Sample cleaned reports (all if ``sample_size`` is None) and split them, by default
    80/20 with even class shares, and engineer both sides with a vocabulary fitted
    on train."""
    return engineer_split(cut_lineage(sample_and_split_cleaned(cleaned, sample_size, test_size, seed, stratify), "split"), fill_stats)


def engineer_split(split: DataFrame, fill_stats: DataFrame) -> Prepared:
    """Cleaned reports with a ``split`` of ``train`` and ``test`` as features, all learned from the train side.

    ``split`` is read twice, so it should be cheap to read, such as a written table."""
    feats, levels = engineer_train_test_split(split)
    feats = cut_lineage(feats, "features")
    train = feats.where(F.col("split") == "train")
    return Prepared(feats, feature_columns(feats), fit_label_levels(train), levels, fill_stats)


def clean_once(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned reports, written to the checkpoint folder, and the fill values used."""
    cleaned, stats = clean_with_statistics(read_table(spark, folder, "accident_reports"))
    return cut_lineage(cleaned, "cleaned"), stats


def prepare(spark: SparkSession, folder: str, **choices) -> Prepared:
    """``choices``: how to sample and split, as in ``prepare_cleaned``."""
    return prepare_cleaned(*clean_once(spark, folder), **choices)


def tuning_grid(spark: SparkSession, folder: str, model_name: str) -> dict[str, list]:
    """A model's parameter lists from ``tuning_grids``, each in its value order.

    The grid table is small and fixed-size, like any parameter grid."""
    rows = (
        read_table(spark, folder, "tuning_grids")
        .where(F.col("model_name") == model_name)
        .select("param_name", "value", "value_order")
        .distinct()
        .collect()
    )
    grid: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.param_name, r.value_order)):
        grid.setdefault(r.param_name, []).append(r.value)
    return grid


def _metrics_frame(spark: SparkSession, metrics: dict | None, extra: dict | None = None, extra_schema: str = "") -> DataFrame:
    values = [None] * 4 if metrics is None else [float(metrics[k]) for k in Mo.METRIC_NAMES]
    schema = ", ".join(f"{k} double" for k in Mo.METRIC_NAMES)
    if extra:
        return spark.createDataFrame([(*extra.values(), *values)], f"{extra_schema}, {schema}")
    return spark.createDataFrame([tuple(values)], schema)


# Training on a prepared split


@dataclass
class Tuned:
    """The settings chosen for one kind of classifier; scores only where a search was made."""

    settings: dict
    scores: list[float]

    @property
    def score(self) -> float:
        return max(self.scores)


TUNED_KINDS = ("decision_tree", "random_forest")


def tune(prep: Prepared, kind: str, grid: Mapping[str, Sequence], metric: str = "balanced_accuracy") -> Tuned:
    """Search the whole grid of one kind of classifier by cross-validation.

    Trees and forests are always scored; of other kinds a single candidate is taken as it is."""
    candidates = Mo.expand_grid(grid)
    if kind not in TUNED_KINDS:
        if len(candidates) == 1:
            return Tuned(candidates[0], [])
        fits = [lambda rows, c=c: [fit_rows(rows, prep.feature_cols, prep.label_levels, kind, c)] for c in candidates]
        scores = [score for score, in cross_validate(training_folds(prep, kind), fits, [SummaryEvaluator(metric)])]
    else:
        search = Mo.grid_search_tree if kind == "decision_tree" else Mo.grid_search_forest
        scores = search(prep.rows_for(kind), prep.feature_cols, prep.label_levels, candidates, metric)
    return Tuned(candidates[Mo.best_candidate(scores)], scores)


def training_folds(prep: Prepared, kind: str) -> DataFrame:
    """The rows that a kind of classifier learns from, with a stratified ``fold``."""
    rows = prep.rows_for(kind).select(presets.TARGET, *prep.feature_cols)
    return cut_lineage(assign_folds(rows, presets.TARGET, presets.CV_FOLDS, presets.SEED_SAMPLE), "folds")


def fit_rows(rows: DataFrame, feature_cols: list[str], label_levels: list, kind: str, settings: Mapping, weights: Mapping | None = None) -> Mo.SeverityModel:
    """One classifier with the given settings; ``weights`` gives each severity's rows their weight."""
    data = rows, feature_cols, label_levels
    if kind == "logistic_regression":
        return Mo.train_logistic_regression(*data, c=float(settings.get("C", 1.0)), max_iter=int(settings.get("max_iter", 500)), weights=weights)
    limits = Mo.tree_settings(settings)
    if kind == "decision_tree":
        return Mo.fit_decision_tree(*data, *limits, weights=weights)
    if kind == "random_forest":
        subset = Mo.sqrt_features(len(feature_cols))
        return Mo.fit_forest(kind, *data, 100, *limits, bool(settings.get("bootstrap", 1)), subset, weights=weights)
    if kind == "bagged_trees":
        return Mo.fit_forest(kind, *data, 10, *limits, True, "all", weights=weights)
    raise ValueError(f"unknown kind of classifier: {kind}")


def fit(prep: Prepared, kind: str, settings: Mapping, weights: Mapping | None = None) -> Mo.SeverityModel:
    """``fit_rows`` on what the kind learns from in a prepared split."""
    return fit_rows(prep.rows_for(kind), prep.feature_cols, prep.label_levels, kind, settings, weights)


def fit_and_test(prep: Prepared, settings: Mapping[str, Mapping]) -> list[tuple[Mo.SeverityModel, dict | None]]:
    """A model with its test metrics for each kind in ``settings``, in that order, fitted side by side."""

    def one(kind: str, chosen: Mapping) -> tuple[Mo.SeverityModel, dict | None]:
        model = fit(prep, kind, chosen)
        return model, Mo.test_metrics(model, prep.test)

    return side_by_side(one, settings.items())


def tune_and_fit(spark: SparkSession, folder: str, prep: Prepared, kind: str, metric: str = "balanced_accuracy") -> tuple[Mo.SeverityModel, Tuned]:
    tuned = tune(prep, kind, tuning_grid(spark, folder, kind), metric)
    return fit(prep, kind, tuned.settings), tuned


# Jobs


def _trained(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Test metrics of one kind of classifier, with the settings found if it is tuned."""
    with passing_tables(spark):
        prep = prepare(spark, folder)
        model, tuned = tune_and_fit(spark, folder, prep, kind)
        metrics = Mo.test_metrics(model, prep.test)
    if kind not in TUNED_KINDS:
        return _metrics_frame(spark, metrics)
    names = ("max_depth", "min_samples_split", "min_samples_leaf")
    found = dict(zip(names, Mo.tree_settings(tuned.settings), strict=True))
    schema = ", ".join(f"{n} int" for n in names) + ", cv_balanced_accuracy double"
    return _metrics_frame(spark, metrics, {**found, "cv": tuned.score}, schema)


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled multinomial logistic regression on the train side, scored on test."""
    return _trained(spark, folder, "logistic_regression")


def tune_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree tuned by 5-fold stratified cross-validation, refit, scored on test."""
    return _trained(spark, folder, "decision_tree")


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest tuned on the first 20000 train rows, scored on the whole test side."""
    return _trained(spark, folder, "random_forest")


def train_bagged_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Ten trees on bootstrap samples of the train side, probabilities averaged."""
    return _trained(spark, folder, "bagged_trees")


def grid_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's candidate settings, numbered in grid-search order.

    A candidate's number, read in mixed radix, gives the position of each of its values."""
    grids = read_table(spark, folder, "tuning_grids")
    ordered = F.sort_array(F.collect_set(F.struct("value_order", "value")))
    lists = grids.groupBy("model_name", "param_name").agg(ordered["value"].alias("options"))
    models = lists.groupBy("model_name").agg(F.sort_array(F.collect_list(F.struct("param_name", "options"))).alias("params"))
    combinations = lambda params: F.aggregate(params, F.lit(1), lambda n, p: n * F.size(p["options"]))
    numbered = models.select("*", F.explode(F.sequence(F.lit(0), combinations(F.col("params")) - 1)).alias("candidate_no"))
    each = numbered.select("*", F.posexplode("params").alias("place", "param"))
    each = each.withColumn("stride", combinations(F.slice("params", F.col("place") + 2, F.size("params"))))
    return each.select("model_name", "candidate_no", "param.param_name", F.expr("param.options[(candidate_no div stride) % size(param.options)]").alias("value"))


def grid_search(spark: SparkSession, folder: str, model_name: str = "decision_tree", metric: str = "balanced_accuracy") -> DataFrame:
    """Mean 5-fold score of every candidate of a tree model; the best marked."""
    with passing_tables(spark):
        scores = tune(prepare(spark, folder), model_name, tuning_grid(spark, folder, model_name), metric).scores
    best = Mo.best_candidate(scores)
    rows = [(model_name, i, float(s), i == best) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "model_name string, candidate_no int, mean_score double, is_best boolean")


def ranked_importances(model: Mo.SeverityModel) -> list[tuple[str, float, int]]:
    """Feature, importance and rank, highest first, ties by name."""
    pairs = sorted(model.feature_importance(), key=lambda p: (-p[1], p[0]))
    return [(feature, value, rank) for rank, (feature, value) in enumerate(pairs, 1)]


def feature_importance(spark: SparkSession, folder: str, model_name: str = "decision_tree") -> DataFrame:
    """Features of a tuned tree model by importance, highest first."""
    with passing_tables(spark):
        model, _ = tune_and_fit(spark, folder, prepare(spark, folder), model_name)
    return spark.createDataFrame(ranked_importances(model), "feature string, importance double, rank int")


def compare_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """What drives the predicted severity in the tree, the forest and the bagged trees, trained on one split."""
    rows = []
    with passing_tables(spark):
        prep = prepare(spark, folder)
        for kind in ("decision_tree", "random_forest", "bagged_trees"):
            model, _ = tune_and_fit(spark, folder, prep, kind)
            rows += [(kind, *row) for row in ranked_importances(model)]
    return spark.createDataFrame(rows, "model_name string, feature string, importance double, rank int")


# Does the choice of model hold with all reports, or with another seed?
COMPARED_RUNS = ({}, {"sample_size": None}, {"seed": presets.SEED_SAMPLE + 1})


def best_by(metrics: Mapping[str, Mapping[str, float]]) -> dict[str, list[str]]:
    """For each model the metrics it leads, in alphabetical order; ties go to the earlier kind."""
    kinds = [k for k in presets.MODEL_ORDER if k in metrics]
    leads: dict[str, list[str]] = {k: [] for k in kinds}
    for name in sorted((*Mo.METRIC_NAMES, "balanced_accuracy")):
        leads[kinds[Mo.best_candidate([metrics[k][name] for k in kinds])]].append(name)
    return leads


def compare_model_runs(
    spark: SparkSession, folder: str, runs: Sequence[Mapping] = COMPARED_RUNS, tuning_metric: str = "balanced_accuracy"
) -> DataFrame:
    """Train the four models once for each of ``runs`` and show which leads by which metric.

    Each run names how it samples and splits, as in ``prepare_cleaned``.  Tree and
    forest are tuned in the first run; the others reuse the settings found."""
    usual = {"sample_size": presets.SAMPLE_SIZE, "test_size": presets.TEST_SIZE, "seed": presets.SEED_SAMPLE, "stratify": True}
    rows, settings = [], {}
    with passing_tables(spark):
        cleaned = clean_once(spark, folder)
        for run_no, choices in enumerate(runs, 1):
            choices = {**usual, **choices}
            prep = prepare_cleaned(*cleaned, **choices)
            if not settings:
                settings = {kind: tune(prep, kind, tuning_grid(spark, folder, kind), tuning_metric).settings for kind in presets.MODEL_ORDER}
            metrics = {model.kind: found for model, found in fit_and_test(prep, settings)}
            sizes, leads = (prep.train.count(), prep.test.count()), best_by(metrics)
            for kind, found in metrics.items():
                values = [float(found[name]) for name in (*Mo.METRIC_NAMES, "balanced_accuracy")]
                rows.append((run_no, kind, *[choices[c] for c in usual], *sizes, *values, leads[kind]))
    return spark.createDataFrame(
        rows,
        "run_no int, model_name string, sample_size bigint, test_size double, seed bigint, stratify boolean, train_rows bigint, test_rows bigint, "
        "accuracy double, precision double, recall double, f1 double, balanced_accuracy double, best_by array<string>",
    )


# Saved model


def model_home(spark: SparkSession, folder: str) -> str:
    """Where the best model for the reports in ``folder`` is kept: under the
    session setting ``sevlab.model.dir``, else in the shared checkpoint folder."""
    return lasting_path(spark, MODEL_DIR_CONF, "models", location_tag(folder), f"best_severity_model-v{__version__}")


def as_pipeline(model: Mo.SeverityModel, fill_stats: DataFrame, levels: Mapping[str, Sequence[str]]) -> PipelineModel:
    """Raw reports to predictions: the classifier behind the preparation it was trained with."""
    return PipelineModel([ReportPreparation(fill_stats, levels, model.feature_cols), model])


def save_model(spark: SparkSession, path: str, pipeline: PipelineModel) -> str:
    """Save a pipeline as a new version at ``path`` and return the version's folder.

    Earlier versions stay as they are.  A version counts once its name is in the table of
    versions, which is written last, so readers never see half a model."""
    version = uuid.uuid4().hex
    pipeline.write().save(f"{path}/{version}")
    publish_version(spark, path, version)
    return f"{path}/{version}"


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The last pipeline saved at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(version)


def best_model_run(
    spark: SparkSession, folder: str, path: str, metric: str = "precision", tuning_metric: str = "balanced_accuracy", **choices
) -> DataFrame:
    """Train all four models on one prepared split, rank them by a test metric (a
    missing score counts as 0, ties to the earlier kind) and save the winner with
    its preprocessing at ``path``, where it takes the place of any earlier one.
    ``choices``: how to sample and split, as in ``prepare_cleaned``."""
    with passing_tables(spark):
        prep = prepare(spark, folder, **choices)
        settings = {kind: tune(prep, kind, tuning_grid(spark, folder, kind), tuning_metric).settings for kind in presets.MODEL_ORDER}
        models, metrics = zip(*[(model, found or {}) for model, found in fit_and_test(prep, settings)])
        best = Mo.best_candidate([m.get(metric) or 0.0 for m in metrics])
        save_model(spark, path, as_pipeline(models[best], prep.fill_stats, prep.levels))
    rows = [(model.kind, *[m.get(k) for k in Mo.METRIC_NAMES], i == best) for i, (model, m) in enumerate(zip(models, metrics, strict=True))]
    schema = "model_name string, " + ", ".join(f"{k} double" for k in Mo.METRIC_NAMES) + ", is_best boolean"
    return spark.createDataFrame(rows, schema)


def best_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whole run: raw reports to four scored classifiers; the best one is saved."""
    return best_model_run(spark, folder, model_home(spark, folder))


def saved_or_trained(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved model.  One is trained only where none was ever saved; a saved one that
    can't be read raises and stays as it is."""
    path = model_home(spark, folder)
    if latest_version(spark, path) is None:
        best_severity_model(spark, folder)
    return load_model(spark, path)


def score_reports(pipeline: PipelineModel, raw: DataFrame) -> DataFrame:
    """Predict the severity of raw reports with a saved pipeline, one row per report number.

    Reports that still miss a feature after filling are not scored.  No label is needed."""
    scored = pipeline.transform(raw).select("ID", F.col("prediction").cast("int").alias("prediction"))
    if raw.isStreaming:  # rows are appended once, so the first of a report's copies counts
        return scored.dropDuplicates(["ID"])
    return scored.groupBy("ID").agg(F.min("prediction").alias("prediction"))


def score_new_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports scored by the saved best model; one row per report number."""
    return score_reports(saved_or_trained(spark, folder), read_table(spark, folder, "accident_reports"))


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved best model and measure it on the test side of the reports, split again as in training."""
    preparation, model = saved_or_trained(spark, folder).stages
    with passing_tables(spark):
        test = sample_and_split_cleaned(clean_once(spark, folder)[0]).where(F.col("split") == "test")
        metrics = Mo.test_metrics(model, engineer_features(test, preparation.levels))
    return _metrics_frame(spark, metrics, {"model_name": model.kind}, "model_name string")


def stratified_folds(spark: SparkSession, folder: str, k: int = presets.CV_FOLDS) -> DataFrame:
    """Engineered training rows with ``fold`` 0..k-1, even class shares per fold."""
    prep = prepare(spark, folder)
    return assign_folds(prep.train.drop("split"), presets.TARGET, k, presets.SEED_SAMPLE)


def cap_training_rows(spark: SparkSession, folder: str, cap: int | None = presets.FOREST_ROW_CAP) -> DataFrame:
    """The training rows the forest search and fit use: the first ``cap`` in a seeded order."""
    return replace(prepare(spark, folder), forest_cap=cap).forest_train.drop("split")
