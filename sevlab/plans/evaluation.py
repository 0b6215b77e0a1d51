"""Jobs over ``scored_reports``: stored test predictions of each model in
each evaluation run, turned into confusion counts, metrics and a ranking.

Rows delivered twice are the same prediction (equal ``score_id``) and count
once; the distinct runs on the projected columns, with a map-side stage, so
a heavily repeated row is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevlab.functions.columns import parse_timestamp
from sevlab.operators import metrics as M
from sevlab.sources.tables import read_table

GROUPS = ("run_id", "model_name")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored predictions, with only the columns metrics need."""
    df = read_table(spark, folder, "scored_reports")
    return df.select("score_id", *GROUPS, "Severity", "prediction").distinct()


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    conf = M.confusion_counts(scored(spark, folder), GROUPS)
    return M.class_stats(conf, GROUPS)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions per run, model, true and predicted severity."""
    return M.confusion_counts(scored(spark, folder), GROUPS)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support, predicted and correct counts, precision, recall and F1 per class."""
    return M.per_class_metrics(_stats(spark, folder))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All test metrics of each model in each run, in one row."""
    return M.summary_metrics(_stats(spark, folder), GROUPS)


def _one_metric(spark: SparkSession, folder: str, metric: str, name: str) -> DataFrame:
    return model_metrics(spark, folder).select(*GROUPS, F.col(metric).alias(name))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of predictions equal to the true severity."""
    return _one_metric(spark, folder, "accuracy", "accuracy")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Class precision weighted by class size; the model selection score."""
    return _one_metric(spark, folder, "precision", "weighted_precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Class recall weighted by class size (equal to accuracy)."""
    return _one_metric(spark, folder, "recall", "weighted_recall")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class F1 weighted by class size."""
    return _one_metric(spark, folder, "f1", "weighted_f1")


def balanced_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean recall over the classes present; the tuning objective."""
    return _one_metric(spark, folder, "balanced_accuracy", "balanced_accuracy")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The four model kinds ranked within each run by weighted precision."""
    return M.leaderboard(model_metrics(spark, folder))


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the model with the highest weighted precision (ties to the earlier kind)."""
    board = model_leaderboard(spark, folder)
    return board.where(F.col("rank") == 1).select("run_id", "model_name", "precision")


def metrics_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Where each model errs: its metrics by state, weather, light and year of the scored reports.

    Predictions whose report is unknown, or lacks the value, share the level null."""
    conditions = read_table(spark, folder, "accident_reports").select(
        "ID", "State", "Weather_Condition", "Civil_Twilight", F.year(parse_timestamp(F.col("Start_Time"))).cast("string").alias("Start_Year")
    )
    factors = [c for c in conditions.columns if c != "ID"]
    predictions = read_table(spark, folder, "scored_reports").select("score_id", *GROUPS, "ID", "Severity", "prediction").distinct()
    faced = predictions.join(conditions.distinct(), "ID", "left")
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in factors]))
    groups = (*GROUPS, "factor", "level")
    summary = M.evaluate(faced.select(*GROUPS, "Severity", "prediction", levels), groups)
    return summary.select(*groups, "rows", "accuracy", "precision", "balanced_accuracy")


def prediction_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often predictions of a given confidence are right, per run, model and tenth of the probability.

    ``calibration_error`` is the mean gap between confidence and accuracy over a model's predictions."""
    scores = read_table(spark, folder, "scored_reports").distinct().where("probability between 0 and 1 and not isnan(probability)")
    # Each bound that a probability reaches lifts it by one band; 1 itself stays in the last.
    band = sum((F.col("probability") >= b / 10).cast("int") for b in range(1, 10))
    bands = scores.groupBy(*GROUPS, band.alias("band")).agg(
        F.count("*").alias("predictions"), F.avg("probability").alias("mean_probability"), F.avg((F.col("prediction") == F.col("Severity")).cast("int")).alias("accuracy")
    )
    all_bands = Window.partitionBy(*GROUPS)
    gap = F.abs(F.col("accuracy") - F.col("mean_probability")) * F.col("predictions")
    return bands.withColumn("calibration_error", F.sum(gap).over(all_bands) / F.sum("predictions").over(all_bands))
