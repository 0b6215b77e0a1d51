"""Classification metrics from one confusion-count aggregate.

A single ``groupBy(groups..., label, prediction).count()`` pass over the
predictions feeds every metric; everything after it works on a table with at
most (groups x classes x classes) rows.  For class ``c`` in a group, ``n_c``
counts its true rows, ``p_c`` its predicted rows and ``tp_c`` its correct rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevlab import presets


def confusion_counts(
    df: DataFrame, groups: Sequence[str], label: str = "Severity", prediction: str = "prediction"
) -> DataFrame:
    """Rows per (groups..., label, prediction) that occur, in column ``rows``."""
    return df.groupBy(*groups, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def class_stats(
    confusion: DataFrame, groups: Sequence[str], label: str = "Severity", prediction: str = "prediction"
) -> DataFrame:
    """Per group and class: ``support`` (n_c), ``predicted`` (p_c), ``correct`` (tp_c).

    Classes are the values seen in either the label or the prediction column.
    """
    sides = confusion.withColumn("__true", F.explode(F.array(F.lit(True), F.lit(False))))
    count = lambda kept: F.sum(F.when(kept, F.col("rows")).otherwise(0)).cast("bigint")
    return (
        sides.groupBy(*groups, F.when(F.col("__true"), F.col(label)).otherwise(F.col(prediction)).alias("__class"))
        .agg(
            count(F.col("__true")).alias("support"),
            count(~F.col("__true")).alias("predicted"),
            count(F.col("__true") & (F.col(label) == F.col(prediction))).alias("correct"),
        )
        .withColumnRenamed("__class", label)
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 where den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def per_class_metrics(stats: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class (0 where undefined)."""
    n, p, tp = F.col("support"), F.col("predicted"), F.col("correct")
    return stats.select(
        "*",
        _ratio(tp, p).alias("precision"),
        _ratio(tp, n).alias("recall"),
        F.when(tp == 0, F.lit(0.0)).otherwise(2.0 * tp / (n + p)).alias("f1"),
    )


def summary_metrics(stats: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: rows, accuracy, weighted precision / recall / F1, balanced accuracy."""
    n, p, tp = F.col("support"), F.col("predicted"), F.col("correct")
    agg = stats.groupBy(*groups).agg(
        F.sum(n).alias("rows"),
        F.sum(tp).alias("__tp"),
        F.sum(n * _ratio(tp, p)).alias("__wp"),
        F.sum(n * _ratio(tp, n)).alias("__wr"),
        F.sum(F.when(tp == 0, F.lit(0.0)).otherwise(n * 2.0 * tp / (n + p))).alias("__wf"),
        F.avg(F.when(n > 0, tp / n)).alias("balanced_accuracy"),
    )
    rows = F.col("rows").cast("double")
    return agg.select(
        *groups,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("__tp") / rows).alias("accuracy"),
        (F.col("__wp") / rows).alias("precision"),
        (F.col("__wr") / rows).alias("recall"),
        (F.col("__wf") / rows).alias("f1"),
        F.col("balanced_accuracy"),
    )


def evaluate(
    predictions: DataFrame, groups: Sequence[str] = (), label: str = "Severity", prediction: str = "prediction"
) -> DataFrame:
    """All summary metrics of ``predictions`` per group (one row with no groups)."""
    conf = confusion_counts(predictions, groups, label, prediction)
    return summary_metrics(class_stats(conf, groups, label, prediction), groups)


def score_counts(counts: Iterable[tuple[object, object, int]], metric: str = "balanced_accuracy") -> float:
    """One summary metric of a few (label, prediction, rows) counts already on the driver."""
    support, predicted, correct = Counter(), Counter(), Counter()
    for label, prediction, n in counts:
        support[label] += n
        predicted[prediction] += n
        correct[label] += n if label == prediction else 0
    value = {
        "accuracy": lambda c: correct[c] / support[c],
        "balanced_accuracy": lambda c: correct[c] / support[c],
        "precision": lambda c: correct[c] / predicted[c] if predicted[c] else 0.0,
        "recall": lambda c: correct[c] / support[c],
        "f1": lambda c: 2 * correct[c] / (support[c] + predicted[c]),
    }[metric]
    weight = dict.fromkeys(support, 1) if metric == "balanced_accuracy" else support
    return sum(weight[c] * value(c) for c in support) / sum(weight.values()) if support else 0.0


def leaderboard(
    scores: DataFrame,
    run_col: str = "run_id",
    model_col: str = "model_name",
    score_col: str = "precision",
    candidates: Sequence[str] = presets.MODEL_ORDER,
) -> DataFrame:
    """Every candidate in every run, ranked by descending score.

    A candidate missing from a run scores 0 (``present`` false); ties go to
    the candidate listed first; other model names are ignored.
    """
    score_of = [F.max(F.when(F.col(model_col) == c, F.col(score_col))) for c in candidates]
    runs = scores.groupBy(run_col).agg(F.array(*score_of).alias("__scores"))
    board = runs.select(run_col, F.posexplode("__scores").alias("__position", "__score")).withColumn(
        model_col, F.element_at(F.array(*[F.lit(c) for c in candidates]), F.col("__position") + 1)
    )
    order = Window.partitionBy(run_col).orderBy(F.desc("__value"), F.asc("__position"))
    return (
        board.withColumn("__value", F.coalesce("__score", F.lit(0.0)))
        .select(
            run_col,
            model_col,
            F.col("__value").alias(score_col),
            F.col("__score").isNotNull().alias("present"),
            F.row_number().over(order).cast("int").alias("rank"),
        )
    )
