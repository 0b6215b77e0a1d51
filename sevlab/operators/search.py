"""Cross-validated search over any classifiers, scored by any evaluators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import StorageLevel
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.operators.metrics import evaluate
from sevlab.session import run_beside_others


class SummaryEvaluator(Evaluator):
    """One of the summary metrics (accuracy, precision, recall, f1, balanced_accuracy) as an MLlib evaluator."""

    def __init__(self, metric: str = "balanced_accuracy", label: str = presets.TARGET, prediction: str = "prediction") -> None:
        super().__init__()
        self.metric, self.label, self.prediction = metric, label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        row = evaluate(dataset, (), self.label, self.prediction).first()
        return float(row[self.metric]) if row and row["rows"] else 0.0


class DistanceEvaluator(Evaluator):
    """Minus the mean distance between predicted and true label, for labels that are numbers in order."""

    def __init__(self, label: str = presets.TARGET, prediction: str = "prediction") -> None:
        super().__init__()
        self.label, self.prediction = label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        return -float(dataset.agg(F.avg(F.abs(F.col(self.prediction) - F.col(self.label)))).first()[0] or 0.0)


def cross_validate(folded: DataFrame, fits: Sequence[Callable[[DataFrame], Sequence]], evaluators: Sequence[Evaluator], parallelism: int = 16) -> list[list[float]]:
    """For each candidate its mean score by each of ``evaluators``; greater is better in all of them.

    ``folded`` has a column ``fold``; each fold is held out once.  Each of ``fits`` takes the other folds'
    rows and returns the fitted models of one or more candidates, in order, such as
    ``lambda rows: [estimator.fit(rows)]``.  Anything with ``transform`` is a model."""
    folds = sorted(r.fold for r in folded.select("fold").distinct().collect())

    def scores(fit: Callable[[DataFrame], Sequence], fold: int) -> list[list[float]]:
        found, held = [], folded.where(F.col("fold") == fold)
        for model in fit(folded.where(F.col("fold") != fold).drop("fold")):
            predicted = model.transform(held).persist(StorageLevel.MEMORY_AND_DISK)
            found.append([e.evaluate(predicted) * (1 if e.isLargerBetter() else -1) for e in evaluators])
            predicted.unpersist()
        return found

    with ThreadPoolExecutor(parallelism) as pool:
        running = [[pool.submit(copy_context().run, run_beside_others, scores, fit, fold) for fold in folds] for fit in fits]
        by_fold = [[task.result() for task in tasks] for tasks in running]
    return [[sum(values) / len(folds) for values in zip(*candidate)] for tasks in by_fold for candidate in zip(*tasks)]
