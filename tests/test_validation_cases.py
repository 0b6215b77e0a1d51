"""Models judged year by year, on every report and on deliveries; saved pipelines and given scalings."""

from datetime import datetime
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.operators import models as Mo
from sevlab.operators.encoding import engineer_features, feature_columns, fit_levels
from sevlab.plans import modelling as MP
from sevlab.sources.tables import read_table


@pytest.fixture(autouse=True)
def short_grids(monkeypatch):
    grids = {"logistic_regression": {"max_iter": [60]}, "bagged_trees": {"max_depth": [4], "min_samples_leaf": [10]}}
    monkeypatch.setattr(MP, "tuning_grid", lambda spark, folder, kind: grids.get(kind, {"max_depth": [3], "min_samples_leaf": [10]}))


def test_saved_pipeline_scores_raw_reports(spark, small, scratch_dir):
    prep = MP.prepare(spark, small)
    model = Mo.fit_decision_tree(prep.train, prep.feature_cols, prep.label_levels, 5, None, 10)
    MP.as_pipeline(model, prep.fill_stats, prep.levels).save(f"{scratch_dir}/model")
    raw = read_table(spark, small, "accident_reports")
    loaded = PipelineModel.load(f"{scratch_dir}/model")
    want = MP.score_reports(MP.as_pipeline(model, prep.fill_stats, prep.levels), raw)
    got = loaded.transform(raw.drop("Severity")).select("ID", F.col("prediction").cast("int").alias("prediction")).distinct()
    assert sorted(got.collect()) == sorted(want.collect()) and not got.isEmpty()
    assert loaded.stages[-1].settings == model.settings


def test_saved_winner_measures_as_in_its_run(spark, small):
    winner, = MP.best_severity_model(spark, small).where("is_best").drop("is_best").collect()
    again = MP.evaluate_saved_model(spark, small).first()
    assert again.model_name == winner.model_name and tuple(again)[1:] == pytest.approx(tuple(winner)[1:])


def test_a_split_is_not_written_again_for_its_features(spark, monkeypatch):
    written = []
    monkeypatch.setattr(MP, "cut_lineage", lambda df, name: written.append(name) or df)
    rows = [(k % 2 + 2, datetime(2019, 5, 1, k), datetime(2019, 5, 1, k, 30), "RL"[k % 2], "NS"[k // 3], ("train", "test")[k // 4]) for k in range(6)]
    split = spark.createDataFrame(rows, "Severity int, Start_Time timestamp_ntz, End_Time timestamp_ntz, Side string, Wind_Direction string, split string")
    prep = MP.engineer_split(split, split.limit(0))
    assert written == ["features"]
    assert (prep.train.count(), prep.test.count(), prep.label_levels) == (4, 2, [2, 3])


class Met(Exception):
    """All fits of a run were under way at the same time."""


@pytest.mark.parametrize("job", [ MP.best_severity_model, MP.compare_model_runs])
def test_models_of_a_run_are_fitted_side_by_side(spark, small, monkeypatch, job):
    together = Barrier(len(presets.MODEL_ORDER))

    def fit(*_):
        together.wait(timeout=60)
        raise Met

    monkeypatch.setattr(MP, "tune", lambda *_: MP.Tuned({}, []))
    monkeypatch.setattr(MP, "fit", fit)
    with pytest.raises(Met):
        job(spark, small)
