"""Streaming jobs stopped between arrivals and restarted give the batch result,
with nothing lost or written twice."""

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sevlab.operators import models as Mo
from sevlab.plans import evaluation
from sevlab.plans.modelling import score_reports
from sevlab.streaming import jobs as J


def _write_parts(src: str, name: str, folder: str, parts):
    table = pq.read_table(src)
    for i, (lo, hi) in enumerate(parts):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{name}-part{i}.parquet"))


def test_metrics_stream_restart_counts_late_and_repeated_rows(spark, small, scratch_dir):
    src = f"{small}/scored_reports.parquet"
    n = pq.read_metadata(src).num_rows
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    paths = J.StreamPaths(os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck"))
    table = pq.read_table(src)
    pq.write_table(table.slice(0, n // 3), os.path.join(inbox, "scored_reports-0.parquet"))
    J.stream_confusion_to(J.read_stream(spark, inbox, "scored_reports"), paths)
    # The rest arrives later, with the first third delivered a second time.
    pq.write_table(table.slice(n // 3), os.path.join(inbox, "scored_reports-1.parquet"))
    pq.write_table(table.slice(0, n // 3), os.path.join(inbox, "scored_reports-2.parquet"))
    J.stream_confusion_to(J.read_stream(spark, inbox, "scored_reports"), paths)
    got = J.metrics_from_confusion(spark.read.parquet(paths.table))
    want = evaluation.model_metrics(spark, small).drop("rows")
    g = {(r.run_id, r.model_name): tuple(round(x, 12) for x in r[2:]) for r in got.collect()}
    w = {(r.run_id, r.model_name): tuple(round(x, 12) for x in r[2:]) for r in want.collect()}
    assert g == w


def test_score_stream_restart(spark, small, scratch_dir):
    raw_src = f"{small}/accident_reports.parquet"
    raw = spark.read.parquet(raw_src)
    from sevlab.plans.modelling import as_pipeline, prepare

    prep = prepare(spark, small)
    model = Mo.fit_decision_tree(prep.train, prep.feature_cols, prep.label_levels, 5, None, 10)
    pipeline = as_pipeline(model, prep.fill_stats, prep.levels)
    n = pq.read_metadata(raw_src).num_rows
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    paths = J.StreamPaths(os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck"))
    _write_parts(raw_src, "accident_reports", inbox, [(0, n // 2)])
    J.stream_score_to(pipeline, J.read_stream(spark, inbox, "accident_reports"), paths)
    _write_parts(raw_src, "accident_reports", inbox, [(0, n // 2), (n // 4, n)])
    J.stream_score_to(pipeline, J.read_stream(spark, inbox, "accident_reports"), paths)
    got = sorted(map(tuple, spark.read.parquet(paths.table).collect()))
    want = sorted(map(tuple, score_reports(pipeline, raw).collect()))
    assert got == want
    assert len({g[0] for g in got}) == len(got)
    assert spark.read.parquet(paths.table).where(F.col("prediction").isNull()).count() == 0


def test_feed_stream_fails_on_missing_required_column(spark, scratch_dir):
    import pyarrow as pa

    # A made-up delivered file whose header lacks Wind_Direction.
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    table = pa.table(
        {
            "file_name": ["x.csv", "x.csv"],
            "record_no": pa.array([0, 1], pa.int32()),
            "text": ["ID,Severity,Start_Time,End_Time,State", "A-1,2,2020-01-01 00:00:00,,OH"],
            "received_at": pa.array([0, 1000], pa.timestamp("us")),
        }
    )
    pq.write_table(table, os.path.join(inbox, "report_feed_lines-0.parquet"))
    paths = J.StreamPaths(os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck"))
    try:
        J.stream_ingest_feed_to(J.read_stream(spark, inbox, "report_feed_lines"), paths)
    except Exception as err:
        assert "lacks required columns" in str(err)
    else:
        raise AssertionError("the stream accepted a file without a required column")
