"""Sampling and splits: exact sizes, quotas, partition independence, folds."""

import pytest
from pyspark.sql import functions as F

from sevlab.operators import sampling as S
from sevlab.operators.cleaning import clean_reports


def _rows(spark, counts):
    data = [(c, i, f"r{c}-{i}") for c, n in counts.items() for i in range(n)]
    return spark.createDataFrame(data, "Severity int, k int, text string")


def test_quotas_follow_largest_remainders():
    assert S.stratified_train_quotas({1: 3, 2: 14, 3: 5, 4: 2}, 0.2) == {1: 2, 2: 11, 3: 4, 4: 2}


def test_single_row_class_is_an_error():
    with pytest.raises(ValueError):
        S.stratified_train_quotas({1: 1, 2: 10}, 0.2)


def test_stratified_split_sizes_and_partitioning(spark):
    df = _rows(spark, {1: 3, 2: 14, 3: 5, 4: 2})
    a = S.stratified_split(df, "Severity", 0.2, 124)
    b = S.stratified_split(df.repartition(7), "Severity", 0.2, 124)
    counts = {(r.Severity, r.split): r["count"] for r in a.groupBy("Severity", "split").count().collect()}
    assert counts == {(1, "train"): 2, (1, "test"): 1, (2, "train"): 11, (2, "test"): 3,
                      (3, "train"): 4, (3, "test"): 1, (4, "train"): 2}
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_uses_boundary_ranks_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_ROWS", 2)
    df = _rows(spark, {1: 40, 2: 120, 3: 33})
    a = S.stratified_split(df, "Severity", 0.2, 7)
    n_test = a.where(F.col("split") == "test").count()
    assert n_test == 39  # ceil(0.2 * 193)
    positions = S.seeded_positions(df, 7, "sample")
    got = sorted(r.position for r in positions.select("position").collect())
    assert got == list(range(1, 194))


def test_sample_rows_exact_and_stable(spark):
    df = _rows(spark, {1: 50, 2: 70})
    a = S.sample_rows(df, 33, 124)
    b = S.sample_rows(df.repartition(5), 33, 124)
    assert a.count() == 33
    assert sorted(a.collect()) == sorted(b.collect())
    assert S.sample_rows(df, 500, 124).count() == 120
    assert S.sample_rows(df, None, 124).count() == 120
    assert sorted(S.sample_rows(df, 33, 125).collect()) != sorted(a.collect())


def test_seeded_shuffle_order_is_first_rows(spark):
    df = _rows(spark, {1: 30, 2: 30})
    pos = S.seeded_positions(df, 124, "sample")
    first = {(r.Severity, r.k) for r in pos.where(F.col("position") <= 10).collect()}
    sample = {(r.Severity, r.k) for r in S.sample_rows(df, 10, 124).collect()}
    assert first == sample


def test_random_split_size(spark):
    df = _rows(spark, {1: 11, 2: 12})
    out = S.random_split(df, 0.2, 124)
    assert out.where(F.col("split") == "test").count() == 5


def test_folds_balanced_within_class(spark):
    df = _rows(spark, {1: 13, 2: 27})
    folds = S.stratified_folds(df, "Severity", 5, 124)
    sizes = {}
    for r in folds.groupBy("Severity", "fold").count().collect():
        sizes.setdefault(r.Severity, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())


def test_identical_rows_get_distinct_positions(spark):
    df = spark.createDataFrame([(1, "x")] * 4 + [(2, "y")], "Severity int, text string")
    got = sorted(r.position for r in S.seeded_positions(df, 1, "s").collect())
    assert got == [1, 2, 3, 4, 5]


def test_cleaned_reports_and_split_do_not_depend_on_partitions(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/accident_reports.parquet")
    splits = [S.stratified_split(clean_reports(df), "Severity", 0.2, 124) for df in (raw, raw.repartition(7))]
    assert splits[0].exceptAll(splits[1]).isEmpty() and splits[1].exceptAll(splits[0]).isEmpty()
