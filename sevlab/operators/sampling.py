"""Reproducible shuffles, samples, splits and folds without row order.

Spark rows have no stable order and ``rand(seed)`` depends on partitioning,
so every random choice here is a seeded 64-bit hash of the row's contents
(salted per purpose: sample, split, folds, cap).  The same seed and data give
the same result however the input is partitioned.

Exact ranks at any scale: rows are put in buckets by the top bits of the
hash, so buckets are ordered and evenly filled.  A small table of counts per
(class, bucket) gives each bucket's running offset.  A row in a bucket that
lies wholly inside (or outside) a quota needs no rank at all; only the one
boundary bucket per class is ranked with a window, and each window partition
holds a single bucket, never a whole class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevlab.session import cut_lineage, join_lookup

_H1, _H2, _B = "__h1", "__h2", "__bucket"
_OFF, _CNT = "__offset", "__count"
# Rows per bucket to aim for; a window partition holds one bucket.
BUCKET_ROWS = 500_000


def _bucket_bits(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)) + 1) if n > BUCKET_ROWS else 1


def with_order_key(df: DataFrame, seed: int, salt: str, bits: int) -> DataFrame:
    """Add the seeded hash order key and its bucket (top ``bits`` bits, unsigned)."""
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    h2 = F.xxhash64(F.lit(f"{salt}:{seed}:tiebreak"), *cols)
    return df.withColumns({_H1: h1, _H2: h2}).withColumn(_B, F.shiftrightunsigned(F.col(_H1), 64 - bits))


def _bucket_offsets(keyed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (by..., bucket): its row count and the rows in earlier buckets of the same group."""
    counts = keyed.groupBy(*by, _B).agg(F.count(F.lit(1)).alias(_CNT))
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(earlier), F.lit(0)))


def _rank_in_bucket(df: DataFrame, by: Sequence[str], user_cols: Sequence[str]) -> Column:
    order = Window.partitionBy(*by, _B).orderBy(_H1, _H2, *user_cols)
    return F.col(_OFF) + F.row_number().over(order)


def _keyed_with_offsets(df: DataFrame, seed: int, salt: str, by: Sequence[str], n_groups: int) -> DataFrame:
    bits = _bucket_bits(df.count())
    keyed = with_order_key(df, seed, salt, bits)
    # The offsets table has at most one row per group and bucket.  It is
    # written once, so the branches that read it do not each rescan the input.
    offsets = cut_lineage(_bucket_offsets(keyed, by), "bucket-offsets")
    return join_lookup(keyed, offsets, on=[*by, _B], how="inner", lookup_rows=n_groups * (1 << bits))


def seeded_positions(
    df: DataFrame, seed: int, salt: str, by: Sequence[str] = (), name: str = "position", n_groups: int = 1
) -> DataFrame:
    """Add ``name``: 1..n within each ``by`` group, in seeded pseudo-random order.

    ``n_groups`` bounds the number of ``by`` groups (classes)."""
    user_cols = df.columns
    joined = _keyed_with_offsets(df, seed, salt, by, n_groups)
    return joined.select(*user_cols, _rank_in_bucket(joined, by, user_cols).cast("bigint").alias(name))


def first_rows_flag(
    df: DataFrame,
    seed: int,
    salt: str,
    quota: Column,
    by: Sequence[str] = (),
    name: str = "__first",
    n_groups: int = 1,
) -> DataFrame:
    """Add boolean ``name``: whether the row is among the first ``quota`` rows of
    its ``by`` group in seeded order.  ``quota`` may refer to the ``by`` columns.

    Only rows of the boundary bucket of each group are ranked.
    """
    user_cols = df.columns
    joined = _keyed_with_offsets(df, seed, salt, by, n_groups).withColumn("__quota", quota)
    inside = F.col(_OFF) + F.col(_CNT) <= F.col("__quota")
    outside = F.col(_OFF) >= F.col("__quota")
    settled = joined.where(inside | outside).select(*user_cols, inside.alias(name))
    boundary = joined.where(~inside & ~outside)
    ranked = boundary.select(*user_cols, (_rank_in_bucket(boundary, by, user_cols) <= F.col("__quota")).alias(name))
    return settled.unionByName(ranked)


def sample_rows(df: DataFrame, sample_size: int | None, seed: int, salt: str = "sample") -> DataFrame:
    """Exactly ``min(sample_size, n)`` rows, the first in seeded order; all rows
    when ``sample_size`` is None or not below the row count."""
    if sample_size is None:
        return df
    if sample_size < 0:
        raise ValueError("sample_size must be non-negative")
    flagged = first_rows_flag(df, seed, salt, F.lit(sample_size))
    return flagged.where(F.col("__first")).drop("__first")


def split_sizes(n: int, test_size: float) -> tuple[int, int]:
    """(n_train, n_test) with ``n_test = ceil(test_size * n)``."""
    n_test = math.ceil(test_size * n)
    return n - n_test, n_test


def stratified_train_quotas(class_counts: Mapping, test_size: float) -> dict:
    """Train rows per class: floor of the proportional share, then one more for
    the largest remainders (ties to the smaller class) until ``n_train`` is met."""
    n = sum(class_counts.values())
    n_train, n_test = split_sizes(n, test_size)
    if any(v < 2 for v in class_counts.values()):
        raise ValueError("a class has a single row; it cannot be split in a stratified way")
    if n_train < len(class_counts) or n_test < len(class_counts):
        raise ValueError("each side of the split needs at least one row per class")
    shares = {c: Fraction(n_train * v, n) for c, v in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = n_train - sum(quotas.values())
    by_remainder = sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def _literal_map(values: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(values.items()) for x in kv])


def class_counts(df: DataFrame, label: str, limit: int = 10_000) -> dict:
    """Rows per class, brought to the driver; fails past ``limit`` classes."""
    rows = df.groupBy(label).count().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} classes in {label}")
    return {r[0]: r[1] for r in rows}


def stratified_split(
    df: DataFrame, label: str, test_size: float, seed: int, salt: str = "split", split_col: str = "split"
) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class quotas."""
    if label not in df.columns:
        raise ValueError(f"target column {label} is missing")
    quotas = stratified_train_quotas(class_counts(df, label), test_size)
    quota = F.element_at(_literal_map(quotas), F.col(label))
    flagged = first_rows_flag(df, seed, salt, quota, by=[label], n_groups=len(quotas))
    return flagged.withColumn(split_col, F.when(F.col("__first"), "train").otherwise("test")).drop("__first")


def random_split(df: DataFrame, test_size: float, seed: int, salt: str = "split", split_col: str = "split") -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_size * n)`` test rows, ignoring class."""
    n_train, _ = split_sizes(df.count(), test_size)
    flagged = first_rows_flag(df, seed, salt, F.lit(n_train))
    return flagged.withColumn(split_col, F.when(F.col("__first"), "train").otherwise("test")).drop("__first")


def stratified_folds(df: DataFrame, label: str, k: int, seed: int, salt: str = "folds", fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class, fold sizes differ by at most one."""
    n_classes = len(class_counts(df, label))
    ranked = seeded_positions(df, seed, salt, by=[label], name="__pos", n_groups=n_classes)
    return ranked.withColumn(fold_col, ((F.col("__pos") - 1) % k).cast("int")).drop("__pos")
