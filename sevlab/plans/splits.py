"""Jobs that order, sample and split cleaned reports reproducibly.

Cleaned reports are written once to the shared checkpoint folder; the counts
and ranks that follow read that table, not the raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.operators import sampling as S
from sevlab.operators.cleaning import clean_reports as clean
from sevlab.session import cut_lineage
from sevlab.sources.tables import read_table


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports, materialised in the shared checkpoint folder."""
    return cut_lineage(clean(read_table(spark, folder, "accident_reports")), "cleaned")


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = presets.SEED_SAMPLE) -> DataFrame:
    """Cleaned reports with ``position`` 1..N in a seeded pseudo-random order."""
    return S.seeded_positions(cleaned(spark, folder), seed, "sample", name="position")


def sample_rows(
    spark: SparkSession, folder: str, sample_size: int | None = presets.SAMPLE_SIZE, seed: int = presets.SEED_SAMPLE
) -> DataFrame:
    """Exactly min(sample_size, N) cleaned reports: the first of the seeded order."""
    return S.sample_rows(cleaned(spark, folder), sample_size, seed)


def stratified_split(
    spark: SparkSession, folder: str, test_size: float = presets.TEST_SIZE, seed: int = presets.SEED_SAMPLE
) -> DataFrame:
    """All cleaned reports with ``split``, exact class quotas on each side."""
    return S.stratified_split(cleaned(spark, folder), presets.TARGET, test_size, seed)


def random_split(
    spark: SparkSession, folder: str, test_size: float = presets.TEST_SIZE, seed: int = presets.SEED_SAMPLE
) -> DataFrame:
    """All cleaned reports with ``split``; exactly ceil(test_size * n) test rows."""
    return S.random_split(cleaned(spark, folder), test_size, seed)


def split_class_counts(
    spark: SparkSession, folder: str, test_size: float = presets.TEST_SIZE, seed: int = presets.SEED_SAMPLE
) -> DataFrame:
    """Rows of each severity on each side of the stratified split, zeros included."""
    split = S.stratified_split(cleaned(spark, folder), presets.TARGET, test_size, seed)
    counts = split.groupBy(presets.TARGET, "split").agg(F.count(F.lit(1)).alias("rows"))
    sides = (
        split.select(presets.TARGET)
        .distinct()
        .select(presets.TARGET, F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
    )
    return sides.join(counts, on=[presets.TARGET, "split"], how="left").select(
        presets.TARGET, "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def sample_and_split_cleaned(
    df: DataFrame,
    sample_size: int | None = presets.SAMPLE_SIZE,
    test_size: float = presets.TEST_SIZE,
    seed: int = presets.SEED_SAMPLE,
    stratify: bool = True,
) -> DataFrame:
    """Sample (class-blind), then split the sample 80/20 (stratified or not)."""
    if presets.TARGET not in df.columns:
        raise ValueError(f"target column {presets.TARGET} is missing")
    sample = cut_lineage(S.sample_rows(df, sample_size, seed), "sample")
    if stratify:
        return S.stratified_split(sample, presets.TARGET, test_size, seed)
    return S.random_split(sample, test_size, seed)


def sample_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200000 cleaned reports, split 80/20 preserving class shares."""
    return sample_and_split_cleaned(cleaned(spark, folder))
