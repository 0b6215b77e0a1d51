"""Jobs that turn cleaned reports into model inputs: vocabularies, indicators,
scaled readings, the engineered feature table and the indexed label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.operators import encoding as E
from sevlab.operators.cleaning import complete_reports, normalize_wind_direction
from sevlab.plans.splits import cleaned, sample_and_split_cleaned
from sevlab.session import cut_lineage
from sevlab.sources.tables import read_table


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of Side, Civil_Twilight and Wind_Direction after cleaning, the omitted one marked.

    Duplicate reports can't add a level, so they are not removed first."""
    complete, _ = complete_reports(read_table(spark, folder, "accident_reports"))
    seen = cut_lineage(complete.select(*presets.ONE_HOT).distinct(), "seen-levels")
    return E.level_table(seen, presets.ONE_HOT)


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports (wind recoded) with named 0/1 indicators for the three categories.

    The usual indicators always exist; those of further levels come after them."""
    df = normalize_wind_direction(read_table(spark, folder, "accident_reports"))
    levels = E.fit_levels(df, presets.ONE_HOT)
    found = dict(E.indicator_columns(levels))
    names = [*presets.INDICATORS, *[name for name in found if name not in presets.INDICATORS]]
    return df.select("ID", *[found.get(name, F.lit(0)).alias(name) for name in names])


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric readings rescaled to [0, 1] by their range over all reports."""
    df = read_table(spark, folder, "accident_reports").select("ID", *presets.SCALED_READINGS)
    return E.apply_ranges(df, E.fit_ranges(df, presets.SCALED_READINGS))


def apply_fitted_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Reports from 2020 on, rescaled with ranges fitted on earlier reports (not clipped)."""
    df = read_table(spark, folder, "accident_reports")
    before = F.coalesce(F.substring("Start_Time", 1, 4) < F.lit("2020"), F.lit(False))
    fitting = df.where(before).select(*presets.SCALED_READINGS)
    ranges = E.fit_ranges(fitting, presets.SCALED_READINGS)
    applied = df.where(~before).select("ID", *presets.SCALED_READINGS)
    return E.apply_ranges(applied, ranges)


def label_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each severity with its classifier index and its number of cleaned reports."""
    counts = cleaned(spark, folder).groupBy(presets.TARGET).agg(F.count(F.lit(1)).alias("rows"))
    levels = E.fit_label_levels(counts)
    return counts.select(
        presets.TARGET, E.label_index(presets.TARGET, levels).cast("int").alias("label_index"), "rows"
    )


def report_features(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned reports as engineered features (vocabulary from the cleaned table)."""
    df = cleaned(spark, folder)
    return E.engineer_features(df, E.fit_levels(df, presets.ONE_HOT))


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Engineered reports as an indexed label and an array of double features."""
    feats = report_features(spark, folder)
    if presets.TARGET not in feats.columns:
        raise ValueError(f"target column {presets.TARGET} is missing")
    levels = E.fit_label_levels(feats)
    cols = E.feature_columns(feats)
    return feats.select(
        presets.TARGET,
        E.label_index(presets.TARGET, levels).cast("int").alias("label_index"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def engineer_train_test_split(split: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Engineer both sides of a split with one vocabulary, fitted on train.

    Train and test therefore share one schema; a level seen only in test
    gives all zeros.  Returns the features (``split`` kept) and the vocabulary.
    """
    levels = E.fit_levels(split.where(F.col("split") == "train"), presets.ONE_HOT)
    return E.engineer_features(split, levels), levels


def engineer_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled, split reports as engineered features, one vocabulary for both sides."""
    split = cut_lineage(sample_and_split_cleaned(cleaned(spark, folder)), "split")
    feats, _ = engineer_train_test_split(split)
    return feats
