"""Feature encoding: category vocabularies, named indicators, min-max scaling
and label indexing.

Fitting brings only small, model-sized results to the driver: the sorted
levels of a categorical column, a (min, max) pair per numeric column, the
distinct labels.  Applying them is a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.functions.columns import duration_minutes, flag_to_int
from sevlab.operators.cleaning import drop_columns

# A categorical column with more levels than this is not one-hot encoded.
MAX_LEVELS = 1_000


def level_table(df: DataFrame, cols: Sequence[str], first: int | None = None) -> DataFrame:
    """One row per (column_name, level) for the distinct non-null values of ``cols``,
    with ``level_index`` from 0 in binary string order and ``omitted`` for index 0;
    only the ``first`` levels of each column if given."""
    parts = [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")).where(F.col("level").isNotNull())
        for c in cols
        if c in df.columns
    ]
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, level string, level_index int, omitted boolean")
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    levels = levels.distinct()
    order = Window.partitionBy("column_name").orderBy("level")
    numbered = levels.withColumn("__number", F.row_number().over(order))
    if first is not None:  # Spark then also keeps no more than these before the shuffle
        numbered = numbered.where(F.col("__number") <= first)
    index = (F.col("__number") - 1).cast("int")
    return numbered.select("column_name", "level", index.alias("level_index"), (index == 0).alias("omitted"))


def fit_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column, brought to the driver.

    Fails for a column with more than ``max_levels``, without collecting them all."""
    rows = level_table(df, cols, max_levels + 1).select("column_name", "level", "level_index").collect()
    levels: dict[str, list[str]] = {c: [] for c in cols if c in df.columns}
    for r in sorted(rows, key=lambda r: (r.column_name, r.level_index)):
        levels[r.column_name].append(r.level)
    for c, v in levels.items():
        if len(v) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels")
    return levels


def indicator_columns(levels: Mapping[str, Sequence[str]]) -> list[tuple[str, Column]]:
    """``<column>_<level>`` 0/1 columns for every level but the first.

    A null, the first level or an unseen level gives all zeros."""
    out = []
    for c, lv in levels.items():
        for level in lv[1:]:
            out.append((f"{c}_{level}", F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))))
    return out


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each encoded column by its indicators, appended after the other columns."""
    keep = [c for c in df.columns if c not in levels]
    return df.select(*keep, *[col.alias(name) for name, col in indicator_columns(levels)])


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column over non-null values, in one aggregate."""
    if not cols:
        return {}
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), with a divisor of 1 for a zero range; not clipped."""
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = hi - lo if hi != lo else 1.0
    return (x - F.lit(float(lo))) / F.lit(float(span))


def apply_ranges(df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Rescale the columns in ``ranges`` in place."""
    return df.withColumns({c: scaled(c, lo, hi) for c, (lo, hi) in ranges.items()})


def fit_label_levels(df: DataFrame, label: str = presets.TARGET, limit: int = 10_000) -> list:
    """Distinct labels in ascending order; a label's index is its position."""
    rows = df.select(label).where(F.col(label).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct labels")
    return sorted(r[0] for r in rows)


def label_index(label: str, levels: Sequence) -> Column:
    """The 0-based index of ``label`` among ``levels``; null for an unseen label."""
    lookup = F.create_map(*[F.lit(x) for i, v in enumerate(levels) for x in (v, i)])
    return F.element_at(lookup, F.col(label))


def label_from_index(index: Column, levels: Sequence) -> Column:
    """Map a classifier's 0-based class index back to the label value."""
    return F.element_at(F.array(*[F.lit(v) for v in levels]), index.cast("int") + 1)


def engineer_base(df: DataFrame) -> DataFrame:
    """Feature engineering up to one-hot encoding: add the duration in minutes,
    drop times and unused text, and turn road flags into 0/1 integers."""
    df = df.withColumn(presets.DURATION, duration_minutes("Start_Time", "End_Time"))
    df = drop_columns(df, ("End_Time", "Start_Time", *presets.FEATURE_DROP))
    flags = {c: flag_to_int(c) for c in presets.ROAD_FLAGS if c in df.columns}
    return df.withColumns(flags) if flags else df


def engineer_features(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Cleaned reports to model features, with the given category vocabulary."""
    return one_hot(engineer_base(df), levels)


def feature_columns(df: DataFrame, exclude: Sequence[str] = (presets.TARGET, "split")) -> list[str]:
    return [c for c in df.columns if c not in exclude]
