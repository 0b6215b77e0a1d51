"""Drift: how far the distribution of each column moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevlab.session import cut_lineage, join_lookup


def _value_counts(df: DataFrame, numbers: Sequence[str], categories: Sequence[str], side: str) -> DataFrame:
    """Rows per column and value, in column ``side``; missing values and NaN are one null value."""
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    cells = [F.struct(F.lit(c).alias("feature"), number(c).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in categories]
    return df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.feature", "cell.number", "cell.text").agg(F.count("*").alias(side))


def compare_tables(before: DataFrame, after: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One row per column: its share of missing values in both tables, and the ``distance`` of the values present.

    For numbers that is the greatest difference between the two shares of values at or below any value;
    for categories, half the sum of the differences of each value's shares.  It is 0 for equal
    distributions, 1 for values without overlap, and null if either table has none.

    Only counts of distinct values are sorted, in ranges that each add up on their own, so no column
    goes through one task."""
    sides = ("before", "after")
    left, right = (_value_counts(df, numbers, categories, side) for df, side in zip((before, after), sides))
    counts = left.unionByName(right, allowMissingColumns=True).groupBy("feature", "number", "text").agg(*[F.sum(F.coalesce(s, F.lit(0))).alias(s) for s in sides])
    counts = cut_lineage(counts.repartitionByRange("feature", "number", "text").withColumn("range", F.spark_partition_id()), "value-counts")

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(*[F.sum(s).alias(f"all_{s}") for s in sides], *[F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in sides])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.where(present).groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in sides])
    ranges = ranges.select("feature", "range", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"sum_{s}") for s in sides])

    placed = join_lookup(join_lookup(counts.where(present), ranges, ["feature", "range"]), totals, ["feature"])
    within = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda value, side: value / F.nullif(F.col(f"n_{side}"), F.lit(0))
    below = [share(F.col(f"sum_{s}") + F.sum(s).over(within), s) for s in sides]
    own = [share(F.col(s), s) for s in sides]
    gaps = placed.select("feature", "number", F.abs(below[0] - below[1]).alias("below"), F.abs(own[0] - own[1]).alias("own"))
    is_number = F.col("feature").isin(*numbers)
    distance = gaps.groupBy("feature").agg(F.when(is_number, F.max("below")).otherwise(F.sum("own") / 2).alias("distance"))
    missing = [(1 - F.col(f"n_{s}") / F.nullif(F.col(f"all_{s}"), F.lit(0))).alias(f"missing_{s}") for s in sides]
    return totals.select("feature", *missing).join(distance, "feature", "left")
