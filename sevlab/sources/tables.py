"""Parquet table access.  Paths always come from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.  Column pruning and filter pushdown
    reach the Parquet scan, since everything downstream is declarative."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
