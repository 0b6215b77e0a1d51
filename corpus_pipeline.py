"""A training corpus from raw documents, in stages that are each written and read again.

Rules drop poor texts, lines that many documents share go, one document of each
near-duplicate group stays, documents with benchmark passages go, and what is left
is encoded as pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab.llm import decontaminate, line_dedup, pieces, quality, simhash
from sevlab.session import delete_made, passing_tables, scratch_path
from sevlab.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.judge_quality(docs).filter("kept").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents keep their place when all their lines go; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.filter("not contaminated").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.model_bytes())


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; what a stage leaves is deleted once the next one has read it."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_made(spark, before)
        before = path
    return docs
