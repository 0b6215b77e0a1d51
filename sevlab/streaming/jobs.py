"""Streaming versions of the feed ingest, the scoring job and the metrics job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab.operators import metrics as M
from sevlab.sources.feed_csv import parse_records, survey_files


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output table and its progress."""

    table: str
    checkpoint: str


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tables ``<name>*.parquet`` of ``folder`` as they appear: single
    files, or folders of part files that may gain more.

    The schema is taken from the data already present."""
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)


def _run(query_writer, paths: StreamPaths) -> None:
    """Process everything available, then stop; progress stays in the checkpoint."""
    q = query_writer.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _stored(spark: SparkSession, folder: str, last: int) -> DataFrame | None:
    """What the batches up to number ``last`` have stored in ``folder``."""
    return spark.read.option("basePath", folder).parquet(f"{folder}/batch=*").where(F.col("batch") <= last).drop("batch") if last >= 0 else None


def stream_ingest_feed_to(lines: DataFrame, paths: StreamPaths) -> None:
    """Append typed rows of arriving records to the table at ``paths.table``.

    A file's records and header may arrive in any order and any time apart.  Headers
    seen so far are kept in a table beside the typed rows, and so are the records
    still waiting for theirs.  Each batch writes folders named by its number, and
    writes them anew if it is repeated, so no row is lost or written twice.  Records
    stay spread over tasks, however large their file is."""
    headers_at, waiting_at = f"{paths.table}-headers", f"{paths.table}-waiting"

    def ingest(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        put = lambda df, folder: df.write.mode("overwrite").parquet(f"{folder}/batch={number}")
        put(survey_files(batch, complete=False), headers_at)
        headers = _stored(spark, headers_at, number).dropDuplicates(["file_name"])
        records = batch.where(F.col("record_no") > 0)
        if number:
            records = records.unionByName(spark.read.parquet(f"{waiting_at}/batch={number - 1}"))
        put(records.join(headers.select("file_name"), "file_name", "left_anti").select(batch.columns), waiting_at)
        put(parse_records(records, headers=headers), paths.table)

    _run(lines.writeStream.foreachBatch(ingest), paths)


def ingested_feed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The typed rows that ``stream_ingest_feed_to`` has written."""
    return spark.read.parquet(paths.table).drop("batch")


def stream_score_to(pipeline: PipelineModel, reports: DataFrame, paths: StreamPaths) -> None:
    """Append (ID, prediction) of arriving reports to ``paths.table``.

    Report numbers already scored are remembered in the streaming state, so
    a copy delivered later, or a batch replayed after a restart, writes
    nothing twice."""
    from sevlab.plans.modelling import score_reports

    scored = score_reports(pipeline, reports)
    _run(scored.writeStream.format("parquet").option("path", paths.table), paths)


def confusion_stream(scored: DataFrame) -> DataFrame:
    """Running confusion counts of a stream of stored predictions.

    A prediction delivered twice (same ``score_id``) counts once; rows are
    never dropped for lateness, so late predictions still count."""
    distinct = scored.select("score_id", "run_id", "model_name", "Severity", "prediction").dropDuplicates(["score_id"])
    return M.confusion_counts(distinct, ("run_id", "model_name"))


def stream_confusion_to(scored: DataFrame, paths: StreamPaths) -> None:
    """Keep the whole confusion table current at ``paths.table`` (rewritten each micro-batch)."""

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(paths.table)

    _run(confusion_stream(scored).writeStream.outputMode("complete").foreachBatch(write), paths)


def metrics_from_confusion(confusion: DataFrame) -> DataFrame:
    groups = ("run_id", "model_name")
    summary = M.summary_metrics(M.class_stats(confusion, groups), groups)
    return summary.select(*groups, "accuracy", "precision", "recall", "f1", "balanced_accuracy")

