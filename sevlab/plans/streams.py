"""Streaming jobs over the tables of a folder.  Each run processes what has
arrived and stops; its table and progress live in the shared checkpoint
folder under a name derived from the input folder, so the next run resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevlab import __version__
from sevlab.plans.modelling import saved_or_trained
from sevlab.session import lasting_path, location_tag
from sevlab.streaming import jobs as J

# Session setting naming the folder where streaming tables and progress live.
STREAM_DIR_CONF = "sevlab.stream.dir"


def stream_paths(spark: SparkSession, folder: str, name: str) -> J.StreamPaths:
    """Table and progress folders of a streaming job over ``folder``; they
    outlive the application, so a restarted job resumes."""
    home = lasting_path(spark, STREAM_DIR_CONF, "streams", location_tag(folder), f"{name}-v{__version__}")
    return J.StreamPaths(table=f"{home}/table", checkpoint=f"{home}/checkpoint")


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report rows of the delivered records, ingested as a stream."""
    paths = stream_paths(spark, folder, "stream_ingest_feed")
    J.stream_ingest_feed_to(J.read_stream(spark, folder, "report_feed_lines"), paths)
    return J.ingested_feed(spark, paths)


def stream_score_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports scored by the saved best model as they arrive."""
    pipeline = saved_or_trained(spark, folder)
    paths = stream_paths(spark, folder, "stream_score_reports")
    J.stream_score_to(pipeline, J.read_stream(spark, folder, "accident_reports"), paths)
    return spark.read.parquet(paths.table)


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics per run and model, kept current as stored predictions arrive."""
    paths = stream_paths(spark, folder, "stream_model_metrics")
    J.stream_confusion_to(J.read_stream(spark, folder, "scored_reports"), paths)
    return J.metrics_from_confusion(spark.read.parquet(paths.table))
