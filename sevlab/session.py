"""Session-level helpers: shared scratch folders and size-checked joins."""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.  Lookup
# tables in this library are keyed by small domains (classes, state-months,
# files, tree leaves); past this bound the join falls back to a shuffle join,
# where adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows for one task of a model fit that runs beside others.
FIT_ROWS = 100_000

# Fits of whole models submitted at once; each keeps its own copy of the rows while it runs.
MODELS_AT_ONCE = 4

# Whether this thread's fit shares the cores with other fits.
_beside_others: ContextVar[bool] = ContextVar("beside_others", default=False)

# Intermediate tables made within ``passing_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (a shared file system on a cluster)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table, under the shared checkpoint folder."""
    path = f"{checkpoint_base(spark)}/sevlab-scratch/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables made in the ``with`` block when it ends.

    For jobs whose result no longer reads them, such as scores of fitted models."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            delete_made(spark, path)


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that came from ``scratch_path`` in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def lasting_path(spark: SparkSession, setting: str, *parts: str) -> str:
    """A folder that outlives the application (saved models, stream progress).

    It lies under the session setting ``setting`` when given, else under
    ``sevlab`` in the shared checkpoint folder, so a restarted application
    finds it again."""
    base = spark.conf.get(setting, None) or f"{checkpoint_base(spark)}/sevlab"
    return "/".join([base.rstrip("/"), *parts])


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make the finished folder ``version`` under ``path`` the one that readers take.

    Its name is added to a table of versions, so readers never see half of one."""
    named = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("saved_at"))
    named.write.mode("append").parquet(f"{path}/versions")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last version published at ``path``; None if there never was one."""
    try:
        versions = spark.read.parquet(f"{path}/versions")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return f"{path}/{versions.orderBy(F.desc('saved_at')).first().version}"


def location_tag(folder: str) -> str:
    """A short name for ``folder``: the same from any working directory, for paths and URIs alike."""
    place = folder.rstrip("/") if "://" in folder else os.path.abspath(folder)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the SparkContext if it is only in the conf."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later stages then recompute from the written table, not from the sources,
    if an executor is lost; the Parquet copy also keeps column pruning and
    cheap counts for the reads that follow.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: list[str] | Column,
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup side only
    when its row count is known to be within ``row_limit``.

    ``lookup_rows`` may be given when the caller already knows the count;
    otherwise it is counted (the lookup is an aggregate, so this is cheap).
    Beyond the limit the join is a plain shuffle join, and adaptive query
    execution splits skewed partitions of the large side.
    """
    n = lookup.count() if lookup_rows is None else lookup_rows
    side = F.broadcast(lookup) if n <= row_limit else lookup
    return big.join(side, on=on, how=how)


def side_by_side(work: Callable, each: Iterable[tuple]) -> list:
    """``work(*args)`` for each of the tuples, ``MODELS_AT_ONCE`` at a time; the results in order.

    For fits of whole models: a fit leaves cores idle between its many short passes, and others use them."""
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        running = [pool.submit(copy_context().run, work, *args) for args in each]
        return [task.result() for task in running]


def run_beside_others(work: Callable, *args):
    """``work(*args)``, with ``spread`` told that other fits keep the rest of the cores busy.

    To be run in a copy of the caller's context, one per thread."""
    _beside_others.set(True)
    return work(*args)


def spread(df: DataFrame) -> DataFrame:
    """Give a small table at least as many partitions as the cluster has cores.

    Intermediate tables written to the checkpoint folder can be a single file,
    which would make every iterative job over it (model fits) run in one task.
    Large tables already have enough partitions and are left alone.

    A fit that runs beside others needs only a partition for every ``FIT_ROWS`` rows:
    each task builds and sends statistics for all nodes of all trees, however few its rows.
    """
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    wanted = min(cores, max(1, math.ceil(df.count() / FIT_ROWS))) if _beside_others.get() else cores
    if parts < wanted:
        return df.repartition(wanted)
    return df.coalesce(wanted) if wanted < cores else df
