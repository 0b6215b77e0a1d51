"""CSV files as records, also where quoted fields hold line breaks.

Whether a line begins a record depends on the number of quotes in all lines before it.  Files are
read as lines, in ranges that Spark chooses.  Within a range the quotes are counted as it is
read; the sums of the ranges, added up in file order, tell each range how it begins.  So one
large file is read by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevlab.session import cut_lineage, join_lookup

LINE = "file_name string, at bigint, line bigint, quotes bigint, before bigint, closed bigint, opened bigint, text string"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their place in the range, the quotes in them and before them, and how many records began up to
    here if the range starts outside quotes (``closed``) or inside them (``opened``)."""
    here, total = None, np.zeros(4, np.int64)  # lines, quotes, closed, opened
    for batch in batches:
        files, places = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
        quotes = pc.count_substring(batch.column(2), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (np.diff(places) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(quotes)], strict=True):
            if start == end:
                continue
            if here != (files[start], places[start]):
                here, total = (files[start], places[start]), np.zeros(4, np.int64)
            some = quotes[start:end]
            before = total[1] + np.cumsum(some) - some
            closed, opened = (total[2 + odd] + np.cumsum(before % 2 == odd) for odd in (0, 1))
            columns = [total[0] + np.arange(len(some)), some, before, closed, opened]
            rows = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *map(pa.array, columns), rows.column(2)], ["file_name", "at", "line", "quotes", "before", "closed", "opened", "text"]
            )
            total = np.array([total[0] + len(some), before[-1] + some[-1], closed[-1], opened[-1]])


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path``: ``file_name``, ``record_no`` (0 is the header) and ``text``.

    Quotes inside a field are doubled, and lines end in a line feed, with or without a carriage return.
    Line breaks inside quotes stay as they are.  Empty lines between records are left out.
    Only records of several lines are shuffled."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value")
    lines = cut_lineage(lines.mapInArrow(_count_quotes, LINE), "csv-lines")
    ranges = lines.groupBy("file_name", "at").agg(F.sum("quotes").alias("quotes"), F.max("closed").alias("closed"), F.max("opened").alias("opened"))
    earlier = Window.partitionBy("file_name").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1
    ranges = ranges.withColumn("inside", inside).withColumn("records", F.when(F.col("inside"), F.col("opened")).otherwise(F.col("closed")))
    ranges = cut_lineage(ranges.select("file_name", "at", "inside", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first")), "csv-ranges")

    placed = join_lookup(lines, ranges, ["file_name", "at"], "inner")
    number = F.col("first") + F.when(F.col("inside"), F.col("opened")).otherwise(F.col("closed")) - 1
    begins = (F.col("before") + F.col("inside").cast("int")) % 2 == 0
    whole = begins & (F.col("quotes") % 2 == 0)
    placed = placed.select("file_name", number.alias("record_no"), "at", "line", "text", whole.alias("whole"))
    parts = F.array_sort(F.collect_list(F.struct("at", "line", "text")))
    joined = placed.where("not whole").groupBy("file_name", "record_no").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    records = placed.where("whole").select("file_name", "record_no", "text").union(joined)
    return records.withColumn("text", F.regexp_replace("text", "\r$", "")).where("text <> ''")
