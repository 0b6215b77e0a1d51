"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) for each node of ``edges`` (``a``, ``b``: bigint); nodes
    have the same root if a path joins them.

    Every round merges each node into the neighbour that comes first in an order
    drawn anew for the round, so the graph shrinks by a constant share each time,
    also when it is one long path.  Each round is written to the shared checkpoint
    folder.  No node's neighbours are gathered in one place."""
    links = cut_lineage(edges.filter("a <> b").select("a", "b").distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("node"))
        merged = cut_lineage(
            both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(F.col("a").alias("node"), F.least(rank("a"), "best")["node"].alias("into")),
            "merged",
        )
        first, second = (merged.select(F.col("node").alias(c), F.col("into").alias(f"{c}2")) for c in ("a", "b"))
        links = cut_lineage(
            links.join(first, "a").join(second, "b").filter("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "links",
        )
        if roots is None:
            roots = merged.select("node", F.col("into").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        turn += 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
