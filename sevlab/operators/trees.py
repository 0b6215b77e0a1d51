"""Tree-model helpers: read a saved tree's nodes, cut it, and score cuts.

MLlib trees have no ``min_samples_split`` (the smallest node that may still
be split).  We fit with ``minInstancesPerNode`` and then cut: every node with
fewer training rows than the limit, or at the depth limit, becomes a leaf.
The cut is written back in MLlib's own model layout and loaded again, so the
result is an ordinary MLlib model: it predicts, saves and reports
``featureImportances`` (gains of the surviving nodes) natively.

A fitted tree also answers for every smaller depth and larger split limit.
Given the rows of a held-out fold counted per (leaf, label), each candidate
cut is scored from those counts alone, without touching the rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab.operators.metrics import score_counts

NODE_FIELDS = ("id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split")


@dataclass
class Node:
    id: int
    prediction: float
    impurity: float
    impurityStats: list
    rawCount: int
    gain: float
    leftChild: int
    rightChild: int
    split: tuple

    @property
    def is_leaf(self) -> bool:
        return self.leftChild == -1


def read_trees(spark: SparkSession, model_path: str) -> dict[int, list[Node]]:
    """Nodes of each tree of a saved MLlib tree model (one tree id 0 for a single tree).

    The node table is bounded by the trees' size, not by the data."""
    data = spark.read.parquet(f"{model_path}/data")
    if "treeID" in data.columns:
        rows = data.select("treeID", *[f"nodeData.{f}" for f in NODE_FIELDS]).collect()
        trees: dict[int, list[Node]] = {}
        for r in rows:
            trees.setdefault(r[0], []).append(_node(r[1:]))
    else:
        trees = {0: [_node(r) for r in data.select(*NODE_FIELDS).collect()]}
    return {t: sorted(ns, key=lambda n: n.id) for t, ns in trees.items()}


def _node(values) -> Node:
    v = list(values)
    split = v[8]
    v[8] = (split[0], list(split[1]), split[2]) if split is not None else (-1, [], -1)
    v[3] = list(v[3])
    return Node(*v)


def cut(nodes: Sequence[Node], max_depth: int | None = None, min_split: int | None = None) -> list[Node]:
    """The tree with every node at ``max_depth`` or with fewer than ``min_split``
    training rows made a leaf; ids renumbered in preorder."""
    by_id = {n.id: n for n in nodes}
    out: list[Node] = []

    def stop(n: Node, depth: int) -> bool:
        return (max_depth is not None and depth >= max_depth) or (min_split is not None and n.rawCount < min_split)

    # Iterative preorder walk: (node id, depth, slot in parent to patch).
    stack: list[tuple[int, int, tuple[int, str] | None]] = [(0, 0, None)]
    while stack:
        nid, depth, parent = stack.pop()
        n = by_id[nid]
        new_id = len(out)
        if parent is not None:
            setattr(out[parent[0]], parent[1], new_id)
        if n.is_leaf or stop(n, depth):
            out.append(Node(new_id, n.prediction, n.impurity, n.impurityStats, n.rawCount, -1.0, -1, -1, (-1, [], -1)))
        else:
            out.append(Node(new_id, n.prediction, n.impurity, n.impurityStats, n.rawCount, n.gain, -1, -1, n.split))
            # Right pushed first so the left subtree is numbered first.
            stack.append((n.rightChild, depth + 1, (new_id, "rightChild")))
            stack.append((n.leftChild, depth + 1, (new_id, "leftChild")))
    return out


def write_cut_model(
    spark: SparkSession, src: str, dst: str, trees: dict[int, list[Node]], model_class
):
    """Write ``trees`` in the layout of the model saved at ``src`` to ``dst`` and load it."""
    data = spark.read.parquet(f"{src}/data")
    if "treeID" in data.columns:
        rows = [(t, tuple(_as_row(n))) for t, ns in sorted(trees.items()) for n in ns]
    else:
        rows = [tuple(_as_row(n)) for n in trees[0]]
    return _write_model(spark, src, dst, spark.createDataFrame(rows, data.schema), model_class)


def _write_model(spark: SparkSession, src: str, dst: str, data: DataFrame, model_class):
    data.coalesce(1).write.parquet(f"{dst}/data")
    spark.read.text(f"{src}/metadata").coalesce(1).write.text(f"{dst}/metadata")
    if "treeID" in data.columns:
        spark.read.parquet(f"{src}/treesMetadata").coalesce(1).write.parquet(f"{dst}/treesMetadata")
    return model_class.load(dst)


def read_nodes(spark: SparkSession, model_path: str) -> pa.Table:
    """All fields of the nodes of a saved tree (tree id 0) or forest, ordered by tree and node id."""
    data = spark.read.parquet(f"{model_path}/data")
    nodes = data.select("treeID", "nodeData.*") if "treeID" in data.columns else data.select(F.lit(0).alias("treeID"), "*")
    return nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])


def limit_splits(nodes: pa.Table, min_split: int | None) -> pa.Table:
    """``cut`` by ``min_split`` for all trees of ``read_nodes`` at once.

    A node never has more rows than its parent, so a node stays if its parent may still be split."""
    ids, left, right, count = (nodes[c].to_numpy() for c in ("id", "leftChild", "rightChild", "rawCount"))
    at = np.arange(len(ids))
    root = at - ids
    stops = (left < 0) | (count < (min_split or 0))
    kept, inner = ids == 0, at[~stops]
    kept[root[inner] + left[inner]] = kept[root[inner] + right[inner]] = True
    new_id = np.cumsum(kept) - 1
    new_id -= new_id[root]
    # A node that is no longer split takes the gain and the empty split of a leaf.
    like = nodes.take(np.where(stops, np.flatnonzero(left < 0)[0], at)[kept])
    changed = {"id": new_id, "leftChild": np.where(stops, -1, new_id[root + left]), "rightChild": np.where(stops, -1, new_id[root + right])}
    out = nodes.filter(pa.array(kept))
    for name in out.column_names:
        if name in changed:
            out = out.set_column(out.schema.get_field_index(name), name, pa.array(changed[name][kept], out.schema.field(name).type))
        elif name in ("gain", "split"):
            out = out.set_column(out.schema.get_field_index(name), name, like[name])
    return out


def place_features(nodes: pa.Table, features: Sequence[int]) -> pa.Table:
    """Nodes of trees grown on a part of the features, with splits that name the features by their place among all."""
    split = nodes["split"].combine_chunks()
    fields = {field.name: split.field(n) for n, field in enumerate(split.type)}
    number = fields["featureIndex"].to_numpy()
    fields["featureIndex"] = pa.array(np.where(number < 0, number, np.array(features)[number]), fields["featureIndex"].type)
    placed = pa.StructArray.from_arrays(list(fields.values()), fields=list(split.type))
    return nodes.set_column(nodes.schema.get_field_index("split"), "split", placed)


def write_nodes(spark: SparkSession, src: str, dst: str, nodes: pa.Table, model_class):
    """``write_cut_model`` for a table of nodes, which may hold far more of them."""
    layout = spark.read.parquet(f"{src}/data").schema
    data = spark.createDataFrame(nodes)
    fields = F.struct(*NODE_FIELDS).alias("nodeData") if "treeID" in layout.names else "*"
    data = data.select("treeID", fields) if "treeID" in layout.names else data.drop("treeID")
    return _write_model(spark, src, dst, data.to(layout), model_class)


def _as_row(n: Node) -> list:
    return [n.id, n.prediction, n.impurity, n.impurityStats, n.rawCount, n.gain, n.leftChild, n.rightChild, n.split]


def needs_split_cut(min_split: int | None, min_leaf: int) -> bool:
    """A split limit matters only above twice the leaf limit: a node with fewer
    than 2 * min_leaf rows cannot be split into two legal leaves anyway."""
    return min_split is not None and min_split > 2 * min_leaf


def leaf_paths(nodes: Sequence[Node]) -> list[list[tuple[Node, int]]]:
    """For each leaf, in leaf-index order (ascending node id), its root path as (node, depth)."""
    by_id = {n.id: n for n in nodes}
    paths: dict[int, list[tuple[Node, int]]] = {}
    stack = [(0, 0, [])]
    while stack:
        nid, depth, path = stack.pop()
        n = by_id[nid]
        here = path + [(n, depth)]
        if n.is_leaf:
            paths[nid] = here
        else:
            stack.append((n.rightChild, depth + 1, here))
            stack.append((n.leftChild, depth + 1, here))
    return [paths[k] for k in sorted(paths)]


def cut_predictions(
    paths: list[list[tuple[Node, int]]], max_depth: int | None, min_split: int | None
) -> list[float]:
    """Per leaf of the full tree, the prediction of the node it ends in after the cut."""
    out = []
    for path in paths:
        chosen = path[-1][0]
        for n, depth in path:
            if (max_depth is not None and depth >= max_depth) or (min_split is not None and n.rawCount < min_split):
                chosen = n
                break
        out.append(chosen.prediction)
    return out


def score_leaves(
    leaf_label_counts: Iterable[tuple[int, float, int]], leaf_prediction: Sequence[float], metric: str = "balanced_accuracy"
) -> float:
    """A metric of held-out rows counted per (leaf, label)."""
    return score_counts([(label, leaf_prediction[int(leaf)], n) for leaf, label, n in leaf_label_counts], metric)


def read_forest(spark: SparkSession, model_path: str) -> pa.Table:
    """The nodes of a saved forest, ordered by tree and node id."""
    fields = ("id", "leftChild", "rightChild", "rawCount", "impurityStats")
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", *[f"nodeData.{f}" for f in fields])
    return nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])


def cut_leaf_shares(forest: pa.Table, max_depth: int | None, min_split: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Class shares at the node in which each leaf ends after the cut, for the leaves of all
    trees in order, and the number of each tree's first leaf."""
    tree, ids, left, right, count = (forest[c].to_numpy() for c in ("treeID", "id", "leftChild", "rightChild", "rawCount"))
    offset = np.arange(len(ids)) - ids
    leaves = np.flatnonzero(left < 0)
    ends = np.arange(len(ids))
    level, depth = np.flatnonzero(ids == 0), 0
    while len(level):
        inner = level[left[level] >= 0]
        stops = (ends[inner] != inner) | (count[inner] < (min_split or 0)) | (max_depth is not None and depth >= max_depth)
        level, depth = np.concatenate([offset[inner] + left[inner], offset[inner] + right[inner]]), depth + 1
        ends[level] = np.where(np.tile(stops, 2), np.tile(ends[inner], 2), level)
    stats = np.stack(forest["impurityStats"].to_numpy())[ends[leaves]]
    return stats / stats.sum(axis=1, keepdims=True), np.searchsorted(tree[leaves], np.unique(tree))


def count_cut_predictions(held: DataFrame, cuts: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[list[tuple[float, float, int]]]:
    """For each cut of a forest, the rows of ``held`` per (label, prediction).

    ``held`` has ``label`` and ``leaf``, the leaf reached in each tree.  All cuts are
    scored in one pass; each tree votes with its class shares."""

    @F.pandas_udf("array<double>")
    def predict(leaf: pd.Series) -> pd.Series:
        reached = np.stack(leaf).astype(np.int64)
        votes = [sum(shares[first[t] + reached[:, t]] for t in range(len(first))) for shares, first in cuts]
        return pd.Series(list(np.stack([v.argmax(axis=1) for v in votes], axis=1).astype(float)))

    each = held.select("label", F.posexplode(predict(vector_to_array("leaf"))).alias("cut", "prediction"))
    counts: list[list] = [[] for _ in cuts]
    for cut_no, label, prediction, n in each.groupBy("cut", "label", "prediction").count().collect():
        counts[cut_no].append((label, prediction, n))
    return counts
