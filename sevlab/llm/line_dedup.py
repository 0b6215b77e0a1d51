"""Line dedup: drop lines that many documents share (menus, footers, licence notes).

Each document's lines are normalised and hashed, documents are counted for each
hash, and lines found in too many documents are left out of all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.session import cut_lineage

# Longest list of shared lines that goes to every task: 8 MB of hashes.
SENT = 1 << 20


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, the first line of each text, and each line's key (0: no text)."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    counts = 1 + np.diff(np.searchsorted(breaks, offsets))
    words = W.find_words(data, offsets)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.ends, ends, side="right")
    full = np.flatnonzero(first < last)
    keys = np.zeros(len(starts), np.int64)
    found = W.hash_bytes(W.LOWER[data], words.starts[first[full]], words.ends[last[full] - 1])
    keys[full] = np.where(found == 0, 1, found).view(np.int64)
    return starts, ends, np.concatenate([[0], np.cumsum(counts)]), keys


def _distinct_keys(batch: pa.RecordBatch, text: str) -> list[pa.Array]:
    parts = []
    for _, data, offsets in W.text_chunks(batch.column(text)):
        *_, first, keys = _lines(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        order = np.lexsort([keys, owner])
        owner, keys = owner[order], keys[order]
        new = np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(owner) != 0)]) & (keys != 0)
        parts.append(W.list_array(np.bincount(owner[new], minlength=len(offsets) - 1), pa.array(keys[new])))
    return [W.join_chunks(parts, pa.list_(pa.int64()))]


def _without_lines(batch: pa.RecordBatch, text: str, shared: np.ndarray | str) -> list[pa.Array]:
    """``shared``: all lines that go, or the column that lists those of each text."""
    texts, counts, dropped = [], [], []
    for at, data, offsets in W.text_chunks(batch.column(text)):
        starts, ends, first, keys = _lines(data, offsets)
        gone = shared
        if isinstance(shared, str):  # every listed line is shared, so it may go from all texts of the group
            gone = batch.column(shared).slice(at, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False)
        drop = np.isin(keys, gone)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        stay = np.flatnonzero(~drop)
        more = np.concatenate([owner[stay][1:] == owner[stay][:-1], [False]])[: len(stay)]
        texts.append(W.pick_bytes(data, offsets, W.covered(len(data), starts[stay], ends[stay] - starts[stay] + more)))
        counts.append(np.diff(first))
        dropped.append(np.bincount(owner[drop], minlength=len(offsets) - 1))
    longs = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (counts, dropped)]
    return [W.join_chunks(texts, pa.string()), *longs]


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents contain.

    Lines are compared without the white space at their ends and without regard
    to the case of A to Z; lines of white space alone always stay.  Adds
    ``n_lines`` (before dropping) and ``n_dropped``, in place of columns of these
    names.  A null text counts as one empty line and becomes an empty text.  Rows
    with the same id, and all rows without one, count as one document.

    Only hashes are counted, and first by (line, document), so a line that a
    third of all documents share is spread over all tasks.  Up to ``SENT`` shared
    lines are sent to all tasks, and texts stay where they are; a longer list is joined
    to the texts that hold its lines."""
    text = W.column(text_column)
    slim = docs.select(W.column(id_column).alias("id"), W.text_key(text).alias("key"), text.alias("text"))
    keys = W.add_columns(slim, lambda b: _distinct_keys(b, "text"), "lines array<bigint>", ("text",))
    counted = keys.select("id", F.explode("lines").alias("line")).distinct().groupBy("line").count()
    shared = cut_lineage(counted.filter(F.col("count") >= min_documents).select("line"), "shared-lines")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    new = f"`{text_column}` string, n_lines bigint, n_dropped bigint"
    if shared.count() <= SENT:
        gone = np.array([row.line for row in shared.collect()], np.int64)
        return W.add_columns(docs, lambda b: _without_lines(b, text_column, gone), new).select(*map(W.column, kept), "n_lines", "n_dropped")

    held = keys.select("key", F.explode("lines").alias("line")).distinct().join(shared, "line").groupBy("key").agg(F.collect_list("line").alias("lines"))
    of, name = W.new_name(docs, "shared_key"), W.new_name(docs, "shared")
    held = held.select(F.col("key").alias(of), F.col("lines").alias(name))
    marked = docs.join(held, W.text_key(text) == F.col(of), "left")
    out = W.add_columns(marked, lambda b: _without_lines(b, text_column, name), new, (name, of))
    return out.select(*map(W.column, kept), "n_lines", "n_dropped")
