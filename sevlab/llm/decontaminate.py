"""Benchmark decontamination: find passages of test items in training texts.

The training texts are read in shards.  Each shard gets an FM-index, in which all
phrases of the benchmark are searched at once; the places found are merged into
spans.  A shard's words that no benchmark phrase can cover are left out first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.llm.fm_index import FMIndex

SHARD_BYTES = 8 << 20
# Benchmark text that is sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 1 << 20


class Phrases(NamedTuple):
    """``vocabulary``: sorted word hashes, of which number n is called n + 1.  ``groups``: for
    each phrase length the distinct phrases, and for each phrase the items that hold it."""

    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words(texts: pa.Array, limit: int = SHARD_BYTES) -> Iterator[tuple[int, W.Words, np.ndarray]]:
    for at, data, offsets in W.text_chunks(texts, limit):
        words = W.find_words(W.LOWER[data], offsets, W.LETTERS_AND_DIGITS)
        yield at, words, W.hash_words(words)


def _phrases(items: list[Row], window: int) -> Phrases:
    """All windows of the items' words; an item with fewer words is one phrase."""
    texts = pa.array([text for _, text in items], pa.string())
    ids, hashes, firsts = [x[0] for x in items], [], [np.zeros(1, np.int64)]
    for _, words, found in _words(texts):
        firsts.append(words.first[1:] + firsts[-1][-1])
        hashes.append(found)
    hashes, first = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate(firsts)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    by_length = defaultdict(list)
    for ident, start, end in zip(ids, first[:-1].tolist(), first[1:].tolist(), strict=True):
        size = min(window, end - start)
        if size:
            by_length[size] += [(ident, at) for at in range(start, end - size + 1)]
    groups = []
    for size, places in by_length.items():
        rows = numbers[np.array([at for _, at in places])[:, None] + np.arange(size)] + 1
        distinct, of = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(of.reshape(-1), kind="stable")
        holders = np.array([ident for ident, _ in places], np.int64)[order]
        groups.append((distinct, np.searchsorted(of.reshape(-1)[order], np.arange(len(distinct) + 1)), holders))
    return Phrases(vocabulary, groups)


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [first, last), and the range each belongs to."""
    sizes = last - first
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def _search_shard(phrases: Phrases, words: W.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the words inside any phrase, and the distinct (text, item) pairs."""
    total = len(hashes)
    hit, pairs = np.zeros(total, bool), [np.zeros((0, 2), np.int64)]
    if not len(phrases.vocabulary) or not total:
        return hit, pairs[0]
    number = np.searchsorted(phrases.vocabulary, hashes)
    known = phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == hashes
    shortest = min(rows.shape[1] for rows, *_ in phrases.groups)
    # Runs of benchmark words within one text, if a phrase fits in.
    edge = np.zeros(total + 1, bool)
    edge[words.first] = True
    begins = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= shortest
    places, run = _expand(begins[long], ends[long] + 1)  # one more for the separator
    if not len(places):
        return hit, pairs[0]
    separator = places == ends[long][run]
    index = FMIndex(np.where(separator, 0, number[np.minimum(places, total - 1)] + 1))
    for rows, first, holders in phrases.groups:
        low, high = index.search(rows)
        found, phrase = _expand(low, high)
        starts = places[index.locate(found)]
        hit |= W.covered(total, starts, rows.shape[1])
        text = np.searchsorted(words.first, starts, side="right") - 1
        seen = np.unique(np.stack([text, phrase], axis=1), axis=0)
        holder, of = _expand(first[seen[:, 1]], first[seen[:, 1] + 1])
        pairs.append(np.unique(np.stack([seen[of, 0], holders[holder]], axis=1), axis=0))
    return hit, np.unique(np.concatenate(pairs), axis=0)


def _mark(batch: pa.RecordBatch, text: str, phrases: Phrases) -> list[pa.Array]:
    """Adds this block's finds to those of the blocks before it."""
    counts, spans, items = [], [], []
    earlier_spans, earlier_items = batch.column("hit_spans"), batch.column("item_ids")
    for at, words, hashes in _words(batch.column(text)):
        n = len(words.first) - 1
        hit, pairs = _search_shard(phrases, words, hashes)
        before = earlier_spans.slice(at, n)
        owner = np.repeat(np.arange(n), before.value_lengths().to_numpy(zero_copy_only=False))
        start, end = (before.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        hit |= W.covered(len(hit), words.first[owner] + start, end - start)
        edge = np.zeros(len(hit) + 1, bool)
        edge[words.first] = True
        begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
        ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
        owner = np.searchsorted(words.first, begins, side="right") - 1
        values = pa.StructArray.from_arrays([pa.array(begins - words.first[owner]), pa.array(ends - words.first[owner])], ["start", "end"])
        spans.append(W.list_array(np.bincount(owner, minlength=n), values))
        before = earlier_items.slice(at, n)
        owner = np.repeat(np.arange(n), before.value_lengths().to_numpy(zero_copy_only=False))
        old = np.stack([owner, before.flatten().to_numpy(zero_copy_only=False)], axis=1)
        pairs = np.unique(np.concatenate([pairs, old]).astype(np.int64), axis=0)
        items.append(W.list_array(np.bincount(pairs[:, 0], minlength=n), pa.array(pairs[:, 1])))
        counts.append(pa.array(words.counts()))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return [W.join_chunks(counts, pa.int64()), W.join_chunks(spans, pa.list_(span)), W.join_chunks(items, pa.list_(pa.int64()))]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[Row]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_column).cast("bigint"), text_column).filter(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    for row in rows.toLocalIterator():
        block.append(row)
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5,
    text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Words are runs of letters, digits and non-ASCII characters, lower-cased from A to
    Z.  A text holds an item if ``window`` consecutive words of the item, or all words
    of a shorter one, occur in it.  Adds ``n_words``, ``hit_spans`` (merged word
    ranges, end exclusive), ``item_ids`` (sorted), ``n_hit`` and ``contaminated``: at
    least ``least_percent`` % of the words lie in such passages.  Null texts have no words;
    items without an id or text are passed over.

    The benchmark is read in blocks of bounded size, each sent to the tasks in turn;
    the texts are never shuffled."""
    new = ["n_words", "hit_spans", "item_ids", "n_hit", "contaminated"]
    marked = docs.select(*[W.column(c) for c in docs.columns if c not in new]).withColumns(
        {"hit_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"), "item_ids": F.array().cast("array<bigint>")}
    )
    for block in _blocks(benchmark, item_id, item_text):
        phrases = _phrases(block, window)
        marked = W.add_columns(
            marked, lambda b, p=phrases: _mark(b, text_column, p), "n_words bigint, hit_spans array<struct<start:bigint,end:bigint>>, item_ids array<bigint>"
        )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return marked.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
    )
