"""Substring dedup: remove passages that also occur earlier in the corpus.

The reference is the corpus itself, so suffix automata of all of it would outgrow
any broadcast.  Instead its passages are sharded by content.  In every window the
run of ANCHOR words with the smallest hash is its anchor; equal windows have equal
anchors, so only passages that share an anchor need comparing.  Each shard holds the
differing passages around one anchor: an automaton of the earlier ones is streamed
over by the later ones, and matches of a window's length or more mark what goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.llm.suffix_automaton import SuffixAutomaton
from sevlab.session import cut_lineage

ANCHOR = 8
# Anchors with more differing passages than this are sharded further, by whole windows.
CROWDED = 1000


def _runs(words: W.Words, window: int) -> tuple[np.ndarray, ...]:
    """Windows next to each other that share one anchor occurrence: first window, number of
    windows, anchor and content hash of each such run, and all word hashes."""
    hashes = W.hash_words(words)
    starts = W.window_starts(words.first, window)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), hashes
    anchor = min(ANCHOR, window)
    sums = W.hash_sums(hashes)
    places = np.arange(len(hashes) - anchor + 1)
    grams = W.hash_between(sums, places, places + anchor)
    least = W.sliding_min(grams, window - anchor + 1)[starts]
    # The next window has another anchor occurrence if this one starts with its own.
    cut = (np.diff(least) != 0) | (grams[starts[:-1]] == least[:-1]) | (np.diff(starts) != 1)
    first = np.concatenate([[0], np.flatnonzero(cut) + 1])
    sizes = np.diff(np.concatenate([first, [len(starts)]]))
    begin = starts[first]
    return begin, sizes, least[first].view(np.int64), W.hash_between(sums, begin, begin + sizes + window - 1).view(np.int64), hashes


def _find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for at, data, offsets in W.text_chunks(batch.column("text")):
            words = W.find_words(data, offsets)
            begin, _, anchors, contents, _ = _runs(words, window)
            owner = np.searchsorted(words.first, begin, side="right") - 1
            columns = [ids[at + owner], begin - words.first[owner], anchors, contents]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "anchor", "content"])


def _named_runs(words: W.Words, begin: np.ndarray, contents: np.ndarray, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs that ``lists`` names by start and content, and each one's third field."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    start, content, value = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
    place = words.first[owner] + start
    run = np.searchsorted(begin, place)
    good = run < len(begin)
    good[good] = (begin[run[good]] == place[good]) & (contents[run[good]] == content[good]) & (place[good] < words.first[owner[good] + 1])
    return run[good], value[good]


def _read_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The word hashes of the passages that ``asked`` names, one row each.

    Passages of crowded anchors go window by window, each to the shard of its own hash."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for at, data, offsets in W.text_chunks(batch.column("text")):
            words = W.find_words(data, offsets)
            begin, sizes, anchors, contents, hashes = _runs(words, window)
            run, split = _named_runs(words, begin, contents, batch.column("asked").slice(at, len(offsets) - 1))
            times = np.where(split == 1, sizes[run], 1)
            length = np.repeat(np.where(split == 1, window, sizes[run] + window - 1), times)
            split, run = np.repeat(split == 1, times), np.repeat(run, times)
            shift = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
            start = begin[run] + shift
            shard = np.where(split, W.hash_spans(hashes, start, start + length).view(np.int64), anchors[run])
            owner = np.searchsorted(words.first, start, side="right") - 1
            letters = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length - start, length)
            columns = [pa.array(c) for c in (shard, ids[at + owner], start - words.first[owner], contents[run], shift)]
            columns.append(W.list_array(length, pa.array(hashes[letters].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, ["shard", "id", "start", "content", "shift", "words"])


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by shard and place.  A bit of ``mask`` is set for each window found earlier."""
    shard = place = automaton = None
    for batch in batches:
        masks = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("shard", "id", "start", "content", "shift", "words")), strict=True)
        for key, ident, start, content, shift, words in rows:
            mask, here = 0, (key, ident, start, content)
            if key != shard:
                shard, automaton = key, SuffixAutomaton()
            if here != place:  # a repeated row is the same document, not a later one
                for end, length in enumerate(automaton.match_lengths(words), 1):
                    if length >= window:
                        mask |= 1 << (end - window + shift)
                automaton.add(words)
                place = here
            masks.append(mask)
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(masks, pa.int64())], ["content", "mask"])


def _without_marked(batch: pa.RecordBatch, text: str, marked: str, window: int) -> list[pa.Array]:
    """Leaves out the words of the windows that column ``marked`` names, by run and a bit for each window."""
    texts, totals, removed = [], [], []
    for at, data, offsets in W.text_chunks(batch.column(text)):
        words = W.find_words(data, offsets)
        marks = batch.column(marked).slice(at, len(offsets) - 1)
        kept = words
        if len(marks.flatten()):
            begin, sizes, _, contents, _ = _runs(words, window)
            run, mask = _named_runs(words, begin, contents, marks)
            times = sizes[run]
            shift = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
            hit = (np.repeat(mask, times) >> shift) & 1 == 1
            stay = np.flatnonzero(~W.covered(len(words.starts), (np.repeat(begin[run], times) + shift)[hit], window))
            kept = W.Words(data, words.starts[stay], words.ends[stay], np.searchsorted(stay, words.first))
        texts.append(W.join_words(kept, offsets))
        totals.append(pa.array(words.counts()))
        removed.append(pa.array(words.counts() - kept.counts()))
    return [W.join_chunks(texts, pa.string()), W.join_chunks(totals, pa.int64()), W.join_chunks(removed, pa.int64())]


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of any ``window`` consecutive words that also start earlier:
    in a document with a smaller id, or before in the same one.

    Words are runs of anything but white space, compared as they are, and the text
    becomes its kept words with one space between them.  Adds ``n_words`` (before) and
    ``n_removed``, in place of columns of these names.  A null text has no words.
    Documents without an id come first, in the order of their texts' hashes; rows with the
    same id and text are one document, so they lose the same words.

    Only passages whose anchor occurs more than once are looked at further, and equal
    passages are merged before they meet, so much-copied texts stay cheap."""
    if not 2 <= window <= 60:
        raise ValueError("window must be 2 to 60 words")
    text = W.column(text_column)
    # Numbers below any id that is in use.
    nameless = F.call_function("shiftrightunsigned", F.xxhash64(text), F.lit(2)) + F.lit(-(1 << 63))
    ident = F.coalesce(W.column(id_column).cast("bigint"), nameless)
    texts = docs.select(ident.alias("id"), text.alias("text"))
    found = texts.mapInArrow(lambda b: _find_runs(b, window), "id bigint, start bigint, anchor bigint, content bigint")
    shared = cut_lineage(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    runs = cut_lineage(found.join(shared, "anchor"), "runs")
    place = F.struct("id", "start")
    distinct = cut_lineage(runs.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "passages")

    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    asked = distinct.join(kinds, "anchor").select("first.id", F.struct("first.start", "content", (F.col("kinds") > CROWDED).cast("int").alias("crowded")).alias("one"))
    passages = texts.join(asked.groupBy("id").agg(F.collect_list("one").alias("asked")), "id").mapInArrow(
        lambda b: _read_passages(b, window), "shard bigint, id bigint, start bigint, content bigint, shift bigint, words array<bigint>"
    )
    matched = passages.repartition("shard").sortWithinPartitions("shard", "id", "start", "content").mapInArrow(lambda b: _match(b, window), "content bigint, mask bigint")
    masks = matched.groupBy("content").agg(F.bit_or("mask").alias("mask"))

    repeats = distinct.join(masks, "content", "left").filter("copies > 1 or mask <> 0").select("content", "first", F.coalesce("mask", F.lit(0)).alias("mask"))
    marked = runs.join(cut_lineage(repeats, "repeats"), "content").withColumn("mask", F.when(place == F.col("first"), F.col("mask")).otherwise(-1))
    marks = marked.filter("mask <> 0").groupBy("id").agg(F.collect_set(F.struct("start", "content", "mask")).alias("marks"))
    name = W.new_name(docs, "marks")
    of = W.new_name(docs, "marks_id")
    marks = marks.select(F.col("id").alias(of), F.col("marks").alias(name))
    joined = docs.join(marks, ident == F.col(of), "left").withColumn(
        name, F.coalesce(name, F.array().cast("array<struct<start:bigint,content:bigint,mask:bigint>>"))
    )
    new = f"`{text_column}` string, n_words bigint, n_removed bigint"
    out = W.add_columns(joined, lambda b: _without_marked(b, text_column, name, window), new, (name, of))
    return out.select(*[W.column(c) for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
