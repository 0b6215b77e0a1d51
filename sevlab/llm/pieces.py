"""SentencePiece encoding and decoding with sampled segmentations.

A text's pieces form a lattice.  Forward filtering sums the weights of all ways to
reach each place; backward sampling then draws pieces from the end of each word.
Draws depend on the row's key alone, so a run gives the same pieces under any
partitioning.  No piece spans the start of a white-space run, so words are sampled
one by one, and each distinct word of a batch is filtered once.

Spaces stand for the model's word mark; characters without a piece become byte
pieces.  Nothing is normalised, so decoding gives back the very text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W

CHUNK_BYTES = 1 << 19
WORD_MARK = "▁"
LIKELY_BITS = 20
SPACE, NEWLINE = 0x20, 0x0A


class Vocabulary(NamedTuple):
    """``hashes`` (sorted) of all pieces' bytes, with each one's number and log weight in the
    same order; ``likely``: whether any hash starts with these LIKELY_BITS bits; ``byte_ids``: numbers of the 256 byte
    pieces; ``data`` and ``offsets``: the bytes of each piece by its number."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    likely: np.ndarray


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    """Pieces weigh by rank (Zipf's law) if the model is made of merges, whose scores are ranks."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    scores = np.array([processor.get_score(i) for i in range(size)])
    if np.all(scores == np.round(scores)):
        scores = -np.log(2 - scores)
    byte_ids, texts, usable = np.zeros(256, np.int32), [], []
    for i in range(size):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
            continue
        texts.append(b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace(WORD_MARK, " ").encode())
        if texts[-1] and b" " not in texts[-1].lstrip(b" ") and b"\n" not in texts[-1]:
            usable.append(i)
    lengths = np.array([len(t) for t in texts])
    offsets, data = np.concatenate([[0], np.cumsum(lengths)]), np.frombuffer(b"".join(texts), np.uint8)
    usable = np.array(usable)
    hashes = W.hash_bytes(data, offsets[usable], offsets[usable + 1])
    order = np.argsort(hashes)
    usable = usable[order]
    likely = np.zeros(1 << LIKELY_BITS, bool)
    likely[hashes >> np.uint64(64 - LIKELY_BITS)] = True
    return Vocabulary(hashes[order], usable.astype(np.int32), scores[usable], np.unique(lengths[usable]), byte_ids, data, offsets, likely)


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all words (spaces and what follows them, or one line break), and the first of each text."""
    space, newline = data == SPACE, data == NEWLINE
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (space[1:] & ~space[:-1]) | newline[1:] | newline[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    return starts, np.searchsorted(starts, offsets)


class Lattice(NamedTuple):
    """Pieces that end at each place of the distinct words, with ``draws`` = place + share of
    the weight up to and with that piece, in ascending order."""

    draws: np.ndarray
    before: np.ndarray
    ids: np.ndarray


def _lattice(vocabulary: Vocabulary, data: np.ndarray, first: np.ndarray) -> Lattice:
    """``data``: distinct words one after another, word w from first[w] to first[w + 1].  Place
    p of word w has number p + w, so every word has a place before its first byte."""
    size = len(data)
    word = np.repeat(np.arange(len(first) - 1), np.diff(first))
    room = first[word + 1] - np.arange(size)
    parts = []
    single = np.zeros(size, bool)  # characters that are pieces themselves
    lead = (data & 0xC0) != 0x80
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    letters = W.hash_sums(W.BYTE_VALUES[data])
    candidates = np.flatnonzero(lead)
    for length in vocabulary.lengths.tolist():
        candidates = candidates[room[candidates] >= length]
        found = W.hash_between(letters, candidates, candidates + length)
        maybe = np.flatnonzero(vocabulary.likely[found >> np.uint64(64 - LIKELY_BITS)])
        at = np.minimum(np.searchsorted(vocabulary.hashes, found[maybe]), len(vocabulary.hashes) - 1)
        good = vocabulary.hashes[at] == found[maybe]
        start, at = candidates[maybe[good]], at[good]
        single[start[width[start] == length]] = True
        parts.append((start, start + length, vocabulary.ids[at], vocabulary.weights[at]))
    lead_of = np.maximum.accumulate(np.where(lead, np.arange(size), 0))
    rest = np.flatnonzero(~single[lead_of])
    parts.append((rest, rest + 1, vocabulary.byte_ids[data[rest]], np.full(len(rest), -12.0)))
    start, end, ids, weights = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(end * (size + 1) + start, kind="stable")  # a merge of runs that are in order
    start, end, ids, weights = start[order], end[order], ids[order], weights[order]
    of = word[start]
    before, place = start + of, end + of
    # Forward filtering: all words at once, one byte of depth at a time.
    total = np.zeros(size + len(first))
    depth = end - first[of]
    if depth.max(initial=0) < 1 << 16:
        depth = depth.astype(np.uint16)  # small numbers are sorted in linear time
    by_depth = np.argsort(depth, kind="stable")
    limits = np.searchsorted(depth[by_depth], np.arange(1, depth.max(initial=0) + 2))
    share = np.zeros(len(start))
    for low, high in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        edges = by_depth[low:high]
        if not len(edges):
            continue
        value = total[before[edges]] + weights[edges]
        new = np.flatnonzero(np.concatenate([[True], np.diff(place[edges]) != 0]))
        group = np.repeat(np.arange(len(new)), np.diff(np.concatenate([new, [len(edges)]])))
        top = np.maximum.reduceat(value, new)
        scaled = np.exp(value - top[group])
        sums = np.add.reduceat(scaled, new)
        total[place[edges][new]] = top + np.log(sums)
        running = np.cumsum(scaled)
        share[edges] = (running - (running[new] - scaled[new])[group]) / sums[group]
    return Lattice(place + np.minimum(share, 1 - 1e-6), before, ids)


def _sample(lattice: Lattice, ends: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path for each word from its last place back to its first: pieces per word, and all pieces in order."""
    here, alive, steps = ends.copy(), np.arange(len(ends)), []
    counts = np.zeros(len(ends), np.int64)
    while len(alive):
        chance = (W.mix(seeds[alive] + np.uint64(len(steps))) >> np.uint64(11)).astype(float) / (1 << 53)
        edge = np.searchsorted(lattice.draws, here[alive] + chance * (1 - 2e-6))
        steps.append((alive, lattice.ids[edge]))
        here[alive] = lattice.before[edge]
        counts[alive] += 1
        alive = alive[here[alive] != starts[alive]]
    stop = np.cumsum(counts)
    out = np.empty(int(counts.sum()), np.int32)
    for step, (who, ids) in enumerate(steps):
        out[stop[who] - 1 - step] = ids
    return counts, out


def _encode(batch: pa.RecordBatch, text: str, seed: str, model: bytes) -> list[pa.Array]:
    vocabulary, parts = _vocabulary(model), []
    row_seeds = batch.column(seed).to_numpy(zero_copy_only=False).view(np.uint64)
    for at, data, offsets in W.text_chunks(batch.column(text), CHUNK_BYTES):
        starts, first = _split(data, offsets)
        ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
        _, sample, distinct = np.unique(W.hash_bytes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = ends[sample] - starts[sample]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        letters = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes) + np.repeat(starts[sample], sizes)
        lattice = _lattice(vocabulary, data[letters], begin)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        number = np.arange(len(starts)) - first[owner]
        seeds = W.mix(row_seeds[at + owner] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        counts, ids = _sample(lattice, begin[distinct + 1] + distinct, begin[distinct] + distinct, seeds)
        total = np.concatenate([[0], np.cumsum(counts)])[first]
        parts.append(pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(ids)))
    return [W.join_chunks(parts, pa.list_(pa.int32()))]


def _decode(batch: pa.RecordBatch, pieces: str, model: bytes) -> list[pa.Array]:
    vocabulary = _vocabulary(model)
    lists, parts = batch.column(pieces), []
    for at in range(0, len(lists), 256):
        some = lists.slice(at, 256)
        ids = some.flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(vocabulary.offsets)[ids]
        stop = np.concatenate([[0], np.cumsum(sizes)])
        letters = np.arange(stop[-1]) - np.repeat(stop[:-1] - vocabulary.offsets[ids], sizes)
        lengths = np.nan_to_num(some.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        offsets = stop[np.concatenate([[0], np.cumsum(lengths)])]
        parts.append(W.pick_bytes(vocabulary.data[letters], offsets, np.ones(len(letters), bool)))
    return [W.join_chunks(parts, pa.string())]


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, seed: int = 0, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: a sampled segmentation of each text as piece numbers.

    Draws depend on ``seed``, the row's key and the word's place, so rows with equal
    keys and texts get equal pieces.  A null or empty text has none."""
    name = W.new_name(docs, "seed")
    seeded = docs.withColumn(name, F.xxhash64(F.lit(seed), W.column(key_column)))
    return W.add_columns(seeded, lambda b: _encode(b, text_column, name, model), "pieces array<int>", (name,))


def decode_pieces(encoded: DataFrame, model: bytes, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text that its pieces spell; no pieces spell an empty text."""
    return W.add_columns(encoded, lambda b: _decode(b, pieces_column, model), f"`{text_column}` string")
