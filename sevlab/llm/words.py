"""Words of many texts at once, as NumPy arrays.

Tasks receive Arrow batches of texts.  These helpers find and hash all words of
a batch with a few array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Texts are worked on in groups of about this many bytes, so memory does not grow with a batch.
CHUNK_BYTES = 2 << 20
# Arrow batches are worked on, and their results sent back, in slices of about this many bytes.
SLICE_BYTES = 2 << 20
# Bytes are hashed in blocks of this many, so that the tables of powers stay small.
HASH_BYTES = 1 << 18


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Bytes that belong to words.  UTF-8 bytes of non-ASCII characters are all 0x80 or above.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def column(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def under_plain_names(names: list[str]) -> tuple[list[Column], list[Column]]:
    """These columns as c0, c1, ..., so that no other column clashes with them, and their way back."""
    return [column(c).alias(f"c{i}") for i, c in enumerate(names)], [F.col(f"c{i}").alias(c) for i, c in enumerate(names)]


def text_key(text: Column) -> Column:
    """Stands for the text itself, so that rows can be found again without a unique id."""
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, about SLICE_BYTES at a time."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def add_columns(df: DataFrame, work: Callable[[pa.RecordBatch], list], columns: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that ``work`` makes from its Arrow batches.

    ``columns`` names them as a schema string, in the order of the arrays that
    ``work`` returns.  They take the place of columns of the same name; those in
    ``drop`` are left out and all others pass through.  ``work`` gets a slice of a batch at
    a time, so a task's memory does not grow with the session's batch size."""
    new, names = StructType.fromDDL(columns), df.columns
    kept = [i for i, name in enumerate(names) if name not in {*new.names, *drop}]
    # Columns travel under plain names, since mapInArrow takes a dot for a nested field.
    plain = [f"c{i}" for i in range(len(names) + len(new))]
    fields = [df.schema[i] for i in kept] + [*new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            arrays = [batch.column(i) for i in kept] + work(pa.RecordBatch.from_arrays(batch.columns, names))
            yield pa.RecordBatch.from_arrays(arrays, plain[: len(arrays)])

    schema = StructType([StructField(name, f.dataType, f.nullable) for name, f in zip(plain, fields)])
    return df.toDF(*plain[: len(names)]).mapInArrow(run, schema).toDF(*[f.name for f in fields])


class Words(NamedTuple):
    """Words of consecutive texts: word i is data[starts[i]:ends[i]], and text t
    has the words first[t] to first[t + 1] - 1."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into groups of whole texts: (index of the first text,
    UTF-8 bytes of the group, offsets of its texts in them).  Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])  # a word never spans two texts
    begins[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size + 1, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tuple(tables)


def hash_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which hash_between gives the hash of any span."""
    powers, _ = _powers(1 << max(len(values), 1 << 16).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverse = _powers(1 << max(len(sums) - 1, 1 << 16).bit_length())
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for every span; equal spans hash alike wherever they lie."""
    return hash_between(hash_sums(values), starts, ends)


def _hash_long(data: np.ndarray) -> np.ndarray:
    """What hash_spans gives for the whole of ``data``, a block at a time."""
    total = 0
    for at in range(0, len(data), HASH_BYTES):
        block = BYTE_VALUES[data[at : at + HASH_BYTES]]
        powers, _ = _powers(1 << HASH_BYTES.bit_length())
        total += int((block * powers[: len(block)]).sum()) * pow(_BASE, at, 1 << 64)
    return mix(np.array([(total + len(data)) % (1 << 64)], np.uint64))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of data[start:end] for ordered spans, in blocks so that huge texts need little memory."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + HASH_BYTES, side="right")))
        if ends[to - 1] - base > HASH_BYTES:
            out[at:to] = _hash_long(data[base : ends[at]])
        else:
            values = BYTE_VALUES[data[base : ends[to - 1]]]
            out[at:to] = hash_spans(values, starts[at:to] - base, ends[at:to] - base)
        at = to
    return out


def hash_words(words: Words) -> np.ndarray:
    """64-bit hash of every word."""
    return hash_bytes(words.data, words.starts, words.ends)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """First words of all windows of ``size`` words that lie within one text."""
    total = int(first[-1])
    inside = np.ones(total, bool)
    for back in range(1, size):
        stops = first[1:] - back
        inside[stops[stops >= first[:-1]]] = False
    return np.flatnonzero(inside)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values (len(values) - width + 1 of them)."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def covered(total: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Mask of the positions that lie in any span of ``size`` from ``starts``."""
    change = np.bincount(starts, minlength=total + 1)[: total + 1].astype(np.int64)
    change -= np.bincount(starts + size, minlength=total + 1)[: total + 1]
    return np.cumsum(change[:total]) > 0


def pick_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts with only the bytes that ``keep`` marks."""
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[keep].tobytes()))


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """One list for each of ``lengths``, filled from ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def join_chunks(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def join_words(words: Words, offsets: np.ndarray) -> pa.Array:
    """Each text's words with one space between them.  ``words`` may lack some of the text's words."""
    more = np.zeros(len(words.starts), bool)
    more[:-1] = True
    more[words.first[1:][words.counts() > 0] - 1] = False
    joined = words.data.copy()
    joined[words.ends[more]] = 0x20  # white space, since a word follows
    return pick_bytes(joined, offsets, covered(len(joined), words.starts, words.ends - words.starts + more))
