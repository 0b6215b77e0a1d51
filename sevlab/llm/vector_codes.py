"""Vector compression: replace each part of a vector by the number of its nearest codebook entry.

The parts are sorted along a Hilbert curve, so neighbours in the order are close in space, and cut
into flat blocks that carry their bounding box and sum.  In each round the box tells which entries can
be nearest to any point of the block.  Only those are compared with its points, in exact integers; if one
is left, the block counts through its sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.session import cut_lineage

BLOCK = 64
GRID_BITS = 4  # cells along each axis of the curve: 2 ** GRID_BITS

Codebooks = list[np.ndarray]  # for each part: entries x components


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The points' order along a Hilbert curve through a grid over their bounding box."""
    low, span = points.min(axis=0), np.ptp(points, axis=0)
    cells = ((points - low) * ((1 << GRID_BITS) - 1) // np.maximum(span, 1)).astype(np.uint8).T.copy()
    # From the coarsest bit down, turn each cell's axes as the curve does inside it.
    for bit in range(GRID_BITS - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in cells:
            set_here = axis >> bit & 1 == 1
            swapped = np.where(set_here, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(set_here, below, swapped)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    flip = np.zeros_like(cells[0])
    for bit in range(GRID_BITS - 1, 0, -1):
        flip ^= np.where(cells[-1] >> bit & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    cells ^= flip
    planes = np.concatenate([cells >> bit & 1 for bit in range(GRID_BITS - 1, -1, -1)])
    keys = np.packbits(planes, axis=0).T.copy()
    return np.argsort(keys.view(f"S{keys.shape[1]}").reshape(-1), kind="stable")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Mask (boxes x entries) of the entries that may be nearest to some point of the box.

    An entry is out if everywhere in the box it is farther than the one nearest to the centre."""
    norms = (entries * entries).sum(axis=1)
    best = (norms - (low + high) @ entries.T).argmin(axis=1)
    maybe = np.empty((len(low), len(entries)), bool)
    for box, least in enumerate(best):
        away = entries - entries[least]
        # The greatest lead of each entry over the best one, taken at a corner of the box.
        lead = np.maximum(away, 0) @ high[box] + np.minimum(away, 0) @ low[box]
        maybe[box] = norms[least] - norms + 2 * lead >= 0
    return maybe


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties going to the first, and its squared distance."""
    gaps = (entries * entries).sum(axis=1) - 2 * (points @ entries.T)
    found = gaps.argmin(axis=1)
    return found, gaps[np.arange(len(points)), found] + (points * points).sum(axis=1)


def _number_type(points: np.ndarray, *others: np.ndarray) -> type:
    """Doubles hold all integers below 2 ** 53 exactly and multiply faster."""
    top = max((int(np.abs(x).max(initial=0)) for x in (points, *others)), default=0)
    most = 4 * points.shape[1] * top * top
    if most >= 1 << 63:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return np.float64 if most < 1 << 53 else np.int64


def _split(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, parts, axis=1)


def _vectors(column: pa.Array, scale: int) -> np.ndarray:
    """Rows of integers floor(scale * x)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * scale)
    if np.abs(scaled).max(initial=0) >= 1 << 31:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return scaled.astype(np.int64).reshape(len(column), -1)


def _to_blocks(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        for part, points in enumerate(_split(_vectors(batch.column(0), scale), parts)):
            points = points[hilbert_order(points)]
            cuts = np.arange(0, len(points), BLOCK)
            boxes = [f.reduceat(points, cuts, axis=0) for f in (np.minimum, np.maximum, np.add)]
            sizes = np.diff(np.append(cuts, len(points)))
            lists = [W.list_array(np.full(len(cuts), points.shape[1]), pa.array(x.reshape(-1))) for x in boxes]
            lists.append(W.list_array(sizes * points.shape[1], pa.array(points.reshape(-1))))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cuts), part, np.int32)), *lists], ["part", "low", "high", "total", "points"])


def _sum_by_entry(batches: Iterator[pa.RecordBatch], codebooks: Codebooks) -> Iterator[pa.RecordBatch]:
    """For each part and entry: the number and the sum of the points nearest to it in these blocks."""
    counts = [np.zeros(len(c), np.int64) for c in codebooks]
    totals = [np.zeros(c.shape, np.int64) for c in codebooks]
    for batch in batches:
        numbers = batch.column("part").to_numpy()
        for part in np.unique(numbers):
            rows = batch.filter(pa.array(numbers == part))
            width = codebooks[part].shape[1]
            low, high, total, points = (rows.column(c).flatten().to_numpy().reshape(-1, width) for c in ("low", "high", "total", "points"))
            kind = _number_type(points, codebooks[part])
            entries = codebooks[part].astype(kind)
            maybe = shortlists(low.astype(kind), high.astype(kind), entries)
            sizes = rows.column("points").value_lengths().to_numpy() // width
            starts = np.cumsum(sizes) - sizes
            settled = maybe.sum(axis=1) == 1
            owner = maybe.argmax(axis=1)[settled]
            np.add.at(counts[part], owner, sizes[settled])
            np.add.at(totals[part], owner, total[settled])
            for block in np.flatnonzero(~settled):
                some = points[starts[block] : starts[block] + sizes[block]]
                listed = np.flatnonzero(maybe[block])
                found = listed[nearest(some.astype(kind), entries[listed])[0]]
                np.add.at(counts[part], found, 1)
                np.add.at(totals[part], found, some)
    for part, (count, total) in enumerate(zip(counts, totals, strict=True)):
        used = np.flatnonzero(count)
        sums = W.list_array(np.full(len(used), total.shape[1]), pa.array(total[used].reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(count[used]), sums], ["part", "entry", "count", "total"])


def _encode(batch: pa.RecordBatch, column: str, codebooks: Codebooks, scale: int) -> list[pa.Array]:
    n = batch.num_rows
    codes, errors = np.zeros((n, len(codebooks)), np.int32), np.zeros(n, np.int64)
    for part, points in enumerate(_split(_vectors(batch.column(column), scale), len(codebooks)) if n else []):
        order = hilbert_order(points)
        cuts = np.arange(0, n, BLOCK)
        kind = _number_type(points, codebooks[part])
        points, entries = points[order].astype(kind), codebooks[part].astype(kind)
        maybe = shortlists(np.minimum.reduceat(points, cuts, axis=0), np.maximum.reduceat(points, cuts, axis=0), entries)
        for cut, mask in zip(cuts, maybe, strict=True):
            rows, listed = order[cut : cut + BLOCK], np.flatnonzero(mask)
            found, far = nearest(points[cut : cut + BLOCK], entries[listed])
            codes[rows, part] = listed[found]
            errors[rows] += far.astype(np.int64)
    return [W.list_array(np.full(n, len(codebooks)), pa.array(codes.reshape(-1))), pa.array(errors)]


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & whole


def compress_vectors(
    table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """``table`` with ``codes`` (an entry number for each part) and ``error`` (squared distance), and the codebooks.

    Components become integers floor(``scale`` * x), and vectors are cut into ``parts`` consecutive parts, the
    first ones longer by one if the length isn't a multiple.  Codebooks start with the vectors of the
    ``entries`` smallest ids.  In each round every entry becomes the rounded-down mean of the parts nearest to it, ties going
    to the lower number; entries without any stay.

    Rows whose vector is null, empty or holds null or non-finite components are left out, as are vectors of
    another length than the one with the smallest id.  Rows without an id are coded, but come last as
    first entries.  Columns named ``codes`` or ``error`` are replaced.  An empty table gives no rows and empty
    codebooks.  Vectors are never shuffled; only each task's sums are."""
    vector = W.column(vector_column)
    usable = table.filter(_usable(vector))
    ident = W.column(id_column)
    smallest = lambda rows: [r.v for r in rows.select(vector.alias("v")).orderBy(ident.asc_nulls_last(), vector).limit(entries).collect()]
    first = smallest(usable)
    length = len(first[0]) if first else parts
    usable = usable.filter(F.size(vector) == length)
    if any(len(v) != length for v in first):
        first = smallest(usable)
    codebooks = _split(np.floor(np.array(first, np.float64).reshape(-1, length) * scale).astype(np.int64), parts)

    if first:
        schema = "part int, low array<bigint>, high array<bigint>, total array<bigint>, points array<bigint>"
        blocks = cut_lineage(usable.select(vector.alias("v")).mapInArrow(lambda b: _to_blocks(b, parts, scale), schema), "vector-blocks")
        width = codebooks[0].shape[1]
    for _ in range(rounds if first else 0):
        sums = blocks.mapInArrow(lambda b, c=codebooks: _sum_by_entry(b, c), "part int, entry int, count bigint, total array<bigint>")
        means = sums.groupBy("part", "entry").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
        codebooks = [c.copy() for c in codebooks]
        for row in means.collect():  # at most parts * entries rows
            codebooks[row.part][row.entry] = [t // row["count"] for t in row.total if t is not None]
    coded = W.add_columns(usable, lambda b: _encode(b, vector_column, codebooks, scale), "codes array<int>, error bigint")
    return coded, codebooks
