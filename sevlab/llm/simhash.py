"""SimHash near-dedup: link texts whose 64-bit fingerprints differ in few bits.

Candidates come from the pigeonring principle.  A fingerprint is a ring of
segments; if two differ in at most ``max_bits`` bits, some segment starts a chain
whose first l segments differ in at most l * max_bits / segments bits, for every
l.  Short chains have a budget of zero bits, so they serve as join keys; the
longer ones prune candidates before the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.llm.components import connected_components
from sevlab.session import cut_lineage, join_lookup

SEGMENTS = 8
BITS = 64 // SEGMENTS
# Above this many fingerprints with one join key, links are found through centres, not pairs.
CROWDED = 12
HASH_SEED = 42
BLOCK = 1 << 17


def _one_space(data: np.ndarray, words: W.Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' words with one space between them, and where each word starts and ends there."""
    keep = W.NOT_SPACE[data]
    last = np.zeros(len(words.starts), bool)
    last[words.first[1:][words.counts() > 0] - 1] = True
    gaps = words.ends[~last]
    keep[gaps] = True
    joined = W.LOWER[data]
    joined[gaps] = 0x20
    places = np.cumsum(keep, dtype=np.int64)
    return joined[keep].tobytes(), places[words.starts] - 1, places[words.ends - 1]


def _fingerprints(batch: pa.RecordBatch, text: str, shingle: int) -> list[pa.Array]:
    parts = []
    for _, data, offsets in W.text_chunks(batch.column(text)):
        words = W.find_words(data, offsets)
        joined, starts, ends = _one_space(data, words)
        counts = words.counts()
        # First and last word of each shingle; a shorter text is one shingle.
        n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        owner = np.repeat(np.arange(len(n)), n)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][owner]
        end = np.minimum(begin + shingle, words.first[1:][owner]) - 1
        votes = np.zeros((len(n), 64), np.int64)
        digest = xxhash.xxh64_intdigest
        for at in range(0, len(owner), BLOCK):
            some = slice(at, at + BLOCK)
            spans = zip(starts[begin[some]].tolist(), ends[end[some]].tolist())
            hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
            mine, first = np.unique(owner[some], return_index=True)
            votes[mine] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        packed = np.packbits(votes * 2 > n[:, None], axis=1)
        parts.append(pa.array(packed.reshape(-1).view(">u8").astype(np.uint64).view(np.int64)))
    return [W.join_chunks(parts, pa.int64())]


def add_fingerprints(docs: DataFrame, shingle: int = 3, text_column: str = "text") -> DataFrame:
    """``docs`` with ``simhash``: the bits set in over half of the XXH64 hashes (seed 42) of the
    text's lower-cased (A-Z) word shingles.  A text without words has fingerprint zero."""
    return W.add_columns(docs, lambda b: _fingerprints(b, text_column, shingle), "simhash bigint")


def _turn(value: Column, bits: Column | int, back: bool = False) -> Column:
    """``value`` with its bits turned left by ``bits``, or right if ``back``."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    left, right = (F.lit(64) - bits, bits) if back else (bits, F.lit(64) - bits)
    return F.when(bits == 0, value).otherwise(
        F.call_function("shiftleft", value, left).bitwiseOR(F.call_function("shiftrightunsigned", value, right))
    )


def _top_mask(segments: int) -> int:
    """The first segments' bits, as a signed 64-bit number."""
    mask = ((1 << (BITS * segments)) - 1) << (64 - BITS * segments)
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that join all fingerprints (``simhash``, distinct) within ``max_bits`` (1 or 2) of each other.

    Every edge is a true link.  Where many fingerprints share a join key, not all
    pairs are listed: each is linked through the values one bit away from it, which
    any two fingerprints within two bits have in common.  Such a value has at most
    64 neighbours, so groups stay small and no link is lost."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    exact = -(-SEGMENTS // 2) - 1  # longest chain with a budget below one bit
    ring = prints.select(F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"), "simhash").select(
        "start", _turn(F.col("simhash"), F.col("start") * BITS).alias("turned")
    )
    ring = cut_lineage(ring.withColumn("chain", F.call_function("shiftrightunsigned", F.col("turned"), F.lit(64 - BITS * exact))), "chains")
    varying = F.bit_or("turned").bitwiseXOR(F.bit_and("turned")).alias("varying")
    shared = cut_lineage(ring.groupBy("start", "chain").agg(F.count("*").alias("count"), varying).filter("count > 1"), "shared-chains")
    keyed = cut_lineage(ring.join(shared, ["start", "chain"]), "keyed")
    unturn = lambda c: _turn(F.col(c), F.col("start") * BITS, back=True)

    few = keyed.filter(F.col("count") <= CROWDED).drop("count", "varying")
    pairs = few.join(few.withColumnRenamed("turned", "other"), ["start", "chain"]).filter("turned < other")
    differs = F.col("turned").bitwiseXOR(F.col("other"))
    for length in range(exact + 1, SEGMENTS + 1):
        pairs = pairs.filter(F.bit_count(differs.bitwiseAND(F.lit(_top_mask(length)))) <= length * max_bits // SEGMENTS)
    pairs = pairs.select(unturn("turned").alias("a"), unturn("other").alias("b"))

    # Two fingerprints can only differ in bits that are not the same in all that share their key.
    crowded = keyed.filter(F.col("count") > CROWDED).select(unturn("turned").alias("simhash"), unturn("varying").alias("varying"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i))
    flips = F.concat(F.array(F.lit(0).cast("bigint")), F.filter(bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0))
    centres = crowded.groupBy("simhash").agg(F.bit_or("varying").alias("varying")).select("simhash", F.explode(flips).alias("flip"))
    balls = centres.groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("centre")).agg(F.collect_set("simhash").alias("members"))
    if max_bits == 1:  # of two values one bit apart, each is the other's centre
        balls = balls.filter(F.array_contains("members", F.col("centre")))
        hub = F.col("centre")
    else:
        hub = F.array_min("members")
    stars = balls.filter(F.size("members") > 1).select(hub.alias("a"), F.explode("members").alias("b")).filter("a <> b")
    return pairs.union(stars).distinct()


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (distinct ``simhash`` and other columns) with ``root``, the same for all of a component."""
    prints = cut_lineage(prints, "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("simhash"), max_bits)).withColumnRenamed("node", "simhash")
    return prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))


def group_fingerprints(marked: DataFrame, max_bits: int = 2, id_column: str = "doc_id") -> DataFrame:
    """``marked`` (with ``simhash``) and ``component_id``, the smallest id among all rows reachable
    over links of at most ``max_bits`` differing bits.

    Rows without an id belong to a group but never name it; ``component_id`` is null
    if no row of the group has an id.  Equal fingerprints are merged before any
    comparison, so groups of copies cost nothing."""
    marked = cut_lineage(marked.drop("component_id"), "fingerprints")
    rooted = _rooted(marked.groupBy("simhash").agg(F.min(id_column).alias("least")), max_bits)
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(cut_lineage(rooted.join(names, "root").select("simhash", "component_id"), "groups"), "simhash")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays, and a group without ids keeps one row too.  Texts are not
    shuffled unless more than ``BROADCAST_ROW_LIMIT`` rows go."""
    row, mark = W.new_name(docs, "row"), W.new_name(docs, "simhash")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    marked = cut_lineage(W.add_columns(numbered, lambda b: _fingerprints(b, text_column, shingle), f"{mark} bigint"), "fingerprints")
    ident = F.struct(W.column(id_column).isNull().alias("none"), W.column(id_column).alias("id"), F.col(row).alias("row"))
    slim = marked.select(F.col(mark).alias("simhash"), ident.alias("ident"))
    rooted = _rooted(slim.groupBy("simhash").agg(F.min("ident").alias("first"), F.count("*").alias("rows")), max_bits)
    winners = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    # Only groups of more than one row are looked at again.
    crowds = cut_lineage(rooted.join(winners.filter("rows > 1").select("root", F.col("first.row").alias("stays")), "root").select("simhash", "stays"), "crowds")
    gone = cut_lineage(join_lookup(slim, crowds, ["simhash"], "inner").filter("ident.row <> stays").select(F.col("ident.row").alias(row)), "rows-that-go")
    return join_lookup(marked, gone, [row], "left_anti").select(*map(W.column, docs.columns))
