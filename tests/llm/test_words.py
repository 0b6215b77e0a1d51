"""Texts are worked on a little at a time, so tasks need little memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from sevlab.llm import words as W


def test_hashing_many_words_needs_little_memory():
    data = np.tile(np.frombuffer(b"word ", np.uint8), 400_000)
    words = W.find_words(data, np.array([0, len(data)]))
    W._powers.cache_clear()
    tracemalloc.start()
    hashes = W.hash_words(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 400_000 and len(set(hashes.tolist())) == 1
    assert peak < 32 << 20


def test_large_batches_are_worked_on_in_slices(spark):
    docs = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat('text ', 1000) as text")
    out = W.add_columns(docs, lambda b: [pa.array([b.num_rows] * b.num_rows)], "n bigint").collect()
    assert [r.id for r in out] == list(range(2000))
    assert max(r.n for r in out) * 5000 <= W.SLICE_BYTES
