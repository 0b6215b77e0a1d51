import hashlib
import math
import os

import numpy as np
import pyarrow.parquet as pq

from sevlab.llm import jobs
from sevlab.llm.vector_codes import compress_vectors, hilbert_order, nearest, shortlists


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes and errors of (id, vector) rows, by comparing everything with everything."""
    rows = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    points = np.floor(np.array([v for _, v in rows], np.float64) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    apart = lambda: ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        owner = apart().argmin(axis=2)
        for part in range(parts):
            for entry in np.unique(owner[:, part]):
                mine = points[owner[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    far = apart()
    codes = far.argmin(axis=2).tolist()
    return {i: (codes[n], int(far[n].min(axis=1).sum())) for n, (i, _) in enumerate(rows)}, books


def found(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    coded, books = compress_vectors(frame, **options)
    return {r.vec_id: (r.codes, r.error) for r in coded.collect()}, books


def test_job_equals_a_plain_comparison_on_odd_rows(spark, odd):
    rows = pq.read_table(os.path.join(odd, "embeddings.parquet")).to_pylist()
    expected, books = plain([(r["vec_id"], r["embedding"]) for r in rows])
    by_label = {}
    for r in rows:
        if r["vec_id"] in expected:
            by_label[r["label"]] = by_label.get(r["label"], 0) + expected[r["vec_id"]][1]
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    label = {r["vec_id"]: r["label"] for r in rows}
    out = jobs.vectors_compressed(spark, odd).collect()
    assert {tuple(r) for r in out} == {
        (i, "".join(f"{c:02x}" for c in codes), error, by_label[label[i]], digest) for i, (codes, error) in expected.items()
    }
    assert len(out) == len(expected)


def test_clusters_copies_and_ties(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = centres[draw.integers(0, 6, 700)] + draw.normal(scale=0.02, size=(700, 8))
    vectors[200:450] = vectors[0]  # a third of all rows are copies
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    expected, books = plain(rows, parts=2, entries=8)
    got, codebooks = found(spark, rows, parts=2, entries=8)
    assert got == expected
    assert [b.tolist() for b in codebooks] == books.tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0, 2.0, 3.0]), (8, [0.5, 1.0]), (None, [-0.25, 0.0])]
    got, _ = found(spark, rows, parts=2, entries=2)
    assert sorted(got, key=str) == [1, 8, None]
    assert found(spark, [], parts=2)[0] == {}
    got, _ = found(spark, [(1, [0.1, 0.2, 0.3]), (2, [0.3, 0.2, 0.1])], parts=2)
    assert got == {1: ([0, 0], 0), 2: ([1, 1], 0)}


def test_keeps_other_columns(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0], "a", 7)], "vec_id bigint, embedding array<double>, `label.of` string, error int")
    row = compress_vectors(frame, parts=1)[0].collect()[0]
    assert (row["label.of"], row.error, row.codes) == ("a", 0, [0])


def test_shortlists_hold_every_nearest_entry():
    draw = np.random.default_rng(5)
    points, entries = draw.integers(-50, 50, (512, 3)), draw.integers(-50, 50, (40, 3))
    points = points[hilbert_order(points)]
    owner, _ = nearest(points, entries)
    blocks = points.reshape(-1, 8, 3)
    maybe = shortlists(blocks.min(axis=1), blocks.max(axis=1), entries)
    assert maybe[np.repeat(np.arange(len(blocks)), 8), owner].all()
    assert maybe.mean() < 0.5
