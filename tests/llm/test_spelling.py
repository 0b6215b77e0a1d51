import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from sevlab.llm import jobs, spelling

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_counts(rows, slips=False):
    counts = Counter()
    for ident, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{ident}:{word}".encode())
            if slips and h % 97 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def plain_groups(counts):
    """By blanking or dropping each letter of each word in turn."""
    alike, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            alike[word[:i] + "*" + word[i + 1 :]].add(word)
            if (short := word[:i] + word[i + 1 :]) in counts:
                near[word].add(short)
                near[short].add(word)
    for group in alike.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def grouped(spark, counts):
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = spelling.group_spellings(frame).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(rows) == len(counts)
    return {tuple(r) for r in rows}


def test_job_equals_a_plain_comparison_on_odd_rows(spark, odd):
    rows = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    expected = plain_groups(plain_counts([(r["doc_id"], r["text"]) for r in rows], slips=True))
    assert {tuple(r) for r in jobs.spelling_variants(spark, odd).collect()} == expected


def test_dense_words_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 16)
    pick = random.Random(11)
    words = {"".join(pick.choices("abcé", k=pick.choice((5, 6, 7)))) for _ in range(900)}
    counts = {w: pick.randint(3, 60) for w in sorted(words)}
    assert grouped(spark, counts) == plain_groups(counts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"a" * k: 3 * 2 ** (k - 5) for k in range(5, 25)}
    assert grouped(spark, counts) == plain_groups(counts)
    assert {r[2] for r in grouped(spark, counts)} == {"a" * 24}


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "Straße straße STRASSE 12"), (None, "straße_Straßen"), (4, "É" * 3000), (5, "straßen straßen"), (5, "straßen straßen")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, `n.word` int")
    counts = {r.word: r.n for r in spelling.count_words(frame).collect()}
    assert counts == plain_counts(rows) == {"straße": 3, "straßen": 5}
    assert grouped(spark, {}) == set()
    assert grouped(spark, {"única": 3}) == {("única", None, "única", 3, 0, None)}
