"""All addresses, card and telephone numbers here are made up for the tests."""

import hashlib
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sevlab.llm import jobs
from sevlab.llm.personal_data import find_personal_data, running_sums


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def plain(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def found(spark, texts, **options):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(find_personal_data(frame, **options).collect())
    return [([tuple(s) for s in r.personal_spans], r.safe_text) for r in rows]


def test_job_equals_plain_patterns_on_odd_rows(spark, odd):
    rows = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    expected = set()
    for r in rows:
        spans = plain(r["text"])
        digest = hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        expected.add((r["doc_id"], *(sum(s[0] == kind for s in spans) for kind in PLAIN), digest))
    assert {tuple(r)[:6] for r in jobs.personal_data_found(spark, odd).collect()} == expected


def test_odd_matches(spark):
    texts = [
        None, "", "no data", "😀 é a@b.c_d@e.f x@y@z.example.com. .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 007.0255.1.1 1.1.1.1111111111111",
        "4111 1111-1111 1111 4111111111111112 4111  1111 1111 1111", "+49 (30) 1234-567. +1 +12 +1234567890123456 ++44 20 7946 0958)",
        "a@b.example " * 700, "a" * 2000 + "@", "1" * 2000,
    ]
    assert [spans for spans, _ in found(spark, texts)] == [plain(t) for t in texts]
    assert found(spark, []) == []


def test_very_long_runs(spark):
    texts = ["a" * 500000 + "@", "1" * 500000, "a." * 100000 + "@b" + ".c" * 100000, "+1" + " " * 200000]
    assert [spans for spans, _ in found(spark, texts)] == [[], [], [("email", 0, 400002)], []]


def test_safe_text(spark):
    texts = ["Mail jo@example.org or +49 30 1234567!", "at 10.0.0.1, 300.1.1.1; 4111111111111111", None]
    assert [safe for _, safe in found(spark, texts)] == ["Mail [EMAIL] or [PHONE]!", "at [IP], 300.1.1.1; [CARD]", ""]


def test_words_that_disclose_an_entity(spark):
    """A rare name beside an address gives it away; common words and copied passages don't."""
    near = [f"Report {n} by Zebulon the baker: write to jo@example.org today" for n in "abcd"]
    rest = ["the baker will write today"] * 30 + ["copied Wolfram text for al@example.org"] * 5 + ["Zebulon is not in this one"]
    rows = found(spark, near + rest)
    for text, (spans, safe) in zip(near, rows):
        start = text.index("Zebulon")
        assert ("term", start, start + 7) in spans
        assert "Zebulon" not in safe and "the baker" in safe and "[EMAIL]" in safe
    assert not any(kind == "term" for spans, _ in rows[4:] for kind, *_ in spans)
    assert "by [NAME] the baker" in found(spark, near + rest, remove_bits=0.1)[0][1]


def test_keeps_other_columns(spark):
    frame = spark.createDataFrame([("x", 1, "a@b.example", 5, 6)], "`a.b` string, words int, body string, key int, safe_text int")
    out = find_personal_data(frame, "body")
    assert out.columns == ["a.b", "words", "body", "key", "personal_spans", "safe_text"]
    assert tuple(out.collect()[0])[:4] == ("x", 1, "a@b.example", 5)


def test_running_sums(spark):
    sizes = list(range(1000))
    frame = spark.createDataFrame([(sizes,), ([],)], "sizes array<bigint>")
    out = [r[0] for r in frame.select(running_sums(F.col("sizes"))).collect()]
    assert out == [[k * (k + 1) // 2 for k in sizes], []]
