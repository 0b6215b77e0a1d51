import random
from collections import defaultdict

from sevlab.llm import line_dedup
from sevlab.llm.line_dedup import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(rows, least):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    seen = defaultdict(set)
    for ident, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(ident)
    out = []
    for ident, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(seen[key(x)]) < least]
        out.append((ident, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(spark, rows, least):
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    return sorted(map(tuple, drop_shared_lines(frame, least).collect()), key=str)


def test_matches_a_plain_count_over_random_documents(spark):
    pick = random.Random(7)
    lines = ["Menu", " menu\t", "Écran", "écran", "", "  ", "x\r", "long line " * 30, "a b", "a  b", "last"]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(1, 6)))) for i in range(120)]
    for least in (2, 25, 60):
        assert found(spark, rows, least) == expected(rows, least)


def test_a_list_too_long_to_send_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SENT", 0)
    rows = [(1, "a\nb"), (2, "A\nc"), (None, "a"), (None, "b\n\nd"), (3, None), (4, "a\nb"), (4, "a\nb")]
    for least in (2, 3):
        assert found(spark, rows, least) == expected(rows, least)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a\n"), (3, "a\n"), (None, "a"), (None, "A\n\nb"), (4, "\n\n"), (5, "b\na")]
    assert found(spark, rows, 3) == expected(rows, 3)
    assert found(spark, [], 3) == []


def test_keeps_other_columns_and_replaces_its_own(spark):
    frame = spark.createDataFrame([("x", 5, "a\nb", 1), ("y", 6, "a", 2)], "key string, n_lines int, text string, doc_id bigint")
    out = drop_shared_lines(frame, 2)
    assert out.columns == ["key", "text", "doc_id", "n_lines", "n_dropped"]
    assert sorted(map(tuple, out.collect())) == [("x", "b", 1, 2, 1), ("y", "", 2, 1, 1)]
