import random

import pytest

from sevlab.llm import passages
from sevlab.llm.suffix_automaton import SuffixAutomaton


def test_automaton_matches_lengths_of_a_plain_search():
    pick = random.Random(1)
    for letters in (2, 3, 8):
        automaton, added = SuffixAutomaton(), []
        for _ in range(12):
            words = pick.choices(range(letters), k=pick.randint(1, 25))
            known = lambda part: any(part == s[i : i + len(part)] for s in added for i in range(len(s) - len(part) + 1))
            expected = [max(n for n in range(end + 1) if n == 0 or known(words[end - n : end])) for end in range(1, len(words) + 1)]
            assert list(automaton.match_lengths(words)) == expected
            automaton.add(words)
            added.append(words)


def expected(rows, window):
    first, out = {}, []
    order = lambda ident, at: (ident is not None, ident or 0, at)
    for ident, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, order(ident, i)), order(ident, i))
    for ident, text in rows:
        words = (text or "").split()
        gone = {k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < order(ident, i) for k in range(i, i + window)}
        out.append((ident, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, crowded", [(4, 1000), (12, 1000), (12, 1)])
def test_matches_a_plain_search(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    pick = random.Random(window)
    base = [pick.choice("a b c d e f g h É".split()) + str(pick.randint(0, 3)) for _ in range(300)]
    rows = [(None, " ".join(base[:30])), (500, None), (501, ""), (502, "x " * 40), (503, "x " * 25 + "y"), (504, " ".join(base))]
    for ident in range(60):
        words = []
        for _ in range(pick.randint(1, 4)):  # stretches of the base text, some with a changed word
            at = pick.randint(0, 280)
            words += base[at : at + pick.randint(1, 40)]
            words[pick.randrange(len(words))] = pick.choice(["new", "A1", "other"])
        rows.append((ident, "\n ".join(words)))
    rows += rows[-2:]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in passages.remove_repeated_passages(frame, window).collect()]
    assert sorted(found, key=str) == expected(rows, window)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string, n_words int")).count() == 0
