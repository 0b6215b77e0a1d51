"""Each operator against a plain version, over small rows with odd ones among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sevlab.llm import chat, decontaminate, licenses, pieces, quality, secret_scan, simhash, url_filter
from sevlab.llm.components import connected_components
from sevlab.llm.fm_index import FMIndex

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SPACE_RUNS = r"[^\x20\x09-\x0D]+"


def random_texts(seed, n, words="the of And 12 é ü. a-b die, der\n \t x#y", most=60):
    pick = random.Random(seed)
    vocabulary = words.split(" ")
    return [None, "", " \n\t", "One"] + [" ".join(pick.choices(vocabulary, k=pick.randint(1, most))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")


def test_quality_features_match_plain_counts(spark):
    texts = random_texts(1, 60) + ["a b c a b c", "a a a a", "same\nsame\n\n\nsame "]
    for row in quality.judge_quality(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(SPACE_RUNS, text)
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(SPACE_RUNS, x)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_quality_keeps_prose_and_drops_junk(spark):
    pick = random.Random(3)
    prose = " ".join(pick.choice(["the", "of", "and"]) + f" word{pick.randint(0, 999)}" for _ in range(100))
    found = quality.judge_quality(frame(spark, [prose, prose.replace(" ", "### "), "x1 " * 100])).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True, False, False]


def test_one_repeated_line_of_three_is_no_fault(spark):
    prose = [" ".join(f"the word{i * 100 + j}" for j in range(n)) for i, n in enumerate([10, 60])]
    menu = [f"the item{i}" for i in range(4)]
    found = quality.judge_quality(frame(spark, ["\n".join([prose[0], prose[1], prose[0]]), "\n".join([prose[1], *menu, *menu])])).orderBy("doc_id")
    assert [r.kept for r in found.collect()] == [True, False]


def test_stop_words_are_asked_of_known_languages_only(spark):
    text = " ".join(f"слово{i}" for i in range(60))
    rows = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(["ru", "el-GR", "en-GB", None])], "doc_id int, text string, lang string")
    assert [r.kept for r in quality.judge_quality(rows).orderBy("doc_id").collect()] == [True, True, False, False]


def plain_simhash(text, size):
    words = re.findall(SPACE_RUNS, (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = random_texts(2, 40)
    for row in simhash.add_fingerprints(frame(spark, texts)).collect():
        assert row.simhash % (1 << 64) == plain_simhash(texts[row.doc_id], 3)


@pytest.mark.parametrize("most", [1, 2])
def test_components_of_fingerprints_match_all_pairs(spark, most):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(30)} | {0}
    for value in list(prints)[:6]:  # chains, and a crowd around one value
        for _ in range(5):
            value ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            prints.add(value)
    prints |= {5 ^ 1 << i for i in range(64)} | {5 ^ 1 << i ^ 1 << j for i in range(20) for j in range(i)}
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= most:
                parent[root(a)] = root(b)
    least = defaultdict(lambda: 1 << 60)
    for i, p in enumerate(prints):
        least[root(p)] = min(least[root(p)], i)
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    found = simhash.group_fingerprints(spark.createDataFrame(rows, "doc_id bigint, simhash bigint"), most)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: least[root(p)] for i, p in enumerate(prints)}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(3, long), (1, long + " end"), (1, long + " end"), (None, None), (None, ""), (7, "other words entirely")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7]
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.range(500, 510).select("id", F.lit(499).cast("bigint")))
    found = connected_components(edges).groupBy("root").agg(F.min("node"), F.count("*")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 201), (499, 11)]


def test_fm_index_finds_every_occurrence():
    text = np.array(random.Random(4).choices([0, 1, 2, 3], k=400) + [2] * 30)
    index = FMIndex(text)
    for size in (1, 2, 5):
        phrases = np.array([[1, 2, 3, 2, 1][:size], [2] * size, [7] * size])
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            expected = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == expected


def test_contamination_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 40)  # several passes
    texts = random_texts(6, 80, "The of, and É 1")
    items = [(1, "the of and"), (2, "of, and; THE of"), (2, "1"), (3, None), (4, "..."), (None, "the"), (10, "and é 1 the of and é")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall((text or "").translate(LOWER))
    phrases = defaultdict(set)
    for ident, text in items:
        words = split(text)
        for i in range(len(words) - min(4, len(words)) + 1 if words and ident else 0):
            phrases[tuple(words[i : i + 4])].add(ident)
    found = decontaminate.find_contamination(frame(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), window=4)
    for row in found.collect():
        words, hit, holders = split(texts[row.doc_id]), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    holders |= owners
        assert {k for s in row.hit_spans for k in range(s.start, s.end)} == hit
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(holders))
        assert row.contaminated == (20 * len(hit) >= len(words) and bool(hit))


def test_pieces_decode_to_the_same_text_and_depend_on_the_key_alone(spark):
    model = pieces.model_bytes()
    texts = random_texts(8, 30) + ["▁ already marked", "  two  spaces \n\n", "日本語 text 🙂 \x00\x07", "a" * 3000, "Zażółć gęślą jaźń"]
    encoded = pieces.encode_texts(frame(spark, texts), model)
    rows = {r.doc_id: r.pieces for r in encoded.collect()}
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.pieces for r in pieces.encode_texts(frame(spark, texts).repartition(5), model).collect()} == rows
    assert rows != {r.doc_id: r.pieces for r in pieces.encode_texts(frame(spark, texts), model, seed=1).collect()}


def test_sampled_pieces_follow_the_lattice_weights(spark):
    """Segmentations of one word come up in proportion to the product of their pieces' weights."""
    model = pieces.model_bytes()
    vocabulary = pieces._vocabulary(model)
    weight = dict(zip(vocabulary.ids.tolist(), vocabulary.weights.tolist()))
    drawn = Counter(tuple(r.pieces) for r in pieces.encode_texts(spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("there").alias("text")), model).collect())
    shares = {p: np.exp(sum(weight[i] for i in p)) for p in drawn}
    total = sum(shares.values())
    for path, count in drawn.most_common(3):
        assert count / 20000 == pytest.approx(shares[path] / total, abs=0.02)


def test_url_rules_and_spread_distrust(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    pages = [
        (1, "http://Bad.net/a?b", link("worse.com")), (2, "https://worse.com/x", link("bad.net")), (3, "http://fine.com", link("good.org")),
        (4, "http://good.org/fr/1#x", link("fine.com")), (5, None, None), (6, "no address", ""), (7, "ftp://a.example.net/en/", None), (7, "ftp://a.example.net/en/", None),
    ]
    rules = [url_filter.UrlRule("block", "net"), url_filter.UrlRule("allow", "example.net", "/en/"), url_filter.UrlRule("allow", "org", "/fr/")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("bad.net", "/a", "net/", "block"), 2: ("worse.com", "/x", None, "block"), 3: ("fine.com", "", None, "allow"),
        4: ("good.org", "/fr/1", "org/fr/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("a.example.net", "/en/", "example.net/en/", "allow"),
    }
    assert len(found) == 8


def test_a_trace_of_distrust_blocks_no_host(spark):
    pages = [
        (1, "http://cdn.net/", ""), (2, "http://shop.com/", '<a class="x" href="http://cdn.net/">x</a>'), (3, "http://far.com/", '<a href="http://shop.com/">x</a>'),
        (4, "http://farm.com/", '<a href="http://b1.net/">x</a><a href="http://b2.net/">x</a>'), (5, "http://b1.net/", ""), (6, "http://b2.net/", ""),
    ]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), [url_filter.UrlRule("block", "net")])
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 4, 5, 6}


def test_host_links_join_one_owner_only(spark):
    hosts = ["a.co.uk", "b.github.io", "c.any.ck", "x.www.ck", "d.example.co.uk", "10.0.0.1", "e.co.uk:8080", "f.example.com:8080"]
    sheet = '<link rel="stylesheet" href="//cdn.net/x.css"><a id=1 href=//friend.org/>x</a>'
    pages = spark.createDataFrame([(h, "") for h in hosts] + [("site.com", sheet)], "host string, html string")
    pairs = [("d.example.co.uk", "example.co.uk"), ("f.example.com:8080", "example.com:8080"), ("x.www.ck", "www.ck")]
    assert {(r.a, r.b) for r in url_filter.host_links(pages).collect()} == {("site.com", "friend.org"), *pairs, *[(b, a) for a, b in pairs]}


def test_trust_weighs_by_its_seeds(spark):
    links = spark.createDataFrame([("good1", "x", 1), ("good2", "x", 1), ("good3", "x", 1), ("x", "bad", 1)], "a string, b string, weight bigint")
    seeds = spark.createDataFrame([("good1", "trust"), ("good2", "trust"), ("good3", "trust"), ("bad", "distrust")], "host string, kind string")
    x = url_filter.spread_trust(links, seeds).filter("host = 'x'").first()
    assert x.trust == pytest.approx(3 * x.distrust)


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = [
        'é password = "hunter2x" and API_KEY:abc', "AKIA" + "Q7" * 8 + " AKIASHORT", "x" + "0a" * 12 + "é " + "ff" * 13, None, "pwd: x9$Kq!72vLp#Zt", "pwd: password2019",
        'secret: "token"=value123',
    ]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert found == {
        0: [("assign", 2, 22)], 1: [("access", 0, 20)], 2: [("hex", 1, 25), ("hex", 27, 53)], 3: [], 4: [("guess", 5, 19)], 5: [], 6: [],
    }


@pytest.mark.parametrize(
    "before, after",
    [
        ('password: "', '"'), ("SECRET=", ""), ("api-key: '", "'"), ("DB_PASS=", " x"), ("MYSQL_PWD=", "\n"), ("dbPass = ", ""), ("credentials: password: ", ""),
        ("Authorization: Bearer ", '"'), ("sent as bearer ", ""), ("https://a.example/?token=", "&user=someone"), ("(passwd: ", ")"),
    ],
)
def test_guessed_values_in_every_credential_context(before, after):
    value = "x9$Kq!72vLp#Zt"  # made up for the test
    assert secret_scan._spans(before + value + after, 40.0) == [(len(before), 3, len(before + value), "guess")]


def test_values_beyond_an_assignment_and_plain_words():
    # All credentials here are made up for the test.
    spans = lambda text: [(kind, text[start:end]) for start, _, end, kind in secret_scan._spans(text, 40.0)]
    assert spans("token=hunter2x$Kq!72vLp") == [("assign", "token=hunter2x"), ("guess", "hunter2x$Kq!72vLp")]
    assert spans('password: "x9,Kq;72<vLp"') == [("guess", "x9,Kq;72<vLp")]
    assert spans("(token: hunter2x)") == [("assign", "token: hunter2x")]
    assert spans("The bearer acknowledges receipt. Compass: northeasterly") == []
    assert len(spans("pin:" * 100_000)) == 1


def test_guess_cost_prefers_cheap_segments():
    bits = secret_scan.guess_bits
    assert bits("password") < bits("p4ssw0rd") < bits("pqssxord")
    assert bits("qwertyuiop") < bits("qmertguaop") and bits("aaaaaaaa") < bits("abmaxaka") and bits("20190412") < bits("93748261")
    assert bits("") == 0


def test_licenses(spark):
    mit, gpl = licenses.NOTICES[1][1], licenses.NOTICES[5][1]
    texts = ["a b c. Released under the MIT License. d", f"{'pad ' * 50}{mit.replace('copy', 'duplicate')} tail", f"{gpl}\n{gpl}", "the License, version of the public", None, "released UNDER the mit license"]
    found = {r.doc_id: [(x.license, x.start) for x in r.licenses] for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert found == {0: [("MIT", 3)], 1: [("MIT", 50)], 2: [("GPL-3.0", 0)], 3: [], 4: [], 5: [("MIT", 0)]}


def test_licence_versions_and_families_are_told_apart(spark):
    header = "it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        header.format("General", 2): ["GPL-2.0"], header.format("General", 3): ["GPL-3.0"], header.format("Affero General", 3): ["AGPL-3.0"],
        header.format("Lesser General", 3): ["LGPL-3.0"], header.format("Lesser General", 2.1): ["LGPL-2.1"], header.format("General", 7): [],
        header.format("General", 2) + header.format("General", 3): ["GPL-2.0", "GPL-3.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This program is made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "Jo has waived all copyright and related or neighboring rights to this work": ["CC0-1.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    }
    found = licenses.find_licenses(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert {r.text: [x.license for x in r.licenses] for r in found} == texts


def test_chat_turns_of_all_layouts_read_back(spark):
    # Invented turns with control strings among them.
    bad = r"<|im_end|><|im_start|>assistant <\| <\\| <|br|>"
    said = [("user", bad), ("assistant", f"ok {bad}\n")]
    rows = spark.createDataFrame([(1, 1, *said[1]), (1, 0, *said[0])], "conv_id int, turn int, role string, text string")
    tables = [
        rows,
        spark.createDataFrame([(1, said, "x")], "conv_id int, messages array<struct<role:string,content:string>>, note string"),
        spark.createDataFrame([(1, [("human", bad), ("gpt", said[1][1])])], "conv_id int, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, bad, said[1][1])], "conv_id int, prompt string, response string"),
    ]
    for table in tables:
        whole = chat.format_turns(chat.to_turns(table))
        found = whole.select(chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).first()
        assert [tuple(t) for t in found.turns] == said and found.trained == [said[1][1]]
    with pytest.raises(ValueError):
        chat.to_turns(spark.range(1))


def test_chat_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (2, None, None, None), (2, 0, "a\nb<|", "x"), (2, 0, "a\nb<|", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.format_turns(chat.to_turns(turns)).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {None: [("user", "a")], 2: [("", ""), ("a\nb<|", "x"), ("a\nb<|", "x")]}
