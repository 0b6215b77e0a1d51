"""Personal data: find addresses and numbers that name a person, and the words that give them away.

Patterns find e-mail and network addresses, payment cards and telephone numbers.  Hiding those is not
enough if a word beside them appears hardly anywhere else: whoever reads it knows whose address was there.
Counts over the whole corpus tell how much each word discloses.  With p(entity | word) the share of
the word's uses that stand next to the entity, its pointwise mutual information with the
entity comes to within -log2 p(entity | word) bits of naming it.  Few bits left, and the word is removed;
some more, and it is generalised.

Everything runs as SQL functions, without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.session import BROADCAST_ROW_LIMIT, cut_lineage, join_lookup


class Kind(NamedTuple):
    """``hint`` is a pattern that is quick to search and found in every text with a match.  Patterns never
    go back over what they took, so long runs of letters or digits take time in proportion."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right is doubled, and the sum ends in 0."""

    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 0, twice).otherwise(digit)

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match begins where a run of its characters does, or where the match before it ended.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"
KINDS = (
    Kind("email", "@", _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind(
        "card", "[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++",
        lambda v: F.when(F.length(_digits(v)).between(13, 19), passes_luhn(_digits(v))).otherwise(False),
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
)

WORD = r"[\p{L}\p{N}]{3,}"
# Characters on either side of an entity that count as next to it.
REACH = 80
# Sums are taken in steps of so many, so that texts with very many matches stay quick.
STEP = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def running_sums(sizes: Column) -> Column:
    """For each item of an array of numbers, the sum of all up to it."""
    total = lambda items: F.aggregate(items, F.lit(0).cast("bigint"), lambda a, b: a + b)
    last = F.floor((F.size(sizes) - 1) / STEP).cast("int")
    steps = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda k: total(F.slice(sizes, k * STEP + 1, F.lit(STEP))))

    def sums(steps: Column) -> Column:
        before = F.transform(steps, lambda _, k: total(F.slice(steps, F.lit(1), k)))
        within = lambda i: total(F.slice(sizes, i - i % STEP + 1, i % STEP + 1))
        return _let(before, lambda b: F.transform(sizes, lambda _, i: F.get(b, F.floor(i / STEP).cast("int")) + within(i)))

    return _let(steps, sums)


def _cut(text: Column, pattern: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a text's matches (``found``) and what lies around them (``gaps``, one more)."""
    return _let(F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")), body)


def _spans(text: Column, kind: str, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Kind, start and end of the valid matches, in code points."""

    def spans(cut: Column) -> Column:
        sizes = F.transform(cut["found"], lambda value, i: (F.length(F.get(cut["gaps"], i)) + F.length(value)).cast("bigint"))
        span = lambda end, value: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), valid(value).alias("valid"))
        placed = _let(running_sums(sizes), lambda ends: F.zip_with(ends, cut["found"], span))
        return F.transform(F.filter(placed, lambda s: s["valid"]), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return _cut(text, pattern, spans)


def _around(text: Column, kind: Kind) -> Column:
    """For each valid match its ``entity`` and the text next to it."""
    edge = lambda gap, side, word: F.when(F.length(gap) > REACH, F.regexp_replace(side(gap, F.lit(REACH)), word, "")).otherwise(gap)

    def mentions(cut: Column) -> Column:
        before = lambda i: edge(F.get(cut["gaps"], i), F.right, r"^[\p{L}\p{N}]+")
        after = lambda i: edge(F.get(cut["gaps"], i + 1), F.left, r"[\p{L}\p{N}]+$")
        name = lambda v: F.concat(F.lit(f"{kind.name}:"), _digits(v) if kind.name in ("card", "phone") else F.lower(v))
        one = lambda v, i: F.struct(F.xxhash64(name(v)).alias("entity"), F.lower(F.concat_ws(" ", before(i), after(i))).alias("context"), kind.valid(v).alias("valid"))
        return F.filter(F.transform(cut["found"], one), lambda m: m["valid"])

    return _cut(text, F.lit(kind.pattern), mentions)


def _replaced(text: Column, pattern: Column, put: Callable[[Column], Column]) -> Column:
    part = lambda gap, value: F.concat(gap, F.when(value.isNotNull(), put(value)).otherwise(""))
    return _cut(text, pattern, lambda cut: F.array_join(F.zip_with(cut["gaps"], cut["found"], part), ""))


def _hidden(kind: Kind) -> Callable[[Column], Column]:
    """A function that puts the kind's name in place of its matches in a text."""
    put = lambda value: F.when(kind.valid(value), f"[{kind.name.upper()}]").otherwise(value)
    return lambda text: F.when(text.rlike(kind.hint), _replaced(text, F.lit(kind.pattern), put)).otherwise(text)


def revealing_words(texts: DataFrame, remove_bits: float = 1.0, generalise_bits: float = 3.0, least_contexts: int = 3) -> DataFrame:
    """For each text of ``texts`` (``text``) that has any: ``key`` and its ``words`` (``word``, ``remove``) that disclose an entity in it.

    A word counts once in each context of an entity: the ``REACH`` characters before and after.  It discloses
    the entity if it stands there in ``least_contexts`` different contexts or more, and the entity is known from the word
    to within ``generalise_bits``; to within ``remove_bits``, ``remove`` is true."""
    empty = F.array().cast("array<struct<entity:bigint,context:string,valid:boolean>>")
    found = F.concat(*[F.when(F.col("text").rlike(k.hint), _around(F.col("text"), k)).otherwise(empty) for k in KINDS])
    mentions = cut_lineage(texts.select(W.text_key(F.col("text")).alias("key"), F.explode(found).alias("m")).select("key", "m.entity", "m.context"), "mentions")
    words = F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), F.lit(0)))).alias("word")
    # Copies of one context are merged first, so a much-copied passage is no evidence.
    contexts = mentions.groupBy("entity", "context").agg(F.count("*").alias("n")).select("entity", "n", words)
    beside = contexts.groupBy("entity", "word").agg(F.sum("n").alias("beside"), F.count("*").alias("contexts"))
    beside = cut_lineage(beside.filter(F.col("contexts") >= least_contexts), "words-beside")

    candidates = cut_lineage(beside.select("word").distinct(), "candidate-words")
    n = candidates.count()
    uses = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word")) if n else candidates
    if n <= BROADCAST_ROW_LIMIT:  # else all words are counted before they meet the candidates
        uses = uses.join(F.broadcast(candidates), "word", "left_semi")
    uses = uses.groupBy("word").agg(F.count("*").alias("uses"))
    left = -F.log2(F.least(F.col("beside") / F.col("uses"), F.lit(1.0)))
    disclosing = beside.join(uses, "word").withColumn("bits", left).filter(F.col("bits") <= generalise_bits)
    disclosing = cut_lineage(disclosing.select("entity", "word", (F.col("bits") <= remove_bits).alias("remove")), "disclosing-words")
    held = join_lookup(mentions.select("key", "entity").distinct(), disclosing, ["entity"], "inner")
    return held.groupBy("key", "word").agg(F.max("remove").alias("remove")).groupBy("key").agg(F.collect_list(F.struct("word", "remove")).alias("words"))


def find_personal_data(docs: DataFrame, text_column: str = "text", remove_bits: float = 1.0, generalise_bits: float = 3.0, least_contexts: int = 3) -> DataFrame:
    """``docs`` with ``personal_spans`` and ``safe_text``, in place of columns of these names.

    Spans have kind, start and end (exclusive, in code points), sorted by kind (email, ip, card, phone, term), then start.  A
    term is a word that discloses an entity of the same text (see ``revealing_words``); terms may lie inside
    other spans.  In ``safe_text`` found data is replaced by its kind in brackets, removed terms are gone, and
    generalised ones are replaced by NUMBER, NAME (capitalised) or WORD in brackets.  A null text counts as empty.
    Rows with equal texts get equal results; ids are not needed."""
    value = F.coalesce(W.column(text_column), F.lit(""))
    terms = cut_lineage(revealing_words(docs.select(value.alias("text")), remove_bits, generalise_bits, least_contexts), "terms-by-text")
    total = terms.agg(F.sum(F.size("words"))).first()[0] or 0
    others, back = W.under_plain_names([c for c in docs.columns if c not in ("personal_spans", "safe_text")])
    row = docs.select(*others, value.alias("text"))
    if total:
        row = join_lookup(row.withColumn("key", W.text_key(F.col("text"))), terms, ["key"], lookup_rows=total)
    else:
        row = row.withColumn("words", F.lit(None).cast("array<struct<word:string,remove:boolean>>"))

    def pattern(remove: bool | None = None) -> Column:
        some = F.col("words") if remove is None else F.filter("words", lambda w: w["remove"] == remove)
        # Without words it matches nowhere.
        listed = F.array_join(F.array_append(F.transform(some, lambda w: w["word"]), F.lit("(?!)")), "|")
        return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), listed, F.lit(r")(?![\p{L}\p{N}])"))

    text, none = F.col("text"), F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    spans = [F.when(text.rlike(k.hint), _spans(text, k.name, F.lit(k.pattern), k.valid)).otherwise(none) for k in KINDS]
    spans.append(F.when(F.col("words").isNotNull(), _spans(text, "term", pattern(), lambda v: F.lit(True))).otherwise(none))

    safe = text
    for k in KINDS:
        safe = _let(safe, _hidden(k))
    broader = lambda v: F.when(v.rlike("^[0-9]+$"), "[NUMBER]").when(v.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    without = lambda t: _replaced(_replaced(t, pattern(True), lambda v: F.lit("")), pattern(False), broader)
    safe = F.when(F.col("words").isNotNull(), _let(safe, without)).otherwise(safe)

    return row.select("*", F.concat(*spans).alias("personal_spans"), safe.alias("safe_text")).select(*back, "personal_spans", "safe_text")
