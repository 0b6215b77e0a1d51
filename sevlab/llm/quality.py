"""Quality rules: judge texts by a table of thresholds, compiled into one projection.

All features and the verdict are Spark SQL expressions over the text column, so
nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlab.llm import words as W

# Frequent function words of these languages: English, German, French and Spanish.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that it was for on are as with he be at by this had not but from or have an they which "
    "der die das und ist in zu den von mit sich des auf für nicht ein eine dem im "
    "le la les de et un une est que dans pour du en sur au avec il ne se pas "
    "el los las y del una por con para su al lo como más o"
).split()


class Rule(NamedTuple):
    """Texts pass when ``measure``, an SQL expression over the features, lies within the limits.

    Texts that do not meet the condition ``applies`` pass as well."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    applies: str = "true"


BASE_RULES = (
    Rule("words", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words / n_words", most=0.5),
)
RULES = (
    Rule("word_length", "word_chars / n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols / n_words", most=0.2),
    Rule("stop_words", "n_stop_words / n_words", least=0.04, applies="_has_stop_words"),
    # In three lines or fewer, a single repeated one would exceed the share.
    Rule("repeated_lines", "n_dup_lines / n_full_lines", most=0.3, applies="n_full_lines > 3"),
)

SPACE = r"[\x20\x09-\x0D]"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_full_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words within windows of three words that occur at least twice."""
    windows = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
        twice = F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
        return _let(twice, lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(1)))), covered))


def text_features(text: Column) -> Column:
    """Struct of the counts in FEATURES; words are runs of anything but white space."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_full_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*[values[name].cast("bigint").alias(name) for name in FEATURES])

    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: _let(lines, lambda x: counts(w, x)))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for all rules.  A ratio without a denominator counts as zero."""
    verdict = F.lit(True)
    for rule in rules:
        over, _, under = rule.measure.partition(" / ")
        value = F.when(F.expr(under) == 0, F.lit(0.0)).otherwise(F.expr(over) / F.expr(under)) if under else F.expr(over)
        spared = ~F.expr(rule.applies)
        if rule.least is not None:
            verdict = verdict & (spared | (value >= rule.least))
        if rule.most is not None:
            verdict = verdict & (spared | (value <= rule.most))
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` with the features of each text, ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules and all others.  A null or empty
    text has no words and fails.  Stop words are known for English, German, French and
    Spanish; texts that ``lang_column`` (a code such as en or en-GB) gives another
    language need none.  Without that column or a code, all texts need them.  New columns replace those of the same name;
    every row is judged alone, so repeated rows get equal verdicts."""
    new = [*FEATURES, "base_failed", "kept"]
    others, back = W.under_plain_names([c for c in docs.columns if c not in new])
    code = F.lower(F.regexp_extract(W.column(lang_column), "^[A-Za-z]*", 0)) if lang_column in docs.columns and lang_column not in new else F.lit("")
    known = F.coalesce(code.isin("", *LANGUAGES), F.lit(True))
    features = docs.select(*others, text_features(W.column(text_column)).alias("features"), known.alias("_has_stop_words"))
    flat = features.select("*", *[F.col(f"features.{name}").alias(name) for name in FEATURES])
    judged = flat.select("*", (~passes(base_rules)).alias("base_failed"), passes((*base_rules, *rules)).alias("kept"))
    return judged.select(*back, *new)
