"""URL filters: explicit rules first, then trust and distrust spread over links between hosts.

Hosts whose pages the rules mostly allow are trusted seeds, those whose pages they
mostly block are distrusted ones.  Personalised PageRank carries trust along links
and distrust against them; hosts with more distrust than trust are blocked, unless there is too
little of it to tell.
"""

from __future__ import annotations

import pkgutil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab.llm import words as W
from sevlab.session import cut_lineage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Links that readers follow, not style sheets and the like.
LINK = r"""(?i)<a(?:rea)?\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A to Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _first_rule(rules: list[UrlRule]) -> Column:
    """Struct of the longest fitting rule's text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):  # a later, longer rule is asked first
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix_rules() -> list[str]:
    """Rules of the Public Suffix List (publicsuffix.org); names beyond ASCII also as they stand in addresses."""
    lines = pkgutil.get_data("sevlab.llm", "public_suffix_list.dat").decode().splitlines()
    rules = [line.split()[0] for line in lines if line.strip() and not line.startswith("//")]
    encoded = [".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in rule.split(".")) for rule in rules]
    return sorted({*rules, *encoded})


def _with_one_owner(spark: SparkSession, up: DataFrame) -> DataFrame:
    """The rows of ``up`` whose domain ``b`` is no public suffix, such as co.uk or github.io, and no part of an IP address."""
    rules = _suffix_rules()
    exceptions = [rule[1:] for rule in rules if rule.startswith("!")]
    suffixes = spark.range(1).select(F.explode(F.split(F.lit("\n".join(r for r in rules if "." in r and r[0] != "!")), "\n")).alias("suffix"))
    suffixes = F.broadcast(cut_lineage(suffixes, "suffixes"))  # a list of fixed length
    name = F.regexp_replace("b", ":.*$", "")
    any_label = F.when(~name.isin(exceptions), F.regexp_replace(name, r"^[^.]+", "*"))  # *.ck covers all names right below ck
    named = up.filter(~name.rlike(r"\.[0-9]+$")).withColumns({"_name": name, "_any": any_label})
    for key in ("_name", "_any"):
        named = named.join(suffixes.withColumnRenamed("suffix", key), key, "left_anti")
    return named.select("a", "b")


def host_links(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Links between different hosts (``a`` to ``b``), with their number as ``weight``.

    Every host also has a link to and from its parent domain, down to two labels,
    since both answer to one owner, unless anyone can register names below it.  ``pages`` has the column ``host``."""
    targets = F.regexp_extract_all(F.coalesce(F.col(html_column), F.lit("")), F.lit(LINK), F.lit(1))
    links = pages.select(F.col("host").alias("a"), F.explode(targets).alias("b")).select("a", F.translate("b", CAPITALS, SMALL).alias("b"))
    parent = F.regexp_extract("a", r"^[^.]+\.(.+\..+)$", 1)
    up = pages.select(F.col("host").alias("a")).distinct().select("a", parent.alias("b")).filter("b <> ''")
    up = cut_lineage(_with_one_owner(pages.sparkSession, up), "parents")
    return links.union(up).union(up.select("b", "a")).filter("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.count("*").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either reaches.

    ``seeds``: ``host`` and ``kind`` (trust or distrust).  Each seed gives 1 - ``damping``,
    so both kinds weigh as much as they have seeds.  Each round is one join and one sum over the links; both kinds go
    together, and each round's scores are written to the shared checkpoint folder."""
    ways = links.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "weight").union(
        links.select(F.lit("distrust"), "b", "a", "weight")
    )
    total = ways.groupBy("kind", "host").agg(F.sum("weight").alias("all"))
    ways = cut_lineage(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("all")).alias("share")), "ways")
    given = cut_lineage(seeds.select("kind", "host", F.lit(1 - damping).alias("score")), "seeds")
    scores = given
    for _ in range(rounds):
        moved = ways.join(scores, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
        scores = cut_lineage(moved.union(given).groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], most_distrust: float = 0.5, url_column: str = "url", html_column: str = "html", least_distrust: float = 0.15
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and ``verdict``: allow or block.

    The longest fitting rule decides.  For other pages the host does: it is blocked if
    distrust makes up over ``most_distrust`` of its trust and distrust and comes to
    ``least_distrust``, by default what one distrusted seed gives: a single link to such
    a seed passes on less.  Hosts that neither reaches, and pages without a host, are allowed.  New columns replace those
    of the same name; repeated rows get equal verdicts."""
    new = ["host", "path", "rule", "verdict"]
    others, back = W.under_plain_names([c for c in pages.columns if c not in new])
    url, html = W.column(url_column), W.column(html_column)
    located = pages.select(*others, html.alias("html"), url_host(url).alias("host"), url_path(url).alias("path")).withColumn("_found", _first_rule(rules))
    counts = cut_lineage(
        located.filter("host <> ''").groupBy("host").agg(F.count_if(F.col("_found.verdict") == "allow").alias("good"), F.count_if(F.col("_found.verdict") == "block").alias("bad"), F.count("*").alias("n")),
        "host-counts",
    )
    votes = counts.select("host", F.when((F.col("good") > F.col("bad")), "trust").when(F.col("bad") * 2 > F.col("n"), "distrust").alias("kind")).filter("kind is not null")
    scores = spread_trust(host_links(located, "html"), votes)
    doubted = (F.col("distrust") >= least_distrust) & (F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")))
    blocked = scores.filter(doubted).select("host", F.lit("block").alias("_spread"))
    blocked = cut_lineage(blocked.join(counts.select("host"), "host", "left_semi"), "blocked-hosts")
    judged = located.join(blocked, "host", "left")
    return judged.select(
        *back, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), F.col("_spread"), F.lit("allow")).alias("verdict"),
    )
