"""Filtering web pages by their URL: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over the URL up
to its query string, whose parameters say how a page was reached, not what it is.
A hit counts if no letter or digit adjoins it.  One strict term rejects a
URL; soft terms, harmless alone, reject it when several different ones occur.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Terms that no wanted page has in its address.
STRICT_TERMS = ("bestporn", "buy-viagra", "camgirl", "camgirls", "camsex", "cheap-viagra", "cumshot", "escorts", "freeporn", "gangbang", "hardcore-sex",
                "hentai", "jackpot-casino", "link-farm", "livesex", "milf", "milfs", "nudes", "online-casino", "payday-loan", "payday-loans", "porn",
                "porno", "pornos", "pornstar", "pornstars", "sexcam", "sexcams", "sexchat", "sexshop", "sextube", "spam-farm", "torrentz", "warez",
                "xvideos", "xxx")
#: Terms that are common in unwanted addresses, but have harmless uses.
SOFT_TERMS = ("adult", "adults", "babes", "bet", "bets", "betting", "bingo", "bonus", "cam", "cams", "casino", "casinos", "cheap", "cialis", "crack",
              "cracked", "dating", "erotic", "erotica", "escort", "fetish", "free", "gambling", "girls", "hookup", "hot", "jackpot", "keygen", "lesbian",
              "live", "loan", "loans", "lottery", "naked", "nude", "payday", "pharmacy", "pills", "poker", "replica", "roulette", "serial", "sex", "sexy",
              "singles", "slot", "slots", "spam", "teen", "teens", "torrent", "torrents", "viagra", "webcam", "webcams", "win", "x")
SOFT_LIMIT = 2
#: Host and path prefix with the verdict for the host and its subdomains.
HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule with its verdict, or NULL.  The list becomes one expression, so keep it short."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, prefix = rule.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) & F.startswith(F.col(path), F.lit("/" + prefix))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            found.add_word(term.lower(), (kind, term.lower()))
    found.make_automaton()
    return found


def count_terms(url: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Strict hits, and different soft terms hit, in the lower-cased URL before its first ``?`` or ``#``."""
    text = re.split("[?#]", url or "", maxsplit=1)[0].lower()
    strict, soft = 0, set()
    if len(automaton):
        for end, (kind, term) in automaton.iter(text):
            start = end - len(term) + 1
            if (start and text[start - 1].isalnum()) or text[end + 1:end + 2].isalnum():
                continue
            if kind == "strict":
                strict += 1
            else:
                soft.add(term)
    return strict, len(soft)


def judge_urls(df: DataFrame, url: str, rules: tuple[tuple[str, str], ...] = HOST_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``strict_hits`` and ``soft_hits``.

    A fitting host rule decides; otherwise the vocabulary does.  NULL, empty and
    relative URLs have an empty host and path and fit no rule; what text they
    have is still checked against the vocabulary.  Columns of ``df`` with these
    names are replaced.
    """

    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        automaton = term_automaton(strict, soft)
        return pd.DataFrame([count_terms(u, automaton) for u in urls], columns=["strict_hits", "soft_hits"])

    named = ("host", "path", "rule", "verdict", "strict_hits", "soft_hits")
    judged = df.withColumn("__url", F.col(url)).drop(*(c for c in named if c != url)).withColumn("__hits", hits("__url"))
    judged = judged.withColumns({"host": url_host("__url"), "path": url_path("__url")}).withColumn("__rule", longest_rule("host", "path", rules))
    rejected = (F.col("__hits.strict_hits") > 0) | (F.col("__hits.soft_hits") >= soft_limit)
    return judged.withColumns({"rule": F.col("__rule.rule"),
                               "verdict": F.coalesce("__rule.verdict", F.when(rejected, "block").otherwise("allow")),
                               "strict_hits": F.col("__hits.strict_hits"), "soft_hits": F.col("__hits.soft_hits")}).drop("__url", "__hits", "__rule")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), "url").drop("url")
