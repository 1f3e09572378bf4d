"""URL filter: pattern rules found through their rarest literal token.

A rule is a regular expression over ``host + path`` plus the literal tokens that every matching URL
must contain. The rules are indexed under the token that is rarest among the URLs at hand; a URL's
tokens fetch its candidate rules, and only those run their expression.
"""

from __future__ import annotations

import re
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, only_columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``tokens``: runs of a-z and 0-9 that stand between other characters in every match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule written ``host/path``: the host with its subdomains, and paths with that start."""
    host, slash, rest = name.partition("/")
    path = slash + rest
    bounded = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", path)
    return UrlRule(name, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path or '/')}",
                   tuple(re.findall(r"[a-z0-9]+", host)) + tuple(bounded), True)


def topic_rule(words: str, unless: str = "") -> UrlRule:
    """Block hosts that hold all the words, in any order and position, and paths with them as one segment.

    A host that also holds a word of ``unless`` is allowed; such ambiguous words say nothing in a path. The
    last segment counts in lower case only: encyclopedias write the titles of their articles with a capital.
    """
    parts = tuple(words.split())

    def held(options: str) -> str:
        return rf"[^/]*(?<![a-z0-9])(?:{options})(?![a-z0-9])"
    pattern = "^" + "".join(f"(?={held(word)})" for word in parts)
    if unless:
        pattern += f"(?!{held('|'.join(unless.split()))})"
    else:
        segment = "|".join("[-_]".join(order) for order in permutations(parts))
        pattern += rf"|/(?:(?i:{segment})/|(?:{segment})(?:\.[a-z]+)?$)"
    return UrlRule("-".join(parts), "block", pattern, parts)


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)
# Words of hosts that inform about a topic or guard against it.
INFORMING = ("ac anti blocker care checker college edu education filter gov health help literacy "
             "prevention report research school stop therapy university")
# Words that state a topic by themselves or together, and words that do so unless the host informs about it.
TOPICS = {
    "advertising": (("ads", "adserver", "adservers", "adservice", "adclick", "adtrack", "popads", "popunder", "ad server",
                     "ad click", "ad track", "ad tracker", "banner click", "banner track", "click track"),
                    ("advert", "adverts", "advertising", "clicktracker")),
    "gambling": (("casino", "casinos", "poker", "roulette", "blackjack", "jackpot", "jackpots", "betting", "bets",
                  "sportsbook", "bookmaker", "bookmakers", "free bet", "live bet", "online bet", "sports bet", "bet win",
                  "free slots", "online slots", "slots win"), ("gambling", "gamble")),
    "adult": (("porn", "porno", "xxx", "hentai", "camgirls", "sexcams", "sex cams", "sex chat", "sex videos", "adult cams",
               "adult chat", "adult dating", "adult videos"), ("adult", "erotic", "escorts", "nude", "sex")),
    "pharmacy": (("viagra", "cialis", "levitra", "cheap pills", "buy pills", "diet pills", "cheap meds", "buy meds",
                  "online meds", "online pharmacy"), ("pills", "meds", "pharmacy", "drugstore")),
    "link farms": (("link farm", "links farm", "seo farm", "spam farm", "buy backlinks", "buy links"), ("spam", "backlinks")),
}
TOPIC_RULES = tuple(rule for clear, ambiguous in TOPICS.values() for rule in (
    *map(topic_rule, clear), *(topic_rule(word, INFORMING) for word in ambiguous)))


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.translate(address, UPPER, LOWER), r"[^a-z0-9]+"), ""))


def match_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Every distinct URL that some rule matches, with its best rule.

    Site rules go before topic rules, longer names before shorter ones, then names in order. The
    rule list is a parameter, so its index is small by construction and is sent to every executor;
    URLs are reduced to distinct ones first, so a very common URL is judged once.
    """
    spark = pages.sparkSession
    urls = only_columns(pages, "url").where(F.col("url").contains("://")).distinct()
    words = urls.select("url", F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("address")
                        ).withColumn("token", F.explode(_tokens(F.col("address"))))
    literals = spark.createDataFrame(
        [(i, t) for i, rule in enumerate(rules) for t in rule.tokens], "rule_no int, token string")
    seen = words.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").count()
    index = literals.join(seen, "token").groupBy("rule_no").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))
    detail = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.site) for i, r in enumerate(rules)],
        "rule_no int, rule string, verdict string, pattern string, site boolean")
    candidates = words.join(F.broadcast(index.join(detail, "rule_no")), "token")
    hits = candidates.where(F.expr("address rlike pattern"))
    best = F.min_by(F.struct("rule", "verdict", "site"),
                    F.struct(~F.col("site"), -F.length("rule"), F.col("rule")))
    return hits.groupBy("url").agg(best.alias("best")).select("url", "best.*")


def judge_urls(pages: DataFrame, site_rules: tuple[UrlRule, ...] = SITE_RULES,
               topic_rules: tuple[UrlRule, ...] = TOPIC_RULES) -> DataFrame:
    """Host, path, fitting site rule and verdict for every row of ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed, as is every URL
    that no rule matches. Repeated rows stay. ``reason`` names the topic rule behind a block that no
    site rule decides.
    """
    found = materialise(match_urls(pages, site_rules + topic_rules), "url-matches")
    return only_columns(pages, "page_id", "url").join(found, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.when(F.col("site"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("site"), F.col("rule")).alias("reason"))
