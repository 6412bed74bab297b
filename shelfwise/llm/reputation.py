"""Filtering URLs by the reputation of their hosts, estimated by empirical Bayes.

Each level of a host's name (the whole host, its registered domain, its suffix) has labelled pages
with good or bad outcomes.  A level's share of bad pages is shrunk towards the level above with a
beta-binomial prior: the parent's estimate counts as ``strength`` pages.  The strength is estimated
from how much the shares of a level's members really differ (method of moments).  A page is
blocked only if even the lower posterior bound of its host's bad share exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import own_names, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second-level names under which a country's registry gives out domains.
REGISTRIES = {
    "ar": "com edu gob net org", "at": "ac co gv or", "au": "asn com edu gov id net org", "br": "com edu gov net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac co go or sch web",
    "il": "ac co gov k12 muni net org", "in": "ac co edu firm gen gov ind net org res", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go ne or sc", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org",
    "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net org",
    "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov net org", "sg": "com edu gov net org",
    "th": "ac co go in net or", "tr": "com edu gov net org", "tw": "com edu gov idv net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "vn": "com edu gov net org", "za": "ac co gov net org web",
}
SUFFIXES = tuple(f"{name}.{country}" for country, names in REGISTRIES.items() for name in names.split())


@dataclass(frozen=True)
class UrlRule:
    """Pages of ``host`` and its subdomains whose path starts with ``path`` get ``verdict``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """The lower-case host of a URL; empty if the URL is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty as for :func:`url_host`."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def last_labels(host: Column, number: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -number)


def suffix_labels(host: Column, suffixes: Sequence[str]) -> Column:
    """The number of labels of the longest of ``suffixes`` that ``host`` ends with, or else 1."""
    sizes = sorted({s.count(".") + 1 for s in suffixes}, reverse=True)
    return F.coalesce(*[F.when(last_labels(host, F.lit(n)).isin([s for s in suffixes if s.count(".") + 1 == n]), n) for n in sizes], F.lit(1))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength() -> Column:
    """The prior's weight in pages, from the spread of the members' shares around their parents'.

    Sampling alone gives a member's share the variance p(1 - p) / n.  What is seen beyond that is
    the real spread, which a beta distribution has at p(1 - p) / (strength + 1).
    """
    room = F.col("parent_share") * (1 - F.col("parent_share"))
    spread = F.sum(F.col("labelled") * F.pow(F.col("bad") / F.col("labelled") - F.col("parent_share"), 2) - room)
    between = F.try_divide(spread, F.sum(F.col("labelled") * room))
    return F.when(between > 0, F.least(F.greatest(1 / between - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(F.lit(1000.0))


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host, labelled, bad_share, bound`` for every host in ``pages`` (``host``, ``bad`` boolean or null).

    ``bad_share`` is the posterior mean and ``bound`` lies two posterior standard deviations below
    it.  Hosts without labelled pages take over their domain's estimate, and so on up to all pages.
    A registered domain has one label more than its suffix: the longest of ``suffixes`` (those of
    several labels) that fits, or else the last label.
    """
    counts = (F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    host, size = F.col("host"), suffix_labels(F.col("host"), suffixes)
    hosts = saved(pages.groupBy("host").agg(*counts).withColumns({
        "domain": last_labels(host, size + 1), "suffix": last_labels(host, size)}), "hosts")
    total = (F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    # All pages together start from an even prior of two pages.
    shares = hosts.agg(*total).select(F.lit("").alias("top"), (
        (F.coalesce("bad", F.lit(0)) + 1) / (F.coalesce("labelled", F.lit(0)) + 2)).alias("parent_share"))
    parent = "top"
    for level, key in ((hosts.groupBy("suffix").agg(*total).withColumn("top", F.lit("")), "suffix"),
                       (hosts.groupBy("suffix", "domain").agg(*total), "domain"),
                       (hosts, "host")):
        level = level.join(shares, parent)
        strength = level.where("labelled > 0").agg(_strength()).first()[0]
        a = F.col("bad") + strength * F.col("parent_share")
        n = F.col("labelled") + strength
        estimate = level.withColumns({"bad_share": a / n, "pages": n})
        shares, parent = estimate.select(key, F.col("bad_share").alias("parent_share")), key
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("pages") + 1))
    return estimate.select("host", "labelled", "bad_share",
                           F.greatest(F.col("bad_share") - 2 * deviation, F.lit(0.0)).alias("bound"))


@own_names
def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, limit: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_share`` to pages with a ``url``.

    The longest fitting rule decides.  The pages it decides are also the labelled outcomes from
    which the other pages' hosts get their reputation: such a page is blocked if the lower bound
    of its host's bad share exceeds ``limit``.  A null or malformed URL has the empty host, which
    is judged like any other.  Columns of the new names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "bad_share")
    parts = pages.drop(*new).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = parts.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(ruled.select("host", (F.col("_fit.verdict") == "block").alias("bad")))
    judged = ruled.join(reputation.select("host", F.col("bad_share").alias("_share"), F.col("bound").alias("_bound")), "host")
    method = F.when(F.col("_bound") > limit, "block").otherwise("allow")
    return judged.select(*[c for c in parts.columns if c not in new], "host", "path", F.col("_fit.rule").alias("rule"),
                         F.coalesce("_fit.verdict", method).alias("verdict"), F.col("_share").alias("bad_share"))
