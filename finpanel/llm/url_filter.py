"""Judge page addresses by allow and block rules, found by their rarest literal token.

A rule is a regular expression on an address's host and path. Each rule is filed under the one of its
literal tokens that is rarest among the addresses; an address's own tokens fetch the few rules that
can fit it, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for addresses whose host and path fit `pattern`; `tokens` are whole tokens that each of them holds.

    Rules of a higher `rank` go first, then longer names. A rule without tokens is tried on every address.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()
    rank: int = 0


def site_rule(verdict: str, site: str) -> UrlRule:
    """Rule for a host with all its subdomains and a start of the path, written `host/path`."""
    host, _, path = site.partition("/")
    whole = re.split(r"[^A-Za-z0-9]+", f"{host}/{path}")[: None if re.search(r"[^A-Za-z0-9]$", site) else -1]
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(t for t in whole if t), 1)


def word_rule(verdict: str, word: str) -> UrlRule:
    """Rule for hosts that hold `word` between dots, hyphens or their ends."""
    return UrlRule(word, verdict, rf"^([^/]*[.-])?{re.escape(word)}([.-]|/|$)", (word,))


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
# Host words of addresses that sell or spam.
SPAM_RULES = tuple(word_rule("block", w) for w in ("casino", "farm", "pills", "porn", "spam", "viagra", "xxx"))


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """pages with `host`, `path`, `rule` (the first fitting rule's name and rank) and `verdict`.

    An address that no rule fits, null among them, gets a null rule and the verdict `default`. Columns
    of pages named like the new ones are replaced. Every row of pages is returned once.
    """
    spark = pages.sparkSession
    new = ("host", "path", "rule", "verdict")
    split = {"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`"))}
    rows = pages.select(*[f"`{c}`" for c in pages.columns if c.lower() not in new], *[c.alias(n) for n, c in split.items()])

    schema = "name string, verdict string, pattern string, tokens array<string>, rank int"
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens) or [""], r.rank) for r in rules], schema)
    places = rows.select("host", "path").distinct().withColumn("place", F.concat("host", "path"))
    tokens = places.withColumn("token", F.explode(F.array_distinct(F.concat(F.split("place", "[^A-Za-z0-9]+"), F.array(F.lit(""))))))

    wanted = table.select("*", F.explode("tokens").alias("token"))
    counts = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("places"))
    rarest = F.min_by("token", F.struct(F.coalesce("places", F.lit(0)), "token"))
    filed = wanted.join(counts, "token", "left").groupBy("name", "verdict", "pattern", "rank").agg(rarest.alias("token"))

    fitting = tokens.join(filed, "token").where(F.expr("place rlike pattern"))
    order = F.struct("rank", F.length("name"), "name")
    judged = fitting.groupBy("host", "path").agg(F.max_by(F.struct("name", "rank", "verdict"), order).alias("best"))
    out = rows.join(judged, ["host", "path"], "left")
    kept = [f"`{c}`" for c in rows.columns]
    return out.select(*kept, F.struct("best.name", "best.rank").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page of the folder by the site rules, else by spam words in its host."""
    judged = judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), SITE_RULES + SPAM_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("rule.rank") == 1, F.col("rule.name")).alias("rule"), "verdict")
