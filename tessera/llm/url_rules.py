"""URL filter: pattern rules found through their rarest literal token.

Every rule needs some literal tokens in a URL before its regular expression
can match. The rule is filed under the one of them that is rarest in the URLs
at hand. A URL's own tokens then fetch the few rules worth trying, and only
those run their expressions, so a long rule list costs little more than a
short one.

Defined results: a null URL, or one without ``://``, has an empty host and
path, fits no rule and is blocked, as nothing could be fetched from it; equal
URLs are judged once and alike; an empty table gives an empty result; columns
other than the URL are carried along untouched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import lower_ascii
from tessera.sources.tables import read_table

TOKEN_GAPS = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched for in host and path; ``tokens`` are whole
    tokens that every match contains. The rule of the highest rank wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``; longer rules win."""
    closed = path if re.search("[^a-zA-Z0-9]$", path) else re.sub("[a-zA-Z0-9]+$", "", path)
    tokens = tuple(t for t in re.split(TOKEN_GAPS, f"{host}{closed}".lower()) if t)
    quoted = re.sub(r"([^\w/ -])", r"\\\1", host + path)
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{quoted}", tokens, 1000 + len(host + path))


#: Sections of sites that are wanted or not.
SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
#: Words that mark a gambling site as a whole part of its host name, the last one included.
GAMBLING_WORDS = ("casino", "bet", "bets", "betting", "poker")
#: Words that mark adult sites alike.
ADULT_WORDS = ("porn", "xxx", "sex")
#: Hosts made for search engines, by two neighbouring words.
FARM_WORDS = (("spam", "farm"), ("link", "farm"), ("seo", "links"), ("free", "backlinks"))
#: Pages without prose by parts of their path, one after the other.
DULL_PATHS = {
    "login pages": (("wp", "login", "php"), ("account", "login"), ("user", "login")),
    "registration pages": (("user", "register"), ("account", "register"), ("sign", "up")),
    "search results": (("search", "results"), ("search", "page")),
    "listings": (("tag", "page"), ("category", "page"), ("author", "page")),
    "legal notices": (("privacy", "policy"), ("cookie", "policy"), ("terms", "of", "service"), ("terms", "of", "use")),
    "scripts": (("cgi", "bin"), ("wp", "admin"), ("wp", "json")),
}
#: Pages without prose, wherever they are.
PATTERN_RULES = (
    *(UrlRule("login pages", "block", f"/(?i:{w})(?:[/.]|$)", (w,)) for w in ("login", "signin")),
    # Filed under the cart alone, as checkout may be the start of a longer token.
    *(UrlRule("shopping carts", "block", f"/(?i:{w})/(?i:checkout)", (w,)) for w in ("cart", "basket")),
    *(UrlRule("gambling", "block", rf"^(?:[^/]*[.\-])?{w}(?:[.\-:/]|$)", (w,)) for w in GAMBLING_WORDS),
    *(UrlRule("adult sites", "block", rf"^(?:[^/]*[.\-])?{w}(?:[.\-:/]|$)", (w,)) for w in ADULT_WORDS),
    # Schools for adults have the word in their names, too.
    UrlRule("adult sites", "block", r"^(?:[^/]*[.\-])?adult[.\-](?!ed|learn|litera|school)", ("adult",)),
    *(UrlRule("link farms", "block", rf"^(?:[^/]*[.\-])?{a}-{b}s?[.\-]", (a,)) for a, b in FARM_WORDS),
    *(
        # One other part may stand between two words, such as the tag in /tag/news/page/2.
        UrlRule(name, "block", f"/(?i:{'(?:[-_./]|/[^/]+/)'.join(words)})(?:[-_./]|$)", words)
        for name, paths in DULL_PATHS.items() for words in paths
    ),
    # Not as the last part of a host: .ad is a country.
    *(UrlRule("advertising hosts", "block", rf"^(?:[^/]*[.\-])?{w}[.\-]", (w,)) for w in ("ad", "ads")),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def tokens_of(site: Column) -> Column:
    return F.array_distinct(F.split(lower_ascii(site), TOKEN_GAPS))


def judge_urls(urls: DataFrame, url: str, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``urls`` with a struct column ``judged`` of host, path, name of the winning rule and verdict.

    ``rules`` is a list in the caller's memory, which bounds the broadcast.
    """
    spark = urls.sparkSession
    rows = urls.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("site", F.concat("host", "path"))
    tokens = rows.select("site").distinct().select("site", F.explode(tokens_of(F.col("site"))).alias("token"))
    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.rank, t) for i, r in enumerate(rules) for t in r.tokens],
        "id int, name string, verdict string, pattern string, rank int, token string",
    )
    seen = tokens.join(F.broadcast(listed.select("token").distinct()), "token").groupBy("token").count()
    index = (
        listed.join(seen, "token", "left")
        .groupBy("id", "name", "verdict", "pattern", "rank")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    fits = F.rlike(F.col("site"), F.col("pattern"))
    best = (
        tokens.join(F.broadcast(index), "token").where(fits).groupBy("site")
        .agg(F.max(F.struct("rank", -F.col("id"), "name", "verdict")).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.when(F.col("host") == "", "block").otherwise("allow"))
    judged = F.struct("host", "path", F.col("best.name").alias("rule"), verdict.alias("verdict"))
    return rows.join(best, "site", "left").select("row.*", judged.alias("judged"))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    sites = [r.name for r in SITE_RULES]
    j = F.col("judged")
    return judge_urls(pages, "url", SITE_RULES + PATTERN_RULES).select(
        "page_id", j["host"].alias("host"), j["path"].alias("path"),
        F.when(j["rule"].isin(sites), j["rule"]).alias("rule"), j["verdict"].alias("verdict"),
    )
