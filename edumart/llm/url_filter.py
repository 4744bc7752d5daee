"""Allow and block verdicts for URLs, carried over redirects and canonical links.

The longest rule that fits a URL decides.  A URL without a rule takes the verdict of
its aliases: redirects and canonical links connect URLs, and one blocked URL blocks
everything connected to it, except URLs with an allow rule of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components

#: (verdict, host, path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as a struct (rule, verdict), or NULL.  Of equal rules, a block wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """One form for the ways to write an address: no scheme, no fragment, host in lower case."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): the canonical link and the immediate redirect that pages state in their HTML."""
    html = F.col("html").cast("string")
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1),
    )
    scheme = F.regexp_extract("url", r"(?s)^(.*?):", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    target = F.col("target")
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(folder, target))
    )
    return (
        pages.where(F.col("url").contains("://")).select("url", F.explode(targets).alias("target"))
        .where(target != "").select("url", absolute.alias("target"))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page (page_id, url), given links (url, target).

    Without a rule and without a blocked alias the verdict is ``allow``.  A NULL URL, or one
    without ``://``, has an empty host and path and is no one's alias.  Links may repeat, form
    circles or lead to URLs that aren't pages.
    """
    rules = RULES if rules is None else rules
    pairs = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")).where("a <> b AND a <> '' AND b <> ''")
    groups = components(pairs)
    at = F.concat(F.lit("//://"), F.col("id"))
    blocked = (
        groups.withColumn("found", longest_rule(url_host(at), url_path(at), rules))
        .where("found.verdict = 'block'").select("component").distinct()
    )
    spread = groups.join(blocked, "component").select(F.col("id").alias("address"), F.lit(True).alias("blocked"))
    url = F.col("url")
    judged = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address")
    ).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.join(spread, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
    )
