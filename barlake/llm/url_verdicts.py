"""Allow or block URLs by rules, and carry blocks to the other addresses of a blocked page.

Addresses are the same page where one redirects to the other or names it as its canonical link. An
explicit rule for an address always decides it; of the rest, those in a group with a blocked address are
blocked unless a rule allows an address of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.rows import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_form(url: Column) -> Column:
    """The address that a site's variants of a page redirect to: https, no www or m, no fragment, tracking or final slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), r"(^|&)(utm_\w+|ref)=[^&]*", "")
    site = F.regexp_replace(host(url), r"^(www|m)\.", "")
    page = F.regexp_replace(path(url), r"(/|\.html?)$", "")
    return F.concat(F.lit("https://"), site, page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def aliases(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between addresses of the same page: its usual form, canonical link and redirect target."""
    target = F.explode(F.array(usual_form(F.col("url")), F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)))
    links = pages.where(host(F.col("url")) != "").select(F.col("url").alias("a"), target.alias("b")).where("b <> ''")
    base = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*)", 1)
    full = F.when(F.col("b").contains("://"), F.col("b")).when(F.col("b").startswith("/"), F.concat(base, "b")).otherwise(F.concat(base, F.regexp_extract(path(F.col("a")), r"(?s)^(.*/)?", 0), "b"))
    return links.select("a", full.alias("b"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url``, ``rule``, ``rule_verdict``.

    ``rules`` has ``rule`` (a host and the start of a path, such as ``example.com/en/``) and ``verdict``. A rule fits
    its host and all subdomains. Of equally long rules the one that allows wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).where("host <> ''")
    sites = sites.select("url", "path", F.explode(suffixes).alias("site"))
    split = rules.select(F.substring_index("rule", "/", 1).alias("site"), F.expr("substring(rule, instr(rule, '/'))").alias("start"), "rule", "verdict")
    fits = sites.join(split, "site").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allows"), "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", F.col("best.verdict").alias("rule_verdict"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every page.

    ``links`` (``a``, ``b``) are redirects and canonical links between addresses; without them they are read from
    the pages. A page whose url is NULL or has no host fits no rule and is allowed. Repeated rows are
    judged alike.
    """
    links = aliases(pages) if links is None else links
    named = components(links)
    addresses = pages.select("url").union(links.select(F.col("b"))).where("url is not null").distinct()
    ruled = materialise(match_rules(addresses, rules), "url-rules")
    known = materialise(named.join(ruled, F.col("node") == F.col("url"), "left").select("node", "component", "rule_verdict"), "url-groups")
    says = lambda verdict: F.coalesce(F.max(F.col("rule_verdict") == verdict), F.lit(False))
    blocked = known.groupBy("component").agg(says("block").alias("block"), says("allow").alias("allow")).where("block and not allow")
    blocked = materialise(known.join(blocked.select("component"), "component").select(F.col("node").alias("url"), F.lit("block").alias("group_verdict")), "blocked-urls")
    judged = pages.select("page_id", "url").join(ruled, "url", "left").join(blocked, "url", "left")
    return judged.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", F.coalesce("rule_verdict", "group_verdict", F.lit("allow")).alias("verdict"))
