"""URL filters whose decisions reach the aliases of a page.

Rules name a host and a path. A page no rule fits takes the decision of its aliases: addresses
linked by redirects and canonical links, directly or through others. One explicit allow among
them outweighs any number of blocks. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.staging import staged
from larder.operators.joins import broadcast_if_small

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"^(?s)(.*?)://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 2), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 3), F.lit(""))


def page_address(url: str | Column) -> Column:
    """Host and path without what seldom changes the page: a leading ``www.`` or ``m.``, and a final
    slash or ``index.html``. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=.)", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"/+(index\.html?)?$", "")))


def declared_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links that pages declare in their HTML, as ``src`` and ``dst`` URLs.

    Takes the first ``<link rel=canonical>`` and the first ``<meta http-equiv=refresh>``; a target
    that starts with ``/`` is on the page's own host, other relative targets are ignored.
    """
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|http-equiv")).select(
        F.col("url").alias("src"), F.explode(F.array(canonical, refresh)).alias("dst")
    )
    origin = F.regexp_extract("src", r"^(?s).*?://[^/?#]*", 0)
    return found.withColumn("dst", F.when(F.col("dst").rlike("^/(?!/)"), F.concat(origin, "dst")).otherwise(F.col("dst"))).where(F.col("dst").contains("://"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (``host``, ``path``): adds ``rule`` and ``action``.

    A rule fits its host and all subdomains when the path starts with the rule's. Of equally long
    rules an allow wins. Addresses without a fitting rule are left out.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), "action"
    ).where("rule IS NOT NULL AND action IS NOT NULL")
    tried = addresses.where("host <> ''").select("host", "path", F.explode(suffixes).alias("suffix"))
    fits = tried.join(broadcast_if_small(named), (F.col("suffix") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
    best = F.max(F.struct(F.length("rule"), F.when(F.col("action") == "allow", 1).otherwise(0), "rule", "action"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.action")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """The verdict on every page.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``action`` (allow
    or block); ``links`` has ``src`` and ``dst`` URLs that lead to the same page. Returns one row per
    row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` and ``via_alias``. A page without a rule is allowed when any of its aliases is allowed
    by a rule, else blocked when any is blocked, else allowed. Pages with the same address (see
    ``page_address``) are aliases.

    A null URL or one without ``://`` has an empty host and path, no aliases, and is allowed. Repeated
    pages are judged each. Without rules everything is allowed.
    """
    own = staged(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), page_address("url").alias("address")), "page_urls")
    links = links.select(*[F.struct(url_host(c).alias("host"), url_path(c).alias("path"), page_address(c).alias("address")).alias(c) for c in ("src", "dst")])
    links = staged(links.where("src.address IS NOT NULL AND dst.address IS NOT NULL"), "page_links")
    known = own.select("host", "path", "address").union(links.select("src.*")).union(links.select("dst.*")).distinct()
    known = staged(known, "addresses")
    ruled = staged(match_rules(known.select("host", "path").distinct(), rules), "ruled_urls")
    groups = connected_components(links.select("src.address", "dst.address").toDF("src", "dst"))
    grouped = known.join(groups, known.address == groups.node, "left").select("host", "path", "address", F.coalesce("component", "address").alias("group"))
    decided = (
        grouped.join(ruled, ["host", "path"])
        .groupBy("group")
        .agg(F.min("action").alias("alias_action"))  # 'allow' sorts before 'block'
    )
    by_address = staged(grouped.select("address", "group").distinct().join(decided, "group").select("address", "alias_action"), "alias_actions")
    return (
        own.join(ruled, ["host", "path"], "left")
        .join(by_address, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("action", "alias_action", F.lit("allow")).alias("verdict"),
            (F.col("action").isNull() & F.col("alias_action").isNotNull()).alias("via_alias"),
        )
    )
