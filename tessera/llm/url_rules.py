"""URL rules that also hold for a page's other addresses.

Rules allow or block a host with its subdomains, from a path on.  Redirects and
canonical links connect addresses of the same page.  An address without a rule of
its own takes over the decision of its connected component.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty for other texts and null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def absolute_url(page: str | None, base: str, target: str) -> str | None:
    """Where ``target`` leads from ``page``, whose ``<base>`` has the address ``base`` (empty: none)."""
    if re.match(_SCHEME, target):
        return target
    try:
        return urljoin(urljoin(page or "", base), target)
    except ValueError:  # a malformed host
        return None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and refreshes that pages declare, as edges (``a``, ``b``) of absolute URLs.

    Every declaration of a page is an edge of its own.  Relative targets start from
    the page's URL, or from its ``<base>`` if it has one.
    """
    canonical = r"""(?is)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
    refresh = r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""
    href, url = r"""(?i)\bhref=["']?([^"'\s>]+)""", r"""(?i)\burl=["']?([^"'\s>]+)"""
    html = F.coalesce(F.col(html_col), F.lit(""))
    targets = F.concat(F.transform(F.regexp_extract_all(html, F.lit(canonical), F.lit(0)), lambda tag: F.regexp_extract(tag, href, 1)),
                       F.transform(F.regexp_extract_all(html, F.lit(refresh), F.lit(0)), lambda tag: F.regexp_extract(tag, url, 1)))
    base = F.regexp_extract(F.regexp_extract(html, r"(?is)<base\b[^>]*>", 0), href, 1)
    declared = pages.select(F.col(url_col).alias("a"), base.alias("base"), F.explode(targets).alias("target")).filter("target <> ''")
    absolute = F.udf(absolute_url, "string", useArrow=False)
    return declared.select("a", absolute("a", "base", "target").alias("b")).filter(F.col("b").rlike(f"^{_SCHEME}//"))


def _ruled(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting ``rule`` with its ``own`` verdict to rows with a ``url``."""
    named = urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):  # the longest comes last and wins
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        best = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return named.withColumn("best", best).select("*", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("own")).drop("best")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    ``links`` has edges (``a``, ``b``) between URLs that lead to the same page.
    Returns one row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and
    ``inherited`` (true where the verdict comes from other addresses).  A page's own
    rule decides.  Otherwise an explicit allow of any address of its component wins
    over a block, and a block over none; a page that nothing decides is allowed.
    Null URLs and links with a null end connect nothing.
    """
    placed = store(connected_components(links.select(F.col("a").cast("string"), F.col("b").cast("string"))), "url-components")
    decided = _ruled(placed.withColumnRenamed("node", "url"), rules).groupBy("component").agg(
        F.bool_or(F.col("own") == "allow").alias("allowed"), F.bool_or(F.col("own") == "block").alias("blocked"))
    verdicts = store(decided.filter("blocked and not coalesce(allowed, false)").select("component"), "url-blocked")
    aliases = placed.join(verdicts, "component", "left_semi").select(F.col("node").alias("url"), F.lit(True).alias("alias_blocked"))
    judged = _ruled(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), rules).join(aliases, "url", "left")
    taken_over = F.col("own").isNull() & F.coalesce("alias_blocked", F.lit(False))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("own", F.when(taken_over, "block").otherwise("allow")).alias("verdict"),
                         taken_over.alias("inherited"))
