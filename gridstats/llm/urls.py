"""Filters web addresses by host and path rules, also under their other addresses."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.llm.components import connected_components
from gridstats.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The links in a page that name another address of the same content.
CANONICAL_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


class Rule(NamedTuple):
    """Fits addresses on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for the addresses that differ in scheme, letter case of the host or fragment; null if not an address."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    The rules become part of the expression, so this suits lists of some
    hundred; of equally long ones the first counts.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """``url, target``: canonical links and refresh redirects that the pages themselves contain.

    Targets without a host are on the page's own one.
    """
    found = F.array(*[F.nullif(F.regexp_extract(html, tag, 1), F.lit("")) for tag in (CANONICAL_TAG, REFRESH_TAG)])
    links = pages.select(F.col(url).alias("url"), F.explode(F.array_compact(found)).alias("target"))
    target = F.col("target")
    folder = F.regexp_extract(url_path(F.col("url")), "^(.*/)?", 0)
    host = F.concat(F.lit("http://"), url_host(F.col("url")))
    whole = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(host, target))
        .otherwise(F.concat(host, F.when(folder == "", "/").otherwise(folder), target))
    )
    return links.select("url", whole.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], *, url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, the verdict being ``allow`` or ``block``.

    The longest rule that fits an address decides. Where none does, the other
    addresses of the same content do: ``links`` (``url, target``) names
    redirects and canonical links, and a page is blocked if a chain of them,
    in any direction, joins it to an address that a rule blocks. So a blocked
    site cannot return under a new name, while an address that a rule allows
    stays allowed whatever it is linked with. All others are allowed.

    Null and malformed addresses fit no rule, have no links and are allowed.
    Rows that repeat an address are judged alike. The links may be empty.
    Columns of ``pages`` with the names of the result are replaced.
    """
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")).where("a <> b")
    nodes = materialize(connected_components(ends))
    named = F.concat(F.lit("://"), F.col("node"))
    judged = nodes.select("node", "component", matching_rule(url_host(named), url_path(named), rules)["verdict"].alias("own"))
    blocked = materialize(judged.where("own = 'block'").select("component").distinct())
    aliases = judged.where("own is null").join(blocked, "component", "left_semi").select(F.col("node").alias("_address"))

    address_of = F.col(url)
    fitted = pages.withColumns({"host": url_host(address_of), "path": url_path(address_of)})
    fitted = fitted.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    fitted = fitted.join(aliases, address(address_of) == F.col("_address"), "left")
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_address").isNotNull(), "block"), F.lit("allow"))
    return fitted.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule", "_address")
