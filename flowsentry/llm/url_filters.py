"""Block and allow rules for crawled urls that also reach a page's other addresses.

A rule names a host and the start of a path.  Redirects and canonical links
say which urls lead to the same page; urls so connected form a group, and a
page that no rule names takes the decision of its group.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"""(?is)<link\s[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?is)\shref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*['"]?([^"'\s>]+)"""


class Rule(NamedTuple):
    """A decision for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(length, host_length, allows, rule, verdict) of the longest rule that fits, or null.

    Of equally long rules the one with the longer host counts, then the one that allows.
    Rules are looked up by the host and its parent domains, so their number
    matters little.
    """
    if not rules:
        return F.lit(None).cast("struct<length:int,host_length:int,allows:boolean,rule:string,verdict:string>")
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    entry = lambda r: F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host_length"),
                               F.lit(r.verdict == ALLOW).alias("allows"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"), F.lit(r.path).alias("path"))
    known = F.create_map(*[x for name, some in by_host.items() for x in (F.lit(name), F.array(*map(entry, some)))])
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    fitting = F.filter(F.flatten(F.filter(F.transform(domains, lambda d: F.try_element_at(known, d)),
                                          lambda x: x.isNotNull())), lambda r: path.startswith(r["path"]))
    return F.array_max(fitting)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, kind): canonical links and immediate refreshes that pages state about themselves.

    Targets may be whole urls or begin with ``/``; other relative ones are taken from
    the page's folder.
    """
    body, own = F.coalesce(F.col(f"`{html}`"), F.lit("")), F.col(f"`{url}`")
    target = lambda tag, value: F.regexp_extract(F.regexp_extract(body, tag, 0), value, 1)
    found = pages.select(own.alias("source"), F.explode(F.array(
        F.struct(target(_CANONICAL, _HREF).alias("to"), F.lit("canonical").alias("kind")),
        F.struct(target(_REFRESH, _REFRESH_URL).alias("to"), F.lit("redirect").alias("kind")))).alias("link"))
    found = found.filter("source IS NOT NULL AND link.to <> ''").select("source", "link.to", "link.kind")
    base = lambda pattern: F.regexp_extract("source", pattern, 0)
    whole = F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to")) \
        .when(F.col("to").startswith("//"), F.concat(base(r"^[^:]*:"), "to")) \
        .when(F.col("to").startswith("/"), F.concat(base(r"^.*?://[^/?#]*"), "to")) \
        .otherwise(F.concat(F.coalesce(F.nullif(base(r"^.*?://[^/?#]*[^?#]*/"), F.lit("")),
                                       F.concat(base(r"^.*?://[^/?#]*"), F.lit("/"))), "to"))
    return found.select("source", whole.alias("target"), "kind")


def same_page(url: Column) -> Column:
    """The url as servers see it: without what follows ``#``."""
    return F.regexp_replace(url, r"(?s)#.*$", "")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: ``key``, host, path, rule, verdict and the group's verdict as ``group_verdict``.

    The longest rule that fits a url decides.  A page without such a rule takes
    the decision of the urls it is connected with by ``links`` (source,
    target), whatever the direction or the number of steps: an explicit allow
    among them comes first, then a block.  All other pages are allowed.

    Null urls and urls without ``://`` have an empty host and path and are
    in no group.  Rules also judge link ends that aren't pages.  Repeated rows are
    judged each; links with a null end don't count.  Tables may be empty, and
    other columns don't matter.
    """
    own = F.col(f"`{url}`")
    judged = pages.select(F.col(f"`{key}`").alias("page"), same_page(own).alias("address"), host_of(own).alias("host"),
                          path_of(own).alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    edges = links.select(same_page(F.col("source")).alias("a"), same_page(F.col("target")).alias("b"))
    groups = connected_components(edges.filter("a LIKE '%://%' AND b LIKE '%://%'"))
    match = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)
    decided = groups.withColumn("allows", match["allows"])
    by_group = decided.groupBy("component").agg(F.max("allows").alias("allows")).filter("allows IS NOT NULL")
    inherited = groups.join(by_group, "component").select(
        F.col("node").alias("address"), F.when(F.col("allows"), ALLOW).otherwise(BLOCK).alias("group_verdict"))
    return judged.join(inherited, "address", "left").select(
        F.col("page").alias(key), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "group_verdict", F.lit(ALLOW)).alias("verdict"), "group_verdict")
