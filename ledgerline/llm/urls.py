"""URL filters: block and allow rules by host and path, carried over to redirected and canonical addresses.

A blocked site is often reached by other addresses, which redirect to it or
name it as their canonical link. So addresses joined by such links, directly or
not, form a class of aliases. A rule decides for the addresses that it fits.
Any other address is blocked if a rule blocks one of its aliases, and allowed
otherwise. Thus an explicit allow always outranks a block that comes from an
alias.

Two addresses that differ only in scheme, fragment or the case of the host are
the same. A NULL url, or one without ``://``, has an empty host and path, fits no
rule and has no aliases, so that it is allowed. Repeated rows are each judged. An
empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import join_counted, lookup
from ledgerline.operators.graph import components
from ledgerline.operators.sequence import materialise

#: Rules: (host, path, verdict), where verdict is ``allow`` or ``block``.
RULES = "host string, path string, verdict string"


def address(url: Column) -> Column:
    """A url's host, path and query, with the host's A to Z in lower case; NULL without ``://``."""
    start = F.locate("://", url)
    rest = F.regexp_extract(url.substr(start + 3, F.length(url)), "^[^#]*", 0)
    name = F.regexp_extract(rest, "^[^/?]*", 0)
    lower = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(start > 0, F.concat(lower, rest.substr(F.length(name) + 1, F.length(rest))))


def host(at: Column) -> Column:
    """The host of an :func:`address`; empty for NULL."""
    return F.coalesce(F.regexp_extract(at, "^[^/?]*", 0), F.lit(""))


def path(at: Column) -> Column:
    """The path of an :func:`address`, with its first slash; empty for NULL."""
    return F.coalesce(F.regexp_extract(at, "^[^/?]*([^?]*)", 1), F.lit(""))


def tag_value(tag: Column, name: str) -> Column:
    """An attribute's value in an HTML tag, quoted or not; empty if it has none."""
    parts = [F.regexp_extract(tag, rf"""(?i)\b{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", i) for i in (1, 2, 3)]
    return F.replace(F.concat(*parts), F.lit("&amp;"), F.lit("&"))


def named_links(html: Column) -> Column:
    """Addresses that a page declares as its own: its canonical link, and where it sends its readers at once."""
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>""", 0)
    target = F.regexp_extract(tag_value(refresh, "content"), r"(?i)^\s*[0-9.]*\s*[;,]\s*url\s*=\s*['\"]?([^'\"]+)", 1)
    return F.filter(F.array(tag_value(canonical, "href"), target), lambda x: x != "")


def resolved(link: Column, url: Column) -> Column:
    """A link as a whole url, seen from the page at ``url``."""
    site = F.regexp_extract(url, "^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, "^.*?://[^/?#]*(/(?:[^?#]*/)?)?", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )


def fitting_rules(rows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(key, rule, verdict) of the longest rule that fits each row's ``host`` and ``path``; rows without one are left out.

    ``key`` tells rows apart. A rule fits its host and all subdomains if the
    path starts with its own. Every row looks up the few ends of its host and
    starts of its path that have the shape of some rule: that many labels, and
    that many characters. So rules are found by equality, however many there are.
    If a rule is given with both verdicts, it allows.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size")).distinct().collect()
    if not shapes:
        return rows.select(key, F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    part = lambda s: F.struct(F.substring_index("host", ".", -s["labels"]).alias("host"), F.substring("path", 1, s["size"]).alias("path"))
    tried = rows.select(key, F.explode(F.array_distinct(F.array(*[part(s) for s in shapes]))).alias("part")).select(key, "part.*")
    found = lookup(tried, rules, ["host", "path"], spread=key).where("verdict is not null")
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("size"), F.length("host").alias("host"), rule.alias("rule"), "verdict"))
    return found.groupBy(key).agg(best.alias("best")).select(key, "best.rule", "best.verdict")


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """The addresses (``address``) that are linked, directly or not, to one that a rule blocks.

    ``links`` pairs the addresses ``a`` and ``b``.
    """
    nodes = materialise(components(links), "url-aliases").select(F.col("node").alias("address"), "root")
    parts = nodes.select("address", host(F.col("address")).alias("host"), path(F.col("address")).alias("path"))
    blocks = fitting_rules(parts, rules, "address").where("verdict = 'block'").select("address", F.lit(True).alias("blocked"))
    sizes = nodes.join(blocks, "address", "left").groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.count("blocked").alias("blocked"))
    return join_counted(nodes, materialise(sizes.where("blocked > 0"), "blocked-classes"), "root").select("address")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, key: str = "page_id") -> DataFrame:
    """Per row of ``pages`` its host and path, the rule that fits, and whether it is allowed or blocked.

    ``pages`` has the columns ``url`` and ``html``, ``rules`` those of RULES,
    and ``redirects`` pairs the urls ``source`` and ``target``.
    """
    url = F.col("url")
    rows = pages.select(F.col(key).alias("key"), address(url).alias("address"))
    rows = rows.select("*", host(F.col("address")).alias("host"), path(F.col("address")).alias("path"))
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "judged-urls")
    links = pages.select(url, F.explode(named_links(F.col("html"))).alias("link"))
    links = links.select(address(url).alias("a"), address(resolved(F.col("link"), url)).alias("b"))
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("source")), address(F.col("target"))))
    links = materialise(links.where("a <> b").distinct(), "url-links")
    ruled = fitting_rules(rows, rules, "row")
    held = rows.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    aliases = materialise(held.join(blocked_aliases(links, rules), "address"), "blocked-urls")
    blocked = join_counted(rows.select("address", "row"), aliases, "address").select("row", F.lit("block").alias("alias"))
    judged = rows.join(ruled, "row", "left").join(blocked, "row", "left")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "alias", F.lit("allow")).alias("verdict"))
