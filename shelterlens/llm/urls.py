"""URL filter with redirect equivalence.

Block and allow rules name a host and a path prefix. A URL without a rule of its own takes the
verdict of its aliases: URLs joined by redirects and canonical links form connected components, and
a block on any member holds for all of them unless some member is explicitly allowed.

Everything runs as DataFrame operations. Null URLs and URLs without ``://`` have an empty host and
path, fit no rule and are allowed. Repeated URLs get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import stored

CANONICAL = r"""(?i)<link\s[^>]*?rel=["']?canonical["']?[^>]*>"""
REFRESH = r"""(?i)<meta\s[^>]*?http-equiv=["']?refresh["']?[^>]*>"""


def host(url: str) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    c = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(base: str, target: str) -> F.Column:
    """The absolute form of a link ``target`` on the page ``base``; null where it leads to no other address."""
    link, root = F.col(target), F.regexp_extract(base, r"(?s)^[^:/?#]+://[^/?#]*", 0)
    asked = F.regexp_extract(target, r"(?s)^[^?#]*(\?[^#]*)", 1)
    here = F.when(path(base) == "", "/").otherwise(path(base))
    steps = F.concat(F.when(link.startswith("/"), "").otherwise(F.regexp_extract(here, r"(?s)^.*/", 0)), F.regexp_extract(target, r"(?s)^[^?#]*", 0))
    walked = F.aggregate(F.split(steps, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.array_append(done, step))))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
            .when(link.startswith("//"), F.concat(F.regexp_extract(base, "^[^:/?#]+:", 0), link))
            .when((link == "") | link.startswith("#") | (root == ""), F.lit(None))
            .when(link.startswith("?"), F.concat(root, here, asked))
            .otherwise(F.concat(root, F.array_join(walked, "/"), asked)))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, target) edges that pages declare themselves: all canonical links and meta refreshes, also to relative addresses."""
    def targets(tag, address):
        return F.transform(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, address, 1))

    found = F.concat(targets(CANONICAL, r"""(?i)href=["']?([^"'\s>]+)"""), targets(REFRESH, r"""(?i)url=["']?([^"'\s>]+)"""))
    links = pages.select(F.col(url).alias("url"), F.explode(found).alias("link")).filter("url is not null")
    return links.select("url", resolved("url", "link").alias("target")).filter("target is not null")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest rule that fits each URL; URLs without one are left out.

    ``rules`` has rule_host, rule_path, verdict. A rule fits its host and all subdomains when the URL's
    path starts with the rule's path, so each URL looks up the suffixes of its host by equality."""
    parts = F.split("host", r"\.")
    suffixes = urls.select("url", host("url").alias("host"), path("url").alias("path")).select(
        "url", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(
            F.slice(parts, i, F.size(parts)), "."))).alias("rule_host"))
    name = F.concat("rule_host", "rule_path")
    return (suffixes.join(rules, "rule_host").filter(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(F.max(F.struct(F.length(name).alias("size"), name.alias("rule"), "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every row of ``pages``.

    ``links`` has url and target: redirects and canonical links. ``decided_by`` tells whether the
    verdict comes from the URL's own rule, from its aliases, or from neither."""
    links = stored(links.select("url", "target").distinct(), "links")
    known = pages.select(F.col(url).alias("url")).unionByName(links.select("url")).unionByName(
        links.select(F.col("target").alias("url"))).filter(F.col("url").isNotNull()).distinct()
    own = stored(matched_rules(known, rules), "matched")
    aliases = connected_components(links, "url", "target").withColumnRenamed("vertex", "url")
    aliases = stored(aliases.join(own, "url", "left"), "aliases")
    groups = (aliases.filter("verdict is not null").groupBy("component")
              .agg(F.min("verdict").alias("inherited")))  # "allow" sorts before "block" and so takes precedence
    inherited = aliases.filter("verdict is null").join(groups, "component").select("url", "inherited")
    taken = own.unionByName(inherited, allowMissingColumns=True).select(
        F.col("url").alias("__url"), "rule", F.coalesce("verdict", "inherited").alias("verdict"),
        F.when(F.col("verdict").isNotNull(), "rule").otherwise("aliases").alias("decided_by"))
    rows = pages.drop("host", "path", "rule", "verdict", "decided_by")
    return rows.join(taken, F.col(url) == F.col("__url"), "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], host(url).alias("host"), path(url).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.coalesce("decided_by", F.lit("default")).alias("decided_by"))
