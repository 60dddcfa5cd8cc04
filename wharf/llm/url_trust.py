"""URL filtering: rules for hosts and paths, and trust that spreads along links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import table
from wharf.llm.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host of an absolute or protocol-relative link.
LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
# Steps between looks at the change, and the change that ends the spreading, as a share of each host's rank.
STEPS, TOLERANCE = 4, 1e-3


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``n``."""
    targets = F.array_distinct(F.regexp_extract_all(F.col(f"`{html_col}`"), F.lit(LINK), F.lit(1)))
    links = pages.select(url_host(F.col(f"`{url_col}`")).alias("source"), F.explode(targets).alias("target"))
    links = links.select("source", F.translate("target", UPPER, LOWER).alias("target")).where("source != target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: what of the seeds' ``weight`` reaches each ``host``.

    A walk starts at a page of a seed, follows links of ``source`` to ``target``
    in proportion to ``n`` and returns to the seeds with probability 1 - 0.85
    at each step. Ranks are in pages, so those from different seeds compare.
    Only hosts that are reached have a row. Steps end when no
    host is new and none changes noticeably for its rank, however far it is from the seeds.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = materialize(links.join(total, "source").select("source", "target", (DAMPING * F.col("n") / F.col("total")).alias("share")))
    start = materialize(seeds.select("host", ((1 - DAMPING) * F.col("weight")).alias("rank")))
    ranks = start
    changing = True
    while changing:
        before = ranks
        for _ in range(STEPS):
            passed = ranks.join(shares, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = start.union(passed).groupBy("host").agg(F.sum("rank").alias("rank"))
        ranks = materialize(ranks)
        both = ranks.select("host", "rank", F.col("rank").alias("change")).union(before.select("host", F.lit(0.0), -F.col("rank")))
        hosts = both.groupBy("host").agg(F.sum("rank").alias("rank"), F.abs(F.sum("change")).alias("change"))
        changing = not hosts.where(F.col("change") > TOLERANCE * F.col("rank")).isEmpty()
    return ranks


def judge(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block every page by its longest rule, or else by the standing of its host.

    Pages that a rule allows are seeds of trust, which spreads along links;
    pages that a rule blocks are seeds of distrust, which spreads against them,
    to the hosts that link there. A host with more distrust than trust is
    blocked. Hosts that neither reaches are allowed.

    Returns the id column, ``host``, ``path``, ``rule`` (null without one),
    ``verdict``, and the host's ``trust`` and ``distrust``, one row per input
    row. Urls that are null or lack ``://`` have an empty host and path, and
    share one standing. An empty table gives no rows.
    """
    url = F.col(f"`{url_col}`")
    judged = pages.select(F.col(f"`{id_col}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.select("*", longest_rule(rules, F.col("host"), F.col("path")).alias("found"))
    seeds = materialize(judged.groupBy("host", "found.verdict").agg(F.count("*").alias("weight")))
    links = materialize(host_links(pages, url_col, html_col))
    trust = spread(links, seeds.where("verdict = 'allow'"))
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    distrust = spread(against, seeds.where("verdict = 'block'"))
    standing = trust.select("host", F.col("rank").alias("trust"), F.lit(0.0).alias("distrust")).union(
        distrust.select("host", F.lit(0.0), "rank")
    )
    standing = standing.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.join(standing, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "found.rule",
        F.coalesce("found.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge(table(spark, folder, "pages"))
