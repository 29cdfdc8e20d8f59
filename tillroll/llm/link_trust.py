"""Url filter: rules first, then trust and distrust spread over the host graph.

Rules decide the urls they cover. Hosts that the rules vouch for, and hosts
that they mostly block, are the seeds of two personalised PageRanks. Trust
flows along links from trusted hosts; distrust flows against them, to hosts
that link to blocked ones. A page that no rule covers gets the verdict of its
host.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Blocks or allows a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """``src, dst, links`` between different hosts of ``pages(host, html)``.

    Counts the links in the pages, and one in each direction between a host
    and the domain it belongs to, as the two are run by one owner.
    """
    linked = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1)).alias("dst"))
    links = linked.groupBy("src", F.translate("dst", UPPER, LOWER).alias("dst")).agg(F.count("*").alias("links"))
    above = pages.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("dst")).distinct()
    both = F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    owned = above.where("dst <> ''").select(both).withColumn("links", F.lit(1).cast("bigint"))
    return links.unionByName(owned).where("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.sum("links").alias("links"))


SETTLED = 0.01  # share by which a score may still change when the spreading ends
ROUNDS = 5  # between two looks at the scores


def spread(edges: DataFrame, seeds: DataFrame, settled: float = SETTLED, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank ``kind, host, score`` of ``edges(kind, src, dst, links)`` from ``seeds(kind, host, weight)``.

    Each ``kind`` is a graph of its own whose seed weights are scaled to sum
    to 1. What reaches a host without links out of it goes no further. The
    spreading ends when no further host is reached and no score changes by
    more than ``settled`` of itself, however long the chains of links are.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    jump = staged(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("jump")), "seeds")
    out = edges.groupBy("kind", "src").agg(F.sum("links").alias("out"))
    shares = staged(edges.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("out")).alias("share")), "shares")
    score, moving = jump.select("kind", "host", F.col("jump").alias("score")), True
    again = jump.select("kind", "host", ((1 - damping) * F.col("jump")).alias("part"))
    while moving:
        before = score.withColumnRenamed("score", "before")
        for _ in range(ROUNDS):
            sent = shares.join(score.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (damping * F.col("share") * F.col("score")).alias("part")
            )
            score = sent.unionByName(again).groupBy("kind", "host").agg(F.sum("part").alias("score"))
        score = staged(score, "scores")
        change = F.abs(F.col("score") - F.col("before")) > settled * F.col("score")
        moving = not score.join(before, ["kind", "host"], "left").where(F.col("before").isNull() | change).isEmpty()
    return score


def judge_pages(pages: DataFrame, rules: list[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` for every row of ``pages(page_id, url, html)``.

    ``rule`` is the longest rule that fits the url, or null; its verdict
    stands. Other pages are blocked if distrust makes up more than
    ``threshold`` of what trust and distrust their host received. A host that
    neither reached, and a page without a host, has distrust 0 and is allowed.
    Null html has no links.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    share = lambda v: F.avg(F.when(verdict == v, 1.0).otherwise(0.0))
    hosts = parsed.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    blocked = F.col("blocked") >= 0.5
    kind = F.when(blocked, "distrust").when(F.col("allowed") > 0, "trust")
    seeds = hosts.select(kind.alias("kind"), "host", F.when(blocked, F.col("blocked")).otherwise(F.col("allowed")).alias("weight"))
    edges = staged(host_edges(parsed), "edges")
    graphs = edges.select(F.lit("trust").alias("kind"), "src", "dst", "links").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    )
    received = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0))
    scores = spread(graphs, seeds.where("kind IS NOT NULL")).groupBy("host").agg(
        (received("distrust") / (received("distrust") + received("trust"))).alias("distrust")
    )
    judged = parsed.drop("html").join(scores, "host", "left").withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
    own = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "distrust")
