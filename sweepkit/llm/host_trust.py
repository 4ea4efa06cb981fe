"""URL filtering by rules and by trust that spreads over links between hosts.

Rules settle the urls they fit. For the others the host decides: trust starts at hosts with
allowed pages and follows links forward (a trusted host vouches for what it links to);
distrust starts at hosts with blocked pages and follows links backward (who links to a blocked
host is suspect). Both are personalised PageRank over distinct host pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm.common import read_table, saved

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
DAMPING = 0.85
LEAST = 1e-6            # weight that is too small to pass on: 73 links from a lone seed
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; '' where it is null or has no '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null. A rule fits its host and all
    subdomains, where the path starts with the rule's path."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs of different hosts that a page of `source` links to.
    Relative links stay on their host and carry nothing elsewhere."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(
        "html", F.lit(r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1))))
    return (pages.select(F.col("host").alias("source"), target.alias("target"))
            .select("source", F.translate("target", UPPER, LOWER).alias("target"))
            .where("source != '' AND source != target").distinct())


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of each host, spread from `seeds` (host, trust, distrust) until no host
    has `LEAST` or more to pass on."""
    out = links.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("degree"))
    into = links.groupBy(F.col("target").alias("host")).agg(F.count("*").alias("degree"))
    forward = links.join(out, links.source == out.host).select(
        F.col("source").alias("from"), F.col("target").alias("to"),
        (1 / F.col("degree")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    backward = links.join(into, links.target == into.host).select(
        F.col("target").alias("from"), F.col("source").alias("to"),
        F.lit(0.0).alias("trust_share"), (1 / F.col("degree")).alias("distrust_share"))
    edges = saved(forward.unionByName(backward))
    start = seeds.select("host", (F.col("trust") * (1 - DAMPING)).alias("trust"),
                         (F.col("distrust") * (1 - DAMPING)).alias("distrust"))
    if edges.isEmpty():
        return start
    ranks, moving = start, saved(start)
    while not moving.isEmpty():
        moved = edges.join(moving, edges["from"] == moving.host).select(
            F.col("to").alias("host"), (DAMPING * F.col("trust") * F.col("trust_share")).alias("trust"),
            (DAMPING * F.col("distrust") * F.col("distrust_share")).alias("distrust"))
        moving = saved(_summed(moved).where(F.greatest("trust", "distrust") >= LEAST))
        ranks = saved(_summed(ranks.unionByName(moving)))
    return ranks


def _summed(weights: DataFrame) -> DataFrame:
    return weights.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every row of `pages` (page_id, url, html).

    Returns page_id, host, path, rule (null where none fits), verdict, trust and distrust of
    the host. Without a rule a url is blocked where its host has more distrust than trust;
    hosts that nothing is known about, and rows without a host, are allowed. A null html has
    no links; repeated rows are judged alike.
    """
    judged = pages.select("page_id", F.translate(url_part(F.col("url"), 1), UPPER, LOWER).alias("host"),
                          url_part(F.col("url"), 2).alias("path"), "html")
    ruled = judged.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("by"))
    share = [F.avg(F.coalesce(F.col("by.verdict") == verdict, F.lit(False)).cast("double")).alias(name)
             for verdict, name in (("allow", "trust"), ("block", "distrust"))]
    seeds = saved(ruled.where("host != ''").groupBy("host").agg(*share))
    ranks = spread(seeds, host_links(judged))
    of_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce(F.col("by.verdict"), of_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of all `pages`."""
    return judge_urls(read_table(spark, folder, "pages"))
