"""URL filtering by rules, and by trust that spreads along links where no rule fits.

Trust spreads from the hosts of allowed pages to those that they link to, and
distrust from the hosts of blocked pages back to those that link to them. Both
are personalised PageRank over links between hosts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settle

DAMPING = 0.85
# Ranks are settled when a step changes them by less than this in all, of a sum of 1, and reaches no new host.
TOLERANCE = 1e-6
LINK = r"""(?i)href\s*=\s*["']?((?:https?:)?//[^/?#"'\s>][^"'\s>]*)"""


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, written ``host/path``, that fits a url's host or a parent domain of it, and its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The links of all pages that name a host, as (``from_host``, ``to_host``)."""
    links = F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1)))
    return (pages.select(host(F.col(url_col)).alias("from_host"), links.alias("link"))
            .select("from_host", host(F.regexp_replace("link", "^//", "http://")).alias("to_host")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``trust`` along the links and of ``distrust`` against them, per host.

    ``seeds`` has both as start values per host. Repeated links weigh more,
    links within a host don't count. Steps go on until the ranks are settled,
    so every host that links lead to from a seed has a rank.
    """
    links = links.filter("from_host != to_host and from_host != '' and to_host != ''") \
        .groupBy("from_host", "to_host").agg(F.count("*").alias("n"))
    flows = links.select(F.col("from_host").alias("host"), F.col("to_host").alias("to"), "n", F.lit("trust").alias("kind")) \
        .union(links.select("to_host", "from_host", "n", F.lit("distrust")))
    flows = settle(flows, "flows")
    totals = flows.groupBy("host", "kind").agg(F.sum("n").alias("total"))
    flows = settle(flows.join(totals, ["host", "kind"])
                   .select("host", "kind", "to", (F.lit(DAMPING) * F.col("n") / F.col("total")).alias("part")), "flows")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                         .alias("kind", "value")).filter("value > 0")
    sums = start.groupBy("kind").agg(F.sum("value").alias("total"))
    start = settle(start.join(sums, "kind").select("host", "kind", (F.col("value") / F.col("total")).alias("value")), "seeds")
    ranks, moving = start, not start.isEmpty()
    kept = start.select("host", "kind", (F.col("value") * (1 - DAMPING)).alias("value"), F.lit(0.0).alias("old"))
    while moving:
        moved = flows.join(ranks, ["host", "kind"]).select(F.col("to").alias("host"), "kind",
                                                           (F.col("part") * F.col("value")).alias("value"),
                                                           F.lit(0.0).alias("old"))
        old = ranks.select("host", "kind", F.lit(0.0), "value")
        ranks = settle(moved.union(kept).union(old).groupBy("host", "kind")
                       .agg(F.sum("value").alias("value"), F.sum("old").alias("old")), "ranks")
        change, new = ranks.agg(F.sum(F.abs(F.col("value") - F.col("old"))), F.count_if(F.expr("old = 0 and value > 0"))).first()
        moving = change > TOLERANCE or new > 0
    return ranks.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), F.lit(0.0)).alias(k)
                                       for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that fits, and the ``verdict``.

    ``rules`` maps a short list of ``host/path`` rules to ``allow`` or
    ``block``; the longest that fits decides. Elsewhere a page is blocked if
    its host has more distrust than trust. Null urls and those without ``://``
    have an empty host and path and are allowed.
    """
    judged = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    action = F.try_element_at(F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]), F.col("rule"))
    judged = judged.withColumn("action", action)
    seeds = judged.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("action") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("action") == "block").cast("double").alias("distrust"))
    ranks = spread(seeds, links)
    verdict = F.coalesce("action", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
    return judged.join(ranks, "host", "left").select(F.col("id").alias(id_col), "host", "path", "rule",
                                                     verdict.alias("verdict"), "trust", "distrust")
