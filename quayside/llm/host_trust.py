"""URL filtering by host rules and by trust that flows over links.

Listed rules decide the urls they fit. All other urls follow their host, which
is judged by its links: trust flows from hosts with allowed pages to the hosts
they link to, and distrust flows from hosts with blocked pages back to the
hosts that link to them. Both are personalised PageRank, over the host graph
and over its reverse.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.session import read_table

# (verdict, host, path): fits the host and its subdomains below that path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLLOW = 0.85  # the part of a host's score that its links pass on
LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url):
    """The lower-case host of a url column; empty if the url is null or has no `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url):
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host, path, rules):
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts of `pages` (host, html).
    Relative links stay on their host and so say nothing about others."""
    href = F.explode(F.regexp_extract_all(F.col("html"), F.lit(LINK), 1)).alias("href")
    target = F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href")).otherwise(F.col("href"))
    return (pages.where("host != ''").select("host", href)
            .select(F.col("host").alias("source"), F.when(target.contains("://"), url_host(target)).otherwise(F.col("host")).alias("target"))
            .where("target != '' and target != source").groupBy("source", "target").agg(F.count("*").alias("links")))


def propagate(work: Workspace, links: DataFrame, seeds: DataFrame, follow: float = FOLLOW,
              tolerance: float = 1e-4) -> DataFrame:
    """(kind, host, score): personalised PageRank from `seeds` (kind, host,
    score), along the links for kind `trust` and against them for `distrust`.
    Ends when a round changes all scores together by less than `tolerance` of
    the seeds' sum, which comes nearer by the factor `follow` with every round."""
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    out = work.store(ways.groupBy("kind", "host").agg(F.sum("links").alias("out")), "out")
    ways = work.store(work.store(ways, "ways").join(out, ["kind", "host"])
                      .select("kind", "host", "to", (F.col("links") / F.col("out")).alias("share")), "shares")
    seeds = work.store(seeds, "seeds")
    limit = tolerance * (seeds.agg(F.sum("score")).first()[0] or 0)
    scores = seeds
    for turn in count():
        arriving = ways.join(scores, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("share") * F.col("score") * follow).alias("score"), F.lit(0.0).alias("was"))
        parts = arriving.union(seeds.select("kind", "host", F.col("score") * (1 - follow), F.lit(0.0))).union(
            scores.select("kind", "host", F.lit(0.0), "score"))
        new = work.store(parts.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("was").alias("was")), f"scores-{turn}")
        change = new.agg(F.sum(F.abs(F.col("score") - F.col("was")))).first()[0] or 0
        scores = new.select("kind", "host", "score")
        if change <= limit:
            break
    return scores


def judge_urls(spark: SparkSession, pages: DataFrame, rules=URL_RULES, limit: float = 0.5) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id,
    url, html).

    Seeds carry one unit for each page that a rule allows or blocks. A host is
    blocked if its distrust exceeds its trust by what rules on the part `limit`
    of its pages would give it.
    Urls without a host are allowed.
    """
    work = Workspace(spark, "host_trust")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), "html", host.alias("host"), path.alias("path"))
    ruled = work.store(parsed.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("found")), "ruled")
    counts = work.store(ruled.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("found.verdict") == "allow").alias("trust"),
        F.count_if(F.col("found.verdict") == "block").alias("distrust")), "hosts")
    seeds = counts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
    scores = propagate(work, work.store(host_links(parsed), "links"),
                       seeds.where("score > 0").select("kind", "host", F.col("score").cast("double").alias("score")))
    balance = work.store(scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score"))).alias("balance")), "balance")
    blocked = work.store(counts.join(balance, "host").where(F.col("balance") > limit * (1 - FOLLOW) * F.col("pages"))
                         .select("host", F.lit("block").alias("by_links")), "blocked")
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts for the urls of all pages."""
    return judge_urls(spark, read_table(spark, base, "pages").select("page_id", "url", "html"))
