"""URL filter: rules by host and path, and trust propagated over links between hosts.

Trust starts at hosts with allowed pages and flows along links; distrust starts
at hosts with blocked pages and flows against them, to those who link there.
Both are personalised PageRanks over the host graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.session import Scratch

#: (verdict, host, path prefix)
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; both null if none does."""
    text = verdict = F.lit(None).cast("string")
    for outcome, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        text, verdict = F.when(fits, F.lit(name + prefix)).otherwise(text), F.when(fits, F.lit(outcome)).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (src, dst, n) from the absolute ``href`` targets in ``html``."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""), F.lit(1)))
    links = pages.select(F.col("host").alias("src"), target.alias("url"))
    links = links.withColumn("url", F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    return (links.select("src", host_and_path(F.col("url"))[0].alias("dst"))
            .filter("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count("*").alias("n")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank (host, score) from ``seeds`` (host, seed) along ``links`` (src, dst, n).

    Scores keep the scale of the seeds, so that those of different seeds can be
    compared.  Hosts that nothing reaches are left out.  Weight that reaches a host without
    links ends there.  Rounds go on until what still flows is below
    ``tolerance`` of the seeds; the flow shrinks by ``damping`` each round.
    """
    scratch = Scratch(links.sparkSession, "hosts")
    total = seeds.agg(F.sum("seed")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("score")).limit(0)
    shares = links.join(links.groupBy("src").agg(F.sum("n").alias("all")), "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share"))
    shares = scratch.save(shares, "links", rotate=False)
    flow = scratch.save(seeds.select("host", (F.col("seed") * (1 - damping)).alias("score")), "flow", rotate=False)
    scores = flow
    while True:
        flow = scratch.save(flow.join(shares, flow["host"] == shares["src"]).groupBy(F.col("dst").alias("host"))
                            .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")), "flow")
        moving = flow.agg(F.sum("score")).first()[0]
        if not moving or moving < tolerance * (1 - damping) * total:
            return scores
        scores = scratch.save(scores.union(flow).groupBy("host").agg(F.sum("score").alias("score")), "scores")
        scratch.drop_older(keep=4)


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages with ``url`` and ``html``; columns of these names are replaced.

    A page takes the verdict of its longest rule.  Others are judged by host:
    blocked if distrust makes up more than ``threshold`` of the host's trust and
    distrust, else allowed, as are hosts that neither reaches.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    text, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": text, "verdict": verdict})

    links = Scratch(pages.sparkSession, "hosts").save(host_links(judged.select("host", "html")), "host-links", rotate=False)
    seeds = judged.filter("verdict is not null and host != ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").cast("double").alias("allow"), F.count_if(F.col("verdict") == "block").cast("double").alias("block"))
    seeds = Scratch(pages.sparkSession, "hosts").save(seeds, "seeds", rotate=False)
    trust = propagate(seeds.select("host", F.col("allow").alias("seed")).filter("seed > 0"), links)
    distrust = propagate(seeds.select("host", F.col("block").alias("seed")).filter("seed > 0"),
                         links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    blocked = (trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
               .filter(F.coalesce("distrust", F.lit(0.0)) > threshold * (F.coalesce("trust", F.lit(0.0)) + F.coalesce("distrust", F.lit(0.0))))
               .select("host", F.lit("block").alias("_host_verdict")))
    return (judged.drop("html").join(blocked, "host", "left")
            .withColumn("verdict", F.coalesce("verdict", "_host_verdict", F.lit("allow"))).drop("_host_verdict"))
