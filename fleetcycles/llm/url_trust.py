"""Allow or block web pages by url rules, and by link trust where no rule fits.

Trust flows along links from hosts whose pages the rules allow; distrust flows
against them, from blocked hosts to those that link there.  Both are
personalised PageRanks over host-to-host links.  Each host seeds as much as the
share of its pages that rules allow, or block, so that both are on one scale: a
host linked from many trusted ones outweighs a link of its own to a blocked one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize

#: Host and path prefix, with the verdict for pages below them.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Host of an absolute link, with or without a scheme.
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = F.expr(f"coalesce(if(instr(`{url}`, '://') > 0, substring(`{url}`, instr(`{url}`, '://') + 3), ''), '')")
    return (F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path, or NULL."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                           & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def rank(links: DataFrame, seeds: DataFrame, damping: float, rounds: int, tolerance: float) -> DataFrame:
    """Personalised PageRank (host, score) over links (source, target, share) from seeds (host, mass).

    Scores add up to at most the mass of all seeds.
    """
    start = seeds.select("host", (F.col("mass") * (1 - damping)).alias("score"))
    scores = start
    for _ in range(rounds):
        moved = (links.join(scores, links.source == scores.host)
                 .groupBy(F.col("target").alias("host")).agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score")))
        new = materialize(start.unionByName(moved).groupBy("host").agg(F.sum("score").alias("score")))
        both = new.select("host", "score", F.lit(0.0).alias("old")).unionByName(
            scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("old")))
        change, total = (both.groupBy("host").agg(F.sum("score").alias("score"), F.sum("old").alias("old"))
                         .agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first())
        scores = new
        if (change or 0) <= tolerance * (total or 0):
            break
    return scores


def url_verdicts(pages: DataFrame, rules: dict[str, str] = RULES, damping: float = 0.85, rounds: int = 40,
                 tolerance: float = 1e-6, most_distrust: float = 0.5, least_distrust: float = 0.01) -> DataFrame:
    """Judge each page (page_id, url, html) and return page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides.  Elsewhere a host is blocked if its
    distrust is over ``least_distrust`` and more than ``most_distrust`` of its trust
    and distrust together; a host whose pages are all blocked starts with a
    distrust of ``1 - damping``.  A host's own blocked pages count against its other
    pages only if they are over half of all; what they say about hosts that link
    there always counts.  Hosts that neither score reaches are allowed.

    A url that is NULL or has no ``://`` has an empty host and path, fits no rule and
    is allowed.  NULL html holds no links.  Repeated pages count as often as they
    occur.  ``rounds`` bounds the error of a score by ``damping ** rounds``.
    """
    host, path = url_parts()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = judged.withColumn("rule", fitting_rule(rules))
    ruled = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")]
    share = lambda verdict: F.avg(F.when(ruled == verdict, 1).otherwise(0))
    hosts = materialize(judged.where("host != ''").groupBy("host").agg(
        share("allow").alias("trusted"), share("block").alias("blocked")).where("trusted + blocked > 0"))
    found = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    links = (judged.where("host != ''").select(F.col("host").alias("source"), found.alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target")
             .groupBy("source", "target").count())
    links = materialize(links)

    def spread(source: str, target: str, seed: str) -> DataFrame:
        total = links.groupBy(source).agg(F.sum("count").alias("all"))
        shares = links.join(total, source).select(F.col(source).alias("source"), F.col(target).alias("target"),
                                                  (F.col("count") / F.col("all")).alias("share"))
        return rank(shares, hosts.where(f"{seed} > 0").select("host", F.col(seed).alias("mass")), damping, rounds, tolerance)

    own = F.when(F.col("blocked") <= 0.5, (1 - damping) * F.col("blocked")).otherwise(0)
    scores = (spread("source", "target", "trusted").withColumnRenamed("score", "trust")
              .join(spread("target", "source", "blocked").withColumnRenamed("score", "distrust"), "host", "full")
              .join(hosts.select("host", own.alias("own")), "host", "left"))
    out = judged.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust", "own"])
    against = F.col("distrust") - F.col("own")
    distrusted = (against > least_distrust) & (against > most_distrust * (F.col("trust") + against))
    return out.select("page_id", "host", "path", "rule",
                      F.coalesce(ruled, F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_verdicts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
