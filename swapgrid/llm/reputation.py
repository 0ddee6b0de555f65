"""Filtering URLs by host rules and host reputation.

A host's share of bad pages is estimated from labelled pages by empirical
Bayes: few pages say little, so the estimate leans on the host's registered
domain, which leans on its suffix, which leans on all pages.  How strongly is
learnt from how much the rates differ at each level.  A host is blocked when
even the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.expressions import LOWER, UPPER

#: Highest tolerable share of bad pages, and standard deviations below the posterior mean that must exceed it.
MOST_BAD, DEVIATIONS = 0.5, 1.64
#: Share of the variance between units of a level that is real, when it cannot be told from chance.
LEAST_SPREAD, MOST_SPREAD = 0.001, 0.9
#: Hosts up to this many are sent to every task; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000

#: (verdict, host, beginning of the path)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, with A-Z lower-cased; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Longest rule (host and path) that fits, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for judged, of_host, of_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(of_path)
        name = F.when(fits, of_host + of_path).otherwise(name)
        verdict = F.when(fits, judged).otherwise(verdict)
    return name, verdict


def _domain(host: Column) -> Column:
    """Registered domain: the last two labels, or three under a suffix like co.uk."""
    return F.regexp_extract(host, r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$", 1)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host from labelled pages (host, bad).

    Returns host, bad_rate (posterior mean) and bad_bound (its lower bound).
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.col("bad").cast("int")).alias("x")).fillna(0, ["x"])
    hosts = hosts.withColumn("domain", _domain(F.col("host"))).withColumn("suffix", F.regexp_replace("domain", r"^[^.]+\.", "")).checkpoint()
    total = hosts.agg(F.sum("x"), F.sum("n")).first()
    overall = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1.0)
    parents = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = ["host", "domain", "suffix"][["host", "domain", "suffix"].index(level) :]
        units = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        if parents is None:
            units = units.withColumn("prior", F.lit(overall))
        else:
            units = units.join(parents.select(above, F.col("mean").alias("prior")), above)
        chance = F.col("prior") * (1 - F.col("prior"))
        seen = units.where("n > 0").agg(F.avg((F.col("x") / F.col("n") - F.col("prior")) ** 2 / chance), F.avg(1 / F.col("n"))).first()
        spread = (seen[0] - seen[1]) / (1 - seen[1]) if seen[0] is not None and seen[1] < 1 else LEAST_SPREAD
        strength = 1 / min(max(spread, LEAST_SPREAD), MOST_SPREAD) - 1
        weight = F.col("n") + strength
        parents = units.withColumn("mean", (F.col("x") + strength * F.col("prior")) / weight).withColumn("weight", weight)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return parents.select("host", F.col("mean").alias("bad_rate"), (F.col("mean") - DEVIATIONS * deviation).alias("bad_bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], bad: Column) -> DataFrame:
    """Verdict on the URL of every page.

    `pages` has page_id and url, and the columns that `bad` is computed from: a
    boolean label, null for unlabelled pages.  Returns page_id, host, path,
    rule (the longest that fits, or null), verdict (allow or block: the rule's,
    else by reputation) and bad_rate of the host.  A url that is null or has no
    `://` has an empty host and path, and is judged with its like.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    reputation = host_reputation(pages.select(host.alias("host"), bad.alias("bad"))).checkpoint()
    if reputation.count() <= BROADCAST_HOSTS:
        reputation = F.broadcast(reputation)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(F.col("bad_bound") > MOST_BAD, "block").otherwise("allow")
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .join(reputation, "host", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_reputation).alias("verdict"), "bad_rate")
    )
