"""Judge web pages by the reputation of their hosts, learned from labelled pages.

A host's share of good pages follows a beta-binomial model.  Its prior comes from the
registered domain, the domain's from the public suffix and the suffix's from all pages;
the strength of each prior is estimated from how much the children of a level differ.  A
host with few labels thus stands near its domain, and one with many stands for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second-level labels under which country domains register names, as in ``co.uk``; any other suffix is the last label.
REGISTRIES = ("ac", "co", "com", "edu", "go", "gob", "gov", "gub", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")

#: A host is blocked if even the upper bound of its share of good pages is below this.
LEAST_GOOD = 0.5
#: Standard deviations between the posterior mean and its bound.
BOUND = 1.64

_STRENGTHS = (1.0, 1000.0)


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with a prefix."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path of a url, without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(F.rlike(two, F.lit(rf"^(?:{'|'.join(REGISTRIES)})\.[a-z]{{2}}$")), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column, suffix: Column) -> Column:
    return F.when(F.instr(suffix, ".") > 0, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(level: DataFrame) -> DataFrame:
    """Add the posterior ``mean`` and ``weight`` to rows of ``n``, ``good`` and the prior mean ``above``."""
    spread = F.col("above") * (1 - F.col("above"))
    excess, most = level.agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("above"), 2) - F.col("n") * spread),
        F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()
    alike = excess / most if most else 0.0
    low, high = _STRENGTHS
    strength = min(high, max(low, 1 / alike - 1)) if alike > 0 else high
    weight = F.col("n") + strength
    return level.withColumn("mean", (F.col("good") + strength * F.col("above")) / weight).withColumn("weight", weight)


def host_reputation(pages: DataFrame, url: str = "url", good: str = "good") -> DataFrame:
    """The posterior share of good pages of every host.

    ``good`` is true, false, or null for pages without a label.  Returns ``host``, ``n`` and
    ``n_good`` (labelled and good pages), ``good_share`` (posterior mean) and ``good_at_most``
    (its upper bound).  Urls without a host share the empty one.  Repeated rows count again.
    Without any labels every host has the share 0.5.
    """
    labelled = F.col(good).isNotNull()
    hosts = pages.groupBy(host_of(F.col(url)).alias("host")).agg(
        F.count(F.when(labelled, 1)).alias("n"), F.count(F.when(F.col(good), 1)).alias("good"))
    hosts = hosts.withColumn("suffix", _suffix(F.col("host"))).withColumn("domain", _domain(F.col("host"), F.col("suffix")))
    total, successes = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()

    counts = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("above", F.lit((successes + 1) / (total + 2))))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*counts)
                      .join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix"))
    judged = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("above")), "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return judged.select("host", "n", F.col("good").alias("n_good"), F.col("mean").alias("good_share"),
                         F.least(F.lit(1.0), F.col("mean") + BOUND * deviation).alias("good_at_most"))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), url: str = "url", good: str = "good",
               keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url, else by its host's reputation.

    Returns the columns in ``keep``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``good_at_most``, one row per page.  Null urls and urls without ``://`` have an empty host and
    path and are judged like any other host.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    named = [*keep, host.alias("host"), path.alias("path")]
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(_fits(r, F.col("host"), F.col("path")), r.host + r.path).otherwise(rule)
        verdict = F.when(_fits(r, F.col("host"), F.col("path")), r.verdict).otherwise(verdict)
    reputation = host_reputation(pages, url, good).select("host", "good_at_most")
    learned = F.when(F.col("good_at_most") < LEAST_GOOD, "block").otherwise("allow")
    return pages.select(*named).join(reputation, "host", "left").select(
        *keep, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "good_at_most")
