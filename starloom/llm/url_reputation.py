"""URL filter: explicit host and path rules first, then an empirical-Bayes reputation of the host.

The share of bad pages of a host is estimated by beta-binomial shrinkage along host, registered domain
and public suffix: each level's posterior mean is the prior mean of the level below, so a host with few
pages is judged mostly by its domain, and a domain with few pages by its suffix. A host is blocked if
the lower bound of its posterior share of bad pages is high enough.

Only counts per host travel between tasks; they are summed before the shuffle, so a host with a third
of all pages is one row per task. A null url, or one without ``://``, has an empty host and path; such
pages share the reputation of the empty host.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Public suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")

LEVELS = ("suffix", "domain", "host")


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits the host, or a parent domain of it, and the start of the path."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _levels(host: Column) -> dict[str, Column]:
    two = F.substring_index(host, ".", -2)
    is_two = two.isin(*TWO_LABEL_SUFFIXES)
    return {
        "suffix": F.when(is_two, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(is_two, F.substring_index(host, ".", -3)).otherwise(two),
        "host": host,
    }


def host_reputation(outcomes: DataFrame, strength: float = 8.0, z: float = 1.645) -> DataFrame:
    """One row per host with the posterior mean and bounds of its share of bad pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null means not labelled and counts for nothing).
    ``strength`` is the number of pages that a level's prior weighs.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
    rows = counts.withColumns({k: v for k, v in _levels(F.col("host")).items() if k != "host"})
    by_domain = rows.groupBy("suffix", "domain").agg(F.sum("n").alias("n_domain"), F.sum("k").alias("k_domain"))
    by_suffix = by_domain.groupBy("suffix").agg(F.sum("n_domain").alias("n_suffix"), F.sum("k_domain").alias("k_suffix"))
    overall = by_suffix.agg(((F.sum("k_suffix") + 0.5) / (F.sum("n_suffix") + 1)).alias("prior"))
    shrunk = lambda k, n, prior: (F.col(k) + strength * F.col(prior)) / (F.col(n) + strength)
    suffixes = by_suffix.join(F.broadcast(overall)).select("suffix", shrunk("k_suffix", "n_suffix", "prior").alias("suffix_mean"))
    domains = by_domain.join(suffixes, "suffix").select("suffix", "domain", shrunk("k_domain", "n_domain", "suffix_mean").alias("domain_mean"))
    mean = shrunk("k", "n", "domain_mean")
    spread = z * F.sqrt(F.col("bad_mean") * (1 - F.col("bad_mean")) / (F.col("n") + strength + 1))
    return rows.join(domains, ["suffix", "domain"]).withColumn("bad_mean", mean).select(
        "host", "n", "k", "bad_mean",
        F.greatest(F.col("bad_mean") - spread, F.lit(0.0)).alias("bad_low"),
        F.least(F.col("bad_mean") + spread, F.lit(1.0)).alias("bad_high"),
    )


def filter_urls(pages: DataFrame, bad: Column, rules: tuple[UrlRule, ...] = (), url: str = "url", block_from: float = 0.5) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``bad_low`` to every page.

    ``bad`` is the labelled outcome of a page, or null. A page that no rule fits is blocked if its
    host's lower bound of bad pages is at least ``block_from``.
    """
    rows = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    reputation = host_reputation(rows.select("host", bad.alias("bad"))).select("host", "bad_low")
    ruled = longest_rule(rules, F.col("host"), F.col("path"))
    judged = rows.withColumn("__ruled", ruled).join(reputation, "host")
    by_host = F.when(F.col("bad_low") >= block_from, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("__ruled.rule"), "verdict": F.coalesce("__ruled.verdict", by_host)}).drop("__ruled")
