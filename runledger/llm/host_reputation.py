"""Judge URLs by rules, and where no rule fits by the reputation of their host.

A host with few judged pages says little about its next page. So the share of blocked pages is estimated in
steps: all pages, then the suffix (``com``), the registered domain and the host, each starting from the
estimate above it as a beta prior. How much the prior weighs against a host's own pages is estimated from
how much hosts really differ (empirical Bayes). A host without judged pages has the estimate of its domain,
or else of its suffix or of all pages. A page is blocked only if the host's share of blocked pages is above
the limit with high probability.

All of it runs on built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


LEVELS = ["suffix", "domain", "host"]
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), *_LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of length, text and verdict; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _levels(host: Column, wide_suffixes: list[str]) -> list[Column]:
    """Suffix, registered domain and host. Hosts without a dot, and numeric ones, are their own domain."""
    wide = F.lit(False)
    for suffix in wide_suffixes:
        wide = wide | host.endswith("." + suffix)
    labels = F.when(wide, 2).otherwise(1)
    suffix, domain = (F.when(labels == 2, F.substring_index(host, ".", -2 - i)).otherwise(F.substring_index(host, ".", -1 - i)) for i in (0, 1))
    numeric = host.rlike(r"^[0-9.]+(?::[0-9]+)?$")
    return [F.when(numeric, "").otherwise(suffix).alias("suffix"), F.when(numeric, host).otherwise(domain).alias("domain"), host.alias("host")]


def _shrunk(counts: DataFrame, level: str, above: DataFrame | None, mean: float, total: int) -> DataFrame:
    """Posterior ``a`` and ``b`` of each group of a level, with the groups above as priors.

    The weight of the prior follows from the spread of the groups around it (method of moments). A group without
    outcomes takes ``passed_on`` from the group above, the share there with a prior that weighs one page at
    least, so that a single page does not speak for a whole domain. Its own weight is what the uncertainty of
    that share (from ``size`` pages) and the spread of the groups leave.
    """
    keys = LEVELS[: LEVELS.index(level) + 1]
    groups = counts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    if above is None:
        groups = groups.withColumns({"prior": F.lit(mean), "passed_on": F.lit(mean), "size": F.lit(total + 1.0)})
    else:
        share = (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")
        groups = groups.join(above.select(*keys[:-1], share, "passed_on", "size"), keys[:-1])
    bad, n, prior, passed_on, size = map(F.col, ("bad", "n", "prior", "passed_on", "size"))
    noise = prior * (1 - prior)
    moments = groups.agg(F.sum((bad - n * prior) ** 2 - n * noise), F.sum(n * (n - 1) * noise)).first()
    spread = min(max((moments[0] or 0.0) / (moments[1] or 1.0), 0.01), 0.9)
    weight = 1 / spread - 1
    least = max(weight, 1.0)
    certain = (1 - spread) * size / (size + 1)
    new_weight = certain / (1 - certain)
    judged = n > 0
    return groups.select(
        *keys,
        F.when(judged, bad + weight * prior).otherwise(new_weight * passed_on).alias("a"),
        F.when(judged, n - bad + weight * (1 - prior)).otherwise(new_weight * (1 - passed_on)).alias("b"),
        F.when(judged, (bad + least * passed_on) / (n + least)).otherwise(passed_on).alias("passed_on"),
        F.when(judged, n + least).otherwise(new_weight).alias("size"),
    )


def host_reputation(outcomes: DataFrame, wide_suffixes: list[str]) -> DataFrame:
    """``(host, a, b)``: the beta posterior of the share of bad pages of each host in ``outcomes(host, bad)``.

    Outcomes are 0 or 1, or null for a page that was not judged. Rows with a null host are left out.
    """
    hosts = outcomes.where(F.col("host").isNotNull()).groupBy("host")
    hosts = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
    counts = hosts.select(*_levels(F.col("host"), wide_suffixes), "bad", "n")
    total = counts.agg(F.sum("bad"), F.sum("n")).first()
    bad, n = total[0] or 0, total[1] or 0
    level = None
    for name in LEVELS:
        level = _shrunk(counts, name, level, (bad + 0.5) / (n + 1), n)
    return level.select("host", "a", "b")


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    url_col: str = "url",
    most_bad: float = 0.5,
    certainty: float = 1.645,
    wide_suffixes: list[str] = ["co.uk", "com.au", "co.jp", "com.br"],
) -> DataFrame:
    """All rows of ``pages`` as the struct ``row``, with ``host``, ``path``, the fitting ``rule`` and the ``verdict``.

    Verdicts of rules are also the judged outcomes that the reputation of hosts is learned from. A page
    without a rule is blocked if the lower bound of its host's posterior share of blocked pages (``certainty``
    standard deviations below the mean) is above ``most_bad``. A page without a host is allowed.

    Null URLs and URLs without ``://`` have an empty host and path. Repeated rows are judged one by one, and
    an empty table gives an empty result. ``rules`` is a short list that becomes part of the query.
    """
    url = F.col("row").getField(url_col)
    parsed = pages.select(F.struct("*").alias("row")).select("row", url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = ruled.where("host != ''").select("host", (F.col("fit.verdict") == "block").cast("int").alias("bad"))
    size = F.col("a") + F.col("b")
    low = F.col("a") / size - certainty * F.sqrt(F.col("a") * F.col("b") / (size**2 * (size + 1)))
    bad_hosts = host_reputation(known, wide_suffixes).where(low > most_bad).select("host", F.lit("block").alias("reputation"))
    return ruled.join(bad_hosts, "host", "left").select(
        "row", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "reputation", F.lit("allow")).alias("verdict")
    )
