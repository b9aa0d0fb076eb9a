"""URL filter by host reputation.

Pages with a known outcome (bad or not) give every host a bad rate.  A host
with few of them leans on its registered domain, which leans on its suffix,
which leans on the whole web.  A host is blocked when its rate is surely, not
just apparently, high.  Fixed rules come before reputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths
    that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
#: Suffixes of two labels under which names are registered; others have one.
TWO_LABEL_SUFFIXES = ("co.uk", "com.au", "co.jp", "com.br", "co.nz", "com.hk")
#: A host is blocked when its bad rate exceeds this at the lower bound, which
#: lies so many standard deviations below the mean.
BLOCK_ABOVE = 0.5
BOUND_SDS = 1.645
#: Bounds of a prior's strength, in pages.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; a null url or one without
    ``://`` has both empty."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def matching_rule(rules: tuple[UrlRule, ...]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits ``host`` and
    ``path``, else null.  Rules are a short, hand-kept list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))
        fits &= F.startswith(F.col("path"), F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def with_levels(hosts: DataFrame) -> DataFrame:
    """Add ``domain`` (registered) and ``suffix`` of ``host``."""
    labels = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2))
    two = last_two.isin(*TWO_LABEL_SUFFIXES)
    depth = F.when(two, 3).otherwise(2)
    tail = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n))
    return hosts.withColumns({"domain": tail(depth), "suffix": F.when(two, last_two).otherwise(tail(F.lit(1)))})


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``rate``, the posterior mean under a beta prior around ``parent``,
    and ``weight``, the pages that the posterior stands for.

    The prior's strength comes from how far the groups' own rates spread
    around their parents' (method of moments): the less, the stronger."""
    noise = F.col("parent") * (1 - F.col("parent"))
    over = (F.col("bad") - F.col("n") * F.col("parent")) ** 2 - F.col("n") * noise
    spread, most = groups.where("n > 1").agg(F.sum(over), F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    share = spread / most if most and spread > 0 else 0.0
    strength = min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / share - 1)) if share else MOST_STRENGTH
    weight = F.col("n") + strength
    return groups.withColumns({"weight": weight, "rate": (F.col("bad") + F.col("parent") * strength) / weight})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's bad rate.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1); nulls are left out.
    Returns ``host``, ``domain``, ``suffix``, ``n``, ``rate`` and ``low`` (the
    lower bound).  Counts are added up per host first, so a host with a third
    of all pages is one row of everything that follows.
    """
    hosts = with_levels(
        outcomes.where("host <> '' AND bad IS NOT NULL")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    ).persist()
    bad, pages = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*totals).withColumn("parent", F.lit((bad + 1.0) / (pages + 2.0))))
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("parent")), "suffix"))
    shrunk = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("parent")), "domain"))
    sd = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return shrunk.select("host", "domain", "suffix", "n", "rate", (F.col("rate") - BOUND_SDS * sd).alias("low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest fitting rule's
    name or null), ``low`` (lower bound of the host's bad rate) and
    ``verdict``.  A host without outcomes, or an empty one, is allowed."""
    known = host_reputation(outcomes).select(F.col("host").alias("_host"), "low")
    judged = with_host_and_path(pages).withColumn("_rule", matching_rule(rules))
    return judged.join(known, F.col("host") == F.col("_host"), "left").select(
        *[c for c in judged.columns if c != "_rule"],
        F.col("_rule.rule").alias("rule"),
        "low",
        F.coalesce("_rule.verdict", F.when(F.col("low") > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"),
    )


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``host`` and ``bad`` of the pages whose document is labelled.

    A page's url ends in the id of the document that it shows; a document of
    low quality or with toxic text is a bad outcome."""
    shown = F.regexp_extract("path", r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    known = labels.select(
        F.col("doc_id").alias("_doc"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    return (
        with_host_and_path(pages.select("url"))
        .withColumn("_shown", F.when(shown != "", shown).cast("bigint"))
        .join(known, F.col("_shown") == F.col("_doc"))
        .select("host", "bad")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    outcomes = page_outcomes(pages, read_table(spark, source_dir, "labels"))
    return judge_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict", "low")
