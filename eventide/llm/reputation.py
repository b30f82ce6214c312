"""Filtering urls by rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import lower_ascii, restore_row, saved, table, with_row

#: Under two-letter country domains these labels belong to the public suffix, as in co.uk or com.mx.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "mil", "ne", "net", "or", "org")
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (name, verdict), or null; of equally long ones the first."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<name:string,verdict:string>")


def host_levels(host: Column) -> dict[str, Column]:
    """The host with its registered domain and public suffix, without user name and port.

    The suffix is the last label, or the last two where a country domain shares out
    names under one of ``SHARED_LABELS``.  An IP address is all three at once.
    """
    bare = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    address = bare.rlike(r"^([0-9]+\.){3}[0-9]+$|^\[")
    long = bare.rlike(rf"(^|\.)({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    last = lambda labels: F.substring_index(bare, ".", -labels)
    return {
        "suffix": F.when(address, bare).when(long, last(2)).otherwise(last(1)),
        "domain": F.when(address, bare).when(long, last(3)).otherwise(last(2)),
        "host": bare,
    }


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """For each level a table (name, bad, strength): the posterior of the share of bad pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean) of labelled pages.  All pages
    together give the prior of the suffixes, each suffix that of its registered
    domains, and each domain that of its hosts.  A posterior is a beta
    distribution with mean ``bad`` and ``strength`` counts behind it.

    How much a child trusts its parent is estimated from the data: the less the
    children of one level differ beyond chance, the larger the prior's count
    (method of moments, kept between 2 and 1,000).
    """
    named = outcomes.select(F.col("bad").cast("long").alias("bad"), *(c.alias(n) for n, c in host_levels(F.col("host")).items()))
    hosts = saved(named.groupBy(*LEVELS).agg(F.count("*").alias("n"), F.sum("bad").alias("k")), "host-outcomes")
    # One label of each outcome beforehand, so that the first prior is never certain.
    parent = hosts.agg(
        F.lit("").alias("above"),
        ((F.coalesce(F.sum("k"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("mean"),
    )
    result = {}
    for i, level in enumerate(LEVELS):
        above = F.col(LEVELS[i - 1]) if i else F.lit("")
        seen = hosts.groupBy(above.alias("above"), F.col(level).alias("name")).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        seen = seen.join(parent, "above")
        chance = F.col("mean") * (1 - F.col("mean"))
        # E[(k - n m)^2] = n v (1 + (n - 1) c) for variance v and correlation c within a child.
        excess = F.sum((F.col("k") - F.col("n") * F.col("mean")) ** 2 - F.col("n") * chance)
        correlation = F.coalesce(F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * chance)), F.lit(0.0))
        prior = seen.agg(F.least(F.lit(1000.0), F.greatest(F.lit(2.0), 1 / F.greatest(correlation, F.lit(1e-3)) - 1)).alias("prior"))
        posterior = seen.crossJoin(F.broadcast(prior)).select(
            "name",
            ((F.col("k") + F.col("prior") * F.col("mean")) / (F.col("n") + F.col("prior"))).alias("bad"),
            (F.col("n") + F.col("prior")).alias("strength"),
        )
        result[level] = saved(posterior, f"reputation-{level}")
        parent = result[level].select(F.col("name").alias("above"), F.col("bad").alias("mean"))
    return result


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), max_bad: float = 0.5, deviations: float = 1.645
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``bad_bound`` and ``verdict`` (allow or block).

    The longest fitting rule decides.  Without one, the url is blocked when the
    lower posterior bound of its host's share of bad pages exceeds ``max_bad``:
    the mean less ``deviations`` standard deviations of the beta posterior (1.645
    for about 95%).  So a host is blocked on evidence, never for want of it.  A host without labelled pages takes the posterior of its
    registered domain, else of its suffix.  Hosts of which nothing is known
    are allowed.

    ``outcomes`` has ``url`` and ``bad`` (boolean) of labelled pages; rows with a
    null outcome are left out.  A null url, or one without ``://``, has an empty
    host and path; it fits no rule.  Repeated pages are judged alike, and empty
    tables give an empty result or no reputation.  Input columns named like a new
    one are replaced.
    """
    known = outcomes.where("bad is not null").select(host_of(F.col("url")).alias("host"), "bad")
    tables = host_reputation(known.where("host <> ''"))
    packed = with_row(pages, host=host_of(F.col("url")), path=path_of(F.col("url")))
    packed = packed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    names = packed.select("host").distinct()
    names = names.select(F.col("host").alias("of"), *(c.alias(n) for n, c in host_levels(F.col("host")).items()))
    for level, posterior in tables.items():
        bound = F.col("bad") - deviations * F.sqrt(F.col("bad") * (1 - F.col("bad")) / (F.col("strength") + 1))
        names = names.join(posterior.select(F.col("name").alias(level), bound.alias(f"{level}_bound")), level, "left")
    bounds = names.select("of", F.coalesce(*(f"{level}_bound" for level in reversed(LEVELS))).alias("bound"))
    # Written first, so that Spark knows the size: a small table of hosts is copied to all tasks, and no busy host fills one.
    bounds = saved(bounds, "host-bounds")
    judged = packed.join(bounds, packed["host"] == bounds["of"], "left")
    return restore_row(
        judged, host=F.col("host"), path=F.col("path"), rule=F.col("rule")["name"], bad_bound=F.col("bound"),
        verdict=F.coalesce(F.col("rule")["verdict"], F.when(F.col("bound") > max_bad, "block").otherwise("allow")),
    )


def document_of(url: Column) -> Column:
    """The id of the document that a page shows: the number at the end of its path, or null."""
    return F.regexp_extract(path_of(url), r"/([0-9]+)(?:\.html)?/?$", 1).try_cast("long")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url.

    A page's label is that of the document that its url's path names; low quality
    and toxic text both count as bad.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    labels = table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    outcomes = pages.select("url", document_of(F.col("url")).alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, outcomes, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_bound")
