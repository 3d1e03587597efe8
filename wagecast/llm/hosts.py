"""URL filtering by rules and by the reputation of hosts.

A host's share of poor pages is estimated by empirical Bayes: few pages say
little, so each host starts from its registered domain's share, the domain from
its suffix's, the suffix from that of all pages. How strongly children follow
their parent is learned from how much they differ. A host is blocked when its
poor share exceeds the limit even at the lower bound of its posterior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.session import freeze
from wagecast.sources.tables import read_table

# (host, path, verdict): a rule fits its host and all subdomains if the path begins with the rule's.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "ne.jp", "com.br", "co.in", "co.nz", "co.za")
MAX_POOR_SHARE = 0.2
# Standard deviations between a posterior's mean and its lower bound: 95 % lie above.
BOUND = 1.645


def host(url: Column) -> Column:
    """Lower-cased (A-Z) text after the first :// up to /, ?, # or the end; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Text after the host up to ?, # or the end; empty if there is no ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits the columns host and path; NULL if none does."""
    fits = [F.when(((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(start)),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits)


def with_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``poor``: whether the page's document is labelled poor; NULL if it has no label.

    A page shows the document whose id is the last number in its URL's path.
    ``labels`` has doc_id and quality (0 or 1); a document with several labels
    is poor if one of them says so.
    """
    shown = F.regexp_extract(path(F.col("url")), r"(\d+)\D*$", 1).try_cast("long")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_shown")).agg(
        (F.min("quality") == 0).alias("poor"))
    return pages.withColumn("_shown", shown).join(known, "_shown", "left").drop("_shown")


def reputation(outcomes: DataFrame) -> DataFrame:
    """(host, pages, poor_share, poor_bound) from ``outcomes`` (host, poor: boolean).

    The posterior of a host's poor share is a beta distribution; ``poor_share`` is
    its mean, ``poor_bound`` its lower bound. Outcomes that are NULL don't count;
    a host without any keeps the share of its domain.
    """
    labels = F.split("host", r"\.")
    long_suffix = F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES)
    hosts = freeze(outcomes.groupBy("host").agg(F.count("poor").alias("pages"), F.count_if("poor").alias("poor")).select(
        "host", "pages", "poor",
        F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)).alias("domain"),
        F.when(long_suffix, F.substring_index("host", ".", -2)).otherwise(F.element_at(labels, -1)).alias("suffix")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("poor").alias("poor"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("poor").alias("poor"))

    overall = hosts.agg((F.coalesce(F.sum("poor"), F.lit(0)) + 1) / (F.coalesce(F.sum("pages"), F.lit(0)) + 2)).first()[0]
    by_suffix = _shrunk(suffixes.withColumn("prior", F.lit(overall)))
    by_domain = _shrunk(domains.join(by_suffix.select("suffix", F.col("share").alias("prior")), "suffix"))
    host_level = _shrunk(hosts.join(by_domain.select("domain", F.col("share").alias("prior")), "domain"))
    weight = F.col("pages") + F.col("strength")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1))
    return host_level.select("host", "pages", F.col("share").alias("poor_share"),
                             F.greatest(F.lit(0.0), F.col("share") - BOUND * deviation).alias("poor_bound"))


def _shrunk(level: DataFrame) -> DataFrame:
    """Add ``share``, the posterior mean of each row's poor share, and ``strength``, the pages that its ``prior`` is worth.

    The more the shares of a level differ beyond chance, the less its prior is
    worth, by the method of moments; between 1 and 1,000 pages.
    """
    n, k, rows = F.sum("pages"), F.sum("poor"), F.count_if(F.col("pages") > 0)
    mean = (k + 0.5) / (n + 1)
    spread = F.sum(F.try_divide(F.col("poor") * F.col("poor"), F.col("pages"))) - mean * k
    excess = F.try_divide(spread, mean * (1 - mean)) - (rows - 1)
    room = n - F.try_divide(F.sum(F.col("pages") * F.col("pages")), n) - (rows - 1)
    alike = min(0.5, max(0.001, level.agg(F.try_divide(excess, room)).first()[0] or 0.0))
    strength = (1 - alike) / alike
    return level.withColumn("strength", F.lit(strength)).withColumn(
        "share", (F.col("poor") + F.col("prior") * strength) / (F.col("pages") + strength))


def judge(pages: DataFrame, rules=RULES, max_poor_share: float = MAX_POOR_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, poor_bound) of every page.

    ``pages`` has page_id, url and poor, the labelled outcome if there is one.
    The longest fitting rule decides, else the reputation of the page's host.
    URLs that are NULL or lack :// share the empty host. Every row gets a
    verdict, repeated ones too.
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "poor")
    known = reputation(parsed.select("host", "poor")).select("host", "poor_bound")
    rule = matching_rule(rules)
    return parsed.join(known, "host").withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("poor_bound") > max_poor_share, "block").otherwise("allow")).alias("verdict"),
        "poor_bound")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page; labelled documents on a host's pages make its reputation."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return judge(with_outcomes(pages, read_table(spark, data_dir, "labels", ["doc_id", "quality"])))
