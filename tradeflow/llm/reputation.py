"""URL filtering by rules, and by how pages of the same host, domain and suffix turned out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "server")
# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = [f"{label}.{country}" for country, labels in {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
    "br": "blog com edu gov net org", "cn": "ac com edu gov net org", "co": "com edu gov net org", "cy": "com gov net org",
    "eg": "com edu gov net org", "hk": "com edu gov net org", "id": "ac co go or sch web", "il": "ac co gov net org",
    "in": "ac co edu gov net nic org", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or",
    "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org",
    "nz": "ac co geek govt net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov net org", "sa": "com edu gov net org", "sg": "com edu gov net org",
    "th": "ac co go in or", "tr": "com edu gov net org", "tw": "com edu gov net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org", "ve": "co com edu gob net org",
    "vn": "com edu gov net org", "za": "ac co gov net org web"}.items() for label in labels.split()]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block URLs of ``host`` and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rules(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and whether it allows; both null if none fits."""
    text = allow = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = rule.fits(host, path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        allow = F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return text.cast("string"), allow.cast("boolean")


def with_levels(df: DataFrame) -> DataFrame:
    """Add the server (``host`` without user, port and last dot), its registered domain and its suffix.

    A suffix is the last label, or the last two if they are in ``LONG_SUFFIXES``; a domain has one more.
    """
    named = df.withColumn("server", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""))
    one, two, three = (F.substring_index("server", ".", -n) for n in (1, 2, 3))
    long = two.isin(LONG_SUFFIXES)
    return named.withColumns({"domain": F.when(long, three).otherwise(two), "suffix": F.when(long, two).otherwise(one)})


def spread(groups: DataFrame, parent_share: Column) -> float:
    """Prior strength, in pages, that explains how far groups' good shares lie from their parents'.

    Moment estimate of a beta-binomial: the more groups differ, the fewer pages the prior weighs.
    """
    p, n = parent_share, F.col("pages")
    row = groups.where(n > 1).agg(
        F.sum(n * (F.col("good") / n - p) ** 2).alias("seen"), F.sum(p * (1 - p)).alias("chance"),
        F.sum((n - 1) * p * (1 - p)).alias("most")).first()
    if not row.most:
        return 10.0
    correlation = (row.seen - row.chance) / row.most
    return min(max(1 / min(max(correlation, 1e-3), 0.999) - 1, 0.5), 1000.0)


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior share of good pages for every server, domain and suffix in ``outcomes``.

    ``outcomes`` has ``host`` and ``good`` (boolean).  A suffix is drawn towards the overall share,
    a domain towards its suffix and a server towards its domain, each by a beta prior whose strength
    the groups themselves show.  Returns ``level``, ``name``, ``share`` and ``upper``, the bound
    that the true share exceeds only with the chance that ``deviations`` stands for.
    """
    hosts = with_levels(outcomes.where("good IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("good").cast("long")).alias("good")))
    whole = hosts.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    parents, result = None, None
    for depth, level in enumerate(LEVELS):
        up = LEVELS[depth - 1]
        groups = hosts.groupBy(*{level, up} if depth else {level}).agg(
            F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        if parents is None:
            groups = groups.withColumn("parent", F.lit((whole.good or 0) / (whole.pages or 1)))
        else:
            groups = groups.join(parents.select(F.col("name").alias(up), F.col("share").alias("parent")), up)
        weight = spread(groups, F.col("parent"))
        total = F.col("pages") + weight
        share = (F.col("good") + weight * F.col("parent")) / total
        found = groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), share.alias("share"),
                              F.least(F.lit(1.0), share + deviations * F.sqrt(share * (1 - share) / (total + 1))).alias("upper"))
        parents, result = found, found if result is None else result.union(found)
    return result


def judge_urls(pages: DataFrame, rules: list[Rule], least: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Pages without one are judged by their host's reputation,
    or their domain's or suffix's if no page of the host has an outcome: blocked if even the upper
    bound of its good share is below ``least``.  User and port do not matter to it.  The outcomes
    are those of the pages that rules judge.  Nothing known means allowed.

    Returns page_id, host, path, rule (null if none fits) and verdict.  A null URL, or one without
    ``://``, has an empty host and path and is allowed.  Repeated rows and null ids stay; other
    columns are ignored; an empty table gives no rows.
    """
    url = F.col("url").cast("string")
    rule, allow = by_rules(rules, F.col("host"), F.col("path"))
    split = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    known = with_levels(split.select("*", rule.alias("rule"), allow.alias("allow")))
    # Every host gets its verdict once, so pages are joined to one small row for each host.
    reputation = host_reputation(known.select("host", F.col("allow").alias("good")))
    hosts = known.select("host", *LEVELS).distinct()
    for level in LEVELS:
        named = reputation.where(F.col("level") == level)
        hosts = hosts.join(named.select(F.col("name").alias(level), F.col("upper").alias(f"{level}_upper")), level, "left")
    bound = F.coalesce("server_upper", "domain_upper", "suffix_upper", F.lit(1.0))
    good = F.coalesce("allow", "reputed", F.lit(True))
    return known.join(hosts.select("host", (bound >= least).alias("reputed")), "host", "left").select(
        "page_id", "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"))
