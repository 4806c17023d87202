"""URL filtering by stated rules and by association rules mined from labelled pages.

A URL is a set of tokens: the domains its host lies in, its path segments and its query keys.  The
token combinations that are frequent among bad labelled pages are counted; those with which a page is surely nearly
always bad become blocking rules.  A rule is filed under its rarest token, so a URL is only compared with the rules
filed under its own tokens.

Defined results: a null URL, or one without ``://``, has an empty host and path and no tokens, and is
allowed unless a stated rule says otherwise; repeated rows are judged alike; without bad labels nothing is mined.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import stored

# A rule must match this many bad URLs and this share of the labelled ones, and be right for this share of those it matches,
# with so many standard deviations to spare.
MIN_PAGES = 20
MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.8
DEVIATIONS = 2.0

HOST_AND_PATH = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (written host/path) that fits; it covers subdomains and longer paths."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        covered = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(covered & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: ``host:`` each domain the host lies in, ``path:`` each segment, ``key:`` each query key."""
    labels = F.split(host_of(url), "\\.")
    domains = F.transform(labels, lambda _, i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    segments = F.transform(F.split(path_of(url), "/"), lambda s: F.concat(F.lit("path:"), s))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "\\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda k: F.concat(F.lit("key:"), F.regexp_extract(k, "^[^=]*", 0)))
    return F.array_distinct(F.filter(F.concat(domains, segments, keys), lambda t: ~t.rlike(":$")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_pages: int = MIN_PAGES) -> list[frozenset[str]]:
    """Token combinations of bad URLs from rows (url, bad).

    A rule must match at least ``min_pages`` bad URLs, besides the share ``min_support`` of all, and the lower end of the
    interval for its confidence must reach ``min_confidence``, so a few pages never make a rule.  Equal URLs count once.
    A rule that contains another is left out.

    Combinations grow by one token at a time, from two that differ in their last token.  One that is too rare or a rule
    itself grows no further, nor does one that matches the same URLs as a part of it, which would be as good a rule.
    """
    urls = stored(labelled.groupBy("url").agg(F.max(F.coalesce("bad", F.lit(False))).alias("bad")).select(
        F.xxhash64("url").alias("id"), "bad", url_tokens(F.col("url")).alias("tokens")), "labelled-urls")
    total = urls.count()
    least = max(min_pages, min_support * total)
    if total < least:
        return []
    sets = urls.select("id", "bad", F.explode("tokens").alias("token")).select(
        "id", "bad", F.array().cast("array<string>").alias("others"), "token", F.lit(total + 1).alias("part_matches"))
    rules: list[frozenset[str]] = []
    while True:
        uses = sets.groupBy("others", "token").agg(F.count("*").alias("matches"), F.count_if("bad").alias("right"), F.min("part_matches").alias("part_matches"))
        sure = surely_right(F.col("right") / F.col("matches"), F.col("matches")) >= min_confidence
        common = stored(uses.where((F.col("right") >= least) & (F.col("matches") < F.col("part_matches"))).withColumn("sure", sure), "url-rules")
        rules += [frozenset([*r.others, r.token]) for r in common.where("sure").select("others", "token").collect()]
        growing = common.where("NOT sure").select("others", "token", "matches")
        if growing.isEmpty():
            break
        kept = stored(sets.drop("part_matches").join(growing, ["others", "token"]), "url-rules")
        more = kept.select("id", "others", F.col("token").alias("next"), F.col("matches").alias("next_matches"))
        sets = kept.join(more, ["id", "others"]).where("token < next").select(
            "id", "bad", F.concat("others", F.array("token")).alias("others"), F.col("next").alias("token"),
            F.least("matches", "next_matches").alias("part_matches"))
    shortest: list[frozenset[str]] = []
    for rule in sorted(rules, key=lambda r: (len(r), sorted(r))):
        if not any(shorter <= rule for shorter in shortest):
            shortest.append(rule)
    return shortest


def surely_right(share: Column, n: Column) -> Column:
    """Lower end of Wilson's interval for a share seen in ``n`` cases."""
    z = DEVIATIONS
    return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def matches_mined_rule(tokens: Column, rules: list[frozenset[str]]) -> Column:
    """Whether all tokens of some rule are among ``tokens``."""
    if not rules:
        return F.lit(False)
    ship_package()
    uses = Counter(token for rule in rules for token in rule)
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule, key=lambda t: (uses[t], t))].append(rule)

    @F.pandas_udf("boolean")
    def matches(batch: pd.Series) -> pd.Series:
        return pd.Series([any(rule <= own for token in own for rule in filed.get(token, ()))
                          for own in map(frozenset, batch)], dtype=bool)

    return matches(tokens)


def judge_urls(pages: DataFrame, stated: dict[str, str], mined: list[frozenset[str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict): the stated rule that fits decides, otherwise the mined ones."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         matches_mined_rule(url_tokens(F.col("url")), mined).alias("bad"))
    ruled = parts.withColumn("rule", stated_rule(F.col("host"), F.col("path"), stated))
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in stated.items()],
                          F.when(F.col("bad"), F.lit("block")).otherwise(F.lit("allow")))
    return ruled.select("page_id", "host", "path", "rule", verdicts.alias("verdict"))
