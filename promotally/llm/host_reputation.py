"""Filtering of urls by written rules and by how well a host's known pages turned out.

Few pages of a host are labelled, so its share of good pages is estimated with a beta-binomial
prior that stands for its registered domain, whose prior stands for the domain's suffix, whose
prior stands for all pages. How much a prior counts follows from how much the shares at
that level really differ.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotally.llm.storage import read_table, written

# Rules for a host with its subdomains and the beginning of a path, each with its verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# A host is allowed if its share of good pages is at least this with about 95 % certainty.
GOOD_SHARE = 0.5
CERTAINTY = 1.645
# Bounds of a prior's weight, counted in labelled pages.
PRIOR_PAGES = (1.0, 1000.0)

# Under these labels of a country's domain, as in co.uk, names are registered one label further down.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host's ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of a short list of rules that fits, and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _prior_pages(groups: DataFrame) -> float:
    """The weight of the prior that the spread of groups (good, pages, expected) implies.

    The spread beyond what chance gives yields the correlation of pages in a group, by the
    method of moments; a weak correlation means a strong prior.
    """
    share = F.col("good") / F.col("pages")
    chance = F.col("expected") * (1 - F.col("expected"))
    n, squares, count, spread, noise = groups.where("pages > 0").agg(
        F.sum("pages"), F.sum(F.col("pages") * F.col("pages")), F.count(F.lit(1)),
        F.sum(F.col("pages") * (share - F.col("expected")) ** 2), F.avg(chance)).first()
    if not noise or count < 2 or n - squares / n <= count - 1:
        return PRIOR_PAGES[0]
    correlation = (spread / noise - (count - 1)) / (n - squares / n - (count - 1))
    return min(max((1 - correlation) / correlation if correlation > 0 else PRIOR_PAGES[1], PRIOR_PAGES[0]), PRIOR_PAGES[1])


def reputations(outcomes: DataFrame) -> DataFrame:
    """Each host of outcomes (host, good) with pages, good, share and bound.

    good is 1 or 0 for a labelled page and null for others. share is the expected share of good
    pages and bound its lower bound. Without any label every host has the share 0.5. A null host
    counts as the empty one.
    """
    hosts = outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count("good").alias("pages"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    shared = F.col("host").rlike(SHARED_SUFFIX)
    hosts = written(hosts.withColumns({
        "domain": F.when(shared, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)),
        "suffix": F.when(shared, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1))}), "hosts")
    pages, good = hosts.agg(F.sum("pages"), F.sum("good")).first()
    everywhere = F.lit(float((good + 1) / (pages + 2)) if pages else 0.5)
    level = above = None
    for name in ("suffix", "domain", "host"):
        sums = hosts.groupBy(name).agg(F.first(above or name).alias("above"), F.sum("pages").alias("pages"),
                                       F.sum("good").alias("good"))
        groups = written(sums.join(level.withColumnRenamed(above, "above"), "above") if above
                         else sums.withColumn("expected", everywhere), name)
        weight = _prior_pages(groups)
        level = groups.select(name, "pages", "good", F.lit(weight).alias("weight"), F.col("expected").alias("prior"),
                              ((F.col("good") + weight * F.col("expected")) / (F.col("pages") + weight)).alias("expected"))
        if name != "host":
            level = level.select(name, "expected")
        above = name
    share = F.col("expected")
    deviation = F.sqrt(share * (1 - share) / (F.col("pages") + F.col("weight") + 1))
    return level.select("host", "pages", "good", share.alias("share"), (share - CERTAINTY * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """pages with host, path, rule and verdict (allow or block) for each url.

    A rule's verdict counts before the host's reputation from outcomes (host, good). A host that
    outcomes lack is blocked, since nothing speaks for it. All rows and columns are kept, but
    columns of these four names are replaced. A null url has an empty host and path.
    """
    known = written(reputations(outcomes), "reputations").select(
        F.col("host").alias("_known"), F.when(F.col("bound") >= GOOD_SHARE, "allow").otherwise("block").alias("_reputation"))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}) \
        .withColumns({"rule": rule, "_says": says})
    return judged.join(known, F.col("host") == F.col("_known"), "left") \
        .withColumn("verdict", F.coalesce("_says", "_reputation", F.lit("block"))).drop("_says", "_known", "_reputation")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every crawled url.

    The number in a url's path names the document taken from the page, so that document's
    labels tell how the page turned out: good if of high quality and not toxic.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").where("doc_id is not null").groupBy("doc_id") \
        .agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")).alias("good"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    outcomes = pages.withColumn("number", number).select(
        host_of(F.col("url")).alias("host"), F.expr("try_cast(number as bigint)").alias("doc_id"))
    return judge_urls(pages, outcomes.join(labels, "doc_id", "left").select("host", "good")) \
        .select("page_id", "host", "path", "rule", "verdict")
