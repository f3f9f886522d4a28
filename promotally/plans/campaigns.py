"""Whom the next campaign addresses, and whether the promotion works.

All products here read subscriber-weeks under canonical phone numbers (one row per number and
week), so a number's history is at most one row for each week. Rows without a number are not
subscribers and take no part, except where the revenue of a week must add up.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.functions.steps import steps_reached
from promotally.operators.measures import mean
from promotally.plans.insights import reduced, with_city_region
from promotally.rules import DEFAULT_RULES, Rules


def _numbered(details: DataFrame) -> DataFrame:
    return details.where(F.col("msisdn") != "")


def promotion_effect(details: DataFrame, rules: Rules = DEFAULT_RULES, band: int = 5) -> DataFrame:
    """Per week, the next week's mean revenue of subscribers just above the threshold and just below it.

    Both groups lie within band rand of the threshold and are otherwise alike, so their difference
    shows what earning the promotion does. Who stops using the network counts with 0.
    """
    after = F.lead(F.struct("week_start", "weekly_revenue")).over(Window.partitionBy("msisdn").orderBy("week_start"))
    following = F.date_add("week_start", 7)
    spend, threshold = F.col("weekly_revenue"), F.lit(rules.threshold)
    groups = {"above": (spend >= threshold) & (spend < threshold + band),
              "below": (spend >= threshold - band) & (spend < threshold)}
    weeks = _numbered(details).withColumn("_after", after) \
        .withColumn("_next", F.when(F.col("_after.week_start") == following, F.col("_after.weekly_revenue")).otherwise(0)) \
        .groupBy("week_start").agg(*[column for name, inside in groups.items() for column in (
            F.count_if(inside).alias(f"{name}_subscribers"), F.sum(F.when(inside, F.col("_next"))).alias(f"_{name}"))])
    means = {name: mean(F.col(f"_{name}"), F.col(f"{name}_subscribers")) for name in groups}
    return weeks.withColumn("_following", F.lead("week_start").over(Window.orderBy("week_start"))) \
        .where(F.col("_following") == following).select(
            "week_start", *[f"{name}_subscribers" for name in groups],
            *[value.alias(f"{name}_next_revenue") for name, value in means.items()],
            (means["above"] - means["below"]).alias("effect"))


def weekly_revenue_bridge(details: DataFrame) -> DataFrame:
    """Per week, how revenue moved since the week before: subscribers who joined, left, spent more or spent less.

    Every subscriber-week counts once as the present and once as the past of the week after, so a
    week and its predecessor meet in one aggregate.
    """
    none = F.lit(None).cast(MONEY)
    both = details.select("msisdn", F.inline(F.array(
        F.struct("week_start", F.col("weekly_revenue").alias("now"), none.alias("before")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), none.alias("now"), F.col("weekly_revenue").alias("before")))))
    pairs = both.groupBy("week_start", "msisdn").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    numbered, now, before = F.coalesce(F.col("msisdn") != "", F.lit(False)), F.col("now"), F.col("before")
    joined, left, change = numbered & before.isNull(), numbered & now.isNull(), now - before

    def total(value: Column, condition: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0)).cast(MONEY)

    return pairs.groupBy("week_start").agg(
        F.count("now").alias("_now"), F.count("before").alias("_before"), total(before).alias("previous_revenue"),
        F.count_if(joined).alias("joined_subscribers"), total(now, joined).alias("joined_revenue"),
        F.count_if(left).alias("left_subscribers"), total(-before, left).alias("left_revenue"),
        total(change, numbered & (change > 0)).alias("increase"), total(change, numbered & (change < 0)).alias("decrease"),
        total(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0)), ~numbered).alias("unattributed_change"),
        total(now).alias("revenue")).where("_now > 0 and _before > 0").drop("_now", "_before")


# Upper ends of the classes of mean weekly spend, as parts of the threshold.
SPEND_CLASSES = (0.001, 0.25, 0.5, 0.75, 1, 1.25, 1.5, 2, 3, 5)
# Classes of the part of weeks in which a number reached the threshold, besides none.
PARTS = 4


def qualification_forecast(details: DataFrame, rules: Rules = DEFAULT_RULES, history: int = 8, training: int = 4,
                           prior: float = 5.0) -> DataFrame:
    """The chance that each known number reaches the threshold in the latest week and in the week after it.

    Numbers are put into classes by the last history weeks before the target, or those since their
    first: in what part of these they reached the threshold, and their mean spend. A class's chance
    is the share of such members that reached the threshold in the last training weeks before the
    target, so chances are calibrated. Small classes lean towards the share of all numbers, as if
    prior more members had it. The classes are few whatever the data's size, and counts make the
    result independent of the order of rows. The latest week comes with its outcome, to test the forecast.
    """
    spark, threshold = details.sparkSession, F.lit(rules.threshold)
    weeks = reduced(_numbered(details), "msisdn", "week_start", "weekly_revenue")
    last = weeks.agg(F.max("week_start")).first()[0] or date(1970, 1, 5)
    targets = [last + timedelta(days=7), last]
    examples = [targets[0] - timedelta(days=7 * i) for i in range(training + 2)]
    people = weeks.groupBy("msisdn").agg(F.min("week_start").alias("_first"), F.map_from_entries(
        F.collect_list(F.struct("week_start", "weekly_revenue"))).alias("_weeks"))

    def spent(weeks_before: int) -> Column:
        return F.coalesce(F.try_element_at("_weeks", F.date_sub("week_start", 7 * weeks_before)), F.lit(0).cast(MONEY))

    recent = [spent(i) for i in range(1, history + 1)]
    reached = sum((F.when(r >= threshold, 1).otherwise(0) for r in recent), F.lit(0))
    known = F.least(F.lit(history), (F.datediff("week_start", "_first") / 7).cast("int"))
    steps = [F.lit(float(rules.threshold) * c) for c in SPEND_CLASSES]
    classes = people.withColumn("week_start", F.explode(F.array(*map(F.lit, examples)))) \
        .where(F.col("_first") < F.col("week_start")).select(
            "msisdn", "week_start", F.ceil(reached * PARTS / known).cast("int").alias("reached"),
            steps_reached(sum(recent, F.lit(0).cast(MONEY)).cast("double") / known, steps).alias("spend"),
            (spent(0) >= threshold).cast("int").alias("qualified"))

    counts = classes.where(F.col("week_start") <= F.lit(last)).groupBy("week_start", "reached", "spend") \
        .agg(F.count(F.lit(1)).alias("members"), F.sum("qualified").alias("qualified")).collect()
    chances = []
    for target in targets:
        before = [r for r in counts if target - timedelta(days=7 * training) <= r.week_start < target]
        overall = (sum(r.qualified for r in before) + 1) / (sum(r.members for r in before) + 2)
        for r in range(PARTS + 1):
            for s in range(len(SPEND_CLASSES) + 1):
                own = [c for c in before if (c.reached, c.spend) == (r, s)]
                chances.append((target, r, s, (sum(c.qualified for c in own) + prior * overall)
                                / (sum(c.members for c in own) + prior)))
    table = spark.createDataFrame(chances, "week_start date, reached int, spend int, probability double")
    return classes.join(table, ["week_start", "reached", "spend"]).select(
        "msisdn", "week_start", "probability", F.when(F.col("week_start") == F.lit(last), F.col("qualified")).alias("qualified"))


# First bits of a number's random order that part a region's audience into stretches.
_STRETCH_BITS = 10


def campaign_holdout(details: DataFrame, cities: DataFrame, rules: Rules = DEFAULT_RULES, floor: str = "0.7",
                     seed: int = 0) -> DataFrame:
    """The latest week's audience, divided at random into a treated and a control group of equal size in each region.

    The audience is everyone from floor of the threshold up to it. All are put in one order, by region and then by a
    seeded hash of the number, and take turns. Places are counted by stretches of that order first, so no
    task sorts a whole region. The same audience and seed always give the same groups.
    """
    known, threshold = _numbered(details), F.lit(rules.threshold)
    latest = F.lit(known.agg(F.max("week_start")).first()[0]).cast("date")
    lowest = (threshold * F.lit(floor).cast("decimal(10,4)")).cast(MONEY)
    spend = F.col("weekly_revenue")
    audience = with_city_region(known.where((F.col("week_start") == latest) & (spend >= lowest) & (spend < threshold)), cities) \
        .withColumn("_order", F.xxhash64(F.lit(seed), "msisdn"))
    audience = reduced(audience.withColumn("_stretch", F.shiftrightunsigned("_order", 64 - _STRETCH_BITS)),
                       "msisdn", "week_start", "region", "weekly_revenue", "_order", "_stretch")
    earlier = Window.orderBy("region", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = audience.groupBy("region", "_stretch").agg(F.count(F.lit(1)).alias("_n")) \
        .select("region", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("region", "_stretch").orderBy("_order", "msisdn"))
    treated = F.pmod(place + F.xxhash64(F.lit(seed)) % 2, F.lit(2)) == 0
    return audience.join(stretches, ["region", "_stretch"]).select(
        "msisdn", "week_start", "region", "weekly_revenue",
        F.when(treated, F.lit("treated")).otherwise(F.lit("control")).alias("campaign_group"))
