"""Regional products: usage located by region and province, their totals and rankings.

region_name is the subscriber's home region from the master, else the event city's name;
province_name is always the event city's province. Usage is first reduced to one row
per (week, msisdn, city) before it meets the master and the city lookup, so the joins see
subscriber-weeks rather than events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.functions.phones import numeric_key
from promotally.operators.lookups import attach_city, attach_master
from promotally.operators.measures import mean, percent_rate, rank_desc
from promotally.plans.usage import timed
from promotally.rules import DEFAULT_RULES, Rules

REGIONAL_COLUMNS = ("week_start", "region_name", "province_name", "total_subscribers",
                    "total_revenue", "qualifying_subscribers", "avg_qualifier_revenue",
                    "qualification_rate")

UNKNOWN_REGION = "Unknown"


def _resolve_region() -> F.Column:
    return F.coalesce(F.col("region"), F.col("city_name"), F.lit(UNKNOWN_REGION))


def located_usage(prepared: DataFrame, master: DataFrame, cities: DataFrame) -> DataFrame:
    """Each timed event with its week, resolved region, event province and master source."""
    rows = timed(prepared).select("msisdn", "usage_event_date_time", "usage_event_city_id",
                                  "usage_event_revenue", "week_start")
    with_master = attach_master(rows, master, numeric_key(F.col("msisdn")),
                                ("region", "source_system_name"))
    return attach_city(with_master, cities).select(
        "msisdn", "usage_event_date_time", "usage_event_city_id", "usage_event_revenue", "week_start",
        _resolve_region().alias("region_name"), "province_name", "city_name", "source_system_name")


def located_subscriber_weeks(prepared: DataFrame, master: DataFrame, cities: DataFrame) -> DataFrame:
    """Revenue per (week, region_name, province_name, msisdn), null msisdn as one group."""
    reduced = timed(prepared).groupBy("week_start", "msisdn", "usage_event_city_id") \
        .agg(F.sum("usage_event_revenue").alias("revenue"))
    located = attach_city(attach_master(reduced, master, numeric_key(F.col("msisdn")), ("region",)), cities)
    return located.groupBy("week_start", _resolve_region().alias("region_name"), "province_name", "msisdn") \
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def _triples(prepared, master, cities, rules) -> DataFrame:
    """Totals and qualifier stats per (week, region_name, province_name) from one aggregate."""
    per_subscriber = located_subscriber_weeks(prepared, master, cities)
    qualifies = F.col("revenue") >= F.lit(rules.threshold)
    return per_subscriber.groupBy("week_start", "region_name", "province_name").agg(
        F.count("msisdn").alias("total_subscribers"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.count_if(qualifies).alias("_q"),
        F.sum(F.when(qualifies, F.col("revenue"))).alias("_q_revenue")
    ).withColumn("_avg", mean(F.col("_q_revenue"), F.col("_q")))


def _finish(paired: DataFrame) -> DataFrame:
    q = F.coalesce(F.col("_q"), F.lit(0)).cast("bigint")
    return paired.select(
        "week_start", "region_name", "province_name", "total_subscribers", "total_revenue",
        q.alias("qualifying_subscribers"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_qualifier_revenue"),
        percent_rate(q, F.col("total_subscribers")).alias("qualification_rate"))


def regional_analysis(prepared: DataFrame, master: DataFrame, cities: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per week, region and province, with qualifiers paired on week and region only.

    A province row takes the qualifier stats of every qualifying province of its region,
    one output row per pair, so rows can repeat and a rate can pass 100; without any it
    keeps one row with no qualifiers. The pairing is a window over each (week, region),
    whose rows are that region's provinces, so it needs no self-join of the aggregate.
    regional_analysis_by_province pairs on the province as well.
    """
    region_week = Window.partitionBy("week_start", "region_name")
    stats = F.collect_list(F.when(F.col("_q") > 0, F.struct(F.col("_q").alias("q"), F.col("_avg").alias("avg"))))
    paired = _triples(prepared, master, cities, rules) \
        .withColumn("_stats", stats.over(region_week)) \
        .withColumn("_pair", F.explode_outer("_stats")) \
        .withColumn("_q", F.col("_pair.q")).withColumn("_avg", F.col("_pair.avg")).drop("_stats", "_pair")
    return _finish(paired)


def regional_analysis_by_province(prepared: DataFrame, master: DataFrame, cities: DataFrame,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (week, region, province), with that triple's own qualifiers."""
    return _finish(_triples(prepared, master, cities, rules))


def top_performing_regions(regional: DataFrame) -> DataFrame:
    """All-time totals per (region, province) of the regional rows, ranked by qualifiers."""
    totals = regional.groupBy("region_name", "province_name").agg(
        F.sum("total_subscribers").cast("bigint").alias("total_subscribers"),
        F.sum("qualifying_subscribers").cast("bigint").alias("total_qualifiers"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.avg(F.col("qualification_rate").cast("double")).alias("avg_qualification_rate"))
    return rank_desc(totals, "total_qualifiers", "performance_rank").select(
        "region_name", "province_name", "total_subscribers", "total_qualifiers", "total_revenue",
        "avg_qualification_rate", "performance_rank")


def weekly_region_rank(regional_by_province: DataFrame) -> DataFrame:
    """Within each week, the rank of each region-province pair by qualifiers (ties share)."""
    ranked = rank_desc(regional_by_province, "qualifying_subscribers", "region_rank", ["week_start"])
    return ranked.select("week_start", "region_name", "province_name", "qualifying_subscribers",
                         "total_revenue", "qualification_rate", "region_rank")
