"""Subscriber consolidation: one table of every feed row and one master record per phone.

Three subscriber systems send their own feeds. Their rows are conformed to shared names,
stacked, and one master record is chosen per phone key: lowest source priority, then the
latest SIM activation (missing dates last), then the lowest line number.

The master is chosen with an aggregate (the minimum of an ordering struct per key), not a
window: partial aggregation collapses a hot key (all rows without a phone share one key)
on the map side, so no task receives every row of one key. The flag on the full table is
then a join on the winner's unique (source, line_no) identity, which cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotally.functions.amounts import trim_space
from promotally.functions.phones import canonical_phone_key, phone_key
from promotally.functions.times import parse_day_month_year
from promotally.rules import SUBSCRIBER_FEEDS

CONSOLIDATED_COLUMNS = (
    "source_system_name", "source_priority", "line_no", "region", "cell_phone_number",
    "sim_activation_date", "first_name", "last_name", "date_of_birth",
)

# Largest date number, so a missing activation sorts after every real one in the minimum.
_NO_DATE = 2**31 - 1


def stack_feeds(feeds: dict[str, DataFrame], key_rule=phone_key) -> DataFrame:
    """Every feed row under shared names, with its source, priority and parsed fields.

    Keeps the raw phone and activation texts (cell_phone_text, activation_text) for audits.
    """
    frames = []
    for spec in SUBSCRIBER_FEEDS:
        feed = feeds[spec.table]
        cols = {shared: (F.col(raw) if raw else F.lit(None).cast("string"))
                for shared, raw in spec.columns.items()}
        frames.append(feed.select(
            F.lit(spec.source_name).alias("source_system_name"),
            F.lit(spec.priority).cast("int").alias("source_priority"),
            F.col("line_no").cast("bigint").alias("line_no"),
            *[c.alias(n) for n, c in cols.items()]))
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked.select(
        "source_system_name", "source_priority", "line_no", "region",
        key_rule(F.col("cell_phone_text")).alias("cell_phone_number"),
        parse_day_month_year(F.col("activation_text")).alias("sim_activation_date"),
        "first_name", "last_name", "date_of_birth", "cell_phone_text", "activation_text")


def master_order() -> Column:
    """Struct whose minimum is the master row: priority, newest activation, line number."""
    newest_first = F.coalesce(-F.unix_date(F.col("sim_activation_date")), F.lit(_NO_DATE))
    return F.struct(F.col("source_priority").alias("p"), newest_first.alias("d"),
                    F.col("line_no").alias("l"), F.col("source_system_name").alias("s"))


def choose_masters(stacked: DataFrame) -> DataFrame:
    """One row per cell_phone_number (null phones as one key) with the master's columns."""
    carried = [c for c in CONSOLIDATED_COLUMNS if c != "cell_phone_number"]
    best = F.min(F.struct(master_order().alias("o"), *[F.col(c) for c in carried]))
    return stacked.groupBy("cell_phone_number").agg(best.alias("m")) \
        .select(*[F.col(f"m.{c}").alias(c) if c != "cell_phone_number" else F.col(c)
                  for c in CONSOLIDATED_COLUMNS])


def flag_masters(stacked: DataFrame) -> DataFrame:
    """Every stacked row with is_master_record, true for exactly one row per phone key."""
    winners = choose_masters(stacked).select(
        F.col("source_system_name").alias("_ws"), F.col("line_no").alias("_wl"),
        F.lit(True).alias("_win"))
    cond = (F.col("source_system_name") == F.col("_ws")) & (F.col("line_no") == F.col("_wl"))
    return stacked.join(winners, cond, "left") \
        .withColumn("is_master_record", F.coalesce(F.col("_win"), F.lit(False))) \
        .drop("_ws", "_wl", "_win")


def consolidate_subscribers(feeds: dict[str, DataFrame], key_rule=phone_key) -> DataFrame:
    """All feed rows with the master flag, keyed by (source_system_name, line_no)."""
    return flag_masters(stack_feeds(feeds, key_rule)) \
        .select(*CONSOLIDATED_COLUMNS, "is_master_record")


def consolidate_subscribers_canonical(feeds: dict[str, DataFrame]) -> DataFrame:
    """As consolidate_subscribers, with national '0…' numbers keyed as '27…'."""
    return consolidate_subscribers(feeds, canonical_phone_key)


def master_subscribers(feeds: dict[str, DataFrame], key_rule=phone_key) -> DataFrame:
    """The master record per phone key, straight from the aggregate (no join needed)."""
    return choose_masters(stack_feeds(feeds, key_rule))


def order_subscribers(df: DataFrame) -> DataFrame:
    """Export order: numeric phone, source priority, newest activation, line (missing values last)."""
    return df.orderBy(F.col("cell_phone_number").asc_nulls_last(), F.col("source_priority").asc_nulls_last(),
                      F.col("sim_activation_date").desc_nulls_last(), F.col("line_no").asc_nulls_last())


def preview(df: DataFrame, n: int, *order) -> DataFrame:
    """The first n rows in the given order, for a quick look at a product."""
    return df.orderBy(*order).limit(n)


def consolidation_summary(consolidated: DataFrame) -> DataFrame:
    """Rows, master rows and distinct phone keys per source, with a grand-total row (null source)."""
    return consolidated.rollup("source_system_name").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(F.col("is_master_record")).alias("master_rows"),
        F.count_distinct("cell_phone_number").alias("distinct_phone_keys"),
    ).select("source_system_name", "feed_rows", "master_rows", "distinct_phone_keys")


def _empty(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def fold(text: Column) -> Column:
    """Text trimmed of surrounding white space and lower-cased, for matching names."""
    return F.lower(trim_space(text))


def city_names(cities: DataFrame) -> DataFrame:
    """(name_key, city_id, city_name, province_name): each city under its name and its alias."""
    by_name = cities.select(fold(F.col("city_name")).alias("name_key"),
                            "city_id", "city_name", "province_name")
    by_alias = cities.where(F.col("alternative_city_name").isNotNull()).select(
        fold(F.col("alternative_city_name")).alias("name_key"),
        "city_id", "city_name", "province_name")
    return by_name.unionByName(by_alias).dropDuplicates(["name_key", "city_id"])


def subscriber_feed_quality(feeds: dict[str, DataFrame], cities: DataFrame) -> DataFrame:
    """Per feed: rows, unusable and repeated phones, missing or bad dates, unknown regions."""
    stacked = stack_feeds(feeds)
    known = city_names(cities).select("name_key").distinct().withColumn("_known", F.lit(True))
    with_region = stacked.withColumn("_region_key", fold(F.col("region"))) \
        .join(known, F.col("_region_key") == F.col("name_key"), "left")
    per_phone = stacked.where(F.col("cell_phone_number").isNotNull()) \
        .groupBy("source_system_name", "cell_phone_number").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("source_system_name").agg(
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_phone_rows"))
    counts = with_region.groupBy("source_system_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cell_phone_number").isNull()).alias("no_phone"),
        F.count_if(_empty("activation_text")).alias("missing_activation"),
        F.count_if(~_empty("activation_text") & F.col("sim_activation_date").isNull()).alias("bad_activation"),
        F.count_if(_empty("date_of_birth")).alias("missing_birth"),
        F.count_if(F.col("region").isNull() | F.col("_known").isNull()).alias("unknown_region"))
    return counts.join(per_phone, "source_system_name", "left").select(
        "source_system_name", "rows", "no_phone",
        F.coalesce(F.col("repeated_phone_rows"), F.lit(0)).cast("bigint").alias("repeated_phone_rows"),
        "missing_activation", "bad_activation", "missing_birth", "unknown_region")


def master_attribute_conflicts(consolidated: DataFrame) -> DataFrame:
    """Phone keys with two or more feed rows, and whether they disagree on name, birth or region."""
    return consolidated.where(F.col("cell_phone_number").isNotNull()) \
        .groupBy("cell_phone_number").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("source_system_name").alias("sources"),
            F.count_distinct(fold(F.col("first_name"))).alias("first_names"),
            F.count_distinct("date_of_birth").alias("birth_dates"),
            F.count_distinct(fold(F.col("region"))).alias("regions")) \
        .where(F.col("records") >= 2) \
        .withColumn("conflict", (F.col("first_names") > 1) | (F.col("birth_dates") > 1)
                    | (F.col("regions") > 1))


def region_alias_resolution(master: DataFrame, cities: DataFrame) -> DataFrame:
    """Each distinct master region text with the lookup cities it names, by name or alias."""
    regions = master.where(F.col("region").isNotNull()).groupBy("region") \
        .agg(F.count(F.lit(1)).alias("subscribers")) \
        .withColumn("_region_key", fold(F.col("region")))
    names = city_names(cities)
    return regions.join(names, F.col("_region_key") == F.col("name_key"), "left") \
        .select("region", "subscribers", "city_id", "city_name", "province_name")
