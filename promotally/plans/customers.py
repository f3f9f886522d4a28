"""One completed record per customer, where each lives, and how far each city is reached.

The master record of a number is one row of one system, gaps included. Here every attribute
comes from the best record that has it: each is a minimum over (master order, value), so one
aggregate completes them all. Homes missing in the records are inferred from where a number
uses the network, by counting per number and city first, so no number's usage is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotally.functions.amounts import trim_space
from promotally.functions.phones import canonical_digits, numeric_key
from promotally.functions.times import parse_day_month_year
from promotally.plans.consolidation import city_names, fold, master_order


def single_customer_view(stacked: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per phone number over all systems, with each attribute from the first record that has it.

    stacked comes from consolidation.stack_feeds with canonical keys. Records are taken in master order.
    A home is the lookup city named by a record's region, by name or alias; of several the lowest id.
    """
    named = city_names(cities).groupBy("name_key").agg(F.min(F.struct("city_id", "city_name")).alias("_city"))
    records = stacked.where(F.col("cell_phone_number").isNotNull()) \
        .join(named, fold(F.col("region")) == F.col("name_key"), "left")

    def first_of(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(master_order().alias("order"), value.alias("value"))))["value"]

    def name(column: str) -> Column:
        return F.nullif(trim_space(F.col(column)), F.lit(""))

    return records.groupBy("cell_phone_number").agg(
        first_of(name("first_name")).alias("first_name"), first_of(name("last_name")).alias("last_name"),
        first_of(parse_day_month_year(F.col("date_of_birth"))).alias("birth_date"),
        first_of(F.col("sim_activation_date")).alias("sim_activation_date"), first_of(F.col("_city")).alias("_home"),
        F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_set("source_system_name")).alias("source_systems")
    ).select("cell_phone_number", "first_name", "last_name", "birth_date", "sim_activation_date",
             "_home.city_id", "_home.city_name", "records", "source_systems")


def inferred_home_city(prepared: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """The city where a number is used most, for numbers whose records name no home; ties go to the lowest id.

    customers comes from single_customer_view. All usage counts, with a time or without.
    """
    known = cities.select("city_id", "city_name", "province_name")
    per_city = prepared.where(F.col("msisdn") != "") \
        .groupBy(canonical_digits(F.col("msisdn")).alias("msisdn"), F.col("usage_event_city_id").alias("city_id")) \
        .agg(F.count(F.lit(1)).alias("city_events")).join(known, "city_id")
    settled = customers.where(F.col("city_id").isNotNull()).select("cell_phone_number")
    most = F.struct("city_events", (-F.col("city_id")).alias("low_id"), "city_id", "city_name", "province_name")
    return per_city.groupBy("msisdn").agg(F.max(most).alias("home"), F.sum("city_events").alias("located_events")) \
        .join(settled, numeric_key(F.col("msisdn")) == F.col("cell_phone_number"), "left_anti") \
        .select("msisdn", "home.city_id", "home.city_name", "home.province_name", "home.city_events", "located_events",
                (F.col("home.city_events") / F.col("located_events")).alias("city_share"))


def _decimal_degrees(text: Column) -> Column:
    return F.replace(trim_space(text), F.lit(","), F.lit(".")).try_cast("double")


def city_penetration(customers: DataFrame, inferred: DataFrame, details: DataFrame, cities: DataFrame) -> DataFrame:
    """Per lookup city: inhabitants, subscribers at home there, those active and qualifying in the latest week.

    A number's home comes from its records (customers), else from its usage (inferred). details has
    the subscriber-weeks under canonical numbers.
    """
    by_use = inferred.select(numeric_key(F.col("msisdn")).alias("number"), F.col("city_id").alias("used"))
    homes = customers.select(F.col("cell_phone_number").alias("number"), "city_id").join(by_use, "number", "full") \
        .select("number", F.coalesce("city_id", "used").alias("city_id")).where("city_id is not null") \
        .groupBy("number").agg(F.min("city_id").alias("city_id"))
    latest = F.lit(details.agg(F.max("week_start")).first()[0]).cast("date")
    active = details.where(F.col("week_start") == latest).groupBy(numeric_key(F.col("msisdn")).alias("number")) \
        .agg(F.max("is_qualifying").alias("qualifies")).where("number is not null")
    counts = homes.join(active, "number", "left").groupBy("city_id").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count("qualifies").alias("active_subscribers"),
        F.count_if(F.col("qualifies") == 1).alias("qualifiers"))
    digits = F.regexp_replace("city_population", r"[\s   ]", "")
    people = cities.select("city_id", "city_name", "province_name", _decimal_degrees(F.col("city_latitude")).alias("latitude"),
                           _decimal_degrees(F.col("city_longitude")).alias("longitude"),
                           F.when(digits.rlike(r"^-?\d+\z"), digits.try_cast("bigint")).alias("population"))
    return people.join(counts, "city_id", "left").na.fill(0, ["subscribers", "active_subscribers", "qualifiers"]) \
        .select("city_id", "city_name", "province_name", "latitude", "longitude", "population", "subscribers",
                "active_subscribers", "qualifiers",
                F.when(F.col("population") > 0, F.col("subscribers") * 1000 / F.col("population")).alias("subscribers_per_1000"))
