"""Figures for every combination of the dashboard's filters, so that its pages never reread usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.operators.measures import percent_rate
from promotally.plans.insights import DEFAULT_AS_OF, age_band, behaviour, tenure_band, with_city_region


def dashboard_cube(details: DataFrame, cities: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers, revenue and qualification per choice of week_start, region, age_band, tenure_band and mix.

    A filter left open is null. details has subscriber-weeks under canonical numbers; those without a
    number are left out. Region and bands belong to a number, while it may have several weeks and
    mixes. So each number is first summed up for the four choices of these two filters. After
    that it stands in a combination once, and counting rows counts subscribers without a distinct count.
    """
    rows = with_city_region(details.where(F.col("msisdn") != ""), cities) \
        .withColumns({"age_band": age_band(as_of), "tenure_band": tenure_band(as_of), "mix": behaviour()})
    spark = details.sparkSession
    numbers = spark.sql("""
        SELECT region, age_band, tenure_band, week_start, mix,
               count(*) AS weeks, sum(weekly_revenue) AS revenue, sum(is_qualifying) AS qualifying
        FROM {rows} GROUP BY msisdn, region, age_band, tenure_band, CUBE (week_start, mix)""", rows=rows)
    sums = spark.sql("""
        SELECT week_start, region, age_band, tenure_band, mix, count(*) AS subscribers, sum(weeks) AS subscriber_weeks,
               sum(revenue) AS revenue, count_if(qualifying > 0) AS qualifying_subscribers, sum(qualifying) AS qualifying_weeks
        FROM {numbers} GROUP BY week_start, mix, CUBE (region, age_band, tenure_band)""", numbers=numbers)
    return sums.withColumn("revenue", F.col("revenue").cast(MONEY)) \
        .withColumn("qualification_rate", percent_rate(F.col("qualifying_weeks"), F.col("subscriber_weeks")))
