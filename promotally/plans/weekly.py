"""Weekly products: subscriber-weeks, weekly trends, the qualifier list and the KPI view.

Everything starts from one aggregate of timed usage by (msisdn, week_start). That
aggregate takes partial sums on the map side, so a phone number that sends a large share
of all lines costs no more than any other after the first stage. Master attributes are
joined only after this reduction, to one row per subscriber-week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.functions.phones import numeric_key
from promotally.operators.lookups import attach_master
from promotally.operators.measures import mean, percent_rate
from promotally.plans.usage import timed
from promotally.rules import DEFAULT_RULES, Rules

DETAIL_COLUMNS = (
    "msisdn", "week_start", "weekly_revenue", "total_events", "sms_events", "voice_events",
    "is_qualifying", "first_name", "last_name", "region", "date_of_birth",
    "sim_activation_date", "source_system_name",
)


def subscriber_weeks(prepared: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Timed usage reduced to (msisdn, week_start): revenue, events, SMS and voice events.

    Null msisdn rows of a week form one group.
    """
    kind = F.col("usage_event_type_id")
    return timed(prepared).groupBy("msisdn", "week_start").agg(
        F.sum("usage_event_revenue").cast(MONEY).alias("weekly_revenue"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(kind.isin(*rules.sms_types)).alias("sms_events"),
        F.count_if(kind.isin(*rules.voice_types)).alias("voice_events"),
    ).withColumn("is_qualifying",
                 F.when(F.col("weekly_revenue") >= F.lit(rules.threshold), 1).otherwise(0))


def subscriber_details(prepared: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every subscriber-week with its counts, the threshold flag and the master's attributes.

    The master matches on the msisdn's digits read as a whole number, so a national
    '07…' number finds a record keyed the same way; unmatched attributes stay null.
    """
    weeks = subscriber_weeks(prepared, rules)
    return attach_master(weeks, master, numeric_key(F.col("msisdn"))).select(*DETAIL_COLUMNS)


def weekly_trends(prepared: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per week: active subscribers, revenue, events, qualifiers, their mean revenue and rate.

    The null-msisdn group of a week is not a subscriber but can qualify, so the rate
    can pass 100.
    """
    qualifies = F.col("is_qualifying") == 1
    agg = subscriber_weeks(prepared, rules).groupBy("week_start").agg(
        F.count("msisdn").alias("total_subscribers"),
        F.sum("weekly_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("total_events").cast("bigint").alias("total_events"),
        F.count_if(qualifies).alias("qualifying_subscribers"),
        F.sum(F.when(qualifies, F.col("weekly_revenue"))).alias("_qualified_revenue"))
    return agg.select(
        "week_start", "total_subscribers", "total_revenue", "total_events", "qualifying_subscribers",
        F.coalesce(mean(F.col("_qualified_revenue"), F.col("qualifying_subscribers")), F.lit(0.0))
        .alias("avg_qualifier_revenue"),
        percent_rate(F.col("qualifying_subscribers"), F.col("total_subscribers")).alias("qualification_rate"))


def weekly_qualifier_list(prepared: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every (week_start, msisdn) whose revenue reaches the threshold; the null msisdn may qualify."""
    return subscriber_weeks(prepared, rules).where(F.col("is_qualifying") == 1) \
        .select("week_start", "msisdn", "weekly_revenue")


def weekly_kpi_summary(trends: DataFrame) -> DataFrame:
    """Weekly trends with revenue per qualifier and growth against the previous week present.

    avg_revenue_per_qualifier divides everyone's revenue by the qualifiers, the KPI
    view's definition; subscriber_growth is the change in qualifiers. The window has no
    partition, which is safe because its input has one row per week.
    """
    previous = Window.orderBy("week_start")
    return trends.select(
        "week_start", "total_subscribers", "qualifying_subscribers", "total_revenue",
        "qualification_rate",
        F.when(F.col("qualifying_subscribers") > 0,
               F.col("total_revenue").cast("double") / F.col("qualifying_subscribers"))
        .alias("avg_revenue_per_qualifier"),
        "total_events",
        (F.col("qualifying_subscribers") - F.lag("qualifying_subscribers").over(previous))
        .cast("bigint").alias("subscriber_growth"),
        (F.col("total_revenue") - F.lag("total_revenue").over(previous)).cast(MONEY).alias("revenue_growth"))
