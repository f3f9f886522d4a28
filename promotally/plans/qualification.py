"""The weekly qualification report: who reached the spend threshold in the latest window.

The window is the trailing seven days ending at the latest event (or the calendar week
that contains it). Usage in the window is reduced to one row per number in a single
aggregate that yields revenue, SMS quantity and voice calls together; only the qualifiers
are then joined to the master for their names.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.functions.phones import canonical_digits, numeric_key
from promotally.plans.usage import calendar_week_window, latest_time, trailing_window
from promotally.rules import DEFAULT_RULES, Rules

REPORT_COLUMNS = ("first_name", "last_name", "msisdn", "total_weekly_revenue",
                  "total_sms_count", "total_voice_call_count", "region")

# Placeholders for qualifiers without master details.
UNKNOWN_FIRST_NAME, UNKNOWN_LAST_NAME, UNKNOWN_REGION = "Unknown", "Subscriber", "Unknown"


def usage_sums(rows: DataFrame, rules: Rules, *keys: str) -> DataFrame:
    """Per group of keys: revenue, billed SMS quantity and voice calls, as sums that can be added up further."""
    kind = F.col("usage_event_type_id")
    return rows.groupBy(*keys).agg(
        F.sum("usage_event_revenue").alias("revenue"),
        F.sum(F.when(kind.isin(*rules.sms_types), F.col("usage_event_billing_quantity"))).alias("sms"),
        F.count_if(kind.isin(*rules.voice_types)).alias("voice"))


def totals(sums: DataFrame, *keys: str | Column) -> DataFrame:
    """The report's figures from usage_sums: exact revenue, whole SMS quantity and voice calls."""
    return sums.select(
        *keys, F.col("revenue").cast(MONEY).alias("total_weekly_revenue"),
        F.coalesce(F.col("sms").cast("bigint"), F.lit(0).cast("bigint")).alias("total_sms_count"),
        F.col("voice").alias("total_voice_call_count"))


def qualifying(found: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows of totals whose revenue reaches the threshold."""
    return found.where(F.col("total_weekly_revenue") >= F.lit(rules.threshold))


def window_totals(window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per non-null msisdn: window revenue, SMS billed quantity (whole) and voice calls."""
    return totals(usage_sums(window.where(F.col("msisdn").isNotNull()), rules, "msisdn"), "msisdn")


def qualifiers(window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return qualifying(window_totals(window, rules), rules)


def name_report(found: DataFrame, master: DataFrame, match_on_text: bool, *kept: str) -> DataFrame:
    """Qualifiers with master names and the kept columns; placeholders where there is no match or a null value."""
    if match_on_text:
        key = master.select(F.col("cell_phone_number").cast("string").alias("_key"),
                            "first_name", "last_name", "region")
        cond = F.col("msisdn") == F.col("_key")
    else:
        key = master.select(F.col("cell_phone_number").alias("_key"), "first_name", "last_name", "region")
        cond = numeric_key(F.col("msisdn")) == F.col("_key")
    named = found.join(key.where(F.col("_key").isNotNull()), cond, "left")
    return named.select(
        *kept, F.coalesce("first_name", F.lit(UNKNOWN_FIRST_NAME)).alias("first_name"),
        F.coalesce("last_name", F.lit(UNKNOWN_LAST_NAME)).alias("last_name"),
        "msisdn", "total_weekly_revenue", "total_sms_count", "total_voice_call_count",
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
        F.col("_key").isNotNull().alias("_matched"))


def weekly_qualification_report(prepared: DataFrame, master: DataFrame,
                                rules: Rules = DEFAULT_RULES, end=None) -> DataFrame:
    """Qualifiers of the trailing window with names, region, SMS quantity and voice calls.

    Names come from the master whose phone number, written in decimal, equals the msisdn
    text exactly; national '0…' numbers therefore stay unnamed in this report. end, when
    known, is the latest event time (see usage.time_profile) and saves a pass.
    """
    window = trailing_window(prepared, rules.window_days, end)
    return name_report(qualifiers(window, rules), master, True).select(*REPORT_COLUMNS)


def qualification_report_calendar_week(prepared: DataFrame, master: DataFrame,
                                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The report over the Monday-to-Sunday week that holds the latest event."""
    window = calendar_week_window(prepared)
    return name_report(qualifiers(window, rules), master, True).select(*REPORT_COLUMNS)


def qualification_report_canonical(prepared: DataFrame, canonical_master: DataFrame,
                                   rules: Rules = DEFAULT_RULES, end=None) -> DataFrame:
    """The report with national numbers reconciled to the international form before grouping."""
    window = trailing_window(prepared, rules.window_days, end) \
        .withColumn("msisdn", canonical_digits(F.col("msisdn")))
    return name_report(qualifiers(window, rules), canonical_master, False).select(*REPORT_COLUMNS)


def unmatched_qualifiers(prepared: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES,
                         end=None) -> DataFrame:
    """Qualifying numbers of the window that have no master record under the report's rule."""
    window = trailing_window(prepared, rules.window_days, end)
    return name_report(qualifiers(window, rules), master, True) \
        .where(~F.col("_matched")).select("msisdn", "total_weekly_revenue")


def qualification_report_summary(prepared: DataFrame, master: DataFrame, report_date: date,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: run date, window ends, qualifiers, their revenue, named and unmatched qualifiers."""
    hi = latest_time(prepared)
    window = trailing_window(prepared, rules.window_days, end=hi)
    report = name_report(qualifiers(window, rules), master, True)
    start = (hi - timedelta(days=rules.window_days)).strftime("%Y%m%d") if hi else "Unknown"
    end = hi.strftime("%Y%m%d") if hi else "Unknown"
    return report.agg(
        F.count(F.lit(1)).alias("qualifiers"),
        F.coalesce(F.sum("total_weekly_revenue"), F.lit(0)).cast(MONEY).alias("qualified_revenue"),
        F.count_if(F.col("first_name") != UNKNOWN_FIRST_NAME).alias("named_qualifiers"),
        F.count_distinct(F.when(~F.col("_matched"), F.col("msisdn"))).alias("missing_from_master"),
    ).select(
        F.lit(report_date.strftime("%Y%m%d")).alias("report_date"),
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"),
        "qualifiers", "qualified_revenue", "named_qualifiers", "missing_from_master")
