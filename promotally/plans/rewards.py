"""Who earned the promotion once late, repeated and misread usage is accounted for.

The weekly products count every usage line as it stands. A reward must not depend on a line
sent twice, nor be forgotten because a line came late. These products therefore start from
distinct lines, each with its first receipt, and compare sums of the same subscriber-week:
on time against final, as reported against corrected, or from one weekly run to the next.
Each comparison is one aggregate with conditional sums, so no table is joined with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY, clean_amount, parse_grouped_amount
from promotally.functions.phones import canonical_digits, digits_only
from promotally.functions.steps import steps_reached
from promotally.functions.times import week_start
from promotally.plans.archive import Run, first_run, run_date
from promotally.plans.usage import elected_time
from promotally.rules import DEFAULT_RULES, Rules
from promotally.sources.tables import USAGE_LINE_COLUMNS

# An event older than this at its receipt has the time of a reset device clock.
CLOCK_DAYS = 28


def distinct_lines(usage: DataFrame, elected: int | None) -> DataFrame:
    """Each usage line once, with a number and a time: msisdn (canonical), week_start, revenue, received and copies.

    Lines are copies if their nine columns are equal, nulls too. received is the earliest receipt.
    Spark merges copies before it shuffles them, so a line sent very often costs no more than others.
    """
    digits = canonical_digits(digits_only(F.col("msisdn")))
    return usage.groupBy(*USAGE_LINE_COLUMNS).agg(F.min("loaded_at").alias("received"), F.count(F.lit(1)).alias("copies")) \
        .select(digits.alias("msisdn"), elected_time(usage, elected).alias("event_time"), "received", "copies",
                clean_amount(F.col("usage_event_revenue")).alias("revenue"),
                parse_grouped_amount(F.col("usage_event_revenue")).alias("grouped_revenue")) \
        .where((F.col("msisdn") != "") & F.col("event_time").isNotNull()) \
        .withColumn("week_start", week_start(F.col("event_time")))


def _believable(lines: DataFrame) -> DataFrame:
    """Lines whose event is not older than a device clock that works would give."""
    return lines.where(F.col("event_time") >= F.col("received") - F.expr(f"INTERVAL {CLOCK_DAYS} DAYS"))


def _total(amount: Column, condition: Column | None = None) -> Column:
    """The exact sum of amount over the rows that meet condition, 0 if there are none."""
    return F.coalesce(F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)).cast(MONEY)


def _changed(before: str, after: str, up: str, down: str, rules: Rules) -> tuple[Column, Column]:
    """Whether just one of two sums reaches the threshold, and the name of the change."""
    was, now = (F.col(c) >= F.lit(rules.threshold) for c in (before, after))
    return was != now, F.when(now, F.lit(up)).otherwise(F.lit(down))


def late_qualifiers(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subscriber-weeks that reached the threshold, or lost it, through usage received after the week closed.

    lines comes from distinct_lines, so a line that is only sent again later changes nothing.
    """
    late = F.col("received") >= F.date_add("week_start", 7).cast("timestamp_ntz")
    sums = _believable(lines).groupBy("msisdn", "week_start").agg(
        _total(F.col("revenue"), ~late).alias("on_time_revenue"), _total(F.col("revenue")).alias("final_revenue"),
        F.count_if(late).alias("late_lines"))
    differs, change = _changed("on_time_revenue", "final_revenue", "gained", "lost", rules)
    return sums.where(differs).select("msisdn", "week_start", "on_time_revenue", "final_revenue",
                                      change.alias("change"), "late_lines")


def qualification_corrections(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subscriber-weeks whose status is wrong because lines were counted twice or grouped amounts read as 0.

    lines comes from distinct_lines: the reported revenue counts each as often as it was sent, the
    corrected one once and with amounts such as '1,234.50' read in full.
    """
    as_reported = F.col("revenue") * F.col("copies").cast("decimal(18,0)")
    sums = lines.groupBy("msisdn", "week_start").agg(
        _total(as_reported).alias("reported_revenue"),
        _total(F.coalesce("grouped_revenue", "revenue")).alias("corrected_revenue"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"), F.count("grouped_revenue").alias("grouped_amounts"))
    differs, change = _changed("reported_revenue", "corrected_revenue", "added", "removed", rules)
    return sums.where(differs).select("msisdn", "week_start", "reported_revenue", "corrected_revenue",
                                      change.alias("change"), "repeated_rows", "grouped_amounts")


def reward_ledger(lines: DataFrame, runs: list[Run], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rewards to grant or withdraw at each weekly run: run_date, msisdn, week_start, action, weekly_revenue.

    A subscriber-week is earned once its week is over and the lines known by then reach the
    threshold. Lines known earlier count from the first run after the week, so a state can
    change only at runs that bring revenue, and the running sums have one row for each of these.
    """
    days = [F.lit(run.day) for run in runs]
    run = F.greatest(first_run(F.to_date("received"), runs), steps_reached(F.date_add("week_start", 5), days))
    news = _believable(lines).groupBy("msisdn", "week_start", run.alias("_run")) \
        .agg(F.sum("revenue").alias("_news")).where(F.col("_run") < len(runs))
    by_run = Window.partitionBy("msisdn", "week_start").orderBy("_run")
    states = news.withColumn("weekly_revenue", F.sum("_news").over(by_run).cast(MONEY)) \
        .withColumn("_earned", F.col("weekly_revenue") >= F.lit(rules.threshold)) \
        .withColumn("_before", F.lag("_earned", 1, False).over(by_run))
    return states.where(F.col("_earned") != F.col("_before")).select(
        run_date(F.col("_run"), runs).alias("run_date"), "msisdn", "week_start",
        F.when(F.col("_earned"), F.lit("grant")).otherwise(F.lit("withdraw")).alias("action"), "weekly_revenue")
