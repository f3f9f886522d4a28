"""The weekly qualification report of every past run date, as it was known on that date.

Usage arrives late, so a report depends on when it is run. A usage line counts in the reports
of a stretch of run dates: from the first run after its receipt to the last one whose window
still reaches back to its event. Usage is summed once per number and stretch, and only
these sums are repeated for the run dates inside it, so the whole archive costs one pass over
the usage besides the pass that elects the time layout and finds the windows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.steps import steps_reached
from promotally.plans.qualification import REPORT_COLUMNS, name_report, qualifying, totals, usage_sums
from promotally.plans.usage import elected_position, ntz, pattern_counts, prepare_usage
from promotally.rules import DEFAULT_RULES, TIME_PATTERNS, Rules


class Run(NamedTuple):
    """A run date, and the latest event time in the usage received by its end (None without times)."""

    day: date
    latest: datetime | None


def report_runs(usage: DataFrame) -> tuple[int | None, list[Run]]:
    """The elected time layout and every run date in order: the days on which a weekly file was complete.

    Spark reduces the usage to one row for each day of receipt; only these reach the driver.
    """
    layouts = range(1, len(TIME_PATTERNS) + 1)
    counts, latest = ["rows", *[f"reads_{i}" for i in layouts]], [f"latest_{i}" for i in (0, *layouts)]
    per_file = pattern_counts(usage.groupBy("source_file", F.to_date("loaded_at").alias("day")))
    completes = F.col("day") == F.max("day").over(Window.partitionBy("source_file"))
    days = per_file.withColumn("is_run", completes).groupBy("day").agg(
        F.max("is_run").alias("is_run"), *[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in latest])
    everything = Window.partitionBy()
    elected = days.withColumns({c: F.sum(c).over(everything) for c in counts}) \
        .select("day", "is_run", elected_position().alias("elected"), *latest).orderBy("day").collect()
    runs, known = [], None
    for row in elected:
        time = row[f"latest_{row.elected or 0}"]
        known = time if known is None else max(known, time or known)
        if row.is_run:
            runs.append(Run(row.day, known))
    return (elected[0].elected if elected else None), runs


def first_run(day: F.Column, runs: list[Run]) -> F.Column:
    """Position, from 0, of the first run on or after day; the number of runs if there is none."""
    return steps_reached(F.date_sub(day, 1), [F.lit(run.day) for run in runs])


def run_date(position: F.Column, runs: list[Run]) -> F.Column:
    """The date of the run at a position, as yyyyMMdd."""
    return F.get(F.array(*[F.lit(f"{run.day:%Y%m%d}") for run in runs]).cast("array<string>"), position)


def report_archive(usage: DataFrame, elected: int | None, runs: list[Run], master: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per run date (report_date, yyyyMMdd) and qualifier of its report.

    elected and runs come from report_runs. Until a line with a readable time has been
    received, a report has no window and counts every line. Names come from the present master.
    """
    untimed = sum(run.latest is None for run in runs)
    starts = [ntz(run.latest - timedelta(days=rules.window_days)) for run in runs[untimed:]]
    time = F.col("usage_event_date_time")
    # No event is later than the windows of the runs that know it, so only their starts matter.
    rows = prepare_usage(usage, elected).where(F.col("msisdn").isNotNull()) \
        .withColumn("_first", first_run(F.to_date("loaded_at"), runs)) \
        .withColumn("_end", F.when(time.isNull(), F.lit(untimed)).otherwise(F.lit(untimed) + steps_reached(time, starts))) \
        .where(F.col("_first") < F.col("_end"))
    stretches = usage_sums(rows, rules, "msisdn", "_first", "_end")
    sums = stretches.withColumn("_run", F.explode(F.sequence(F.col("_first"), F.col("_end") - 1))) \
        .groupBy("_run", "msisdn").agg(*[F.sum(c).alias(c) for c in ("revenue", "sms", "voice")])
    found = qualifying(totals(sums, run_date(F.col("_run"), runs).alias("report_date"), "msisdn"), rules)
    return name_report(found, master, True, "report_date").select("report_date", *REPORT_COLUMNS)
