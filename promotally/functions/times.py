"""Date and time column expressions.

Usage files write event times in several layouts. Each layout is checked against the whole
text, its fields are put in ISO order with one replacement, and Spark's own cast reads the
result, so an impossible date such as 31 February gives null instead of rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promotally.rules import ISO_TIME_PATTERN, TIME_PATTERNS

# Whole-text shape of each supported layout, and its fields in ISO order.
_LAYOUTS = {
    "d M yyyy H:mm": (r"^(\d{1,2}) (\d{1,2}) (\d{4}) (\d{1,2}:\d{2})\z", "$3-$2-$1 $4:00"),
    "yyyy/M/d H:mm": (r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}:\d{2})\z", "$1-$2-$3 $4:00"),
    "yyyyMMdd H:mm": (r"^(\d{4})(\d{2})(\d{2}) (\d{1,2}:\d{2})\z", "$1-$2-$3 $4:00"),
    "d/M/yyyy H:mm": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2})\z", "$3-$2-$1 $4:00"),
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\z", "$1"),
}

# Activation and birth dates: day, month and four-digit year separated by single spaces.
_DAY_MONTH_YEAR = (r"^(\d{1,2}) (\d{1,2}) (\d{4})\z", "$3-$2-$1")


def _read(text: Column, layout: tuple[str, str], kind: str) -> Column:
    """text as kind if the whole of it has the layout and names a real day and time, else null."""
    shape, iso = layout
    return F.when(text.rlike(shape), F.regexp_replace(text, shape, iso).try_cast(kind))


def parse_time(text: Column, pattern: str) -> Column:
    """text read with one layout as timestamp_ntz; null if it does not match or is no real time."""
    return _read(text, _LAYOUTS[pattern], "timestamp_ntz")


def candidate_times(text: Column) -> list[Column]:
    """One parsed column per candidate layout, in election order."""
    return [parse_time(text, p) for p in TIME_PATTERNS]


def parse_time_per_row(text: Column) -> Column:
    """The first candidate layout that reads the row, else the ISO layout, else null."""
    return F.coalesce(*candidate_times(text), parse_time(text, ISO_TIME_PATTERN))


def parse_time_elected(text: Column, elected: Column) -> Column:
    """Times read with the elected layout (1-based position); the per-row rule when none is."""
    branches = F.when(elected.isNull(), parse_time_per_row(text))
    for position, pattern in enumerate(TIME_PATTERNS, start=1):
        branches = branches.when(elected == position, parse_time(text, pattern))
    return branches


def parse_day_month_year(text: Column) -> Column:
    """'dd MM yyyy' text as a date; null if absent, of another shape or no real date."""
    return _read(text, _DAY_MONTH_YEAR, "date")


def week_start(ts: Column) -> Column:
    """Monday of the week that contains the time or date, as a date."""
    day = ts.cast("date")
    # dayofweek: Sunday 1 ... Saturday 7, so (dayofweek + 5) % 7 is days since Monday.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def micros_between(start: Column, end: Column) -> Column:
    """end minus start in microseconds, independent of any time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)
