"""Usage cleaning and the audits of raw usage lines.

prepare_usage turns raw lines into the typed table every product reads: phone digits,
exact decimal revenue and one elected time layout. The layout is elected over the whole
table by a single aggregate whose one-number result enters the plan as a literal; the
cleaning itself is a narrow projection, so it runs in the scan's stage without a shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotally.functions.amounts import clean_amount, parse_amount, trim_space
from promotally.functions.phones import canonical_digits, digits_only, numeric_key
from promotally.functions.times import (candidate_times, micros_between, parse_time_elected,
                                        parse_time_per_row, week_start)
from promotally.operators.quantiles import exact_quantile
from promotally.rules import TIME_PATTERNS
from promotally.sources.tables import USAGE_LINE_COLUMNS

PREPARED_COLUMNS = (
    "msisdn", "usage_event_date_time", "usage_event_city_id", "usage_event_type_id",
    "usage_event_tracking_quantity", "usage_event_tracking_unit",
    "usage_event_billing_quantity", "usage_event_billing_unit", "usage_event_revenue",
    "source_file", "loaded_at",
)


def pattern_counts(usage: DataFrame) -> DataFrame:
    """One row: all rows and, per candidate layout, the rows it reads (real times only) and
    the latest time it reads; latest_0 is the latest time under the per-row rule."""
    text = F.col("usage_event_date_time")
    times = candidate_times(text)
    return usage.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(parsed).alias(f"reads_{i}") for i, parsed in enumerate(times, 1)],
        *[F.max(parsed).alias(f"latest_{i}") for i, parsed in enumerate(times, 1)],
        F.max(parse_time_per_row(text)).alias("latest_0"))


def elected_position() -> Column:
    """Over pattern_counts: 1-based position of the first layout reading strictly more than
    80% of rows (integer comparison, so exactly 80% is not enough), else null."""
    choices = [F.when(F.col(f"reads_{i}") * 5 > F.col("rows") * 4, F.lit(i))
               for i in range(1, len(TIME_PATTERNS) + 1)]
    return F.coalesce(*choices)


def time_format_success(usage: DataFrame) -> DataFrame:
    """Per candidate layout: share of rows it reads, and whether the cleaning elects it."""
    counts = pattern_counts(usage).withColumn("_elected", elected_position())
    rows = F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(pattern).alias("pattern"),
        F.try_divide(F.col(f"reads_{i}").cast("double"), F.col("rows")).alias("success_share"),
        F.coalesce(F.col("_elected") == i, F.lit(False)).alias("elected"))
        for i, pattern in enumerate(TIME_PATTERNS, 1)])
    return counts.select(F.inline(rows))


def _cleaned(usage: DataFrame, time: Column) -> DataFrame:
    return usage.select(
        digits_only(F.col("msisdn")).alias("msisdn"),
        time.alias("usage_event_date_time"),
        "usage_event_city_id", "usage_event_type_id", "usage_event_tracking_quantity",
        "usage_event_tracking_unit", "usage_event_billing_quantity", "usage_event_billing_unit",
        clean_amount(F.col("usage_event_revenue")).alias("usage_event_revenue"),
        "source_file", "loaded_at")


def elect_time_pattern(usage: DataFrame) -> int | None:
    """Position of the layout elected over the whole of usage, from one aggregate pass."""
    return time_profile(usage)[0]


def time_profile(usage: DataFrame) -> tuple[int | None, object]:
    """(elected layout position, latest cleaned event time) from one aggregate pass.

    The latest time is what prepare_usage would give as max(usage_event_date_time), so
    the trailing window can be bounded without another pass over the raw lines.
    """
    row = pattern_counts(usage).withColumn("_elected", elected_position()).first()
    elected = row["_elected"]
    return elected, row[f"latest_{elected or 0}"]


# Marks an election that has not been run yet (None means no layout was elected).
_NOT_ELECTED = object()


def elected_time(usage: DataFrame, elected=_NOT_ELECTED) -> Column:
    """Event time read with the layout elected over the whole of usage.

    The election is one small aggregate; its result enters the plan as a literal, so the
    parse reduces to the single elected layout.
    """
    position = elect_time_pattern(usage) if elected is _NOT_ELECTED else elected
    return parse_time_elected(F.col("usage_event_date_time"), F.lit(position).cast("int"))


def prepare_usage(usage: DataFrame, elected=_NOT_ELECTED) -> DataFrame:
    """The typed, cleaned usage table: one row per raw line, repeats kept.

    Pass elected (from time_profile) when the election has already been run.
    """
    return _cleaned(usage, elected_time(usage, elected))


def prepare_usage_per_row(usage: DataFrame) -> DataFrame:
    """Cleaning for one batch at a time: each row takes the first layout that reads it."""
    return _cleaned(usage, parse_time_per_row(F.col("usage_event_date_time")))


def timed(prepared: DataFrame) -> DataFrame:
    """Prepared rows with a time, with week_start (the Monday of the event's week)."""
    return prepared.where(F.col("usage_event_date_time").isNotNull()) \
        .withColumn("week_start", week_start(F.col("usage_event_date_time")))


def usage_time_bounds(prepared: DataFrame) -> DataFrame:
    """Earliest and latest event time, and the rows with and without a time."""
    t = F.col("usage_event_date_time")
    return prepared.agg(F.min(t).alias("earliest"), F.max(t).alias("latest"),
                        F.count(t).alias("timed_rows"),
                        F.count_if(t.isNull()).alias("untimed_rows"))


def latest_time(prepared: DataFrame):
    """The latest event time (a naive datetime), or None when no row has a time."""
    return prepared.agg(F.max("usage_event_date_time")).first()[0]


def ntz(value) -> Column:
    """A timestamp_ntz literal for a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trailing_window(prepared: DataFrame, days: int = 6, end=None) -> DataFrame:
    """Rows with end - days <= time <= end, end being the latest time unless given.

    Every row is kept when no row has a time. The bounds enter the plan as literals, so
    on a date-partitioned table the filter also prunes partitions.
    """
    hi = latest_time(prepared) if end is None else end
    if hi is None:
        return prepared
    return prepared.where(F.col("usage_event_date_time").between(ntz(hi - timedelta(days=days)), ntz(hi)))


def calendar_week_window(prepared: DataFrame) -> DataFrame:
    """Rows in the Monday-to-Sunday week that contains the latest time (all rows without times)."""
    hi = latest_time(prepared)
    if hi is None:
        return prepared
    monday = datetime.combine(hi.date() - timedelta(days=hi.weekday()), datetime.min.time())
    t = F.col("usage_event_date_time")
    return prepared.where((t >= ntz(monday)) & (t < ntz(monday + timedelta(days=7))))


def phone_number_forms(usage: DataFrame) -> DataFrame:
    """Every distinct raw phone text with its digits, numeric key, canonical form and rows."""
    forms = usage.groupBy(F.col("msisdn").alias("msisdn_raw")).agg(F.count(F.lit(1)).alias("usage_rows"))
    digits = digits_only(F.col("msisdn_raw"))
    return forms.select("msisdn_raw", digits.alias("digits"), numeric_key(digits).alias("numeric_key"),
                        canonical_digits(digits).alias("canonical"), "usage_rows")


def rejected_usage_rows(usage: DataFrame, cities: DataFrame, types: DataFrame) -> DataFrame:
    """Raw rows failing validation, each with its sorted reason codes."""
    city_ids = cities.select(F.col("city_id").alias("_city")).distinct()
    type_ids = types.select(F.col("usage_event_type_id").alias("_type")).distinct()
    checked = usage.withColumn("_time", elected_time(usage)) \
        .join(city_ids, F.col("usage_event_city_id") == F.col("_city"), "left") \
        .join(type_ids, F.col("usage_event_type_id") == F.col("_type"), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("msisdn").isNull() | ~F.col("msisdn").rlike("[0-9]"), F.lit("bad_msisdn")),
        F.when(F.col("_time").isNull(), F.lit("bad_time")),
        F.when(parse_amount(F.col("usage_event_revenue")).isNull(), F.lit("bad_revenue")),
        F.when(F.col("_city").isNull(), F.lit("unknown_city")),
        F.when(F.col("_type").isNull(), F.lit("unknown_type"))))
    return checked.withColumn("reasons", F.array_sort(reasons)) \
        .where(F.size("reasons") > 0) \
        .select(*PREPARED_COLUMNS, "reasons")


REASONS = ("bad_msisdn", "bad_time", "bad_revenue", "unknown_city", "unknown_type")


def usage_file_quality(usage: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per weekly file: rows received, rows rejected, the count per reason, and the rejected share."""
    received = usage.groupBy("source_file").agg(F.count(F.lit(1)).alias("received_rows"))
    counts = rejected.groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected_rows"), *[
        F.count_if(F.array_contains("reasons", reason)).alias(reason) for reason in REASONS])
    return received.join(counts, "source_file", "left").na.fill(0, ["rejected_rows", *REASONS]) \
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("received_rows")) \
        .select("source_file", "received_rows", "rejected_rows", *REASONS, "rejected_share")


def duplicate_usage_events(usage: DataFrame) -> DataFrame:
    """Groups of two or more raw lines equal in their nine line columns (nulls equal)."""
    return usage.groupBy(*USAGE_LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("copies") >= 2)


def late_arrivals(prepared: DataFrame) -> DataFrame:
    """Per weekly file: rows, timed rows, rows received over a day late, and the longest delay."""
    delay = micros_between(F.col("usage_event_date_time"), F.col("loaded_at"))
    return prepared.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("usage_event_date_time").alias("timed_rows"),
        F.count_if(delay > 24 * 3600 * 1_000_000).alias("late_rows"),
        (F.max(delay) / 3.6e9).alias("max_delay_hours"))


def city_join_coverage(usage: DataFrame, cities: DataFrame) -> DataFrame:
    """Matched, unmatched and null city ids of usage, and duplicate or unused lookup ids."""
    lookup = cities.groupBy(F.col("city_id")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = usage.groupBy(F.col("usage_event_city_id").alias("city_id")) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_id.join(lookup, "city_id", "full")
    in_usage, in_lookup = F.col("_rows").isNotNull(), F.col("_copies").isNotNull()
    matched = in_usage & in_lookup & F.col("city_id").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("usage_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("_rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(in_usage & ~in_lookup & F.col("city_id").isNotNull(), F.col("_rows"))),
                   F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("city_id").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.count_if(in_usage & ~in_lookup & F.col("city_id").isNotNull()).alias("unmatched_ids"),
        F.count_if(in_lookup & F.col("city_id").isNotNull()).alias("lookup_ids"),
        F.count_if(F.col("_copies") > 1).alias("duplicate_lookup_ids"),
        F.count_if(in_lookup & ~in_usage & F.col("city_id").isNotNull()).alias("unused_lookup_ids"))


def overcharged_usage(prepared: DataFrame, factor: float = 10) -> DataFrame:
    """Charged rows whose unit price is more than factor times the median of their event type and billing unit.

    Rows without a type, a positive amount and a positive, finite quantity have no unit price.
    """
    quantity, revenue = F.col("usage_event_billing_quantity"), F.col("usage_event_revenue").cast("double")
    unit = F.coalesce(F.lower(trim_space(F.col("usage_event_billing_unit"))), F.lit("\0"))
    charged = prepared.where((revenue > 0) & (quantity > 0) & (quantity < float("inf")) & F.col("usage_event_type_id").isNotNull()) \
        .withColumn("_unit", unit).withColumn("_price", revenue / quantity)
    keys = ["usage_event_type_id", "_unit"]
    typical = exact_quantile(charged, keys, "_price", 0.5, name="typical_unit_price")
    # A few types and units hold all rows, so the rows stay where they are and the medians come to them.
    return charged.join(F.broadcast(typical), keys).where(F.col("_price") > F.lit(factor) * F.col("typical_unit_price")).select(
        "msisdn", "usage_event_date_time", "usage_event_type_id", "usage_event_billing_quantity",
        "usage_event_billing_unit", "usage_event_revenue", "source_file", "loaded_at", "typical_unit_price",
        (revenue - quantity * F.col("typical_unit_price")).alias("excess_revenue"))
