"""Campaign analyses built on subscriber-weeks: dynamic thresholds, health, segments, targets.

Most analyses read subscriber_details without its null-msisdn group, so every row is one
known number in one week. Each is a grouped aggregate, a window over a bounded partition
(one subscriber's weeks, one week's region), or a window over a small histogram.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotally.functions.amounts import MONEY
from promotally.functions.phones import canonical_digits, numeric_key
from promotally.functions.times import parse_day_month_year, week_start
from promotally.operators.lookups import attach_city, attach_event_type, attach_master
from promotally.operators.measures import percent_rate
from promotally.operators.quantiles import exact_quantile, exact_quantiles
from promotally.plans.consolidation import city_names, fold
from promotally.plans.usage import timed
from promotally.plans.weekly import subscriber_weeks
from promotally.rules import DEFAULT_RULES, SWEEP_THRESHOLDS, Rules

DEFAULT_AS_OF = date(2025, 5, 25)
UNKNOWN = "Unknown"


def _region() -> Column:
    return F.coalesce(F.col("region"), F.lit(UNKNOWN))


def _qualifies() -> Column:
    return F.col("is_qualifying") == 1


def known_numbers(details: DataFrame) -> DataFrame:
    """subscriber_details rows of known (non-null) numbers."""
    return details.where(F.col("msisdn").isNotNull())


def threshold_sweep(details: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per week and threshold: subscribers, qualifiers, rate and qualified revenue.

    All thresholds are counted in one pass over the week's rows with conditional
    aggregates and then unpivoted, instead of copying every row once per threshold.
    """
    rev = F.col("weekly_revenue")
    aggs = [F.count(F.lit(1)).alias("subscribers")]
    for t in thresholds:
        aggs += [F.count_if(rev >= F.lit(t)).alias(f"q{t}"),
                 F.sum(F.when(rev >= F.lit(t), rev)).alias(f"r{t}")]
    weekly = known_numbers(details).groupBy("week_start").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"q{t}").alias("qualifiers"),
                              F.col(f"r{t}").alias("qualified_revenue")) for t in thresholds])
    return weekly.select("week_start", "subscribers", F.inline(rows)).select(
        "week_start", "threshold", "subscribers", "qualifiers",
        percent_rate(F.col("qualifiers"), F.col("subscribers")).alias("qualification_rate"),
        F.coalesce(F.col("qualified_revenue"), F.lit(0)).cast(MONEY).alias("qualified_revenue"))


def campaign_health(details: DataFrame) -> DataFrame:
    """Per week: qualifiers that are new, retained from the week before, returning, and lapsed."""
    known = known_numbers(details)
    by_number = Window.partitionBy("msisdn").orderBy("week_start")
    q = known.where(_qualifies()).select("msisdn", "week_start") \
        .withColumn("_prev", F.lag("week_start").over(by_number)) \
        .withColumn("_next", F.lead("week_start").over(by_number))
    retained = F.col("_prev") == F.date_sub(F.col("week_start"), 7)
    counts = q.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("qualifiers"),
        F.count_if(F.col("_prev").isNull()).alias("new_qualifiers"),
        F.count_if(retained).alias("retained_qualifiers"),
        F.count_if(F.col("_prev").isNotNull() & ~retained).alias("returning_qualifiers"))
    lapsed = q.where(F.col("_next").isNull() | (F.col("_next") != F.date_add(F.col("week_start"), 7))) \
        .groupBy(F.date_add(F.col("week_start"), 7).alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("lapsed_qualifiers"))
    weeks = known.select("week_start").distinct()
    out = weeks.join(counts, "week_start", "left").join(lapsed, "week_start", "left")
    cols = ["qualifiers", "new_qualifiers", "retained_qualifiers", "returning_qualifiers", "lapsed_qualifiers"]
    return out.select("week_start", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _profile(details: DataFrame, band: Column, name: str) -> DataFrame:
    return known_numbers(details).withColumn(name, band).groupBy(name).agg(
        F.count_distinct("msisdn").alias("subscribers"),
        F.count(F.lit(1)).alias("subscriber_weeks"),
        F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("_q")
    ).select(name, "subscribers", "subscriber_weeks", "revenue",
             percent_rate(F.col("_q"), F.col("subscriber_weeks")).alias("qualification_rate"))


def completed_years(born: Column, as_of: Column) -> Column:
    """Whole years from born to as_of."""
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born)))
    return F.year(as_of) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(as_of: date = DEFAULT_AS_OF) -> Column:
    """The ten-year age band at as_of, such as '20-29'."""
    born, at = parse_day_month_year(F.col("date_of_birth")), F.lit(as_of)
    low = (F.floor(completed_years(born, at) / 10) * 10).cast("int")
    return F.when(born.isNull() | (born > at), F.lit("unknown")) \
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))


def age_profile(details: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers, weeks, revenue and rate per ten-year age band at as_of."""
    return _profile(details, age_band(as_of), "age_band")


def completed_months(start: Column, as_of: Column) -> Column:
    """Largest m with add_months(start, m) on or before as_of (month ends clamp)."""
    m = (F.year(as_of) - F.year(start)) * 12 + F.month(as_of) - F.month(start)
    return m - F.when(F.add_months(start, m) > as_of, 1).otherwise(0)


def tenure_band(as_of: date = DEFAULT_AS_OF) -> Column:
    """The band of whole months from SIM activation to as_of."""
    start, at = F.col("sim_activation_date"), F.lit(as_of)
    months = completed_months(start, at)
    return F.when(start.isNull() | (start > at), F.lit("unknown")) \
        .when(months < 6, F.lit("0-5")).when(months < 12, F.lit("6-11")) \
        .when(months < 24, F.lit("12-23")).otherwise(F.lit("24+"))


def tenure_profile(details: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers, weeks, revenue and rate per band of months since SIM activation."""
    return _profile(details, tenure_band(as_of), "tenure_band")


def behaviour() -> Column:
    """Whether SMS or calls lead in a subscriber-week: sms_led, voice_led, equal or neither."""
    sms, voice = F.col("sms_events"), F.col("voice_events")
    return F.when(sms > voice, F.lit("sms_led")).when(voice > sms, F.lit("voice_led")) \
        .when(sms > 0, F.lit("equal")).otherwise(F.lit("neither"))


def usage_mix(details: DataFrame) -> DataFrame:
    """Per week and behaviour (SMS-led, voice-led, equal, neither): weeks, revenue, qualifiers."""
    return known_numbers(details).groupBy("week_start", behaviour().alias("mix")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("qualifiers"))


def revenue_distribution(details: DataFrame, width: int = 10) -> DataFrame:
    """Histogram of subscriber-week revenue with cumulative shares of weeks and revenue.

    The running sums are a window over the buckets only, never over the rows.
    """
    low = (F.floor(F.col("weekly_revenue") / width) * width).cast(MONEY)
    buckets = known_numbers(details).groupBy(low.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("subscriber_weeks"), F.sum("weekly_revenue").cast(MONEY).alias("revenue"))
    upto = Window.orderBy("bucket_low").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    total_rev = F.sum("revenue").over(everything)
    return buckets.select(
        "bucket_low", "subscriber_weeks", "revenue",
        (F.sum("subscriber_weeks").over(upto) / F.sum("subscriber_weeks").over(everything)).alias("cumulative_share"),
        F.when(total_rev != 0, F.sum("revenue").over(upto).cast("double") / total_rev.cast("double"))
        .alias("cumulative_revenue_share"))


SEGMENTS = ("high_revenue_high_activity", "high_revenue_low_activity",
            "low_revenue_high_activity", "low_revenue_low_activity")


def segment_by_medians(details: DataFrame, medians: DataFrame) -> DataFrame:
    """Per week and segment, given the week's median_revenue and median_events."""
    high_rev = F.col("weekly_revenue").cast("double") > F.col("median_revenue")
    high_act = F.col("total_events") > F.col("median_events")
    segment = F.concat(F.when(high_rev, F.lit("high_revenue_")).otherwise(F.lit("low_revenue_")),
                       F.when(high_act, F.lit("high_activity")).otherwise(F.lit("low_activity")))
    return known_numbers(details).join(medians, "week_start") \
        .groupBy("week_start", segment.alias("segment")).agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
            F.count_if(_qualifies()).alias("qualifiers"),
            F.first("median_revenue").alias("median_revenue"),
            F.first("median_events").alias("median_events"))


def reduced(details: DataFrame, *columns: str) -> DataFrame:
    """Known subscriber-weeks with only the named columns, checkpointed to the shared folder.

    Analyses that need a global value (medians, a cut-off, the best region) read their
    input twice; the checkpoint lets both reads scan the small subscriber-week table
    instead of recomputing it from raw usage, and cuts the lineage for executor loss.
    """
    return known_numbers(details).select(*columns).checkpoint(eager=True)


def value_segments(details: DataFrame) -> DataFrame:
    """Four weekly segments split at the week's exact median revenue and median events."""
    known = reduced(details, "week_start", "msisdn", "weekly_revenue", "total_events", "is_qualifying")
    medians = exact_quantiles(known, ["week_start"], {
        "median_revenue": F.col("weekly_revenue"), "median_events": F.col("total_events")}, 0.5)
    return segment_by_medians(known, medians)


def value_segments_approx(details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The four segments with approximate medians (rank error at most 1 / accuracy)."""
    medians = known_numbers(details).groupBy("week_start").agg(
        F.percentile_approx("weekly_revenue", 0.5, accuracy).cast("double").alias("median_revenue"),
        F.percentile_approx("total_events", 0.5, accuracy).cast("double").alias("median_events"))
    return segment_by_medians(details, medians)


def high_value_by_region(details: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Per region: subscribers, those with a week at or above the revenue quantile, and share."""
    known = reduced(details, "msisdn", "region", "weekly_revenue")
    found = exact_quantile(known, [], "weekly_revenue", quantile, name="cutoff").first()
    cutoff = F.lit(found[0] if found else None).cast("double")
    high = F.when(F.col("weekly_revenue").cast("double") >= cutoff, F.col("msisdn"))
    return known.groupBy(_region().alias("region")).agg(
        F.count_distinct("msisdn").alias("subscribers"),
        F.count_distinct(high).alias("high_value_subscribers")
    ).select("region", "subscribers", "high_value_subscribers",
             (F.col("high_value_subscribers") / F.col("subscribers")).alias("high_value_share"),
             cutoff.alias("cutoff"))


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Exact ceiling of numerator / denominator for non-negative integers, in decimal(38,0)."""
    a, b = numerator.cast("decimal(38,0)"), denominator.cast("decimal(38,0)")
    rest = F.pmod(a, b)
    return ((a - rest) / b).cast("decimal(38,0)") + F.when(rest > 0, 1).otherwise(0)


def regional_opportunity(details: DataFrame) -> DataFrame:
    """Per region: revenue per subscriber-week, rate, gap to the best region, qualifiers to close it."""
    per_region = known_numbers(details).groupBy(_region().alias("region")).agg(
        F.count(F.lit(1)).alias("subscriber_weeks"),
        F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("qualifying_weeks")
    ).withColumn("qualification_rate", F.col("qualifying_weeks") * 100.0 / F.col("subscriber_weeks")) \
        .checkpoint(eager=True)
    top = per_region.agg(F.max(F.struct("qualification_rate", "qualifying_weeks", "subscriber_weeks"))).first()[0]
    best = {"qualification_rate": F.lit(top[0] if top else None).cast("double"),
            "qualifying_weeks": F.lit(top[1] if top else None).cast("bigint"),
            "subscriber_weeks": F.lit(top[2] if top else None).cast("bigint")}
    needed = ceil_div(best["qualifying_weeks"].cast("decimal(19,0)") * F.col("subscriber_weeks"), best["subscriber_weeks"])
    return per_region.select(
        "region", "subscriber_weeks", "revenue",
        (F.col("revenue").cast("double") / F.col("subscriber_weeks")).alias("revenue_per_subscriber_week"),
        "qualifying_weeks", "qualification_rate",
        best["qualification_rate"].alias("best_rate"),
        (best["qualification_rate"] - F.col("qualification_rate")).alias("rate_gap"),
        F.greatest(needed - F.col("qualifying_weeks"), F.lit(0)).cast("bigint").alias("extra_qualifiers"))


def qualification_journey(prepared: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per number and day: daily and running weekly revenue, and the day the threshold was reached."""
    daily = timed(prepared).where(F.col("msisdn").isNotNull()) \
        .groupBy("msisdn", "week_start", F.to_date("usage_event_date_time").alias("day")) \
        .agg(F.sum("usage_event_revenue").cast(MONEY).alias("daily_revenue"))
    week = Window.partitionBy("msisdn", "week_start")
    running = daily.withColumn("running_revenue", F.sum("daily_revenue").over(
        week.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY))
    reached = F.min(F.when(F.col("running_revenue") >= F.lit(rules.threshold), F.col("day"))).over(week)
    return running.withColumn("qualifying_day", reached) \
        .withColumn("days_to_qualify", F.datediff("qualifying_day", "week_start")) \
        .select("msisdn", "week_start", "day", "daily_revenue", "running_revenue",
                "qualifying_day", "days_to_qualify")


def target_list(details: DataFrame, rules: Rules = DEFAULT_RULES, floor: str = "0.7", k: int = 10) -> DataFrame:
    """Per week and region, the k non-qualifiers closest to the threshold, from floor of it up.

    row_number <= k lets Spark keep only k rows per group on each map task before the shuffle.
    """
    threshold = F.lit(rules.threshold).cast(MONEY)
    lowest = (threshold * F.lit(floor).cast("decimal(10,4)")).cast(MONEY)
    rev = F.col("weekly_revenue")
    candidates = known_numbers(details).where((rev >= lowest) & (rev < threshold)) \
        .withColumn("region", _region()).withColumn("shortfall", (threshold - rev).cast(MONEY))
    order = Window.partitionBy("week_start", "region").orderBy("shortfall", "msisdn")
    return candidates.withColumn("target_rank", F.row_number().over(order).cast("int")) \
        .where(F.col("target_rank") <= k) \
        .select("week_start", "region", "target_rank", "msisdn", "weekly_revenue", "shortfall",
                "first_name", "last_name")


def top_spenders_weekly(details: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k subscribers with the highest revenue (ties by msisdn)."""
    order = Window.partitionBy("week_start").orderBy(F.col("weekly_revenue").desc(), "msisdn")
    return known_numbers(details).withColumn("spend_rank", F.row_number().over(order).cast("int")) \
        .where(F.col("spend_rank") <= k) \
        .select("week_start", "spend_rank", "msisdn", "weekly_revenue", "first_name", "last_name")


def subscriber_region_weekly(details: DataFrame) -> DataFrame:
    """Per week and home region: subscribers, revenue, qualifiers and rate."""
    return known_numbers(details).groupBy("week_start", _region().alias("region")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("qualifiers")
    ).withColumn("qualification_rate", percent_rate(F.col("qualifiers"), F.col("subscribers")))


def source_system_weekly(details: DataFrame) -> DataFrame:
    """Per week and master source system: subscribers, revenue, qualifiers and mean revenue."""
    return known_numbers(details).groupBy("week_start", "source_system_name").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("qualifiers")
    ).withColumn("avg_revenue", F.col("revenue").cast("double") / F.col("subscribers"))


def weekly_event_type_mix(prepared: DataFrame, types: DataFrame) -> DataFrame:
    """Per week and event type: events, revenue, billed quantity, active subscribers and type name."""
    mix = timed(prepared).groupBy("week_start", "usage_event_type_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("usage_event_revenue").cast(MONEY).alias("revenue"),
        F.sum("usage_event_billing_quantity").alias("billing_quantity"),
        F.count_distinct("msisdn").alias("subscribers"))
    return attach_event_type(mix, types).select(
        "week_start", "usage_event_type_id", "usage_event_type", "events", "revenue",
        "billing_quantity", "subscribers")


def city_weekly_usage(prepared: DataFrame, cities: DataFrame) -> DataFrame:
    """Per week and event city: events, revenue, active subscribers, city and province names."""
    per_city = timed(prepared).groupBy("week_start", "usage_event_city_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("usage_event_revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("msisdn").alias("subscribers"))
    return attach_city(per_city, cities).select(
        "week_start", "usage_event_city_id", "city_name", "province_name", "events", "revenue", "subscribers")


def subscriber_lifetime_value(prepared: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per number across all weeks: active and qualifying weeks, revenue, events, master names.

    Weeks are reduced per number before the master join, so the join sees one row per number.
    """
    per_number = subscriber_weeks(prepared, rules).where(F.col("msisdn").isNotNull()) \
        .groupBy("msisdn").agg(
            F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
            F.count(F.lit(1)).alias("active_weeks"),
            F.count_if(_qualifies()).alias("qualifying_weeks"),
            F.sum("weekly_revenue").cast(MONEY).alias("total_revenue"),
            F.sum("total_events").cast("bigint").alias("total_events"))
    named = attach_master(per_number, master, numeric_key(F.col("msisdn")), ("first_name", "last_name", "region"))
    return named.select("msisdn", "first_week", "last_week", "active_weeks", "qualifying_weeks", "total_revenue",
                        (F.col("total_revenue").cast("double") / F.col("active_weeks")).alias("avg_weekly_revenue"),
                        "total_events", "first_name", "last_name", "region")


def _week_number(week: Column) -> Column:
    """Weeks since Monday 1970-01-05, so consecutive Mondays differ by one."""
    return (F.datediff(week, F.lit(date(1970, 1, 5))) / 7).cast("bigint")


def qualification_streaks(details: DataFrame) -> DataFrame:
    """Per qualifying number: qualifying weeks, longest run of consecutive weeks, and current run."""
    latest = F.lit(details.agg(F.max("week_start")).first()[0]).cast("date")
    by_number = Window.partitionBy("msisdn").orderBy("week_start")
    q = known_numbers(details).where(_qualifies()).select("msisdn", "week_start") \
        .withColumn("_run", _week_number(F.col("week_start")) - F.row_number().over(by_number))
    runs = q.groupBy("msisdn", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.min("week_start").alias("_start"),
        F.max("week_start").alias("_end"))
    return runs.groupBy("msisdn").agg(
        F.sum("_len").cast("bigint").alias("qualifying_weeks"),
        F.max("_len").alias("longest_streak"),
        F.min(F.struct((-F.col("_len")).alias("l"), F.col("_start").alias("s")))["s"].alias("longest_streak_start"),
        F.max(F.when(F.col("_end") == latest, F.col("_len")).otherwise(0)).cast("int").alias("current_streak"))


def qualifier_cohort_retention(details: DataFrame) -> DataFrame:
    """Cohorts by first qualifying week and the share qualifying again each later week."""
    last = F.lit(details.agg(F.max("week_start")).first()[0]).cast("date")
    q = known_numbers(details).where(_qualifies()).select("msisdn", "week_start")
    cohorts = q.groupBy("msisdn").agg(F.min("week_start").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.datediff(F.col("week_start"), F.col("cohort_week")) / 7).cast("int")
    again = q.join(cohorts, "msisdn").groupBy("cohort_week", since.alias("weeks_since")) \
        .agg(F.count(F.lit(1)).alias("still_qualifying"))
    span = (F.datediff(last, F.col("cohort_week")) / 7).cast("int")
    grid = sizes.select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), span)).alias("weeks_since"))
    return grid.join(again, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size",
        F.coalesce(F.col("still_qualifying"), F.lit(0)).cast("bigint").alias("still_qualifying"),
        (F.coalesce(F.col("still_qualifying"), F.lit(0)) / F.col("cohort_size")).alias("retention"))


def dormant_subscribers(prepared: DataFrame, master: DataFrame) -> DataFrame:
    """Masters with no usage in the latest week, with the last week they were active."""
    usage = timed(prepared)
    latest = week_start(F.lit(usage.agg(F.max("usage_event_date_time").cast("string")).first()[0])
                        .cast("timestamp_ntz"))
    activity = usage.select(numeric_key(F.col("msisdn")).alias("_key"), "week_start") \
        .where(F.col("_key").isNotNull()) \
        .groupBy("_key").agg(F.max("week_start").alias("last_active_week"))
    known = master.where(F.col("cell_phone_number").isNotNull())
    joined = known.join(activity, F.col("cell_phone_number") == F.col("_key"), "left")
    return joined.where(F.col("last_active_week").isNull() | (F.col("last_active_week") != latest)) \
        .select("cell_phone_number", "first_name", "last_name", "region", "source_system_name",
                "last_active_week")


def unknown_number_usage(prepared: DataFrame, master: DataFrame) -> DataFrame:
    """Per week: usage from numbers without a master record, and its share of revenue."""
    per_number = timed(prepared).groupBy("week_start", "msisdn").agg(
        F.sum("usage_event_revenue").alias("_rev"), F.count(F.lit(1)).alias("_events"))
    keys = master.select(F.col("cell_phone_number").alias("_key"), F.lit(True).alias("_known")) \
        .where(F.col("_key").isNotNull())
    flagged = per_number.join(keys, numeric_key(F.col("msisdn")) == F.col("_key"), "left")
    unknown = F.col("_known").isNull()
    per_week = flagged.groupBy("week_start").agg(
        F.count(F.when(unknown, F.col("msisdn"))).alias("unknown_numbers"),
        F.coalesce(F.sum(F.when(unknown, F.col("_events"))), F.lit(0)).cast("bigint").alias("unknown_events"),
        F.coalesce(F.sum(F.when(unknown, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("unknown_revenue"),
        F.sum("_rev").alias("_total"))
    return per_week.select(
        "week_start", "unknown_numbers", "unknown_events", "unknown_revenue",
        F.when(F.col("_total") != 0, F.col("unknown_revenue").cast("double") / F.col("_total").cast("double"))
        .alias("revenue_share"))


def approx_weekly_subscribers(prepared: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per week: a HyperLogLog estimate of distinct active numbers and the exact event count."""
    return timed(prepared).groupBy("week_start").agg(
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("approx_subscribers"),
        F.count(F.lit(1)).alias("total_events"))


def approx_revenue_quantiles(details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per week: approximate median, 90th and 99th percentile of subscriber-week revenue."""
    qs = F.percentile_approx("weekly_revenue", [0.5, 0.9, 0.99], accuracy)
    return known_numbers(details).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("subscriber_weeks"), qs.alias("_q")
    ).select("week_start", "subscriber_weeks", *[F.col("_q")[i].cast("double").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def dormant_reactivations(prepared: DataFrame, canonical_master: DataFrame, rules: Rules = DEFAULT_RULES,
                          weeks_away: int = 2, clock_days: int = 28) -> DataFrame:
    """Masters active again after weeks_away or more whole weeks without usage, with the week they returned.

    Times more than clock_days before the line was received come from reset device clocks and
    do not count as activity. The master carries canonical phone keys.
    """
    recent = F.col("usage_event_date_time") >= F.col("loaded_at") - F.expr(f"INTERVAL {clock_days} DAYS")
    weeks = timed(prepared).where(recent) \
        .groupBy(numeric_key(canonical_digits(F.col("msisdn"))).alias("cell_phone_number"), "week_start") \
        .agg(F.sum("usage_event_revenue").cast(MONEY).alias("return_revenue"))
    known = canonical_master.where(F.col("cell_phone_number").isNotNull()) \
        .select("cell_phone_number", "first_name", "last_name", "region", "source_system_name")
    before = F.lag("week_start").over(Window.partitionBy("cell_phone_number").orderBy("week_start"))
    away = (F.datediff("week_start", "last_active_week") / 7 - 1).cast("int")
    return weeks.where(F.col("cell_phone_number").isNotNull()).withColumn("last_active_week", before) \
        .withColumn("dormant_weeks", away).where(F.col("dormant_weeks") >= weeks_away) \
        .join(known, "cell_phone_number").select(
            "cell_phone_number", F.col("week_start").alias("return_week"), "last_active_week", "dormant_weeks",
            "return_revenue", (F.col("return_revenue") >= F.lit(rules.threshold)).cast("int").alias("is_qualifying"),
            "first_name", "last_name", "region", "source_system_name")


def with_city_region(details: DataFrame, cities: DataFrame) -> DataFrame:
    """details with region replaced by the lookup city it names, by name or alias, or Unknown."""
    names = city_names(cities).groupBy("name_key").agg(F.min_by("city_name", "city_id").alias("_city"))
    return details.join(names, fold(F.col("region")) == F.col("name_key"), "left") \
        .withColumn("region", F.coalesce("_city", F.lit(UNKNOWN))).drop("_city", "name_key")


def weekly_regional_opportunity(details: DataFrame, cities: DataFrame) -> DataFrame:
    """Per week and region: revenue per subscriber-week, rate, gap to the week's best region, qualifiers to close it.

    Regions are the lookup's cities, so that different spellings of one are pooled.
    """
    per_region = with_city_region(known_numbers(details), cities).groupBy("week_start", "region").agg(
        F.count(F.lit(1)).alias("subscriber_weeks"), F.sum("weekly_revenue").cast(MONEY).alias("revenue"),
        F.count_if(_qualifies()).alias("qualifying_weeks")) \
        .withColumn("qualification_rate", F.col("qualifying_weeks") * 100.0 / F.col("subscriber_weeks"))
    best = F.max(F.struct("qualification_rate", "qualifying_weeks", "subscriber_weeks")) \
        .over(Window.partitionBy("week_start"))
    needed = ceil_div(F.col("_best.qualifying_weeks").cast("decimal(19,0)") * F.col("subscriber_weeks"),
                      F.col("_best.subscriber_weeks"))
    return per_region.withColumn("_best", best).select(
        "week_start", "region", "subscriber_weeks", "revenue",
        (F.col("revenue").cast("double") / F.col("subscriber_weeks")).alias("revenue_per_subscriber_week"),
        "qualifying_weeks", "qualification_rate", F.col("_best.qualification_rate").alias("best_rate"),
        (F.col("_best.qualification_rate") - F.col("qualification_rate")).alias("rate_gap"),
        F.greatest(needed - F.col("qualifying_weeks"), F.lit(0)).cast("bigint").alias("extra_qualifiers"))
