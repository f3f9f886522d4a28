"""Job entry points: each reads the raw campaign tables below a data root and returns a product.

Every function takes (spark, root), where root is a folder holding usage_events,
subscribers_a/b/c, city_lookup and usage_event_types as Parquet. The functions build
lazy plans; nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

import hashlib
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from promotally.functions.phones import canonical_digits, canonical_phone_key
from promotally.plans import (archive, campaigns, clusters, consolidation, customers, dashboard, insights, publish, qualification,
                              regional, rewards, usage, weekly)
from promotally.session import work_path
from promotally.rules import DEFAULT_RULES
from promotally.sources import sinks
from promotally.sources.tables import RAW_SCHEMAS, read_cities, read_event_types, read_feeds, read_table, read_usage


def output_area(spark: SparkSession, job: str, root: str) -> str:
    """Folder below the shared work area for one job's outputs over one data root."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def prepared_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.prepare_usage(read_usage(spark, root))


def masters(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.master_subscribers(read_feeds(spark, root))


def canonical_masters(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.master_subscribers(read_feeds(spark, root), canonical_phone_key)


# Subscriber consolidation

def consolidate_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidate_subscribers(read_feeds(spark, root))


def consolidate_subscribers_canonical(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidate_subscribers_canonical(read_feeds(spark, root))


def master_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return masters(spark, root)


def consolidation_summary(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidation_summary(consolidate_subscribers(spark, root))


def subscriber_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.subscriber_feed_quality(read_feeds(spark, root), read_cities(spark, root))


def master_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.master_attribute_conflicts(consolidate_subscribers_canonical(spark, root))


def region_alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.region_alias_resolution(masters(spark, root), read_cities(spark, root))


def single_customer_view(spark: SparkSession, root: str) -> DataFrame:
    return customers.single_customer_view(consolidation.stack_feeds(read_feeds(spark, root), canonical_phone_key),
                                          read_cities(spark, root))


def inferred_home_city(spark: SparkSession, root: str) -> DataFrame:
    return customers.inferred_home_city(prepared_usage(spark, root), single_customer_view(spark, root),
                                        read_cities(spark, root))


def city_penetration(spark: SparkSession, root: str) -> DataFrame:
    return customers.city_penetration(single_customer_view(spark, root), inferred_home_city(spark, root),
                                      canonical_subscriber_details(spark, root), read_cities(spark, root))


# Usage cleaning and audits

def prepare_usage(spark: SparkSession, root: str) -> DataFrame:
    return prepared_usage(spark, root)


def time_format_success(spark: SparkSession, root: str) -> DataFrame:
    return usage.time_format_success(read_usage(spark, root))


def usage_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_time_bounds(prepared_usage(spark, root))


def trailing_window_usage(spark: SparkSession, root: str) -> DataFrame:
    prepared, latest = prepared_with_latest(spark, root)
    return usage.trailing_window(prepared, DEFAULT_RULES.window_days, latest)


def phone_number_forms(spark: SparkSession, root: str) -> DataFrame:
    return usage.phone_number_forms(read_usage(spark, root))


def rejected_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rejected usage rows, also written as the quarantine table."""
    rejected = usage.rejected_usage_rows(read_usage(spark, root), read_cities(spark, root),
                                         read_event_types(spark, root))
    return publish.quarantine_usage(spark, rejected, output_area(spark, "usage_quarantine", root))


def usage_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_file_quality(read_usage(spark, root), rejected_usage_rows(spark, root))


def duplicate_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return usage.duplicate_usage_events(read_usage(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return usage.late_arrivals(prepared_usage(spark, root))


def city_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return usage.city_join_coverage(read_usage(spark, root), read_cities(spark, root))


def overcharged_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.overcharged_usage(prepared_usage(spark, root))


# Qualification report

def prepared_with_latest(spark: SparkSession, root: str) -> tuple[DataFrame, object]:
    """Cleaned usage and its latest event time, both from the one election pass."""
    raw = read_usage(spark, root)
    elected, latest = usage.time_profile(raw)
    return usage.prepare_usage(raw, elected), latest


def weekly_qualification_report(spark: SparkSession, root: str) -> DataFrame:
    prepared, latest = prepared_with_latest(spark, root)
    return qualification.weekly_qualification_report(prepared, masters(spark, root), end=latest)


def qualification_report_calendar_week(spark: SparkSession, root: str) -> DataFrame:
    return qualification.qualification_report_calendar_week(prepared_usage(spark, root), masters(spark, root))


def qualification_report_canonical(spark: SparkSession, root: str) -> DataFrame:
    prepared, latest = prepared_with_latest(spark, root)
    return qualification.qualification_report_canonical(prepared, canonical_masters(spark, root), end=latest)


def unmatched_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    prepared, latest = prepared_with_latest(spark, root)
    return qualification.unmatched_qualifiers(prepared, masters(spark, root), end=latest)


def qualification_report_summary(spark: SparkSession, root: str, report_date: date | None = None) -> DataFrame:
    """The summary line; report_date defaults to the day the latest usage line was received."""
    if report_date is None:
        from pyspark.sql import functions as F
        received = read_usage(spark, root).agg(F.max("loaded_at")).first()[0]
        report_date = received.date() if received is not None else date(1970, 1, 1)
    return qualification.qualification_report_summary(prepared_usage(spark, root), masters(spark, root),
                                                      report_date)


def qualification_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """The report of every run date, kept under its date; a rerun replaces only the run dates it knows."""
    raw = read_usage(spark, root)
    elected, runs = archive.report_runs(raw)
    reports = archive.report_archive(raw, elected, runs, masters(spark, root))
    return sinks.keep_by_date(reports, output_area(spark, "report_archive", root), "report_date",
                              [f"{run.day:%Y%m%d}" for run in runs])


# Rewards, once late and repeated usage is accounted for

def late_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    raw = read_usage(spark, root)
    return rewards.late_qualifiers(rewards.distinct_lines(raw, usage.elect_time_pattern(raw)))


def qualification_corrections(spark: SparkSession, root: str) -> DataFrame:
    raw = read_usage(spark, root)
    return rewards.qualification_corrections(rewards.distinct_lines(raw, usage.elect_time_pattern(raw)))


def reward_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all weekly runs, kept by run date; repeating a run replaces its entries with the same ones."""
    raw = read_usage(spark, root)
    elected, runs = archive.report_runs(raw)
    entries = rewards.reward_ledger(rewards.distinct_lines(raw, elected), runs)
    return sinks.keep_by_date(entries, output_area(spark, "reward_ledger", root), "run_date",
                              [f"{run.day:%Y%m%d}" for run in runs])


# Weekly products

def subscriber_details(spark: SparkSession, root: str) -> DataFrame:
    return weekly.subscriber_details(prepared_usage(spark, root), masters(spark, root))


def subscriber_details_corrected_types(spark: SparkSession, root: str) -> DataFrame:
    return weekly.subscriber_details(prepared_usage(spark, root), masters(spark, root),
                                     DEFAULT_RULES.with_lookup_types())


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_trends(prepared_usage(spark, root))


def weekly_qualifier_list(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_qualifier_list(prepared_usage(spark, root))


def weekly_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_kpi_summary(weekly_trends(spark, root))


# Regional products

def located_usage(spark: SparkSession, root: str) -> DataFrame:
    """Located events, joined with a written master table so that Spark can split a hot number."""
    path = f"{output_area(spark, 'masters', root)}/{uuid4().hex}"
    masters(spark, root).write.parquet(path)
    return regional.located_usage(prepared_usage(spark, root), spark.read.parquet(path), read_cities(spark, root))


def regional_analysis(spark: SparkSession, root: str) -> DataFrame:
    return regional.regional_analysis(prepared_usage(spark, root), masters(spark, root),
                                      read_cities(spark, root))


def regional_analysis_by_province(spark: SparkSession, root: str) -> DataFrame:
    return regional.regional_analysis_by_province(prepared_usage(spark, root), masters(spark, root),
                                                  read_cities(spark, root))


def top_performing_regions(spark: SparkSession, root: str) -> DataFrame:
    return regional.top_performing_regions(regional_analysis(spark, root))


def weekly_region_rank(spark: SparkSession, root: str) -> DataFrame:
    return regional.weekly_region_rank(regional_analysis_by_province(spark, root))


# Analyses

def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return insights.threshold_sweep(subscriber_details(spark, root))


def campaign_health(spark: SparkSession, root: str) -> DataFrame:
    return insights.campaign_health(subscriber_details(spark, root))


def age_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.age_profile(subscriber_details(spark, root))


def tenure_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.tenure_profile(subscriber_details(spark, root))


def usage_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.usage_mix(subscriber_details(spark, root))


def revenue_distribution(spark: SparkSession, root: str) -> DataFrame:
    return insights.revenue_distribution(subscriber_details(spark, root))


def value_segments(spark: SparkSession, root: str) -> DataFrame:
    return insights.value_segments(subscriber_details(spark, root))


def value_segments_approx(spark: SparkSession, root: str) -> DataFrame:
    return insights.value_segments_approx(subscriber_details(spark, root))


def high_value_by_region(spark: SparkSession, root: str) -> DataFrame:
    return insights.high_value_by_region(subscriber_details(spark, root))


def regional_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return insights.regional_opportunity(subscriber_details(spark, root))


def qualification_journey(spark: SparkSession, root: str) -> DataFrame:
    return insights.qualification_journey(prepared_usage(spark, root))


def target_list(spark: SparkSession, root: str) -> DataFrame:
    return insights.target_list(subscriber_details(spark, root))


def weekly_regional_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_regional_opportunity(subscriber_details(spark, root), read_cities(spark, root))


def dormant_reactivations(spark: SparkSession, root: str) -> DataFrame:
    return insights.dormant_reactivations(prepared_usage(spark, root), canonical_masters(spark, root))


def canonical_subscriber_details(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber-weeks with national and international forms of a number as one subscriber."""
    prepared = prepared_usage(spark, root)
    return weekly.subscriber_details(prepared.withColumn("msisdn", canonical_digits(prepared["msisdn"])),
                                     canonical_masters(spark, root))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.promotion_effect(canonical_subscriber_details(spark, root))


def weekly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.weekly_revenue_bridge(canonical_subscriber_details(spark, root))


def qualification_forecast(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.qualification_forecast(canonical_subscriber_details(spark, root))


def campaign_holdout(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """The campaign's groups, kept under their week; a rerun replaces only that week's groups."""
    groups = campaigns.campaign_holdout(canonical_subscriber_details(spark, root), read_cities(spark, root), seed=seed)
    groups = groups.withColumn("week", groups["week_start"].cast("string")).checkpoint()
    weeks = [r[0] for r in groups.select("week").distinct().collect()]
    return sinks.keep_by_date(groups, output_area(spark, "campaign_groups", root), "week", weeks).drop("week")


def top_spenders_weekly(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_spenders_weekly(subscriber_details(spark, root))


def subscriber_region_weekly(spark: SparkSession, root: str) -> DataFrame:
    return insights.subscriber_region_weekly(subscriber_details(spark, root))


def source_system_weekly(spark: SparkSession, root: str) -> DataFrame:
    return insights.source_system_weekly(subscriber_details(spark, root))


def weekly_event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_event_type_mix(prepared_usage(spark, root), read_event_types(spark, root))


def city_weekly_usage(spark: SparkSession, root: str) -> DataFrame:
    return insights.city_weekly_usage(prepared_usage(spark, root), read_cities(spark, root))


def subscriber_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return insights.subscriber_lifetime_value(prepared_usage(spark, root), masters(spark, root))


def qualification_streaks(spark: SparkSession, root: str) -> DataFrame:
    return insights.qualification_streaks(subscriber_details(spark, root))


def qualifier_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.qualifier_cohort_retention(subscriber_details(spark, root))


def dormant_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return insights.dormant_subscribers(prepared_usage(spark, root), masters(spark, root))


def unknown_number_usage(spark: SparkSession, root: str) -> DataFrame:
    return insights.unknown_number_usage(prepared_usage(spark, root), masters(spark, root))


def approx_weekly_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_weekly_subscribers(prepared_usage(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_revenue_quantiles(subscriber_details(spark, root))


def behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.behaviour_clusters(subscriber_details(spark, root))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures, written as the table dashboard_cube."""
    cube = dashboard.dashboard_cube(canonical_subscriber_details(spark, root), read_cities(spark, root))
    sinks.write_named_table(cube, "dashboard_cube", output_area(spark, "dashboard_cube", root))
    return spark.table("dashboard_cube")


# Profiles and publishing

def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return publish.column_profile({name: read_table(spark, root, name) for name in RAW_SCHEMAS})


def refresh_campaign(spark: SparkSession, root: str) -> DataFrame:
    return publish.refresh_campaign(spark, root, output_area(spark, "refresh_campaign", root))


def load_campaign_tables(spark: SparkSession, root: str) -> DataFrame:
    return publish.load_campaign_tables(spark, root, output_area(spark, "campaign_tables", root))


def export_analysis_tables(spark: SparkSession, root: str) -> DataFrame:
    return publish.export_analysis_tables(spark, root, output_area(spark, "exports", root))


def export_subscriber_files(spark: SparkSession, root: str) -> DataFrame:
    return publish.export_subscriber_files(spark, consolidate_subscribers(spark, root),
                                           output_area(spark, "subscriber_files", root))


def cluster_usage_table(spark: SparkSession, root: str) -> DataFrame:
    return publish.cluster_usage_table(spark, prepared_usage(spark, root), "usage_clustered",
                                       output_area(spark, "usage_clustered", root))


def incremental_usage_load(spark: SparkSession, root: str) -> DataFrame:
    area = output_area(spark, "usage_batches", root)
    return publish.incremental_usage_load(spark, read_usage(spark, root), f"{area}/table", f"{area}/loaded")
