"""Publishing jobs: refresh every product, load named tables, export CSVs, lay out usage.

refresh_campaign is the one job from raw tables to every product. Usage is cleaned and
subscribers are consolidated once; both are written as Parquet and every later product is
planned over the written tables, so the raw text is parsed once per run and each product
starts from a lineage-free scan that survives the loss of any executor.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotally.plans import consolidation, qualification, regional, usage, weekly
from promotally.plans.usage import PREPARED_COLUMNS
from promotally.rules import DEFAULT_RULES, Rules
from promotally.sources import sinks
from promotally.sources.tables import read_cities, read_event_types, read_feeds, read_usage

REFRESH_PRODUCTS = ("consolidate_subscribers", "master_subscribers", "prepare_usage",
                    "weekly_qualification_report", "weekly_trends", "regional_analysis",
                    "subscriber_details", "weekly_kpi_summary", "top_performing_regions")

STATUS_SCHEMA = "product string, row_count bigint"


def _persist(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write df to path and return a scan of what was written."""
    sinks.write_parquet(df, path)
    return spark.read.parquet(path)


def refresh_campaign(spark: SparkSession, raw_root: str, out_root: str,
                     rules: Rules = DEFAULT_RULES, report_date: date | None = None) -> DataFrame:
    """Compute and write every campaign product from the raw tables; one status row each.

    Any failure propagates, so the job never reports success for a partial refresh. The
    two views are registered over this run's written tables. The qualification report is also
    kept under report_date, or else the date of the last usage received, a rerun replacing it.
    """
    out = out_root.rstrip("/")
    written: dict[str, DataFrame] = {}
    consolidated = _persist(spark, consolidation.consolidate_subscribers(read_feeds(spark, raw_root)),
                            f"{out}/consolidate_subscribers")
    written["consolidate_subscribers"] = consolidated
    master = _persist(spark, consolidated.where("is_master_record").drop("is_master_record"),
                      f"{out}/master_subscribers")
    written["master_subscribers"] = master
    prepared = _persist(spark, usage.prepare_usage(read_usage(spark, raw_root)), f"{out}/prepare_usage")
    written["prepare_usage"] = prepared
    cities = read_cities(spark, raw_root)

    products = {
        "weekly_qualification_report": qualification.weekly_qualification_report(prepared, master, rules),
        "weekly_trends": weekly.weekly_trends(prepared, rules),
        "regional_analysis": regional.regional_analysis(prepared, master, cities, rules),
        "subscriber_details": weekly.subscriber_details(prepared, master, rules),
    }
    for name, df in products.items():
        written[name] = _persist(spark, df, f"{out}/{name}")
    written["weekly_trends"].createOrReplaceTempView("weekly_summary_trends")
    written["regional_analysis"].createOrReplaceTempView("regional_analysis")

    views = {
        "weekly_kpi_summary": weekly.weekly_kpi_summary(written["weekly_trends"]),
        "top_performing_regions": regional.top_performing_regions(written["regional_analysis"]),
    }
    for name, df in views.items():
        written[name] = _persist(spark, df, f"{out}/{name}")
        df.createOrReplaceTempView(name)

    if report_date is None:
        received = prepared.agg(F.max("loaded_at")).first()[0]
        report_date = received.date() if received else None
    if report_date is not None:
        sinks.write_dated_report(written["weekly_qualification_report"], f"{out}/qualification_reports",
                                 report_date.strftime("%Y%m%d"))
    status = [(name, written[name].count()) for name in REFRESH_PRODUCTS]
    return spark.createDataFrame(status, STATUS_SCHEMA)


def load_campaign_tables(spark: SparkSession, raw_root: str, tables_root: str,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the eight named campaign tables; one status row per table.

    usage_records is skipped (status 'empty') when the cleaned usage has no rows.
    """
    out = tables_root.rstrip("/")
    staged = _persist(spark, usage.prepare_usage(read_usage(spark, raw_root)), f"{out}/_stage/usage_records")
    consolidated = _persist(spark, consolidation.consolidate_subscribers(read_feeds(spark, raw_root)),
                            f"{out}/_stage/all_subscribers")
    master = consolidated.where("is_master_record").drop("is_master_record")
    cities = read_cities(spark, raw_root)
    tables = {
        "all_subscribers": consolidated,
        "master_subscribers": master,
        "subscriber_details": weekly.subscriber_details(staged, master, rules),
        "regional_analysis": regional.regional_analysis(staged, master, cities, rules),
        "weekly_summary_trends": weekly.weekly_trends(staged, rules),
        "city_lookup": cities,
        "usage_event_lookup": read_event_types(spark, raw_root),
        "usage_records": staged,
    }
    status = []
    for name, df in tables.items():
        if name == "usage_records" and staged.isEmpty():
            status.append((name, 0, "empty"))
            continue
        sinks.write_named_table(df, name, f"{out}/{name}")
        status.append((name, spark.read.parquet(f"{out}/{name}").count(), "loaded"))
    return spark.createDataFrame(status, "table_name string, row_count bigint, status string")


# File name, product and sort order (column, descending) of each export.
EXPORTS = (
    ("weekly_summary_trends.csv", "weekly_trends", [("week_start", False)]),
    ("regional_analysis.csv", "regional_analysis", [("week_start", False), ("total_revenue", True)]),
    ("subscriber_details.csv", "subscriber_details", [("week_start", False), ("weekly_revenue", True)]),
)


def export_analysis_tables(spark: SparkSession, raw_root: str, export_root: str,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export the three analysis products as headed CSV; a failed export does not stop the rest."""
    prepared = usage.prepare_usage(read_usage(spark, raw_root))
    master = consolidation.master_subscribers(read_feeds(spark, raw_root))
    builders = {
        "weekly_trends": lambda: weekly.weekly_trends(prepared, rules),
        "regional_analysis": lambda: regional.regional_analysis(prepared, master, read_cities(spark, raw_root),
                                                                rules),
        "subscriber_details": lambda: weekly.subscriber_details(prepared, master, rules),
    }
    status = []
    for file_name, product, order in EXPORTS:
        path = f"{export_root.rstrip('/')}/{file_name}"
        try:
            df = builders[product]()
            keys = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
            sinks.write_csv(df.orderBy(*keys), path)
            count = sinks.read_csv(spark, path, df.schema).count()
            status.append((file_name, count, "ok"))
        except Exception:
            status.append((file_name, None, "failed"))
    return spark.createDataFrame(status, "file_name string, row_count bigint, status string")


def export_subscriber_files(spark: SparkSession, consolidated: DataFrame, export_root: str) -> DataFrame:
    """Export all subscriber records and the masters as CSV in phone order; one status row per file.

    Every phone number's first line in the file of all records is its master.
    """
    status = []
    for file_name, rows in (("combined_subscribers_all.csv", consolidated),
                            ("combined_subscribers_master.csv",
                             consolidated.where("is_master_record").drop("is_master_record"))):
        path = f"{export_root.rstrip('/')}/{file_name}"
        sinks.write_csv(consolidation.order_subscribers(rows), path)
        lines, phones = sinks.read_csv(spark, path, rows.schema).agg(
            F.count(F.lit(1)), F.count_distinct("cell_phone_number")).first()
        status.append((file_name, lines, phones))
    return spark.createDataFrame(status, "file_name string, row_count bigint, phone_numbers bigint")


def quarantine_usage(spark: SparkSession, rejected: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table at path with the rejected usage rows, and return it."""
    return _persist(spark, rejected, path)


def cluster_usage_table(spark: SparkSession, prepared: DataFrame, name: str, path: str) -> DataFrame:
    """Write cleaned usage partitioned by event date, each file with few cities and sorted by number.

    A lookup by date reads one partition, by city the files whose range has it, and by number
    the matching stretch of each file; files and stretches whose Bloom filter lacks the number are
    skipped. Spark sizes the ranges by the data, so the number of files follows it.
    """
    rows = prepared.withColumn("event_date", F.to_date("usage_event_date_time")) \
        .repartitionByRange("event_date", "usage_event_city_id", "msisdn").sortWithinPartitions("event_date", "msisdn")
    sinks.write_named_table(rows, name, path, partition_by=["event_date"], looked_up_by="msisdn")
    return spark.table(name).select(*PREPARED_COLUMNS, "event_date")


def _logged_batches(spark: SparkSession, log: str) -> set[str]:
    """The files that the batch log names; none before the first load."""
    try:
        return {r[0] for r in spark.read.parquet(log).select("source_file").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def incremental_usage_load(spark: SparkSession, raw_usage: DataFrame, target: str, log: str,
                           batches: list[str] | None = None) -> DataFrame:
    """Load weekly files into target (per-row time rule), recording each in the batch log.

    Without explicit batches, loads every file not yet in the log, so a stopped load
    resumes where it ended. Loading a batch again replaces its rows, even if it has none
    now. All files load in one partitioned write, for which each task gets a range of one or a few
    files, so that it sorts few rows. Returns the table.
    """
    present = {r[0] for r in raw_usage.select("source_file").distinct().collect()}
    done = _logged_batches(spark, log)
    wanted = present - done if batches is None else set(batches)
    rows = usage.prepare_usage_per_row(raw_usage)
    if wanted & present:
        arrived = raw_usage.where(F.col("source_file").isin(sorted(wanted & present))) \
            .repartitionByRange("source_file", "loaded_at")
        sinks.write_parquet(usage.prepare_usage_per_row(arrived), target, ["source_file"])
    for batch in sorted(wanted - present):
        sinks.write_partition(rows.limit(0), target, "source_file", batch)
    if wanted:
        spark.createDataFrame([(b,) for b in sorted(wanted)], "source_file string").write.mode("append").parquet(log)
    elif not done:
        return rows.select(*PREPARED_COLUMNS)
    return spark.read.schema(rows.schema).parquet(target).select(*PREPARED_COLUMNS)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, nulls and exact distinct non-null values.

    Each column is counted by its own values, so a task holds the values of one column only.
    """
    profiles = []
    for table_name, df in tables.items():
        for field in df.schema.fields:
            values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            profiles.append(values.agg(
                F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count")))
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result

