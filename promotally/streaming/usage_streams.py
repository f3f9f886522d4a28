"""Structured Streaming jobs over arriving usage files.

Usage files land in a folder as they are received. Each job reads that folder as a
stream, keeps its progress (and any state) in a checkpoint folder, and writes to a sink
that is exactly-once across stops and restarts:

- ingest: per-row cleaning into a Parquet file sink (the sink's log makes it exactly-once);
- dedup: each batch is compared with the lines of the 14 days before, which is all it remembers;
- weekly trends: each micro-batch adds its sums per (week, msisdn) to the running ones, then
  rewrites the weekly rows of the weeks it touched. Every write replaces exactly the batch's own
  partitions, so replaying a batch after a failure is harmless, and events of any lateness
  still count;
- qualification alerts: running revenue per (msisdn, week), with one alert the first time it
  reaches the threshold.

The jobs start a query and return it; callers wait with awaitTermination() or
processAllAvailable(). With trigger(availableNow=True) a run processes everything that has
landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promotally.functions.amounts import MONEY
from promotally.plans.usage import prepare_usage_per_row, timed
from promotally.rules import DEFAULT_RULES, Rules
from promotally.sources import sinks
from promotally.sources.tables import USAGE_LINE_COLUMNS, USAGE_SCHEMA

# Days within which a re-sent usage line is recognised as a copy.
DEDUP_DAYS = 14


def usage_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder of raw usage Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(USAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_usage_ingest(stream: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Clean each arriving line (per-row time rule) into the typed usage table at output."""
    writer = prepare_usage_per_row(stream).writeStream.format("parquet") \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(output)


def _start_batches(rows: DataFrame, apply_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run apply_batch(batch, batch_id) on every micro-batch."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return _trigger(writer, available_now).start()


def mark_arrivals(lines: DataFrame, remembered: DataFrame | None) -> DataFrame:
    """The arrivals that are to be kept (is_kept) or remembered for later lines (is_latest).

    A line is dropped if an equal one, kept or not, arrived up to DEDUP_DAYS earlier. Copies
    of one arrival time count once. The latest arrival of every line is remembered for as many days;
    remembered holds those of the lines before.
    """
    key, times = list(USAGE_LINE_COLUMNS), lines.select("loaded_at")
    arrivals = lines.select(*key, "loaded_at", "source_file").distinct().withColumn("is_new", F.lit(True))
    if remembered is not None:
        arrivals = arrivals.unionByName(remembered.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
        times = times.union(remembered.select("loaded_at"))
    newest = times.agg(F.max("loaded_at")).first()[0]
    horizon = F.expr(f"INTERVAL {DEDUP_DAYS} DAYS")
    in_order = Window.partitionBy(*key).orderBy("loaded_at", "is_new", "source_file")
    is_first, before = F.row_number().over(in_order) == 1, F.lag("loaded_at").over(in_order)
    is_apart = F.col("loaded_at").isNotNull() & (before.isNull() | (before < F.col("loaded_at") - horizon))
    is_last = F.lead(F.lit(True)).over(in_order).isNull()
    if newest is not None:
        is_last &= F.coalesce(F.col("loaded_at") >= F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz") - horizon, F.lit(False))
    return arrivals.select(*lines.columns, (F.col("is_new") & (is_first | is_apart)).alias("is_kept"),
                           is_last.alias("is_latest")).where(F.col("is_kept") | F.col("is_latest"))


def start_usage_dedup(stream: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of each usage line; drop copies received within the horizon.

    output holds kept/ (one partition per batch) and two alternating tables of remembered
    lines. A batch reads the table of the batch before and replaces the other one, so
    replaying it after a failure gives the same result.
    """
    spark = stream.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(f"{output}/remembered-{(batch_id + 1) % 2}") if batch_id else None
        marked = mark_arrivals(batch, before).persist(StorageLevel.DISK_ONLY)
        sinks.write_partition(marked.where("is_kept").select(*batch.columns), f"{output}/kept", "batch_id", str(batch_id))
        sinks.write_parquet(marked.where("is_latest").select(*USAGE_LINE_COLUMNS, "loaded_at"), f"{output}/remembered-{batch_id % 2}")
        marked.unpersist()

    return _start_batches(stream, apply_batch, checkpoint, available_now)


def read_kept_usage(spark: SparkSession, output: str) -> DataFrame:
    """The usage lines kept by start_usage_dedup."""
    return spark.read.parquet(f"{output}/kept").drop("batch_id")


# Batches that may add to a week before its sums are merged into a total.
ADDITIONS = 8


class SubscriberWeekSums:
    """Running sums per subscriber and week that micro-batches add to, in a table that survives replays.

    A batch writes what it adds, in partitions of its own. When a week has had ADDITIONS of these since its
    last total, the batch also writes a new total of the week, so the next batches read
    that total and a few additions however long the stream has run. A batch reads only what
    batches before it wrote; replaying one therefore repeats the same writes.
    """

    key = ["week_start", "msisdn"]

    def __init__(self, spark: SparkSession, path: str, columns: str, *merged: Column):
        """columns declares the sums; merged has an aggregate for each that adds up its values."""
        self.spark, self.path, self.merged = spark, path, merged
        self.schema = f"week_start date, msisdn string, {columns}, batch_id bigint, is_total boolean"

    def _rows(self, condition: Column) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).where(condition)

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*self.merged)

    def _save(self, rows: DataFrame, batch_id: int, is_total: bool) -> None:
        sinks.write_parquet(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("is_total", F.lit(is_total)),
                            self.path, ["week_start", "batch_id", "is_total"])

    def _since_totals(self, weeks: list, batch_id: int) -> tuple[Column, dict]:
        """What holds the sums of weeks after the batches before batch_id, and each week's additions among it.

        Only partition values are read here, one row for each week and batch reaches the driver.
        """
        earlier = F.col("week_start").isin(weeks) & (F.col("batch_id") < batch_id)
        totals = {r.week_start: r.last for r in self._rows(earlier & F.col("is_total"))
                  .groupBy("week_start").agg(F.max("batch_id").alias("last")).collect()}
        needed, additions = F.lit(False), F.lit(False)
        for week in weeks:
            own, last = earlier & (F.col("week_start") == F.lit(week)), totals.get(week, -1)
            additions |= own & ~F.col("is_total") & (F.col("batch_id") > last)
            needed |= own & F.col("is_total") & (F.col("batch_id") == last)
        counts = {r.week_start: r.n for r in self._rows(additions).groupBy("week_start")
                  .agg(F.count_distinct("batch_id").alias("n")).collect()}
        return needed | additions, counts

    def before(self, weeks: list, batch_id: int) -> DataFrame:
        """The sums of weeks as the batches before batch_id left them; the table must exist unless batch_id is 0."""
        return self._merge(self._rows(self._since_totals(weeks, batch_id)[0]))

    def add(self, rows: DataFrame, batch_id: int) -> list:
        """Add a batch's own sums. Returns the weeks that it touches."""
        self._save(rows, batch_id, False)
        own = (F.col("batch_id") == batch_id) & ~F.col("is_total")
        weeks = [r[0] for r in self._rows(own).select("week_start").distinct().collect()]
        needed, counts = self._since_totals(weeks, batch_id)
        due = [week for week, n in counts.items() if n + 1 >= ADDITIONS]
        if due:
            self._save(self._merge(self._rows((needed | own) & F.col("week_start").isin(due))), batch_id, True)
        return weeks


def weekly_rows(subscriber_weeks: DataFrame, threshold: Decimal) -> DataFrame:
    """Weekly totals from (week_start, msisdn, revenue, events) rows, one per subscriber-week."""
    known = F.col("msisdn").isNotNull()
    return subscriber_weeks.groupBy("week_start").agg(
        F.count("msisdn").alias("total_subscribers"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("events").cast("bigint").alias("total_events"),
        F.count_if(known & (F.col("revenue") >= F.lit(threshold))).alias("qualifying_subscribers"))


def start_weekly_trends(stream: DataFrame, state_root: str, checkpoint: str,
                        rules: Rules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Maintain weekly subscribers, revenue, events and qualifiers as usage arrives.

    state_root holds sums/ (see SubscriberWeekSums) and weekly/ (one partition per week).
    """
    sums = SubscriberWeekSums(stream.sparkSession, f"{state_root}/sums", f"revenue {MONEY}, events bigint",
                              F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("events").alias("events"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = sums.add(batch.groupBy("week_start", "msisdn").agg(
            F.sum("usage_event_revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("events")), batch_id)
        if weeks:
            sinks.write_parquet(weekly_rows(sums.before(weeks, batch_id + 1), rules.threshold),
                                f"{state_root}/weekly", ["week_start"])

    return _start_batches(timed(prepare_usage_per_row(stream)), apply_batch, checkpoint, available_now)


def read_weekly_trends(spark: SparkSession, state_root: str) -> DataFrame:
    """The weekly rows maintained by start_weekly_trends."""
    return spark.read.parquet(f"{state_root}/weekly").select(
        F.col("week_start").cast("date").alias("week_start"), "total_subscribers", "total_revenue",
        "total_events", "qualifying_subscribers")


def start_qualification_alerts(stream: DataFrame, output: str, checkpoint: str,
                               rules: Rules = DEFAULT_RULES, available_now: bool = True) -> StreamingQuery:
    """Emit one alert per (msisdn, week) when its running revenue first reaches the threshold.

    Rows of one arrival time are added as one step. They are summed before anything else, so a
    number with a large share of all rows costs no more than others. output holds alerts/ and
    sums/ (see SubscriberWeekSums); a batch replaces only its own partitions, so a replay emits nothing twice.
    """
    spark = stream.sparkSession
    rows = timed(prepare_usage_per_row(stream)).where(F.col("msisdn").isNotNull()) \
        .select("msisdn", "week_start", "loaded_at", "usage_event_revenue")
    key = ["msisdn", "week_start"]
    sums = SubscriberWeekSums(spark, f"{output}/sums", f"revenue {MONEY}, alerted boolean",
                              F.sum("revenue").cast(MONEY).alias("revenue"), F.max("alerted").alias("alerted"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        steps = batch.groupBy(*key, "loaded_at").agg(F.sum("usage_event_revenue").cast(MONEY).alias("revenue")) \
            .withColumn("alerted", F.lit(False)).persist(StorageLevel.DISK_ONLY)
        running = steps
        if batch_id:
            weeks = [r[0] for r in steps.select("week_start").distinct().collect()]
            running = steps.unionByName(sums.before(weeks, batch_id).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
        order = Window.partitionBy(*key).orderBy(F.col("loaded_at").asc_nulls_first())
        running = running.withColumn("total", F.sum("revenue").over(order).cast(MONEY)) \
            .withColumn("done", F.max("alerted").over(order))
        reached = running.where(F.col("loaded_at").isNotNull() & ~F.col("done") & (F.col("total") >= F.lit(rules.threshold)))
        alerts = reached.groupBy(*key).agg(F.min("loaded_at").alias("alert_loaded_at"),
                                           F.min_by("total", "loaded_at").alias("revenue_at_alert"))
        sinks.write_partition(alerts, f"{output}/alerts", "batch_id", str(batch_id))
        news = steps.where(F.col("loaded_at").isNotNull()).groupBy(*key).agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        own = spark.read.schema(alerts.schema).parquet(f"{output}/alerts/batch_id={batch_id}").select(*key, F.lit(True).alias("alerted"))
        sums.add(news.join(own, key, "left").na.fill(False, ["alerted"]), batch_id)
        steps.unpersist()

    return _start_batches(rows, apply_batch, checkpoint, available_now)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts emitted by start_qualification_alerts."""
    return spark.read.parquet(f"{output}/alerts").drop("batch_id")
