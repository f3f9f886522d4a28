"""Streaming jobs equal their batch counterparts across a restart; sinks round-trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hand_tables import usage_rows, write_tables
from promotally.plans import consolidation, publish, usage, weekly
from promotally.sources import sinks
from promotally.sources.tables import USAGE_SCHEMA, read_feeds, read_usage
from promotally.streaming import usage_streams


def _land_in_two_parts(spark, root, landing, start):
    usage = read_usage(spark, root)
    first = usage.where(F.col("loaded_at") < F.lit("2025-07-21 00:00:00").cast("timestamp_ntz"))
    rest = usage.exceptAll(first)
    for part in (first, rest):
        part.coalesce(1).write.mode("append").parquet(landing)
        query = start(usage_streams.usage_stream(spark, landing, files_per_batch=1))
        query.awaitTermination()
        assert query.exception() is None


def _streamed_root(spark, folder):
    # Two arrivals a week apart; the second line is a re-send of the first (made-up rows).
    rows = usage_rows() + [r[:10] + (dt.datetime(2025, 7, 14, 9, 0),) for r in usage_rows()[:2]]
    return write_tables(spark, folder, usage=rows)


def test_stream_ingest_and_dedup(spark, scratch):
    root = _streamed_root(spark, f"{scratch}/tables")
    _land_in_two_parts(spark, root, f"{scratch}/landing", lambda s: usage_streams.start_usage_ingest(
        s, f"{scratch}/ingest", f"{scratch}/ingest_cp"))
    assert spark.read.parquet(f"{scratch}/ingest").count() == read_usage(spark, root).count()
    _land_in_two_parts(spark, root, f"{scratch}/landing2", lambda s: usage_streams.start_usage_dedup(
        s, f"{scratch}/dedup", f"{scratch}/dedup_cp"))
    kept = usage_streams.read_kept_usage(spark, f"{scratch}/dedup")
    assert kept.count() == 10
    assert kept.where(F.col("loaded_at") == F.lit("2025-07-14 09:00:00").cast("timestamp_ntz")).count() == 2


def test_stream_weekly_trends_equal_batch(spark, scratch):
    root = _streamed_root(spark, f"{scratch}/tables")
    _land_in_two_parts(spark, root, f"{scratch}/landing", lambda s: usage_streams.start_weekly_trends(
        s, f"{scratch}/state", f"{scratch}/cp"))
    streamed = {r.week_start: tuple(r) for r in usage_streams.read_weekly_trends(spark, f"{scratch}/state").collect()}
    # Streams read each row's time with the per-row rule, so compare with batch trends over
    # usage cleaned the same way.
    batch = weekly.weekly_trends(usage.prepare_usage_per_row(read_usage(spark, root))).collect()
    assert set(streamed) == {r.week_start for r in batch}
    for r in batch:
        assert streamed[r.week_start][1:] == (r.total_subscribers, r.total_revenue, r.total_events,
                                              r.qualifying_subscribers)


def _arrivals(spark, days):
    """The same made-up usage line received on several days of July and August 2025."""
    line = usage_rows()[0][:9]
    rows = [(*line, f"file_{d}.csv", dt.datetime(2025, 7, 1) + dt.timedelta(days=d)) for d in days]
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def test_dedup_keeps_copies_beyond_the_horizon_however_batches_fall(spark, scratch):
    # Day 7 repeats day 0 and day 20 repeats day 7; day 41 is 21 days after day 20.
    days, expected = [7, 0, 20, 41, 0], [0, 41]
    for n, parts in enumerate(([days], [[0, 0], [7], [20, 41]])):
        area = f"{scratch}/{n}"
        for part in parts:
            _arrivals(spark, part).write.mode("append").parquet(f"{area}/landing")
            for _ in range(2):  # the second run finds nothing new and must add nothing
                usage_streams.start_usage_dedup(usage_streams.usage_stream(spark, f"{area}/landing"),
                                                f"{area}/out", f"{area}/cp").awaitTermination()
        kept = usage_streams.read_kept_usage(spark, f"{area}/out").collect()
        assert sorted((r.loaded_at - dt.datetime(2025, 7, 1)).days for r in kept) == expected


def test_alert_comes_once_at_the_arrival_that_reaches_the_threshold(spark, scratch):
    def line(amount, day):  # made-up rows of one number in one week
        return ("27700000001", "1 7 2025 10:00", 1, 1, 1.0, "bytes", 1.0, "MB", amount, "f.csv", dt.datetime(2025, 7, day))

    for part in ([line("20,00", 2)], [line("5,00", 3), line("6,00", 3), line("50,00", 4)], [line("-40,00", 5), line("90,00", 6)]):
        spark.createDataFrame(part, USAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        usage_streams.start_qualification_alerts(usage_streams.usage_stream(spark, f"{scratch}/landing"),
                                                 f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    alerts = [tuple(r) for r in usage_streams.read_alerts(spark, f"{scratch}/out").collect()]
    assert alerts == [("27700000001", dt.date(2025, 6, 30), dt.datetime(2025, 7, 3), Decimal("31.0000"))]


def test_csv_export_reads_back_equal(spark, scratch):
    df = spark.createDataFrame([(" padded ", 1), ("a,\"b\"", 2), (None, 3), ("end  ", None), ("two\nlines", 5),
                                ("a\rreturn", 6), ("both\r\n", 7)], "name string, n int")
    sinks.write_csv(df, f"{scratch}/csv")
    assert sorted(map(str, sinks.read_csv(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(str, df.collect()))


def test_rewrites_leave_no_old_rows(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    prepared = usage.prepare_usage(read_usage(spark, root))
    for rows in (prepared, prepared.where("usage_event_city_id = 1")):
        table = publish.cluster_usage_table(spark, rows, "usage_rewritten", f"{scratch}/clustered")
        assert table.count() == rows.count()
    publish.incremental_usage_load(spark, read_usage(spark, root), f"{scratch}/t", f"{scratch}/log")
    emptied = publish.incremental_usage_load(spark, read_usage(spark, root).limit(0), f"{scratch}/t", f"{scratch}/log",
                                             batches=["usage_week_01.csv"])
    assert emptied.count() == 0
    for rows in (prepared.select("msisdn"), prepared.select("msisdn").limit(0)):
        sinks.write_dated_report(rows, f"{scratch}/reports", "20250721")
    assert spark.read.parquet(f"{scratch}/reports/report_date=20250721").count() == 0


def test_subscriber_files_are_in_phone_order(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    consolidated = consolidation.consolidate_subscribers(read_feeds(spark, root))
    status = {r.file_name: r for r in publish.export_subscriber_files(spark, consolidated, scratch).collect()}
    every, masters = status["combined_subscribers_all.csv"], status["combined_subscribers_master.csv"]
    assert every.row_count == consolidated.count() and every.phone_numbers == masters.phone_numbers
    lines = sinks.read_csv(spark, f"{scratch}/combined_subscribers_all.csv", consolidated.schema).collect()
    first = {}
    for r in lines:
        first.setdefault(r.cell_phone_number, r.is_master_record)
    assert all(first.values())


def test_refresh_is_repeatable_and_exports_read_back(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    first = sorted(tuple(r) for r in publish.refresh_campaign(spark, root, f"{scratch}/out").collect())
    second = sorted(tuple(r) for r in publish.refresh_campaign(spark, root, f"{scratch}/out").collect())
    assert first == second and dict(first)["weekly_trends"] == 2
    exports = {r.file_name: (r.row_count, r.status)
               for r in publish.export_analysis_tables(spark, root, f"{scratch}/csv").collect()}
    assert exports["weekly_summary_trends.csv"] == (2, "ok")


def test_incremental_load_replaces_a_reloaded_batch(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    raw = read_usage(spark, root)
    loaded = publish.incremental_usage_load(spark, raw, f"{scratch}/t", f"{scratch}/log").count()
    resumed = publish.incremental_usage_load(spark, raw, f"{scratch}/t", f"{scratch}/log").count()
    reloaded = publish.incremental_usage_load(spark, raw, f"{scratch}/t", f"{scratch}/log",
                                              batches=["usage_week_01.csv"]).count()
    assert loaded == resumed == reloaded == raw.count()


def test_manifest_reports_missing_tables_and_exports_queries(spark, scratch):
    from promotally.sources.manifest import TableSource, export_queries, load_manifest
    root = write_tables(spark, f"{scratch}/tables")
    tables, status = load_manifest(spark, {
        "usage_events": TableSource(f"{root}/usage_events.parquet"),
        "absent": TableSource(f"{root}/no_such_table.parquet")})
    rows = {r.table_name: (r.row_count, r.status) for r in status.collect()}
    assert rows == {"usage_events": (10, "loaded"), "absent": (None, "missing")}
    exported = {r.table_name: (r.row_count, r.status) for r in export_queries(spark, {
        "per_file": "SELECT source_file, count(*) AS n FROM usage_events GROUP BY source_file",
        "broken": "SELECT no_such_column FROM usage_events"}, f"{scratch}/exports").collect()}
    assert exported == {"per_file": (1, "ok"), "broken": (None, "failed")}


def test_dated_report_is_replaced_on_rerun(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    for _ in range(2):
        publish.refresh_campaign(spark, root, f"{scratch}/out", report_date=dt.date(2025, 7, 21))
    reports = spark.read.parquet(f"{scratch}/out/qualification_reports")
    assert reports.where("report_date = '20250721'").count() == 2


def test_alerts_start_with_a_batch_without_usable_rows(spark, scratch):
    def line(number, amount, day):  # made-up rows
        return (number, "1 7 2025 10:00", 1, 1, 1.0, "bytes", 1.0, "MB", amount, "f.csv", dt.datetime(2025, 7, day))

    for part in ([line(None, "90,00", 2)], [line("27700000001", "31,00", 3)]):
        spark.createDataFrame(part, USAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        usage_streams.start_qualification_alerts(usage_streams.usage_stream(spark, f"{scratch}/landing"),
                                                 f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert [r.msisdn for r in usage_streams.read_alerts(spark, f"{scratch}/out").collect()] == ["27700000001"]


def test_running_sums_read_a_total_and_a_few_additions(spark, scratch, monkeypatch):
    monkeypatch.setattr(usage_streams, "ADDITIONS", 3)
    sums = usage_streams.SubscriberWeekSums(spark, f"{scratch}/sums", "n bigint", F.sum("n").alias("n"))
    first, second = dt.date(2025, 7, 7), dt.date(2025, 7, 14)

    def held(weeks, batch_id):
        return {(r.week_start, r.msisdn): r.n for r in sums.before(weeks, batch_id).collect()}

    for batch in range(8):
        rows = [(first, "a", 1)] + [(second, "b", 10)] * (batch == 2)
        for _ in range(2):  # a batch that is replayed changes nothing
            sums.add(spark.createDataFrame(rows, "week_start date, msisdn string, n bigint"), batch)
    assert held([first, second], 8) == {(first, "a"): 8, (second, "b"): 10}
    assert held([first], 4) == {(first, "a"): 4}
    # Without everything before the total of batch 5, batch 8 still finds the same sums.
    needed, counts = sums._since_totals([first], 8)
    assert sums._rows(needed).agg(F.min("batch_id")).first()[0] == 5 and counts == {first: 2}


def test_reload_replaces_a_file_whose_name_spark_escapes(spark, scratch):
    for name in ("week 1.csv", "wk:1=a%b#'.csv"):
        rows = spark.createDataFrame([r[:9] + (name, r[10]) for r in usage_rows()], USAGE_SCHEMA)
        area = f"{scratch}/{len(name)}"
        assert publish.incremental_usage_load(spark, rows, area, f"{area}-log").count() == len(usage_rows())
        assert publish.incremental_usage_load(spark, rows.limit(0), area, f"{area}-log", [name]).count() == 0


def _rows_scanned(df) -> int:
    """Rows that the scan of a query handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_by_number_skips_files_without_it(spark, scratch):
    numbers = spark.range(0, 40_000, 2).selectExpr("cast(27700000000 + id as string) AS msisdn", "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows the scan itself
    try:
        for name, by in (("numbers_plain", None), ("numbers_filtered", "msisdn")):
            sinks.write_named_table(numbers.repartition(4), name, f"{scratch}/{name}", looked_up_by=by)
        absent, present = (f"msisdn = '{27700000000 + n}'" for n in (20_001, 20_000))
        # Both numbers lie inside every file's range of values, so only a Bloom filter can tell.
        assert _rows_scanned(spark.table("numbers_plain").where(absent)) > 0
        assert _rows_scanned(spark.table("numbers_filtered").where(absent)) < 20_000 / 2
        assert 0 < _rows_scanned(spark.table("numbers_filtered").where(present)) < 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_load_gathers_each_file_before_it_is_written(spark, scratch):
    lines = [r[:9] + (f"week_{n % 2}.csv", r[10]) for n, r in enumerate(usage_rows() * 8)]
    rows = spark.createDataFrame(lines, USAGE_SCHEMA).repartition(8)
    assert publish.incremental_usage_load(spark, rows, f"{scratch}/t", f"{scratch}/log").count() == len(lines)
    # Two ranges of rows at most share a file's border, while each of the 8 tasks had rows of both files.
    assert len(spark.read.parquet(f"{scratch}/t").inputFiles()) < 8


def test_columns_are_profiled_without_repeating_whole_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), ("", 2), (None, 2)], "t string, n int")
    profile = publish.column_profile({"made_up": rows})
    assert "Expand" not in profile._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in profile.collect()) == [("made_up", "n", "int", 4, 1, 2), ("made_up", "t", "string", 4, 1, 2)]


def test_streams_read_a_batch_once_for_all_their_tables(spark, scratch):
    spark.createDataFrame(usage_rows(), USAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    # Duplicates need the latest arrival time beforehand, which is a pass of its own.
    for start, passes in ((usage_streams.start_usage_dedup, 2), (usage_streams.start_qualification_alerts, 1)):
        seen = spark.sparkContext.accumulator(0)

        def count(number, seen=seen):
            seen.add(1)
            return True

        counted = usage_streams.usage_stream(spark, f"{scratch}/landing").where(F.udf(count, "boolean")("msisdn"))
        start(counted, f"{scratch}/{passes}/out", f"{scratch}/{passes}/cp").awaitTermination()
        assert 0 < seen.value <= passes * len(usage_rows())
