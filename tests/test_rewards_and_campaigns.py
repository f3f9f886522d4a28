"""Rewards, report archive, customers and campaigns, on made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hand_tables import write_tables
from promotally import jobs
from promotally.plans import archive, campaigns, qualification, usage
from promotally.sources.tables import RAW_SCHEMAS, read_usage

MONDAY = dt.date(2025, 7, 14)


def line(number, time, amount, received, file="week_1.csv", city=14, kind=6, quantity=1.0):
    """One made-up usage line, received on a day of July 2025 at 09:00."""
    return (number, time, city, kind, None, None, quantity, "SMS", amount, file, dt.datetime(2025, 7, received, 9))


LINES = [
    # 01 has 20 in time and 10 more a day after the week closed.
    line("27700000001", "15 07 2025 10:00", "20,00", 16), line("0700000001", "16 07 2025 10:00", "10,00", 22, "week_2.csv"),
    # 02 reaches 30 only because a line was sent again, in time and late.
    line("27700000002", "15 07 2025 10:00", "15,00", 16), line("27700000002", "15 07 2025 10:00", "15,00", 16),
    line("27700000002", "15 07 2025 10:00", "15,00", 22, "week_2.csv"),
    # 03 loses 30 by a late refund.
    line("27700000003", "15 07 2025 10:00", "31,00", 16), line("27700000003", "15 07 2025 11:00", "-5,00", 23, "week_2.csv"),
    # 04 has an amount with a comma between thousands.
    line("27700000004", "15 07 2025 10:00", " 1,234.50 ", 16),
    # A reset device clock, a line without a number and one without a time.
    line("27700000005", "01 01 2000 00:00", "99,00", 16), line("UNKNOWN", "15 07 2025 10:00", "99,00", 16),
    line("27700000006", None, "99,00", 16),
    # The week after, complete on 28 July.
    line("27700000002", "22 07 2025 10:00", "40,00", 28, "week_3.csv"), line("27700000007", "21 07 2025 00:10", "30,00", 22, "week_2.csv"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("rewards")), usage=LINES)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_usage_changes_a_status_only_by_new_lines(spark, root):
    assert rows_of(jobs.late_qualifiers(spark, root)) == [
        ("27700000001", MONDAY, Decimal(20), Decimal(30), "gained", 1),
        ("27700000002", MONDAY + dt.timedelta(7), Decimal(0), Decimal(40), "gained", 1),
        ("27700000003", MONDAY, Decimal(31), Decimal(26), "lost", 1)]


def test_corrections_count_copies_once_and_read_grouped_amounts(spark, root):
    assert rows_of(jobs.qualification_corrections(spark, root)) == [
        ("27700000002", MONDAY, Decimal(45), Decimal(15), "removed", 2, 0),
        ("27700000004", MONDAY, Decimal(0), Decimal("1234.5"), "added", 0, 1)]


def test_ledger_grants_after_the_week_and_withdraws_after_a_refund(spark, root):
    # Runs are on 16 July (week_1.csv complete), 23 July and 28 July.
    want = [("20250723", "27700000001", MONDAY, "grant", Decimal(30)),
            ("20250728", "27700000002", MONDAY + dt.timedelta(7), "grant", Decimal(40)),
            ("20250728", "27700000007", MONDAY + dt.timedelta(7), "grant", Decimal(30))]
    for _ in range(2):  # the second run must add nothing
        assert rows_of(jobs.reward_ledger(spark, root)) == want


def test_ledger_withdraws_what_a_later_refund_undoes(spark, tmp_path):
    lines = [line("27700000001", "15 07 2025 10:00", "31,00", 20, "a.csv"), line("27700000001", "15 07 2025 11:00", "-5,00", 23, "b.csv"),
             line("27700000001", "15 07 2025 12:00", "9,00", 24, "c.csv"), line("27700000001", "15 07 2025 13:00", "1,00", 25, "d.csv")]
    ledger = jobs.reward_ledger(spark, write_tables(spark, str(tmp_path), usage=lines))
    assert [(r.run_date, r.action, r.weekly_revenue) for r in ledger.orderBy("run_date").collect()] == [
        ("20250720", "grant", Decimal(31)), ("20250723", "withdraw", Decimal(26)), ("20250724", "grant", Decimal(35))]


def test_archive_has_the_report_of_every_run_date(spark, root):
    found = defaultdict(dict)
    for r in jobs.qualification_report_archive(spark, root).collect():
        found[r.report_date][r.msisdn] = r.total_weekly_revenue
    # On 23 July the latest event known is of the 21st at 00:10, on 28 July of the 22nd at 10:00.
    assert found == {
        "20250716": {"27700000002": Decimal(30), "27700000003": Decimal(31), "": Decimal(99)},
        "20250723": {"27700000002": Decimal(45), "27700000007": Decimal(30), "": Decimal(99)},
        "20250728": {"27700000002": Decimal(40), "27700000007": Decimal(30)}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_equals_reports_run_on_each_date(spark, data_dir, folder):
    raw = read_usage(spark, f"{data_dir}/{folder}")
    elected, runs = archive.report_runs(raw)
    assert elected == usage.elect_time_pattern(raw)
    master = jobs.masters(spark, f"{data_dir}/{folder}")
    prepared = usage.prepare_usage(raw, elected).cache()
    kept = jobs.qualification_report_archive(spark, f"{data_dir}/{folder}").collect()
    for run in runs[::4] + runs[-1:]:
        known = prepared.where(F.to_date("loaded_at") <= F.lit(run.day))
        want = qualification.weekly_qualification_report(known, master)
        assert sorted(map(str, want.collect())) == sorted(
            str(r) for r in spark.createDataFrame([r[1:] for r in kept if r.report_date == f"{run.day:%Y%m%d}"], want.schema).collect())
    prepared.unpersist()


def test_archive_before_any_time_is_read_counts_every_line(spark, tmp_path):
    lines = [line("27700000001", "never", "40,00", 15, "a.csv"), line("27700000002", "15 07 2025 10:00", "50,00", 16, "b.csv"),
             *[line("27700000003", "15 07 2025 10:00", "1,00", 16, "b.csv")] * 4]
    found = jobs.qualification_report_archive(spark, write_tables(spark, str(tmp_path), usage=lines)).collect()
    assert sorted((r.report_date, r.msisdn) for r in found) == [("20250715", "27700000001"), ("20250716", "27700000002")]


FEEDS = {
    "subscribers_a": [(1, "Nowhere", "+27700000001", "31 02 2024", "  ", "One", "4 13 1990"), (2, None, None, None, "Nobody", None, None)],
    "subscribers_b": [(1, "10 06 2023", " Ada ", " tshwane ", "0700000001", "04 10 1990", ""),
                      (2, "10 06 2024", None, "Durban", "0700000001", "05 10 1990", "Older")],
    "subscribers_c": [(1, "+27700000002", "Ben", "Two", None, None)],
}


def test_customers_are_completed_from_the_next_best_record(spark, tmp_path):
    usage_lines = [line("27700000002", "15 07 2025 10:00", "40,00", 16, city=c) for c in (14, 19, 19, 14, 99, 99, 99)] \
        + [line("0700000003", None, "1,00", 16, city=19), line("27700000001", None, "1,00", 16, city=14)]
    root = write_tables(spark, str(tmp_path), usage=usage_lines, feeds=FEEDS)
    one, two = jobs.single_customer_view(spark, root).orderBy("cell_phone_number").collect()
    # Source B's newest record comes first among its own.
    assert tuple(one) == (27700000001, "Ada", "One", dt.date(1990, 10, 5), dt.date(2024, 6, 10), 19, "Durban", 3, ["source_a", "source_b"])
    assert tuple(two) == (27700000002, "Ben", "Two", None, None, None, None, 1, ["source_c"])
    homes = rows_of(jobs.inferred_home_city(spark, root))
    assert homes == [("27700000002", 14, "Pretoria", "Gauteng", 2, 4, 0.5), ("27700000003", 19, "Durban", "KwaZulu-Natal", 1, 1, 1.0)]
    pretoria, durban = jobs.city_penetration(spark, root).orderBy("city_id").collect()
    assert tuple(pretoria) == (14, "Pretoria", "Gauteng", -25.7, 28.2, 741651, 1, 1, 1, pytest.approx(1000 / 741651))
    assert (durban.subscribers, durban.active_subscribers, durban.qualifiers) == (2, 0, 0)


def weeks(spark, spend):
    """Made-up subscriber-weeks: per number, the revenue of consecutive weeks (None: not active)."""
    rows = [(number, MONDAY + dt.timedelta(7 * i), Decimal(str(amount)), int(amount >= 30), "Durban" if i % 2 else None)
            for number, amounts in spend.items() for i, amount in enumerate(amounts) if amount is not None]
    return spark.createDataFrame(rows, "msisdn string, week_start date, weekly_revenue decimal(18,4), is_qualifying int, region string")


def test_promotion_effect_compares_both_sides_of_the_threshold(spark):
    details = weeks(spark, {"1": [30, 50], "2": [34.99, None, 7], "3": [25, 10], "4": [24.99, 99], "5": [35, 1], "": [30, 900]})
    first, second = campaigns.promotion_effect(details).orderBy("week_start").collect()
    assert tuple(first) == (MONDAY, 2, 1, 25.0, 10.0, 15.0)
    assert tuple(second)[1:] == (0, 0, None, None, None)


def test_revenue_bridge_adds_up(spark, data_dir):
    details = weeks(spark, {"1": [10, 15], "2": [20, 5], "3": [7, None], "4": [None, 9], "": [3, 4], None: [None, 2]})
    assert [tuple(r)[1:] for r in campaigns.weekly_revenue_bridge(details).collect()] == [
        tuple(map(Decimal, (40,))) + (1, Decimal(9), 1, Decimal(-7), Decimal(5), Decimal(-15), Decimal(3), Decimal(35))]
    trends = {r.week_start: r.total_revenue for r in jobs.weekly_trends(spark, f"{data_dir}/odd").collect()}
    for r in jobs.weekly_revenue_bridge(spark, f"{data_dir}/odd").collect():
        assert r.revenue == trends[r.week_start] == (
            r.previous_revenue + r.joined_revenue + r.left_revenue + r.increase + r.decrease + r.unattributed_change)


def test_forecast_gives_a_class_the_share_that_qualified(spark):
    details = weeks(spark, {**{f"a{i}": [40] * 5 for i in range(30)}, **{f"b{i}": [1] * 5 for i in range(60)}, "new": [None] * 4 + [50]})
    chances = {(r.msisdn[0], (r.week_start - MONDAY).days // 7): r for r in campaigns.qualification_forecast(details).collect()}
    assert chances["a", 4].probability > 0.85 > 0.1 > chances["b", 4].probability
    assert (chances["a", 4].qualified, chances["b", 4].qualified, chances["a", 5].qualified) == (1, 0, None)
    assert ("n", 4) not in chances and ("n", 5) in chances


def test_forecast_is_sharp_and_ignores_the_week_it_predicts(spark, data_dir):
    details = jobs.canonical_subscriber_details(spark, f"{data_dir}/sf0.01").cache()
    last = details.where("msisdn <> ''").agg(F.max("week_start")).first()[0]
    changed = details.withColumn("weekly_revenue", F.when(F.col("week_start") == F.lit(last), 7).otherwise(F.col("weekly_revenue")).cast("decimal(18,4)"))
    first, second = ({r.msisdn: r for r in campaigns.qualification_forecast(d).where(F.col("week_start") == F.lit(last)).collect()}
                     for d in (details, changed))
    assert {n: r.probability for n, r in first.items()} == {n: r.probability for n, r in second.items()}
    share = sum(r.qualified for r in first.values()) / len(first)
    error = sum((r.probability - r.qualified) ** 2 for r in first.values()) / len(first)
    assert error <= 0.8 * share * (1 - share) and abs(sum(r.probability for r in first.values()) / len(first) - share) < 0.05
    details.unpersist()


def test_holdout_groups_are_even_random_and_repeatable(spark, root):
    from promotally.sources.tables import read_cities
    details = weeks(spark, {**{str(i): [21 + i % 9] for i in range(301)}, "x": [30], "y": [20.99]})
    details = details.withColumn("region", F.element_at(F.array(*map(F.lit, ["durban", "eThekwini", "Pretoria", "?"])),
                                                        (F.length("msisdn") % 4 + 1).cast("int")))
    groups = {}
    for seed, parts in ((0, 1), (0, 7), (1, 1)):
        rows = campaigns.campaign_holdout(details.repartition(parts), read_cities(spark, root), seed=seed).collect()
        assert len(rows) == 301
        sizes = defaultdict(int)
        for r in rows:
            sizes[r.region] += 1 if r.campaign_group == "treated" else -1
        assert max(map(abs, sizes.values())) <= 1 and abs(sum(sizes.values())) <= 1
        groups[seed, parts] = {r.msisdn: r.campaign_group for r in rows}
    assert groups[0, 1] == groups[0, 7] != groups[1, 1]


def test_overcharged_rows_stand_out_from_their_type_and_unit(spark, tmp_path):
    lines = [line("1", "15 07 2025 10:00", a, 16, quantity=q) for a, q in (("1,00", 1.0), ("2,00", 1.0), ("3,00", 1.0), ("21,00", 1.0), ("0,00", 1.0),
                                                                          ("-9,00", 1.0), ("50,00", 0.0), ("26,00", 1.0))]
    found = jobs.overcharged_usage(spark, write_tables(spark, str(tmp_path), usage=lines)).collect()
    assert [(r.usage_event_revenue, r.typical_unit_price, r.excess_revenue) for r in found] == []
    lines += [line("1", "15 07 2025 10:00", "1,00", 16)] * 5
    found = jobs.overcharged_usage(spark, write_tables(spark, str(tmp_path), usage=lines)).collect()
    assert sorted((r.usage_event_revenue, r.typical_unit_price, r.excess_revenue) for r in found) == [
        (Decimal(21), 1.0, 20.0), (Decimal(26), 1.0, 25.0)]


def test_dashboard_cube_equals_counting_each_combination(spark, data_dir):
    from promotally.plans import dashboard, insights
    from promotally.sources.tables import read_cities
    root = f"{data_dir}/odd"
    details = jobs.canonical_subscriber_details(spark, root)
    filters = ["week_start", "region", "age_band", "tenure_band", "mix"]
    rows = insights.with_city_region(details.where("msisdn <> ''"), read_cities(spark, root)).withColumns({
        "age_band": insights.age_band(), "tenure_band": insights.tenure_band(), "mix": insights.behaviour()}).collect()
    want = defaultdict(lambda: [set(), 0, Decimal(0), set(), 0])
    for r in rows:
        for choice in range(32):
            cell = want[tuple(r[f] if choice >> i & 1 else None for i, f in enumerate(filters))]
            cell[0].add(r.msisdn)
            cell[1] += 1
            cell[2] += r.weekly_revenue
            cell[3] |= {r.msisdn} if r.is_qualifying else set()
            cell[4] += r.is_qualifying
    found = dashboard.dashboard_cube(details, read_cities(spark, root)).collect()
    assert len(found) == len(want)
    for r in found:
        numbers, weeks_, revenue, qualifying, n = want[tuple(r[f] for f in filters)]
        assert (r.subscribers, r.subscriber_weeks, r.revenue, r.qualifying_subscribers, r.qualifying_weeks) == \
            (len(numbers), weeks_, revenue, len(qualifying), n)
