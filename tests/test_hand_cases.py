"""Products on a hand-sized set of tables whose answers are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hand_tables import usage_rows, write_tables
from promotally import jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")))


def test_masters_follow_priority_date_and_line(spark, root):
    masters = {r.cell_phone_number: r.first_name for r in jobs.master_subscribers(spark, root).collect()}
    assert masters == {27700000001: "Ada", 700000001: "Adx", 700000002: "Ben", 27700000003: "Cy"}
    flags = jobs.consolidate_subscribers(spark, root).collect()
    assert len(flags) == 8 and sum(r.is_master_record for r in flags) == 4


def test_canonical_key_joins_national_and_international_forms(spark, root):
    rows = jobs.consolidate_subscribers_canonical(spark, root).where("is_master_record").collect()
    assert {r.cell_phone_number: r.first_name for r in rows} == {
        27700000001: "Ada", 27700000002: "Ben", 27700000003: "Cy"}


def test_time_pattern_election(spark, root):
    shares = {r.position: (r.success_share, r.elected) for r in jobs.time_format_success(spark, root).collect()}
    assert shares[1] == (0.9, True) and shares[2] == (0.1, False)
    prepared = jobs.prepare_usage(spark, root).collect()
    assert sum(r.usage_event_date_time is None for r in prepared) == 1
    assert [r.usage_event_revenue for r in prepared if r.usage_event_date_time is not None
            and r.usage_event_date_time.hour == 10] == [Decimal(0)]


def test_qualification_report(spark, root):
    rows = sorted(tuple(r) for r in jobs.weekly_qualification_report(spark, root).collect())
    assert rows == [
        ("Cy", "Three", "27700000003", Decimal("40.0000"), 0, 2, "Durban"),
        ("Unknown", "Subscriber", "27700000002", Decimal("30.0000"), 3, 0, "Unknown"),
    ]


def test_weekly_trends_and_kpis(spark, root):
    trends = {str(r.week_start): r for r in jobs.weekly_trends(spark, root).collect()}
    first, second = trends["2025-06-30"], trends["2025-07-14"]
    assert (first.total_subscribers, first.total_revenue, first.qualifying_subscribers) == (1, Decimal(50), 1)
    assert (second.total_subscribers, second.total_revenue, second.total_events) == (4, Decimal("144.99"), 8)
    assert second.qualifying_subscribers == 3 and second.qualification_rate == Decimal("75.00")
    assert second.avg_qualifier_revenue == pytest.approx(115 / 3)
    kpi = {str(r.week_start): r for r in jobs.weekly_kpi_summary(spark, root).collect()}["2025-07-14"]
    assert kpi.avg_revenue_per_qualifier == pytest.approx(48.33)
    assert (kpi.subscriber_growth, kpi.revenue_growth) == (2, Decimal("94.99"))


def test_subscriber_details_type_lists(spark, root):
    def number_one(rows):
        return [r for r in rows if r.msisdn == "27700000001"][0]
    default = number_one(jobs.subscriber_details(spark, root).collect())
    corrected = number_one(jobs.subscriber_details_corrected_types(spark, root).collect())
    assert (default.weekly_revenue, default.total_events, default.sms_events, default.voice_events) == \
        (Decimal(45), 3, 1, 1)
    assert (corrected.sms_events, corrected.voice_events) == (2, 1)
    assert len(jobs.subscriber_details(spark, root).collect()) == 5


def test_regional_pairing_and_ranks(spark, root):
    assert jobs.regional_analysis(spark, root).count() == 6
    by_province = jobs.regional_analysis_by_province(spark, root).collect()
    assert all(r.qualifying_subscribers <= r.total_subscribers + 1 for r in by_province)
    ranks = sorted(r.performance_rank for r in jobs.top_performing_regions(spark, root).collect())
    assert ranks == [1, 2, 2, 2, 5]


def test_raising_the_threshold_never_adds_qualifiers(spark, root):
    sweep = jobs.threshold_sweep(spark, root).collect()
    for week in {r.week_start for r in sweep}:
        counts = [r.qualifiers for r in sorted((r for r in sweep if r.week_start == week), key=lambda r: r.threshold)]
        assert counts == sorted(counts, reverse=True)


def test_no_time_keeps_every_row_in_the_window(spark, tmp_path):
    untimed = [(m, "never", c, k, q, r) for m, _, c, k, q, r in
               [("27700000001", "", 14, 6, 1.0, "40,00"), ("27700000009", "", 19, 3, 1.0, "5,00")]]
    root = write_tables(spark, str(tmp_path), usage=usage_rows(untimed))
    assert jobs.trailing_window_usage(spark, root).count() == 2
    report = jobs.weekly_qualification_report(spark, root).collect()
    assert [r.msisdn for r in report] == ["27700000001"]
    summary = jobs.qualification_report_summary(spark, root).first()
    assert (summary.window_start, summary.window_end) == ("Unknown", "Unknown")
