"""Approximate products meet their error bounds; clusters match brute-force features."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from promotally import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def weeks(spark, root):
    """Known subscriber-weeks as plain rows, grouped by week."""
    by_week = defaultdict(list)
    for r in jobs.subscriber_details(spark, root).where("msisdn IS NOT NULL").collect():
        by_week[r.week_start].append(r)
    return by_week


def test_approx_subscribers_within_two_percent(spark, root):
    exact = {r.week_start: r.total_subscribers for r in jobs.weekly_trends(spark, root).collect()}
    for r in jobs.approx_weekly_subscribers(spark, root).collect():
        assert abs(r.approx_subscribers - exact[r.week_start]) <= 0.02 * exact[r.week_start]


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_approx_quantiles_follow_rank_rule(spark, root, weeks):
    for r in jobs.approx_revenue_quantiles(spark, root).collect():
        values = [float(x.weekly_revenue) for x in weeks[r.week_start]]
        assert r.subscriber_weeks == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_approx_segments_follow_their_medians(spark, root, weeks):
    rows = jobs.value_segments_approx(spark, root).collect()
    for week, members in weeks.items():
        mine = [r for r in rows if r.week_start == week]
        median_revenue, median_events = mine[0].median_revenue, mine[0].median_events
        assert _rank_ok([float(m.weekly_revenue) for m in members], median_revenue, 0.5)
        expected = defaultdict(int)
        for m in members:
            high_rev = float(m.weekly_revenue) > median_revenue
            high_act = m.total_events > median_events
            expected[f"{'high' if high_rev else 'low'}_revenue_{'high' if high_act else 'low'}_activity"] += 1
        assert {r.segment: r.subscribers for r in mine} == dict(expected)


def test_clusters_use_brute_force_features(spark, root, weeks):
    clusters = jobs.behaviour_clusters(spark, root).collect()
    per_number = defaultdict(list)
    for members in weeks.values():
        for m in members:
            per_number[m.msisdn].append(m)
    assert sorted(r.msisdn for r in clusters) == sorted(per_number)
    assert {r.cluster for r in clusters} <= set(range(4))
    points, labels = [], []
    for r in clusters:
        rows = per_number[r.msisdn]
        revenue = sum(float(x.weekly_revenue) for x in rows) / len(rows)
        events = sum(x.total_events for x in rows) / len(rows)
        sms, voice = sum(x.sms_events for x in rows), sum(x.voice_events for x in rows)
        share = sms / (sms + voice) if sms + voice else 0.5
        assert (r.active_weeks, r.avg_weekly_revenue, r.avg_weekly_events, r.sms_share) == \
            pytest.approx((len(rows), revenue, events, share))
        points.append([math.log1p(max(revenue, 0.0)), math.log1p(events), share])
        labels.append(r.cluster)
    x = np.array(points)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array(labels)
    centres = np.array([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() >= 0.95
