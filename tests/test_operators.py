"""Column functions and operators checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from promotally.functions.amounts import clean_amount
from promotally.functions.phones import canonical_digits, digits_only, numeric_key
from promotally.functions.times import parse_day_month_year, parse_time, week_start
from promotally.operators.measures import percent_rate, rank_desc
from promotally.operators.quantiles import _histogram, exact_quantile


def _one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).first()[0]


@pytest.mark.parametrize("text, expected", [
    ("3 3 2025 9:05", dt.datetime(2025, 3, 3, 9, 5)),
    ("03 03 2025 09:05", dt.datetime(2025, 3, 3, 9, 5)),
    ("31 02 2024 10:00", None),
    ("3 3 2025 24:00", None),
    ("3 3 2025 9:5", None),
    ("103 3 2025 9:05", None),
    (" 3 3 2025 9:05", None),
    (None, None),
])
def test_day_first_time_layout(spark, text, expected):
    assert _one(spark, parse_time(F.col("v"), "d M yyyy H:mm"), text) == expected


def test_other_layouts(spark):
    assert _one(spark, parse_time(F.col("v"), "yyyyMMdd H:mm"), "20250303 00:12") == dt.datetime(2025, 3, 3, 0, 12)
    assert _one(spark, parse_time(F.col("v"), "yyyy/M/d H:mm"), "2025/3/4 7:30") == dt.datetime(2025, 3, 4, 7, 30)
    assert _one(spark, parse_time(F.col("v"), "yyyy-MM-dd HH:mm:ss"), "2025-03-04 07:30:59") == \
        dt.datetime(2025, 3, 4, 7, 30, 59)
    assert _one(spark, parse_day_month_year(F.col("v")), "29 02 2023") is None
    assert _one(spark, parse_day_month_year(F.col("v")), "29 02 2024") == dt.date(2024, 2, 29)


@pytest.mark.parametrize("text, expected", [
    ("12,50", Decimal("12.5")), (" 12.50 ", Decimal("12.5")), ("-5,00", Decimal("-5")),
    ("1,234.50", Decimal(0)), ("R12,00", Decimal(0)), ("n/a", Decimal(0)), ("", Decimal(0)), (None, Decimal(0)),
])
def test_amounts(spark, text, expected):
    assert _one(spark, clean_amount(F.col("v")), text) == expected


def test_phone_forms(spark):
    digits = digits_only(F.col("v"))
    assert _one(spark, digits, "+27 70 000 0001") == "27700000001"
    assert _one(spark, digits, "UNKNOWN") == ""
    assert _one(spark, digits, None) is None
    assert _one(spark, numeric_key(digits), "0700000001") == 700000001
    assert _one(spark, numeric_key(digits), "n/a") is None
    assert _one(spark, canonical_digits(digits), "0700000001") == "27700000001"


def test_week_start_is_monday(spark):
    for day in range(1, 15):
        d = dt.date(2025, 3, day)
        assert _one(spark, week_start(F.col("v")), d, "v date") == d - dt.timedelta(days=d.weekday())


def test_percent_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (2, 3), (0, 0), (5, 4)], "q long, n long")
    got = [r[0] for r in df.select(percent_rate(F.col("q"), F.col("n"))).collect()]
    assert got == [Decimal("12.50"), Decimal("1.01"), Decimal("66.67"), Decimal("0.00"), Decimal("125.00")]


def test_exact_quantile_matches_numpy(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.uniform(-20, 400), 2)) for g in range(4) for _ in range(rng.randint(1, 60))]
    rows += [(9, 5.0), (9, 5.0), (9, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.5, 0.9, 0.0, 1.0):
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q).collect()}
        for g in {r[0] for r in rows}:
            want = float(np.quantile([v for k, v in rows if k == g], q, method="linear"))
            assert got[g] == pytest.approx(want)
    overall = exact_quantile(df, [], "v", 0.9).first()[0]
    assert overall == pytest.approx(float(np.quantile([v for _, v in rows], 0.9)))


def test_rank_with_gaps(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 3), ("e", 1)], "k string, v long")
    assert {r.k: r.rank for r in rank_desc(df, "v", "rank").collect()} == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 5}


def test_quantile_buckets_hold_few_values_at_any_scale(spark):
    for scale in (1e-6, 1e6):
        values = spark.range(1, 2_001).select(F.lit("a").alias("g"), (F.col("id") * scale).alias("v"))
        buckets = _histogram(values, ["g"], {"v": F.col("v")}).groupBy("_b").agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("low"))
        assert buckets.agg(F.max("n")).first()[0] <= 3
        lows = [r.low for r in buckets.orderBy("_b").collect()]
        assert lows == sorted(lows)
