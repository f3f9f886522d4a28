"""A hand-sized set of raw tables with known answers, written as Parquet for the jobs.

All names, numbers and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from promotally.sources.tables import RAW_SCHEMAS

FEED_A = [(2, "Pretoria", "+27700000001", "10 01 2024", "Ada", "One", "04 10 1990")]
FEED_B = [
    (2, "10 06 2025", "Adx", "Tshwane", "0700000001", "10 04 1990", "One"),
    (3, "01 02 2024", "Ben", "Durban", "0700000002", "29 02 2004", "Two"),
    (4, "01 02 2024", "Bex", "eThekwini", "0700000002", "29 02 2004", "Two"),
]
FEED_C = [
    (2, "+27700000001", "Adz", "One", "Pretoria", "01 07 2025"),
    (3, "+27700000003", "Bad", "Three", "Durban", "31 02 2024"),
    (4, "+27700000003", "Old", "Three", "Durban", "01 03 2023"),
    (5, "+27700000003", "Cy", "Three", "Durban", "02 01 2024"),
]
CITIES = [
    (14, "Gauteng", "Pretoria", "Tshwane", "-25,7", "28,2", " 741 651 "),
    (19, "KwaZulu-Natal", "Durban", "eThekwini", "-29,8", "31,0", " 595 061 "),
]
TYPES = [(1, "data-bundle-use"), (2, "data-out-of-bundle"), (3, "call-same-network"),
         (4, "call-other-network"), (5, "call-international"), (6, "sms-same-network"),
         (7, "call-roaming"), (8, "call-premium"), (9, "sms-other-network")]

# msisdn, time text, city, type, billed quantity, revenue text
USAGE_LINES = [
    ("+27 70 000 0001", "14 07 2025 08:00", 14, 6, 5.0, "20,00"),
    ("27700000001", "16 07 2025 12:00", 14, 9, 2.0, "15,00"),
    ("27700000001", "20 07 2025 18:00", 19, 7, 1.0, "10,00"),
    ("27700000002", "14 07 2025 18:00", 19, 6, 3.0, "30,00"),
    ("27700000003", "15 07 2025 09:00", 14, 4, 1.0, "20,00"),
    ("27700000003", "17 07 2025 09:00", 19, 5, 1.0, "20.00"),
    ("27700000004", "18 07 2025 09:00", 99, 1, 1.0, "29,99"),
    ("27700000004", "18 07 2025 10:00", 99, 2, 1.0, "abc"),
    ("27700000004", "2025/07/19 10:00", 99, 3, 1.0, "100,00"),
    ("27700000003", "01 07 2025 09:00", 19, 3, 1.0, "50,00"),
]


def usage_rows(lines=USAGE_LINES):
    received = dt.datetime(2025, 7, 21, 6, 0)
    return [(m, t, city, kind, None, None, qty, None, rev, "usage_week_01.csv", received)
            for m, t, city, kind, qty, rev in lines]


def write_tables(spark, folder: str, usage=None, feeds=None) -> str:
    """Write the hand tables (usage and feeds may be replaced) below folder; returns folder."""
    feeds = feeds or {"subscribers_a": FEED_A, "subscribers_b": FEED_B, "subscribers_c": FEED_C}
    tables = {"usage_events": usage if usage is not None else usage_rows(), **feeds,
              "city_lookup": CITIES, "usage_event_types": TYPES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
