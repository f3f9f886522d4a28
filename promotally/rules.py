"""Business rules of the campaign: thresholds, event classes, feeds and time patterns.

Every product takes its constants from here so that a change of policy (a new
threshold, a corrected event-type list) is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Spend, in rand, that a subscriber must reach within a week to qualify for the promotion.
QUALIFYING_SPEND = Decimal(30)

# Event-type ids counted as SMS and as voice by the weekly report and subscriber details
# (type 10 is counted as SMS although the lookup lacks it; 9 is an SMS in the lookup).
REPORT_SMS_TYPES = (6, 10)
REPORT_VOICE_TYPES = (3, 4, 5, 8, 9)

# Event-type classes as the usage_event_types lookup defines them.
LOOKUP_SMS_TYPES = (6, 9)
LOOKUP_VOICE_TYPES = (3, 4, 5, 7, 8)

# Candidate layouts of usage_event_date_time, in the order they are tried.
# Day, month and hour take one or two digits, minutes two and the year four.
TIME_PATTERNS = ("d M yyyy H:mm", "yyyy/M/d H:mm", "yyyyMMdd H:mm", "d/M/yyyy H:mm")
# Layout tried last by the per-row rule.
ISO_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# A pattern is elected for the whole table when it reads strictly more than this share of rows.
ELECTION_SHARE = Decimal("0.8")

# Thresholds, in rand, of the dynamic-qualification sweep.
SWEEP_THRESHOLDS = (10, 20, 30, 50, 75, 100)

# Country calling code that replaces a national leading zero.
COUNTRY_CODE = "27"


@dataclass(frozen=True)
class FeedSpec:
    """One subscriber feed: its table, source name, priority and column mapping."""

    table: str
    source_name: str
    priority: int
    columns: dict = field(default_factory=dict)


# The three subscriber feeds, in priority order, with each feed's column for every shared field.
# A field mapped to None is absent from that feed.
SUBSCRIBER_FEEDS = (
    FeedSpec("subscribers_a", "source_a", 1, {
        "region": "location",
        "cell_phone_text": "cell_number",
        "activation_text": "sim_activation_date",
        "first_name": "first_name",
        "last_name": "last_name",
        "date_of_birth": "birthday",
    }),
    FeedSpec("subscribers_b", "source_b", 2, {
        "region": "city",
        "cell_phone_text": "cell",
        "activation_text": "activate",
        "first_name": "name",
        "last_name": "surname",
        "date_of_birth": "date",
    }),
    FeedSpec("subscribers_c", "source_c", 3, {
        "region": "area",
        "cell_phone_text": "cell_no",
        "activation_text": "sim_date",
        "first_name": "first_name",
        "last_name": "last_name",
        "date_of_birth": None,
    }),
)


@dataclass(frozen=True)
class Rules:
    """Parameters shared by the qualification products."""

    threshold: Decimal = QUALIFYING_SPEND
    sms_types: tuple = REPORT_SMS_TYPES
    voice_types: tuple = REPORT_VOICE_TYPES
    window_days: int = 6

    def with_lookup_types(self) -> "Rules":
        """The same rules with SMS and voice classes taken from the event-type lookup."""
        return Rules(self.threshold, LOOKUP_SMS_TYPES, LOOKUP_VOICE_TYPES, self.window_days)


DEFAULT_RULES = Rules()
