"""Phone-number column expressions.

Feeds and usage files write the same number as '+27 70 000 0001', '27700000001' or
'0700000001'. These expressions turn such text into the keys the products join on.
All are native Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promotally.rules import COUNTRY_CODE


def digits_only(text: Column) -> Column:
    """Every non-digit removed; null stays null and digit-free text becomes ''."""
    return F.regexp_replace(text, r"[^0-9]", "")


def numeric_key(digits: Column) -> Column:
    """Digits read as a whole number, so '+' and leading zeros drop; null without digits."""
    return F.when(digits != "", digits.try_cast("bigint"))


def canonical_digits(digits: Column) -> Column:
    """Digits with one leading national '0' replaced by the country code; '' stays ''."""
    return F.when(digits.startswith("0"), F.concat(F.lit(COUNTRY_CODE), F.substring(digits, 2, 1 << 30))) \
        .otherwise(digits)


def phone_key(text: Column) -> Column:
    """Numeric key of raw phone text: its digits read as a whole number."""
    return numeric_key(digits_only(text))


def canonical_phone_key(text: Column) -> Column:
    """Numeric key after reconciling the national form with the international one."""
    return numeric_key(canonical_digits(digits_only(text)))
