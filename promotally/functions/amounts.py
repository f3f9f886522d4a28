"""Money column expressions.

Revenue arrives as text with a decimal comma or point. Amounts are kept as exact
decimals so that a weekly total near the threshold never depends on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_amount(text: Column) -> Column:
    """Trimmed text with commas made points, as decimal(18,4); null when unreadable.

    '12,50' and '12.50' read as 12.5; '1,234.50' and 'R12,00' are unreadable.
    """
    return F.translate(trim_space(text), ",", ".").try_cast(MONEY)


def clean_amount(text: Column) -> Column:
    """parse_amount with null or unreadable text counted as 0; refunds stay negative."""
    return F.coalesce(parse_amount(text), F.lit(0).cast(MONEY))


# An amount with commas between groups of three digits, such as '1,234.50'.
_GROUPED = r"^-?\d{1,3}(,\d{3})+\.\d+\z"


def parse_grouped_amount(text: Column) -> Column:
    """Trimmed text with commas between thousands, as decimal(18,4); null for any other text."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(_GROUPED), F.replace(trimmed, F.lit(","), F.lit("")).try_cast(MONEY))
