"""Shared measures: rates, ranks and means, computed exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """Floor of numerator / denominator for non-negative bigints; null when the denominator is 0.

    The remainder is taken off first, so the division itself is exact.
    """
    numerator, denominator = numerator.cast("bigint"), denominator.cast("bigint")
    return F.when(denominator != 0,
                  ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint"))


def percent_rate(part: Column, whole: Column) -> Column:
    """part * 100 / whole rounded half up to two places, as decimal(10,2); 0 when whole is 0.

    The hundredths are floor((20000 * part + whole) / (2 * whole)), all in integers.
    """
    part, whole = part.cast("bigint"), whole.cast("bigint")
    hundredths = int_div(F.lit(20000) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(10,2)")) \
        .otherwise(F.lit(0).cast("decimal(10,2)"))


def mean(total: Column, count: Column) -> Column:
    """total / count as a double, null when count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def rank_desc(df: DataFrame, value: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Adds name = 1 + rows (of the same partition) with a strictly larger value.

    Ties share a rank and leave gaps. Without partition columns the rank is computed over
    the histogram of distinct values and joined back, so no single task sorts every row.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
        return df.withColumn(name, F.rank().over(w).cast("int"))
    histogram = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        F.col(value).alias("_rank_value"),
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left").drop("_rank_value")
