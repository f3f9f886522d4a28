"""Exact quantiles per group without gathering a group's values in one place.

A quantile at position q * (n - 1) of a group's ascending order (interpolated linearly
between the two neighbouring ranks) is found in two narrowing steps over one histogram of
(group, bucket, value) counts. The values of a bucket differ by less than a thousandth, so that buckets
stay small whether a measure counts in thousandths or in millions:

1. The bucket counts give, per group, the bucket that holds each wanted rank. Buckets are
   few, so the running count over them is cheap.
2. Only the distinct values of those buckets are ranked, by a running count inside the
   bucket, which picks the value at each rank.

The histogram is one partial-then-final aggregate, so a huge group or a hot key is never
collected into one task or the driver; every window runs over a bounded partition (the
buckets of a group, or the distinct values of one bucket). Several measures can be done
in one pass: they are stacked as (measure, value) rows and the measure joins the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_quantile_group"
_MEASURE = "_measure"


# Buckets for each factor of e between two values.
BUCKETS = 1024


def _bucket(value: F.Column) -> F.Column:
    """An ascending number for ascending values; 0 for 0. The smallest positive double has a logarithm above -746."""
    size = F.floor((F.ln(F.abs(value)) + 746) * BUCKETS)
    return F.coalesce(F.when(value < 0, -size).otherwise(size), F.lit(0))


def _histogram(df: DataFrame, keys: list[str], values: dict[str, F.Column]) -> DataFrame:
    """Counts per (keys, measure, bucket, value) of the stacked measures, nulls ignored."""
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("m"), col.cast("double").alias("v")) for name, col in values.items()])).alias("_s"))
    data = stacked.select(*keys, F.col("_s.m").alias(_MEASURE), F.col("_s.v").alias("_v")) \
        .where(F.col("_v").isNotNull()) \
        .withColumn("_b", _bucket(F.col("_v")))
    return data.groupBy(*keys, _MEASURE, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))


def exact_quantiles(df: DataFrame, groups: list[str], values: dict[str, F.Column], q: float) -> DataFrame:
    """Per group, the q-quantile of each named measure (a column per measure, as doubles)."""
    keys = list(groups) or [_GROUP]
    source = df if groups else df.withColumn(_GROUP, F.lit(0))
    fine = _histogram(source, keys, values)
    part = keys + [_MEASURE]

    buckets = fine.groupBy(*part, "_b").agg(F.sum("_vc").alias("_c"))
    upto = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_c").over(upto), F.lit(0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*part)))

    targets = buckets.select(*part, "_n").distinct() \
        .withColumn("_pos", F.lit(q) * (F.col("_n") - 1)) \
        .withColumn("_rank", F.explode(F.array_distinct(F.array(
            F.floor("_pos").cast("bigint"), F.ceil("_pos").cast("bigint")))))
    holding = buckets.join(targets.drop("_n"), part) \
        .where((F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_before") + F.col("_c"))) \
        .select(*part, "_b", "_rank", "_pos", (F.col("_rank") - F.col("_before")).alias("_offset"))

    inside = Window.partitionBy(*part, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = fine.join(holding.select(*part, "_b").distinct(), part + ["_b"]) \
        .withColumn("_vbefore", F.coalesce(F.sum("_vc").over(inside), F.lit(0)))
    at_rank = ranked.join(holding, part + ["_b"]) \
        .where((F.col("_vbefore") <= F.col("_offset")) & (F.col("_offset") < F.col("_vbefore") + F.col("_vc")))

    picked = at_rank.groupBy(*part).agg(
        F.min(F.struct("_rank", "_v")).alias("_lo"), F.max(F.struct("_rank", "_v")).alias("_hi"),
        F.first("_pos").alias("_pos"))
    frac = F.col("_pos") - F.col("_lo._rank")
    value = F.col("_lo._v") + frac * (F.col("_hi._v") - F.col("_lo._v"))
    result = picked.groupBy(*keys).pivot(_MEASURE, list(values)).agg(F.first(value))
    return result.drop(_GROUP) if not groups else result


def exact_quantile(df: DataFrame, groups: list[str], value: str, q: float, name: str = "quantile") -> DataFrame:
    """Per group, the q-quantile of one column (nulls ignored) as a double column named name."""
    return exact_quantiles(df, groups, {name: F.col(value)}, q)
