"""Joins against lookups and the subscriber master.

No join is hinted: Spark broadcasts a lookup when its measured size allows it, and joins by
shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_city(df: DataFrame, cities: DataFrame, id_col: str = "usage_event_city_id") -> DataFrame:
    """Adds city_name and province_name of the lookup row with the event's city id."""
    lookup = cities.select(F.col("city_id").alias("_city_id"), "city_name", "province_name")
    return df.join(lookup, df[id_col] == lookup["_city_id"], "left").drop("_city_id")


def attach_event_type(df: DataFrame, types: DataFrame, id_col: str = "usage_event_type_id") -> DataFrame:
    """Adds the event type's name from the lookup, null for ids the lookup lacks."""
    lookup = types.select(F.col("usage_event_type_id").alias("_type_id"), "usage_event_type")
    return df.join(lookup, df[id_col] == lookup["_type_id"], "left").drop("_type_id")


MASTER_ATTRIBUTES = ("first_name", "last_name", "region", "date_of_birth",
                     "sim_activation_date", "source_system_name")


def attach_master(df: DataFrame, master: DataFrame, key: F.Column,
                  attributes=MASTER_ATTRIBUTES) -> DataFrame:
    """Adds master attributes where the master's cell_phone_number equals key.

    A left join on a bigint key: rows without a master keep null attributes. Callers
    aggregate usage before calling, so the join sees one row per subscriber and period
    and a hot phone number cannot skew it.
    """
    right = master.select(F.col("cell_phone_number").alias("_master_key"), *attributes)
    return df.withColumn("_join_key", key) \
        .join(right, F.col("_join_key") == F.col("_master_key"), "left") \
        .drop("_join_key", "_master_key")
