"""Readers of the raw campaign tables.

Every table is read with an explicit schema: feed columns stay text exactly as received,
so a phone's leading zero or an odd date layout survives until the cleaning step decides
what it means. Parquet then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw usage lines: text as received, except the ids and quantities the mediation system types.
USAGE_SCHEMA = (
    "msisdn string, usage_event_date_time string, usage_event_city_id int, "
    "usage_event_type_id int, usage_event_tracking_quantity double, "
    "usage_event_tracking_unit string, usage_event_billing_quantity double, "
    "usage_event_billing_unit string, usage_event_revenue string, source_file string, "
    "loaded_at timestamp_ntz"
)

# The nine columns a usage line carries in its file (source_file and loaded_at are added on receipt).
USAGE_LINE_COLUMNS = (
    "msisdn", "usage_event_date_time", "usage_event_city_id", "usage_event_type_id",
    "usage_event_tracking_quantity", "usage_event_tracking_unit",
    "usage_event_billing_quantity", "usage_event_billing_unit", "usage_event_revenue",
)

FEED_SCHEMAS = {
    "subscribers_a": "line_no bigint, location string, cell_number string, "
                     "sim_activation_date string, first_name string, last_name string, birthday string",
    "subscribers_b": "line_no bigint, activate string, name string, city string, cell string, "
                     "date string, surname string",
    "subscribers_c": "line_no bigint, cell_no string, first_name string, last_name string, "
                     "area string, sim_date string",
}

CITY_SCHEMA = (
    "city_id int, province_name string, city_name string, alternative_city_name string, "
    "city_latitude string, city_longitude string, city_population string"
)

EVENT_TYPE_SCHEMA = "usage_event_type_id int, usage_event_type string"

RAW_SCHEMAS = {
    "usage_events": USAGE_SCHEMA,
    **FEED_SCHEMAS,
    "city_lookup": CITY_SCHEMA,
    "usage_event_types": EVENT_TYPE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table below a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_events")


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three subscriber feeds, keyed by table name."""
    return {name: read_table(spark, root, name) for name in FEED_SCHEMAS}


def read_cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_lookup")


def read_event_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_event_types")
