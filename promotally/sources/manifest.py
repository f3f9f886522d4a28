"""Loading a manifest of named input tables, and running and exporting named queries.

A manifest names each input table with its location and format. Loading it reads every
table that exists, registers each as a temporary view under its name, and reports a
status row per entry; a missing file is reported and skipped instead of stopping the
load. Named SQL queries over those views can then be run and exported the same way, one
status row per query, with a failure recorded rather than raised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from promotally.sources import sinks

STATUS_SCHEMA = "table_name string, path string, row_count bigint, status string"


@dataclass(frozen=True)
class TableSource:
    """Where one input table lives: a Parquet folder, or a headed delimited file."""

    path: str
    format: str = "parquet"
    sep: str = ","
    schema: str | None = None


def read_delimited(spark: SparkSession, path: str, sep: str, schema: str | None = None) -> DataFrame:
    """A headed delimited file with every column as text (or the given schema); empty fields are null."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"') \
        .option("inferSchema", False)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_source(spark: SparkSession, source: TableSource) -> DataFrame:
    if source.format == "parquet":
        reader = spark.read.schema(source.schema) if source.schema else spark.read
        return reader.parquet(source.path)
    return read_delimited(spark, source.path, source.sep, source.schema)


def load_manifest(spark: SparkSession, manifest: dict[str, TableSource]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every listed table, register it as a view, and report rows or 'missing' per entry."""
    tables, status = {}, []
    for name, source in manifest.items():
        try:
            df = read_source(spark, source)
            df.createOrReplaceTempView(name)
            tables[name] = df
            status.append((name, source.path, df.count(), "loaded"))
        except AnalysisException:
            status.append((name, source.path, None, "missing"))
    return tables, spark.createDataFrame(status, STATUS_SCHEMA)


def read_query(spark: SparkSession, sql: str) -> DataFrame:
    """The result of a SQL query over the registered views."""
    return spark.sql(sql)


def export_queries(spark: SparkSession, queries: dict[str, str], root: str) -> DataFrame:
    """Run each named query and export it as headed CSV under root; one status row per query."""
    status = []
    for name, sql in queries.items():
        path = f"{root.rstrip('/')}/{name}.csv"
        try:
            df = read_query(spark, sql)
            sinks.write_csv(df, path)
            status.append((name, path, sinks.read_csv(spark, path, df.schema).count(), "ok"))
        except Exception:
            status.append((name, path, None, "failed"))
    return spark.createDataFrame(status, STATUS_SCHEMA)
