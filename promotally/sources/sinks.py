"""Writers: Parquet tables, named catalog tables, headed CSV exports and dated reports.

Every writer replaces what it writes (overwrite mode, or per-partition overwrite where
only some partitions change), so rerunning a job never appends a second copy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that Spark writes as % and two hexadecimal digits in the folder name of a partition.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at path (only the written partitions when partitioned)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if partition_by else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partition(df: DataFrame, root: str, column: str, value: str) -> None:
    """Replace one partition of the table at root with df, also when df has no rows."""
    folder = _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value)
    write_parquet(df.drop(column), f"{root.rstrip('/')}/{column}={folder}")


def write_named_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None,
                      looked_up_by: str | None = None) -> None:
    """Replace the whole catalog table name, stored as Parquet at path.

    looked_up_by names a column that gets Bloom filters, so that a search for a single value skips
    every stretch of a file that does not hold it.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path) \
        .option("partitionOverwriteMode", "static")
    if looked_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{looked_up_by}", True) \
            .option("parquet.bloom.filter.adaptive.enabled", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a headed, comma-separated export at path; nulls are empty fields, texts keep their outer spaces."""
    df.write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a headed export with the product's schema (a StructType or DDL string); texts may hold line ends."""
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("mode", "FAILFAST").csv(path)


def write_dated_report(df: DataFrame, root: str, report_date: str) -> None:
    """Keep one report per run date (yyyyMMdd) below root; a rerun that day replaces it."""
    write_partition(df, root, "report_date", report_date)


def keep_by_date(rows: DataFrame, root: str, column: str, dates: list[str]) -> DataFrame:
    """Keep rows below root by the text in column; returns what is kept for dates.

    Replaces exactly the given dates, also those that have no rows now, and leaves all others alone.
    """
    if not dates:
        return rows
    spark, rows = rows.sparkSession, rows.checkpoint()
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    write_parquet(rows, root, [column])
    for empty in sorted(set(dates) - filled):
        write_partition(rows.limit(0), root, column, empty)
    return spark.read.schema(rows.schema).parquet(root).where(F.col(column).isin(dates)).select(*rows.columns)
