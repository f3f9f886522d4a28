"""Tables that the corpus jobs write on their way, and the raw tables they read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from promotally.session import work_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table name of the folder root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """df, written to a new folder below the shared work folder and read back.

    This cuts the lineage, so a lost executor costs no earlier stage, and it lets adaptive
    execution split hot keys when the table is joined, which it cannot do for a join that
    stands directly on an aggregate.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
