"""A global shuffle of the corpus into shards of equal row counts, larger than any memory.

The first pass scatters the rows over buckets by a seeded hash, as many as it takes for each to
fit in a task's memory. The second shuffles every bucket (Fisher-Yates) and writes it. The
buckets in a row make one random order, which is cut into the shards.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.storage import read_table, written
from promotally.session import work_path

# Text bytes that a bucket should hold.
BUCKET_BYTES = 16_000_000


def _shuffle(seed: int):
    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        # Rows arrive in any order, so they are put in one order first; a repeated task then writes the same.
        rows = rows.take(np.argsort(rows["_hash"].to_numpy(), kind="stable"))
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(rows.num_rows)
        return rows.take(order).append_column("_place", pa.array(np.arange(rows.num_rows), pa.int64())).drop(["_hash"])
    return shuffle


def write_shards(documents: DataFrame, path: str, shards: int, seed: int) -> None:
    """Write documents in random order to path, with the columns shard (from 0) and slot (from 0 in each shard).

    Shards differ by one row at most. The order depends on the seed, the rows and the number of
    buckets alone. All rows and columns are kept, nulls and repeated rows too, but columns named
    shard or slot are replaced. Rows equal in doc_id and text share a bucket. An empty table
    gives empty files.
    """
    rows = documents.drop("shard", "slot")
    schema = T.StructType([*rows.schema.fields, T.StructField("_bucket", T.IntegerType()),
                           T.StructField("_place", T.LongType())])
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "text")) \
        .withColumn("_bucket", F.pmod("_hash", F.lit(buckets)).cast("int"))
    # One row for each bucket, so this window is small.
    counts = written(rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")), "buckets")
    total = counts.agg(F.sum("n")).first()[0] or 0
    starts = counts.select("_bucket", (F.sum("n").over(W.orderBy("_bucket")) - F.col("n")).alias("_start"))
    shuffled = rows.select(*[c for c in rows.columns if c not in ("_hash", "_bucket")], "_bucket", "_hash") \
        .groupBy("_bucket").applyInArrow(_shuffle(seed), schema)
    place = F.col("_start") + F.col("_place")
    # Shard s has the places from total * s / shards, rounded up.
    shard = F.expr(f"(_start + _place) * {shards} div {max(1, total)}")
    placed = shuffled.join(starts, "_bucket").withColumn("shard", shard.cast("int")) \
        .withColumn("slot", place - F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
    placed.drop("_bucket", "_place", "_start").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, root: str, shards: int = 8, seed: int = 7) -> DataFrame:
    """Shuffle the corpus into shards and list where each document stands in the written files."""
    path = work_path(spark, "llm", f"shards-{uuid4().hex}")
    documents = read_table(spark, root, "documents")
    write_shards(documents, path, shards, seed)
    schema = T.StructType([*documents.schema.fields, T.StructField("slot", T.LongType()),
                           T.StructField("shard", T.IntegerType())])
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(schema).parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
