"""The corpus pipeline: from raw documents to token ids for training.

Every stage takes (spark, docs, sf_dir), works on all documents that the one before kept, and
returns documents with the same columns; the last adds their token ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotally.llm import bpe, decontamination, line_dedup, simhash, toxicity
from promotally.llm.storage import read_table
from promotally.llm.tokenizer_cache import default_tokenizer
from promotally.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < toxicity.TOXIC_FROM).drop("toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; a document with nothing else is a copy and goes."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    return cleaned.where("removed_words = 0 OR trim(text) <> ''") \
        .withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))) \
        .drop("removed_words")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Of rows with the same doc_id one stays. A document without an id can't be told from others and stays.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(copies.union(repeated), "doc_id", "left_anti")
    first = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return once.unionByName(first).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = decontamination.mark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).drop("leaks")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return bpe.encode_texts(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents of sf_dir, each written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "llm", f"pipeline-{uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
