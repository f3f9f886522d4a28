"""Mixing of sources to target weights by capped water-filling.

A mix of a given size is shared among sources by weight. No source may be repeated more than a
number of epochs, so a small source with a large weight is clamped there and its excess goes to
the others in proportion to their weights, until no source is above its bound. Documents are then
repeated as often as their source needs: all of them for the whole epochs, and for the rest those
that come first in a seeded random order, the last of them in part. Each source therefore
gives its target to the word.

The place where the rest ends is found in two steps, over sums of HASH_BUCKETS stretches of the random
order and then inside a single one, so no task sees all documents of a large source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from promotally.llm.storage import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
# Stretches of the random order of documents, by the first bits of their hash.
HASH_BITS = 12
HASH_BUCKETS = 1 << HASH_BITS


def word_count(text: Column) -> Column:
    """The number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, share: float, epochs: int) -> DataFrame:
    """sources (source, source_size, weight) with target, the words that each gives to a mix of share times all words.

    Sources are taken in the order in which a rising level, in words for each unit of weight,
    clamps them. The final level is what is left of the mix for the weights that are never
    clamped. The windows run over one row for each source. A weight that is null, zero or
    negative gets nothing.
    """
    bound, weight = F.col("source_size") * F.lit(epochs), F.greatest("weight", F.lit(0)).cast("double")
    by_level = W.orderBy(F.when(weight > 0, bound / weight).asc_nulls_last(), "source")
    clamped = F.coalesce(F.sum(F.when(weight > 0, bound)).over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(by_level.rowsBetween(0, W.unboundedFollowing))
    mix = F.lit(share) * F.sum("source_size").over(W.partitionBy())
    levels = sources.withColumn("_level", F.when(open_weight > 0, (mix - clamped) / open_weight)) \
        .withColumn("_clamped", bound <= weight * F.col("_level"))
    level = F.max(F.when(~F.col("_clamped"), F.col("_level"))).over(W.partitionBy())
    return levels.withColumn("target", F.when(weight <= 0, 0.0).when(F.col("_clamped"), bound.cast("double"))
                             .otherwise(F.least(bound.cast("double"), F.coalesce(weight * level, F.lit(0.0))))) \
        .drop("_level", "_clamped")


def mix(documents: DataFrame, weights: DataFrame, share: float, epochs: int = 2, seed: int = 0) -> DataFrame:
    """documents with source_size, target and taken: the words that the mix takes of each document.

    documents has source and size, its number of words; weights has source and weight, each source
    once. taken counts repetitions: 1.5 times the size stands for the whole document and half
    of it. All rows and columns are kept, repeated rows too; columns named like the new ones are
    replaced. A null source is a source like others, one without a weight gives nothing, and a null
    size counts as 0. The same rows and seed always give the same mix, however they are stored.
    """
    names = [c for c in documents.columns if c not in ("source_size", "target", "taken")]
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names])
    rows = written(documents.select(*names, F.coalesce("size", F.lit(0)).cast("bigint").alias("_words"), order.alias("_order"))
                   .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - HASH_BITS)), "mix-rows")
    buckets = written(rows.groupBy("source", "_bucket").agg(F.sum("_words").alias("words")), "mix-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size")).alias("s") \
        .join(weights.select("source", "weight").alias("w"), F.expr("s.source <=> w.source"), "left") \
        .select("s.source", "source_size", "weight")
    # Epochs that every document takes part in, and the words that a further one takes.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = water_fill(sizes, share, epochs).withColumn("_whole", whole.cast("bigint")) \
        .withColumn("_rest", F.round("target").cast("bigint") - F.col("_whole") * F.col("source_size"))
    before = F.sum("words").over(W.partitionBy("b.source").orderBy("_bucket")) - F.col("words")
    last = buckets.alias("b").join(planned.alias("p"), F.expr("b.source <=> p.source")) \
        .select("b.source", "_bucket", "words", "_rest", before.alias("_before")) \
        .where("_before <= _rest and _rest < _before + words") \
        .select("source", F.col("_bucket").alias("_last"), (F.col("_rest") - F.col("_before")).alias("_left"))
    # One row for each source. Written, so that Spark knows its size when it joins it to the documents.
    plan = written(planned.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source"), "left")
                   .select(F.col("p.source").alias("_source"), "source_size", "target", "_whole", "_rest",
                           F.coalesce("_last", F.lit(HASH_BUCKETS)).alias("_last"), "_left"), "mix-plan")
    joined = rows.join(plan, F.expr("source <=> _source"))
    outside = joined.where("_bucket <> _last").withColumn("_more", F.when(F.expr("_bucket < _last"), F.col("_words")).otherwise(0))
    so_far = F.sum("_words").over(W.partitionBy("source").orderBy("_order").rowsBetween(W.unboundedPreceding, 0)) - F.col("_words")
    inside = joined.where("_bucket = _last") \
        .withColumn("_more", F.greatest(F.lit(0), F.least(F.col("_words"), F.col("_left") - so_far)))
    return outside.unionByName(inside) \
        .select(*names, "source_size", "target", (F.col("_whole") * F.col("_words") + F.col("_more")).alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: a row for each copy of a document, with copy from 1 and the text that it takes.

    mixed has text, size and taken. A copy taken in part has the text's first words.
    """
    parts = F.ceil(F.col("taken") / F.col("size")).cast("int")
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    after_each_word = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), parts))) \
        .withColumn("text", F.when(words == F.col("size"), F.col("text"))
                    .otherwise(F.array_join(F.slice(F.split("text", after_each_word), F.lit(1), words), "")))


def cycled_weights(documents: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Each source with a weight: the values of cycle in turn, by the sources' code points, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct() \
        .withColumn("weight", F.get(F.array(*map(F.lit, cycle)), (place % len(cycle)).cast("int")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, at most two epochs of a source."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(documents, cycled_weights(documents, (5, 2, 1)), share=1.5, epochs=2) \
        .select("doc_id", "size", "source_size", "target", "taken")
