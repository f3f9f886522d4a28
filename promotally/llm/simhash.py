"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.components import connected_components
from promotally.llm.storage import read_table, written

# The bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is set if
    it is set in over half the shingles' hashes, each repeated shingle counting again.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist(), strict=True)],
                      "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """documents with the column fingerprint, a signed 64-bit integer; all columns and rows are kept."""
    schema = T.StructType([f for f in documents.schema.fields if f.name != "fingerprint"]
                          + [T.StructField("fingerprint", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in schema.fields[:-1]), found], names=schema.names)

    return documents.mapInArrow(add, schema)


def segments(max_distance: int) -> list[tuple[int, int, int]]:
    """First bit, width and radius of the segments that a search within max_distance bits needs.

    Fingerprints whose every segment differs by more than its radius differ by at least the
    sum of all radii and one more for each segment. So that sum is max_distance + 1, with
    radii of 1 and 0 only, and close fingerprints agree in some segment up to its radius.
    """
    count = max_distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a, int(i < max_distance + 1 - count)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def close_pairs(classes: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in 1 to max_distance bits.

    Each fingerprint is listed in a table under the value of each segment, and looks up its own
    values and those within the segment's radius. Of two values that differ in one bit, only
    the one without the bit looks for the other. A pair can come up in several segments.
    """
    keys = [(shift, width, flip) for shift, width, radius in segments(max_distance)
            for flip in [0, *(1 << i for i in range(width * radius))]]
    tries = F.explode(F.array(*[
        F.struct(F.lit(shift).alias("segment"), F.lit((1 << width) - 1).cast("bigint").alias("mask"),
                 F.lit(flip).cast("bigint").alias("flip")) for shift, width, flip in keys]))
    value = F.expr("shiftrightunsigned(fingerprint, t.segment) & t.mask")
    listed = classes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.lit((1 << w) - 1).cast("bigint").alias("mask"))
        for s, w, _ in segments(max_distance)])).alias("t")) \
        .select(F.col("t.segment").alias("segment"), value.alias("key"), F.col("fingerprint").alias("b"))
    looking = classes.select("fingerprint", tries.alias("t")).where(value.bitwiseAND(F.col("t.flip")) == 0) \
        .select(F.col("t.segment").alias("segment"), value.bitwiseOR(F.col("t.flip")).alias("key"),
                F.col("fingerprint").alias("a"))
    return looking.join(listed, ["segment", "key"]) \
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)) \
        .select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every document's doc_id, fingerprint and component_id, the smallest doc_id it is linked to.

    Fingerprints link at max_distance or fewer differing bits, and links chain. Documents of
    equal fingerprints count once in the search, so copies cost no pairs. A null text counts
    as empty, and all documents without words have the fingerprint 0. Repeated rows are kept.
    Null doc_ids are kept too, and name a component only where it has no other.
    """
    marked = written(fingerprints(documents.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    classes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    labels = connected_components(close_pairs(classes, max_distance))
    linked = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = linked.groupBy("label").agg(F.min("first").alias("component_id"))
    named = written(linked.join(smallest, "label").select("fingerprint", "component_id"), "classes")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, root: str, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The near-duplicate groups of the corpus, with fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words, max_distance)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
