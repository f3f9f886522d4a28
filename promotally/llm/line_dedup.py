"""Removal of lines and passages that stand earlier in the corpus.

Every line of a text with TEXT_LINE_WORDS words or more is a fingerprint, and its later copies
are deleted. Passages are also pasted into the middle of lines and sentences, so any run of
LINE_WORDS words counts as a line too, wherever it starts. Each text is winnowed: of every WINDOW
neighbouring runs the one with the smallest hash becomes a fingerprint, so two texts that share
LINE_WORDS + WINDOW - 1 words in a row share a fingerprint there. Fingerprints are joined to
their first occurrence in the corpus, matching runs are extended word by word both ways, and the
later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.storage import read_table, written
from promotally.llm.words import SPACE, Words, row_groups, span_hashes, words_of

# Shorter lines, such as headings and answers of a few words, recur without being copied.
TEXT_LINE_WORDS = 5
LINE_WORDS = 25
WINDOW = 26
_MARKS = "id bigint, doc_id bigint, lines array<struct<at: int, line: bigint>>"


def window_minima(lines: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Positions of the smallest of each WINDOW neighbouring hashes, for the windows that start where full is true.

    Equal hashes are told apart by their position, so that a text of one repeated word does
    not select every line.
    """
    at = np.arange(len(lines))
    value = lines & ~np.uint64(63) | (at * 37 % 64).astype(np.uint64)
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        left, right = value[:-step], value[step:]
        at = np.where(left <= right, at[:-step], at[step:])
        value = np.minimum(left, right)
        size += step
    return np.unique(at[full[:len(at)]])


def text_lines(words: Words) -> np.ndarray:
    """The first word of each line that has words, in all texts, and the number of words."""
    breaks = np.searchsorted(words.start, np.flatnonzero(words.buffer == ord("\n")))
    return np.unique(np.append(breaks, 0))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's fingerprints."""
    for batch in batches:
        for rows in row_groups(batch, "text"):
            words = words_of(rows["text"], SPACE)
            count = max(0, len(words.start) - LINE_WORDS + 1)
            at = np.arange(count)
            lines = span_hashes(words.key, at, at + LINE_WORDS)
            last = np.repeat(words.first[1:], np.diff(words.first))[:count]
            chosen = window_minima(lines, at + LINE_WORDS + WINDOW - 1 <= last) if count >= WINDOW else at[:0]
            edges = text_lines(words)
            whole = np.flatnonzero(np.diff(edges) >= TEXT_LINE_WORDS)
            # The lowest bit tells text lines from runs.
            hashes = np.concatenate([lines[chosen] & ~np.uint64(1),
                                     span_hashes(words.key, edges[whole], edges[whole + 1]) | np.uint64(1)])
            chosen = np.concatenate([chosen, edges[whole]])
            order = np.argsort(chosen, kind="stable")
            chosen, hashes = chosen[order], hashes[order]
            ends = np.searchsorted(chosen, words.first)
            text = np.repeat(np.arange(rows.num_rows), np.diff(ends))
            structs = pa.StructArray.from_arrays(
                [pa.array(chosen - words.first[text], pa.int32()), pa.array(hashes.view(np.int64))], ["at", "line"])
            yield pa.RecordBatch.from_arrays([rows["id"], rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)],
                                             names=["id", "doc_id", "lines"])


def _short(words: Words) -> np.ndarray:
    """Four bytes of hash for each word, by which the ends of runs are compared."""
    return (words.key >> np.uint64(32)).astype("<u4")


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as their short hashes, one after the other."""
    for batch in batches:
        for rows in row_groups(batch, "text"):
            words = words_of(rows["text"], SPACE)
            hashes = pa.BinaryArray.from_buffers(pa.binary(), rows.num_rows, [
                None, pa.py_buffer((4 * words.first).astype(np.int32)), pa.py_buffer(_short(words).tobytes())])
            yield pa.RecordBatch.from_arrays([rows["id"], hashes], names=["first_id", "words"])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    size = min(len(a), len(b))
    unequal = np.flatnonzero(a[:size] != b[:size])
    return int(unequal[0]) if len(unequal) else size


def _cut(schema: T.StructType):
    """Texts with their repeated runs and lines to texts without them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_groups(batch, "text"):
                texts, removed = rows["text"].to_pylist(), [0] * rows.num_rows
                hit = np.flatnonzero(rows["runs"].is_valid().to_numpy(zero_copy_only=False))
                words = words_of(rows["text"].take(pa.array(hit)), SPACE)
                short = _short(words)
                edges = text_lines(words)
                for n, row in enumerate(hit.tolist()):
                    first, last = words.first[n], words.first[n + 1]
                    gone = np.zeros(last - first, bool)
                    for run in rows["runs"][row].as_py():
                        start, end = first + run["start"], first + run["end"] + LINE_WORDS
                        before = np.frombuffer(run["before"], "<u4")
                        after = np.frombuffer(run["after"], "<u4")
                        start -= _agreeing(before[::-1], short[first:start][::-1])
                        end += _agreeing(after, short[end:last])
                        gone[start - first:end - first] = True
                    for at in rows["whole"][row].as_py():
                        end = edges[np.searchsorted(edges, first + at, "right")]
                        gone[at:end - first] = True
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    place = np.append(words.start[first:last], words.offsets[n + 1] - 1)
                    kept, at = [], words.offsets[n]
                    for a, b in edge.reshape(-1, 2).tolist():
                        kept.append(words.buffer[at:place[a]].tobytes())
                        at = place[b]
                    kept.append(words.buffer[at:words.offsets[n + 1] - 1].tobytes())
                    texts[row], removed[row] = b"".join(kept).decode(), int(gone.sum())
                new = {"text": pa.array(texts, pa.string()), "removed_words": pa.array(removed, pa.int32())}
                yield pa.RecordBatch.from_arrays([new.get(f.name, None) if f.name in new else rows[f.name]
                                                  for f in schema.fields], names=schema.names)
    return cut


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """documents without lines and passages that stand earlier, and removed_words, the number of words deleted.

    Earlier means in a smaller doc_id (null first), or before in the same text. Every repeated
    line of TEXT_LINE_WORDS words or more is found, whatever stands around it, and every repeated
    run of LINE_WORDS + WINDOW - 1 words is found; of shorter ones those of LINE_WORDS or more
    can be. A run is compared with the first occurrence of its fingerprints. If that one is cut short or
    reworded near an end, up to WINDOW - 1 words that only a later text has there too can stay on
    that side. The first occurrence stays. A very long text is read whole. All rows and columns are kept; a text that repeats
    an earlier one becomes empty, and null stays null. Rows equal in doc_id and text count as
    one document and stay alike. A column named removed_words is replaced.
    """
    schema = T.StructType([f for f in documents.schema.fields if f.name != "removed_words"]
                          + [T.StructField("removed_words", T.IntegerType())])
    names = [c for c in documents.columns if c != "removed_words"]
    identity = F.xxhash64("doc_id", "text")
    texts = documents.select(identity.alias("id"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = written(texts.mapInArrow(_mark, _MARKS), "marks")
    lines = marks.select("id", "doc_id", F.inline("lines"))
    # A line's occurrences are first reduced where they stand, so a common line moves as a few rows.
    first = written(lines.groupBy("line").agg(F.min(F.struct("doc_id", "id", "at")).alias("first"),
                                              F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("line", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at")),
                    "first-lines")
    is_text_line = F.col("line").bitwiseAND(F.lit(1)) == 1
    later = written(lines.join(first, "line").withColumn("whole", is_text_line)
                    .where((F.col("id") != F.col("first_id"))
                           | (F.col("at") >= F.col("first_at") + F.when(F.col("whole"), 1).otherwise(LINE_WORDS)))
                    .select("id", "at", "first_id", "first_at", "whole").distinct(), "later-lines")
    # Matches that continue each other form one run, so that only its ends need extending.
    order = W.partitionBy("id").orderBy("at")
    continues = (F.lag("first_id").over(order) == F.col("first_id")) \
        & (F.col("at") - F.lag("at").over(order) == F.col("first_at") - F.lag("first_at").over(order)) \
        & (F.col("at") - F.lag("at").over(order) <= LINE_WORDS)
    runs = later.where("not whole").withColumn("new", F.when(continues, 0).otherwise(1)) \
        .withColumn("run", F.sum("new").over(order)).groupBy("id", "run") \
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.min("first_id").alias("first_id"),
             F.min("first_at").alias("from"), F.max("first_at").alias("to"))
    # A run that went on for WINDOW more words would hold a further fingerprint.
    reach = F.least(F.lit(WINDOW), F.col("from"))
    # Hashing the words again costs less than keeping the hashes on disk between the passes.
    around = runs.join(texts.select("id", "text").mapInArrow(_word_hashes, "first_id bigint, words binary"), "first_id") \
        .select("id", F.struct(
            "start", "end", F.substring("words", 4 * (F.col("from") - reach) + 1, 4 * reach).alias("before"),
            F.substring("words", 4 * (F.col("to") + LINE_WORDS) + 1, F.lit(4 * WINDOW)).alias("after")).alias("run"))
    found = around.unionByName(later.where("whole").select("id", "at"), allowMissingColumns=True) \
        .groupBy("id").agg(F.collect_list("run").alias("runs"), F.collect_list("at").alias("whole"))
    return documents.select(*names, identity.alias("id_")).join(found.withColumnRenamed("id", "id_"), "id_", "left") \
        .select(*names, "runs", "whole").mapInArrow(_cut(schema), schema)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines and passages of earlier documents, and the number of words deleted."""
    return remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
