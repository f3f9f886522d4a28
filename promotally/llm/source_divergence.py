"""How far the sources of a language differ in their words, by a frequent-pattern tree.

Every term has a row of the sources that use it, with how often. The difference between two
sources sums over all terms, most of which neither uses. Terms that only one of the two uses
depend on that source alone, and are summed for all partners together. What is left are
corrections for terms that both use. For these the rows, in source order, are laid into a tree:
rows that start alike share its upper nodes, and each node adds its correction with every
ancestor once, times the number of terms below it.

Frequencies are whole billionths, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from promotally.llm.storage import read_table, written
from promotally.llm.tokenizer_cache import ranges
from promotally.llm.words import row_groups, words_of

# Bytes that part terms: all ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
# Added to each count, so that no frequency is zero.
PRIOR = 5
SCALE = 1_000_000_000
# Sums for pairs of sources that a task holds before it hands them on.
HELD_PAIRS = 1 << 20


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term, and in how many documents; and a row without a term for each source."""
    for batch in batches:
        for rows in row_groups(batch, "text"):
            rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")])
            lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * (len(source.dictionary) + 1) + source.indices.to_numpy()
            words = words_of(pc.ascii_lower(rows["text"]), NO_LETTER)
            text = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            # Texts stand by group, so equal words stand by group and text.
            order = np.argsort(words.key, kind="stable")
            key, text = words.key[order], text[order]
            term = np.append(True, (key[1:] != key[:-1]) | (np.diff(group[text]) != 0))[:len(key)]
            in_text = term | np.append(True, np.diff(text) != 0)[:len(key)]
            at = np.flatnonzero(term)
            n = np.diff(np.append(at, len(key)))
            docs = np.diff(np.append(0, np.cumsum(in_text))[np.append(at, len(key))])
            start, size = words.start[order[at]], (words.end - words.start)[order[at]]
            letters = words.buffer[ranges(start, size)]
            terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)),
                                                pa.py_buffer(letters.tobytes()))
            groups = np.unique(group, return_index=True)[1]
            row = pa.array(np.concatenate([text[at], groups]))
            none = np.zeros(len(groups), np.int64)
            yield pa.RecordBatch.from_arrays([
                rows["lang"].take(row), rows["source"].take(row), pa.concat_arrays([terms, pa.array([""] * len(groups))]),
                pa.array(np.concatenate([n, none])), pa.array(np.concatenate([docs, none]))],
                names=["lang", "source", "term", "n", "docs"])


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """n of total uses as a share, smoothed over all terms, in billionths and at least 1; null without terms."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)")
    whole = (total + PRIOR * terms).cast("decimal(20,0)")
    # Without the remainder the division is exact.
    return F.when(terms > 0, F.lit(1) + ((part - part % whole) / whole).cast("bigint"))


class _Pairs:
    """Sums for pairs of sources of one language, handed on when they become many."""

    def __init__(self):
        self.keys, self.values, self.held = [], [], 0

    def add(self, low: np.ndarray, high: int, value: np.ndarray) -> None:
        self.keys.append(low << 32 | high)
        self.values.append(value)
        self.held += len(low)

    def take(self, lang: str) -> pa.RecordBatch:
        keys, of = np.unique(np.concatenate(self.keys), return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, of, np.concatenate(self.values))
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF),
                                           pa.array(sums)], names=["lang", "low", "high", "value"])


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, from rows of (place, share, least) in ascending order.

    Only the path to the latest row is held. A node is complete, and adds its corrections, when a
    row comes that does not pass through it.
    """
    path, terms, pairs, lang = [], [], _Pairs(), None
    above = np.zeros((3, 64), np.int64)  # the path again, as columns

    def close(depth: int) -> None:
        while len(path) > depth:
            place, share, least = path.pop()
            times, at = terms.pop(), len(path)
            if at:
                terms[-1] += times
                shares, leasts = above[1, :at], above[2, :at]
                both = np.abs(shares - share) - np.abs(shares - least) - np.abs(leasts - share) + np.abs(leasts - least)
                pairs.add(above[0, :at], place, times * both)

    for batch in batches:
        for row in batch.to_pylist():
            nodes = [(n["place"], n["share"], n["least"]) for n in row["path"]]
            if row["lang"] != lang:
                close(0)
                if pairs.held:
                    yield pairs.take(lang)
                lang = row["lang"]
            same = 0
            while same < min(len(path), len(nodes)) and path[same] == nodes[same]:
                same += 1
            close(same)
            if same < len(nodes):
                if len(nodes) > above.shape[1]:
                    above = np.concatenate([above, np.zeros((3, len(nodes)), np.int64)], axis=1)
                above[:, same:len(nodes)] = np.array(nodes[same:], np.int64).T
                path += nodes[same:]
                terms += [0] * (len(nodes) - same)
            terms[-1] += row["times"]
            if pairs.held >= HELD_PAIRS:
                yield pairs.take(lang)
    close(0)
    if pairs.held:
        yield pairs.take(lang)


def _differences(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language: lang, source, item and value.

    uses has lang, term, place and share of every source that uses the term; groups has lang, source,
    place, terms and least, the share of a term that the source does not use.
    """
    rows = uses.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "share", "least"))).alias("path")) \
        .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times"))
    # Dealt by the upper nodes, which are what rows share; Spark samples these to find the ranges.
    shared = rows.repartitionByRange("lang", F.slice("path", 1, 3)).sortWithinPartitions("lang", "path") \
        .mapInArrow(_tree, "lang string, low bigint, high bigint, value bigint")
    ends = groups.select("lang", F.col("place").alias("high"), F.col("least").alias("other"))
    both = groups.join(ends, "lang").where("place <> high")
    # Over each source's shares in order: how many are below a partner's least one, and their sum.
    steps = uses.groupBy("lang", "place", F.col("share").alias("at")).agg(F.count(F.lit(1)).alias("n")) \
        .unionByName(both.select("lang", "place", F.col("other").alias("at"), "least", "high"), allowMissingColumns=True)
    upto, all_ = W.partitionBy("lang", "place").orderBy("at"), W.partitionBy("lang", "place")
    n, total = F.coalesce("n", F.lit(0)), F.coalesce(F.col("n") * F.col("at"), F.lit(0))
    below = steps.select("lang", "place", "high", "least", "at", F.sum(n).over(upto).alias("n"), F.sum(total).over(upto).alias("sum"),
                         F.sum(n).over(all_).alias("all_n"), F.sum(total).over(all_).alias("all_sum")).where("high is not null")
    alone = F.expr("at * n - sum + (all_sum - sum) - at * (all_n - n) - all_n * abs(at - least)")
    one_sided = below.select("lang", F.least("place", "high").alias("low"), F.greatest("place", "high").alias("high"),
                             alone.alias("value"))
    unused = both.where("place < high").select("lang", F.col("place").alias("low"), "high",
                                               F.expr("terms * abs(least - other)").alias("value"))
    sums = shared.unionByName(one_sided).unionByName(unused).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    named = groups.select("lang", "place", "source")
    return sums.select("lang", "value", F.inline(F.array(F.struct(F.col("low").alias("place"), F.col("high").alias("_other")),
                                                         F.struct(F.col("high").alias("place"), F.col("low").alias("_other"))))) \
        .join(named, ["lang", "place"]) \
        .join(named.select("lang", F.col("place").alias("_other"), F.col("source").alias("item")), ["lang", "_other"]) \
        .select("lang", "source", "item", "value")


def audit(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """For each source of each language, how far it is from every other source, and the terms it uses more than its language.

    Terms are runs of letters, of which only A to Z are lower-cased, in at least least_documents
    documents of their language. Part 'pair' has a row for every other source, part 'term' for the top_terms
    terms with the largest excess. Ranks count from 1 by falling value, equal ones by item. Null
    text, lang and source count as empty; a source without terms takes part like others, and
    repeated rows count each time. Columns other than text, lang and source do not matter. An empty
    table has no result.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"),
                                                       F.collect_list(F.struct("source", "n")).alias("sources"))
                   .where((F.col("docs") >= least_documents) | (F.col("term") == "")), "kept-terms")
    flat = kept.select("lang", "term", "in_lang", F.inline("sources"))
    langs = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"),
                                     F.sum(F.when(F.col("term") != "", F.col("in_lang"))).alias("lang_total"))
    place = F.row_number().over(W.partitionBy("lang").orderBy("source")).cast("bigint")
    groups = written(flat.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
                     .withColumn("place", place)
                     .withColumn("least", F.coalesce(frequency(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))), "term-sources")
    uses = written(flat.where("term <> '' and n > 0").join(groups, ["lang", "source"])
                   .withColumn("share", frequency(F.col("n"), F.col("total"), F.col("terms"))), "term-uses")
    excess = F.col("share") - frequency(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    ranked = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = uses.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")) \
        .where("value > 0").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    pairs = _differences(uses, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value") \
        .withColumn("rank", F.row_number().over(ranked))
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit(read_table(spark, root, "documents"))
