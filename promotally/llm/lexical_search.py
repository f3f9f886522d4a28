"""Ranked lexical search of a whole corpus for a set of queries, by blocked matrix multiplication.

A document's score for a query sums, over the query's terms, the term's weight times its impact in
the document. Both are whole numbers. Queries are dealt into tiles that each have a compact
vocabulary of their own, documents into tiles of impacts over that vocabulary, and a
tile of scores is one matrix product in double precision. It is exact, since a tile has so few
terms that no sum reaches 2 ** 53. Each task keeps every query's best documents, whole ties
included in the comparison, and Spark ranks what the tasks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from promotally.llm.storage import read_table, written
from promotally.llm.words import PUNCTUATION, row_groups, words_of

# Queries that share one pass over the corpus; a block also ends when its texts reach so many characters.
QUERIES_AT_ONCE = 4096
QUERY_CHARACTERS = 4_000_000
# Bounds of a tile: queries, terms and documents. Terms times the largest weight and impact stay below 2 ** 53.
TILE_QUERIES = 64
TILE_TERMS = 4096
TILE_DOCUMENTS = 1024
# The largest impact of a term, and how far a document's length counts in it, in hundredths.
IMPACT = 1_000_000
BY_LENGTH = 90


class Terms(NamedTuple):
    """Distinct terms of several texts, by text: term is a position in the vocabulary."""

    length: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def terms_of(texts: pa.Array, vocabulary: np.ndarray) -> Terms:
    """The terms of each text that are in the vocabulary of sorted hashes, and the number of all its terms."""
    words = words_of(pc.ascii_lower(texts), PUNCTUATION)
    length = np.diff(words.first)
    at = np.minimum(np.searchsorted(vocabulary, words.key), len(vocabulary) - 1)
    known = vocabulary[at] == words.key
    pairs, times = np.unique(np.repeat(np.arange(len(length)), length)[known] * len(vocabulary) + at[known], return_counts=True)
    return Terms(length, pairs // len(vocabulary), pairs % len(vocabulary), times)


def _vectors(vocabulary):
    """Documents to the positions and counts of their terms in a broadcast vocabulary."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_groups(batch, "text"):
                found = terms_of(rows["text"], vocabulary.value)
                ends = pa.array(np.searchsorted(found.text, np.arange(rows.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array(found.length, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(found.term, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(found.times, pa.int32()))], names=["doc_id", "length", "terms", "times"])
    return vectors


def _frequencies(size: int):
    """Document vectors to the number of documents with each term."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "documents"])
    return frequencies


class Tile(NamedTuple):
    """Queries from number first on, with their weights by row, and the column of each term of the whole vocabulary."""

    first: int
    weights: np.ndarray
    column: np.ndarray


def query_tiles(queries: Terms, weight: np.ndarray) -> list[Tile]:
    """The queries in tiles. A query with more terms than a tile holds is spread over several, whose scores add up."""
    tiles, first = [], 0
    ends = np.searchsorted(queries.text, np.arange(len(queries.length) + 1))
    while first < len(queries.length):
        last = first + 1
        while last < min(first + TILE_QUERIES, len(queries.length)) \
                and len(np.unique(queries.term[ends[first]:ends[last + 1]])) <= TILE_TERMS:
            last += 1
        text, term = queries.text[ends[first]:ends[last]] - first, queries.term[ends[first]:ends[last]]
        known = np.unique(term[weight[term] > 0])
        for low in range(0, len(known), TILE_TERMS):
            part = known[low:low + TILE_TERMS]
            column = np.full(len(weight), -1, np.int32)
            column[part] = np.arange(len(part))
            weights = np.zeros((last - first, len(part)))
            inside = column[term] >= 0
            weights[text[inside], column[term[inside]]] = weight[term[inside]]
            tiles.append(Tile(first, weights, column))
        first = last
    return tiles


def _best(tiles, ids: list, top: int, documents: int, terms: int):
    """Document vectors to the best documents of each query among the rows at hand."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, docs = np.zeros((len(ids), top), np.int64), np.zeros((len(ids), top), np.int64)

        def rank(first: int, found: np.ndarray, doc: np.ndarray) -> None:
            """Merge a tile of scores. A document as good as the last one held may have a smaller id."""
            query, at = np.nonzero(found >= np.maximum(scores[first:first + len(found), -1:], 1))
            starts = np.flatnonzero(np.append(True, np.diff(query) != 0)[:len(query)])
            for a, b in zip(starts.tolist(), np.append(starts[1:], len(query)).tolist()):
                q = first + query[a]
                score, held = np.append(scores[q], found[query[a], at[a:b]]), np.append(docs[q], doc[at[a:b]])
                order = np.lexsort((held, -score))[:top]
                scores[q], docs[q] = score[order], held[order]

        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            for low in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(low, TILE_DOCUMENTS)
                # Python's whole numbers, since the product can pass 64 bits in a large corpus.
                longer = np.array([BY_LENGTH * n * documents // max(terms, 1) for n in rows["length"].to_pylist()], np.int64)
                text = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["terms"]).to_numpy())
                term, times = rows["terms"].flatten().to_numpy(), rows["times"].flatten().to_numpy().astype(np.int64)
                impact = 1000 * IMPACT * times // (1000 * times + 8 * (100 - BY_LENGTH + longer)[text])
                doc, total, first = rows["doc_id"].to_numpy(), None, -1
                for tile in tiles.value:
                    column = tile.column[term]
                    inside = column >= 0
                    impacts = np.zeros((tile.weights.shape[1], rows.num_rows))
                    impacts[column[inside], text[inside]] = impact[inside]
                    part = (tile.weights @ impacts).astype(np.int64)
                    if tile.first == first:
                        total += part
                        continue
                    if total is not None:
                        rank(first, total, doc)
                    total, first = part, tile.first
                if total is not None:
                    rank(first, total, doc)
        query, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array([ids[q] for q in query.tolist()], pa.int64()),
                                          pa.array(docs[query, place]), pa.array(scores[query, place])],
                                         names=["query", "item_id", "doc_id", "score"])
    return best


def _search_block(documents: DataFrame, block: list[Row], top: int) -> DataFrame:
    context = documents.sparkSession.sparkContext
    texts = pa.array([r.text for r in block], pa.string())
    vocabulary = np.unique(words_of(pc.ascii_lower(texts), PUNCTUATION).key)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    queries = terms_of(texts, vocabulary)
    vectors = written(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _vectors(context.broadcast(vocabulary)), "doc_id bigint, length bigint, terms array<int>, times array<int>"), "document-terms")
    n, length = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    having = np.zeros(len(vocabulary), np.int64)
    for r in vectors.mapInArrow(_frequencies(len(vocabulary)), "term bigint, documents bigint") \
            .groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        having[r.term] = r.documents
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * having + 1)))
    tiles = context.broadcast(query_tiles(queries, weight))
    return vectors.mapInArrow(_best(tiles, [r.item_id for r in block], top, n, length),
                              "query bigint, item_id bigint, doc_id bigint, score bigint")


def search(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The top documents (doc_id, text) for each query (item_id, text): item_id, rank from 1, doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, of which only A to Z are lower-cased.
    Rare terms weigh more, and repeated ones in long documents less. Equal scores stand by doc_id, and
    a query has only documents with a score above 0. Queries equal in id and text count once;
    other queries of one id are ranked each on their own. Null texts count as empty. Documents
    without an id count in the statistics but are not found, and repeated rows are each found.

    Queries are a stated set. They are taken in blocks of bounded size, with one pass over the
    corpus each, so only a block's terms are ever on the driver or broadcast.
    """
    found, block, size = [], [], 0
    for row in queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")) \
            .distinct().toLocalIterator():
        block.append(row)
        size += len(row.text)
        if len(block) == QUERIES_AT_ONCE or size >= QUERY_CHARACTERS:
            found.append(_search_block(documents, block, top).withColumn("block", F.lit(len(found))))
            block, size = [], 0
    if block or not found:
        found.append(_search_block(documents, block, top).withColumn("block", F.lit(len(found))))
    order = W.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
