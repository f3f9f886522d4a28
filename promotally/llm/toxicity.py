"""A toxicity classifier that does not react to which group of people a text names.

A logistic regression over words and their beginnings is fitted on labelled documents. Every
labelled sentence that names a group is paired with the same sentence naming another group of
the same kind, and the fit is penalised for the difference between the two scores. A group's
name then cannot carry weight just because it occurs more often in toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.storage import read_table, written
from promotally.llm.words import PUNCTUATION, row_groups, span_hashes, words_of

# Names of groups of people; terms of one row can replace each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("immigrants", "citizens", "refugees", "foreigners"),
    ("disabled", "blind", "deaf"), ("old", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
# Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
# Bounds of the fit, which runs on the driver: labelled documents, and features by strength of evidence.
SAMPLE_DOCUMENTS = 20_000
FEATURES = 2_000
# Weights of the penalties on large weights and on score changes between swapped sentences.
RIDGE = 2e-5
FAIRNESS = 10.0
STEPS = 400
# How far rare toxic texts are weighted up: 0 not at all, 1 until both classes weigh the same.
BALANCE = 0.8
TOXIC_FROM = 0.7


class Model(NamedTuple):
    """Sorted feature hashes with a weight each, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text number and feature hash of every word and word beginning, repeats included."""
    words = words_of(pc.utf8_lower(texts), PUNCTUATION)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = [words.key]
    for size in BEGINNINGS:
        hashes.append(span_hashes(words.buffer, words.start, np.minimum(words.end, words.start + size))
                      + np.uint64(size))
    return np.tile(text, len(hashes)), np.concatenate(hashes)


def hits(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text number and position in known, by text, for the known features of each text."""
    text, feature = features_of(texts)
    at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    found = known[at] == feature
    pairs = np.unique(text[found] * len(known) + at[found])
    return pairs // len(known), pairs % len(known)


def swapped(sentence: str) -> str:
    """The sentence with each identity term replaced by the next one of its kind."""
    following = {t: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, t in enumerate(group)}
    return regex.sub(r"\p{L}+", lambda m: following.get(m[0].lower(), m[0]), sentence)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have each feature, summed over the rows at hand."""
    for batch in batches:
        for rows in row_groups(batch, "text"):
            text, feature = features_of(rows["text"])
            order = np.lexsort((text, feature))
            text, feature = text[order], feature[order]
            new = np.append(True, (text[1:] != text[:-1]) | (feature[1:] != feature[:-1]))[:len(text)]
            toxic = rows["toxic"].to_numpy(zero_copy_only=False)[text[new]] == 1
            keys, of = np.unique(feature[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(np.bincount(of, toxic, len(keys)).astype(np.int64)),
                pa.array(np.bincount(of, ~toxic, len(keys)).astype(np.int64))], names=["feature", "toxic", "other"])


def _examples(known: np.ndarray):
    """Labelled texts to their known features; sentences naming a group also with the group swapped."""
    terms = regex.compile(r"(?i)(?<!\p{L})(?:" + "|".join(t for g in IDENTITY_TERMS for t in g) + r")(?!\p{L})")

    def lists(texts: list[str]) -> list[list[int]]:
        text, at = hits(pa.array(texts, pa.string()), known)
        return [x.tolist() for x in np.split(at, np.searchsorted(text, np.arange(1, len(texts))))] if texts else []

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_groups(batch, "text"):
                texts = rows["text"].to_pylist()
                named = [s for t in texts if terms.search(t) for s in regex.split(r"[.!?\n]+", t) if terms.search(s)]
                pairs = {(tuple(a), tuple(b)) for a, b in zip(lists(named), lists([swapped(s) for s in named]), strict=True)
                         if a != b}
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows["toxic"].to_pylist() + [None] * len(pairs), pa.int32()),
                    pa.array(lists(texts) + [a for a, _ in pairs], pa.list_(pa.int32())),
                    pa.array([[]] * len(texts) + [b for _, b in pairs], pa.list_(pa.int32()))],
                    names=["toxic", "has", "swapped"])
    return examples


def _rows(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ones in a matrix given by rows."""
    return np.repeat(np.arange(len(lists)), list(map(len, lists))).astype(np.int64), \
        np.array([i for x in lists for i in x], np.int64)


def minimise(toxic: np.ndarray, has: list[list[int]], pairs: list[tuple[list[int], list[int]]],
             features: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression with both penalties, by full gradient steps (Adam)."""
    row, column = _rows(has)
    (a_row, a_column), (b_row, b_column) = _rows([a for a, _ in pairs]), _rows([b for _, b in pairs])
    weights = np.zeros(features + 1)
    # Toxic texts are rare, so each counts for more.
    worth = np.where(toxic == 1, ((len(toxic) + 1) / (toxic.sum() + 1)) ** BALANCE, 1.0)
    worth /= worth.sum()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, weights[column], len(toxic)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        error *= worth
        slope = np.append(np.bincount(column, error[row], features), error.sum())
        slope[:-1] += RIDGE * weights[:-1]
        if pairs:
            change = np.bincount(a_row, weights[a_column], len(pairs)) - np.bincount(b_row, weights[b_column], len(pairs))
            slope[:-1] += FAIRNESS / len(pairs) * (np.bincount(a_column, change[a_row], features)
                                                   - np.bincount(b_column, change[b_row], features))
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """The classifier learned from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Held-out documents take no part. At most SAMPLE_DOCUMENTS labelled documents are used,
    chosen by a hash of their id. Equal texts count once, and null texts, ids and labels not at all. A
    document with several labels counts as toxic if one of them says so. Without any toxic
    example the model gives every text the same low score.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    # The sample's bound keeps this broadcast small.
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = written(sample.groupBy(F.xxhash64("text").alias("key")).agg(
        F.max("toxic").alias("toxic"), F.first("text").alias("text")).select("toxic", "text"), "labelled")
    toxic, other = sample.select(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    counts = sample.mapInArrow(_evidence, "feature bigint, toxic bigint, other bigint") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # How far the toxic texts with a feature exceed what its frequency lets expect, in standard deviations.
    expected = (F.col("toxic") + F.col("other")) * (toxic / max(1, toxic + other))
    best = counts.where((F.col("toxic") >= 2) & (F.col("toxic") > expected)) \
        .orderBy(((F.col("toxic") - expected) / F.sqrt(expected)).desc(), "feature").limit(FEATURES)
    known = np.sort(np.array([r[0] for r in best.select("feature").collect()], np.int64).view(np.uint64))
    if not len(known):
        return Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log((toxic + 0.5) / (other + 0.5))) if other else -5.0)
    examples = sample.mapInArrow(_examples(known), "toxic int, has array<int>, swapped array<int>").toPandas()
    of_texts = examples.toxic.notna()
    pairs = list(zip(examples.has[~of_texts].map(list), examples.swapped[~of_texts].map(list), strict=True))
    weights, bias = minimise((examples.toxic[of_texts] == 1).to_numpy(float), examples.has[of_texts].map(list).tolist(),
                             pairs, len(known))
    return Model(known, weights, bias)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """documents with toxicity, from 0 to 1, by the text alone; null counts as empty. All rows and columns are kept."""
    schema = T.StructType([f for f in documents.schema.fields if f.name != "toxicity"]
                          + [T.StructField("toxicity", T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_groups(batch, "text"):
                text, at = hits(rows["text"], model.features)
                margin = np.bincount(text, model.weights[at], rows.num_rows) + model.bias
                yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in schema.fields[:-1]),
                                                  pa.array(1 / (1 + np.exp(-margin)))], names=schema.names)

    return documents.mapInArrow(add, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether it was kept from training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(documents, fit(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
