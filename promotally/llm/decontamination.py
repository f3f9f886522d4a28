"""Search for benchmark items in a corpus, paraphrased or not, by latent semantic retrieval.

Passages of the corpus span a matrix of TF-IDF weights. A randomised singular value
decomposition reduces its terms to a few directions, in which passages and benchmark items are
compared by cosine. What comes close is then checked word by word: an item counts as leaked
if most of it, and of its end, which holds the answer, stands in the document in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.storage import read_table
from promotally.llm.words import PUNCTUATION, row_groups, words_of

# Words fall on so many terms by their hash.
TERMS = 4096
# Directions kept, and the random ones that the decomposition starts from.
DIRECTIONS = 64
SKETCH = 72
# Words in a passage of the decomposed matrix; searched passages begin at every STRIDE words.
PASSAGE_WORDS = 32
STRIDE = 8
# Low enough that reworded items and short ones between two passages come close too; the word
# checks reject the rest.
CLOSE = 0.2
# The share of an item's words, and of its last quarter, that a document must hold in order.
SHARED = 0.75
ANSWER_SHARED = 0.5
# Items compared in one pass over the corpus, and items multiplied with passages at a time.
ITEMS_AT_ONCE = 5000
BLOCK_ITEMS = 256


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each text, and the hash and term of every word, in lower case."""
    words = words_of(pc.utf8_lower(texts), PUNCTUATION)
    return words.first, words.key, (words.key % np.uint64(TERMS)).astype(np.int64)


def _starts(first: np.ndarray, step: int) -> np.ndarray:
    """Where passages of step words start: at each text's beginning and at every step words in it."""
    count = -(-np.diff(first) // step)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first[:-1], count) + nth * step


def _passages(first: np.ndarray, term: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of step words start, and their terms as rows, filled up with TERMS."""
    starts = _starts(first, step)
    end = first[np.searchsorted(first, starts, "right")]
    at = starts[:, None] + np.arange(step)
    return starts, np.where(at < end[:, None], np.append(term, np.full(step, TERMS))[at], TERMS)


def _sums(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the places of each row's terms. The last place is that of no term."""
    out = np.zeros((len(rows), places.shape[1]), places.dtype)
    for column in np.ascontiguousarray(rows.T):
        out += places[column]
    return out


def _random() -> np.ndarray:
    """The random matrix of the decomposition, with zeros for no term."""
    out = np.random.default_rng(0).standard_normal((TERMS + 1, SKETCH)).astype(np.float32)
    out[TERMS] = 0
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the passages A at hand: in how many each term occurs, and A'A times a random matrix, by term."""
    random = _random()
    passages, found, product = 0, np.zeros(TERMS + 1, np.int64), np.zeros((TERMS + 1, SKETCH))
    for batch in batches:
        for rows in row_groups(batch, "text"):
            first, _, term = _terms(rows["text"])
            starts, terms = _passages(first, term, PASSAGE_WORDS)
            if not len(starts):
                continue
            terms = np.sort(terms.astype(np.int16), axis=1)
            projected = _sums(random, terms)
            new = np.ones(terms.shape, bool)
            new[:, 1:] = terms[:, 1:] != terms[:, :-1]
            found += np.bincount(terms[new], minlength=TERMS + 1)
            order = np.argsort(terms, axis=None, kind="stable")
            known, at = np.unique(terms.reshape(-1)[order], return_index=True)
            product[known] += np.add.reduceat(projected[order // PASSAGE_WORDS], at, axis=0)
            passages += len(starts)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.arange(TERMS)), pa.array(np.full(TERMS, passages)), pa.array(found[:TERMS]),
        pa.FixedSizeListArray.from_arrays(pa.array(product[:TERMS].reshape(-1)), SKETCH).cast(pa.list_(pa.float64()))],
        names=["term", "passages", "found", "product"])


def latent_terms(documents: DataFrame) -> np.ndarray:
    """Each term's TF-IDF weight times its place in the latent space, scaled to equal spread in all directions.

    One pass over all texts suffices, since weighting the terms afterwards equals starting from
    a differently scaled random matrix. The tasks' results are summed by term before they
    reach the driver, as TERMS rows. A last row of zeros stands for no term.
    """
    sums = documents.select("text").mapInArrow(
        _sketch, "term bigint, passages bigint, found bigint, product array<double>") \
        .groupBy("term").agg(F.sum("passages").alias("passages"), F.sum("found").alias("found"),
                             *[F.sum(F.col("product")[i]).alias(f"p{i}") for i in range(SKETCH)]).orderBy("term").toPandas()
    if not len(sums):
        return np.zeros((TERMS + 1, DIRECTIONS), np.float32)
    random = _random()[:TERMS]
    weight = np.log((sums.passages.to_numpy() + 1) / (sums.found.to_numpy() + 1)) + 1e-3
    product = sums[[f"p{i}" for i in range(SKETCH)]].to_numpy()
    # With G the weighted A'A and R the random matrix, G is close to GR (R'GR)^-1 (GR)'.
    core = random.T @ product
    size, turn = np.linalg.eigh((core + core.T) / 2)
    kept = size > 1e-9 * max(size.max(), 1e-9)
    root = (weight[:, None] * product) @ (turn[:, kept] / np.sqrt(size[kept]))
    directions, spread, _ = np.linalg.svd(root, full_matrices=False)
    useful = spread[:DIRECTIONS] > 1e-6 * max(spread.max(initial=0), 1e-9)
    place = np.zeros((TERMS + 1, DIRECTIONS))
    place[:TERMS, :useful.sum()] = weight[:, None] * directions[:, :DIRECTIONS][:, useful] / spread[:DIRECTIONS][useful]
    return place.astype(np.float32)


def common_subsequence(item: dict[int, int], size: int, words: list[int]) -> int:
    """The item positions, as bits, that a longest common subsequence with words matches.

    item has the positions of each word as bits. Each word of the text updates all positions at
    once: a zero in the state marks where the subsequence grew.
    """
    full = (1 << size) - 1
    state = full
    for word in words:
        at = state & item.get(word, 0)
        state = (state + at | state - at) & full
    return ~state & full


class Items:
    """A block of benchmark items in latent space, with their words."""

    def __init__(self, ids: list[int], texts: list[str | None], terms: np.ndarray):
        first, key, term = _terms(pa.array(texts, pa.string()))
        self.ids, self.terms = ids, terms
        self.words = [key[a:b] for a, b in zip(first, first[1:])]
        self.bits = []
        for words in self.words:
            bits: dict[int, int] = {}
            for i, word in enumerate(words.tolist()):
                bits[word] = bits.get(word, 0) | 1 << i
            self.bits.append(bits)
        # All items' words in order, and each item's distinct ones as places in them.
        self.vocabulary = np.unique(key)
        self.known = [np.unique(np.searchsorted(self.vocabulary, words), return_counts=True) for words in self.words]
        size = np.diff(first)
        # Passages are as long as the items they are compared with, in steps of STRIDE.
        self.steps = -(-size // STRIDE)
        vectors = np.zeros((len(ids), DIRECTIONS), np.float32)
        np.add.at(vectors, np.repeat(np.arange(len(ids)), size), terms[term])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def _sharing(self, of: np.ndarray, item: np.ndarray, begin: np.ndarray, stop: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which candidates hold enough of their item's words in any order, and so might in the right one.

        Candidates are sorted by item, a position in of. word has the texts' words as places in
        the vocabulary. Counting repeated words each time rejects most candidates without a
        look at their words one by one.
        """
        kept = np.zeros(len(item), bool)
        place = np.zeros(len(self.vocabulary) + 1, np.int16 if len(self.vocabulary) < 1 << 15 else np.int64)
        total = np.zeros(len(word) + 1, np.int32)
        for n in np.unique(item).tolist():
            words, times = self.known[of[n]]
            place[words] = np.arange(1, len(words) + 1)
            found = place.take(word)
            np.cumsum(found > 0, out=total[1:])
            low, high = np.searchsorted(item, [n, n + 1])
            likely = low + np.flatnonzero(total[stop[low:high]] - total[begin[low:high]] >= SHARED * times.sum())
            if len(likely):
                at = begin[likely, None] + np.arange((stop - begin)[likely].max())
                inside = np.where(at < stop[likely, None], found[np.minimum(at, len(word) - 1)], 0)
                present = np.zeros((len(likely), len(words) + 1), bool)
                present[np.arange(len(likely))[:, None], inside] = True
                kept[likely] = present[:, 1:] @ times >= SHARED * times.sum()
            place[words] = 0
        return kept

    def leaks(self, texts: pa.Array) -> list[dict[int, tuple[float, float]]]:
        """For each text the leaked items by their number, with cosine and share of common words."""
        out: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        first, key, term = _terms(texts)
        starts, rows = _passages(first, term, STRIDE)
        if not len(starts):
            return out
        text = np.searchsorted(first, starts, "right") - 1
        word = np.searchsorted(self.vocabulary, key)
        word[np.append(self.vocabulary, np.uint64(0))[word] != key] = len(self.vocabulary)
        parts = _sums(self.terms, rows)
        passages = parts.copy()
        for steps in range(1, self.steps.max() + 1):
            if steps > 1:  # passages grow by one part, as far as their text goes on
                same = text[steps - 1:] == text[:len(text) - steps + 1]
                passages[:len(same)] += parts[steps - 1:] * same[:, None]
            as_long = np.flatnonzero(self.steps == steps)
            length = np.sqrt(np.einsum("ij,ij->i", passages, passages)) if len(as_long) else None
            for low in range(0, len(as_long), BLOCK_ITEMS):
                of = as_long[low:low + BLOCK_ITEMS]
                near = self.vectors[of] @ passages.T
                item, at = np.nonzero(near > CLOSE * length)
                begin = np.maximum(first[text[at]], starts[at] - STRIDE)
                stop = np.minimum(first[text[at] + 1], starts[at] + (steps + 2) * STRIDE)
                kept = self._sharing(of, item, begin, stop, word)
                at, item, begin, stop = at[kept], item[kept], begin[kept], stop[kept]
                for a, n, b, e in zip(at.tolist(), item.tolist(), begin.tolist(), stop.tolist(), strict=True):
                    t, i = int(text[a]), int(of[n])
                    size = len(self.words[i])
                    if i in out[t]:
                        continue
                    matched = common_subsequence(self.bits[i], size, key[b:e].tolist())
                    answer = max(1, size // 4)
                    if matched.bit_count() >= SHARED * size and (matched >> size - answer).bit_count() >= ANSWER_SHARED * answer:
                        cosine = float(near[n, a] / length[a])
                        out[t][i] = cosine, matched.bit_count() / size
        return out


def mark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """documents with leaks, the benchmark items found in each text: item_id, cosine and shared.

    benchmark has item_id and text. It is a set of queries to all documents, read in blocks of
    ITEMS_AT_ONCE items with one pass over the corpus each. Case, punctuation and spacing do not
    count. Items without words, or with null ids, match nothing; a null text counts as empty
    and has no leaks. All rows and columns of documents are kept; a column named leaks is replaced.
    """
    terms = latent_terms(documents)
    shared = documents.sparkSession.sparkContext.broadcast(terms)
    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("cosine", T.DoubleType()),
                                     T.StructField("shared", T.DoubleType())]))
    marked = documents.drop("leaks").withColumn("leaks", F.array().cast(kind))
    schema = marked.schema
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("shared", pa.float64())]))

    def search(ids: list[int], texts: list[str]):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts, shared.value)
            for batch in batches:
                for rows in row_groups(batch, "text"):
                    new = [old + [{"item_id": ids[i], "cosine": c, "shared": s} for i, (c, s) in sorted(more.items())]
                           for old, more in zip(rows["leaks"].to_pylist(), items.leaks(rows["text"]), strict=True)]
                    yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in schema.fields[:-1]), pa.array(new, leak)],
                                                     names=schema.names)
        return found

    block: list[tuple[int, str]] = []
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            marked, block = marked.mapInArrow(search(*map(list, zip(*block))), schema), []
    return marked.mapInArrow(search(*map(list, zip(*block))), schema) if block else marked


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document of the corpus."""
    marked = mark_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))
