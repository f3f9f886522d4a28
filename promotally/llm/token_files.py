"""Token ids in compact files: patched frame-of-reference blocks with an index.

The ids of a corpus form one stream in ascending document order, cut into pages of whole
documents. A page packs its ids in blocks of 128. Each block stores its smallest id and the
differences to it, at a width that fits most of them; the high bits of the few larger ones
follow in an exception list. An index of block starts gives access to any id without
unpacking the ids before it.

Page layout, little-endian: number of ids (4 bytes); the start of each block and the end of the
last (4 bytes each, counted from behind the index); the blocks. Block layout: smallest id
(4 bytes), width in bits (1), number of exceptions (1), 128 packed differences (16 x width),
exception positions (1 each), exception high bits (4 each).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promotally.llm.storage import read_table
from promotally.llm.tokenizer_cache import PieceCache, TokenizerFile, default_tokenizer
from promotally.llm.words import row_groups
from promotally.session import work_path

BLOCK = 128
# The share of a block's differences that its width must fit.
FITTING = 0.9
# A page ends with the document that brings it to so many ids.
PAGE_IDS = 1 << 18
# Pieces of text that the library encodes as one text.
JOINED_PIECES = 1_000
PAGE_SCHEMA = "part int, first_id bigint, n_ids bigint, doc_ids array<bigint>, counts array<int>, data binary"


def pack(ids: np.ndarray) -> bytes:
    """The page of an array of ids below 2**32."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).astype(np.int64).reshape(blocks, BLOCK)
    low = padded.min(axis=1) if blocks else np.zeros(0, np.int64)
    above = padded - low[:, None]
    bits = np.frexp(above.astype(float))[1]  # the bit length: 0 for 0
    width = np.sort(bits, axis=1)[:, int(np.ceil(FITTING * BLOCK)) - 1]
    large = bits > width[:, None]
    exceptions = large.sum(axis=1)
    starts = np.concatenate([[0], np.cumsum(6 + BLOCK // 8 * width + 5 * exceptions)])
    out = np.zeros(starts[-1], np.uint8)
    head = np.zeros((blocks, 6), np.uint8)
    head[:, :4] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    head[:, 4], head[:, 5] = width, exceptions
    out[starts[:-1, None] + np.arange(6)] = head
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        shown = (above[of][:, :, None] >> np.arange(w) & 1).astype(np.uint8).reshape(len(of), -1)
        out[starts[of, None] + 6 + np.arange(BLOCK // 8 * w)] = np.packbits(shown, axis=1, bitorder="little")
    block, at = np.nonzero(large)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    listed = starts[block] + 6 + BLOCK // 8 * width[block]
    out[listed + nth] = at
    high = (above[block, at] >> width[block]).astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(listed + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = high
    return np.uint32(len(ids)).tobytes() + starts.astype("<u4").tobytes() + out.tobytes()


def unpack(page: bytes) -> np.ndarray:
    """The ids of a page, as little-endian 32-bit integers."""
    count = int(np.frombuffer(page, "<u4", 1)[0])
    blocks = -(-count // BLOCK)
    starts = np.frombuffer(page, "<u4", blocks, 4).astype(np.int64)
    # Some bytes more, since values are read from several bytes at once.
    data = np.concatenate([np.frombuffer(page, np.uint8, offset=4 * (blocks + 2)), np.zeros(8, np.uint8)]).astype(np.int64)
    low = (data[starts[:, None] + np.arange(4)] << 8 * np.arange(4)).sum(axis=1)
    width, exceptions = data[starts + 4], data[starts + 5]
    out = np.zeros((blocks, BLOCK), np.int64)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        bit = np.arange(BLOCK) * w
        at = starts[of, None] + 6 + bit // 8
        value = sum(data[at + i] << 8 * i for i in range((w + 14) // 8))
        out[of] = value >> bit % 8 & (1 << w) - 1
    block = np.repeat(np.arange(blocks), exceptions)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    listed = starts[block] + 6 + BLOCK // 8 * width[block]
    high = (data[(listed + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] << 8 * np.arange(4)).sum(axis=1)
    out[block, data[listed + nth]] |= high << width[block]
    return (out + low[:, None]).reshape(-1)[:count].astype("<u4")


class _LibraryEncoder:
    """The tokenizers library's encoder, without special tokens, truncation or padding."""

    def __init__(self, source: str):
        # Spark runs a worker for each core already. The library reads this when it first encodes.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The bytes of each token. In byte-level vocabularies a letter stands for a byte, but not in added tokens.
        self.size = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.size[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.size[i] = len(token.content.encode())

    def texts(self, texts: list[str]) -> Iterator[list[int]]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield encoding.ids

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has.

        The library gets many pieces as one text, since each text costs more than its words. The
        tokens' lengths tell which piece they belong to.
        """
        joined = ["".join(pieces[i:i + JOINED_PIECES]) for i in range(0, len(pieces), JOINED_PIECES)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in self.texts(joined))])
        ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
        after = np.searchsorted(np.cumsum(self.size[ids]), ends) + 1
        return ids, np.diff(after, prepend=0).astype(np.int32)


_workers: dict[int, PieceCache] = {}


def _pages(source: TokenizerFile, end_id: int):
    """Partitions of documents in order to pages of their ids."""
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if source.id not in _workers:
            _workers.clear()
            _workers[source.id] = PieceCache(_LibraryEncoder(source.value))
        cache, part = _workers[source.id], TaskContext.get().partitionId()
        first, held, docs, encoded = 0, 0, [], []

        def page() -> pa.RecordBatch:
            row = {"part": part, "first_id": first, "n_ids": held, "doc_ids": docs,
                   "counts": list(map(len, encoded)), "data": pack(np.concatenate(encoded))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("data", pa.binary())]))

        for batch in batches:
            for rows in row_groups(batch, "text"):
                ids, counts = cache(rows["text"])
                ends = np.cumsum(counts)
                closed = np.split(np.insert(ids, ends, end_id), ends[:-1] + np.arange(1, len(ends)))
                for doc, tokens in zip(rows["doc_id"].to_pylist(), closed, strict=True):
                    docs.append(doc)
                    encoded.append(tokens)
                    held += len(tokens)
                    if held >= PAGE_IDS:
                        yield page()
                        first, held, docs, encoded = first + held, 0, [], []
        if docs:
            yield page()

    return pages


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of documents (doc_id, text), each closed by end_id, to a new table of pages at path.

    Files, pages and documents stand in ascending doc_id order, null ids first; documents of
    equal id are ordered by their text's hash. A null text counts as empty. All rows are
    written, repeated ones too; other columns are not.
    """
    rows = documents.select("doc_id", "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(_pages(TokenizerFile(documents, tokenizer), end_id), PAGE_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages to a row for each document."""
    _workers.clear()  # the memory of an encoder that this worker may still hold
    for batch in batches:
        for row in range(batch.num_rows):
            page = {name: batch[name][row] for name in ("start", "doc_ids", "counts", "data")}
            counts = page["counts"].values.to_numpy()
            ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            data = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
                None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(unpack(page["data"].as_py()))])
            yield pa.RecordBatch.from_arrays([
                page["doc_ids"].values, pa.array(ends[:-1] + page["start"].as_py()), pa.array(counts, pa.int64()), data],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at path: doc_id, the ids before it, its number of ids, and the ids.

    ids holds little-endian unsigned 32-bit integers.
    """
    pages = spark.read.parquet(path)
    # One row for each file part, so this window stays small however long the stream is.
    before = pages.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    placed = pages.join(before, "part").select((F.col("before") + F.col("first_id")).alias("start"),
                                               "doc_ids", "counts", "data")
    return placed.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files and read it back: each document's place and a checksum of its ids."""
    path = work_path(spark, "llm", f"tokens-{uuid4().hex}")
    write_token_files(read_table(spark, root, "documents"), path, default_tokenizer(), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
