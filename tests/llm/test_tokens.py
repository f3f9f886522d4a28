"""Token ids, their files and the texts decoded from them, against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from promotally.llm import bpe, token_files
from promotally.llm.tokenizer_cache import default_tokenizer

PARTS = [" ", "  ", "\n", "\t", "\x1c", "\u3000", "\xa0", "a", "the", "ing", "é", "ß", "'s", "'ll", "12", "½", "!!", ".",
         "<|endoftext|>", "<|", "日本", "\u200d", "😀", "A", "\x00", "aaaa", "\r\n"]
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def _documents(spark):
    """Made-up texts: nulls, empty and very long ones, odd white space, and a repeated row."""
    rng = random.Random(5)
    texts = [None, "", "word " * 40_000, "a" * 3_000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(2_000)]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return rows + [rows[9]], spark.createDataFrame(rows + [rows[9]], SCHEMA).repartition(3)


def test_encoding_equals_the_library_and_decodes_to_the_same_text(spark, library):
    rows, documents = _documents(spark)
    found = bpe.decode_ids(bpe.encode_texts(documents, default_tokenizer()), default_tokenizer()).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_files_give_back_every_document_in_order(spark, library, scratch):
    rows, documents = _documents(spark)
    token_files.write_token_files(documents, f"{scratch}/tokens", default_tokenizer(), end_id=2)
    found = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    texts, start = {r[0]: r[1] for r in rows}, 0
    for r in found:
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32])
@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5_000])
def test_pages_round_trip(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype("<u4")
    ids[3:5] = 2**32 - 1  # outliers
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_texts(empty, default_tokenizer()).count() == 0
    token_files.write_token_files(empty, f"{scratch}/none", default_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
