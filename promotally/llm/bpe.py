"""Byte-pair encoding by speculation and verification, and decoding.

Greedy longest match proposes the tokens of a word. The proposal is the true encoding exactly
when no merge would join bytes across any border between two neighbouring tokens, which is
tested for all borders of many words at once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promotally.llm.storage import read_table
from promotally.llm.tokenizer_cache import PieceCache, TokenizerFile, default_tokenizer, id_lists
from promotally.llm.words import row_groups

# How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from
    U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Merger:
    """Encoder and decoder for the tokenizer file with the given JSON text."""

    def __init__(self, source: str):
        file = json.loads(source)
        letters = byte_letters()
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.token = [b""] * size
        for text, i in vocabulary.items():
            self.token[i] = text.encode() if text in self.special else bytes(map(letters.__getitem__, text))
        for text, i in self.special.items():
            self.token[i] = text.encode()
        self.size = np.fromiter(map(len, self.token), np.int64, size)
        self.begin, self.joined = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(self.token), np.uint8)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.made = made
        # The two halves of each token and the rank of the merge that makes it; single bytes have rank -1.
        self.left, self.right, self.rank = np.arange(size), np.arange(size), np.full(size, -1)
        self.left[made], self.right[made], self.rank[made] = left, right, np.arange(len(pairs))
        order = np.argsort(left * size + right)
        self.pair_keys, self.pair_ranks = (left * size + right)[order], order

        self.single = np.zeros(256, np.int64)
        for i, word in enumerate(self.token):
            if len(word) == 1:
                self.single[word[0]] = i
        # A token is proposed only if its own bytes merge to it.
        sound = np.ones(size, bool)
        sound[made] = self.untouched(left, right, self.rank[made])
        self.proposed = ahocorasick.Automaton()
        for i, word in enumerate(self.token):
            if word and sound[i] and i not in self.special.values():
                self.proposed.add_word(word.decode("latin-1"), i)
        self.proposed.make_automaton()

    def untouched(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | int) -> np.ndarray:
        """Whether no merge of a rank under below joins bytes across the border of tokens a and b.

        The merges that made both tokens are undone from the last on. At each point the two
        parts at the border stood side by side until the merge undone before, so a merge of
        them that ranks first would have come first. Of equal ranks the leftmost merges first.
        """
        a, b = a.copy(), b.copy()
        below = np.broadcast_to(np.asarray(below, np.int64), a.shape).copy()
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            joined = self.ranks(x, y) < below[open_]
            fine[open_[joined]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            undo_a = x_rank > y_rank
            a[open_] = np.where(undo_a, self.right[x], x)
            b[open_] = np.where(undo_a, y, self.left[y])
            # A merge further left comes first among equals, and the border's before one on its right.
            below[open_] = np.where(undo_a, x_rank, y_rank + 1)
            open_ = open_[~joined & (np.maximum(x_rank, y_rank) >= 0)]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Tokens by longest match from the left; every single byte is a token."""
        return [token for _, token in self.proposed.iter_long(word.decode("latin-1"))]

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of tokens a and b; the number of all merges if there is none."""
        keys = a * len(self.token) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.pair_keys))

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Tokens by merging the pair of the lowest rank, leftmost first, until no pair merges.

        All words take their next merge together; a word leaves when it has none.
        """
        out: list[list[int]] = [[]] * len(words)
        sizes, none = np.fromiter(map(len, words), np.int64, len(words)), len(self.pair_keys)
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        names = np.arange(len(words))
        word = np.repeat(names, sizes)
        # rank[i] is that of ids[i] with ids[i + 1], none at the end of a word.
        rank = np.append(np.where(word[1:] == word[:-1], self.ranks(ids[:-1], ids[1:]), none), none)
        while len(names):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(rank, starts)
            if (over := lowest == none).any():
                for name, at, size in zip(names[over].tolist(), starts[over].tolist(), sizes[over].tolist(), strict=True):
                    out[name] = ids[at:at + size].tolist()
                stay = np.repeat(~over, sizes)
                ids, rank, names, sizes, lowest = ids[stay], rank[stay], names[~over], sizes[~over], lowest[~over]
                continue
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of pairs that overlap, as in three equal tokens, every other one merges.
            run = np.cumsum(np.append(True, np.diff(at) != 1)) - 1
            first = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
            ids[at] = self.made[rank[at]]
            last = np.append(np.cumsum(sizes) - 1, -1)
            owner = np.searchsorted(last[:-1], at)
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ended = at + 1 == last[owner]
            ids, rank = ids[keep], rank[keep]
            at -= np.arange(len(at))  # where the merged tokens stand now
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            starts = np.cumsum(sizes) - sizes
            right = at[~ended]
            rank[at[ended]] = none
            rank[right] = self.ranks(ids[right], ids[right + 1])
            left = at[at > starts[owner]]
            rank[left - 1] = self.ranks(ids[left - 1], ids[left])
        return out

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, sizes.sum())
        word = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word[1:] == word[:-1])
        borders, back = np.unique(flat[inner] * len(self.token) + flat[inner + 1], return_inverse=True)
        fine = self.untouched(borders // len(self.token), borders % len(self.token), len(self.pair_keys))
        failed = np.unique(word[inner[~fine[back]]]).tolist()
        for at, ids in zip(failed, self.merged([words[i] for i in failed]), strict=True):
            proposed[at] = ids
        return proposed

    def _parts(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of special tokens written out in it."""
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [*WORDS.findall(text[at:found.start()]), self.special[found[0]]]
            at = found.end()
        return out + WORDS.findall(text[at:])

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        parts = list(map(self._parts, texts))
        words = list({w for p in parts for w in p if isinstance(w, str)})
        ids = dict(zip(words, self.encode_words([w.encode() for w in words]), strict=True))
        for p in parts:
            yield ids[p[0]] if len(p) == 1 and p[0] in ids else [i for w in p for i in (ids[w] if isinstance(w, str) else [w])]

    texts = encode

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        found = list(self.encode(pieces))
        return (np.fromiter((i for ids in found for i in ids), np.uint32), np.fromiter(map(len, found), np.int32, len(found)))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids[ends[0]:ends[1]] and so on; bytes that are no UTF-8 become replacement characters."""
        size = self.size[ids]
        stop = np.concatenate([[0], np.cumsum(size)])
        # Each byte's place in the joined tokens: its token's start and its own place in the token.
        data = self.joined[np.repeat(self.begin[ids] - stop[:-1], size) + np.arange(stop[-1])].tobytes()
        cuts = stop[ends].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])]


_workers: dict[int, tuple[Merger, PieceCache]] = {}


def _merger(source) -> tuple[Merger, PieceCache]:
    """The merger of a broadcast tokenizer file and its cache, made once in each Python worker."""
    if source.id not in _workers:
        _workers.clear()
        merger = Merger(source.value)
        _workers[source.id] = merger, PieceCache(merger)
    return _workers[source.id]


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """df with the token ids of its texts; a null or empty text has an empty list.

    All other columns and all rows are kept, repeated ones too. A column named ids is replaced.
    """
    source, schema = TokenizerFile(df, tokenizer), _with(df, ids, T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = _merger(source)
        for batch in batches:
            for rows in row_groups(batch, text):
                yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in schema.fields[:-1]),
                                                  id_lists(*cache(rows[text]))], names=schema.names)

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """df with the text of its token ids; null ids give a null text.

    All other columns and all rows are kept. A column named text is replaced.
    """
    source, schema = TokenizerFile(df, tokenizer), _with(df, text, T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, _ = _merger(source)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes = pc.fill_null(pc.list_value_length(part[ids]), 0).to_numpy(zero_copy_only=False)
                texts = pa.array(merger.decode(part[ids].flatten().to_numpy(zero_copy_only=False),
                                               np.concatenate([[0], np.cumsum(sizes)])), pa.string())
                texts = pc.if_else(part[ids].is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in schema.fields[:-1]), texts],
                                                 names=schema.names)

    return df.mapInArrow(decode, schema)


def text_round_trip(spark, root: str) -> DataFrame:
    """Encode and decode every document: the number of its ids, and digests of ids and decoded text."""
    tokenizer = default_tokenizer()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
