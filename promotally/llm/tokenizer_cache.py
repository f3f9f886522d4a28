"""Encoding of whole texts through a cache of the pieces between single spaces or line ends.

Byte-level tokenizers with the usual split pattern attach a space to the word behind it, so a text
can be cut in front of every space or line end that stands alone between visible characters, and
every piece has the same ids wherever it stands. Most pieces recur, so only the new ones are
encoded. Pieces are told apart by a 64-bit hash and kept in arrays, some 30 bytes each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from promotally.llm.words import SPACE, closed_texts, span_hashes

# Pieces held at once by a Python worker; of a full cache only those in use stay.
CACHED_PIECES = 1_000_000
BREAKS = np.isin(np.arange(256), [ord(" "), ord("\n")])


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenizerFile:
    """A tokenizer file's text in a broadcast variable; its size is the vocabulary's."""

    def __init__(self, df: DataFrame, path: str):
        with open(path, encoding="utf-8") as file:
            self._shared = df.sparkSession.sparkContext.broadcast(file.read())
        self.id = hash((path, os.path.getmtime(path)))

    @property
    def value(self) -> str:
        return self._shared.value


class Encoder(Protocol):
    def texts(self, texts: list[str]) -> Iterable[list[int]]:
        """The ids of each text."""

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has. Their ids are the same if they are joined."""


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from first on, count of them, for each pair in turn."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _odd_space(letter: str) -> bool:
    """White space that the cuts, which look at single bytes, take for a visible character."""
    return letter.isspace() and letter not in " \t\n\v\f\r"


class PieceCache:
    """Ids of texts by an encoder that sees every different piece once."""

    def __init__(self, encoder: Encoder, limit: int = CACHED_PIECES):
        self.encoder, self.limit = encoder, limit
        # Sorted hashes of the known pieces, and where each one's ids stand; a count of -1 marks one with odd edges.
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all other pieces."""
        self.keys, first, self.count = self.keys[kept], self.first[kept], self.count[kept]
        size = np.maximum(self.count, 0)
        self.ids, self.first = self.ids[ranges(first, size)], np.cumsum(size, dtype=np.int64) - size

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Cache new pieces, whose hashes are sorted."""
        count, found = np.zeros(len(pieces), np.int32), [np.zeros(0, np.uint32)]
        joined, alone = [], []
        for i, p in enumerate(pieces):
            if p and (_odd_space(p[-1]) or p[0] in " \n" and _odd_space(p[1:2])):
                count[i] = -1
            elif p and p[0] in " \n" and not p[1:2].isspace() and not p[-1].isspace():
                joined.append(i)
            else:  # the start or the end of a text
                alone.append(i)
        ids, count[joined] = self.encoder.pieces([pieces[i] for i in joined])
        found.append(ids)
        for i, of_text in zip(alone, self.encoder.texts([pieces[i] for i in alone]), strict=True):
            count[i] = len(of_text)
            found.append(np.array(of_text, np.uint32))
        order, size = np.array(joined + alone, np.int64), np.maximum(count, 0)
        first = np.zeros(len(pieces), np.int64)
        first[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        self.ids = np.concatenate([self.ids, *found])
        keys = np.concatenate([self.keys, keys])
        by_key = np.argsort(keys, kind="stable")
        self.keys = keys[by_key]
        self.first, self.count = np.concatenate([self.first, first])[by_key], np.concatenate([self.count, count])[by_key]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has; a null or empty text has none."""
        buffer, offsets = closed_texts(texts)
        space, starts = SPACE[buffer], np.zeros(len(buffer) + 1, bool)
        starts[1:-2] = BREAKS[buffer[1:-1]] & ~space[:-2] & ~space[2:]
        starts[offsets] = True
        start = np.flatnonzero(starts)
        first = np.searchsorted(start, offsets)
        end = start[1:].copy()
        end[first[1:] - 1] -= 1  # the line end that closes each text
        start = start[:-1]
        keys, at, of = np.unique(span_hashes(buffer, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[place] == keys
        known &= place < len(self.keys)
        if len(self.keys) + np.count_nonzero(~known) > self.limit:
            self._keep(place[known])
        if not known.all():
            new = at[~known]
            self._learn(keys[~known], [buffer[a:b].tobytes().decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
            place = np.searchsorted(self.keys, keys)
        place = place[of]
        count = self.count[place]
        odd = np.unique(np.searchsorted(first, np.flatnonzero(count < 0), "right") - 1)
        count = np.maximum(count, 0)
        ids = self.ids[ranges(self.first[place], count)]
        total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[first]
        if not len(odd):
            return ids, np.diff(total)
        parts = np.split(ids, total[1:-1])
        for i, whole in zip(odd.tolist(), self.encoder.texts(pc.take(texts, pa.array(odd)).to_pylist()), strict=True):
            parts[i] = np.array(whole, np.uint32)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Arrow lists of 32-bit ids."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids.view(np.int32)))
