"""Words of whole Arrow text columns, found and hashed with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that part words: ASCII white space; and with it all ASCII punctuation and control characters.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Texts are handled in groups of about so many bytes, which bounds the arrays of a task.
GROUP_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
# Spans are hashed in stretches of about so many values, which bounds the arrays beside them.
_STRETCH = 1 << 19


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, 2 * _STRETCH), _powers(pow(_BASE, -1, 1 << 64), 2 * _STRETCH + 1)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair; equal spans hash alike wherever they stand.

    The pairs are in ascending order.
    """
    out, at = np.zeros(len(start), np.uint64), 0
    while at < len(start):
        base = start[at]
        to = int(np.searchsorted(start, base + _STRETCH))
        size = int(end[at:to].max() - base)
        up, down = (_UP, _DOWN) if size <= 2 * _STRETCH else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size + 1))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((values[base:base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
        out[at:to] = (total[end[at:to] - base] - total[start[at:to] - base]) * down[start[at:to] - base]
        at = to
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


class Words(NamedTuple):
    """Words of several texts. Word i is buffer[start[i]:end[i]]; text t has the words first[t] to first[t + 1]."""

    buffer: np.ndarray
    offsets: np.ndarray  # where each text starts in buffer, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray  # a hash of each word


def closed_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each closed by a line end, and where each starts; null counts as empty."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, np.int32)[closed.offset:closed.offset + len(closed) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, parting: np.ndarray) -> Words:
    """The words of each text, parted by the bytes that parting marks; null counts as empty."""
    buffer, offsets = closed_texts(texts)
    inside = np.zeros(len(buffer) + 1, bool)
    inside[1:] = ~parting[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(buffer, offsets, start, end, np.searchsorted(start, offsets), span_hashes(buffer, start, end))


def row_groups(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows whose texts have about GROUP_BYTES together."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + GROUP_BYTES)))
        yield batch.slice(at, to - at)
        at = to
