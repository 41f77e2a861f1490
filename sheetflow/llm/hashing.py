"""Vectorized hashes of the words and word shingles of whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time; a longer text is one slice of its own.
SLICE_BYTES = 4 << 20
#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Each value once, in order; for millions of integers much faster than ``np.unique``, which hashes them."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and the last ends. Null: empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part has about ``size`` bytes of text at most."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


class Words:
    """The words of a text column: byte spans, 64-bit hashes and the first word of each text.

    ``folded`` may name another byte to take for each byte, such as small letters for capitals.
    """

    def __init__(self, texts: pa.Array, folded: np.ndarray | None = None):
        self.data, self.rows = text_bytes(texts)
        if folded is not None:
            self.data = folded[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edge = self.rows[:-1][np.diff(self.rows) > 0]  # texts follow each other without a gap
        begins[edge] |= inside[1:-1][edge]
        ends[edge[1:] - 1] |= inside[1:-1][edge[1:] - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.rows)  # by text, and one more

    @cached_property
    def hashes(self) -> np.ndarray:
        n = len(self.data)
        powers = np.cumprod(np.full(n, BASE, np.uint64)) if n else np.zeros(0, np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        back = np.ones(n + 1, np.uint64)
        np.cumprod(np.full(n, INVERSE, np.uint64), out=back[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each text's begin (and the last end).

        A text of fewer words, but at least one, has one shingle of all its words.
        """
        counts = np.diff(self.first)
        each = np.where(counts, np.maximum(counts - size + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(each)])
        text = np.repeat(np.arange(len(counts)), each)
        at = np.arange(bounds[-1]) - bounds[text] + self.first[text]
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * BASE + np.where(at + k < self.first[text + 1], padded[at + k], np.uint64(k + 1))
        return mixed(total), bounds
