"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Every word gets a 64-bit hash, so that later steps
count, sort and compare fixed-width numbers instead of text. Nothing here loops
over words or rows in Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03

# Bytes hashed at a time, which bounds the working memory.
PIECE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = [base, pow(base, -1, 1 << 64)]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, base in enumerate(self.bases):
                table = np.full(max(n, 1024), base, np.uint64)
                table[0] = 1
                self.tables[i] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1][:n]


_BYTES, _WORDS = Powers(BYTE_BASE), Powers(WORD_BASE)


@dataclass
class Words:
    """The words of ``len(first) - 1`` texts, in order.

    ``data``: the texts' bytes; ``start``, ``end``: byte positions of each word;
    ``hash``: its 64-bit hash; ``first``: index of each text's first word, and
    the number of words last."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, by differences of one running sum."""
    power, inverse = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """All words of a text column. ``lower`` lower-cases A to Z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    touching = edges[inside[edges] & inside[edges + 1]]  # two texts meet without a space
    starts[touching] = ends[touching] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + PIECE_BYTES, side="right")))
        low, high = start[at], end[upto - 1]
        hashes[at:upto] = hash_spans(data[low:high], start[at:upto] - low, end[at:upto] - low)
        at = upto
    return Words(data, start, end, hashes, np.searchsorted(start, offsets, side="left"))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``size`` words of one text."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    power, inverse = _WORDS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * power[:-1], out=total[1:])
    last = np.repeat(words.first[1:], np.diff(words.first))  # end of the word's text
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix((total[at + size] - total[at]) * inverse[at]), at


def distinct_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct values in order, place of each value among them, place of each
    one's first occurrence), like ``np.unique`` but several times faster: value
    and position are sorted together as one number where both fit."""
    n = len(values)
    bits = max(1, n.bit_length())
    spare = max(0, int(values.max()).bit_length() + bits - 64) if n else 0
    packed = np.sort((values.astype(np.uint64) >> np.uint64(spare)) << np.uint64(bits) | np.arange(n, dtype=np.uint64))
    order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    ordered = values[order]
    if n and spare and (ordered[1:] < ordered[:-1]).any():  # values that differ in their last bits only
        order = np.argsort(values, kind="stable")
        ordered = values[order]
    new = np.ones(n, bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(n, np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, order[new]


def gathered(batches: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20,
             rows: int = 30_000) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``most`` bytes of text and at
    most ``rows`` rows."""
    kept, held, count = [], 0, 0
    for batch in batches:
        step = max(1, min(rows, len(batch) * most // max(1, batch.column(column).nbytes)))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            if kept and (held >= most or count + len(part) > rows):
                yield pa.Table.from_batches(kept)
                kept, held, count = [], 0, 0
            kept.append(part)
            held, count = held + part.column(column).nbytes, count + len(part)
    if kept:
        yield pa.Table.from_batches(kept)
    pa.default_memory_pool().release_unused()  # a task's process lives on after it
