"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

The functions here run inside ``mapInArrow`` tasks.  A text column arrives as
one byte buffer with row offsets; words are found and hashed for the whole
buffer, so no Python code runs per word.  Nulls are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time; the arrays take about 60 bytes for each.
SLICE_BYTES = 2 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*kept: range | int) -> np.ndarray:
    """Table of 256 booleans, true for the given bytes."""
    table = np.zeros(256, bool)
    for part in kept:
        table[list(part) if isinstance(part, range) else part] = True
    return table


#: Anything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~byte_class(0x20, range(0x09, 0x0E))
#: Digits, ASCII letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
#: Maps A-Z to a-z and leaves every other byte.
LOWERED = np.arange(256, dtype=np.uint8) + 32 * byte_class(range(0x41, 0x5B)).astype(np.uint8)


class Words(NamedTuple):
    """Words of a slice of rows: byte spans, and each row's first word (one more at the end)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more offset at the end)."""
    packed = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, in_word: np.ndarray, lower: bool = False) -> Words:
    """Runs of ``in_word`` bytes in each text; no word crosses from one row to the next."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWERED[data]
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def _run_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial of each run ``start:end`` of values in an odd base, modulo 2**64."""
    n = len(values)
    up = np.full(n, base, np.uint64)
    down = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * np.cumprod(up, dtype=np.uint64), out=total[1:], dtype=np.uint64)
    return (total[end] - total[start]) * np.cumprod(down, dtype=np.uint64)[start]


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start:end``, one range after the other."""
    length = end - start
    return np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte span: the sum over its bytes of a random factor for the byte times one for its place."""
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum()))
    byte = data[place + np.repeat(start - first, length)]
    place -= np.repeat(first, length)
    letters = mixed(np.arange(256) + 1000 * seed + 17)
    places = mixed(np.arange(int(length.max(initial=0))) + ((seed + 1) << 40))
    total = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(letters[byte] * places[place], out=total[1:])
    return mixed(total[first + length] - total[first] + length.astype(np.uint64))


def window_hashes(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` consecutive words within one row."""
    starts = np.arange(max(0, len(word) - size + 1))
    row_end = np.repeat(first[1:], np.diff(first))[: len(starts)]
    starts = starts[starts + size <= row_end]
    return starts, mixed(_run_sums(word, starts, starts + size, 0x5851F42D4C957F2D))


def sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables of the rows with equal keys, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns]) if batch.num_rows else []
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            if held and any(held[0].column(key)[0] != batch.column(key)[a] for key in keys):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
