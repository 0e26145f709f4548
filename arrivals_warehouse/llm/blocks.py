"""Vectorised reading of text columns inside Spark tasks.

A block is a run of rows whose texts lie next to each other in one byte buffer;
words, lines and windows are found with array operations over the whole buffer
instead of a loop over rows. Blocks are cut by size, so a task's memory depends on the block
limit and on the longest single text, not on the number of rows.

Fingerprints are 64-bit polynomial hashes finished with a bit mixer. Null texts
read as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: The characters that end a word: space and the five ASCII controls from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_LOWER_LETTERS = _LETTERS.copy()
_LOWER_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept for the next block."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
            for base in (_BASE, _BASE_INVERSE)
        ]
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Rows of a record batch with the bytes of one text column.

    offsets has one entry more than there are rows; row i owns data[offsets[i]:offsets[i + 1]].
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a block: byte spans, fingerprints and, for each row, its first word's number."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches into blocks of at most limit text bytes, or a single longer row."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


def byte_letters(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit letter for every byte; with lower, A-Z count as a-z."""
    return (_LOWER_LETTERS if lower else _LETTERS)[data]


def prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """Running sums from which span_hashes takes the fingerprint of any span of letters."""
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * powers(len(letters))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of spans; equal letters give equal fingerprints wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, between: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are none of those between words, by default white space; never across rows."""
    inside = ~between[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of size consecutive letters (64-bit each), by doubling."""
    at, reach, factor = letters, 1, int(_BASE)
    total, have = np.zeros(len(letters) + 1, np.uint64), 0
    while size:
        if size & 1:
            n = max(len(letters) + 1 - have - reach, 0)
            total = total[:n] * np.uint64(factor) + at[have : have + n]
            have += reach
        size >>= 1
        if size:
            at = at[: max(len(at) - reach, 0)] * np.uint64(factor) + at[reach:]
            reach, factor = reach * 2, factor * factor % (1 << 64)
    return mix(total)


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur more than once: their indices, grouped by key and ascending within it,
    and the place where each group begins."""
    if len(keys) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.uint64(int(len(keys) - 1).bit_length())
    packed = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    same = (packed[1:] >> bits) == (packed[:-1] >> bits)
    some = np.zeros(len(keys), bool)
    some[1:] |= same
    some[:-1] |= same
    found = np.sort((packed[some] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    found = found[np.argsort(keys[found], kind="stable")]
    own = keys[found]
    first = np.ones(len(own), bool)
    first[1:] = own[1:] != own[:-1]
    sizes = np.diff(np.append(np.flatnonzero(first), len(own)))
    several = np.repeat(sizes > 1, sizes)
    return found[several], np.flatnonzero(first[several])


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of the given width that begins at one of starts."""
    opened = np.bincount(starts, minlength=n + 1)
    closed = np.bincount(np.minimum(starts + width, n), minlength=n + 1)
    return np.cumsum(opened - closed)[:n] > 0


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values over the spans first[i]:first[i + 1]."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])
