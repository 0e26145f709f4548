"""Removal of repeated byte passages by suffix arrays built with induced sorting.

The texts of a group of pieces form one shard. Its suffixes are classified by whether
they sort before or after their right neighbour. Only the leftmost of each run of
smaller ones are sorted themselves, by names that are paired recursively; the order of
all others follows from theirs in two linear passes over the buckets of first bytes.
The length of the prefix that a suffix shares with the one before it in the array is
computed in text order, where it falls by one from suffix to suffix, except at
a few places where bytes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrivals_warehouse.llm.blocks import per_row, text_blocks
from arrivals_warehouse.llm.repeats import Letters, Repeats, plain_bytes, remaining, removed_letters, repeated_spans, versioned, with_spans

_END, _SEPARATOR, _SHIFT, _PAD = 0, 1, 2, 0xFF


def by_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The order by two columns; small numbers are packed into one for a faster sort."""
    if not first.any():
        return np.argsort(second)
    bits, place = int(max(first.max(), second.max())).bit_length(), len(first).bit_length()
    if 2 * bits + place > 63:
        return np.lexsort((second, first))
    both = ((first.astype(np.int64) << bits | second.astype(np.int64)) << place) | np.arange(len(first))
    both.sort()
    return both & ((1 << place) - 1)


def refined(rank: np.ndarray, own: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Split the equal ranks of the entries own by keys; a rank is the number of smaller entries."""
    order = by_pair(rank[own], keys)
    old, key = rank[own][order], keys[order]
    place = np.arange(len(order))
    new_rank, new_key = np.ones(len(order), bool), np.ones(len(order), bool)
    new_rank[1:] = old[1:] != old[:-1]
    new_key[1:] = new_rank[1:] | (key[1:] != key[:-1])
    out = rank.copy()
    out[own[order]] = old + np.maximum.accumulate(np.where(new_key, place, 0)) - np.maximum.accumulate(np.where(new_rank, place, 0))
    return out


def tied(rank: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def sort_leftmost(text: np.ndarray, lms: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes that start at lms, right for their first depth bytes.

    Each suffix gets the name of its stretch up to the next of them; names are then
    sorted in pairs, pairs of pairs and so on until they reach the depth.
    """
    n = len(lms)
    ends = np.append(lms[1:], lms[-1]) + 1
    padded = np.append(text, np.full(8, _PAD, np.uint8))
    rank, reach, own = np.zeros(n, np.int64), 0, np.arange(n)
    while len(own):
        keys = np.zeros(len(own), np.uint64)
        for k in range(reach, reach + 8):
            at = lms[own] + k
            keys = (keys << np.uint64(8)) | np.where(at < ends[own], padded[np.minimum(at, len(text))], _PAD).astype(np.uint64)
        rank, reach = refined(rank, own, keys), reach + 8
        long = np.zeros(n, bool)
        long[rank[ends - lms > reach]] = True
        own = np.flatnonzero(long[rank])
    step = 1
    while step * 2 <= 2 * depth and len(own := tied(rank)):
        following = np.append(rank + 1, np.zeros(step, np.int64))[own + step]
        rank, step = refined(rank, own, following), step * 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of text in ascending order of their first depth bytes; text ends with its one smallest byte."""
    n = len(text)
    turns = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.append(np.repeat(text[turns + 1] > text[turns], np.diff(turns, prepend=-1)), True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    lms = lms[sort_leftmost(text, lms, depth)]
    sizes = np.bincount(text, minlength=256)
    tails = np.cumsum(sizes)
    heads = tails - sizes
    out = np.zeros(n, np.int64)

    def induce(found: np.ndarray, kind: bool, to: np.ndarray, sign: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            letters = text[before]
            order = np.argsort(letters, kind="stable")
            counts = np.bincount(letters, minlength=256)
            rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
            out[to[letters[order]] + sign * rank] = before[order]
            to += sign * counts

    cuts = np.searchsorted(text[lms], np.arange(257))
    used = np.flatnonzero(sizes)
    front = heads.copy()
    for c in used:
        at = heads[c]
        while at < front[c]:
            at, to = front[c], slice(at, front[c])
            induce(out[to].copy(), False, front, 1)
        induce(lms[cuts[c] : cuts[c + 1]], False, front, 1)
    back = tails - 1
    out[0] = n - 1
    back[_END] -= 1
    for c in used[::-1]:
        at = tails[c] - 1
        while at > back[c]:
            at, found = back[c], out[back[c] + 1 : at + 1][::-1].copy()
            induce(found, True, back, -1)
        induce(out[heads[c] : front[c]][::-1].copy(), True, back, -1)
    return out


def shared_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in text order, the bytes it shares with its forerunner in the array.

    Counts are right up to most, and up to the next of starts.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    irreducible = np.ones(len(text), bool)
    irreducible[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (text[:-1] != text[before[:-1]])
    irreducible[starts] = True
    places = np.flatnonzero(irreducible)
    lengths = np.zeros(len(places), np.int64)
    padded = np.append(text, np.zeros(most + 16, np.uint8))
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    own, reach = np.flatnonzero(before[places] >= 0), 0
    while len(own) and reach < most:
        a, b = places[own] + reach, before[places[own]] + reach
        unlike = eights[a] ^ eights[b]
        differ = unlike != 0
        low = unlike[differ]
        lengths[own[differ]] = reach + (np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1)) >> 3).astype(np.int64)
        own, reach = own[~differ], reach + 8
        lengths[own] = reach
    sizes = np.diff(np.append(places, len(text)))
    return np.repeat(lengths + places, sizes) - np.arange(len(text))


def equal_windows(letters: Letters, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that have an equal one, each with the first window of its class."""
    data, first, rows = letters.data, letters.first, len(windows)
    sizes = np.diff(first)
    text = np.full(len(data) + rows + 1, _SEPARATOR, np.uint8)
    text[-1] = _END
    places = np.arange(len(data)) + np.repeat(np.arange(rows), sizes)
    text[places] = data + np.uint8(_SHIFT)
    starts = first[:-1] + np.arange(rows)
    order = suffix_array(text, width)
    common = shared_prefixes(text, order, starts, int(sizes.max()) + 1)
    number = np.cumsum(common[order] < width)
    whole = np.zeros(len(text) + 1, np.int64)
    whole[starts] += 1
    whole[starts + windows] -= 1
    valid = np.cumsum(whole)[:-1][order] > 0
    order, number = order[valid], number[valid]
    head = np.ones(len(order), bool)
    head[1:] = number[1:] != number[:-1]
    heads = np.flatnonzero(head)
    counts = np.diff(np.append(heads, len(order)))
    leaders = np.repeat(np.minimum.reduceat(order, heads), counts)
    several = np.repeat(counts > 1, counts)
    back = np.zeros(len(text), np.int64)
    back[places] = np.arange(len(data))
    return back[order[several]], back[leaders[several]]


def remove_repeated_bytes(documents: DataFrame, window: int = 100, anchor: int = 16, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the byte passages that already stand earlier in the corpus.

    Texts count as UTF-8. Every byte goes that lies in a run of window bytes found earlier
    too. Returns the id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes; a cut can fall inside a character, so they stay binary. anchor is the number of
    bytes by which passages are dealt to tasks; it changes the speed, not the result.
    """
    repeats = Repeats(plain_bytes, window, min(anchor, window), equal_windows)
    texts = versioned(documents, id_column, text)
    spans = repeated_spans(texts, repeats)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            gone = removed_letters(block, plain_bytes(block))
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            inner = block.offsets[block.offsets < len(gone)]
            head[inner] = gone[inner]
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("id"),
                    pa.array(np.diff(block.offsets)),
                    pa.array(per_row(gone, block.offsets)),
                    pa.array(per_row(head, block.offsets)),
                    remaining(block.data, block.offsets, ~gone).cast(pa.binary()),
                ],
                names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = documents.select(id_column).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return with_spans(texts, spans).mapInArrow(cut, schema.add("kept", "binary"))
