"""Removal of long passages that already stand earlier in a corpus.

Letters are words or bytes. A window is a fixed number of consecutive letters of
one document; a letter goes when any window over it also starts earlier, in a
document with a smaller id or further up in the same one.

Comparing every window with every other needs all equal windows in one place.
Each window picks as its anchor the short run of letters in it with the smallest
fingerprint, so equal windows pick equal anchors. Neighbouring windows with one
anchor travel together as a piece of text, which takes about three letters for
each letter of input instead of a whole window for each. Pieces are dealt by anchor;
every group is then searched exactly, by an index over the suffixes of its pieces.

Within a block of input, identical pieces travel once. So a passage that stands in
a large share of all documents sends a few rows from each task, not one for each
copy. Groups are worked off in portions of bounded size.

Documents are told apart by id; a null id counts as the smallest one. Rows that share an
id but not a text are versions of it: documents of their own, in an order that a fingerprint of
the text decides. Rows that repeat an id and its text are the same document and get the same
result. Null and empty texts have no letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.blocks import (
    Block,
    byte_letters,
    equal_groups,
    find_words,
    mix,
    per_row,
    prefix_hashes,
    span_hashes,
    text_blocks,
    window_hashes,
)
from arrivals_warehouse.llm.storage import stored

#: Bytes of pieces that a task gathers before it sends them on, and that one search takes.
SEND_BYTES = 48 << 20
SEARCH_BYTES = 2 << 20
NO_ID = -(1 << 63)

#: key holds the high bits of the anchor's fingerprint: enough to tell which pieces can't meet.
_PIECE = pa.schema([("key", pa.uint32()), ("doc", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("text", pa.binary())])
_PACKING = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))


@dataclass
class Letters:
    """The letters of a block: its bytes, then fingerprints, byte spans, and each row's first letter."""

    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_letters(block: Block) -> Letters:
    words = find_words(block.data, block.offsets, prefix_hashes(byte_letters(block.data)))
    return Letters(block.data, words.hashes, words.starts, words.ends, words.first)


def plain_bytes(block: Block) -> Letters:
    at = np.arange(len(block.data) + 1)
    return Letters(block.data, byte_letters(block.data), at[:-1], at[1:], block.offsets)


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and how a group of pieces is searched for it.

    find takes the letters of pieces in document order, the number of windows of each
    and the window's length. It gives the first letter of every window that has an equal
    one, and beside it that of the first window of its class.
    """

    letters: Callable[[Block], Letters]
    window: int
    anchor: int
    find: Callable[[Letters, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of width consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def cut_pieces(letters: Letters, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their anchor: its fingerprint, the first window and their number."""
    n = len(letters.values)
    if n < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = window_hashes(letters.values, anchor)
    bits = np.uint64(n.bit_length())
    packed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    at = (lowest(packed, window - anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    room = np.repeat(letters.first[1:], np.diff(letters.first))[: len(at)]
    whole = np.arange(window, window + len(at)) <= room
    edge = ~whole
    edge[0] = True
    edge[1:] |= (at[1:] != at[:-1]) | ~whole[:-1]
    edges = np.flatnonzero(edge)
    sizes = np.diff(np.append(edges, len(at)))
    own = whole[edges]
    return grams[at[edges[own]]], edges[own], sizes[own]


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte spans, which may overlap, as an Arrow array."""
    sizes = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    taken = pa.LargeListViewArray.from_arrays(pa.array(starts), pa.array(sizes), pa.array(data)).flatten()
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), taken.buffers()[1]])


def packed(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _PIECE, options=_PACKING) as out:
        out.write_table(pa.Table.from_batches(batches).combine_chunks())
    return sink.getvalue().to_pybytes()


def send_pieces(batches: Iterator[pa.RecordBatch], repeats: Repeats, groups: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts, packed by group. Those without text are repeats already known."""
    kept, size = defaultdict(list), 0

    def sent() -> Iterator[pa.RecordBatch]:
        for group, parts in sorted(kept.items()):
            yield pa.RecordBatch.from_pydict({"group": pa.array([group], pa.int32()), "pieces": pa.array([packed(parts)], pa.binary())})
        kept.clear()

    for block in text_blocks(map(in_order, batches)):
        letters = repeats.letters(block)
        keys, starts, windows = cut_pieces(letters, repeats.window, repeats.anchor)
        if not len(keys):
            continue
        ends = starts + windows + repeats.window - 1
        rows = np.searchsorted(letters.first, starts, "right") - 1
        docs, versions = (block.rows.column(c).to_numpy()[rows] for c in ("doc", "version"))
        own = starts - letters.first[rows]
        copies, heads = equal_groups(span_hashes(prefix_hashes(letters.values), starts, ends) ^ keys)
        leaders = np.repeat(copies[heads], np.diff(np.append(heads, len(copies))))
        send = np.ones(len(keys), bool)
        send[copies[copies != leaders]] = False
        known = copies[(docs[copies] != docs[leaders]) | (versions[copies] != versions[leaders]) | (own[copies] != own[leaders])]

        place = (keys % np.uint64(groups)).astype(np.int32)
        place[known] = (mix(docs[known].astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
        use = np.concatenate([np.flatnonzero(send), known])
        use = use[np.argsort(place[use], kind="stable")]
        full = send[use]
        data = spans(block.data, letters.starts[starts[use]], np.where(full, letters.ends[ends[use] - 1], letters.starts[starts[use]]))
        table = pa.RecordBatch.from_arrays(
            [pa.array(x[use].astype(kind)) for x, kind in ((keys >> np.uint64(32), np.uint32), (docs, np.int64), (versions, np.int64), (own, np.int32), (windows, np.int32))] + [data],
            schema=_PIECE,
        )
        cuts = np.flatnonzero(np.diff(place[use], prepend=-1))
        for at, to in zip(cuts, np.append(cuts[1:], len(use))):
            kept[int(place[use[at]])].append(table.slice(at, to - at))
        size += table.nbytes
        if size > SEND_BYTES:
            yield from sent()
            size = 0
    yield from sent()


def in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch by ascending document and version."""
    docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
    ascending = (docs[1:] > docs[:-1]) | (docs[1:] == docs[:-1]) & (versions[1:] >= versions[:-1])
    return batch if ascending.all() else batch.take(pa.array(np.lexsort((versions, docs))))


def search_pieces(group: pa.Table, repeats: Repeats) -> pa.Table:
    """The repeated letters of a group's documents, as spans of letters: the start in the upper half of a number, the end in the lower."""
    pieces = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in group.column("pieces").combine_chunks())
    keys, docs, versions, starts, windows = (pieces.column(c).to_numpy() for c in ("key", "doc", "version", "start", "windows"))
    texts = pieces.column("text").combine_chunks()
    full = pc.binary_length(texts).to_numpy() > 0
    known = np.flatnonzero(~full)
    found = [(docs[known], versions[known], starts[known], starts[known] + windows[known] + repeats.window - 1)]
    shared = np.flatnonzero(full)
    shared = np.sort(shared[equal_groups(keys[shared].astype(np.uint64))[0]])
    portions = 1 + int(pc.sum(pc.binary_length(texts.take(pa.array(shared)))).as_py() or 0) // SEARCH_BYTES
    portion = mix(keys[shared].astype(np.uint64)) % np.uint64(portions)
    for k in range(portions):
        own = shared[portion == k]
        if len(own):
            own = own[np.lexsort((starts[own], versions[own], docs[own]))]
            found.append(search_portion(texts.take(pa.array(own)), docs[own], versions[own], starts[own], windows[own], repeats))
    doc, version, start, end = (np.concatenate(x) for x in zip(*found))
    return pa.table({"doc": doc.astype(np.int64), "version": version.astype(np.int64), "span": start.astype(np.int64) << 32 | end.astype(np.int64)})


def may_meet(letters: Letters, pieces: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Those of the given pieces that can share a window with another of them.

    A window reaches from its anchor at least half of its other letters to one side. So two pieces that
    share one have these letters in common before their anchors or after them; most that merely share an anchor have neither.
    """
    first, last, reach = letters.first[pieces], letters.first[pieces + 1], -(-(window - anchor) // 2)
    at = first + window_hashes(letters.values, anchor)[first[:, None] + np.arange(window - anchor + 1)].argmin(axis=1)
    prefix = prefix_hashes(letters.values)
    found = np.zeros(len(pieces), bool)
    for starts, ends in ((at - reach, at + anchor), (at, at + anchor + reach)):
        inside = np.flatnonzero((starts >= first) & (ends <= last))
        found[inside[equal_groups(span_hashes(prefix, starts[inside], ends[inside]))[0]]] = True
    return pieces[found]


def piece_letters(texts: pa.Array, repeats: Repeats) -> Letters:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return repeats.letters(Block(None, data, offsets.astype(np.int64) - offsets[0]))


def search_portion(
    texts: pa.Array, docs: np.ndarray, versions: np.ndarray, starts: np.ndarray, windows: np.ndarray, repeats: Repeats
) -> tuple[np.ndarray, ...]:
    """The repeated spans of pieces in document order. Whole copies of a piece are repeats; only the first of them is searched."""
    letters = piece_letters(texts, repeats)
    copies, heads = equal_groups(span_hashes(prefix_hashes(letters.values), letters.first[:-1], letters.first[1:]))
    leaders = np.repeat(copies[heads], np.diff(np.append(heads, len(copies))))
    own = np.ones(len(texts), bool)
    own[copies[copies != leaders]] = False
    known = copies[(docs[copies] != docs[leaders]) | (versions[copies] != versions[leaders]) | (starts[copies] != starts[leaders])]
    whole = docs[known], versions[known], starts[known], starts[known] + windows[known] + repeats.window - 1
    left = may_meet(letters, np.flatnonzero(own), repeats.window, repeats.anchor)
    if not len(left):
        return whole
    letters = piece_letters(texts.take(pa.array(left)), repeats)
    docs, versions, starts, windows = docs[left], versions[left], starts[left], windows[left]
    at, leader = repeats.find(letters, windows, repeats.window)
    piece, first = (np.searchsorted(letters.first, x, "right") - 1 for x in (at, leader))
    place, other = starts[piece] + at - letters.first[piece], starts[first] + leader - letters.first[first]
    later = (docs[piece] != docs[first]) | (versions[piece] != versions[first]) | (place != other)
    at, piece, place = at[later], piece[later], place[later]
    if not len(at):
        return whole
    order = np.argsort(at)
    at, piece, place = at[order], piece[order], place[order]
    head = np.ones(len(at), bool)
    head[1:] = (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1])
    heads = np.flatnonzero(head)
    lasts = np.append(heads[1:], len(at)) - 1
    found = docs[piece[heads]], versions[piece[heads]], place[heads], place[lasts] + repeats.window
    return tuple(np.concatenate(x) for x in zip(whole, found))


def versioned(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Each row's id and text with doc, the id or its stand-in, and version: 0 unless the id is repeated.

    Only repeated ids are kept for the join; usually there are none.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text).alias("text"))
    repeated = stored(rows.groupBy("doc").agg(F.count("*").alias("rows")).where("rows > 1").select("doc", F.lit(True).alias("repeated")), "repeated-ids")
    version = F.when(F.col("repeated"), F.xxhash64("text")).otherwise(0).alias("version")
    return rows.join(repeated, "doc", "left").select("id", "doc", version, "text")


def repeated_spans(texts: DataFrame, repeats: Repeats) -> DataFrame:
    """Spans (doc, version, span) of letters to remove; spans of one document may overlap."""
    groups = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = texts.select("doc", "version", "text").mapInArrow(lambda batches: send_pieces(batches, repeats, groups), "group int, pieces binary")
    return pieces.groupBy("group").applyInArrow(lambda group: search_pieces(group, repeats), "doc long, version long, span long")


def with_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Each document's id and text with the spans found in it."""
    by_doc = found.groupBy("doc", "version").agg(F.collect_list("span").alias("spans"))
    return texts.join(by_doc, ["doc", "version"], "left").select("id", "text", "spans")


def removed_letters(block: Block, letters: Letters) -> np.ndarray:
    """Which letters the spans column of a block covers."""
    lists = block.rows.column("spans")
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy()
    base = np.repeat(letters.first[:-1], sizes)
    starts, ends = base + (flat >> 32), base + (flat & 0xFFFFFFFF)
    n = len(letters.values)
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def remaining(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept bytes of each row."""
    ends = np.zeros(len(offsets), np.int64)
    np.cumsum(per_row(keep, offsets), out=ends[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[keep])])

