"""Byte-level BPE encoding and decoding with overlapping chunks.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised by itself,
from wherever it happens to start. A split pattern looks only ahead, so two chunks that
agree on one boundary in their overlap agree on all that follow: there they are
stitched. The pieces between stitches are encoded one by one, and decoding joins the
bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

#: Splits text into words with their leading space, numbers, punctuation and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 16_384, 512


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def boundaries(text: str, start: int, stop: int, pattern: regex.Pattern) -> list[int]:
    """Where the matches of a chunk begin. Those that touch its end may be cut short, so the last two are left out."""
    return [m.start() for m in pattern.finditer(text, start, stop)][: None if stop == len(text) else -2]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP, pattern: str = PATTERN) -> Iterator[str]:
    """Cut a text at boundaries of the split pattern, into pieces of about a chunk.

    If two chunks agree nowhere in their overlap, as in a very long run of one kind of
    character, the first of them is read on until they do or the text ends.
    """
    if len(text) <= chunk + overlap:
        yield text
        return
    compiled = regex.compile(pattern)
    begin, known, reach = 0, boundaries(text, 0, chunk + overlap, compiled), chunk + overlap
    start = chunk
    while start < len(text):
        stop = min(start + chunk + overlap, len(text))
        following = boundaries(text, start, stop, compiled)
        # White space at the end of a piece would be split otherwise than before the next word.
        common = set(following).intersection(b for b in known if b > start and not text[b - 1].isspace())
        if common:
            cut = min(common)
            yield text[begin:cut]
            begin, known, reach, start = cut, [b for b in following if b >= cut], stop, start + chunk
        elif reach == len(text):
            break
        else:
            # Read on from the last sure boundary, each time twice as far, so a long run is read about twice in all.
            last = known.pop() if known else begin
            reach = min(reach + max(chunk, reach - last), len(text))
            known += boundaries(text, last, reach, compiled) or [last]
            start = max(start, reach - overlap) if reach < len(text) else start
    yield text[begin:]


def encode_texts(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts with the content of a rank file, without special tokens.

    Returns the id and ids, the token numbers. Null and empty texts have none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks)
        for batch in small_batches(batches, text):
            ids = [np.concatenate([own.encode_to_numpy(p, disallowed_special=()) for p in pieces(t or "")]) for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), tokens], names=[id_column, "ids"])

    return documents.select(id_column, text).mapInArrow(encode, documents.select(id_column).schema.add("ids", ArrayType(IntegerType())))


def decode_tokens(encoded: DataFrame, ranks: bytes, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that the token numbers stand for. They need not be valid UTF-8; null numbers give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks)
        tokens = pa.array(own.decode_tokens_bytes(range(own.n_vocab)), pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = part.column(ids)
                ends = np.zeros(len(lists) + 1, np.int64)
                np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), out=ends[1:])
                joined = tokens.take(lists.flatten())
                offsets = np.frombuffer(joined.buffers()[1], np.int64)[ends] if len(joined) else ends
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), joined.buffers()[2]])
                texts = pc.if_else(pc.is_null(lists), pa.scalar(None, pa.large_binary()), texts).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, output])

    return encoded.mapInArrow(decode, encoded.select("*").schema.add(output, "binary"))


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most limit bytes of text, or a single longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
