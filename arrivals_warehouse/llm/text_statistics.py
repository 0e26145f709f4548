"""Per-document text statistics: words, symbols, repeated lines and repeated word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrivals_warehouse.llm.blocks import (
    Block,
    byte_letters,
    covered,
    equal_groups,
    find_words,
    mix,
    per_row,
    prefix_hashes,
    span_hashes,
    text_blocks,
    window_hashes,
)

REPEAT_WINDOW = 5
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def block_statistics(block: Block) -> dict[str, np.ndarray]:
    """The statistics of every row of a block."""
    data, offsets = block.data, block.offsets
    sums = prefix_hashes(byte_letters(data))
    words = find_words(data, offsets, sums)
    rows = words.row_of_word()
    lengths = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lengths[1:])

    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    newline = data == 10
    cut[1:] |= newline
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(data))
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    ends = ends - newline[ends - 1]
    line_rows = np.searchsorted(offsets, starts, "right") - 1
    again, first = equal_groups(span_hashes(sums, starts, ends) ^ mix(line_rows.astype(np.uint64)))
    later = np.ones(len(again), bool)
    later[first] = False

    n = len(words.starts)
    whole = np.flatnonzero(rows[REPEAT_WINDOW - 1 :] == rows[: n - REPEAT_WINDOW + 1]) if n >= REPEAT_WINDOW else np.zeros(0, np.int64)
    windows = window_hashes(words.hashes, REPEAT_WINDOW)[whole] ^ mix(rows[whole].astype(np.uint64))
    repeated = covered(whole[equal_groups(windows)[0]], REPEAT_WINDOW, n)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(lengths[words.ends] - lengths[words.starts], words.first),
        "n_symbols": per_row(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_rows[again[later]], minlength=len(offsets) - 1),
        "n_repeat_words": per_row(repeated, words.first),
    }


def text_statistics(documents: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per document with the key columns and the statistics as longs.

    n_words: runs of characters that are no ASCII white space. word_chars: their
    code points. n_symbols: characters of #*$%&|<>. n_dup_lines: lines with a word
    that equal an earlier line. n_repeat_words: words in five-word windows found
    twice or more in the text, the first one included. A null text counts as empty.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            counts = {k: pa.array(v.astype(np.int64)) for k, v in block_statistics(block).items()}
            yield pa.RecordBatch.from_pydict({k: block.rows.column(k) for k in keys} | counts)

    schema = documents.select(*keys).schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return documents.select(*keys, text).mapInArrow(measure, schema)
