"""Removal of repeated word passages by prefix-partitioned suffix trees.

A suffix tree over a whole corpus fits no machine, but the suffixes that share a
prefix form a subtree of their own. Suffixes are split top-down: all that agree in
their first words form a node, nodes are split by further words, and a suffix that
is alone in its node is a leaf that needs no more work. Internal nodes as deep as the
window are the repeats. The subtrees are spread over tasks by the anchor words that equal passages share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrivals_warehouse.llm.blocks import equal_groups, mix, per_row, text_blocks, window_hashes
from arrivals_warehouse.llm.repeats import Letters, Repeats, remaining, removed_letters, repeated_spans, versioned, with_spans, word_letters

#: Words by which one level of the tree is deeper than the one above it.
EDGE_WORDS = 5


def deep_nodes(letters: Letters, windows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes below internal nodes of the given depth, each with the first suffix of its node."""
    first = letters.first[:-1]
    offsets = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    suffixes = np.repeat(first, windows) + offsets
    node, heads = np.zeros(len(suffixes), np.uint64), np.zeros(0, np.int64)
    edges, reach = {}, 0
    while reach < depth:
        step = min(EDGE_WORDS, depth - reach)
        if step not in edges:
            edges[step] = window_hashes(letters.values, step)
        inner, heads = equal_groups(edges[step][suffixes + reach] + mix(node))
        suffixes, reach = suffixes[inner], reach + step
        node = np.repeat(np.arange(len(heads), dtype=np.uint64), np.diff(np.append(heads, len(suffixes))))
    return suffixes, suffixes[heads][node.astype(np.int64)]


def remove_repeated_passages(documents: DataFrame, window: int = 20, anchor: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the word passages that already stand earlier in the corpus.

    Words are runs of characters that are no ASCII white space. Every word goes that
    lies in a run of window words found earlier too. Returns the id, n_words, n_removed
    and kept_text, the remaining words joined by single spaces. A document without words
    keeps the empty text. anchor is the number of words by which passages are dealt to tasks; it
    changes the speed, not the result.
    """
    repeats = Repeats(word_letters, window, min(anchor, window), deep_nodes)
    texts = versioned(documents, id_column, text)
    spans = repeated_spans(texts, repeats)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = word_letters(block)
            keep = ~removed_letters(block, words)
            rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
            starts, ends = words.starts[keep], words.ends[keep]
            between = ends[:-1][rows[1:] == rows[:-1]]
            n = len(block.data) + 1
            bytes_kept = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0
            data = block.data.copy()
            data[between] = 0x20
            bytes_kept[between] = True
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("id"),
                    pa.array(np.diff(words.first)),
                    pa.array(per_row(~keep, words.first)),
                    remaining(data, block.offsets, bytes_kept).cast(pa.large_string()).cast(pa.string()),
                ],
                names=[id_column, "n_words", "n_removed", "kept_text"],
            )

    schema = documents.select(id_column).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return with_spans(texts, spans).mapInArrow(cut, schema)
