"""Near-copies by MinHash with tensored banding.

Two texts are near-copies if their sets of word shingles overlap enough. Bands of
minhashes find the pairs worth comparing; many tables with long keys find nearly all of
them and few others, but need as many minhashes as there are tables times hashes in a key. Here the
hashes form small collections, and each pair of collections gives the key of one table: 14
collections of 3 hashes fill 91 tables with keys of 6.

Texts that share a key meet through the first of them, which takes one pair for each text
and not one for every two. Pairs whose minhashes differ too much are dropped. A text that is not as like
the first one as near-copies are meets the others of that kind under the same key, in blocks of bounded size. What
hangs together is a family. The full sets of a family's texts are compared in blocks of bounded
size, and only a tree of the links found leaves a task. Texts with equal sets go through all this once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.blocks import Block, byte_letters, equal_groups, find_words, mix, prefix_hashes, span_hashes, text_blocks, window_hashes
from arrivals_warehouse.llm.components import components
from arrivals_warehouse.llm.storage import stored
from arrivals_warehouse.operators import never_broadcast

COLLECTIONS, ROWS = 14, 3
_SEEDS = mix(np.arange(1, COLLECTIONS * ROWS + 1, dtype=np.uint64))

#: By how much the estimated similarity of a pair may miss the threshold within a family.
MARGIN = 0.25
#: Texts of a family that one block holds.
BLOCK_TEXTS = 2_000
#: Sketches of one key that one block holds.
BLOCK_SKETCHES = 4_000
#: Bits of the sketch that tells which ids belong to a family: 4 MB at any number of texts.
SKETCH_BITS = 1 << 25
#: Bits that one row of the sketch holds; Spark's bitmap aggregate sets this size.
_ROW_BITS = 1 << 15


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all rows, in row order, and the first one of each row.

    A-Z count as a-z. A text with fewer words than a shingle has one, the whole sequence.
    """
    words = find_words(block.data, block.offsets, prefix_hashes(byte_letters(block.data, lower=True)))
    counts = np.diff(words.first)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), number)
    starts = words.first[:-1][rows] + np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
    ends = np.minimum(starts + size, words.first[1:][rows])
    hashes = np.zeros(len(rows), np.uint64)
    full = ends - starts == size
    hashes[full] = window_hashes(words.hashes, size)[starts[full]] if full.any() else 0
    hashes[~full] = span_hashes(prefix_hashes(words.hashes), starts[~full], ends[~full])
    copies, heads = equal_groups(hashes ^ mix(rows.astype(np.uint64)))
    keep = np.ones(len(rows), bool)
    keep[copies] = False
    keep[copies[heads]] = True
    return hashes[keep], np.searchsorted(rows[keep], np.arange(len(counts) + 1))


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """For each id and text: n_shingles, same (equal for equal sets), the collections' hashes and a sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, first = shingle_sets(block, size)
            counts = np.diff(first)
            some = np.flatnonzero(counts)
            hashes = np.zeros((len(some), len(_SEEDS)), np.uint64)
            for k, seed in enumerate(_SEEDS if len(some) else ()):
                hashes[:, k] = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), first[some])
            hashes = mix(hashes)
            tables = mix(hashes[:, ::ROWS] + mix(hashes[:, 1::ROWS] + mix(hashes[:, 2::ROWS])))
            sums = np.add.reduceat(mix(shingles), first[some]) if len(some) else shingles
            yield pa.RecordBatch.from_pydict(
                {
                    "id": block.rows.column("id").take(pa.array(some)),
                    "n_shingles": pa.array(counts[some]),
                    "same": pa.array(mix(sums + counts[some].astype(np.uint64)).view(np.int64)),
                    "tables": pa.FixedSizeListArray.from_arrays(pa.array(tables.view(np.int64).ravel()), COLLECTIONS).cast(pa.list_(pa.int64())),
                    "sketch": pa.array([row.tobytes() for row in hashes.astype(np.uint8)], pa.binary()),
                }
            )

    return documents.mapInArrow(sign, "id long, n_shingles long, same long, tables array<long>, sketch binary")


def sketch_rows(sketches: pa.Array) -> np.ndarray:
    """Sketches of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), -1)


def sketch_links(sketches: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """A tree of links over each set of rows that hang together.

    Row by row, the first one left meets all others. Those as like it as near-copies are leave with it, as
    whatever is like them is near enough to it to be linked as well.
    """
    label, left, links = np.arange(len(sketches)), np.arange(len(sketches)), []
    while len(left) > 1:
        first, left = left[0], left[1:]
        alike = (sketches[left] == sketches[first]).mean(axis=1)
        near = left[alike >= similarity - MARGIN]
        for old, at in zip(*np.unique(label[near], return_index=True)):
            if old != label[first]:
                links.append((near[at], first))
                label[label == old] = label[first]
        left = left[alike < similarity]
    return links


def meet_again(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each key and part, which come one after another."""
    open_rows: list[pa.RecordBatch] = []

    def linked_rows(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        ids, sketches, pairs = rows["id"].to_numpy(), sketch_rows(rows["sketch"]), []
        for at, to in zip(cuts[:-1], cuts[1:]):
            pairs += [(ids[at + a], ids[at + b]) for a, b in sketch_links(sketches[at:to], similarity)]
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*open_rows, batch])
        keys, parts = rows["key"].to_numpy(), rows["part"].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1
        done = int(cuts[-1]) if len(cuts) else 0
        if done:
            yield linked_rows(rows.slice(0, done), np.concatenate([[0], cuts]))
        open_rows = rows.slice(done).to_batches()
    if open_rows:
        rows = pa.Table.from_batches(open_rows)
        yield linked_rows(rows, np.array([0, len(rows)]))


def block_pairs() -> Column:
    """The pairs of blocks that a row takes part in: its own, by its id, with itself and with every other one."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    return F.transform(other, lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))


def families(texts: DataFrame, similarity: float) -> DataFrame:
    """Texts that may have near-copies: id and family."""
    pairs = F.array(*(F.xxhash64(F.lit(i), F.lit(j), F.col("tables")[i], F.col("tables")[j]) for i, j in combinations(range(COLLECTIONS), 2)))
    keys = texts.select("id", F.explode(pairs).alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    met = stored(keys.join(never_broadcast(shared), "key").where("id > first").select("key", "id", "first"), "shared-keys")
    sketches = never_broadcast(texts.select("id", "sketch"))
    both = met.select("id", "first").distinct().join(sketches, "id").join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (sketch_rows(batch.column(c)) for c in ("sketch", "other"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("first"), pa.array((a == b).mean(axis=1))], names=["id", "first", "alike"])

    judged = stored(both.mapInArrow(compare, "id long, first long, alike double"), "first-meetings")
    rest = met.join(never_broadcast(judged.where(F.col("alike") < similarity)), ["id", "first"]).select("key", "id")
    crowds = rest.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    placed = rest.join(never_broadcast(crowds), "key").select("key", "id", F.explode(block_pairs()).alias("part")).join(sketches, "id")
    count = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    again = placed.repartition(count, "key", "part").sortWithinPartitions("key", "part", "id")
    later = again.select("key", "part", "id", "sketch").mapInArrow(lambda batches: meet_again(batches, similarity), "a long, b long")
    links = judged.where(F.col("alike") >= similarity - MARGIN).select(F.col("id").alias("a"), F.col("first").alias("b")).union(later)
    found = stored(components(links), "families")
    return found.select(F.col("node").alias("id"), F.col("component").alias("family")).union(found.select("component", "component").distinct())


def likely_in(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts whose id is among the members', and some more, so that a join of the two moves few others.

    Both have an id. Each member sets the bit that its id hashes to. The sketch has a fixed size and is
    broadcast; with very many members it lets more texts through, but never stops a member.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(SKETCH_BITS))
    at = (bit % _ROW_BITS).cast("int")
    sketch = members.groupBy(F.floor(bit / _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(at.cast("long")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1
    return texts.join(F.broadcast(sketch), (F.floor(bit / _ROW_BITS) == F.col("row")) & is_set, "left_semi")


def linked(shingles: np.ndarray, first: np.ndarray, similarity: int) -> np.ndarray:
    """For each text of a family the first text that it is linked with, over any number of steps."""
    n, sizes = len(first) - 1, np.diff(first)
    common = np.zeros((n, n), np.float32)
    shared, heads = equal_groups(shingles)
    columns = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(shared))))
    rows = np.searchsorted(first, shared, "right") - 1
    width = max(1, (4 << 20) // n)
    for at in range(0, len(heads), width):
        low, high = np.searchsorted(columns, (at, at + width))
        part = np.zeros((n, min(width, len(heads) - at)), np.float32)
        part[rows[low:high], columns[low:high] - at] = 1
        common += part @ part.T
    links = 100 * common >= similarity * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, True)
    label = np.arange(n)
    while True:
        new = np.where(links, label, n).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_sets(group: pa.Table, size: int, similarity: int) -> pa.Table:
    """Links between the texts of each part of a group."""
    group = group.sort_by([("family", "ascending"), ("part", "ascending"), ("id", "ascending")]).combine_chunks()
    parts = mix(group["family"].to_numpy().astype(np.uint64)) + group["part"].to_numpy().astype(np.uint64)
    cuts = [*np.flatnonzero(np.diff(parts)) + 1, len(parts)]
    ids, a, b, begin, upto = group["id"].to_numpy(), [], [], 0, 0
    sets: list[tuple[np.ndarray, np.ndarray]] = []
    for block in text_blocks(iter(group.to_batches())):
        sets.append(shingle_sets(block, size))
        upto += len(block.offsets) - 1
        while cuts and cuts[0] <= upto:
            shingles = np.concatenate([s for s, _ in sets])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
            n = cuts.pop(0) - begin
            label = linked(shingles[: first[n]], first[: n + 1], similarity)
            own = np.flatnonzero(label != np.arange(n))
            a.append(ids[begin + own])
            b.append(ids[begin + label[own]])
            sets, begin = [(shingles[first[n] :], first[n:] - first[n])], begin + n
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_copies(documents: DataFrame, shingle: int = 5, similarity: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are linked by near-copies.

    Two texts are linked if they share similarity per cent or more of all their shingles of
    that many words. Returns the id, n_shingles, component_id (the smallest id that a
    text reaches over links) and kept, true for that text. Texts without words have no
    shingles and no links. Rows without an id are left out; rows that repeat an id and text are one document.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(texts, shingle), "signatures")
    groups = stored(signed.groupBy("same").agg(F.min("id").alias("leader")), "equal-sets")
    leaders = stored(signed.join(never_broadcast(groups.select(F.col("leader").alias("id"), F.col("same"))), ["id", "same"]).dropDuplicates(["id"]), "leaders")
    family = stored(families(leaders, similarity / 100), "families")
    sizes = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    # A family of several blocks is compared block by block with itself and with every other one.
    placed = family.join(never_broadcast(sizes), "family").select("id", "family", F.explode(block_pairs()).alias("part"))
    count = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = likely_in(texts, family).join(never_broadcast(placed), "id").withColumn("place", F.pmod(F.xxhash64("family", "part"), F.lit(count)))
    links = members.groupBy("place").applyInArrow(lambda group: compare_sets(group, shingle, similarity), "a long, b long")
    found = components(links)
    led = groups.join(never_broadcast(found.withColumnRenamed("node", "leader")), "leader", "left").select("same", F.coalesce("component", "leader").alias("component_id"))
    counted = signed.select("id", "n_shingles", "same").join(never_broadcast(led), "same").select("id", "n_shingles", "component_id").dropDuplicates(["id"])
    joined = texts.select("id").join(never_broadcast(counted), "id", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
