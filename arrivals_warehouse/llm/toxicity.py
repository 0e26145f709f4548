"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what each term says on its own. Whether a mention of a group is an insult depends on
what else the text says, so a factorization machine also gives each term a short vector, and
every pair of terms in a text counts by the product of their vectors.

Terms are words and their beginnings, which inflected and compound forms share. They
are hashed into buckets; a text has in each bucket the square root of that bucket's share of its words, so that
neither the length of a text nor one stray word decides. Only the buckets that best tell the classes apart
enter the model, which keeps it small enough to fit on all executors and to score any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.blocks import Block, byte_letters, find_words, mix, prefix_hashes, span_hashes, text_blocks
from arrivals_warehouse.llm.storage import stored

BUCKETS = 1 << 18
#: Bytes of the beginnings of words that are terms of their own.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words added to every text's length, so that one word of a short text doesn't weigh too much.
PRIOR_WORDS = 50
#: Brings the square roots of shares to about 1, the scale on which a model is fitted best.
SCALE = 10.0

#: Words are runs of ASCII letters and of all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def term_values(block: Block, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every term bucket in a block of lower-case texts.

    With slots, only buckets that have one count, and are numbered by it.
    """
    sums = prefix_hashes(byte_letters(block.data))
    words = find_words(block.data, block.offsets, sums, _BETWEEN)
    rows, sizes = words.row_of_word(), words.ends - words.starts
    hashes, owners = [mix(words.hashes)], [rows]
    for size in BEGINNINGS:
        long = np.flatnonzero(sizes >= size)
        hashes.append(span_hashes(sums, words.starts[long], words.starts[long] + size))
        owners.append(rows[long])
    bucket, row = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)
    if slots is not None:
        bucket = slots[bucket]
        row, bucket = row[bucket >= 0], bucket[bucket >= 0]
    both, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
    row, bucket = both // BUCKETS, both % BUCKETS
    return row, bucket, SCALE * np.sqrt(counts / (np.diff(words.first)[row] + PRIOR_WORDS))


@dataclass(frozen=True)
class Machine:
    """A fitted factorization machine and the slot of each bucket in it, or -1."""

    slots: np.ndarray
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """The chance of the positive class for each row of a block."""
        row, slot, value = term_values(block, self.slots)
        n = len(block.offsets) - 1

        def total(numbers: np.ndarray) -> np.ndarray:
            return np.bincount(row, numbers, minlength=n)

        margin = self.intercept + total(self.linear[slot] * value)
        for factor in self.factors.T:
            products = factor[slot] * value
            margin += (total(products) ** 2 - total(products**2)) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def telling_buckets(labelled: DataFrame, size: int) -> np.ndarray:
    """The buckets whose mean values in the two classes lie the most standard errors apart."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, BUCKETS))
        for block in text_blocks(batches):
            row, bucket, value = term_values(block)
            label = block.rows.column("label").to_numpy()[row]
            for k in (0, 1):
                own = label == k
                sums[k] += np.bincount(bucket[own], value[own], minlength=BUCKETS)
                sums[2 + k] += np.bincount(bucket[own], value[own] ** 2, minlength=BUCKETS)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], names=["bucket", "sum0", "sum1", "square0", "square1"])

    sizes = labelled.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).first()
    sums = labelled.mapInArrow(add_up, "bucket long, sum0 double, sum1 double, square0 double, square1 double")
    totals = sums.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("sum0", "sum1", "square0", "square1")))
    mean0, mean1 = F.col("sum0") / sizes.n0, F.col("sum1") / sizes.n1
    error = (F.col("square0") / sizes.n0 - mean0**2) / sizes.n0 + (F.col("square1") / sizes.n1 - mean1**2) / sizes.n1
    apart = F.abs(mean1 - mean0) / F.sqrt(F.greatest(error, F.lit(0.0)) + 1 / sizes.n1**2)
    best = totals.orderBy(apart.desc(), "bucket").limit(size).select("bucket").collect()
    return np.array(sorted(r.bucket for r in best), np.int64)


@F.udf(returnType=VectorUDT(), useArrow=False)
def sparse(size: int, slots: list[int], values: list[float]) -> SparseVector:
    return SparseVector(size, slots, values)


def fitted(labelled: DataFrame, terms: int, factors: int, steps: int, seed: int) -> Machine:
    """Fit a machine to the lower-case texts and their labels, 0 or 1; both must occur."""
    buckets = telling_buckets(labelled, terms)
    slots = np.full(BUCKETS, -1)
    slots[buckets] = np.arange(len(buckets))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            row, slot, value = term_values(block, slots)
            cuts = pa.array(np.searchsorted(row, np.arange(len(block.offsets))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (slot, value)]
            yield pa.RecordBatch.from_arrays([block.rows.column("label"), *lists], names=["label", "slots", "values"])

    rows = stored(labelled.mapInArrow(vectors, "label int, slots array<long>, values array<double>"), "term-vectors")
    training = rows.select(F.col("label").cast("double"), sparse(F.lit(len(buckets)), "slots", "values").alias("features")).persist()
    try:
        model = FMClassifier(factorSize=factors, maxIter=steps, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=seed).fit(training)
    finally:
        training.unpersist()
    return Machine(slots, model.intercept, model.linear.toArray(), model.factors.toArray())


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    threshold: float = 0.7,
    most_labelled: int = 20_000,
    terms: int = 512,
    factors: int = 4,
    steps: int = 150,
    seed: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document by a machine that is fitted to the labelled ones.

    labels holds ids and a label column, 0 or 1; rows with other labels don't count. At most most_labelled of
    them, chosen by a hash of their ids, are used to fit the machine. Returns id_column, score (the chance of label 1) and
    predicted, 1 where the score reaches the threshold. The score depends on the text alone, so repeated rows get equal
    ones. Null and empty texts get the score of a text without telling terms. If one class has no
    labelled document, every score is the share of label 1, or 0 without any.
    """
    lower = F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text")
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("of"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("of"), "label").limit(most_labelled)
    texts = documents.select(F.col(id_column).alias("id"), lower)
    labelled = stored(texts.join(F.broadcast(chosen), texts["id"] == chosen["of"]).select("label", "text"), "labelled-texts")
    shares = labelled.agg(F.avg("label")).first()[0]
    if not shares or shares == 1:
        return texts.select(F.col("id").alias(id_column), F.lit(float(shares or 0)).alias("score"), F.lit(int((shares or 0) >= threshold)).alias("predicted"))
    machine = fitted(labelled, terms, factors, steps, seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = machine.scores(block)
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))], names=[id_column, "score", "predicted"])

    return texts.mapInArrow(score, documents.select(id_column).schema.add("score", "double").add("predicted", "integer"))
