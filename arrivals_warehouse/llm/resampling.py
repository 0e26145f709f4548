"""Importance resampling: draw the documents that look most like a target collection.

An untrained pre-tokenizer, a plain pattern split, finds the words. Runs of consecutive words are
hashed into a fixed number of buckets, and both collections are reduced to how many features fall into
each bucket. A bucket's gain is the logarithm of how much more frequent it is in the target; a document's
weight is the mean gain of its features. Random numbers from a Gumbel distribution, made from
the ids, are added to the weights. Taking the highest sums then draws documents without replacement, with
chances that grow with exp(weight).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from arrivals_warehouse.llm.byte_pairs import small_batches
from arrivals_warehouse.llm.storage import stored

#: Everything in ASCII but digits and lower-case letters stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Characters that are split at once, and words whose buckets a worker remembers.
STRETCH, MOST_WORDS = 8_000, 1_000_000

_between = re.compile(BETWEEN)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class Buckets(dict):
    """The bucket of each feature: its checksum modulo the number of buckets."""

    def __init__(self, number: int):
        self.number = number

    def __missing__(self, feature: str) -> int:
        found = self[feature] = zlib.crc32(feature.encode()) % self.number
        return found


@lru_cache(maxsize=2)
def worker_buckets(number: int) -> Buckets:
    """One memory of words for each worker process."""
    return Buckets(number)


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """The text in parts of about the given size that end where no word is cut."""
    at = 0
    while len(text) - at > size:
        cut = _between.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


def words_of(text: str, split: Split) -> list[str]:
    """The words of a text whose ASCII letters are lower-cased first."""
    found = []
    for part in stretches(text.encode().translate(_LOWER).decode()):
        pieces = PreTokenizedString(part)
        split.pre_tokenize(pieces)
        found += [word for word, _, _ in pieces.get_splits("original", "byte")]
    return found


def hashed_features(documents: DataFrame, columns: list[str], text: str, longest: int, buckets: int) -> DataFrame:
    """The columns with n_words and features: the buckets of all runs of 1 to longest words, as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, bucket = Split(Regex(BETWEEN + "+"), "removed"), worker_buckets(buckets)
        for batch in small_batches(batches, text):
            sizes, rows = [], []
            for own in batch.column(text).to_pylist():
                words = words_of(own or "", split)
                runs = [map(" ".join, zip(*(words[k:] for k in range(n)))) for n in range(2, longest + 1)]
                found = [bucket[word] for word in words]
                found.extend(zlib.crc32(run.encode()) % buckets for same in runs for run in same)
                sizes.append(len(words))
                rows.append(np.array(found, np.uint32).tobytes())
                if len(bucket) > MOST_WORDS:
                    bucket.clear()
            arrays = [*(batch.column(c) for c in columns), pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "n_words", "features"])

    schema = documents.select(*columns).schema.add("n_words", "long").add("features", "binary")
    return documents.select(*columns, text).mapInArrow(read, schema)


def bucket_counts(features: DataFrame, buckets: int) -> DataFrame:
    """How many features of a whole table fall into each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """The gain of each bucket in thousandths: at most as many numbers as there are buckets."""
    spark = corpus.sparkSession
    both = (
        spark.range(buckets).withColumnRenamed("id", "bucket")
        .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
        .join(target.withColumnRenamed("n", "t"), "bucket", "left")
        .fillna(0, ["s", "t"])
    )
    rows = both.select("bucket", F.col("s").cast("double"), F.col("t").cast("double")).toPandas().sort_values("bucket")
    s, t = rows["s"].to_numpy(), rows["t"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weighted(features: DataFrame, columns: list[str], gains: np.ndarray) -> DataFrame:
    """The columns with n_words, n_features and weight, the floored mean gain; 0 without features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_buffer(), np.uint32) for row in batch.column("features")]
            sizes = np.array([len(row) for row in rows], np.int64)
            sums = np.array([int(gains[row].sum()) for row in rows], np.int64)
            arrays = [*(batch.column(c) for c in [*columns, "n_words"]), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, features.select(*columns, "n_words").schema.add("n_features", "long").add("weight", "long"))


def resampled(
    documents: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw percent per cent of the documents with least_words words or more, those most like the target.

    Returns for every document its id, n_words, n_features, weight, score and rank: 1 for the highest
    score, ties to the smaller id, and null where a document is not drawn. Weights and scores are in thousandths.
    A null text has no words. Rows that repeat an id take part one by one, with the same random number; a null
    id counts as an empty one and comes first among equals. An empty target makes rare words
    weigh more than frequent ones; an empty table gives an empty result.
    """
    own = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    features = stored(hashed_features(own, ["id"], "text", longest, buckets), "hashed-features")
    wanted = hashed_features(target.select(F.col(text).alias("text")), [], "text", longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets), buckets)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighted(features, ["id"], gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))

    # Sorted by all executors together: a row's rank is its place in its part plus the rows of all parts before it.
    order = [(F.col("n_words") < least_words).alias("short"), F.col("score").desc(), F.col("id")]
    sorted_rows = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = stored(sorted_rows, "scored-documents").withColumn("part", F.shiftright("place", 33))
    eligible = F.count_if(F.col("n_words") >= least_words)
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), eligible.alias("eligible"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("eligible").over(Window.partitionBy()).alias("eligible"))
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = rank <= F.floor(F.col("eligible") * percent / 100)
    return rows.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", F.when(drawn, rank).alias("rank")
    )
