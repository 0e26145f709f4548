"""Mixing sources to target weights by Poisson replication.

Each document appears a random whole number of times. The numbers follow a Poisson
distribution whose mean is the rate at which its source has to be repeated to reach its target share, so a rate
of 1.3 gives neither 1 nor 2 copies to all. A document's number comes from hashes of its
id: it is the same on every run, however the data are split. High rates are drawn in parts, as
a sum of independent Poisson numbers is one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.storage import stored

#: The highest mean of one draw; far above it the smallest Poisson probability no longer fits a double.
MOST_MEAN = 500
#: Copies that are listed at once.
LISTED = 10_000


def uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 that the hash of parts gives."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def poisson_sums(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... as far as a double tells them from 1."""
    most = (rate + 10 * F.sqrt(rate) + 25).cast("int")
    first = F.exp(-rate)
    terms = F.aggregate(
        F.sequence(F.lit(1), most),
        F.struct(first.alias("term"), first.alias("total"), F.array(first).alias("sums")),
        lambda s, k: F.struct(
            (s["term"] * rate / k).alias("term"),
            (s["total"] + s["term"] * rate / k).alias("total"),
            F.concat(s["sums"], F.array(s["total"] + s["term"] * rate / k)).alias("sums"),
        ),
    )
    return terms["sums"]


def source_rates(documents: DataFrame, source: str, text: str, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """For each source the mean number of copies of its documents, which keeps the total size.

    weights give the sources' shares of the result by name, others get none; without
    them a source's share goes with its size to the power flatten.
    """
    sizes = documents.groupBy(F.col(source).alias("of")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(flatten))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("of") == name, float(weight)).otherwise(share)
    sizes = stored(sizes.withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0)), "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("share").alias("all_share"))
    rate = F.when(F.col("size") > 0, F.col("share") / F.col("all_share") * F.col("all_size") / F.col("size")).otherwise(1.0)
    return sizes.join(F.broadcast(total)).select("of", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.7,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    Returns the columns of documents and copy, the number of the repetition from 1, which
    takes the place of a column of that name. Shares are counted in
    bytes of text. Documents of a null source form a source of their own; those of a source without any text
    keep a mean of one copy.
    """
    draws = F.greatest(F.ceil(F.col("rate") / MOST_MEAN), F.lit(1))
    rates = source_rates(documents, source, text, weights, flatten).withColumn("draws", draws)
    sums = stored(rates.select("of", "draws", poisson_sums(F.col("rate") / F.col("draws")).alias("sums")), "source-rates")

    def drawn(*parts: Column) -> Column:
        """As many copies as sums the chance has passed, which inverts the distribution."""
        chance = uniform(F.lit(seed), F.col("id"), *parts)
        return F.size(F.filter("sums", lambda total: total <= chance)).cast("long")

    more = F.aggregate(F.sequence(F.lit(2).cast("long"), "draws"), F.lit(0).cast("long"), lambda total, k: total + drawn(k))
    copies = drawn() + F.when(F.col("draws") > 1, more).otherwise(0)
    # Very many copies are listed in portions, so that no row holds all their numbers.
    portion = F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(LISTED).cast("long"))).alias("from")
    listed = F.explode(F.sequence("from", F.least(F.col("from") + LISTED - 1, "copies"))).alias("copy")
    own = [f"column_{k}" for k in range(len(documents.columns))]
    rows = documents.select("*", F.col(id_column), F.col(source)).toDF(*own, "id", "in")
    repeated = (
        rows.join(sums, F.col("in").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select(*own, "id", "copies", portion)
        .select(*own, "id", listed)
    )
    place = uniform(F.lit(seed + 1), F.col("id"), F.col("copy"))
    mixed = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*(F.col(k).alias(c) for k, c in zip(own, documents.columns) if c != "copy"), "copy")
