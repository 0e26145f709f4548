"""Quality rules: robust multivariate outliers among text statistics.

Ordinary means and covariances are pulled towards the very outliers that they should
expose. The minimum-covariance-determinant estimate rests on the half of the rows
with the tightest spread instead. From several starts, it repeatedly keeps the rows nearest to the
current centre and estimates centre and covariance from them, until the determinant of the covariance stops
falling. Each language and source has its own estimate. All rows take part in every step, as grouped sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from arrivals_warehouse.llm.storage import stored
from arrivals_warehouse.llm.text_statistics import text_statistics

#: Words that smooth the ratios of short texts, and characters in such a word.
PRIOR_WORDS, PRIOR_CHARS = 20, 5
#: Rows as which the estimate of the whole table counts in each group.
PRIOR_ROWS = 25
#: Rows of each group from which a search for its tightest half starts, besides its medians and its ordinary estimate.
DRAWN_STARTS = 6
#: The least standard deviation of each feature, in the order of features().
NOISE = (0.08, 0.08, 0.08, 0.15)


def features() -> list[Column]:
    """Transformed statistics: log word length, and square roots of shares, which even out their spread.

    Size is none of them: a long text is not a bad one, and the fixed rules cover short ones.
    """
    words = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_CHARS) / words),
        *(F.sqrt(F.col(c) / words) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")),
    ]


def chi_square(dimensions: int, z: float) -> float:
    """The chi-square value that lies as far out as z does in a normal distribution."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + z * part**0.5) ** 3


def distance(dimensions: int) -> Column:
    """Squared Mahalanobis distance of x from the centre under the precision matrix."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(dimensions)]
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col("precision")[i * dimensions + j] for i in range(dimensions) for j in range(i, dimensions)]
    return sum(terms[1:], terms[0])


def estimates(moments: DataFrame, keys: list[str], noise: tuple[float, ...], prior: Row | None = None) -> DataFrame:
    """Centre, spread, precision matrix and volume (log determinant) of each group from its sums of x and of its products.

    With a prior estimate, a group of n rows counts n and the prior PRIOR_ROWS rows, so the fewer rows a group
    has, the more it leans on the prior.
    """
    d = len(noise)

    def invert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for n, sums, products in zip(part["n"], part["sums"], part["products"]):
                centre = np.asarray(sums) / n
                spread = np.asarray(products).reshape(d, d) / n - np.outer(centre, centre)
                if prior:
                    own, off = n / (n + PRIOR_ROWS), centre - np.asarray(prior.centre)
                    centre = centre - (1 - own) * off
                    spread = own * spread + (1 - own) * np.reshape(prior.spread, (d, d)) + own * (1 - own) * np.outer(off, off)
                noisy = spread + np.diag(np.square(noise))
                found.append((centre, spread.ravel(), np.linalg.inv(noisy).ravel(), np.linalg.slogdet(noisy)[1]))
            yield part[keys].assign(**dict(zip(("centre", "spread", "precision", "volume"), zip(*found))))

    schema = moments.select(*keys).schema
    for name in ("centre", "spread", "precision"):
        schema = schema.add(name, ArrayType(DoubleType()))
    return moments.mapInPandas(invert, schema.add("volume", "double"))


def summed(rows: DataFrame, keys: list[str], d: int) -> DataFrame:
    """The number of rows of each group and the sums from which its centre and spread follow."""
    x = [F.col("x")[i] for i in range(d)]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"), F.array(*(F.sum(a * b) for a in x for b in x)).alias("products")
    )


def first_guesses(rows: DataFrame, keys: list[str], noise: tuple[float, ...]) -> DataFrame:
    """Starts for each group: its medians or one of a few rows drawn by hash as centre, with quartile ranges, and the ordinary estimate."""
    d = len(noise)
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(d)]
    drawn = [F.min_by("x", F.xxhash64(F.lit(k), "x")).alias(f"drawn{k}") for k in range(DRAWN_STARTS)]
    found = rows.groupBy(*keys).agg(*quartiles, *drawn)
    medians = F.array(*(F.col(f"q{i}")[1] for i in range(d)))
    widths = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + noise[i] ** 2 for i in range(d)]
    ranges = F.array(*(1 / widths[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)))
    centres = F.array(medians, *(F.col(f"drawn{k}") for k in range(DRAWN_STARTS)))
    robust = found.select(*keys, ranges.alias("precision"), F.posexplode(centres).alias("start", "centre")).select(*keys, "start", "centre", "precision")
    ordinary = estimates(summed(rows, keys, d), keys, noise).select(*keys, F.lit(DRAWN_STARTS + 1).alias("start"), "centre", "precision")
    return robust.unionByName(ordinary).withColumn("volume", F.lit(float("inf")))


def tightest_halves(rows: DataFrame, keys: list[str], noise: tuple[float, ...], prior: Row | None = None, half: float = 0.5, most_steps: int = 8) -> DataFrame:
    """The estimate of each group from the half of its rows that has the smallest determinant.

    From each start, the rows nearest to the current centre give the next estimate. After two steps only the
    two best starts of each group go on, until no determinant falls any more. The smallest one wins.
    """
    d, each = len(noise), [*keys, "start"]
    current = stored(first_guesses(rows, keys, noise), "outlier-starts")
    for step in range(most_steps):
        if step == 2:
            rank = F.row_number().over(Window.partitionBy(*keys).orderBy("volume", "start"))
            current = current.withColumn("rank", rank).where("rank <= 2")
        begun = current.select(*each, "centre", "precision", F.col("volume").alias("last"))
        near = rows.join(begun, keys).withColumn("distance", distance(d))
        bounds = stored(near.groupBy(*each).agg(F.percentile_approx("distance", half).alias("bound")), "outlier-bounds")
        core = near.join(bounds, each).where("distance <= bound")
        current = stored(estimates(summed(core, [*each, "last"], d), [*each, "last"], noise, prior), "outlier-estimates")
        if step > 1 and current.where("volume < last - 0.001").isEmpty():
            break
    best = F.min_by(F.struct("centre", "spread", "precision"), F.struct("volume", "start")).alias("best")
    return stored(current.groupBy(*keys).agg(best).select(*keys, "best.*"), "outlier-estimates")


def robust_distances(rows: DataFrame, keys: list[str], noise: tuple[float, ...]) -> DataFrame:
    """Add distance, the squared robust distance of the vector x from the centre of its group.

    keys hold no nulls. Groups lean on the estimate of all rows together as far as their own rows are few. The scale is set
    so that the median distance of a group is that of a normal distribution, and never below it for groups that are tighter than the noise.
    """
    d = len(noise)
    everyone = tightest_halves(rows.select("x", F.lit(0).alias("all_rows")), ["all_rows"], noise).first()
    if not everyone:
        return rows.withColumn("distance", F.lit(0.0))
    current = tightest_halves(rows, keys, noise, everyone)
    far = rows.join(current, keys).withColumn("distance", distance(d))
    middle = far.groupBy(*keys).agg(F.percentile_approx("distance", 0.5).alias("median"), F.count("*").alias("n"))
    own = F.col("n") / (F.col("n") + PRIOR_ROWS)
    scale = stored(middle.select(*keys, (own * F.col("median") / chi_square(d, 0) + 1 - own).alias("scale")), "outlier-scale")
    return far.join(scale, keys).withColumn("distance", F.col("distance") / F.greatest("scale", F.lit(1.0))).drop("scale", "centre", "spread", "precision")


def quality_outliers(
    documents: DataFrame,
    id_column: str = "doc_id",
    groups: tuple[str, ...] = ("lang", "source"),
    tail: float = 5.0,
    least_words: int = 10,
    most_repeated: float = 0.2,
) -> DataFrame:
    """Judge each document by fixed rules and by its distance from the bulk of its group.

    Returns the id, the text statistics, base_failed (fewer than least_words words, or more
    than the share most_repeated of them in repeated runs), distance, and kept. A document is kept if
    it passes the fixed rules and lies no further out than tail standard deviations of a
    normal distribution would. The fewer documents a group has, the more its measure leans on that
    of the whole table. A null group is a group of its own, and a null text counts as empty and fails.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    labelled = documents.select(id_column, "text", *(F.to_json(F.struct(F.col(g).alias("v"))).alias(n) for g, n in zip(groups, names)))
    rows = stored(text_statistics(labelled, [id_column, *names]).withColumn("x", F.array(*features())), "text-statistics")
    judged = robust_distances(rows, names, NOISE)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.drop("x", *names).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("distance") <= chi_square(len(NOISE), tail)))
