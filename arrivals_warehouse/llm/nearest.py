"""Nearest neighbours by a forest of random-projection trees.

Rows are dealt into shards of bounded size, and each shard holds a forest over all its rows. A
tree splits its rows at the median of their projections on the difference of two of them, until leaves
are small. A query enters all trees at once. One priority queue, shared by the trees, holds
the branches not taken, nearest splitting plane first; leaves are opened in its order until they hold enough
candidates. These are ranked by their exact inner products.

In high dimensions without structure no index looks at few rows and still finds most neighbours. The share of
a shard that a query looks at is therefore a parameter, to be set by measured recall.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, QUERY_ROWS = 32_768, 8_192
TREES, LEAF_ROWS = 16, 64
#: Distinct rows of a shard that a query looks at in any case.
LEAST_ROWS = 1_000
#: Queries that are searched at once.
STEP = 128


@dataclass
class Forest:
    """Splits in the order in which they were made; a branch is the number of a split, or ~number of a leaf."""

    planes: np.ndarray
    medians: np.ndarray
    branches: np.ndarray
    roots: list[int]
    leaves: list[np.ndarray]


def grow(rows: np.ndarray, trees: int = TREES, leaf: int = LEAF_ROWS, seed: int = 0) -> Forest:
    """Trees over distinct rows."""
    random = np.random.default_rng(seed)
    planes, medians, branches, roots, leaves = [], [], [], [], []
    for _ in range(trees):
        waiting = [(np.arange(len(rows)), None)]
        while waiting:
            own, above = waiting.pop()
            low = None
            if len(own) > leaf:
                a, b = rows[random.choice(own, 2, replace=False)]
                plane = (a - b) / (np.linalg.norm(a - b) or 1)
                place = rows[own] @ plane
                median = np.median(place)
                low = place <= median
            if low is None or low.all():
                leaves.append(own)
                number = ~(len(leaves) - 1)
            else:
                number = len(planes)
                planes.append(plane)
                medians.append(median)
                branches.append([0, 0])
                waiting += [(own[~low], (number, 1)), (own[low], (number, 0))]
            if above is None:
                roots.append(number)
            else:
                branches[above[0]][above[1]] = number
    width = rows.shape[1]
    return Forest(np.array(planes).reshape(-1, width), np.array(medians), np.array(branches).reshape(-1, 2), roots, leaves)


def leaf_priorities(forest: Forest, queries: np.ndarray) -> np.ndarray:
    """For each query and leaf, the priority with which the shared queue opens it: the widest margin by
    which the way to the leaf departs from the query's own side of a plane."""
    margins = queries @ forest.planes.T - forest.medians if len(forest.planes) else np.zeros((len(queries), 0))
    out = np.zeros((len(queries), len(forest.leaves)))
    waiting = [(root, np.zeros(len(queries))) for root in forest.roots]
    while waiting:
        node, priority = waiting.pop()
        if node < 0:
            out[:, ~node] = priority
        else:
            low, high = forest.branches[node]
            waiting.append((low, np.maximum(priority, margins[:, node])))
            waiting.append((high, np.maximum(priority, -margins[:, node])))
    return out


def search(forest: Forest, ids: np.ndarray, rows: np.ndarray, first: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> tuple[np.ndarray, ...]:
    """The k best candidates of each query: query id, id and score.

    The leaves hold numbers of distinct rows; copies of distinct row d are ids[first[d]:first[d + 1]], ascending. Only rows of opened leaves are scored.
    """
    sizes = np.array([len(x) for x in forest.leaves])
    found = []
    for at in range(0, len(queries), STEP):
        part = queries[at : at + STEP]
        order = np.argsort(leaf_priorities(forest, part), axis=1, kind="stable")
        # Leaves of several trees share rows, so they are opened until their rows reach the share counted once.
        expected = 1 - np.cumprod(1 - sizes[order] / len(rows), axis=1)
        enough = min(max(share, LEAST_ROWS / len(rows)), expected[:, -1].min())
        opened = np.argmax(expected >= enough, axis=1) + 1
        for number, query, leaves, count in zip(query_ids[at : at + STEP], part, order, opened):
            seen = np.zeros(len(rows), bool)
            seen[np.concatenate([forest.leaves[leaf] for leaf in leaves[:count]])] = True
            near = np.flatnonzero(seen)
            scores = rows[near] @ query
            if len(near) > k + 1:
                # One more than k, as the query itself may be among them.
                near = near[scores >= np.partition(scores, len(near) - k - 1)[len(near) - k - 1] - 1e-9]
            copies = first[near + 1] - first[near]
            exact = np.repeat((rows[near] * query).sum(axis=1), copies)
            candidate = np.concatenate([ids[first[d] : first[d + 1]] for d in near])
            other = candidate != number
            candidate, exact = candidate[other], exact[other]
            best = np.lexsort((candidate, -exact))[:k]
            found.append((np.full(len(best), number), candidate[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.7, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of vectors with the largest inner product for each query, other than itself.

    Returns query_id, rank from 1, the id and score, a double. Ties go to the smaller id. share is
    the part of the distinct rows that a query looks at. Rows without an id, and vectors that are null, empty, zero, or hold a null
    or non-finite number, take no part. Vectors are compared with those of their own length only. Of equal vectors only
    the k + 1 with the smallest ids can be neighbours, so no more are searched.
    """

    def usable(table: DataFrame) -> DataFrame:
        numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
        finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return table.select(F.col(id_column).cast("long").alias("id"), numbers.alias("v")).where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    equal = Window.partitionBy("v").orderBy("id")
    rows = usable(vectors).dropDuplicates(["id"]).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries).dropDuplicates(["id"])
    shards, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))

    def dealt(table: DataFrame, name: str, count: int) -> DataFrame:
        return table.withColumns({name: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"), "width": F.size("v")})

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def index(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        distinct, group = np.unique(matrix(members), axis=0, return_inverse=True)
        ids = members["id"].to_numpy()[np.argsort(group, kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(group))])
        content = pickle.dumps((grow(distinct), ids, distinct, first), protocol=5)
        return pa.table({"width": members["width"][:1], "shard": members["shard"][:1], "content": pa.array([content], pa.binary())})

    def answer(shard: pa.Table, questions: pa.Table) -> pa.Table:
        if not shard.num_rows or not questions.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query, near, score = search(*pickle.loads(shard["content"][0].as_py()), questions["id"].to_numpy(), matrix(questions), k, share)
        return pa.table({"query_id": query, "id": near, "score": score})

    # Each forest is grown once and kept in the checkpoint folder, however many blocks of queries it answers.
    forests = dealt(rows, "shard", shards).groupBy("width", "shard").applyInArrow(index, "width int, shard int, content binary").checkpoint()
    asked_of = dealt(asked, "block", blocks).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    keys = ["width", "shard", "block"]
    forests = forests.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = forests.groupBy(*keys).cogroup(asked_of.groupBy(*keys)).applyInArrow(answer, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
