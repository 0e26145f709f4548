"""K-means whose assignments are exact, though most vectors meet only their own centroid.

Every vector keeps a lower bound on its distance to all centroids but its own. As
long as its own is nearer than that, nothing else can have become nearest. When centroids
move, the bounds must give way. Giving way by the whole move of a centroid is right but wasteful: a centroid that
moves sideways or away from a cluster hardly comes nearer to any of its vectors. All of a cluster's
vectors lie in a sphere around its old centroid, and plane geometry gives the most that any point of the
sphere can lose. Vectors whose bound no longer decides are compared with all centroids.

Vectors travel in blocks, rows that hold a few thousand of them with their bounds and the sums
of each cluster. A pass over the table reads and writes the blocks once; only the sums leave the tasks.
Distances and sums are whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_warehouse.llm.storage import stored

BLOCK_VECTORS = 4096
#: Stands for a null id inside blocks.
NO_ID = -(1 << 63)
#: Whole numbers up to this size have exact squares and sums: as doubles with fast products, and as 64-bit integers.
MOST_FAST, MOST_EXACT = 1 << 20, 1 << 27
#: Room for rounding errors: relative for distances, and in parts of a move for cosines of differences of angles.
SLACK, ANGLE_SLACK = 1e-9, 1e-7

#: totals holds the clusters' counts, then their summed distances, then the sums of their vectors.
_BLOCK = "ids binary, vectors binary, cluster binary, distance binary, lower binary, totals array<long>, radius array<double>, compared long"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors from whole-number centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    a, b = (x.astype(np.float64 if largest < MOST_FAST else np.int64) for x in (vectors, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the distance to centroid j can fall for a vector of cluster i, for all i and j.

    For a point x and a move from a to b with midpoint m, |x-a| - |x-b| is at most |a-b| cos t, where t is the angle at m between
    the move and the way to x, since |x-a| + |x-b| is at least 2|x-m|. Seen from m, the sphere of cluster i fills a cone. Its ray
    nearest to the move lies in the plane through m, b and the sphere's centre and gives the largest cosine.
    """
    moves = new - old
    lengths = np.sqrt((moves * moves).sum(axis=1))
    towards = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((towards * towards).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((towards * moves).sum(axis=2) / (far * lengths), -1, 1))
        cone = np.where(far > radius[:, None], np.arcsin(np.minimum(radius[:, None] / far, 1)), np.pi)
    nearest = np.maximum(np.nan_to_num(angle) - cone, 0)
    return lengths * np.minimum(np.cos(np.minimum(nearest, np.pi / 2)) + ANGLE_SLACK, 1 + SLACK)


def assigned(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, squared distance and new lower bound, and how many were compared with all.

    cluster holds the centroids from before, or -1. Of equally near centroids the one with the smaller number wins.
    """
    cluster, lower = cluster.copy(), lower.copy()
    differences = vectors.astype(np.int64) - centroids[cluster]
    distance = (differences * differences).sum(axis=1)
    open_rows = np.flatnonzero((cluster < 0) | (np.sqrt(distance) * (1 + SLACK) >= lower))
    if len(open_rows):
        found = squared_distances(vectors[open_rows], centroids)
        nearest = found.argmin(axis=1)
        rows = np.arange(len(found))
        cluster[open_rows], distance[open_rows] = nearest, found[rows, nearest]
        if len(centroids) > 1:
            found[rows, nearest] = np.iinfo(np.int64).max
            lower[open_rows] = np.sqrt(found.min(axis=1)) * (1 - SLACK)
        else:
            lower[open_rows] = np.inf
    return cluster, distance, lower, len(open_rows)


def block_row(ids: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, lower: np.ndarray) -> dict:
    """A block after an assignment, with the sums that move the centroids."""
    cluster, distance, lower, compared = assigned(vectors, centroids, cluster, lower)
    k = len(centroids)
    order = np.argsort(cluster, kind="stable")
    counts = np.bincount(cluster, minlength=k)
    sums = np.zeros((k, vectors.shape[1]), np.int64)
    radius, inertia, used = np.zeros(k), np.zeros(k, np.int64), np.flatnonzero(counts)
    if len(used):
        heads = (np.cumsum(counts) - counts)[used]
        sums[used] = np.add.reduceat(vectors[order].astype(np.int64), heads, axis=0)
        radius[used] = np.sqrt(np.maximum.reduceat(distance[order], heads)) * (1 + SLACK)
        inertia[used] = np.add.reduceat(distance[order], heads)
    arrays = {"ids": ids, "vectors": vectors, "cluster": cluster.astype(np.int32), "distance": distance, "lower": lower}
    packed = {name: array.tobytes() for name, array in arrays.items()}
    return packed | {"totals": np.concatenate([counts, inertia, sums.ravel()]).tolist(), "radius": radius.tolist(), "compared": compared}


def first_blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Pack the whole-number vectors x into blocks and assign each to its nearest centroid."""
    size = centroids.shape[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                own = part.column("x").flatten().to_numpy().reshape(-1, size).astype(np.int32)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pylist([block_row(ids, own, centroids, np.full(len(own), -1), np.zeros(len(own)))])

    return vectors.mapInArrow(pack, _BLOCK)


def next_blocks(blocks: DataFrame, centroids: np.ndarray, loss: np.ndarray) -> DataFrame:
    """Assign all vectors again after the centroids moved; loss is what each cluster's lower bounds give way."""
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster = np.frombuffer(row["cluster"], np.int32).astype(np.int64)
                own = np.frombuffer(row["vectors"], np.int32).reshape(-1, size)
                lower = np.frombuffer(row["lower"]) - loss[cluster]
                yield pa.RecordBatch.from_pylist([block_row(np.frombuffer(row["ids"], np.int64), own, centroids, cluster, lower)])

    return blocks.select("ids", "vectors", "cluster", "lower").mapInArrow(assign, _BLOCK)


def cluster_sums(blocks: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count, summed distance, summed vectors and radius of each cluster; every task adds up its own blocks first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, radius = 0, 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            totals, radius = totals + np.array(row["totals"]), np.maximum(radius, row["radius"])
        if np.ndim(totals):
            wide = np.append(radius, np.zeros(len(totals) - k))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals))), pa.array(totals), pa.array(wide)], names=["at", "total", "radius"])

    parts = blocks.select("totals", "radius").mapInArrow(add_up, "at long, total long, radius double")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total"), F.max("radius").alias("radius")).orderBy("at").collect()
    totals = np.array([r["total"] for r in rows])
    return totals[:k], totals[k : 2 * k], totals[2 * k :].reshape(k, -1), np.array([r["radius"] for r in rows[:k]])


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes."""
    name = F.concat(F.lit(f"{seed}:"), F.when(F.col("id") == NO_ID, "").otherwise(F.col("id").cast("string")))
    rows = vectors.select("x", F.sha2(name, 256).alias("hash")).orderBy("hash", "x").limit(k).collect()
    return np.array([r["x"] for r in rows], np.int64)


def clustered(
    vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, size: int = 64, seed: int = 2,
    id_column: str = "vec_id", column: str = "embedding",
) -> DataFrame:
    """Cluster vectors around k centroids in a fixed number of rounds.

    Components are turned into whole numbers, floor(scale * x), and centroids are rounded down to
    whole numbers after each round. Returns the id, cluster, distance (squared, from the cluster's
    centroid), cluster_inertia and inertia (distances summed over the cluster and over all vectors) and centroid, its components.
    Vectors that are null, of another size, or hold a null or non-finite component take no part; neither do those with
    components beyond 2^27 after scaling, whose squared distances exceed a long. With fewer than k vectors, each starts a
    cluster. Rows that repeat an id take part one by one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.transform(column, lambda x: F.floor(scale * x.cast("double")))
    regular = (F.size(column) == size) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < MOST_EXACT))
    usable = vectors.where(F.coalesce(regular, F.lit(False))).select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), whole.alias("x"))
    centroids = starting_centroids(usable, k, seed)
    schema = f"`{id_column}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    blocks = stored(first_blocks(usable, centroids), "vector-blocks")
    for _ in range(rounds):
        counts, _, sums, radius = cluster_sums(blocks, len(centroids))
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        loss = losses(centroids.astype(float), moved.astype(float), radius)
        np.fill_diagonal(loss, 0)
        centroids = moved
        blocks = stored(next_blocks(blocks, centroids, loss.max(axis=1)), "vector-blocks")
    inertia = cluster_sums(blocks, len(centroids))[1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
        lists = pa.array([[int(v) for v in c] for c in centroids], pa.list_(pa.int64()))
        for batch in batches:
            for row in batch.to_pylist():
                cluster = np.frombuffer(row["cluster"], np.int32)
                ids = np.frombuffer(row["ids"], np.int64)
                arrays = [cluster, np.frombuffer(row["distance"], np.int64), inertia[cluster], np.full(len(cluster), inertia.sum())]
                yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), *map(pa.array, arrays), lists.take(pa.array(cluster))], names=names)

    return blocks.select("ids", "cluster", "distance").mapInArrow(unpack, schema)

